"""A small dataset covering the edge cases that the table specifications allow.

All data is synthetic, including the malformed CSV lines. Few distinct locations and timestamps
produce many ties; timestamps cluster around month ends, midnights and a daylight saving gap.
"""

import random
from datetime import date, timedelta

from tests.support import at, make_trip, write_data_dir
from tripmart.schemas import CORE_COLUMNS, RIDE_FIELDS

ZONES = [
    (1, "North", "Harbour", "Core"),
    (2, "North", "Harbour", "Outer"),
    (3, "North", "harbour", "Core"),
    (4, "South", "Harbour ", "Outer"),
    (5, "South", "Field", "Airport"),
    (6, "south", "Côte", "airport"),
    (7, "South", "Côte", None),
    (8, None, None, None),
    (9, "Unknown", "NA", "N/A"),
    (10, "North", 'Mill, "Old"', "Core"),
    (11, "East", "ｚ", "Airport"),
    (12, "East", "\U0001f695", "Outer"),
    (13, "East", "", "Outer"),
    (14, "East", "Never used", "Outer"),
]
LOCATIONS = [1] * 8 + [2] * 3 + list(range(3, 14)) + [0, -7, 2**40]
TIMESTAMPS = [
    "2019-01-01 00:00:00",
    "2019-01-07 00:00:00",
    "2019-01-18 22:00:00",
    "2019-02-01 00:00:00",
    "2024-12-31 08:00:00",
    "2025-01-07 08:00:00",
    "2025-02-01 00:00:00",
    "2025-02-04 08:00:00",
    "2025-02-16 04:00:00",
    "2025-02-20 00:00:00",
    "2025-03-01 00:00:00",
    "2025-03-09 02:30:00",
]
OFFSETS = [
    -3601,
    -3600,
    -601,
    -600,
    -301,
    -300,
    -1,
    0,
    1,
    299,
    300,
    600,
    900,
    3599,
    3600,
]
DURATIONS = [
    -60,
    0,
    1,
    59,
    60,
    300,
    300,
    600,
    600,
    900,
    1200,
    3600,
    10800,
    10801,
    86400,
    86401,
]
FILES = [
    f"raw/{month}.csv"
    for month in ("2019-01", "2024-12", "2025-01", "2025-02", "2025-03")
]

BAD_VALUES = [
    "one",
    "$18.40",
    "NaN",
    "1e3",
    "+5",
    " 5",
    "5 ",
    "-",
    ".",
    "1.2.3",
    "٥",
    '"1,5"',
    '"""5"""',
    '5"',
    '"5',
    "9" * 400,
    "2025-02-30 10:00:00",
    "2025-02-03 24:00:00",
    "2025-02-03T10:00:00",
    "2025-2-3 10:00:00",
    "2025-02-03 10:00:00.5",
]
NOTES = [
    "",
    '""',
    '"a, b"',
    '"said ""go"", left"',
    "back\\slash",
    '"ends in \\"',
    '""","""',
]


def _generate_trips(rng, count):
    rows = []
    for _ in range(count):
        pickup = at(rng.choice(TIMESTAMPS)) + timedelta(seconds=rng.choice(OFFSETS))
        if rng.random() < 0.02:
            pickup = pickup.replace(year=rng.choice([1969, 2003, 2061]))
        fare = rng.choice(
            [0.0, 0.07, 7.1, 7.1, 7.3, 7.3, 8.2, 8.2, 9.99, 10.01, 480.55]
        )
        row = make_trip(
            pickup,
            rng.choice(LOCATIONS),
            rng.choice(LOCATIONS),
            rng.choice(DURATIONS),
            vendorid=rng.choice([1, 2]),
            passenger_count=rng.choice([0, 1, 1, 2, 96]),
            trip_distance=rng.choice(
                [-1.5, 0.0, 0.01, 0.99, 1.0, 1.1, 1.99, 2.2, 5630.0]
            ),
            rate_code=rng.choice([1, 1, 2, 3]),
            store_and_fwd_flag=rng.choice(["N", "y", " N", ""]),
            payment_type=rng.choice([1, 1, 2, 3, 4]),
            fare_amount=fare,
            tip_amount=rng.choice([-1.0, 0.0, 1.15]),
            total_amount=round(fare + rng.choice([0.0, 0.1, 0.2]), 2),
        )
        if row["source_file"] not in FILES or rng.random() < 0.1:
            row["source_file"] = rng.choice(FILES)
        rows.append(
            row | {name: None for name in RIDE_FIELDS.names if rng.random() < 0.04}
        )
    for _ in range(count // 8):
        charge = rng.choice(rows)
        refund = charge | {"total_amount": -(charge["total_amount"] or 1.0)}
        rows += [refund | {"source_file": rng.choice(FILES)}] * rng.choice([1, 1, 2])
    rows += [
        row | {"source_file": rng.choice(FILES)}
        for row in rng.sample(rows, count // 10)
    ]
    return rows + rng.sample(rows, count // 10)


def _generate_resends(rng, trips):
    """Resend one file twice (shorter the second time) and another with one out-of-period row."""
    february = [row for row in trips if row["source_file"] == "raw/2025-02.csv"]
    corrected = [row | {"store_and_fwd_flag": "Y"} for row in february[:10]]
    corrected += [row | {"total_amount": 1.01} for row in february[10:20]]
    added = [
        row | {"source_file": "raw/2025-02.csv"} for row in _generate_trips(rng, 20)
    ]
    deliveries = {
        "2025-03-05 00:00:00": february,
        "2025-03-09 02:30:00": corrected + february[20:120] + february[20:25] + added,
        "2025-01-20 00:00:00": [
            make_trip("2003-01-01 00:00:00", source_file="raw/2024-12.csv")
        ],
    }
    return [
        row | {"delivered_at": at(time)}
        for time, rows in deliveries.items()
        for row in rows
    ]


def _generate_csv_lines(rng, trips, columns):
    header = ",".join(columns)
    lines = [None, "   ", header]
    for row in trips:
        values = [
            row.get(name.strip('"').lower(), rng.choice(NOTES)) for name in columns
        ]
        fields = ["" if value is None else str(value) for value in values]
        field_index = rng.randrange(len(fields))
        random_value = rng.random()
        if random_value < 0.12:
            fields[field_index] = rng.choice(BAD_VALUES)
        elif random_value < 0.25 and '"' not in fields[field_index]:
            fields[field_index] = f'"{fields[field_index]}"'
        elif random_value < 0.28:
            fields = rng.choice([fields[:-1], fields + fields, fields + [""]])
        lines.append(",".join(fields))
    return lines + ["", header, header.upper(), "\t", '"x",' * 3000, '"' + '""a' * 4000]


def _generate_trip_lines(rng):
    layouts = [
        [name.upper() for name in CORE_COLUMNS],
        ["note", *reversed(CORE_COLUMNS)],
        [name for name in CORE_COLUMNS if name != "vendorid"] + [""],
        ['"VendorID"', *CORE_COLUMNS[1:5], "note", *CORE_COLUMNS[5:], "Total_Amount"],
        [*CORE_COLUMNS, "extra", "store_and_fwd_flag"],
    ]
    trips = _generate_trips(rng, 500)
    files = {
        key: _generate_csv_lines(
            rng, [row for row in trips if row["source_file"] == key], columns
        )
        for key, columns in zip(FILES, layouts)
    }
    files |= {
        "raw/2025-04.csv": [",".join(CORE_COLUMNS)],
        "raw/2025-05.csv": ["", None],
    }
    files |= dict.fromkeys(
        ["old/2025-02 [côpy]: 100%+.CSV", ""], files["raw/2025-02.csv"][:30]
    )
    lines = [(key, text) for key, texts in files.items() for text in texts]
    return [(3 * i, key, text) for i, (key, text) in enumerate(lines)]


ZONE_LINES = [
    " ",
    "99,Header,Looks,Like a record",
    '1,"North","Harbour","Core"',
    "2,North,Old name,Outer",
    '3,North,"harbour",Outer',
    "",
    None,
    "4,South,Harbour ,Outer",
    '"5",South,Field,Airport',
    "6,south,Côte,airport",
    '8,,"",',
    "9,Unknown,NA,N/A",
    '10,North,"Mill, ""Old""",Core',
    "99,Header,Looks,Like a record",
    "11,East,ｚ,Airport",
    "12,East,\U0001f695,Outer",
    "02,North,Harbour,",
    "-7,West,na,back\\slash",
    "2,too,few",
    '2,North,un"sound,Outer',
    "2.0,North,No integer,Outer",
    "9223372036854775808,West,Too large,Outer",
    "end of export",
]
RUN_DATES = [date(2025, 2, 1), date(2025, 2, 28), date(2024, 11, 30), date(2019, 1, 15)]


def write_edge_case_dataset(data_dir, seed=7):
    rng = random.Random(seed)
    trips = _generate_trips(rng, 900)
    invalid_path_trips = [
        make_trip(source_file=key) for key in ("", "raw/2025-2.csv", "x" * 400)
    ]
    tables = {
        "trips": trips + [make_trip("2025-02-04 08:00:00")] * 400 + invalid_path_trips,
        "trip_resends": _generate_resends(rng, trips),
        "trip_csv_lines": _generate_trip_lines(rng),
        "zone_lookup": list(ZONES),
        "zone_csv_lines": [(5 * i, text) for i, text in enumerate(ZONE_LINES)],
        "run_requests": list(enumerate(RUN_DATES)),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_data_dir(data_dir, **tables)
