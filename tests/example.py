"""A synthetic dataset of twelve trips and six zones, small enough to verify results by hand."""

from tests.support import write_lines

HEADER = (
    "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,"
    "PULocationID,DOLocationID,payment_type,fare_amount,total_amount"
)
JANUARY_LINES = [
    "1,2019-01-07 08:15:00,2019-01-07 08:30:00,1,2.0,1,2,1,10.0,12.0",
    "2,2019-01-07 08:45:00,2019-01-07 09:00:00,2,4.0,1,2,2,20.0,24.0",
    ",2019-01-05 23:59:59,2019-01-06 00:10:00,1,1.0,1,3,1,5.0,6.0",
    "1,2019-01-06 00:00:00,2019-01-06 00:20:00,3,3.0,2,1,1,8.5,9.5",
    "2,2019-01-31 23:59:59,2019-02-01 00:10:00,1,2.5,2,1,,7.0,8.0",
    "1,2019-02-01 00:00:00,2019-02-01 00:10:00,1,9.0,1,2,1,30.0,33.0",
    "2,2008-12-31 23:10:00,2009-01-01 00:10:00,1,1.5,2,2,1,6.0,7.0",
    "1,2019-01-08 17:00:00,2019-01-08 17:10:00,1,1.0,99,1,1,4.0,5.0",
    "1,2019-01-08 17:30:00,2019-01-08 17:50:00,1,,99,99,3,-4.0,-5.0",
    "2,2019-01-12 17:00:00,2019-01-12 17:10:00,,2.0,4,5,1,11.0,13.0",
    "2,2019-01-13 12:00:00,2019-01-13 12:10:00,1,2.0,5,4,1,11.0,13.0",
    "1,,2019-01-14 12:10:00,1,2.0,1,4,1,3.0,3.5",
]
FEBRUARY_LINE = "1,2019-02-03 10:00:00,2019-02-03 10:10:00,1,1.0,3,1,2,5.0,5.5"
ZONE_LINES = [
    '"LocationID","Borough","Zone","service_zone"',
    '1,"Centre","Market","Core"',
    '2,"East","Airport","Airport"',
    '3,"North","Park","Outer"',
    '4,"East","Docks","Outer"',
    '5,"East","Docks","Outer"',
    '265,"Unknown","NA","N/A"',
]


def write_example(data_dir):
    """Write the raw January and February 2019 trip files and the zone file to ``data_dir``."""
    write_lines(data_dir / "raw/2019-01.csv", HEADER, *JANUARY_LINES)
    write_lines(
        data_dir / "raw/2019-02.csv",
        HEADER,
        FEBRUARY_LINE,
        JANUARY_LINES[0],
        "1,cut off",
    )
    write_lines(data_dir / "zones.csv", *ZONE_LINES)
    return data_dir
