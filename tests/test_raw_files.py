"""Tests for reading raw CSV files. All lines are synthetic, and many are deliberately malformed."""

import gzip
import re
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from tests.example import FEBRUARY_LINE, HEADER, JANUARY_LINES
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    get_query_plan,
    collect_rows,
    setting,
    write_data_dir,
    write_lines,
)
from tripmart.functions.csv_text import split_fields, parse_typed_value
from tripmart.schemas import BIGINT, DOUBLE, INT, STRING, TIME, TRIP_LINES, schema
from tripmart.sources.csv_files import find_files, open_files
from tripmart.sources.line_archive import (
    open_archived_files,
    to_archive_key,
    restore_trip_files,
    restored_trip_files,
)
from tripmart.sources.trip_csv import parse_records, read_trip_csv
from tripmart.sources.zone_csv import read_zone_csv
from tripmart.streaming.raw_files import stream_raw_ingest

TEXT_SCHEMA = schema(text=STRING)
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def reference_split_fields(line):
    """Split a CSV line with a character-level state machine; return None for invalid quoting."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif state == ("bare" if character == '"' else "closed"):
            return None
        elif character == '"':
            fields[-1] += '""' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        else:
            fields[-1] += character
            state = "bare" if state == "start" else state
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(line) for length in range(8) for line in product('a,"\\', repeat=length)
    ]
    split_df = create_df(spark, zip(lines), TEXT_SCHEMA).select(
        "text", split_fields("text")
    )
    assert dict(collect_rows(split_df)) == {
        line: reference_split_fields(line) for line in lines
    }


@pytest.mark.parametrize(
    "kind, accepted, refused",
    [
        (
            INT,
            {"-0": 0, "007": 7, "2147483647": 2**31 - 1},
            ["2147483648", "+1", "1.0", " 1", "-"],
        ),
        (BIGINT, {str(-(2**63)): -(2**63)}, [str(2**63), "1e3", "1\n", "١"]),
        (
            DOUBLE,
            {".8": 0.8, "12": 12, "-4.50": -4.5},
            ["NaN", "1e3", "1d", ".", "9" * 400],
        ),
        (
            TIME,
            {"2024-02-29 23:59:59": at("2024-02-29 23:59:59")},
            [
                "2025-02-29 00:00:00",
                "2025-02-03 10:00:60",
                "0000-01-01 00:00:00",
                "2025-02-03",
            ],
        ),
    ],
)
def test_parse_typed_value_enforces_format_and_range(spark, kind, accepted, refused):
    text_df = create_df(spark, zip([*accepted, *refused]), TEXT_SCHEMA)
    parsed_df = text_df.select("text", parse_typed_value("text", kind))
    assert dict(collect_rows(parsed_df)) == accepted | dict.fromkeys(refused)


@pytest.mark.parametrize(
    "column, form", [("vendorid", r"-?\d+"), ("total_amount", r"-?(\d+\.?\d*|\.\d+)")]
)
def test_only_records_with_invalid_numbers_are_malformed(spark, tmp_path, column, form):
    texts = [
        "".join(text)
        for length in range(5)
        for text in product("-.17 +ed", repeat=length)
    ]
    path = write_lines(
        tmp_path / "a.csv", f"{column},note", *[f"{text},x" for text in texts]
    )
    well_formed_df = parse_records(open_files(spark, path)).filter(
        "status <> 'malformed'"
    )
    expected = [
        (f"{text},x",) for text in texts if not text or re.fullmatch(form, text)
    ]
    assert_same_rows(well_formed_df.select("line_text"), expected)


def test_header_applies_to_all_file_splits(spark, tmp_path):
    path = write_lines(
        tmp_path / "raw/2019-01.csv", "", "  ", HEADER, *JANUARY_LINES * 50
    )
    with setting(spark, MAX_PARTITION_BYTES_KEY, 4096):
        trips_df = read_trip_csv(spark, path).withColumn("task", spark_partition_id())
        totals_df = trips_df.agg(
            count("*"), F.sum("total_amount"), count_distinct("task") > 5
        )
        assert collect_rows(totals_df) == [(600, 129.0 * 50, True)]


@pytest.mark.parametrize(
    "name, encode",
    [
        ("2019-02.csv", lambda text: text.replace("\n", "\r\n").encode("utf-8-sig")),
        ("2019-02.csv.gz", lambda text: gzip.compress(text.encode())),
    ],
)
def test_reads_windows_exports_and_gzip_files(spark, tmp_path, name, encode):
    (tmp_path / name).write_bytes(encode(f"{HEADER}\n{FEBRUARY_LINE}\n"))
    trips_df = read_trip_csv(spark, str(tmp_path / name))
    assert collect_rows(trips_df.select("vendorid", "total_amount")) == [(1, 5.5)]


def test_each_file_in_directory_uses_its_own_header(spark, tmp_path):
    write_lines(
        tmp_path / "raw/a.csv", "total_amount,note,VENDORID,vendorid", '1.5,"a, b",2,3'
    )
    write_lines(tmp_path / "raw/b.csv", "vendorid,fare_amount", "4,2.5")
    trips_df = read_trip_csv(spark, f"{tmp_path}/raw")
    assert_same_rows(
        trips_df.select("source_file", "vendorid", "fare_amount", "total_amount"),
        [("raw/a.csv", 2, None, 1.5), ("raw/b.csv", 4, 2.5, None)],
    )


def test_reads_files_and_part_directories_with_special_characters_in_one_scan(
    spark, tmp_path
):
    names = ["a b+c%20.csv", "in parts.csv/part 1", "plain.csv"]
    for index, name in enumerate(names):
        write_lines(tmp_path / "raw" / name, "vendorid", str(index))
    trips_df = read_trip_csv(spark, f"{tmp_path}/raw")
    expected = [
        (f"raw/{name.split('/')[0]}", index) for index, name in enumerate(names)
    ]
    assert_same_rows(trips_df.select("source_file", "vendorid"), expected)
    assert get_query_plan(trips_df).count("FileScan") == 1


def test_audit_and_ingestion_handle_bare_carriage_returns_consistently(spark, tmp_path):
    texts = [
        "note,tpep_pickup_datetime",
        '"a\rb",2025-02-03 08:00:00',
        "c,2025-02-03 08:00:00\r",
    ]
    lines = [(index, "raw/2025-02.csv", text) for index, text in enumerate(texts)]
    data_dir = write_data_dir(tmp_path, trip_csv_lines=lines)
    archived_files = open_archived_files(create_df(spark, lines, TRIP_LINES))
    with restored_trip_files(spark, data_dir) as root:
        for files in (archived_files, open_files(spark, f"{root}/raw")):
            records_df = parse_records(files).select("line_text", "status")
            assert_same_rows(
                records_df, list(zip(texts[1:], ["accepted", "malformed"]))
            )
    assert [row.trip_count for row in stream_raw_ingest(spark, data_dir).collect()] == [
        1
    ]


def test_find_files_expands_globs_and_rejects_duplicate_keys(spark, tmp_path):
    for name in ("a/raw/2019-01.csv", "a/raw/2020-01.csv", "b/raw/2020-01.csv"):
        write_lines(tmp_path / name, HEADER)
    assert list(find_files(spark, f"{tmp_path}/*/raw/2019-*.csv")) == [
        "raw/2019-01.csv"
    ]
    with pytest.raises(ValueError, match="same key"):
        find_files(spark, f"{tmp_path}/*/raw")
    with pytest.raises(FileNotFoundError):
        find_files(spark, f"{tmp_path}/a/raw/2021-*.csv")


def test_keeps_last_record_per_zone_across_splits(spark, tmp_path):
    records = [f"{index % 3},North,Edition {index},Core" for index in range(300)]
    path = write_lines(tmp_path / "zones.csv", "a,b,c,d", *records)
    with setting(spark, MAX_PARTITION_BYTES_KEY, 1000):
        zones = collect_rows(read_zone_csv(spark, path).select("locationid", "zone"))
    assert dict(zones) == {0: "Edition 297", 1: "Edition 298", 2: "Edition 299"}


def test_restore_prevents_path_traversal_via_archive_key(spark, tmp_path):
    key = "raw/../../escaped.csv"
    lines_df = create_df(spark, [(1, key, HEADER), (2, key, FEBRUARY_LINE)], TRIP_LINES)
    restore_trip_files(lines_df, f"{tmp_path}/root")
    assert [path.name for path in tmp_path.iterdir()] == ["root"]
    restored_df = read_trip_csv(spark, f"{tmp_path}/root/raw")
    assert collect_rows(restored_df.select(to_archive_key("source_file"))) == [(key,)]
