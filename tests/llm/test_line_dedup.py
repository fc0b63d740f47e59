import random

import numpy as np
from pyspark.sql.functions import col

from tests.llm.support import (
    assert_extra_columns_preserved,
    create_docs_df,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, setting
from tripmart.llm.line_dedup import (
    dedup_lines,
    keep_bitmaps,
    pack_bitmap,
    unpack_bitmap,
)

REPEATED_LINE = "A line that recurs"


def reference_line_dedup(texts):
    first_doc_ids, rows = {}, []
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        retained_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        rows.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return rows


def test_keeps_lines_in_first_document_across_partitions_and_batches(spark):
    rng = random.Random(0)
    lines = [f"Line number {n}" for n in range(150)] + [
        "",
        "123456789",
        "ééééééééé",
        "0123456789",
    ]
    templates = ["{}", "{}", " {}\r", "\t\x0b{}\x0c", "\xa0{}"]

    def make_random_line():
        text = rng.choice(templates).format(
            rng.choice([REPEATED_LINE, "ÉCOLE PRIMAIRE", *lines])
        )
        return rng.choice([text, text.upper(), text.lower()])

    texts = [
        None,
        "",
        "\n",
        *("\n".join(make_random_line() for _ in range(n % 12)) for n in range(200)),
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 3):
        result_df = dedup_lines(create_docs_df(spark, texts).repartition(7)).drop(
            "keep_bitmap"
        )
        assert_same_rows(result_df, reference_line_dedup(texts))


def test_handles_duplicate_and_null_ids_duplicate_rows_and_conflicting_columns(spark):
    null_id_line = "Only without an id"
    rows = [
        (2, REPEATED_LINE),
        (2, REPEATED_LINE),
        (2, f"x\n{REPEATED_LINE}"),
        (3, REPEATED_LINE),
        (3, REPEATED_LINE),
        (None, None),
    ]
    rows += [(None, f"{REPEATED_LINE}\n{null_id_line}"), (None, null_id_line)]
    result_df = dedup_lines(
        with_conflicting_columns(
            table(spark, rows).repartition(4), "n_lines", "line_hash"
        )
    )
    assert_same_rows(
        result_df.select("doc_id", "text", "n_lines", "n_dropped"),
        [(2, REPEATED_LINE, 1, 0)] * 2
        + [(2, f"x\n{REPEATED_LINE}", 2, 0), (3, "", 1, 1), (3, "", 1, 1)]
        + [(None, "", 1, 0), (None, null_id_line, 2, 1), (None, null_id_line, 1, 0)],
    )
    assert_extra_columns_preserved(result_df)


def test_long_document_yields_compact_bitmap_without_text_column(spark):
    docs_df = create_docs_df(
        spark, [REPEATED_LINE, f"{REPEATED_LINE}\n" * 200_000 + "The very last line"]
    )
    bitmaps_df = keep_bitmaps(docs_df).filter("key.id = 1")
    assert bitmaps_df.columns == ["key", "n_lines", "n_dropped", "keep_bitmap"]
    ((_, n_lines, n_dropped, bitmap),) = collect_rows(bitmaps_df)
    assert (n_lines, n_dropped) == (200_001, 200_000) and len(bitmap) < 200
    assert np.flatnonzero(unpack_bitmap(bitmap, n_lines)).tolist() == [200_000]


def test_bitmaps_of_any_length_round_trip():
    for length in (1, 7, 8, 9, 1000):
        keep_mask = np.random.default_rng(length).random(length) < 0.5
        assert np.array_equal(unpack_bitmap(pack_bitmap(keep_mask), length), keep_mask)


def test_handles_string_ids_and_invalid_utf8(spark):
    # The 0xFF byte is deliberately invalid UTF-8.
    malformed_rows = [("b", b"Broken \xff line"), ("a", b"broken \xff line")]
    binary_df = table(spark, malformed_rows, "url STRING, b BINARY")
    result_df = dedup_lines(
        binary_df.select("url", col("b").cast("string").alias("body")), "url", "body"
    )
    assert_same_rows(
        result_df.select("url", "body"), [("a", "broken � line"), ("b", "")]
    )
