"""Test license detection with fictional copyright holders and deliberately edited license texts."""

import re
import textwrap

from pyspark.sql.functions import array_join, col, count_distinct

from tests.llm.support import (
    assert_extra_columns_preserved,
    create_docs_df,
    make_sentence,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_query_plan, collect_rows, setting
from tripmart.llm.license_catalog import (
    FULL_TEXTS,
    known_licenses,
    load_long_license_texts,
)
from tripmart.llm.license_scan import (
    canonical_digest,
    canonicalize_lines,
    scan_licenses,
)
from tripmart.llm.queries import document_licenses
from tripmart.operators.joins import BROADCAST_LIMIT_SETTING

CATALOG_SCHEMA = "license_id STRING, terms STRING, text STRING"
MIT = " ".join(FULL_TEXTS["MIT"].split())
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def get_detected_licenses(docs, catalog=None):
    scanned = scan_licenses(docs, catalog)
    return scanned.select("doc_id", array_join("license_ids", ","), "license_terms")


def test_matches_license_variants_but_not_modified_terms(spark):
    bsd = FULL_TEXTS["BSD-3-Clause"]
    bulleted_bsd = re.sub(r"\d\. ", "* ", bsd).replace("HOLDERS AND", "OWNERS &")
    commented_mit = textwrap.indent(
        textwrap.fill(MIT.replace("sublicense", "sub-licence"), 31), " * "
    )
    cases = [
        (f"MIT Licence\n\nCopyright (c) 2031 Made Up Ltd\n\n{MIT.upper()}\n", "MIT"),
        (f"/*\r\n * © 2031 Nobody\r\n{commented_mit}\n */", "MIT"),
        *(
            (textwrap.fill(MIT.replace('"', "“"), width), "MIT")
            for width in range(20, 60)
        ),
        (f"{make_sentence(0)}\n\n{textwrap.fill(MIT)}\n\n{make_sentence(1)}", "MIT"),
        (
            f"Copyright 2030-2031, Nobody\nAll rights reserved.\n\n{bulleted_bsd}",
            "BSD-3-Clause",
        ),
        (bsd.replace("1. ", "(a) ").replace("2. ", "ii) "), "BSD-3-Clause"),
        (FULL_TEXTS["Apache-2.0"].replace("http:", "https:"), "Apache-2.0"),
        (
            f"{make_sentence(2)}\n// SPDX-License-Identifier: GPL-2.0\n{make_sentence(3)}",
            "GPL-2.0",
        ),
        ("Distributed under the GNU GPL v3.0", "GPL-3.0"),
        (
            "This work is licensed under a Creative Commons Attribution 4.0 License",
            "CC-BY-4.0",
        ),
        (MIT.replace("is hereby granted", "is not granted"), ""),
        (MIT[:-40], ""),
        ("This work is not released under the MIT License.", ""),
        ("Licensed under the Apache License, Version 1.0.", ""),
        ("Copyright 2031 Nobody", ""),
    ]
    texts, expected = zip(*cases)
    result = get_detected_licenses(create_docs_df(spark, texts))
    assert tuple(row[1] for row in sorted(collect_rows(result))) == expected
    assert not re.search("Python|Pandas|Arrow", get_query_plan(result))


def test_matches_long_licenses_by_full_text(spark):
    copyleft = [
        "GPL-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
    ]
    expected = dict.fromkeys(copyleft, "copyleft")
    expected |= {"Apache-2.0": "permissive", "CC0-1.0": "public_domain"}
    license_texts = load_long_license_texts()
    cases = []
    for license_id, terms in expected.items():
        text = license_texts[license_id]
        for variant in (
            text,
            textwrap.indent(text, "# "),
            text.partition("END OF TERMS")[0],
        ):
            cases.append((variant, license_id, terms))
    cases.append(
        (
            license_texts["GPL-3.0"].replace("You may convey", "You may not convey"),
            "",
            None,
        )
    )
    assert_same_rows(
        get_detected_licenses(create_docs_df(spark, [text for text, *_ in cases])),
        [
            (doc_id, *license_fields)
            for doc_id, (_, *license_fields) in enumerate(cases)
        ],
    )


def test_digests_are_unique_across_licenses(spark):
    digest = canonical_digest(canonicalize_lines(col("text")))
    counts = (
        known_licenses(spark)
        .groupBy(digest)
        .agg(count_distinct("license_id").alias("n"))
    )
    assert counts.where("n > 1").count() == 0


def test_handles_edge_case_rows_and_catalog_without_broadcast(spark):
    catalog = [
        ("A", "permissive", "Use it."),
        ("A", "permissive", "USE IT"),
        ("B", "copyleft", "Share"),
        ("C", "house rules", "Ask us"),
        (None, "copyleft", "x"),
        ("D", None, None),
        ("E", "", "!"),
    ]
    long_text = f"{make_sentence(0)}\n" * 5_000 + "use it"
    rows = [
        (1, None),
        (2, ""),
        (2, "x"),
        (3, "Share\nUse it"),
        (3, "Share\nUse it"),
        (3, "?"),
    ]
    rows += [(None, long_text), (None, "Ask us\nShare")]
    docs = with_conflicting_columns(
        table(spark, rows), "license_ids", "digest", "lines", "terms"
    )
    with setting(spark, BROADCAST_LIMIT_SETTING, -1):
        assert_same_rows(
            get_detected_licenses(docs, table(spark, catalog, CATALOG_SCHEMA)),
            [
                (1, "", None),
                (2, "", None),
                (2, "", None),
                (3, "", None),
                (None, "A", "permissive"),
            ]
            + [
                (3, "A,B", "copyleft"),
                (3, "A,B", "copyleft"),
                (None, "B,C", "house rules"),
            ],
        )
    assert_extra_columns_preserved(
        scan_licenses(docs, table(spark, [], CATALOG_SCHEMA))
    )


def test_detects_license_notices_in_sample_documents(spark, sample_dir):
    expected = []
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        license_ids = sorted(
            {NOTICES[line] for line in text.split("\n") if line in NOTICES}
        )
        expected.append((doc_id, len(license_ids), ",".join(license_ids)))
    assert_same_rows(
        document_licenses(spark, sample_dir).drop("license_terms"), expected
    )
