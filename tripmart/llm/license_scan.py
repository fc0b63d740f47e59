"""Recognising licences by the digest of their canonical form, with built-in functions only.

The canonical form keeps just letters and digits in lower case, without copyright lines and list
markers, and with one spelling for words that have several, much as the SPDX matching guidelines
ask. A digest matches an entire text or not at all, so one added "not" makes another licence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    lower,
    min_by,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
)

from tripmart.llm.batches import sanitize_text
from tripmart.llm.license_catalog import TERMS, known_licenses
from tripmart.llm.rows import select_keyed_texts, row_key, join_results
from tripmart.operators.joins import materialize_for_join

# Spellings that licence texts treat as the same, each with the one that is used here.
EQUIVALENT_SPELLINGS = {
    "&": " and ",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "centre": "center",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https:": "http:",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_DECORATION_PATTERN = r"[^\p{L}\p{N}\n©]*+"
# "Copyright" with a sign, a year or a placeholder. A sentence that merely wraps there has none.
_COPYRIGHT_MARKER = r"copyright[ \t:]*+(?:\(c\)|[©<\[{0-9])|©|(?<=\()c\)[ \t]*+[0-9]{4}"
_COPYRIGHT_LINE = (
    rf"(?:{_COPYRIGHT_MARKER})[^\n]*+(?:\n{_DECORATION_PATTERN}all rights reserved)?"
)
_LIST_MARKER = r"(?:[0-9]{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]"
_LINE_PREFIX = rf"\n{_DECORATION_PATTERN}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})"
# "Version 2.0", "v. 2.0" and "v2" all become "2".
_VERSION_PREFIX = r"v(?:ersion)?\.?\s*+(?=[0-9])"
_VERSION_TRAILING_ZERO = r"\.0(?<=[0-9]\.0)(?![0-9])"
_NON_ALPHANUMERIC = r"[^a-z\n\p{L}\p{N}]++"


def canonicalize_lines(text: Column) -> Column:
    """The canonical form of a text, with its line feeds still in place."""
    text = regexp_replace(concat(lit("\n"), lower(text)), _LINE_PREFIX, "\n")
    for spelling, usual in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(spelling), lit(usual))
    for needless in (_VERSION_PREFIX, _VERSION_TRAILING_ZERO, _NON_ALPHANUMERIC):
        text = regexp_replace(text, needless, "")
    return text


def canonical_digest(lines: Column | str) -> Column:
    """The SHA-256 of ``canonical_lines``, however they are wrapped."""
    return sha2(replace(lines, lit("\n")), 256)


def _candidate_segments(lines: Column) -> Column:
    """What may be a licence or a notice on its own: the document, its paragraphs and its lines."""
    whole = btrim(lines, lit("\n"))
    return array_distinct(
        concat(array(whole), split(whole, "\n\n"), split(whole, "\n"))
    )


def scan_licenses(
    docs: DataFrame,
    catalog: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` with their sorted ``license_ids``, and the strictest ``license_terms`` among those.

    A licence is found if the whole document, or a whole paragraph or line of it, has the digest of
    one of its texts. ``catalog`` has ``license_id``, ``terms`` and ``text``, and defaults to the
    ``known_licenses``; terms other than ``TERMS`` count as strictest. Only matches are shuffled.

    A text without a match, also a null or empty one, gets no ids and null terms. Every row is
    judged by its own text, whatever its id. Catalog rows without an id or words are ignored.
    """
    catalog = known_licenses(docs.sparkSession) if catalog is None else catalog
    digests = (
        catalog.select(
            "license_id",
            "terms",
            canonicalize_lines(sanitize_text("text")).alias("lines"),
        )
        .filter(col("license_id").isNotNull() & col("lines").rlike(r"[^\n]"))
        .select("license_id", "terms", canonical_digest("lines").alias("digest"))
        .distinct()
    )
    leniency = coalesce(
        array_position(lit(list(reversed(TERMS))), col("terms")), lit(0)
    )
    matches = (
        select_keyed_texts(docs, id_column, text_column)
        .select("key", canonicalize_lines(col("text")).alias("lines"))
        .select("key", explode(_candidate_segments(col("lines"))).alias("lines"))
        .select("key", canonical_digest("lines").alias("digest"))
        .join(materialize_for_join(digests, "license_digests"), "digest")
        .groupBy("key")
        .agg(
            sort_array(collect_set("license_id")).alias("ids"),
            min_by("terms", struct(leniency, "terms")).alias("terms"),
        )
    )
    return join_results(
        docs,
        row_key(id_column, text_column),
        matches,
        lambda found: {
            "license_ids": coalesce(found["ids"], array()),
            "license_terms": found["terms"],
        },
    )
