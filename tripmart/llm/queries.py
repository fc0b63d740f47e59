"""Predefined queries that run each corpus operator over a full table in a data directory."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_max, coalesce, col, lit, sha2, size

from tripmart.llm.decontamination import flag_contamination
from tripmart.llm.html_extraction import extract_main_text
from tripmart.llm.jaccard_join import jaccard_join
from tripmart.llm.license_scan import scan_licenses
from tripmart.llm.line_dedup import dedup_lines
from tripmart.llm.personal_data import (
    find_personal_data,
    fit_tagger,
    build_pattern_examples,
)
from tripmart.llm.personal_patterns import PATTERNS
from tripmart.llm.quality_classifier import fit_quality_model, held_out, score_quality
from tripmart.llm.secret_scan import BASE_RULES, scan_secrets
from tripmart.llm.sentence_pieces import encode_pieces, load_piece_model
from tripmart.llm.spans import format_spans, filter_spans_by_kind
from tripmart.llm.tables import read_table
from tripmart.llm.vector_dedup import dedup_vectors


def _span_summary_columns(
    base: Column, kinds: Iterable[str], spans: Column
) -> list[Column]:
    """Return per-kind counts and a SHA-256 of the ``base`` spans, plus all ``spans`` formatted."""
    counts = [
        size(filter_spans_by_kind(base, kind)).cast("long").alias(f"n_{kind}")
        for kind in kinds
    ]
    return [
        *counts,
        sha2(format_spans(base), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their most restrictive terms."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        size("license_ids").cast("long").alias("n_licenses"),
        array_join("license_ids", ",").alias("license_ids"),
        "license_terms",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches."""
    scanned = scan_secrets(read_table(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in BASE_RULES]
    spans = col("secrets")
    return scanned.select(
        "doc_id",
        *_span_summary_columns(filter_spans_by_kind(spans, *kinds), kinds, spans),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component within its label, at cosine >= 0.93."""
    clustered = dedup_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.93)
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 25% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether it round-trips."""
    encoded = encode_pieces(
        read_table(spark, data_dir, "documents"), load_piece_model(model_path)
    )
    return encoded.select("doc_id", "piece_ids", "n_pieces", "round_trip")


def personal_data_report(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return each document's personal data spans, with counts and a digest of the regex matches.

    The tagger is trained on the ``labelled`` examples and on lines sampled from ``docs``.
    """
    tagger = fit_tagger(
        labelled.select("text", "spans").union(build_pattern_examples(docs))
    )
    summary_columns = _span_summary_columns(
        col("pattern_spans"), PATTERNS, col("personal_data")
    )
    return find_personal_data(docs, tagger).select("doc_id", *summary_columns)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and its deduplicated text's digest."""
    deduped = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's link count and component, at Jaccard >= 0.85 on 4-word shingles."""
    joined = jaccard_join(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )
    return joined.select("doc_id", "n_shingles", "component_id", "n_links")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and best match score."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    matches = col("matches")
    return flag_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size(matches).cast("long").alias("n_items"),
        array_join(matches["item_id"].cast("ARRAY<STRING>"), ",").alias("item_ids"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("best_score"),
    )
