"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes a Spark session, the previous stage's output, and the data directory containing
the labels and benchmark tables. All stages but the last return the ``documents`` schema and drop
any extra columns. Null text is treated as empty, ids may be null or duplicated, and empty input
produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tripmart.llm.batches import set_default_batch_size
from tripmart.llm.decontamination import drop_contaminated
from tripmart.llm.jaccard_join import drop_near_duplicates
from tripmart.llm.line_dedup import dedup_lines
from tripmart.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    held_out,
)
from tripmart.llm.sentence_pieces import encode_pieces, load_piece_model
from tripmart.llm.tables import DOCUMENT_COLUMNS, read_table
from tripmart.runtime.scratch import IterationCheckpoint
from tripmart.runtime.session import build_session


def _select_document_columns(docs: DataFrame) -> DataFrame:
    set_default_batch_size(docs.sparkSession)
    return docs.select(*DOCUMENT_COLUMNS)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on labels outside the holdout set."""
    model = fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out())
    )
    return drop_low_quality(_select_document_columns(docs), model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each duplicate line in its first document, dropping documents that become blank."""
    deduped = dedup_lines(_select_document_columns(docs))
    not_emptied = (col("n_dropped") == 0) | col("text").rlike(r"\S")
    result = deduped.filter(not_emptied).withColumn(
        "n_chars", length("text").cast("long")
    )
    return result.select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(
        _select_document_columns(docs), shingle_words=5, threshold=0.8
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited copy of a benchmark item."""
    return drop_contaminated(
        _select_document_columns(docs), read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids, verified by round-trip decoding."""
    return encode_pieces(_select_document_columns(docs), load_piece_model()).drop(
        "text"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint("corpus")
    for _, stage in STAGES:
        docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data-dir", required=True)
    parser.add_argument(
        "--output", required=True, help="a folder that doesn't exist yet"
    )
    args = parser.parse_args(argv)
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
