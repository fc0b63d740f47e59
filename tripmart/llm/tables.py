"""Read corpus tables from a data directory with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<DOUBLE>, label BIGINT",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, widening narrower numeric types such as float embeddings."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
