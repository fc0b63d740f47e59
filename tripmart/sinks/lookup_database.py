"""JDBC database for the published zone lookup, registered as a second catalog.

The connection is read from the session config: ``spark.sql.catalog.lookup.url``, plus ``.user``,
``.password`` and any other JDBC option under the same prefix. Its tables are addressed as
``lookup.<schema>.<table>`` and can be joined with the trip tables in one query.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tripmart.runtime.scratch import cached, unique_name
from tripmart.runtime.session import is_local_mode
from tripmart.sinks.catalog import create_scratch_database

log = logging.getLogger(__name__)

# Catalog name and the lookup table that reports join against.
CATALOG = "lookup"
LOOKUP_TABLE = "taxi_zone_lookup"
CATALOG_SETTING = f"spark.sql.catalog.{CATALOG}"
URL_SETTING = f"{CATALOG_SETTING}.url"
MAX_CONNECTIONS = 4

_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
# Derby stores strings as CLOBs, which it can't compare, so pushdown is disabled.
_EMBEDDED_OPTIONS = {
    "url": "jdbc:derby:memory:tripmart;create=true",
    "pushDownPredicate": "false",
    "pushDownAggregate": "false",
}


def attach_catalog(spark: SparkSession) -> bool:
    """Register the ``lookup`` catalog if a database is configured, and return whether one is."""
    is_configured = spark.conf.get(URL_SETTING, None) is not None
    if is_configured:
        spark.conf.set(CATALOG_SETTING, _JDBC_CATALOG)
    return is_configured


def _configure_embedded_database(spark: SparkSession) -> None:
    # Stop Derby from writing a log file to the working directory.
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.method", null_stream_method
    )
    for option, value in _EMBEDDED_OPTIONS.items():
        spark.conf.set(f"{CATALOG_SETTING}.{option}", value)


def scratch_lookup_table(spark: SparkSession) -> str:
    """Return a lookup table name in a new namespace, isolated from any published lookup.

    If no database is configured, local mode uses an in-memory Derby database. Cluster executors
    can't access that database, so clusters fall back to the session catalog.
    """
    if not attach_catalog(spark) and is_local_mode(spark):
        _configure_embedded_database(spark)
    if attach_catalog(spark):
        namespace = f"{CATALOG}.{unique_name('tripmart')}"
        spark.sql("CREATE NAMESPACE IDENTIFIER(:name)", {"name": namespace})
    else:
        log.warning(
            "%s is not set; the lookup stays in the session's catalog", URL_SETTING
        )
        namespace, _ = create_scratch_database(spark)
    return f"{namespace}.{LOOKUP_TABLE}"


def replace_table(df: DataFrame, table_name: str) -> int:
    """Create or overwrite a table with ``df`` and return the row count.

    An existing table keeps its grants and indexes. ``df`` is materialized before the write, so an
    unreadable source leaves the table unchanged. A task lost just after its commit inserts
    duplicate rows; the call then fails and is safe to retry.
    """
    spark = df.sparkSession
    with cached(df.coalesce(MAX_CONNECTIONS)) as cached_df:
        expected_count = cached_df.count()
        if spark.catalog.tableExists(table_name):
            cached_df.select(*spark.table(table_name).columns).write.insertInto(
                table_name, overwrite=True
            )
        else:
            cached_df.writeTo(table_name).create()
    actual_count = spark.table(table_name).count()
    if actual_count != expected_count:
        raise RuntimeError(
            f"the new edition of {table_name} has {actual_count} rows, not {expected_count}"
        )
    return actual_count
