"""File stream readers and the streaming job runner."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tripmart.runtime.session import with_session_conf
from tripmart.schemas import PICKUP, TRIPS

_POLL_SECONDS = 0.05


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Build a stream reader that processes every new file, oldest first.

    By default Spark skips files over a week older than the newest one, which would exclude
    archived files moved into the input directory.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_trip_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream trips from Parquet files in ``input_dir``, dropping rows with a null pickup time."""
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(TRIPS)
        .parquet(input_dir)
        .dropna(subset=PICKUP)
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch writer and a ``read`` function for current results.

    The checkpoint and output tables must stay in sync, so they share one ``path``. After a
    restart, Spark may replay the last batch with the same ID, so ``write_batch`` must be
    idempotent.

    ``state_partitions`` defaults to the session's shuffle partition count. The checkpoint
    permanently fixes this value on the first run.
    """

    path: str
    rows: DataFrame
    write_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    output_mode: str = "append"
    state_partitions: int | None = None

    def _start(self, **trigger_options: str | bool) -> StreamingQuery:
        stream_df = self.rows
        if self.state_partitions:
            stream_df = with_session_conf(
                stream_df, "spark.sql.shuffle.partitions", str(self.state_partitions)
            )
        return (
            stream_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self.write_batch)
            .trigger(**trigger_options)
            .start()
        )

    def start(self, every: str) -> StreamingQuery:
        """Start or resume the job with a processing-time trigger interval such as ``5 minutes``."""
        return self._start(processingTime=every)

    def take_one_batch(self) -> None:
        """Process one micro-batch of pending files, then stop."""
        query = self.start(every="1 day")
        try:
            while query.lastProgress is None and not query.awaitTermination(
                _POLL_SECONDS
            ):
                continue
        finally:
            query.stop()

    def catch_up(self) -> None:
        """Process everything that has arrived since the last run, then stop."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
