"""Shared file source, state store and trigger setup for the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from careatlas.sources.published import STREAM_TABLE_SUBDIR
from careatlas.sources.storage import VersionedFolder

# These jobs accept arbitrarily late data, so there is no watermark and the unbounded state must be kept on disk.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Readers of a summary must finish within this many micro-batches, after which their version is deleted.
_SUMMARY_VERSIONS_TO_KEEP = 10


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files arriving in ``input_dir``."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return (
        spark.readStream.schema(schema).options(**rate_limit_options).parquet(input_dir)
    )


def table_dir(job_dir: str) -> str:
    return f"{job_dir}/{STREAM_TABLE_SUBDIR}"


@contextmanager
def _with_default_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the entries of ``conf`` that are not already set on the session."""
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    spark: SparkSession, writer: DataStreamWriter, job_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``. Without an interval, it processes available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _with_default_conf(spark, STATE_STORE_CONF):
        return (
            writer.option("checkpointLocation", f"{job_dir}/progress")
            .trigger(**trigger)
            .start()
        )


def start_summary_stream(
    summary: DataFrame, job_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that writes a full snapshot of a small streaming aggregate after each micro-batch.

    The counts are held in the query state and the table is only a copy, so a replayed batch is not double-counted.
    """
    table = VersionedFolder(
        summary.sparkSession, table_dir(job_dir), keep=_SUMMARY_VERSIONS_TO_KEEP
    )

    def write_snapshot(batch_df: DataFrame, _batch_id: int) -> None:
        with table.new_version() as version:
            batch_df.write.parquet(version.path)

    writer = summary.writeStream.outputMode("complete").foreachBatch(write_snapshot)
    return start(summary.sparkSession, writer, job_dir, interval)
