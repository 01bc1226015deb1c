"""Streaming audit of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from careatlas.operators.landing import audit_status, compute_file_stats
from careatlas.sources.storage import load_table
from careatlas.streaming import runtime

_SECONDS_PER_DAY = 86_400


def _job_dir(output_dir: str) -> str:
    return f"{output_dir}/streams/delivery_audit"


def aggregate_daily_deliveries(
    landed_files: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Count files, late files and bytes per UTC day, source and status, regardless of the session time zone."""
    utc_date = date_from_unix_date(
        floor(unix_seconds("landed_at") / _SECONDS_PER_DAY).cast("int")
    )
    return (
        compute_file_stats(landed_files)
        .join(manifest.select("file_id", "due_at", "min_rows"), "file_id", "left")
        .groupBy(utc_date.alias("landed_day"), "source", audit_status().alias("status"))
        .agg(
            count("*").alias("nb_files"),
            count_if(col("landed_at") > col("due_at")).alias("nb_late"),
            F.sum("nb_bytes").alias("nb_bytes"),
        )
    )


def start_delivery_audit(
    landed_files: DataFrame,
    manifest: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the result of ``aggregate_daily_deliveries``.

    State is only a few rows per day, so no watermark is needed and late files are never dropped.
    """
    return runtime.start_summary_stream(
        aggregate_daily_deliveries(landed_files, manifest),
        _job_dir(output_dir),
        interval,
    )


def load_delivery_audit(spark: SparkSession, output_dir: str) -> DataFrame:
    """Load the daily delivery aggregates as of the last completed micro-batch."""
    return load_table(spark, runtime.table_dir(_job_dir(output_dir)))
