"""Streaming curation of equipment rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from careatlas.functions.codes import pad_id
from careatlas.operators.cleaning import classify_common_labels
from careatlas.operators.curation import curate_equipment, find_hot_facility_ids
from careatlas.operators.skew import SALT_ALL_KEYS, is_small, apply_bloom_filter
from careatlas.registry import Registry, amendments_dir
from careatlas.schemas import EQUIPMENT_TABLE, FACILITY_ID
from careatlas.session import materialized
from careatlas.sources.published import EQUIPMENT_STREAM_SUBDIR, read_published
from careatlas.sources.storage import StoragePath
from careatlas.streaming import runtime


def _job_dir(spark: SparkSession, output_dir: str) -> str:
    return f"{amendments_dir(spark, output_dir)}/{EQUIPMENT_STREAM_SUBDIR}"


def start_equipment_curation(
    raw_equipment: DataFrame,
    registry: Registry,
    output_dir: str,
    history: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that curates new equipment rows against the registry's facilities and appends them exactly once.

    If a registry is published in ``output_dir``, the rows are added to its equipment table and its statistics reflect
    each micro-batch. A later build supersedes these rows and its stream starts from a new checkpoint, so feed that
    stream only rows that arrived after the build.

    The query reuses the batch plan, whose ``distinct`` keeps every row seen in streaming state. A stream cannot be
    sampled, so hot facility ids and common labels come from ``history``, which can be any static DataFrame of
    equipment rows. If it is omitted, all keys are salted. This only affects performance.
    """
    spark = raw_equipment.sparkSession
    rules = registry.settings.equipment_rules
    facilities = materialized(registry.facilities)
    hot_ids = SALT_ALL_KEYS
    known_labels = None
    if history is not None:
        hot_ids = find_hot_facility_ids(history)
        known_labels = materialized(classify_common_labels(history, rules))
    if is_small(facilities):
        facilities, hot_ids = broadcast(facilities), {}
    else:
        raw_equipment = apply_bloom_filter(
            raw_equipment, pad_id(FACILITY_ID), facilities.select(FACILITY_ID)
        )
        # Force a sort-merge join. Otherwise Spark estimates the micro-batch size from its compressed files
        # and broadcasts it through the driver.
        facilities = facilities.hint("merge")
    curated = curate_equipment(raw_equipment, facilities, hot_ids, rules, known_labels)

    job_dir = _job_dir(spark, output_dir)
    writer = (
        curated.writeStream.format("parquet")
        .partitionBy("departement")
        .option("path", runtime.table_dir(job_dir))
    )
    return runtime.start(spark, writer, job_dir, interval)


def load_streamed_equipment(spark: SparkSession, output_dir: str) -> DataFrame:
    """Load the equipment rows from all completed micro-batches."""
    return read_published(
        StoragePath(spark, runtime.table_dir(_job_dir(spark, output_dir))),
        EQUIPMENT_TABLE.schema,
    )
