"""Streaming aggregation of care activity statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, lit
from pyspark.sql.streaming import StreamingQuery

from careatlas.operators.cleaning import with_group
from careatlas.operators.curation import (
    normalize_activity_records,
    find_hot_facility_ids,
)
from careatlas.operators.relational import union_all
from careatlas.operators.skew import SALT_ALL_KEYS, compute_salt, salted_join
from careatlas.registry import Registry
from careatlas.schemas import FACILITY_ID
from careatlas.session import materialized
from careatlas.sources.storage import load_table
from careatlas.streaming import runtime


def _job_dir(output_dir: str) -> str:
    return f"{output_dir}/streams/care_statistics"


def start_care_statistics(
    raw_activities: DataFrame,
    registry: Registry,
    output_dir: str,
    history: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains activity counts and exact distinct facility counts per department and group.

    Streaming queries do not support distinct aggregates, and collecting the ids of each group would grow a single
    state row without bound. Instead, activities and offers (facility and group pairs) are deduplicated separately
    and then counted. The deduplication state is distributed across all partitions.

    Hot facility ids are detected from ``history``, which can be any static DataFrame of activity rows. If it is
    omitted, all keys are salted. This only affects performance.
    """
    hot_ids = SALT_ALL_KEYS if history is None else find_hot_facility_ids(history)
    facility_counts = materialized(
        registry.facilities.groupBy(FACILITY_ID, "departement").agg(
            count("*").alias("copies")
        )
    )
    records = normalize_activity_records(raw_activities)
    rules = registry.settings.activity_rules

    new_activities = with_group(records.distinct(), rules).withColumn(
        "is_offer", lit(False)
    )
    # A hot facility has many duplicates of a few offers, so deduplicate within each salt bucket first.
    salted_offers = with_group(records, rules).select(
        FACILITY_ID,
        "groupe_activites",
        compute_salt(records, FACILITY_ID, hot_ids).alias("slice"),
    )
    new_offers = (
        salted_offers.distinct()
        .drop("slice")
        .distinct()
        .withColumn("is_offer", lit(True))
    )

    statistics = (
        salted_join(
            union_all([new_activities, new_offers]),
            facility_counts,
            FACILITY_ID,
            hot=hot_ids,
        )
        .groupBy("departement", "groupe_activites")
        .agg(
            expr("sum(if(is_offer, 0, copies)) AS nb"),
            count_if("is_offer").alias("nb_etablissements"),
        )
    )
    return runtime.start_summary_stream(statistics, _job_dir(output_dir), interval)


def load_care_statistics(spark: SparkSession, output_dir: str) -> DataFrame:
    """Load the statistics as of the last completed micro-batch."""
    return load_table(spark, runtime.table_dir(_job_dir(output_dir)))
