"""Tests that physical plans scale to large inputs: shuffles, broadcasts, pruning, pushdown and skew."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from careatlas import Curation
from careatlas.operators import listings, lookups, spatial, statistics
from careatlas.plans.publish import publish_registry
from careatlas.queries.catalog import QUERIES
from careatlas.schemas import EQUIPMENT
from careatlas.session import materialized
from tests.support import (
    build_curation,
    get_query_plan,
    make_equipment_differing_in_dates,
    session_conf,
    collect_tuples,
)


@pytest.mark.parametrize(
    "name",
    [
        "normalize_facility_codes",
        "fold_facility_names",
        "coerce_capacities",
        "trim_blank_to_null",
        "classify_facilities",
        "reproject_bounded",
        "curate_communes",
        "check_source_headers",
        "scan_delimited",
    ],
)
def test_row_level_queries_do_not_shuffle(spark, sample_dir, name):
    assert "Exchange" not in get_query_plan(QUERIES[name].run(spark, sample_dir))


def test_presence_counts_prune_large_extracts_to_id_column(spark, sample_dir):
    plan = get_query_plan(
        statistics.department_stats(Curation.from_parquet(spark, sample_dir))
    )
    assert (
        re.findall(r"raw_(?:equipment|activities).*ReadSchema: (\S+)", plan)
        == ["struct<nofinesset:string>"] * 2
    )


def test_region_and_group_filters_are_applied_before_shuffle(spark, sample_dir):
    listing_df = listings.list_equipment(
        Curation.from_parquet(spark, sample_dir), groupe="Cure"
    )
    stages = get_query_plan(listing_df).split("Exchange hashpartitioning")
    assert any("Filter" in stage and "raw_facilities" in stage for stage in stages)
    assert any("= Cure" in stage and "raw_equipment" in stage for stage in stages)


def test_only_bounded_tables_are_broadcast_for_large_inputs(
    spark, sample_dir, as_if_large
):
    plan = get_query_plan(Curation.from_parquet(spark, sample_dir).equipment)
    id_filter, labels = re.findall(r"BroadcastExchange.*\n(.*)", plan)
    assert "_set_bits" in id_filter and "TakeOrderedAndProject(limit=5000" in labels


def test_facilities_without_activities_are_filtered_before_shuffle(spark, as_if_large):
    facility_rows = [{"nofinesset": str(n), "departement": "31"} for n in range(50)]
    registry = build_curation(
        spark,
        facilities=facility_rows,
        activities=[{"nofinesset": "7"}, {"nofinesset": "99"}, {}],
    )
    activities_df = registry.with_stored_facilities(
        materialized(registry.facilities)
    ).activities
    assert re.search(
        r"Exchange hashpartitioning.*\n.*rslongue.*\n.*_set_bits",
        get_query_plan(activities_df),
    )
    assert collect_tuples(activities_df, "nofinesset") == [("000000007",)]


def test_equipment_differing_only_in_dates_does_not_skew_partitions(spark, as_if_large):
    registry = build_curation(
        spark, facilities=[{"nofinesset": "310000001", "departement": "31"}]
    )
    with session_conf(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        curated_df = registry.with_extract(
            EQUIPMENT, make_equipment_differing_in_dates(spark, 4000)
        ).equipment
        partition_sizes = [
            size
            for (size,) in collect_tuples(
                curated_df.groupBy(spark_partition_id()).count(), "count"
            )
        ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 4000 / 6


def test_radius_join_on_clustered_points_does_not_skew_partitions(spark, as_if_large):
    origin_df = spark.range(1).selectExpr(
        "id AS origin", "43.6D + id AS origin_latitude", "1.4D AS origin_longitude"
    )
    points_df = spark.range(4000).selectExpr(
        "43.6D + id / 1e7 AS latitude", "1.4D AS longitude"
    )
    with session_conf(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        pairs_df = spatial.join_within_radius(origin_df, points_df, 10)
        partition_sizes = [
            size
            for (size,) in collect_tuples(
                pairs_df.groupBy(spark_partition_id()).count(), "count"
            )
        ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 4000 / 6


def test_published_statistics_prune_partitions_and_compute_totals_without_joins(
    spark, awkward_dir, output_dir
):
    registry = publish_registry(Curation.from_parquet(spark, awkward_dir), output_dir)
    plan = get_query_plan(statistics.department_stats(registry, "31"))
    pruned_tables = re.findall(r"/(\w+)\], PartitionFilters: \[[^]]*= 31", plan)
    assert sorted(pruned_tables) == ["activites", "equipements", "etablissements"]
    for compute_totals in (
        statistics.region_stats,
        statistics.department_capacity_stats,
        statistics.territory_rollup,
    ):
        assert "Join" not in get_query_plan(compute_totals(registry))


def test_published_table_reads_use_partition_pruning_and_predicate_pushdown(
    spark, awkward_dir, output_dir
):
    registry = publish_registry(Curation.from_parquet(spark, awkward_dir), output_dir)
    plan = get_query_plan(
        listings.list_facilities(registry, departement="9", groupe="Autres")
    )
    assert re.search(
        r"PartitionFilters: \[.*= 09\)\], PushedFilters: \[.*EqualTo\(groupe,Autres\)",
        plan,
    )
    assert "TakeOrderedAndProject" in plan
    plan = get_query_plan(
        lookups.lookup_equipment(registry, lookups.create_id_df(spark, "90000010"))
    )
    assert "EqualTo(nofinesset,090000010)" in plan
    assert "Exchange" not in plan
