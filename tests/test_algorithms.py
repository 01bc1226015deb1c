"""Test the distributed algorithms against brute-force implementations on skewed inputs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from careatlas.operators import graphs, spatial
from careatlas.operators.listings import MAX_SHALLOW_OFFSET, Page, paginate
from careatlas.operators.ordering import with_previous
from careatlas.operators.skew import (
    SALT_ALL_KEYS,
    repartition_small_scan,
    detect_hot_keys,
    lookup_join,
    apply_bloom_filter,
    salted_join,
)
from careatlas.session import materialized
from careatlas.sources.tables import create_literal_table
from tests.support import bag, session_conf, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0 and a third have a null key."""
    return spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id AS payload"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_and_lookup_joins_match_plain_join(spark, skewed, as_if_large, how):
    right_df = spark.range(200).selectExpr("id % 100 AS key", "id AS other")
    assert set(detect_hot_keys(skewed, col("key"))) == {0, None}
    expected = bag(skewed.join(right_df, "key", how))
    assert bag(salted_join(skewed, right_df, "key", how)) == expected
    assert bag(salted_join(skewed, right_df, "key", how, SALT_ALL_KEYS)) == expected
    assert bag(lookup_join(skewed, right_df, ["key"], how)) == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = apply_bloom_filter(
        spark.range(400_000), col("id"), spark.range(0, 400_000, 2).toDF("wanted")
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 2 = 0)", "count_if(id % 2 = 1)"
    ).first()
    assert true_positives == 200_000 and false_positives < 200


def test_salted_join_splits_hot_keys_across_partitions(spark, skewed, as_if_large):
    conf = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    with session_conf(spark, conf):
        joined_df = salted_join(skewed, spark.range(3000).toDF("key"), "key", "left")
        partition_sizes = collect_tuples(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes)[0] < 3000 / 8


def test_scan_is_repartitioned_only_when_it_has_too_few_files(spark, as_if_large):
    num_cores = spark.sparkContext.defaultParallelism
    single_file_df, file_per_core_df = (
        materialized(spark.range(100, numPartitions=count)) for count in (1, num_cores)
    )
    assert (
        repartition_small_scan(single_file_df)
        .select(spark_partition_id())
        .distinct()
        .count()
        == num_cores
    )
    assert repartition_small_scan(file_per_core_df) is file_per_core_df


def test_with_previous_carries_values_across_block_boundaries(spark, either_size):
    rng = random.Random(0)
    rows = [
        (rng.choice("aaaabc"), time, time if rng.random() < 0.03 else None)
        for time in range(900)
    ]
    last_value_by_group, expected = {}, []
    for group, time, value in rows:
        expected.append((group, time, value, last_value_by_group.get(group)))
        if value is not None:
            last_value_by_group[group] = value
    df = create_literal_table(
        spark, rng.sample(rows, len(rows)), "kind string, time long, value long"
    )
    assert bag(with_previous(df, "previous", "value", ["kind"], ["time"])) == bag(
        expected
    )


@pytest.mark.parametrize(
    "offset", [0, 3990, MAX_SHALLOW_OFFSET, MAX_SHALLOW_OFFSET + 1, 11_900, 12_000]
)
def test_paginate_returns_sorted_slice_at_any_offset(spark, offset):
    values = [(0, 0) if n % 3 == 0 else (n % 7, n % 1013) for n in range(12_000)]
    df = create_literal_table(spark, values, "a int, b int").repartition(3)
    expected = [(position, *row) for position, row in enumerate(sorted(values), 1)][
        offset : offset + 1000
    ]
    assert collect_tuples(paginate(df, ["a"], Page(1000, offset))) == expected


def haversine_km(a, b):
    (lat1, lon1), (lat2, lon2) = map(math.radians, a), map(math.radians, b)
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(haversine))


@pytest.fixture(scope="module")
def places():
    """Return origins and points covering dense and sparse areas, duplicate coordinates, a pole and the antimeridian."""
    rng = random.Random(0)

    def sample_points(latitude, longitude, stddev, count):
        return [
            (rng.gauss(latitude, stddev), rng.gauss(longitude, stddev))
            for _ in range(count)
        ]

    edge_cases = [(89.99, 10.0), (89.99, -170.0), (0.0, 179.99), (0.01, -179.99)]
    origins = (
        sample_points(43.6, 1.4, 0.05, 40)
        + sample_points(44, 2, 1, 80)
        + edge_cases[::2]
        + [(-30.0, 100.0), (45.0, 3.0)]
    )
    points = (
        sample_points(43.6, 1.4, 0.002, 700)
        + sample_points(44, 2, 1, 600)
        + edge_cases[1::2]
        + [(45.0, 3.0)] * 700
    )
    return origins, points


def make_spatial_tables(spark, origins, points):
    def create_indexed_df(coordinates, schema):
        return create_literal_table(
            spark, [(n, *point) for n, point in enumerate(coordinates)], schema
        )

    return (
        create_indexed_df(
            origins, "origin int, origin_latitude double, origin_longitude double"
        ),
        create_indexed_df(points, "id int, latitude double, longitude double"),
    )


def test_radius_join_matches_brute_force(spark, places):
    origins, points = places
    expected = [
        (i, j)
        for i, a in enumerate(origins)
        for j, b in enumerate(points)
        if haversine_km(a, b) <= 10
    ]
    assert bag(
        spatial.join_within_radius(*make_spatial_tables(spark, origins, points), 10),
        "origin",
        "id",
    ) == bag(expected)


@pytest.mark.parametrize("nb_points", [1, 700, None])
def test_nearest_points_match_brute_force(spark, places, nb_points):
    origins, points = places[0], places[1][:nb_points]
    expected_nearest = [
        min((haversine_km(origin, point), n) for n, point in enumerate(points))
        for origin in origins
    ]
    nearest_df = spatial.find_nearest_points(
        *make_spatial_tables(spark, origins, points), "id"
    ).orderBy("origin")
    assert collect_tuples(nearest_df) == [
        (origin, n, pytest.approx(km))
        for origin, (km, n) in enumerate(expected_nearest)
    ]


def test_nearest_point_is_null_when_there_are_no_points(spark):
    assert collect_tuples(
        spatial.find_nearest_points(
            *make_spatial_tables(spark, [(43.0, 1.0)], []), "id"
        )
    ) == [(0, None, None)]


def test_resolve_chains_finds_terminal_nodes_and_excludes_cycles(spark):
    chain = [(n, n - 1, n == 1) for n in range(1, 71)]
    cycle_with_tail = [
        (100, 101, False),
        (101, 102, False),
        (102, 100, False),
        (103, 100, False),
    ]
    edges_df = create_literal_table(
        spark,
        [*chain, *cycle_with_tail, (200, 201, False)],
        "node int, target int, arrived boolean",
    )
    assert bag(graphs.resolve_chains(edges_df)) == bag((n, 0, n) for n in range(1, 71))


def test_connected_components_of_path_star_and_cycle_graphs(spark, either_size):
    path_edges = [(n, n + 1) for n in range(299)]
    star_edges = [(1000, n) for n in range(1001, 1300)] * 2
    cycle_edges = [(2000, 2001), (2001, 2002), (2002, 2000), (2002, 2002)]
    components_df = graphs.connected_components(
        create_literal_table(
            spark, path_edges + star_edges + cycle_edges, "left int, right int"
        )
    )
    summary_df = components_df.groupBy("component").agg(
        F.min("node").alias("least"), F.count("*").alias("nb")
    )
    assert bag(summary_df, "least", "nb") == [(0, 300), (1000, 300), (2000, 3)]
