"""Tests that each query matches its reference SQL, if any, without cross joins or Python UDFs."""

from __future__ import annotations

import re

import pytest

from careatlas.queries.catalog import QUERIES
from tests.support import assert_same_table, get_query_plan, run_sql

WITH_SQL = [name for name, query in QUERIES.items() if query.sql]

ORDERED_QUERIES = {
    "activity_group_stats",
    "build_departments",
    "commune_stats",
    "commune_stats_compat",
    "department_capacity_stats",
    "department_capacity_stats_compat",
    "department_stats",
    "department_stats_compat",
    "equipment_group_stats",
    "facility_density",
    "top_activity_groups",
    "top_activity_labels",
}


def assert_query_matches_sql(spark, name, data_dir):
    query = QUERIES[name]
    result_df = query.run(spark, data_dir)
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(result_df)
    )
    assert_same_table(
        result_df.toArrow(), run_sql(query.sql, data_dir), name in ORDERED_QUERIES
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_input_plans(
    spark, awkward_dir, as_if_large, name
):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    if name in WITH_SQL:
        assert_query_matches_sql(spark, name, empty_dir)
    else:
        assert QUERIES[name].run(spark, empty_dir).isEmpty()
