"""Data quality checks on published tables. Failures are reported but never fail the job."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from careatlas.functions.numbers import rounded_ratio
from careatlas.operators.relational import union_with_label, union_all
from careatlas.operators.statistics import get_most_frequent_values
from careatlas.plans.reports import save_report
from careatlas.regions import OCCITANIE, Region
from careatlas.registry import Registry, registry_dir
from careatlas.schemas import (
    ACTIVITY_TABLE,
    DEPARTMENT_TABLE,
    EQUIPMENT_TABLE,
    FACILITY_ID,
    FACILITY_TABLE,
)
from careatlas.session import SPARK_ERRORS, checkpoint_to_shared_dir, run_concurrently
from careatlas.sources.storage import StoragePath, VersionedFolder
from careatlas.sources.tables import create_literal_table

log = logging.getLogger(__name__)

_VALIDATION_RESULT_SCHEMA = (
    "check_name string, item string, label string, value double, error string"
)
_NUM_TOP_GROUPS = 5


def _aggregate_overall(df: DataFrame, agg_expr: Column) -> DataFrame:
    return df.agg(lit("all").alias("item"), agg_expr.alias("value"))


def _count_by_department(registry: Registry) -> DataFrame:
    by_department = registry.facilities.groupBy(col("departement").alias("item"))
    return by_department.agg(
        F.min("libdepartement").alias("label"), count("*").alias("value")
    )


def _count_top_groups(df: DataFrame, column: str) -> DataFrame:
    return get_most_frequent_values(df, column, _NUM_TOP_GROUPS).toDF("item", "value")


VALIDATIONS: dict[str, Callable[[Registry], DataFrame]] = {
    "facility_count": lambda r: _aggregate_overall(r.facilities, count("*")),
    "facilities_by_department": _count_by_department,
    "facilities_with_care": lambda r: _aggregate_overall(
        r.activities, count_distinct(FACILITY_ID)
    ),
    "top_equipment_groups": lambda r: _count_top_groups(
        r.equipment, "groupe_equipement"
    ),
    "top_activity_groups": lambda r: _count_top_groups(
        r.activities, "groupe_activites"
    ),
    "geolocation_rate": lambda r: _aggregate_overall(
        r.facilities, rounded_ratio(count("latitude"), count("*"), 100, 1)
    ),
}


def validate_registry(registry: Registry, output_dir: str) -> DataFrame:
    """Run the validation queries, write their report and return ``(check_name, item, label, value)``.

    A failed query is logged and recorded in the report with its ``error``; the remaining queries still run.
    """
    spark = registry.spark

    def run_check(name: str) -> DataFrame:
        try:
            return checkpoint_to_shared_dir(
                VALIDATIONS[name](registry).withColumn("check_name", lit(name))
            )
        except SPARK_ERRORS as error:
            log.error("validation %s failed: %s", name, error)
            return create_literal_table(
                spark, [(name, None, None, None, str(error))], _VALIDATION_RESULT_SCHEMA
            )

    result_dfs = run_concurrently(
        spark, [partial(run_check, name) for name in VALIDATIONS]
    )
    report_df = union_all(
        [create_literal_table(spark, [], _VALIDATION_RESULT_SCHEMA), *result_dfs]
    ).coalesce(1)
    return (
        save_report(report_df, output_dir, "validation")
        .filter(col("error").isNull())
        .drop("error")
    )


@dataclass(frozen=True)
class TableExpectation:
    """Required columns and row count bounds for a published table."""

    columns: tuple[str, ...] = ()
    min_rows: int = 0
    max_rows: int | None = None


def get_table_expectations(region: Region) -> dict[str, TableExpectation]:
    """Return the expectations for a region's published tables, keyed by table name."""
    num_departments = len(region.departments)
    return {
        FACILITY_TABLE.name: TableExpectation(("latitude", "longitude"), min_rows=1),
        EQUIPMENT_TABLE.name: TableExpectation(("groupe_equipement",)),
        ACTIVITY_TABLE.name: TableExpectation(("groupe_activites",)),
        DEPARTMENT_TABLE.name: TableExpectation(
            min_rows=num_departments, max_rows=num_departments
        ),
    }


def check_table_expectations(
    spark: SparkSession, output_dir: str, region: Region = OCCITANIE
) -> DataFrame:
    """Return the presence, row count, missing required columns and pass/fail status of each expected table."""
    version = next(VersionedFolder(spark, registry_dir(output_dir)).versions(), None)
    results = {
        name: _evaluate_expectation(
            spark, version / name if version else None, expectation
        )
        for name, expectation in get_table_expectations(region).items()
    }
    return union_with_label(results, "table_name")


def _evaluate_expectation(
    spark: SparkSession, folder: StoragePath | None, expectation: TableExpectation
) -> DataFrame:
    table_exists = folder is not None and folder.exists()
    if table_exists:
        # Infer the schema so that the check uses the columns actually present in the files.
        stored_df = spark.read.parquet(folder.path)
        columns = stored_df.columns
        row_count_df = stored_df.agg(count("*").alias("nb_rows"))
    else:
        columns = []
        row_count_df = create_literal_table(spark, [(None,)], "nb_rows long")
    missing_columns = sorted(set(expectation.columns) - set(columns))
    passed = lit(table_exists and not missing_columns) & (
        col("nb_rows") >= expectation.min_rows
    )
    if expectation.max_rows is not None:
        passed &= col("nb_rows") <= expectation.max_rows
    return row_count_df.select(
        lit(table_exists).alias("present"),
        "nb_rows",
        lit(missing_columns).cast("array<string>").alias("missing_columns"),
        passed.alias("passed"),
    )
