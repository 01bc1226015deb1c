"""Jobs that apply updates to stored tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from careatlas.operators import changes
from careatlas.operators.relational import union_with_label
from careatlas.plans.publish import publish_registry
from careatlas.plans.reports import save_report
from careatlas.regions import OCCITANIE, Region
from careatlas.registry import Curation, Registry, StoredRegistry, amendments_dir
from careatlas.schemas import EXPORTED_TABLES, FACILITIES
from careatlas.session import run_concurrently
from careatlas.sources.published import CORRECTED_DEPARTMENTS_SUBDIR
from careatlas.sources.storage import load_table, save_table


def facility_state_dir(output_dir: str) -> str:
    return f"{output_dir}/facility_state"


def department_dir(spark: SparkSession, output_dir: str) -> str:
    return f"{amendments_dir(spark, output_dir)}/{CORRECTED_DEPARTMENTS_SUBDIR}"


def store_facility_extract(raw_facilities_df: DataFrame, output_dir: str) -> None:
    """Initialize the stored facility table from an extract, overwriting any existing state."""
    save_table(
        changes.build_initial_state(raw_facilities_df), facility_state_dir(output_dir)
    )


def merge_facility_updates(updates_df: DataFrame, output_dir: str) -> DataFrame:
    """Merge updates into the stored facility table, report rejected updates and return the open facilities."""
    spark = updates_df.sparkSession
    folder = facility_state_dir(output_dir)
    merged_df = changes.merged_state(load_table(spark, folder), updates_df)
    rejected_df = changes.get_rejected_updates(
        updates_df, changes.FACILITY_UPDATE_REQUIRED_COLUMNS
    )
    save_rejected = partial(
        save_report, rejected_df, output_dir, "rejected_facility_updates"
    )
    state_df, _ = run_concurrently(
        spark, [partial(save_table, merged_df, folder), save_rejected]
    )
    return changes.get_open_facilities(state_df)


def store_departments(departments_df: DataFrame, output_dir: str) -> None:
    """Initialize the stored department table, overwriting any existing data."""
    save_table(
        departments_df.coalesce(1),
        department_dir(departments_df.sparkSession, output_dir),
    )


def upsert_departments(
    updates_df: DataFrame, output_dir: str, region: Region = OCCITANIE
) -> DataFrame:
    """Upsert stored departments by code, report rejected updates and return the updated table.

    If ``output_dir`` has a published registry, its department table is updated, which immediately affects its statistics.
    """
    spark = updates_df.sparkSession
    folder = department_dir(spark, output_dir)
    is_published = amendments_dir(spark, output_dir) != output_dir
    stored_df = (
        StoredRegistry.open(spark, output_dir).departments
        if is_published
        else load_table(spark, folder)
    )
    upserted_df = changes.upserted_departments(stored_df, updates_df, region)
    rejected_df = changes.get_rejected_updates(
        updates_df, changes.DEPARTMENT_UPDATE_REQUIRED_COLUMNS
    )
    save_rejected = partial(
        save_report, rejected_df, output_dir, "rejected_department_updates"
    )
    departments_df, _ = run_concurrently(
        spark, [partial(save_table, upserted_df, folder), save_rejected]
    )
    return departments_df


def refresh_registry(
    curation: Curation, updates_df: DataFrame, output_dir: str
) -> StoredRegistry:
    """Apply ``updates_df`` to the facility extract and fully rebuild the published registry from the result."""
    state_df = changes.merged_state(
        changes.build_initial_state(curation.extract(FACILITIES)), updates_df
    )
    return publish_registry(
        curation.with_extract(FACILITIES, changes.get_open_facilities(state_df)),
        output_dir,
    )


def compare_publications(before: Registry, after: Registry) -> DataFrame:
    """Compare row counts per table and department between two publications. Missing counts are 0."""

    def select_departments(registry: Registry) -> DataFrame:
        return union_with_label(
            {t.name: registry.table(t).select("departement") for t in EXPORTED_TABLES},
            "table_name",
        )

    combined_df = union_with_label(
        {"before": select_departments(before), "after": select_departments(after)},
        "publication",
    )
    return combined_df.groupBy("table_name", "departement").agg(
        *[
            count_if(col("publication") == label).alias(f"rows_{label}")
            for label in ("before", "after")
        ]
    )
