"""Consolidation job: build a deduplicated registry in which facility ids are unique and joins do not fan out."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, expr

from careatlas.operators import consolidation, quality
from careatlas.operators.curation import curate_facilities
from careatlas.operators.relational import union_with_label
from careatlas.plans.prepare import Extracts, open_extracts
from careatlas.plans.publish import publish_registry
from careatlas.plans.reports import save_report
from careatlas.registry import Curation, Registry, StoredRegistry
from careatlas.schemas import (
    ACTIVITY_TABLE,
    EQUIPMENT_TABLE,
    FACILITIES,
    FACILITY_TABLE,
)
from careatlas.session import materialized, run_concurrently
from careatlas.settings import DEFAULT_SETTINGS, Settings


def consolidate_extracts(
    spark: SparkSession,
    extracts: Extracts,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> StoredRegistry:
    """Run ``consolidate_registry`` on the four delimited extracts."""
    return consolidate_registry(
        open_extracts(spark, extracts, settings, output_dir), output_dir
    )


def consolidate_registry(curation: Curation, output_dir: str) -> StoredRegistry:
    """Rebuild the published registry from the latest record of each facility and one row per commune.

    Discarded facility rows are written to the ``set_aside_facilities`` report. Key constraints are checked on the
    written tables, and the new version is committed only if all checks pass.
    """
    raw_facilities_df = curation.extract(FACILITIES)
    deduplicated_dfs = consolidation.get_latest_facility_records(
        raw_facilities_df
    ), consolidation.deduplicate_communes(curation.communes)
    latest_df, communes_df = run_concurrently(
        curation.spark, [partial(materialized, df) for df in deduplicated_dfs]
    )
    consolidated = curation.with_stored_facilities(
        curate_facilities(latest_df, communes_df, curation.settings)
    )
    discarded_df = consolidation.get_discarded_records(raw_facilities_df, latest_df)
    published, _ = run_concurrently(
        curation.spark,
        [
            partial(
                publish_registry,
                consolidated,
                output_dir,
                verify=partial(verify_keys, output_dir=output_dir),
            ),
            partial(save_report, discarded_df, output_dir, "set_aside_facilities"),
        ],
    )
    return published


def verify_keys(registry: Registry, output_dir: str) -> None:
    """Write primary and foreign key violation counts to ``key_violations``; raise ``ValueError`` on any violation."""
    violations = {
        FACILITY_TABLE.name: quality.find_primary_key_violations(
            registry.facilities
        ).select("nb_violations")
    }
    for table in (EQUIPMENT_TABLE, ACTIVITY_TABLE):
        orphans_df = quality.find_foreign_key_violations(
            registry.facilities, {table.name: registry.table(table)}
        )
        violations[table.name] = orphans_df.select(col("nb").alias("nb_violations"))
    total = expr("coalesce(sum(nb_violations), 0) AS nb_violations")
    totals_df = union_with_label(
        {name: df.agg(total) for name, df in violations.items()}, "table_name"
    )
    failures = (
        save_report(totals_df, output_dir, "key_violations")
        .filter("nb_violations > 0")
        .collect()
    )
    if failures:
        raise ValueError(
            f"rows break the key of {', '.join(sorted(row.table_name for row in failures))}"
        )
