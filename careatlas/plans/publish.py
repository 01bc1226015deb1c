"""Publish a registry as Parquet tables: a single region in ``registry``, the whole country in ``regions``.

All tables in a publication are committed atomically and fully replace the previous version.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from careatlas.operators.curation import (
    curate_all_facilities,
    map_departments_to_regions,
)
from careatlas.operators.quality import profile_columns
from careatlas.operators.relational import union_with_label, union_all
from careatlas.operators.skew import broadcast_if_small
from careatlas.registry import Curation, Registry, StoredRegistry, registry_dir
from careatlas.schemas import (
    ACTIVITY_TABLE,
    COMMUNES,
    EQUIPMENT_TABLE,
    EXPORTED_TABLES,
    FACILITIES,
    FACILITY_TABLE,
    PUBLISHED_TABLES,
    Table,
)
from careatlas.session import run_concurrently
from careatlas.sources.published import (
    read_published,
    get_stored_columns,
    write_published,
)
from careatlas.sources.storage import StoragePath, VersionedFolder

log = logging.getLogger(__name__)

REGION_CODE = "reg_code"


def _write_tables(
    registry: Registry,
    tables: Sequence[Table],
    version: StoragePath,
    partition_column: str,
) -> None:
    def write_table(source_registry: Registry, table: Table) -> None:
        write_published(
            source_registry.table(table), version / table.name, partition_column
        )

    if isinstance(registry, Curation) and FACILITY_TABLE in tables:
        # Join the child tables against the written facility table to avoid recomputing it.
        write_table(registry, FACILITY_TABLE)
        stored_facilities_df = read_published(
            version / FACILITY_TABLE.name, registry.facilities.schema
        )
        registry = registry.with_stored_facilities(stored_facilities_df)
        tables = [table for table in tables if table != FACILITY_TABLE]
    run_concurrently(
        registry.spark, [partial(write_table, registry, table) for table in tables]
    )


def publish_registry(
    registry: Registry,
    output_dir: str,
    tables: Sequence[Table] = PUBLISHED_TABLES,
    verify: Callable[[StoredRegistry], None] | None = None,
) -> StoredRegistry:
    """Replace the published registry, partitioning the three large tables by department.

    ``verify`` runs on the written tables before the commit and can abort it by raising an exception.
    """
    with VersionedFolder(
        registry.spark, registry_dir(output_dir)
    ).new_version() as version:
        _write_tables(registry, tables, version, "departement")
        if verify is not None:
            verify(StoredRegistry.of_version(version, registry.settings))
    log.info("published %s", version.path)
    return StoredRegistry.open(registry.spark, output_dir, registry.settings)


def summarize_tables(registry: Registry) -> DataFrame:
    """Count the rows, distinct keys and distinct departments in each table."""

    def summarize_table(table: Table) -> DataFrame:
        return registry.table(table).agg(
            count("*").alias("nb_rows"),
            count_distinct(table.key).alias("nb_keys"),
            count_distinct(table.department_column).alias("nb_departements"),
        )

    return union_with_label(
        {table.name: summarize_table(table) for table in PUBLISHED_TABLES}, "table_name"
    )


def build_column_inventory(spark: SparkSession, output_dir: str) -> DataFrame:
    """Profile each schema column of the three large tables, including whether it is present in the publication."""
    version = VersionedFolder(spark, registry_dir(output_dir)).current()
    published = StoredRegistry.of_version(version)

    def profile_table(table: Table) -> DataFrame:
        present_columns = set(get_stored_columns(version / table.name)) & set(
            table.columns
        )
        return profile_columns(
            published.table(table).select(*sorted(present_columns)), table.columns
        )

    return union_with_label(
        {table.name: profile_table(table) for table in EXPORTED_TABLES}, "table_name"
    )


def publish_all_regions(curation: Curation, output_dir: str) -> None:
    """Curate the whole country in one pass and publish three tables partitioned by region.

    The department-to-region mapping comes from the commune extract.
    """
    facilities_df = curate_all_facilities(
        curation.extract(FACILITIES), curation.communes, curation.settings
    )
    with_region_df = facilities_df.join(
        broadcast_if_small(map_departments_to_regions(curation.extract(COMMUNES))),
        "departement",
    )
    national_curation = curation.with_stored_facilities(
        with_region_df.select(*FACILITY_TABLE.columns, REGION_CODE)
    )
    with VersionedFolder(
        curation.spark, f"{output_dir}/regions"
    ).new_version() as version:
        _write_tables(national_curation, EXPORTED_TABLES, version, REGION_CODE)


def load_regional_table(
    spark: SparkSession, output_dir: str, table: Table
) -> DataFrame:
    """Load a nationwide table with its ``reg_code`` column. Filters on that column use partition pruning."""
    folder = VersionedFolder(spark, f"{output_dir}/regions").current() / table.name
    # Published region codes are never null, but partition paths cannot distinguish an empty string from null.
    return read_published(folder, table.schema.add(REGION_CODE, "string")).fillna(
        {REGION_CODE: ""}
    )


def summarize_regions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the department count, row counts of the three tables and total capacity for each published region."""
    load = partial(load_regional_table, spark, output_dir)
    combined_df = union_all(
        [
            load(FACILITY_TABLE).selectExpr(
                REGION_CODE, "departement", "true AS facility"
            ),
            load(EQUIPMENT_TABLE).selectExpr(
                REGION_CODE, "capinstot", "true AS service"
            ),
            load(ACTIVITY_TABLE).selectExpr(REGION_CODE, "true AS activity"),
        ]
    )
    return combined_df.groupBy(REGION_CODE).agg(
        count_distinct("departement").alias("nb_departements"),
        count("facility").alias("nb_etablissements"),
        count("service").alias("nb_equipements"),
        count("activity").alias("nb_activites"),
        F.sum("capinstot").alias("capacite_totale"),
    )
