"""Exports for downstream tools: curated tables as CSV in ``exports``, facility documents as JSON in ``profiles``."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from careatlas.operators.lookups import build_facility_profiles
from careatlas.operators.relational import union_with_label
from careatlas.registry import Registry
from careatlas.schemas import EXPORTED_TABLES, FACILITY_ID, Table
from careatlas.session import run_concurrently
from careatlas.sources.delimited import read_typed, write_delimited
from careatlas.sources.storage import VersionedFolder

log = logging.getLogger(__name__)


def _get_exports_folder(spark: SparkSession, output_dir: str) -> VersionedFolder:
    return VersionedFolder(spark, f"{output_dir}/exports")


def _write_compressed(rows: DataFrame, path: str, compression: str) -> None:
    """Write compressed CSV, sorting partitions by facility so that repeated values fall within the codec's window."""
    if FACILITY_ID in rows.columns:
        rows = rows.sortWithinPartitions(FACILITY_ID)
    write_delimited(rows, path, compression=compression)


def export_tables(
    registry: Registry,
    output_dir: str,
    tables: Sequence[Table] = EXPORTED_TABLES,
    compression: str | None = None,
) -> None:
    """Export ``tables`` as CSV, atomically replacing all previous exports.

    Files are uncompressed unless a ``compression`` codec such as ``gzip`` is given. ``load_export`` reads both.
    """
    write = (
        partial(_write_compressed, compression=compression)
        if compression
        else write_delimited
    )
    with _get_exports_folder(registry.spark, output_dir).new_version() as version:
        write_tasks = [
            partial(write, registry.table(t), (version / t.name).path) for t in tables
        ]
        run_concurrently(registry.spark, write_tasks)
    log.info("exported to %s", version.path)


def load_export(spark: SparkSession, output_dir: str, table: Table) -> DataFrame:
    """Read an export's columns, with codes as strings and measures as numbers. Raise ``FileNotFoundError`` if absent."""
    folder = _get_exports_folder(spark, output_dir).current() / table.name
    if not folder.exists():
        raise FileNotFoundError(f"there is no export at {folder.path}")
    return read_typed(spark, folder.path, table.schema)


def summarize_exports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the exports back and count total, geolocated and commune-matched rows per table and department."""
    export_dfs = run_concurrently(
        spark,
        [partial(load_export, spark, output_dir, table) for table in EXPORTED_TABLES],
    )
    projected_dfs = [
        df.select("departement", "latitude", "nom_commune") for df in export_dfs
    ]
    combined_df = union_with_label(
        {table.name: df for table, df in zip(EXPORTED_TABLES, projected_dfs)},
        "table_name",
    )
    return combined_df.groupBy("table_name", "departement").agg(
        count("*").alias("nb_rows"),
        count("latitude").alias("nb_geolocated"),
        count("nom_commune").alias("nb_with_commune"),
    )


def export_profiles(registry: Registry, output_dir: str) -> DataFrame:
    """Overwrite the JSON Lines export of nested facility documents and return it as read back from storage."""
    profiles_df = build_facility_profiles(registry)
    with VersionedFolder(
        registry.spark, f"{output_dir}/profiles"
    ).new_version() as version:
        profiles_df.write.json(version.path, ignoreNullFields=False)
    return registry.spark.read.json(version.path, profiles_df.schema, mode="FAILFAST")
