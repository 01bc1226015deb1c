"""Load job: publish the CSV exports as a registry and validate it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from careatlas.plans.export import load_export
from careatlas.plans.prepare import Extracts, resolve_extract_paths
from careatlas.plans.publish import publish_registry
from careatlas.plans.validate import validate_registry
from careatlas.registry import Curation, StoredRegistry
from careatlas.schemas import DEPARTMENT_TABLE, Table
from careatlas.settings import DEFAULT_SETTINGS, Settings
from careatlas.sources.tables import create_literal_table

log = logging.getLogger(__name__)


def store_registry(
    spark: SparkSession,
    extracts: Extracts,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the exports found in ``output_dir`` and return the validation results.

    Only the commune extract is read from ``extracts``, to compute department populations. Each table takes its
    columns from its export. A missing export is skipped with a warning and produces an empty table. No rows or
    columns are carried over from the previous publication.
    """

    def load(table: Table) -> DataFrame:
        if table == DEPARTMENT_TABLE:
            return Curation.from_delimited(
                spark, resolve_extract_paths(extracts), settings
            ).departments
        try:
            return load_export(spark, output_dir, table)
        except FileNotFoundError as error:
            log.warning("skipping %s: %s", table.name, error)
            return create_literal_table(spark, [], table.schema)

    published = publish_registry(StoredRegistry(spark, load, settings), output_dir)
    return validate_registry(published, output_dir)
