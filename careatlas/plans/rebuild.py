"""Full rebuild job: transform four delimited extracts into exports, reports and a published registry."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from careatlas.operators.landing import get_failed_deliveries
from careatlas.plans.export import export_tables
from careatlas.plans.prepare import (
    Extracts,
    inspect_extracts,
    parse_extracts,
    report_quality,
)
from careatlas.plans.publish import publish_registry, summarize_tables
from careatlas.plans.reports import save_report
from careatlas.plans.validate import validate_registry
from careatlas.registry import StoredRegistry
from careatlas.schemas import ACTIVITIES, COMMUNES, EQUIPMENT, Source
from careatlas.session import run_concurrently
from careatlas.settings import DEFAULT_SETTINGS, Settings
from careatlas.sources.audit import audit_extracts, measure_extracts
from careatlas.sources.delimited import DelimitedFiles

log = logging.getLogger(__name__)

# Minimum line count, excluding headers, expected in a complete national extract.
MIN_EXTRACT_ROWS = {EQUIPMENT: 5_000, ACTIVITIES: 5_000, COMMUNES: 30_000}


def report_extracts(
    spark: SparkSession, files: Mapping[Source, DelimitedFiles], output_dir: str
) -> None:
    """Audit the extract files and write the reports. Failures only log a warning, as a short extract is still usable."""
    audit_df = audit_extracts(spark, files, MIN_EXTRACT_ROWS)
    for failure in get_failed_deliveries(audit_df).collect():
        log.warning(
            "the %s extract failed its audit: %s", failure.source, failure.status
        )
    save_report(audit_df.coalesce(1), output_dir, "source_audit")
    save_report(measure_extracts(spark, files).coalesce(1), output_dir, "source_files")


def rebuild_registry(
    spark: SparkSession,
    extracts: Extracts,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Audit, curate, publish, export, report and validate; return the size of each published table.

    The extracts are curated once, directly to Parquet. Exports and reports are then generated from the
    published tables, which is cheaper than re-parsing the exports. The extracts are not modified.
    """
    files = inspect_extracts(spark, extracts)

    def parse_and_publish() -> StoredRegistry:
        return publish_registry(
            parse_extracts(spark, files, settings, output_dir), output_dir
        )

    _, published = run_concurrently(
        spark, [partial(report_extracts, spark, files, output_dir), parse_and_publish]
    )
    downstream_jobs = (export_tables, report_quality, validate_registry)
    run_concurrently(
        spark, [partial(job, published, output_dir) for job in downstream_jobs]
    )
    return summarize_tables(published)
