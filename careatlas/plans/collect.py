"""Landing zone jobs: reconcile expected deliveries with landed files and ingest the equipment files."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from careatlas.operators import landing, parsing
from careatlas.plans.reports import save_report
from careatlas.session import run_concurrently
from careatlas.sources.storage import save_table

log = logging.getLogger(__name__)


class CollectionResult(NamedTuple):
    """The status ``report`` of a run and the number of deliveries that have no usable file."""

    report: DataFrame
    nb_errors: int


def collect_sources(
    manifest_df: DataFrame, landed_files_df: DataFrame, output_dir: str
) -> CollectionResult:
    """Validate the landed files and write the run's status report. The files are not modified."""
    report_df = save_report(
        landing.resolve_deliveries(manifest_df, landed_files_df),
        output_dir,
        "collection",
    )
    num_errors = landing.get_failed_deliveries(report_df).count()
    if num_errors:
        log.warning("%d expected deliveries have no usable file", num_errors)
    return CollectionResult(report_df, num_errors)


def ingest_equipment(landed_files_df: DataFrame, output_dir: str) -> DataFrame:
    """Load the landed equipment files into one typed table and quarantine unreadable files.

    Both outputs are overwritten, so reloading the same files creates no duplicates.
    """
    scan = parsing.parse_equipment_files(landed_files_df)
    equipment_df, _ = run_concurrently(
        landed_files_df.sparkSession,
        [
            partial(save_table, scan.rows, f"{output_dir}/landed_equipment"),
            partial(save_table, scan.rejected, f"{output_dir}/quarantine"),
        ],
    )
    return equipment_df
