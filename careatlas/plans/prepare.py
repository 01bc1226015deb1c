"""Preparation job: transform four delimited extracts into three CSV exports and a quality report."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from careatlas.operators.quality import build_quality_report
from careatlas.plans.export import summarize_exports, export_tables
from careatlas.plans.reports import save_report
from careatlas.registry import Curation, Registry
from careatlas.schemas import SOURCES, MissingColumnsError, Source
from careatlas.session import materialized, run_concurrently
from careatlas.settings import DEFAULT_SETTINGS, Settings
from careatlas.sources.delimited import DelimitedFiles, FileScan
from careatlas.sources.tables import create_literal_table

# Either one path per extract, or a directory containing the extracts under their default file names.
Extracts = str | Mapping[Source, str]


def resolve_extract_paths(extracts: Extracts) -> dict[Source, str]:
    """Each extract's file or folder of files. The usual names are ``facilities.csv``, ``equipment.csv`` and so on."""
    if isinstance(extracts, Mapping):
        return dict(extracts)
    return {source: f"{extracts}/{source.name}.csv" for source in SOURCES}


def inspect_extracts(
    spark: SparkSession, extracts: Extracts
) -> dict[Source, DelimitedFiles]:
    """Run the initial pass over the extract files. Both auditing and parsing reuse the result."""
    paths = resolve_extract_paths(extracts)
    inspect_tasks = [
        partial(DelimitedFiles.inspect, spark, paths[source], source.separator)
        for source in SOURCES
    ]
    return dict(zip(SOURCES, run_concurrently(spark, inspect_tasks)))


def parse_extracts(
    spark: SparkSession,
    files: Mapping[Source, DelimitedFiles],
    settings: Settings,
    output_dir: str | None,
) -> Curation:
    """Build a ``Curation`` from the valid files and report the rest as ``rejected_extract_files`` in ``output_dir``.

    The text is parsed once and materialized as Parquet, so downstream steps benefit from column pruning. Fails before
    writing any output if an extract is missing, lacks a required column or has no valid file.
    """

    def parse_source(source: Source) -> FileScan:
        try:
            scan = files[source].scan(source.needed)
        except MissingColumnsError as error:
            raise MissingColumnsError(
                f"the {source.name} extract", error.columns
            ) from error
        return scan._replace(rows=materialized(scan.rows, compression="zstd"))

    scans = dict(
        zip(
            SOURCES,
            run_concurrently(
                spark, [partial(parse_source, source) for source in SOURCES]
            ),
        )
    )
    if output_dir is not None:
        rejected_files = [
            (source.name, *rejection)
            for source, scan in scans.items()
            for rejection in scan.rejected.items()
        ]
        report_df = create_literal_table(
            spark, rejected_files, "source string, path string, reason string"
        )
        save_report(report_df.coalesce(1), output_dir, "rejected_extract_files")
    return Curation(spark, lambda source: scans[source].rows, settings)


def open_extracts(
    spark: SparkSession,
    extracts: Extracts,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> Curation:
    """Inspect and parse the extracts; see ``parse_extracts``."""
    return parse_extracts(
        spark, inspect_extracts(spark, extracts), settings, output_dir
    )


def report_quality(registry: Registry, output_dir: str) -> DataFrame:
    """Write the facility quality report: row counts per department and null counts per column."""
    return save_report(
        build_quality_report(registry.facilities), output_dir, "facility_quality"
    )


def prepare_exports(
    spark: SparkSession,
    extracts: Extracts,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Curate the extracts, write the exports and the quality report, and return the ``summarize_exports`` result."""
    curation = open_extracts(spark, extracts, settings, output_dir)
    # All four outputs depend on the facility table, so materialize it to avoid recomputation.
    curation = curation.with_stored_facilities(materialized(curation.facilities))
    run_concurrently(
        spark,
        [partial(job, curation, output_dir) for job in (export_tables, report_quality)],
    )
    return summarize_exports(spark, output_dir)
