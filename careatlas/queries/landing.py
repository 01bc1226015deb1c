"""Queries on the landing zone: ``source_manifest`` (expected files) and ``landed_files`` (received files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careatlas.operators import landing, parsing
from careatlas.plans import collect
from careatlas.plans.reports import save_report
from careatlas.queries import sql_fragments as sql
from careatlas.schemas import ACTIVITIES, SOURCES
from careatlas.session import create_scratch_dir
from careatlas.sources.storage import save_table
from careatlas.sources.tables import read_input

MEASURED_FILES_SQL = r"""(
    SELECT * EXCLUDE (content), strlen(content) AS nb_bytes, md5(content) AS md5,
        greatest(len(regexp_extract_all(content, '[^\r\n]*(\r\n|\r|\n)|[^\r\n]+')) - 1, 0) AS nb_rows
    FROM landed_files)"""


def _read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "source_manifest")


def _read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "landed_files")


def audit_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each expected file is missing, empty, below its minimum row count or ok."""
    return landing.audit_deliveries(
        _read_manifest(spark, data_dir), _read_landed_files(spark, data_dir)
    )


AUDIT_SOURCE_FILES_SQL = f"""
    SELECT file_id, m.source, min_rows, nb_bytes, nb_rows,
        CASE WHEN nb_bytes IS NULL THEN 'missing' WHEN nb_bytes = 0 THEN 'empty'
            WHEN nb_rows < min_rows THEN 'too_few_rows' ELSE 'ok' END AS status
    FROM source_manifest m LEFT JOIN {MEASURED_FILES_SQL} USING (file_id)"""


def checksum_source_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a table of file checksums, flagging files that are unchanged since the previous delivery."""
    output_dir = output_dir or create_scratch_dir(spark, "checksums")
    return save_table(
        landing.fingerprint_files(_read_landed_files(spark, data_dir)),
        f"{output_dir}/fingerprints",
    )


CHECKSUM_SOURCE_FILES_SQL = f"""
    SELECT file_id, md5, nb_bytes,
        coalesce(md5 = lag(md5) OVER (PARTITION BY sender_id, source ORDER BY landed_at, file_id), false)
            AS unchanged
    FROM {MEASURED_FILES_SQL}"""


def collect_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select and validate the file to use for each expected delivery, and write the status report."""
    output_dir = output_dir or create_scratch_dir(spark, "collection")
    return collect.collect_sources(
        _read_manifest(spark, data_dir), _read_landed_files(spark, data_dir), output_dir
    ).report


COLLECT_SOURCES_SQL = f"""
    WITH files AS {MEASURED_FILES_SQL}, chosen AS (
        SELECT m.file_id, m.min_rows, coalesce(
            (SELECT file_id FROM files WHERE file_id = m.file_id),
            (SELECT file_id FROM files
                WHERE sender_id = m.sender_id AND source = m.source AND landed_at <= m.due_at
                ORDER BY landed_at DESC, file_id DESC LIMIT 1)) AS used_file_id
        FROM source_manifest m
    ), verified AS (
        SELECT c.*, f.nb_rows, f.md5, f.nb_bytes > 0 AND f.nb_rows >= c.min_rows AS passes
        FROM chosen c LEFT JOIN files f ON f.file_id = c.used_file_id
    )
    SELECT file_id,
        CASE WHEN used_file_id IS NULL THEN 'error_download'
            WHEN used_file_id = file_id THEN if(passes, 'ok', 'error_integrity')
            ELSE if(passes, 'ok_fallback', 'error') END AS status,
        used_file_id, nb_rows, CASE WHEN passes THEN md5 END AS md5
    FROM verified"""


def sender_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the expected files that were missing, unusable or late for each sender (local office)."""
    return landing.build_sender_scorecards(
        _read_manifest(spark, data_dir), _read_landed_files(spark, data_dir)
    )


SENDER_SCORECARDS_SQL = f"""
    SELECT m.sender_id, count(*) AS nb_expected, count(*) FILTER (status = 'missing') AS nb_missing,
        count(*) FILTER (status NOT IN ('missing', 'ok')) AS nb_unusable,
        count(*) FILTER (landed_at > due_at) AS nb_late,
        count(*) FILTER (status = 'ok' AND landed_at <= due_at) / count(*) AS reliability
    FROM source_manifest m
    JOIN ({AUDIT_SOURCE_FILES_SQL}) USING (file_id) LEFT JOIN landed_files USING (file_id)
    GROUP BY m.sender_id"""


def check_source_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required columns missing from each landed file's header."""
    return landing.check_headers(_read_landed_files(spark, data_dir))


_NEEDED_BY_SOURCE = " ".join(
    f"WHEN '{source.name}' THEN [{sql.values(source.needed)}]" for source in SOURCES
)

CHECK_SOURCE_HEADERS_SQL = rf"""
    SELECT file_id,
        list_sort(list_filter(CASE source {_NEEDED_BY_SOURCE} ELSE [] END,
            lambda name: NOT list_contains(header, name))) AS missing_columns,
        len(missing_columns) = 0 AS usable,
        source = 'communes' AND list_has_all(header, ['COM', 'DEP']) AS other_layout
    FROM (
        SELECT file_id, source, string_split(
            replace(regexp_extract(content, '^\x{{FEFF}}?([^\r\n]*)', 1), '"', ''),
            if(source = 'communes', ',', ';')) AS header
        FROM landed_files)"""


def scan_delimited(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the landed activity files into string columns and report each rejected file with a reason."""
    scan_result = parsing.scan_files(_read_landed_files(spark, data_dir), ACTIVITIES)
    save_report(
        scan_result.rejected.drop("content"),
        output_dir or create_scratch_dir(spark, "scan"),
        "rejected_files",
    )
    return scan_result.rows


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each facility and equipment file.

    Code columns are identified by position and remain strings.
    """
    return parsing.column_types(_read_landed_files(spark, data_dir))


def scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each value in the facility and equipment files as its column's inferred type.

    Code columns are identified by position and remain strings.
    """
    return parsing.parse_typed_cells(_read_landed_files(spark, data_dir))


def ingest_equipment_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load equipment files with varying schemas into one typed table, quarantining unreadable files."""
    return collect.ingest_equipment(
        _read_landed_files(spark, data_dir),
        output_dir or create_scratch_dir(spark, "ingestion"),
    )
