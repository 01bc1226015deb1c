"""Validation of the files delivered by local offices.

``landed`` has one row per file: ``file_id``, ``sender_id``, ``source``, ``landed_at`` and ``content``.
``manifest`` has one row per expected file, with ``due_at`` and ``min_rows``. File contents are reduced to
summary statistics on read, so they never pass through a join or window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    md5,
    octet_length,
    replace,
    size,
    split,
    struct,
    when,
)

from careatlas.functions.columns import case_when
from careatlas.functions.delimited import first_line, lines_after_header
from careatlas.operators.ordering import with_previous
from careatlas.operators.relational import union_all
from careatlas.schemas import COMMUNES, SOURCES
from careatlas.session import materialized

# A feed is the sequence of deliveries from one sender for one source.
_FEED_KEY = ["sender_id", "source"]
_PASSING_STATUSES = ("ok", "ok_fallback")


def compute_file_stats(landed: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with ``nb_bytes``, ``nb_rows`` and ``md5``."""
    stats = {
        "nb_bytes": octet_length("content").cast("long"),
        "nb_rows": lines_after_header("content"),
        "md5": md5("content"),
    }
    return landed.withColumns(stats).drop("content")


def audit_status() -> Column:
    """Derive the audit status from ``nb_bytes``, ``nb_rows`` and ``min_rows``.

    Each input is null when its side of the join between manifest and landed files has no match.
    """
    return case_when(
        [
            (col("nb_bytes").isNull(), "missing"),
            (col("min_rows").isNull(), "unexpected"),
            (col("nb_bytes") == 0, "empty"),
            (col("nb_rows") < col("min_rows"), "too_few_rows"),
        ],
        default="ok",
    )


def audit_deliveries(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Classify each expected file as ``missing``, ``empty``, ``too_few_rows`` or ``ok``."""
    sizes = compute_file_stats(landed).select("file_id", "nb_bytes", "nb_rows")
    expected = manifest.select("file_id", "source", "min_rows")
    return expected.join(sizes, "file_id", "left").withColumn("status", audit_status())


def fingerprint_files(landed: DataFrame) -> DataFrame:
    """Return each file's MD5 and size, and whether it is unchanged from the previous file in its feed."""
    stats = compute_file_stats(landed).drop("nb_rows")
    with_previous_md5 = with_previous(
        stats, "previous_md5", "md5", _FEED_KEY, ["landed_at", "file_id"]
    )
    unchanged = col("md5").eqNullSafe(col("previous_md5"))
    return with_previous_md5.select(
        "file_id", "md5", "nb_bytes", unchanged.alias("unchanged")
    )


def resolve_deliveries(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the file to use for each expected delivery, with its validation status.

    A missing delivery falls back to the latest file from the same sender and source as of its deadline.
    The as-of join uses a window over the union of arrivals and deadlines, avoiding a pairwise join.
    """
    file_info = struct("file_id", "nb_bytes", "nb_rows", "md5").alias("used")
    files = materialized(
        compute_file_stats(landed).select(
            "file_id", *_FEED_KEY, col("landed_at").alias("at"), file_info
        )
    )
    deadlines = manifest.select(
        "file_id", *_FEED_KEY, col("due_at").alias("at"), "min_rows"
    )
    # A file that lands exactly at the deadline sorts before it.
    timeline = union_all(
        [files.withColumn("due", lit(False)), deadlines.withColumn("due", lit(True))]
    )
    resolved = (
        with_previous(
            timeline, "last_copy", "used", _FEED_KEY, ["at", "due", "file_id"]
        )
        .filter("due")
        .join(
            files.select("file_id", col("used").alias("delivered")), "file_id", "left"
        )
    )

    used_file = coalesce("delivered", "last_copy")
    is_valid = (used_file["nb_bytes"] > 0) & (used_file["nb_rows"] >= col("min_rows"))
    status = (
        when(
            col("delivered").isNotNull(),
            when(is_valid, "ok").otherwise("error_integrity"),
        )
        .when(
            col("last_copy").isNotNull(),
            when(is_valid, "ok_fallback").otherwise("error"),
        )
        .otherwise("error_download")
    )
    return resolved.select(
        "file_id",
        status.alias("status"),
        used_file["file_id"].alias("used_file_id"),
        used_file["nb_rows"].alias("nb_rows"),
        when(is_valid, used_file["md5"]).alias("md5"),
    )


def get_failed_deliveries(deliveries: DataFrame) -> DataFrame:
    """Filter the output of ``resolve_deliveries`` or an audit to deliveries with no usable file."""
    return deliveries.filter(~col("status").isin(*_PASSING_STATUSES))


def build_sender_scorecards(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Count expected, missing, unusable and late files per sender, with the fraction both on time and valid."""
    arrivals = compute_file_stats(landed).select(
        "file_id", "landed_at", "nb_bytes", "nb_rows"
    )
    status = audit_status()
    is_late = col("landed_at") > col("due_at")
    return (
        manifest.join(arrivals, "file_id", "left")
        .groupBy("sender_id")
        .agg(
            count("*").alias("nb_expected"),
            count_if(status == "missing").alias("nb_missing"),
            count_if(status.isin("empty", "too_few_rows")).alias("nb_unusable"),
            count_if(is_late).alias("nb_late"),
            avg(((status == "ok") & ~is_late).cast("double")).alias("reliability"),
        )
    )


def check_headers(landed: DataFrame) -> DataFrame:
    """Report the required columns missing from each file's header.

    ``other_layout`` flags the official commune code list, which is easily mistaken for the communes file.
    """
    source = col("source")
    separator = case_when(
        [(source == spec.name, spec.separator) for spec in SOURCES], default=";"
    )
    required_columns = case_when(
        [(source == spec.name, lit(sorted(spec.needed))) for spec in SOURCES], array()
    )
    header_columns = split(replace(first_line("content"), lit('"')), separator)
    is_code_list = (
        (source == COMMUNES.name)
        & array_contains("names", "COM")
        & array_contains("names", "DEP")
    )
    return (
        landed.withColumn("names", header_columns)
        .withColumn("missing_columns", array_except(required_columns, "names"))
        .select(
            "file_id",
            "missing_columns",
            (size("missing_columns") == 0).alias("usable"),
            is_code_list.alias("other_layout"),
        )
    )
