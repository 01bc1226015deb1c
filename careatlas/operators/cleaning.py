"""Row-level cleaning transformations. The ``with_`` functions need no shuffle and support streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    octet_length,
    when,
)

from careatlas.functions.codes import (
    COMMUNE_NUMBER_WIDTH,
    department_code,
    padded,
    pad_id,
)
from careatlas.functions.geo import (
    LAMBERT_93,
    ConicProjection,
    is_in_mainland,
    to_degrees,
)
from careatlas.functions.keywords import group_of
from careatlas.functions.numbers import number, whole_number
from careatlas.functions.text import blank_to_null
from careatlas.rules import RuleSet
from careatlas.schemas import FACILITY_ID, require_columns

_LABEL_SAMPLE_FRACTION = 0.05
_MAX_COMMON_LABELS = 5000
_MAX_LABEL_BYTES = 300


def with_padded_id(rows: DataFrame) -> DataFrame:
    """Restore the leading zeros of the facility id."""
    return rows.withColumn(FACILITY_ID, pad_id(FACILITY_ID))


def with_commune_key(rows: DataFrame) -> DataFrame:
    """Clean ``departement`` and ``commune`` and concatenate them into ``code_insee``, which is null if either is."""
    require_columns(rows, ["departement", "commune"], "the table to give commune keys")
    return (
        rows.withColumns(
            {
                "departement": department_code("departement"),
                "commune": whole_number("commune"),
            }
        )
        .withColumn("commune", padded("commune", COMMUNE_NUMBER_WIDTH))
        .withColumn("code_insee", concat("departement", "commune"))
    )


def with_group(
    rows: DataFrame, rules: RuleSet, known: DataFrame | None = None
) -> DataFrame:
    """Add the rule set's group column by classifying its label column.

    ``known`` is the size-bounded lookup table from ``classify_common_labels``; labels not in it fall back to the rules.
    """
    require_columns(rows, [rules.label_column], "the table to classify")
    group = group_of(rules.label_column, rules)
    if known is None:
        return rows.withColumn(rules.group_column, group)
    joined_df = rows.join(broadcast(known), rules.label_column, "left")
    return joined_df.withColumn(
        rules.group_column, coalesce("_known_group", group)
    ).drop("_known_group")


def classify_common_labels(rows: DataFrame, rules: RuleSet) -> DataFrame:
    """Classify the most frequent labels in a sample of ``rows``, returning a lookup table of at most 2 MB.

    Normalizing a label costs ten times as much as looking it up, and a few hundred labels cover nearly all rows.
    """
    label_column = rules.label_column
    label_counts = (
        rows.sample(_LABEL_SAMPLE_FRACTION, seed=0).groupBy(label_column).count()
    )
    ranked_labels = label_counts.filter(
        octet_length(label_column) <= _MAX_LABEL_BYTES
    ).orderBy(desc("count"))
    return ranked_labels.limit(_MAX_COMMON_LABELS).select(
        label_column, group_of(label_column, rules).alias("_known_group")
    )


def with_numbers(rows: DataFrame, *columns: str) -> DataFrame:
    """Parse string columns as doubles, skipping columns that are already doubles."""
    dtypes = dict(rows.dtypes)
    return rows.withColumns(
        {name: number(name) for name in columns if dtypes[name] != "double"}
    )


def with_degrees(
    rows: DataFrame,
    projection: ConicProjection = LAMBERT_93,
    x: str = "coordxet",
    y: str = "coordyet",
) -> DataFrame:
    """Add ``longitude`` and ``latitude`` from projected coordinates stored as strings or doubles.

    Both are null unless both inputs are non-zero numbers. Out-of-bounds points are converted too.
    """
    require_columns(rows, [x, y], "the table to reproject")
    longitude, latitude = to_degrees("_x", "_y", projection)
    parsed_df = with_numbers(rows.withColumns({"_x": col(x), "_y": col(y)}), "_x", "_y")
    return parsed_df.withColumns({"longitude": longitude, "latitude": latitude}).drop(
        "_x", "_y"
    )


def with_map_coordinates(rows: DataFrame, decimals: int = 6) -> DataFrame:
    """Round ``longitude`` and ``latitude`` to ``decimals`` places, and set both to null outside the mainland."""
    in_mainland = is_in_mainland()
    return rows.withColumns(
        {c: when(in_mainland, F.round(c, decimals)) for c in ("longitude", "latitude")}
    )


def with_blanks_as_nulls(rows: DataFrame) -> DataFrame:
    """Trim every string column and replace empty strings with null."""
    return rows.withColumns(
        {name: blank_to_null(name) for name, dtype in rows.dtypes if dtype == "string"}
    )
