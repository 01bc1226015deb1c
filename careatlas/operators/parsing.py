"""Parsing of landed files into records, using each file's own header.

Each file is validated in full before its records are used, and an invalid file does not affect the others.
Parsing needs no shuffle: each file is processed in the task that reads it. See ``functions.delimited`` for
the quoting rules.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    exists,
    get,
    lit,
    posexplode,
    size,
    transform,
    try_element_at,
    when,
)

from careatlas.functions.columns import case_when
from careatlas.functions.delimited import (
    field_values,
    has_too_many_fields,
    has_unclosed_quote,
    missing_to_null,
    infer_narrowest_type,
    split_fields,
    split_records,
    unquoted,
    without_byte_order_mark,
)
from careatlas.functions.numbers import is_plain_integer, number
from careatlas.operators.cleaning import with_padded_id
from careatlas.operators.relational import union_all, with_computed
from careatlas.operators.skew import lookup_join
from careatlas.schemas import EQUIPMENT, FACILITIES, Source
from careatlas.session import materialized

# Positions of code columns, which must remain strings even if their values look numeric.
CODE_POSITIONS = {FACILITIES: (0, 1, 12), EQUIPMENT: (0, 1)}

_INGESTED_COLUMNS = (
    "file_id",
    "nofinesset",
    "nofinessej",
    "libde",
    "libta",
    "libclient",
    "capinstot",
)


class ScanResult(NamedTuple):
    """Records from accepted files (``rows``), and the ``rejected`` files with a ``reason`` for each."""

    rows: DataFrame
    rejected: DataFrame


def _validate_files(
    landed: DataFrame, source: Source, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the source's files with their ``records``, ``header`` and rejection ``reason`` (null if valid)."""
    separator = source.separator
    header = field_values(get("records", 0), separator)
    rejection_rules = [
        (
            has_unclosed_quote(try_element_at("records", lit(-1)), separator),
            "unclosed_quote",
        ),
        (
            exists(
                "records", lambda r: has_too_many_fields(r, separator, size("header"))
            ),
            "too_many_fields",
        ),
        *[
            (~array_contains("header", name), f"missing_column_{name}")
            for name in required_columns
        ],
    ]
    return (
        landed.filter(col("source") == source.name)
        .transform(
            with_computed,
            "records",
            split_records(without_byte_order_mark("content"), separator),
        )
        .transform(with_computed, "header", coalesce(header, array()))
        .transform(with_computed, "reason", case_when(rejection_rules))
    )


def scan_files(
    landed: DataFrame, source: Source, required_columns: Sequence[str] = ()
) -> ScanResult:
    """Parse the source's columns as strings, resolved by name in each file; missing columns are null.

    A file is rejected if it has an unclosed quote, has a record with more fields than its header, or lacks
    any of ``required_columns``.
    """
    files = _validate_files(landed, source, required_columns)
    positions = transform(
        lit(list(source.columns)), lambda name: array_position("header", name) - 1
    )
    field_exprs = [
        f"get(fields, int(positions[{index}])) AS {name}"
        for index, name in enumerate(source.columns)
    ]
    rows = (
        files.filter(col("reason").isNull())
        .select("file_id", "records", positions.alias("positions"))
        .select("file_id", "positions", posexplode("records").alias("index", "record"))
        .filter(col("index") > 0)
        .withColumn("fields", split_fields("record", source.separator))
        .selectExpr("file_id", *field_exprs)
        .withColumns({name: unquoted(name) for name in source.columns})
        .withColumns({name: missing_to_null(name) for name in source.columns})
    )
    return ScanResult(
        rows, files.filter(col("reason").isNotNull()).select(*landed.columns, "reason")
    )


def parse_equipment_files(landed: DataFrame) -> ScanResult:
    """Parse the valid equipment files, padding ids and converting capacities to numbers."""
    rows, rejected = scan_files(landed, EQUIPMENT, EQUIPMENT.needed)
    typed = with_padded_id(rows).withColumn("capinstot", number("capinstot"))
    return ScanResult(typed.select(*_INGESTED_COLUMNS), rejected)


def column_types(
    landed: DataFrame, code_positions: Mapping[Source, Sequence[int]] = CODE_POSITIONS
) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) for each column of each accepted file."""
    return union_all(
        _infer_column_types(_explode_cells(landed, source), positions)
        for source, positions in code_positions.items()
    )


def parse_typed_cells(
    landed: DataFrame, code_positions: Mapping[Source, Sequence[int]] = CODE_POSITIONS
) -> DataFrame:
    """Return one row per cell, with its value cast to the type that ``column_types`` infers for its column.

    The output is in long format because schemas differ between files. Use ``sources.delimited.read_inferred``
    to read a single file as a table.
    """
    cells = materialized(
        union_all(_explode_cells(landed, source) for source in code_positions)
    )
    cells_per_source = [
        cells.filter(col("source") == source.name) for source in code_positions
    ]
    types = union_all(
        map(_infer_column_types, cells_per_source, code_positions.values())
    ).drop("column_name", "nb_nulls")
    value = col("value")
    inferred_type = col("inferred_type")
    return lookup_join(
        cells.filter("record_no > 0"), materialized(types), ["file_id", "position"]
    ).select(
        "file_id",
        "record_no",
        "position",
        "column_name",
        inferred_type,
        when(inferred_type == "string", value).alias("string_value"),
        when(inferred_type == "bigint", value.try_cast("long")).alias("bigint_value"),
        when(inferred_type == "double", number("value")).alias("double_value"),
    )


def _explode_cells(landed: DataFrame, source: Source) -> DataFrame:
    """Return one ``value`` per record and column. The header is kept as record 0 so that every column appears."""
    return (
        _validate_files(landed, source)
        .filter(col("reason").isNull())
        .select(
            "file_id",
            "source",
            "header",
            posexplode("records").alias("index", "record"),
        )
        .withColumn("fields", split_fields("record", source.separator))
        .select(
            "file_id",
            "source",
            "index",
            posexplode(arrays_zip("header", "fields")).alias("position", "cell"),
        )
        .withColumn("value", when(col("index") > 0, unquoted("cell.fields")))
        .withColumns(
            {"value": missing_to_null("value"), "record_no": col("index").cast("long")}
        )
        .selectExpr(
            "file_id",
            "source",
            "record_no",
            "position",
            "cell.header AS column_name",
            "value",
        )
    )


def _infer_column_types(cells: DataFrame, pinned: Sequence[int]) -> DataFrame:
    nb_records = count("*") - 1
    nb_values = count("value")
    narrowest_type = infer_narrowest_type(
        nb_records,
        nb_values,
        count_if(is_plain_integer("value")),
        count(number("value")),
    )
    return cells.groupBy("file_id", "position", "column_name").agg(
        when(col("position").isin(list(pinned)), "string")
        .otherwise(narrowest_type)
        .alias("inferred_type"),
        (nb_records - nb_values).alias("nb_nulls"),
    )
