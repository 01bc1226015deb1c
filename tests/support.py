"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from careatlas.registry import Curation
from careatlas.schemas import EQUIPMENT, SOURCES, Source
from careatlas.session import materialized
from careatlas.settings import DEFAULT_SETTINGS, Settings
from careatlas.sources.tables import create_literal_table

# Force the large-table code paths on small inputs: disable broadcasts, salt joins and use tiny blocks.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.careatlas.smallTableBytes": "0",
    "spark.careatlas.hotKeyRows": "10",
    "spark.careatlas.blockRows": "16",
}


@contextmanager
def session_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def extract(spark: SparkSession, source: Source, rows: Iterable[Mapping]) -> DataFrame:
    """Build a raw source extract from partial rows, filling omitted columns with null."""
    return create_literal_table(
        spark,
        [[row.get(name) for name in source.columns] for row in rows],
        source.schema,
    )


def build_curation(
    spark: SparkSession,
    settings: Settings = DEFAULT_SETTINGS,
    **rows: Iterable[Mapping],
) -> Curation:
    """Build a ``Curation`` from the given ``facilities``, ``equipment``, ``activities`` and ``communes`` rows."""
    extracts = {
        source: extract(spark, source, rows.get(source.name, ())) for source in SOURCES
    }
    return Curation(spark, extracts.get, settings)


def make_equipment_differing_in_dates(spark: SparkSession, count: int) -> DataFrame:
    """Build an equipment extract for one facility, with rows identical in every column that curation retains."""
    df = spark.range(count).selectExpr(
        "'310000001' AS nofinesset", "'Cure' AS libde", "string(id) AS datemaj"
    )
    return materialized(EQUIPMENT.conform(df))


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in rows.select(*(columns or rows.columns)).collect()]


def bag(rows: DataFrame | Iterable[tuple], *columns: str) -> list[tuple]:
    """Return the rows in a deterministic order for order-insensitive comparison."""
    return sorted(
        collect_tuples(rows, *columns) if isinstance(rows, DataFrame) else rows,
        key=_sort_key,
    )


def get_query_plan(rows: DataFrame) -> str:
    with session_conf(rows.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        with redirect_stdout(io.StringIO()) as stdout:
            rows.explain()
    return stdout.getvalue()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": 1}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def _sort_key(row: tuple) -> list:
    normalized = [
        value.timestamp() if isinstance(value, datetime) else value for value in row
    ]
    return [
        repr([None if isinstance(value, float) else value for value in normalized]),
        [value if isinstance(value, float) else -math.inf for value in normalized],
    ]


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return type(actual) is type(expected) and actual == expected


def assert_same_table(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names and rows match, comparing floats within a small tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    row_lists = [
        [tuple(row.values()) for row in table.to_pylist()]
        for table in (actual, expected)
    ]
    for actual_row, expected_row in zip(
        *(row_lists if ordered else map(bag, row_lists))
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
