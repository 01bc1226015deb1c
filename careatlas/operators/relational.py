"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, max_by, struct


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_label(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union named tables, prepending a ``label_column`` that holds each row's source table name."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in tables.items()
    )


def with_computed(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, like ``withColumn``, without re-evaluating it in a subsequent filter.

    Predicate pushdown would inline the whole expression at every reference to the column.
    Catalyst does not inline generator output, so wrapping the value in ``explode`` evaluates it once per row.
    """
    return rows.withColumn(name, explode(array(value)))


def get_first_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Return the first row per key, ordered by the remaining columns ascending with nulls first."""
    value_columns = [name for name in rows.columns if name != key]
    return (
        rows.groupBy(key)
        .agg(F.min(struct(*value_columns)).alias("_row"))
        .select(key, "_row.*")
    )


def get_latest_per_key(
    rows: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_columns``.

    Unlike a window, an aggregate reduces frequently updated keys map-side, before the shuffle.
    """
    value_columns = [name for name in rows.columns if name != key]
    latest = max_by(struct(*value_columns), struct(*version_columns))
    return rows.groupBy(key).agg(latest.alias("_row")).select(key, "_row.*")
