"""Order-dependent operations on groups that may be too large for a single task.

A window function processes each group in one task. Here the table is sorted globally and split into small
consecutive blocks; windows run within each block, and only a per-block summary crosses block boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    last,
    max_by,
    monotonically_increasing_id,
    when,
)

from careatlas.operators.skew import is_small
from careatlas.session import checkpoint_to_shared_dir

ORDINAL_COLUMN = "_ordinal"
BLOCK_COLUMN = "_block"

# Session config key and default value for the maximum number of rows per block.
BLOCK_ROWS_CONF = ("spark.careatlas.blockRows", "8192")


def get_rows_per_block(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(*BLOCK_ROWS_CONF))


def with_ordered_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``ORDINAL_COLUMN`` and ``BLOCK_COLUMN``, which increase with ``order_by`` but may have gaps.

    The values depend on how the sort was partitioned, so they are checkpointed before use.
    """
    numbered = checkpoint_to_shared_dir(
        df.orderBy(*order_by).withColumn(ORDINAL_COLUMN, monotonically_increasing_id())
    )
    return numbered.withColumn(
        BLOCK_COLUMN, expr(f"{ORDINAL_COLUMN} div {get_rows_per_block(df)}")
    )


def preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    """Return a window over all rows strictly before the current row in its partition."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _last_preceding_value(
    value_column: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    return last(value_column, ignorenulls=True).over(
        preceding_rows_window(partition_by, order_by)
    )


def with_previous(
    df: DataFrame,
    output_column: str,
    value_column: str,
    partition_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``output_column`` with the last non-null ``value_column`` before each row in its group.

    Can be used as either ``lag`` or an as-of join. The ``partition_by`` columns must not be null.
    """
    if is_small(df):
        return df.withColumn(
            output_column, _last_preceding_value(value_column, partition_by, order_by)
        )

    # Checkpoint because the sort reads its input twice, first to sample the range partition boundaries.
    blocks = with_ordered_blocks(
        checkpoint_to_shared_dir(df), [*partition_by, *order_by]
    )
    block_key = [*partition_by, BLOCK_COLUMN]
    last_in_block = max_by(
        value_column, when(col(value_column).isNotNull(), col(ORDINAL_COLUMN))
    )
    carryover = (
        blocks.groupBy(*block_key)
        .agg(last_in_block.alias(value_column))
        .select(
            *block_key,
            _last_preceding_value(value_column, partition_by, [BLOCK_COLUMN]).alias(
                "_carried"
            ),
        )
    )
    previous = coalesce(
        _last_preceding_value(value_column, block_key, [ORDINAL_COLUMN]), "_carried"
    )
    return blocks.join(carryover, block_key).select(
        *df.columns, previous.alias(output_column)
    )
