"""Join helpers for skewed data, where one key accounts for a large share of the rows.

One facility can own a third of all equipment rows. Spark's AQE skew join optimization does not apply when
the other side of the join is an aggregate, so this module detects hot keys by sampling and salts them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from careatlas.functions.columns import case_when

# Session config keys and their defaults: the maximum size of a small table, and the minimum row count
# of a hot key.
SMALL_TABLE_BYTES_CONF = ("spark.careatlas.smallTableBytes", str(4 * 1024 * 1024))
HOT_KEY_ROWS_CONF = ("spark.careatlas.hotKeyRows", "100000")

MAX_HOT_KEYS = 1000
_SAMPLES_PER_HOT_KEY = 100
_MIN_SALT_BUCKETS = 8
_BLOOM_FILTER_WORDS = 2**20
_ROW_GROUP_BYTES = 128 * 1024**2
_SALT = "_slice"
_KEY_HASH = "_key_hash"

# Maps each hot key to its number of salt buckets.
HotKeys = Mapping[Hashable, int]
# Salt every key when the input cannot be sampled (e.g. a stream), since any key may be hot.
_OTHER_KEYS = object()
SALT_ALL_KEYS: HotKeys = {_OTHER_KEYS: _MIN_SALT_BUCKETS}


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the small-table threshold."""
    return _estimate_size_bytes(df) <= int(
        df.sparkSession.conf.get(*SMALL_TABLE_BYTES_CONF)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small; otherwise return it unchanged."""
    return broadcast(df) if is_small(df) else df


def apply_bloom_filter(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` is in the single-column ``keys_df``, plus some false positives, without shuffling ``df``.

    The Bloom filter sets three bits in one word per key. It is capped at ``_BLOOM_FILTER_WORDS`` words, so it can
    be broadcast for any number of keys; beyond about ten million keys, only the false positive rate increases.
    """

    def build_bloom_columns(value: Column) -> dict[str, Column]:
        bit_positions = (pmod(F.hash(value, lit(seed)), lit(64)) for seed in range(3))
        bitmask = reduce(
            Column.bitwiseOR,
            (
                call_function("shiftleft", expr("1L"), position)
                for position in bit_positions
            ),
        )
        return {
            "_word": pmod(xxhash64(value), lit(_BLOOM_FILTER_WORDS)),
            "_bits": bitmask,
        }

    bloom_filter = (
        keys_df.withColumns(build_bloom_columns(keys_df[0]))
        .groupBy("_word")
        .agg(bit_or("_bits").alias("_set_bits"))
    )
    probed_df = df.withColumns(build_bloom_columns(key)).join(
        broadcast(bloom_filter), "_word"
    )
    return probed_df.filter("_bits & _set_bits = _bits").select(*df.columns)


def detect_hot_keys(df: DataFrame, key: Column) -> HotKeys:
    """Sample ``df`` and map the hot values of ``key``, including null, to salt bucket counts.

    Small tables are not sampled and have no hot keys. Bucket counts scale with key frequency, so replicated
    rows stay a tiny share of the join. A key outside the ``MAX_HOT_KEYS`` most frequent accounts for under
    0.1% of the rows and is not salted.
    """
    if is_small(df):
        return {}
    conf = df.sparkSession.conf
    threshold = int(conf.get(*HOT_KEY_ROWS_CONF))
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    weight = (count("*") / fraction / threshold).alias("weight")
    key_weights = df.sample(fraction, seed=0).groupBy(key.alias("key")).agg(weight)
    top_keys = (
        key_weights.filter("weight >= 1").orderBy(desc("weight")).take(MAX_HOT_KEYS)
    )
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    return {
        row.key: _MIN_SALT_BUCKETS
        * min(2 ** math.ceil(math.log2(row.weight)), num_partitions)
        for row in top_keys
    }


def _salt_bucket_count(key: str, hot: HotKeys) -> Column:
    keys_by_bucket_count = defaultdict(list)
    for value in hot.keys() - {_OTHER_KEYS}:
        keys_by_bucket_count[hot[value]].append(value)
    branches = [
        (col(key).isin(values), num_buckets)
        for num_buckets, values in keys_by_bucket_count.items()
    ]
    default_buckets = hot.get(_OTHER_KEYS, 1)
    return case_when(
        [(col(key).isNull(), hot.get(None, default_buckets)), *branches],
        default=default_buckets,
    )


def compute_salt(df: DataFrame, key: str, hot: HotKeys) -> Column:
    """Return a salt that distributes each hot key's rows across its buckets; all other rows get salt 0.

    The salt is a hash of the row's content, so it is deterministic across task retries.
    """
    num_buckets = _salt_bucket_count(key, hot)
    # Keep the salt non-nullable regardless of ``hot``: streams that store it in state need a stable schema.
    return coalesce(
        when(num_buckets > 1, pmod(F.hash(*df.columns), num_buckets)), lit(0)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join like ``left.join(right, on, how)``, salting hot values of the first join key to mitigate skew.

    Left rows with a hot key are split across salt buckets, and matching right rows are replicated to every bucket.
    The result does not depend on ``hot``, which is detected by sampling ``left`` unless the caller provides it.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would return the copies of unmatched right rows"
        )
    join_keys = [on] if isinstance(on, str) else list(on)
    if hot is None:
        hot = detect_hot_keys(left, col(join_keys[0]))
    if not hot:
        return left.join(right, join_keys, how)

    salted_left = left.withColumn(_SALT, compute_salt(left, join_keys[0], hot))
    replicated_right = right.withColumn(
        _SALT, explode(sequence(lit(0), _salt_bucket_count(join_keys[0], hot) - 1))
    )
    return salted_left.join(replicated_right, [*join_keys, _SALT], how).drop(_SALT)


def composite_key_salted_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``salted_join`` on a composite key of any column types, detecting skew on a hash of the whole key."""
    hashed_dfs = [
        df.withColumn(_KEY_HASH, xxhash64(*join_keys)) for df in (left, right)
    ]
    return salted_join(*hashed_dfs, [_KEY_HASH, *join_keys], how).drop(_KEY_HASH)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a stored lookup table with few rows per key, using a broadcast join if it is small, else a salted join."""
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return composite_key_salted_join(df, lookup_df, join_keys, how)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work if its few files may each hold a single row group.

    This only applies with fewer row groups than cores, so it never shuffles a large table.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_files = len(df.inputFiles())
    needs_repartition = (
        num_files < num_cores
        and not is_small(df)
        and _estimate_size_bytes(df) <= num_files * _ROW_GROUP_BYTES
    )
    return df.repartition(num_cores) if needs_repartition else df
