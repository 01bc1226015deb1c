"""Parse delimited files into records in parallel across file splits, including multiline quoted fields.

Whether a line ending terminates a record depends on all the preceding text. However, a line can apply only one of four
transitions to the quote state (inside or outside quotes): preserve it, toggle it, or set it to either value. The same
holds for a sequence of lines. Each split therefore computes its end state for both possible start states, and a window
over one row per split resolves the actual states. Each task then parses the records in its own splits: only records
that span multiple splits are shuffled or materialized.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby, pairwise
from queue import SimpleQueue
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    lag,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    struct,
    when,
)

from careatlas.functions import delimited
from careatlas.operators.relational import union_all
from careatlas.session import materialized, clone_session, ship_package
from careatlas.sources.storage import StoragePath
from careatlas.sources.tables import create_literal_table

_SPLIT = ["file_path", "split"]
# Whether text ends inside quotes for each start state. The values are the identity transition (text with no quotes).
_EFFECTS = {"from_outside": False, "from_inside": True}
_EFFECT_SCHEMA = (
    "file_path string, split long, from_outside boolean, from_inside boolean"
)
_PIECE_SCHEMA = (
    "file_path string, split long, is_open boolean, number long, value string"
)
_MIN_SPLITS = "spark.sql.files.minPartitionNum"
_TASK_BYTES = "spark.sql.files.maxPartitionBytes"
_PATIENCE_SECONDS = 1
_PROBES, _PROBE_BYTES = 4, 16 * 1024


class FileStats(NamedTuple):
    """Statistics collected in a single pass over the lines of a non-empty file."""

    uri: str
    nb_bytes: int
    nb_lines: int
    nb_text_bytes: int
    """Uncompressed size of the lines, excluding line endings."""
    is_split: bool
    is_tidy: bool
    """True if every line is empty or an RFC 4180 record and the first is the header. The fields below require this."""
    header: list[str]
    most_fields: int


def most_fields(record_column: str, separator: str) -> Column:
    """Return an aggregate expression for the maximum number of fields in a record.

    ``collect_set`` lets Spark use hash aggregation when also selecting a group's first record. A plain ``max`` would
    use sort aggregation and sort all the text.
    """
    return array_max(collect_set(delimited.field_count(record_column, separator)))


def inspect_files(spark: SparkSession, path: str, separator: str) -> list[FileStats]:
    """Collect file statistics in one pass, with one task per split. The result is bounded by Spark's file listing."""
    line = col("value")
    lines_df = spark.read.text(path).select(
        "_metadata.*", monotonically_increasing_id().alias("line"), line
    )
    first_line = min_by(line, struct("file_block_start", "line"))
    stats_df = lines_df.groupBy("file_path", "file_size").agg(
        count("*"),
        F.sum(octet_length(line)),
        F.max("file_block_start") > 0,
        bool_and(delimited.is_standard_line("value", separator)) & (first_line != ""),
        delimited.field_values(first_line, separator),
        most_fields("value", separator),
    )
    return sorted(FileStats(*row) for row in stats_df.collect())


def filter_by_files(rows: DataFrame, files: Sequence[FileStats]) -> DataFrame:
    """Filter a file scan to the rows from ``files``. Spark prunes the other files without opening them."""
    return rows.filter(col("_metadata.file_path").isin([file.uri for file in files]))


def _detect_line_ending(spark: SparkSession, file: FileStats) -> str:
    """Return LF, or CR if more samples contain it. Either yields the same records, but this keeps lines short."""
    if not file.is_split:
        return "\n"
    offsets = range(0, file.nb_bytes, file.nb_bytes // _PROBES + 1)
    samples = StoragePath.of_uri(spark, file.uri).excerpts(offsets, _PROBE_BYTES)
    return max(
        "\n\r", key=lambda eol: sum(eol.encode() in sample for sample in samples)
    )


def read_raw_lines(
    spark: SparkSession, path: str, files: Sequence[FileStats]
) -> DataFrame:
    """Read ``(file_path, file_size, split, value, line_end)`` rows, splitting on LF or CR and preserving the other."""
    line_endings = {file.uri: _detect_line_ending(spark, file) for file in files}
    return union_all(
        filter_by_files(
            spark.read.text(path, lineSep=eol),
            [file for file in files if line_endings[file.uri] == eol],
        )
        .selectExpr(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_block_start AS split",
            "value",
        )
        .withColumn("line_end", lit(eol))
        for eol in sorted(set(line_endings.values()))
    )


def scan_with_fixed_splits(
    spark: SparkSession,
    files: Sequence[FileStats],
    scan: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Apply ``scan`` to ``files`` with the same splits in every pass, even if session settings or core counts change.

    The task count is based on the uncompressed size. By default Spark would size partitions by compressed size,
    and sorting their rows would spill to disk.
    """
    parallelism = (
        spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
        or spark.sparkContext.defaultParallelism
    )
    task_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(_TASK_BYTES)
    )
    min_tasks = math.ceil(sum(file.nb_text_bytes for file in files) / task_bytes)
    num_tasks = max(min_tasks, int(spark.conf.get(_MIN_SPLITS, None) or parallelism))
    df = scan(clone_session(spark, {_MIN_SPLITS: str(num_tasks)}))
    # A scan keeps the split settings of the session that created it, while a union uses its first input's session.
    return create_literal_table(spark, [], df.schema).union(df)


def _add_quote_transitions(lines_df: DataFrame, separator: str) -> DataFrame:
    """Add ``from_outside`` and ``from_inside``: whether each line ends inside quotes given that start state."""
    quote_prefixed_line = concat(lit('"'), "value")
    return lines_df.withColumns(
        {
            "from_outside": delimited.has_unclosed_quote("value", separator),
            "from_inside": ~col("value").contains('"')
            | delimited.has_unclosed_quote(quote_prefixed_line, separator),
        }
    )


def _group_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    """Group a scan task's lines by split. Relies on each split's lines being contiguous and in order."""

    def slice_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stops = {
                stop
                for name in _SPLIT
                for stop in pc.run_end_encode(batch[name]).run_ends.to_pylist()
            }
            yield from (
                batch[start:stop] for start, stop in pairwise([0, *sorted(stops)])
            )

    return groupby(
        slice_batches(),
        key=lambda batch: {name: batch[name][0].as_py() for name in _SPLIT},
    )


def _compute_quote_states(batch: pa.RecordBatch, begins_inside: bool) -> np.ndarray:
    """Return whether each line in a batch of consecutive lines ends inside quotes."""
    from_outside, from_inside = (
        batch[name].to_numpy(zero_copy_only=False) for name in _EFFECTS
    )
    is_toggled = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset_index = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(batch)) + 1, 0)
    )
    return (
        np.append(begins_inside, from_outside != is_toggled)[last_reset_index]
        != is_toggled
    )


def _compute_split_transitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for split_key, split_batches in _group_batches_by_split(batches):
        transitions = _EFFECTS
        for batch in split_batches:
            transitions = {
                name: bool(_compute_quote_states(batch, state)[-1])
                for name, state in transitions.items()
            }
        yield pa.RecordBatch.from_pylist([split_key | transitions])


def _resolve_split_quote_states(lines_df: DataFrame, separator: str) -> DataFrame:
    """Return each split's quote states (``begins_inside``, ``ends_inside``) and whether its file is ``unclosed``."""
    transitions_df = _add_quote_transitions(lines_df, separator).select(
        *_SPLIT, *_EFFECTS
    )
    file_window = Window.partitionBy("file_path").orderBy("split")
    running_window = file_window.rowsBetween(Window.unboundedPreceding, 0)
    is_toggled = (
        count_if(expr("from_outside AND NOT from_inside")).over(running_window) % 2 == 1
    )
    reset_state = when(
        expr("from_outside = from_inside"), col("from_outside") != is_toggled
    )
    ends_inside = (
        coalesce(last(reset_state, ignorenulls=True).over(running_window), lit(False))
        != is_toggled
    )
    return (
        transitions_df.mapInArrow(_compute_split_transitions, _EFFECT_SCHEMA)
        .withColumn("ends_inside", ends_inside)
        .select(
            *_SPLIT,
            lag("ends_inside", default=False).over(file_window).alias("begins_inside"),
            "ends_inside",
            max_by("ends_inside", "split")
            .over(Window.partitionBy("file_path"))
            .alias("unclosed"),
        )
    )


def _prefetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefetch one batch ahead, and keep prefetching at a throttled rate while the consumer is blocked.

    Input and output share one socket. A packet lost while the buffers are full in both directions is only recovered
    once the worker reads more input, so a worker that simply blocked on its output could deadlock.
    """
    batch_queue = SimpleQueue()
    demand = threading.Semaphore(0)
    stop_event = threading.Event()

    def prefetch() -> None:
        try:
            while (
                not stop_event.is_set() and (batch := next(batches, None)) is not None
            ):
                batch_queue.put(batch)
                demand.acquire(timeout=_PATIENCE_SECONDS)
        finally:
            batch_queue.put(None)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(prefetch)
        try:
            while (batch := batch_queue.get()) is not None:
                if batch_queue.empty():
                    demand.release()
                yield batch
        finally:
            stop_event.set()
        future.result()


def _merge_quoted_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_fragment_batch(
        split_key: dict, start: int, values: pa.Array, is_open: bool
    ) -> pa.RecordBatch:
        constants = {
            name: pa.repeat(value, len(values))
            for name, value in (split_key | {"is_open": is_open}).items()
        }
        return pa.record_batch(
            constants
            | {"number": start + np.arange(len(values), dtype="int64"), "value": values}
        )

    def concat_lines(
        lines: pa.Array, stops: Sequence[int], line_end: pa.Scalar
    ) -> pa.Array:
        return pc.binary_join(
            pa.ListArray.from_arrays(np.append(0, stops).astype("int32"), lines),
            line_end,
        )

    for split_key, split_batches in _group_batches_by_split(
        _prefetch_batches(iter(batches))
    ):
        in_quotes = None
        pending_lines = []
        fragment_index = 0
        for batch in split_batches:
            states = _compute_quote_states(
                batch,
                batch["begins_inside"][0].as_py() if in_quotes is None else in_quotes,
            )
            in_quotes, line_end, stops = (
                states[-1],
                batch["line_end"][0],
                np.flatnonzero(~states) + 1,
            )
            pending_lines.append(batch["value"])
            if len(stops):
                values = pa.concat_arrays(pending_lines)
                stops += len(values) - len(batch)
                yield build_fragment_batch(
                    split_key,
                    fragment_index,
                    concat_lines(values, stops, line_end),
                    False,
                )
                pending_lines = [values[stops[-1] :]]
                fragment_index = fragment_index + len(stops)
        if in_quotes:
            values = pa.concat_arrays([*pending_lines, pa.array([""], line_end.type)])
            yield build_fragment_batch(
                split_key,
                fragment_index,
                concat_lines(values, [len(values)], line_end),
                True,
            )


def _build_record_fragments(
    lines_df: DataFrame, splits_df: DataFrame, separator: str
) -> DataFrame:
    """Break each split's text into fragments at unquoted line endings, indexed by ``number`` within the split.

    ``continues`` flags the first fragment of a split that begins inside quotes; ``is_open`` flags the last fragment of
    a split that ends inside quotes.
    """
    # The table is no larger than Spark's own list of splits, and a broadcast join preserves line order.
    start_states_df = broadcast(splits_df.select(*_SPLIT, "begins_inside"))
    lines_df = _add_quote_transitions(
        lines_df.drop("file_size").join(start_states_df, _SPLIT), separator
    )
    fragments_df = lines_df.mapInArrow(_merge_quoted_lines, _PIECE_SCHEMA).join(
        start_states_df, _SPLIT
    )
    return fragments_df.withColumn("continues", expr("begins_inside AND number = 0"))


def _merge_cross_split_fragments(fragments_df: DataFrame) -> DataFrame:
    """Concatenate fragments across split boundaries, keeping the first fragment's ``split`` and ``number``."""
    group_id = count_if(~col("continues")).over(
        Window.partitionBy("file_path").orderBy("split", "number")
    )
    parts = sort_array(collect_list(struct("split", "number", "value"))).alias("parts")
    grouped_df = (
        fragments_df.filter("continues OR is_open")
        .withColumn("begun", group_id)
        .groupBy("file_path", "begun")
        .agg(parts)
    )
    return grouped_df.selectExpr(
        "file_path",
        "parts[0].split AS split",
        "parts[0].number AS number",
        "concat_ws('', parts.value) AS value",
    )


def read_multiline_records(
    spark: SparkSession, path: str, separator: str, files: Sequence[FileStats]
) -> DataFrame:
    """Read files of any size and layout as ``(file_path, place, record)``; ``place`` is the sort key within a file.

    Like any scan, the result rereads the files on each action. A file that ends inside quotes yields only null
    records, so that no task has to buffer its unterminated last field.
    """
    ship_package(spark)
    lines_df = scan_with_fixed_splits(
        spark, files, lambda session: read_raw_lines(session, path, files)
    )
    splits_df = materialized(_resolve_split_quote_states(lines_df, separator))
    valid_splits_df = splits_df.filter("NOT unclosed")
    text_df = (
        _build_record_fragments(lines_df, valid_splits_df, separator)
        .filter("NOT (continues OR is_open)")
        .select(*_SPLIT, "number", "value")
    )
    spanned_splits_df = valid_splits_df.filter("begins_inside OR ends_inside")
    if not spanned_splits_df.isEmpty():
        text_df = text_df.union(
            materialized(
                _merge_cross_split_fragments(
                    _build_record_fragments(lines_df, spanned_splits_df, separator)
                )
            )
        )

    # With mixed line endings, the text between two detected line endings may contain several records.
    records_df = text_df.select(
        "*",
        posexplode(delimited.split_records("value", separator)).alias(
            "index", "record"
        ),
    )
    indexed_df = records_df.selectExpr(
        "file_path", "struct(split, number, index) AS place", "record"
    )
    return union_all([indexed_df, splits_df.filter("unclosed").select("file_path")])
