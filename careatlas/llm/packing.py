"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

See Csirik et al., *On the sum-of-squares algorithm for bin packing*, JACM 2006.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from careatlas.llm.batches import (
    lengths_to_offsets,
    configure_executors,
    sanitize_text,
    expand_run_lengths,
    iter_text_slices,
)
from careatlas.llm.byte_bpe import Vocabulary, codec_of
from careatlas.operators.skew import broadcast_if_small
from careatlas.session import materialized

_PIECE_ID = "_piece_id"


def chunk_documents(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id`` and return pieces as ``(doc_id, piece, start, length, ids)``.

    Only documents longer than ``capacity`` are split; the first piece may be shorter and the rest are full. ``ids``
    holds little-endian uint32 token ids. A null or empty text yields one piece containing only ``end_id``. Duplicate
    rows and rows with a null id get no special handling. No shuffle is required.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, doc_offsets = codec_of(broadcast_vocabulary.value).encode(batch["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id)
        n_ids = np.diff(doc_offsets) + 1
        doc_index, piece_index = expand_run_lengths((n_ids - 1) // capacity + 1)
        ends = (n_ids[doc_index] - 1) % capacity + 1 + piece_index * capacity
        starts = np.maximum(ends - capacity, 0)
        buffers = [
            None,
            pa.py_buffer(
                (lengths_to_offsets(ends - starts) * ids.itemsize).astype(np.int32)
            ),
            pa.py_buffer(ids),
        ]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids": pa.Array.from_buffers(pa.binary(), len(piece_index), buffers),
            }
        )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            chunk_batch(batch[rows])
            for batch in batches
            for rows in iter_text_slices(batch["text"])
        )

    configure_executors(documents.sparkSession)
    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        chunk_partition, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Pack items in the given order and return each item's bin and its offset within that bin.

    Let ``N(g)`` be the number of open bins with remaining capacity (gap) ``g``. Each item goes to the bin that
    minimises the sum of ``N(g)**2``, with ties going to the tightest fit. This keeps a range of gap sizes available for
    later items to fill exactly. Because the input is finite, a new bin is opened only when the item fits no open bin.
    """
    # Adding a bin with a given gap changes the sum by 2N + 1; removing one, by 1 - 2N. Full bins are excluded.
    add_cost = np.ones(capacity)
    remove_cost = np.full(capacity, np.inf)
    add_cost[0] = 0
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]

    def update_costs(gap: int) -> None:
        count = len(bins_by_gap[gap])
        add_cost[gap], remove_cost[gap] = 2 * count + 1, (
            1 - 2 * count if count else np.inf
        )

    bins, offsets, n_bins = [], [], 0
    for length in lengths:
        costs = remove_cost[length:] + add_cost[: capacity - length]
        if len(costs) and costs[remaining := int(costs.argmin())] < np.inf:
            bin_id = bins_by_gap[remaining + length].pop()
            update_costs(remaining + length)
        else:
            bin_id = n_bins
            remaining = capacity - length
            n_bins = n_bins + 1
        if remaining:
            bins_by_gap[remaining].append(bin_id)
            update_costs(remaining)
        bins.append(bin_id)
        offsets.append(capacity - remaining - length)
    return bins, offsets


def pack_pieces(
    pieces: DataFrame, capacity: int, block_pieces: int = 16_384
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, so that the pieces of a sequence are contiguous.

    A full piece forms its own sequence and is not shuffled. For shorter pieces, only the keys and lengths are
    hash-partitioned into blocks of about ``block_pieces`` rows, and each block is packed longest piece first. Existing
    ``sequence_id`` and ``offset`` columns are replaced; other columns are preserved. Raises ``ValueError`` if any
    ``length`` is not between 1 and ``capacity``.
    """
    # Materialise so the generated ids are stable across task retries. A sequence takes the id of its first piece.
    indexed = materialized(
        pieces.drop("sequence_id", "offset").withColumn(
            _PIECE_ID, monotonically_increasing_id()
        )
    )
    is_full = col("length") == capacity
    is_short = col("length").between(1, capacity - 1)
    n_pieces, n_full, n_short = indexed.agg(
        F.count("*"), count_if(is_full), count_if(is_short)
    ).first()
    if n_full + n_short < n_pieces:
        raise ValueError(
            f"{n_pieces - n_full - n_short} pieces have no length from 1 to {capacity}"
        )

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(
            [(name, "descending") for name in ("length", "doc_id", "piece", _PIECE_ID)]
        )
        bins, offsets = map(
            np.array, pack_sum_of_squares(block["length"].to_pylist(), capacity)
        )
        piece_ids = block[_PIECE_ID].to_numpy()
        return pa.table(
            {
                _PIECE_ID: piece_ids,
                "sequence_id": piece_ids[offsets == 0][bins],
                "offset": offsets,
            }
        )

    configure_executors(pieces.sparkSession)
    short_pieces = indexed.filter(is_short)
    block_id = pmod(
        xxhash64("doc_id", "piece", "length"),
        lit(math.ceil(n_short / block_pieces) or 1),
    )
    by_block = short_pieces.select(
        _PIECE_ID, "doc_id", "piece", "length", block_id.alias("block")
    ).groupBy("block")
    assignments = materialized(
        by_block.applyInArrow(
            pack_block, f"{_PIECE_ID} long, sequence_id long, offset long"
        )
    )
    full_pieces = indexed.filter(is_full).selectExpr(
        "*", f"{_PIECE_ID} AS sequence_id", "0L AS offset"
    )
    return full_pieces.drop(_PIECE_ID).union(
        short_pieces.join(broadcast_if_small(assignments), _PIECE_ID).drop(_PIECE_ID)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, ids, documents)``, listing each piece's offset, length and ``doc_id``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    return packed.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece["ids"])
        ).alias("ids"),
        transform(sorted_pieces, lambda piece: piece.dropFields("ids")).alias(
            "documents"
        ),
    )
