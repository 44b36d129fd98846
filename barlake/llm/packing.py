"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., JACM 2006).

Each piece is placed to minimize the sum, over all gap sizes (remaining capacities), of the squared number of open
sequences with that gap. This keeps gaps of all sizes available, so later pieces tend to fit exactly. Only lengths are
shuffled and packed; token ids are joined back in when the sequences are assembled.
"""

import zlib
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    flatten,
    format_string,
    inline,
    lit,
    pmod,
    raise_error,
    struct,
    xxhash64,
)

from barlake.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges
from barlake.llm.batches import to_list_array, python_texts, run_kernel, whole_text
from barlake.llm.bpe import ENCODE_BATCH_BYTES, Codec
from barlake.scratch import materialize_to_parquet

SEQUENCE_CAPACITY = 2048
EOS_TOKEN_ID = 0

# Packing a shard independently wastes less than one sequence, and a task packs a shard this size in under a second.
PIECES_PER_SHARD = 32_768

_PIECE_SCHEMA = "piece: int, start: long, length: long, ids_crc32: long"
_PLACEMENT_SCHEMA = f"doc_id: long, {_PIECE_SCHEMA}, sequence_id: long, offset: long"
_PIECE_KEY = ["doc_id", "piece", "ids_crc32"]

_INFINITE_COST = np.iinfo(np.int64).max


def pack_documents(
    docs: DataFrame,
    codec: Codec,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = EOS_TOKEN_ID,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Build a packing plan for sequences of at most ``capacity`` tokens, with one row per document piece.

    ``end_id`` is appended to each document's tokens, so a null or empty document has one token. Only documents longer
    than a sequence are split, into full-length pieces and a remainder. Each row has ``doc_id``, ``piece``, its
    ``start`` in the document, its ``length``, ``ids_crc32`` (a checksum of its ids as little-endian 32-bit integers),
    and its assigned ``sequence_id`` and ``offset``. Every row of ``docs`` is packed, including duplicates and rows with
    a null id; other columns are dropped. Ties in length are broken by id, so the plan is independent of row order.
    """
    pieces_df = materialize_to_parquet(split_documents(docs, codec, capacity, end_id))
    n_shards = max(1, round(pieces_df.count() / shard_pieces))
    sharded_df = pieces_df.withColumn(
        "shard", pmod(xxhash64(*_PIECE_KEY), lit(n_shards))
    )

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        return _assign_sequences(
            shard.drop_columns("shard"), key[0].as_py() << 32, capacity
        )

    return sharded_df.groupBy("shard").applyInArrow(
        pack_shard, f"struct<{_PLACEMENT_SCHEMA}>"
    )


def assemble_sequences(
    docs: DataFrame,
    plan_df: DataFrame,
    codec: Codec,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Apply a plan, returning each ``sequence_id`` with its token ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    Fails if a document's tokens have changed since the plan was built.
    """
    pieces_df = split_documents(docs, codec, capacity, end_id, with_ids=True)
    tokens_df = pieces_df.select(
        struct(*_PIECE_KEY).alias("key"), "ids"
    ).dropDuplicates(["key"])
    joined_df = plan_df.withColumn("key", struct(*_PIECE_KEY)).join(
        tokens_df, "key", "left"
    )
    ids = coalesce(
        "ids",
        raise_error(
            format_string("Document %s changed since it was planned", "doc_id")
        ),
    )
    parts = array_sort(collect_list(struct("offset", "doc_id", ids.alias("ids"))))
    sequences_df = joined_df.groupBy("sequence_id").agg(parts.alias("parts"))
    columns = {
        "ids": flatten("parts.ids"),
        "doc_ids": col("parts.doc_id"),
        "offsets": col("parts.offset"),
    }
    return sequences_df.withColumns(columns).drop("parts")


def split_documents(
    docs: DataFrame, codec: Codec, capacity: int, end_id: int, with_ids: bool = False
) -> DataFrame:
    """Tokenize and split documents into pieces for :func:`pack_documents`, optionally including their token ``ids``."""
    kernel = partial(
        _tokenize_and_split,
        codec=codec,
        capacity=capacity,
        end_id=end_id,
        with_ids=with_ids,
    )
    fields = f"{_PIECE_SCHEMA}, ids: array<int>" if with_ids else _PIECE_SCHEMA
    pieces = run_kernel(
        kernel, f"array<struct<{fields}>>", whole_text(), slice_bytes=ENCODE_BATCH_BYTES
    )
    return docs.select(col("doc_id").cast("long"), pieces.alias("pieces")).select(
        "doc_id", inline("pieces")
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int, closing: bool = False
) -> np.ndarray:
    """Assign a zero-based sequence id to each of the ``lengths`` in order, breaking ties by best fit.

    Sequences are opened early to keep gaps available. With ``closing``, one is opened only if no other has room.
    """
    gap_counts = np.zeros(capacity, np.int64)
    sequences_by_gap = defaultdict(list)
    sequence_ids = []
    n_sequences = 0
    for length in lengths.tolist():
        # Change in the sum of squares if the piece leaves a gap of 0, 1, ...; the last entry is for a new sequence.
        costs = 2 * gap_counts[: capacity - length + 1] + 1
        costs[0] = 0
        costs[:-1] = np.where(
            gap_counts[length:],
            costs[:-1] - 2 * gap_counts[length:] + 1,
            _INFINITE_COST,
        )
        if closing:
            costs[-1] = _INFINITE_COST - 1
        gap = int(costs.argmin())
        if gap + length == capacity:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap + length].pop()
            gap_counts[gap + length] -= 1
        if gap:
            sequences_by_gap[gap].append(sequence_id)
            gap_counts[gap] += 1
        sequence_ids.append(sequence_id)
    return np.array(sequence_ids, np.int64)


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack ``lengths``, sorted descending, then repack the underfilled sequences since no more pieces will arrive."""
    sequence_ids = pack_sum_of_squares(lengths, capacity)
    needs_repacking = (np.bincount(sequence_ids, lengths) < capacity)[sequence_ids]
    repacked_ids = pack_sum_of_squares(lengths[needs_repacking], capacity, closing=True)
    reusable_ids = np.unique(sequence_ids[needs_repacking])
    if repacked_ids.max(initial=0) < len(reusable_ids):
        sequence_ids[needs_repacking] = reusable_ids[repacked_ids]
    return sequence_ids


def _assign_sequences(
    pieces: pa.Table, first_sequence_id: int, capacity: int
) -> pa.Table:
    pieces = pieces.sort_by(
        [("length", "descending"), *((column, "ascending") for column in _PIECE_KEY)]
    )
    lengths = pieces["length"].to_numpy()
    sequence_ids = pack_lengths(lengths, capacity)
    order = np.argsort(sequence_ids, kind="stable")
    sequence_ids = sequence_ids[order]
    shard_offsets = sizes_to_offsets(lengths[order])[:-1]
    offsets = shard_offsets - shard_offsets[np.searchsorted(sequence_ids, sequence_ids)]
    placements = pieces.take(order).append_column(
        "sequence_id", [first_sequence_id + sequence_ids]
    )
    return placements.append_column("offset", [offsets])


def _tokenize_and_split(
    texts: pa.Array, codec: Codec, capacity: int, end_id: int, with_ids: bool
) -> pa.Array:
    ids, doc_offsets = codec.encode(python_texts(texts))
    ids = np.insert(ids, doc_offsets[1:], end_id).astype("<i4", copy=False)
    doc_lengths = np.diff(doc_offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(
        doc_lengths[sizes_to_segment_ids(piece_counts)] - piece_indices * capacity,
        capacity,
    )
    piece_offsets = sizes_to_offsets(lengths)
    fields = {
        "piece": piece_indices.astype(np.int32),
        "start": piece_indices * capacity,
        "length": lengths,
        "ids_crc32": np.fromiter(
            map(zlib.crc32, np.split(ids, piece_offsets[1:-1])), np.int64
        ),
    }
    if with_ids:
        fields["ids"] = to_list_array(ids, piece_offsets)
    return to_list_array(
        pa.StructArray.from_arrays(fields.values(), list(fields)),
        sizes_to_offsets(piece_counts),
    )
