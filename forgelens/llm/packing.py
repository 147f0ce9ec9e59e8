"""Bin-pack tokenized documents into fixed-capacity sequences, splitting only oversized documents.

Pieces are hash-partitioned into pools of bounded size, each a representative sample of the length
distribution. Within a pool, the reduction of Martello and Toth ("Lower bounds and reduction
procedures for the bin packing problem", 1990) first fixes sequences of up to three pieces that are
guaranteed to appear in some optimal packing of the pool. Best-fit decreasing then packs the rest.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count_if,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from forgelens.llm.arrays import Ragged, lengths_to_offsets
from forgelens.llm.tasks import (
    Batches,
    map_batches,
    group_sorted_batches,
    iter_slices,
    sanitize_text,
)
from forgelens.llm.tokenizing import ENCODE_BYTES, Encoding
from forgelens.operators.relational import lookup_join
from forgelens.sources.scratch import materialize

_PLACEMENT_COLUMNS = ("sequence_id", "offset", "by_dominance")


def split_into_pieces(
    documents: DataFrame, encoding: Encoding, capacity: int
) -> DataFrame:
    """Tokenize each ``text`` and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` in the document, ``length``, and ``ids`` as
    little-endian unsigned 32-bit integers. A null or empty text yields only the end-of-text token.
    Every row is treated as a document, including duplicates and rows with a null ``doc_id``. Other
    columns are ignored.
    """
    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(texts, partial(_encode_and_split, encoding, capacity), schema)


def pack_pieces(pieces: DataFrame, capacity: int, pool_size: int = 50_000) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each (``doc_id``, ``piece``, ``length``) row.

    ``by_dominance`` indicates whether the reduction fixed the row's sequence. Existing columns with
    these three names are replaced and all others are preserved. Duplicate rows are placed
    separately. Ties in length are broken by ``doc_id`` and ``piece``, so the placement of distinct
    pieces does not depend on partitioning. Empty input gives empty output.

    Raises ``ValueError`` if any length is null or not between 1 and ``capacity``.
    """
    row_struct = struct(
        *(pieces[f"`{name}`"] for name in pieces.drop(*_PLACEMENT_COLUMNS).columns)
    )
    # Materialize the row ids so that they stay stable across task retries.
    with_row_ids = pieces.select(
        row_struct.alias("it"), monotonically_increasing_id().alias("row")
    )
    materialized = materialize(with_row_ids)
    has_valid_length = col("it.length").between(1, capacity)
    num_rows, num_valid = materialized.agg(
        F.count("*"), count_if(has_valid_length)
    ).first()
    if num_valid < num_rows:
        raise ValueError(
            f"{num_rows - num_valid} pieces have no length between 1 and {capacity}"
        )

    num_pools = max(-(-num_rows // pool_size), 1)
    keys = materialized.selectExpr(
        "row", "it.doc_id", "it.piece", "bigint(it.length) AS length"
    )
    partitioned = (
        _assign_pools(keys, num_pools, pool_size)
        .repartitionById(num_pools, "pool")
        .sortWithinPartitions("pool", "length", "doc_id", "piece", "row")
        .select("pool", "row", "length")
    )
    schema = "row long, sequence_id long, offset long, by_dominance boolean"
    placements = map_batches(partitioned, partial(_pack_pools, capacity), schema)
    return materialized.join(placements, "row").select("it.*", *_PLACEMENT_COLUMNS)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def reduce_by_dominance(
    lengths: Iterable[int], capacity: int
) -> tuple[list[list[int]], list[int]]:
    """Return the sequences that can be fixed without losing optimality, and the remaining lengths."""
    remaining = _Multiset(lengths)
    fixed_sequences = []
    previous_count = -1
    while previous_count < len(fixed_sequences):
        previous_count = len(fixed_sequences)
        for length in remaining.sizes[::-1]:
            while remaining.counts[length]:
                remaining.remove(length)
                fill_lengths = _find_dominant_fill(remaining, capacity - length)
                if fill_lengths is None:
                    remaining.add(length)
                    break
                for fill_length in fill_lengths:
                    remaining.remove(fill_length)
                fixed_sequences.append([length, *fill_lengths])
    return fixed_sequences, list(remaining.ascending())


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Pack each length, longest first, into the sequence with the least free space that fits it."""
    sequences = []
    free_spaces = _Multiset([])
    sequences_by_space = defaultdict(list)
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(free_spaces.sizes, length)
        if idx < len(free_spaces.sizes):
            free_space = free_spaces.sizes[idx]
            free_spaces.remove(free_space)
            sequence = sequences_by_space[free_space].pop()
        else:
            free_space, sequence = capacity, []
            sequences.append(sequence)
        sequence.append(length)
        free_spaces.add(free_space - length)
        sequences_by_space[free_space - length].append(sequence)
    return sequences


class _Multiset:
    """A sorted multiset of integers. Operations scale with the few distinct ``sizes``."""

    def __init__(self, sizes: Iterable[int]):
        self.counts = Counter(sizes)
        self.sizes = sorted(self.counts)

    def add(self, size: int) -> None:
        if not self.counts[size]:
            insort(self.sizes, size)
        self.counts[size] += 1

    def remove(self, size: int) -> None:
        self.counts[size] -= 1
        if not self.counts[size]:
            del self.sizes[bisect_left(self.sizes, size)]

    def largest(self, limit: int, beside: int | None = None) -> int:
        """Return the largest element up to ``limit``, excluding one copy of ``beside``; 0 if none."""
        idx = bisect_right(self.sizes, limit)
        if idx and self.sizes[idx - 1] == beside and self.counts[beside] == 1:
            idx -= 1
        return self.sizes[idx - 1] if idx else 0

    def ascending(self, above: int = 0) -> Iterator[int]:
        for idx in range(bisect_right(self.sizes, above), len(self.sizes)):
            yield from repeat(self.sizes[idx], self.counts[self.sizes[idx]])

    def can_fit(self, count: int, free_space: int, above: int = 0) -> bool:
        """Return whether ``count`` elements larger than ``above`` fit in ``free_space`` together."""
        smallest = list(islice(self.ascending(above), count))
        return len(smallest) == count and sum(smallest) <= free_space


def _find_dominant_fill(remaining: _Multiset, free_space: int) -> list[int] | None:
    """Return up to two lengths that dominate every other fill of ``free_space``, or None if unproven.

    Fill A dominates fill B if B's pieces can be partitioned into groups that each fit in the space
    of a separate piece of A. Replacing B with A then never increases the number of sequences.
    """
    first = remaining.largest(free_space)
    if not first:
        return []
    if first == free_space or not remaining.can_fit(2, free_space):
        return [first]
    if remaining.can_fit(3, free_space):
        return None
    if second := remaining.largest(free_space - first, beside=first):
        # This pair dominates unless two lengths that both exceed `second` fit together.
        return (
            None if remaining.can_fit(2, free_space, above=second) else [first, second]
        )
    small_sizes = remaining.sizes[: bisect_right(remaining.sizes, free_space // 2)]
    has_better_pair = any(
        size + remaining.largest(free_space - size, beside=size) > first
        for size in small_sizes
    )
    return None if has_better_pair else [first]


def _encode_and_split(encoding: Encoding, capacity: int, batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], ENCODE_BYTES):
            ids = encoding.encode(batch["text"][row_slice])
            piece_indices = Ragged.ranges(
                np.zeros(len(ids), np.int64), -(-ids.lengths // capacity)
            )
            starts = piece_indices.values * capacity
            lengths = np.minimum(ids.lengths[piece_indices.owners] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(piece_indices.owners),
                    "piece": piece_indices.values.astype(np.int32),
                    "start": starts,
                    "length": lengths,
                    "ids": Ragged(ids.values, lengths_to_offsets(lengths)).to_binary(),
                }
            )


def _assign_pools(keys: DataFrame, num_pools: int, pool_size: int) -> DataFrame:
    """Add a hash-based ``pool``. Duplicates share a pool, but hot keys are salted to avoid skew."""
    keyed = keys.withColumn("key", xxhash64("doc_id", "piece", "length"))
    hot_keys = (
        keyed.groupBy("key").count().where(col("count") > max(pool_size // 100, 1))
    )
    salt = when(isnotnull("count"), col("row"))
    pool = pmod(xxhash64("key", salt), lit(num_pools)).cast("int")
    return lookup_join(keyed, hot_keys, ["key"]).withColumn("pool", pool)


def _pack_pools(capacity: int, batches: Batches) -> Batches:
    for pool in group_sorted_batches(batches, "pool"):
        fixed_sequences, remaining = reduce_by_dominance(
            pool["length"].to_numpy().tolist(), capacity
        )
        sequences = fixed_sequences + best_fit_decreasing(remaining, capacity)
        lengths = np.fromiter(chain.from_iterable(sequences), np.int64)
        lengths_by_sequence = Ragged(
            lengths, lengths_to_offsets([len(sequence) for sequence in sequences])
        )
        sequence_indices = lengths_by_sequence.owners
        prefix_sums = lengths_to_offsets(lengths)
        offsets = (
            prefix_sums[:-1] - prefix_sums[lengths_by_sequence.bounds[sequence_indices]]
        )
        # The pool's rows are sorted by length, and pieces of equal length are interchangeable.
        order = np.argsort(lengths, kind="stable")
        yield pa.record_batch(
            {
                "row": pool["row"],
                "sequence_id": (pool["pool"][0].as_py() << 32)
                + sequence_indices[order],
                "offset": offsets[order],
                "by_dominance": sequence_indices[order] < len(fixed_sequences),
            }
        )
