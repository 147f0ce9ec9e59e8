"""Mix sources according to target weights, producing shards of fixed-length blocks.

1. Concatenate each source's documents in pseudorandom order and split them into blocks.
2. For each output shard, sample from a multinomial how many slots each source fills.
3. Map a source's n-th draw to a block through a per-epoch pseudorandom permutation, so that every
   block is used once before any is repeated.
4. Join slots to blocks on source and block index.

These steps operate on sizes rather than text, and collect only one row per source to the driver.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import floor, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from forgelens.llm.arrays import GOLDEN_GAMMA, Ragged, to_ragged_bytes, mix64
from forgelens.llm.tasks import (
    Batches,
    coalesce_batches,
    map_batches,
    map_columns,
    map_texts,
    sanitize_text,
)
from forgelens.operators.relational import lookup_join
from forgelens.sources.scratch import Scratch, materialize

MAX_SOURCES = 100_000

# Weights by source, or a function from source names (code point order, null last) to weights.
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

# Shards are split into this many contiguous ranges, each sampled by a single task.
_NUM_SHARD_RANGES = 64
_WORD_PATTERN = re.compile(r"[^ \t-\r]+")


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``volume`` times the corpus size, at most ``max_epochs`` per source."""

    weights: Weights
    volume: float = 1.0
    max_epochs: int = 2
    block_size: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class MixResult:
    """The input rows with their offsets in each source (``documents``) and the mix (``spans``).

    A span places ``length`` tokens of a document, starting at token ``first``, at ``offset`` in the
    block assigned to ``slot`` of ``shard``. Only a source's last block and last draw can be partial.
    ``source_rank`` and ``start`` identify a document even when ids are duplicated.
    """

    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's ``size``, its source's size and ``target``, and tokens ``taken``."""
        keys = ["source_rank", "start", "size"]
        sampled_tokens = self.spans.groupBy(keys).agg(F.sum("length").alias("taken"))
        return lookup_join(self.documents, sampled_tokens, keys).select(
            *("doc_id", "size", "source_size", "target"),
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        text_bytes = to_ragged_bytes(texts)
        is_space = (text_bytes.values == 32) | (text_bytes.values - np.uint8(9) <= 4)
        can_start_word = np.append(True, is_space)
        can_start_word[text_bytes.bounds] = True
        return pa.array(
            text_bytes.holding(can_start_word[:-1] & ~is_space).reduce(np.add, np.int64)
        )

    return map_texts(count_words, "long", text)


def mix_sources(
    documents: DataFrame, recipe: MixConfig, size: Column | None = None
) -> MixResult:
    """Mix rows of ``doc_id``, ``source`` and ``text``. Tokens are words unless ``size`` is given.

    Each source contributes its target, rounded to a whole token, regardless of partitioning. Null
    is treated as a regular source, and a source without a weight contributes nothing. Null and
    empty texts have size 0 and are never sampled; long texts span multiple blocks. Every row counts
    as a document, including duplicates and rows with a null id. Other columns are ignored, and
    empty input produces an empty mix. Raises ``ValueError`` for more than ``MAX_SOURCES`` sources.
    """
    spark = documents.sparkSession
    size = word_count("text") if size is None else coalesce(size, lit(0)).cast("long")
    doc_sizes = documents.select(
        "doc_id",
        col("source").cast("string"),
        _content_key().alias("key"),
        size.alias("size"),
    )
    with Scratch(spark) as scratch:
        doc_sizes = scratch.save(doc_sizes)
        sources = _build_source_table(doc_sizes, recipe)
        doc_offsets = materialize(
            _with_source_offsets(doc_sizes, spark.createDataFrame(sources), recipe.seed)
        )
    slots = _generate_slots(
        spark, sources["source_size"].to_numpy(), sources["quota"].to_numpy(), recipe
    )
    return MixResult(doc_offsets, _fill_slots(slots, doc_offsets, recipe.block_size))


def build_mixed_documents(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    """Mix by word count and return a row of ``documents`` for each epoch that samples it.

    If an epoch samples only part of a document, ``text`` contains just that part, with a newline at
    each gap. Rows with the same id, source and text are assumed to match in all other columns.
    """
    ranges = array_sort(collect_list(array("first", col("first") + col("length"))))
    samples = (
        mix_sources(documents, recipe)
        .spans.groupBy("source_rank", "start", "epoch", "doc_id", "key", "size")
        .agg(when(F.sum("length") < col("size"), ranges).alias("ranges"))
        .select("doc_id", "key", "ranges")
    )
    # Plain, non-null join keys let the deduplication and the join share one shuffle of the texts.
    join_keys = ["doc_id", "key"]
    hashed_id = xxhash64("doc_id").alias("doc_id")
    keyed_docs = documents.select(
        hashed_id, _content_key().alias("key"), struct("*").alias("row")
    )
    sampled_docs = keyed_docs.dropDuplicates(join_keys).join(
        samples.select(hashed_id, "key", "ranges"), join_keys
    )

    is_partial = isnotnull("ranges")
    excerpt = map_columns(
        _extract_excerpts,
        "string",
        when(is_partial, sanitize_text("row.text")),
        "ranges",
    )
    row = col("row").withField("text", coalesce(excerpt, "row.text"))
    return sampled_docs.select(row.alias("row")).select("row.*")


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_epochs: int
) -> list[Fraction]:
    """Allocate the token budget by weight, redistributing any excess over a source's epoch cap."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    nonzero_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    remaining_tokens = Fraction(volume) * sum(sizes)
    remaining_weight = sum(nonzero_weights.values())
    targets = [Fraction(0)] * len(sizes)
    for i in sorted(nonzero_weights, key=lambda i: sizes[i] / nonzero_weights[i]):
        targets[i] = min(
            remaining_tokens * nonzero_weights[i] / remaining_weight,
            Fraction(max_epochs * sizes[i]),
        )
        remaining_tokens = remaining_tokens - targets[i]
        remaining_weight = remaining_weight - nonzero_weights[i]
    return targets


def draw_counts(
    quotas: np.ndarray, group_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Split the quotas into groups of ``group_size`` and yield each group's counts per source.

    Each group is a multinomial sample weighted by the remaining quotas. Draws that exceed a
    source's quota are resampled from the other sources, so the totals match the quotas exactly.
    """
    remaining = quotas
    while remaining.any():
        counts = np.zeros_like(remaining)
        while shortfall := min(group_size, remaining.sum()) - counts.sum():
            available = remaining - counts
            counts += np.minimum(
                rng.multinomial(shortfall, available / available.sum()), available
            )
        yield counts
        remaining = remaining - counts


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` selected by its key.

    Uses a Feistel network with cycle walking, so the permutation is never materialized.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(4):
            key = mix64(key + GOLDEN_GAMMA)
            left, right = right, left ^ (mix64(right ^ key) & mask)
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= sizes[pending].astype(np.uint64)]
    return values.astype(np.int64)


def _content_key() -> Column:
    return xxhash64("doc_id", isnull("source"), "source", "text")


def _build_source_table(doc_sizes: DataFrame, recipe: MixConfig) -> pa.Table:
    totals = doc_sizes.groupBy("source").agg(F.sum("size"), F.count("*"))
    rows = totals.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources; group them first")
    names, sizes, counts = ([row[column] for row in rows] for column in range(3))
    weight_spec = recipe.weights
    weights = (
        weight_spec(names)
        if callable(weight_spec)
        else [weight_spec.get(name, 0) for name in names]
    )
    targets = compute_capped_targets(sizes, weights, recipe.volume, recipe.max_epochs)
    return pa.table(
        {
            "source": pa.array(names, pa.string()),
            "source_rank": np.arange(len(names)),
            "source_size": np.array(sizes, np.int64),
            "target": np.array(targets, np.float64),
            "quota": np.array(
                [floor(target + Fraction(1, 2)) for target in targets], np.int64
            ),
            "buckets": np.array([isqrt(count) for count in counts], np.int64),
        }
    )


def _with_source_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add each document's ``start`` offset within its source, using a two-level prefix sum.

    A source of n documents is split into sqrt(n) buckets of about sqrt(n) documents, which bounds
    the size of each window partition. Duplicate rows are collapsed for the sum, then expanded to
    consecutive offsets.
    """
    distinct_docs = doc_sizes.groupBy(doc_sizes.columns).agg(
        F.count("*").alias("copies")
    )
    bucketed = distinct_docs.join(
        broadcast(sources), distinct_docs["source"].eqNullSafe(sources["source"])
    )
    bucketed = bucketed.drop(distinct_docs["source"]).withColumn(
        "order", xxhash64("key", lit(seed))
    )
    bucketed = bucketed.withColumns(
        {"bucket": pmod("order", "buckets"), "room": col("size") * col("copies")}
    )

    def exclusive_prefix_sum(keys: list[str], *order_by: str) -> Column:
        window = (
            Window.partitionBy(keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("room").over(window) - col("room")

    bucket_keys = ["source_rank", "bucket"]
    bucket_sizes = bucketed.groupBy(bucket_keys).agg(F.sum("room").alias("room"))
    bucket_offsets = bucket_sizes.select(
        *bucket_keys, exclusive_prefix_sum(["source_rank"], "bucket").alias("base")
    )
    start = col("base") + exclusive_prefix_sum(bucket_keys, "order", "doc_id", "size")
    doc_offsets = bucketed.join(bucket_offsets, bucket_keys).withColumn("start", start)
    return _repeat_rows(doc_offsets, col("copies"), "copy").select(
        *("doc_id", "key", "source", "source_rank", "source_size", "target", "size"),
        (col("start") + col("copy") * col("size")).alias("start"),
    )


def _repeat_rows(
    df: DataFrame, times: Column, index_col: str, chunk_size: int = 1 << 16
) -> DataFrame:
    """Repeat each row ``times`` times, indexed from 0, exploding in chunks to bound array size."""
    chunks = df.withColumn(
        index_col, explode(sequence(lit(0), times - 1, lit(chunk_size)))
    )
    last_index = least(col(index_col) + chunk_size, times) - 1
    return chunks.withColumn(index_col, explode(sequence(index_col, last_index)))


def _generate_slots(
    spark: SparkSession, sizes: np.ndarray, quotas: np.ndarray, recipe: MixConfig
) -> DataFrame:
    num_partitions = min(spark.sparkContext.defaultParallelism, _NUM_SHARD_RANGES)
    shard_ranges = spark.range(0, _NUM_SHARD_RANGES, 1, num_partitions)
    schema = (
        "shard long, slot long, source_rank long, epoch long, block long, room long"
    )
    return map_batches(
        shard_ranges, partial(_sample_shard_ranges, sizes, quotas, recipe), schema
    )


def _sample_shard_ranges(
    sizes: np.ndarray, quotas: np.ndarray, recipe: MixConfig, batches: Batches
) -> Batches:
    """Recompute the few range-level draws in every task, then sample only that task's shards."""
    assigned_ranges = {
        range_id for batch in batches for range_id in batch["id"].to_pylist()
    }
    full_epochs, remainder = np.divmod(quotas, np.maximum(sizes, 1))
    num_draws = full_epochs * -(-sizes // recipe.block_size) + -(
        -remainder // recipe.block_size
    )
    shards_per_range = -(-num_draws.sum() // (recipe.shard_blocks * _NUM_SHARD_RANGES))

    def generate_shards() -> Iterator[dict[str, np.ndarray]]:
        cumulative_draws = np.zeros_like(num_draws)
        shared_rng = np.random.default_rng([recipe.seed])
        for range_id, totals in enumerate(
            draw_counts(num_draws, shards_per_range * recipe.shard_blocks, shared_rng)
        ):
            rng = np.random.default_rng([recipe.seed, range_id + 1])
            draw_offsets = cumulative_draws
            cumulative_draws = cumulative_draws + totals
            if range_id in assigned_ranges:
                for i, counts in enumerate(
                    draw_counts(totals, recipe.shard_blocks, rng)
                ):
                    slots = _map_draws_to_blocks(
                        Ragged.ranges(draw_offsets, counts), sizes, quotas, recipe
                    )
                    shard_ids = np.full(counts.sum(), range_id * shards_per_range + i)
                    yield {
                        "shard": shard_ids,
                        "slot": rng.permutation(len(shard_ids)),
                        **slots,
                    }
                    draw_offsets = draw_offsets + counts

    return coalesce_batches(generate_shards())


def _map_draws_to_blocks(
    draws: Ragged, sizes: np.ndarray, quotas: np.ndarray, recipe: MixConfig
) -> dict:
    """Map each source's draw indexes to blocks, with the token limit (``room``) its quota allows.

    A source's partial block always comes last in an epoch, so the number of tokens consumed before
    any draw can be computed directly.
    """
    source_rank = draws.owners
    block_size = recipe.block_size
    epoch, block = np.divmod(draws.values, -(-sizes[source_rank] // block_size))
    token_limit = np.minimum(
        quotas[source_rank] - epoch * sizes[source_rank] - block * block_size,
        block_size,
    )
    keys = np.full(len(source_rank), recipe.seed, np.uint64)
    for key_part in (source_rank, epoch):
        keys = mix64(keys + GOLDEN_GAMMA) ^ key_part.astype(np.uint64)
    num_full_blocks = sizes[source_rank] // block_size
    is_full = block < num_full_blocks
    block[is_full] = permute(block[is_full], num_full_blocks[is_full], keys[is_full])
    return {
        "source_rank": source_rank,
        "epoch": epoch,
        "block": block,
        "room": token_limit,
    }


def _fill_slots(slots: DataFrame, doc_offsets: DataFrame, block_size: int) -> DataFrame:
    blocks = expr(
        f"sequence(start DIV {block_size}, (start + size - 1) DIV {block_size})"
    )
    block_start = col("block") * block_size
    doc_start = col("start")
    span_start = greatest(doc_start, block_start)
    span_end = least(doc_start + col("size"), block_start + col("room"))
    return (
        doc_offsets.where("size > 0")
        .withColumn("block", explode(blocks))
        # Force a sort-merge join: the planner underestimates slots from the few rows that seed it.
        .join(slots.hint("merge"), ["source_rank", "block"])
        .where(span_end > span_start)
        .select(
            *("shard", "slot", (span_start - block_start).alias("offset")),
            *(
                "doc_id",
                (span_start - doc_start).alias("first"),
                (span_end - span_start).alias("length"),
            ),
            *("source", "epoch", "source_rank", "start", "size", "key"),
        )
    )


def _extract_excerpts(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    def extract_excerpt(text: str, word_ranges: list[list[int]]) -> str:
        word_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        starts, ends = ({bounds[side] for bounds in word_ranges} for side in (0, 1))
        merged_ranges = zip(sorted(starts - ends), sorted(ends - starts))
        return "\n".join(
            text[word_spans[start][0] : word_spans[end - 1][1]]
            for start, end in merged_ranges
        )

    pairs = zip(texts, ranges.to_pylist())
    return pa.array(
        (
            word_ranges and extract_excerpt(text.as_py(), word_ranges)
            for text, word_ranges in pairs
        ),
        pa.string(),
    )
