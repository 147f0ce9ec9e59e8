"""Skew-tolerant unions, lookup joins and per-key row selection."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

HOT_KEY_ROW_THRESHOLD = 1000
MAX_HOT_KEYS = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join of possibly skewed ``rows`` to a ``lookup_df`` with few rows per key.

    No broadcast is forced: Spark broadcasts the lookup table if it is small enough, and otherwise
    shuffles and splits skewed partitions across tasks. Skew join optimization only applies when
    both sides are read directly from their own shuffles, which is not the case for a plain join to
    an aggregate on the same keys. The null-safe condition hashes differently from any adjacent
    aggregate or window, so this join always qualifies.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def shuffle_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup_join`` without broadcasting either side. Skewed partitions are still split.

    A broadcast first collects the whole table on the driver. Spark limits the size of each
    broadcast but not their number, so iterating until convergence could use unbounded memory.
    """
    return lookup_join(rows, lookup_df.hint("merge"), keys, how)


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_column: str,
    how: str = "left",
) -> DataFrame:
    """Run ``lookup_join`` with hot keys salted up front, regardless of the Spark configuration.

    Adaptive query execution detects skew by size in bytes, which is too late when each row is
    expensive to process. Here a hot key with n rows is split into sqrt(n) buckets by hashing
    ``salt_column``, and its ``lookup_df`` rows are replicated to each bucket. Only the hashes of
    the ``MAX_HOT_KEYS`` most frequent keys are broadcast; any other key has at most
    1 / ``MAX_HOT_KEYS`` of the rows. The keys of ``rows`` are scanned twice, so it should be
    materialized.
    """
    key_hash = xxhash64(*keys)
    num_salts = coalesce("_salts", lit(1))
    hot_keys = (
        rows.groupBy(key_hash.alias("_hot"))
        .count()
        .where(col("count") > HOT_KEY_ROW_THRESHOLD)
        .orderBy(desc("count"), "_hot")
        .limit(MAX_HOT_KEYS)
        .select("_hot", ceil(sqrt("count")).alias("_salts"))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(broadcast(hot_keys), key_hash == col("_hot"), "left")
        return joined_df.withColumn("_salt", salt).drop(*hot_keys.columns)

    if rows.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError("keys of different types hash differently; cast them first")
    salted_df = add_salt(rows, pmod(xxhash64(salt_column), num_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return lookup_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def keep_greatest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key. Nulls sort lowest.

    ``totals`` are aggregates over all rows of a key; each replaces the column of the same name.
    Uses an aggregation rather than a window, so each task shuffles only one row per key.
    """
    other_columns = [
        name for name in rows.columns if name not in (*keys, *order, *totals)
    ]
    max_row = F.max(struct(*order, *other_columns)).alias("_greatest")
    return (
        rows.groupBy(*keys)
        .agg(max_row, *(agg_expr.alias(name) for name, agg_expr in totals.items()))
        .select(*keys, "_greatest.*", *totals)
    )


def keep_latest(
    rows: DataFrame, keys: Sequence[str], time_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``time_columns`` (TIMESTAMP_NTZ). Nulls sort earliest.

    ``is_tied`` flags keys that have another row with the same timestamps but different values.
    """
    values = struct(
        *(name for name in rows.columns if name not in (*keys, *time_columns))
    )
    latest_first = [
        expr(f"struct({t} IS NULL, TIMESTAMP_NTZ '1970-01-01' - {t})")
        for t in time_columns
    ]
    min_latest_values = F.min(struct(*latest_first, values.alias("values")))["values"]
    return (
        keep_greatest(rows, keys, time_columns, _least=min_latest_values)
        .withColumn("is_tied", ~values.eqNullSafe(col("_least")))
        .drop("_least")
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in each task before the shuffle, so large groups are not shuffled whole.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).where(col("place") <= n)
