"""Incremental table updates, shared by batch loads and streams.

Writes are append-only: a batch adds its new rows and a retraction for each row they replace, so
write volume depends on the batch size rather than the table size. Readers filter out retracted rows
(merge-on-read), downstream tables consume the appended rows as a change feed, and partitions are
compacted after many appends.

A batch reads only the affected partitions and is committed with its progress marker in a single
table version. A batch that is replayed after a restart is detected and skipped.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from forgelens.operators.relational import lookup_join, union_all
from forgelens.sources.scratch import Scratch
from forgelens.sources.tables import ProgressMarker, Table

Transform = Callable[[DataFrame], DataFrame]

# Partitions with more appends than this are compacted into large files.
MAX_APPENDS = 64

# Each merged row has a stable ID. Its retraction is a flagged copy, so both share a partition.
_ROW_ID_COLUMN = "_row"
_IS_RETRACTION_COLUMN = "_is_retraction"


def merge_into(
    table: Table,
    updates: DataFrame,
    keys: Sequence[str],
    merge_fn: Transform,
    mark: ProgressMarker | None = None,
    rows_can_move: bool = False,
) -> None:
    """Upsert ``updates`` into a table that is read with ``read_merged``.

    ``merge_fn`` reduces each key's existing rows and updates to the distinct rows to store. Rows
    with other keys are unchanged. Set ``rows_can_move`` if an update can change a row's partition;
    the whole table is then scanned by key to find the partitions holding the existing rows.
    """
    if table.includes(mark):
        return
    if not table.version:
        _append_changes(
            table, merge_fn(updates).withColumn(_ROW_ID_COLUMN, lit(None)), mark
        )
        return
    _compact(table, _drop_retracted)
    with Scratch(table.spark) as scratch:
        updates = scratch.save(updates)
        updated_keys = updates.select(*keys)
        if rows_can_move:
            affected_partitions = table.partitions_of(
                lookup_join(table.read(), updated_keys, keys, "left_semi")
            )
        else:
            affected_partitions = table.partitions_of(updates)
        history = scratch.save(
            lookup_join(
                table.read(affected_partitions), updated_keys, keys, "left_semi"
            )
        )
        existing_rows = _drop_retracted(history).drop(_IS_RETRACTION_COLUMN)
        merged_rows = merge_fn(union_all([existing_rows.drop(_ROW_ID_COLUMN), updates]))
        changed_rows = (
            union_all([existing_rows, merged_rows])
            .groupBy(*merged_rows.columns)
            .agg(
                F.max(_ROW_ID_COLUMN).alias(_ROW_ID_COLUMN),
                F.count("*").alias("_sides"),
            )
            .where("_sides = 1")
        )
        _append_changes(table, changed_rows.drop("_sides"), mark)


def read_merged(table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
    """Read the current rows of a table maintained by ``merge_into``."""
    return _drop_retracted(table.read(partitions)).drop(
        _ROW_ID_COLUMN, _IS_RETRACTION_COLUMN
    )


def insert_new(
    table: Table,
    rows: DataFrame,
    mark: ProgressMarker | None = None,
    payload: str | None = None,
) -> None:
    """Append the distinct rows that are not already in the table, using null-safe equality.

    ``payload`` names a large column that is determined by the others and excluded from comparison.
    """
    if table.includes(mark):
        return
    keys = [name for name in rows.columns if name != payload]
    rows = rows.dropDuplicates(keys)
    if not table.version:
        table.append(rows, mark)
        return
    _compact(table, lambda stored: stored)
    with Scratch(table.spark) as scratch:
        rows = scratch.save(rows)
        # Semi-join the table to the batch so a small batch can be broadcast without shuffling the table.
        existing_rows = lookup_join(
            table.read(table.partitions_of(rows)), rows, keys, "left_semi"
        )
        table.append(lookup_join(rows, existing_rows, keys, "left_anti"), mark)


def read_pending_changes(
    source: Table, target: Table
) -> tuple[DataFrame, DataFrame, ProgressMarker]:
    """Return the rows added to and retracted from ``source`` since ``target`` was last synced.

    Writing to ``target`` with the returned progress marker records the sync. A failure between the
    writes to the two tables therefore only delays ``target`` until the next call.
    """
    changes = source.appended_since(target.position("source") or 0)
    is_retraction = (
        col(_IS_RETRACTION_COLUMN)
        if _IS_RETRACTION_COLUMN in changes.columns
        else lit(False)
    )
    mark = ProgressMarker("source", source.version)
    return changes.where(~is_retraction), changes.where(is_retraction), mark


def update_totals(
    totals: Table, items: Table, contribution_fn: Transform, keys: Sequence[str]
) -> None:
    """Incrementally maintain the sums in ``totals`` from rows added to and retracted from ``items``.

    ``contribution_fn`` maps item rows to the ``keys`` and any number of integer measures. Only
    groups whose aggregates change are updated. Each measure is stored with a count of its non-null
    values, so a sum becomes null, and a group is deleted, once its last value is retracted.
    """
    added_items, retracted_items, mark = read_pending_changes(items, totals)
    additions = contribution_fn(added_items)
    retractions = contribution_fn(retracted_items)
    measures = [name for name in additions.columns if name not in keys]
    count_columns = [f"_{name}_values" for name in measures]
    agg_columns = measures + count_columns

    def to_deltas(rows: DataFrame, sign: int) -> DataFrame:
        return rows.selectExpr(
            *keys,
            *(f"{sign}L * {name} AS {name}" for name in measures),
            *(
                f"IF({m} IS NULL, 0L, {sign}L) AS {c}"
                for m, c in zip(measures, count_columns)
            ),
        )

    def sum_by_key(rows: DataFrame) -> DataFrame:
        sums = rows.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in agg_columns)
        )
        return sums.where(" OR ".join(f"{name} != 0" for name in agg_columns))

    def merge_totals(rows: DataFrame) -> DataFrame:
        return sum_by_key(rows).withColumns(
            {m: when(col(c) > 0, col(m)) for m, c in zip(measures, count_columns)}
        )

    deltas = sum_by_key(to_deltas(additions, 1).unionByName(to_deltas(retractions, -1)))
    merge_into(totals, deltas, keys, merge_totals, mark)


def read_totals(totals: Table) -> DataFrame:
    """Read a table maintained by ``update_totals``, excluding its internal columns."""
    rows = read_merged(totals)
    return rows.select(*(name for name in rows.columns if not name.startswith("_")))


def _drop_retracted(stored: DataFrame) -> DataFrame:
    retracted_ids = stored.where(_IS_RETRACTION_COLUMN).select(_ROW_ID_COLUMN)
    current_rows = stored.where(~col(_IS_RETRACTION_COLUMN)).join(
        retracted_ids, _ROW_ID_COLUMN, "left_anti"
    )
    return current_rows.select(*stored.columns)


def _append_changes(
    table: Table, changes: DataFrame, mark: ProgressMarker | None
) -> None:
    """Append rows that have a row ID as retractions, and the rest as inserts with a new ID.

    New IDs combine the table version and a content hash, so they are stable across task retries.
    """
    row_json = to_json(struct(*changes.drop(_ROW_ID_COLUMN).columns))
    version = lit(table.version).cast("long")
    new_id = struct(
        version.alias("version"), unhex(sha2(row_json, 256)).alias("digest")
    )
    metadata = {
        _IS_RETRACTION_COLUMN: isnotnull(_ROW_ID_COLUMN),
        _ROW_ID_COLUMN: coalesce(_ROW_ID_COLUMN, new_id),
    }
    table.append(changes.withColumns(metadata), mark)


def _compact(table: Table, get_current_rows: Transform) -> None:
    fragmented = {
        partition
        for partition, count in table.folder_counts().items()
        if count > MAX_APPENDS
    }
    if fragmented:
        table.replace(get_current_rows(table.read(fragmented)), fragmented)
