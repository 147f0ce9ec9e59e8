"""Deduplicate items to their latest version, as input to all reports other than the KPI tables."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, isnotnull, least, lit, xxhash64

from forgelens.functions.dates import timestamp_ntz_lit
from forgelens.functions.measures import is_human_authored
from forgelens.operators.relational import (
    keep_greatest,
    keep_latest,
    lookup_join,
    union_all,
)
from forgelens.sources.documents import parse_documents
from forgelens.sources.entities import ENTITIES, Entity
from forgelens.sources.inputs import has_raw, read_raw
from forgelens.sources.scratch import materialize
from forgelens.sources.tables import ProgressMarker, Table, Warehouse


def version_time_columns(entity: Entity) -> list[str]:
    """Return the version timestamp columns: update time (absent for commits), then load time."""
    return (["updated_at"] if "updated_at" in entity.fields else []) + ["_extracted_at"]


def version_order_columns(entity: Entity) -> list[str]:
    """Return the columns that order versions by recency. Document text breaks timestamp ties."""
    return [*version_time_columns(entity), "contents", "repo"]


def parse_versions(raw: DataFrame, entity: Entity, fields: Iterable[str]) -> DataFrame:
    """Parse raw rows into the key, ``version_order_columns`` and ``fields``, dropping null keys."""
    columns = dict.fromkeys([entity.key, *version_order_columns(entity), *fields])
    parsed = parse_documents(
        raw, entity, [name for name in columns if name not in raw.columns]
    )
    return parsed.where(isnotnull(entity.key)).select(*columns)


def get_latest_versions(
    raw: DataFrame, entity: Entity, fields: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return key, timestamps, ``repo`` and ``fields`` of the latest version per key and ``per``.

    The document text dominates row size but is only needed when versions have equal timestamps and
    differ in a requested field, so the first pass deduplicates without it. A second scan parses
    only the loads that contain tied items and breaks the ties by comparing their documents.
    """
    keys = [entity.key, *per]
    time_columns = [name for name in version_time_columns(entity) if name not in per]
    order_columns = [name for name in version_order_columns(entity) if name not in per]
    latest = materialize(
        keep_latest(
            parse_versions(raw, entity, fields).drop("contents"), keys, time_columns
        )
    )
    # Materialize the ties separately so Spark has size statistics for choosing join strategies.
    ties = materialize(latest.where("is_tied").select(*keys, *time_columns))
    load_times = ties.select("_extracted_at").distinct()
    loads_with_ties = lookup_join(raw, load_times, ["_extracted_at"], "left_semi")
    tied_versions = lookup_join(
        parse_versions(loads_with_ties, entity, fields),
        ties,
        [*keys, *time_columns],
        "left_semi",
    )
    resolved = keep_greatest(tied_versions, keys, order_columns).drop("contents")
    return latest.where("NOT is_tied").drop("is_tied").unionByName(resolved)


def write_snapshot(warehouse: Warehouse, raw: DataFrame, entity: Entity) -> DataFrame:
    """Snapshot all non-JSON fields of the latest versions and return the stored rows."""
    fields = [name for name, field in entity.fields.items() if field.type != "json"]
    snapshot = _get_snapshot_table(warehouse, entity)
    source_marker = _compute_source_mark(raw, entity)
    if snapshot.position(source_marker.writer) != source_marker.position:
        snapshot.replace(get_latest_versions(raw, entity, fields), mark=source_marker)
    return snapshot.read()


def _get_snapshot_table(warehouse: Warehouse, entity: Entity) -> Table:
    return warehouse.table(f"snapshot_{entity.listing}")


def _compute_source_mark(raw: DataFrame, entity: Entity) -> ProgressMarker:
    """Fingerprint the entity's fields and each raw file's path, size and modification time."""
    metadata_columns = (
        f"_metadata.{name}"
        for name in ("file_path", "file_size", "file_modification_time")
    )
    files = raw.select(*metadata_columns).distinct()
    digest = xxhash64(bit_xor(xxhash64(*files.columns)), lit(repr(entity.fields)))
    return ProgressMarker("origin", files.agg(digest).first()[0])


def _is_up_to_date(snapshot: Table, source: str, entity: Entity) -> bool:
    if not has_raw(snapshot.spark, source, entity):
        return True
    source_marker = _compute_source_mark(
        read_raw(snapshot.spark, source, entity), entity
    )
    return snapshot.position(source_marker.writer) == source_marker.position


def read_current(
    spark: SparkSession, source: str, entity: Entity, fields: Sequence[str]
) -> DataFrame:
    """Read the key, version timestamps, ``repo`` and ``fields`` of each item's latest version.

    Uses the source's snapshot if one exists and the raw table has not changed since it was written.
    """
    snapshot = _get_snapshot_table(Warehouse(spark, source), entity)
    if snapshot.version and _is_up_to_date(snapshot, source, entity):
        columns = dict.fromkeys(
            [entity.key, *version_time_columns(entity), "repo", *fields]
        )
        return snapshot.read().select(*columns)
    return get_latest_versions(read_raw(spark, source, entity), entity, fields)


def get_observation_end_times(
    spark: SparkSession, source: str, as_of: datetime
) -> DataFrame:
    """Return ``observed_until`` per ``repo``: the earlier of its last load time and ``as_of``.

    There is no data after a repository's last load, so that period must not count as inactivity.
    """
    load_times = union_all(
        (
            read_raw(spark, source, entity)
            if has_raw(spark, source, entity)
            else read_current(spark, source, entity, [])
        ).select("repo", "_extracted_at")
        for entity in ENTITIES
    )
    end_time = least(F.max("_extracted_at"), timestamp_ntz_lit(as_of))
    return load_times.groupBy("repo").agg(end_time.alias("observed_until"))


def read_contributions(
    spark: SparkSession,
    source: str,
    extra_fields: Mapping[Entity, Sequence[str]] | None = None,
) -> DataFrame:
    """Union all entities as ``kind``, ``repo``, ``author_id``, ``author_type``, ``activity_at``.

    ``extra_fields`` adds entity-specific columns, which are null in the rows of other entities.
    """
    dfs = []
    for entity in ENTITIES:
        fields = [
            "author_id",
            "author_type",
            "activity_at",
            *(extra_fields or {}).get(entity, ()),
        ]
        items = read_current(spark, source, entity, fields)
        dfs.append(items.select(lit(entity.kind).alias("kind"), "repo", *fields))
    return union_all(dfs)


def human_activity(contributions: DataFrame) -> DataFrame:
    """Keep human-authored contributions with a non-null ``activity_at``."""
    return contributions.where(is_human_authored() & isnotnull("activity_at"))
