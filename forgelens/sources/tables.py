"""Versioned Parquet tables with atomic writes.

Spark's overwrite mode deletes a table before writing it, and append mode can leave partial output
if a job fails. Here, each write goes to a new folder and is committed by a small version file::

    <table>/data/<write>/[_partition=<label>/]part-*.parquet
    <table>/versions/<number>.json

The version file lists the table's data folders and stores progress markers for the loads or
micro-batches they include, so a restarted job can skip work that is already committed. Concurrent
writers to the same table are not supported.
"""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit, when
from pyspark.sql.types import StructType

from forgelens.sources.folders import Folder, OwnedFolder
from forgelens.sources.scratch import get_scratch_root

# A writer retains its own replaced folders for this many versions before deleting them, which
# gives in-flight readers time to finish.
GRACE_VERSIONS = 10

_PARTITION_COLUMN = "_partition"
_DEFAULT_PARTITION = "all"
_REJECTED = "rejected"

_owned_folders: dict[str, OwnedFolder] = {}


class ProgressMarker(NamedTuple):
    """The position reached by a writer, such as a batch load or a streaming query."""

    writer: str
    position: int = 0


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict | None = None
    partitions: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    def folders(self, labels: Iterable[str] | None = None) -> set[str]:
        selected_labels = self.partitions if labels is None else labels
        return {
            folder
            for label in selected_labels
            for folder in self.partitions.get(label, ())
        }

    def writes(self) -> set[str]:
        return {
            folder.split("/")[1]
            for folder in self.folders()
            if folder.startswith("data/")
        }


def partition_by_month(column: str) -> str:
    """Return a SQL expression for monthly partitions, e.g. ``2024-12-01`` (``none`` for nulls)."""
    return f"coalesce(cast(trunc(cast({column} AS date), 'month') AS string), 'none')"


def partition_by_day(column: str) -> str:
    """Return a SQL expression for daily partitions, e.g. ``2024-12-24`` (``none`` for nulls)."""
    return f"coalesce(cast(cast({column} AS date) AS string), 'none')"


def month_partition_label(day: date) -> str:
    """Return the partition label that ``partition_by_month`` produces for a date."""
    return f"{day.year:04d}-{day.month:02d}-01"


def partition_by_id_block(
    column: str, block_size: int = 1_000_000, partitions: int = 256
) -> str:
    """Return a SQL expression that partitions by ID range.

    IDs increase over time, so recent records are concentrated in a few partitions.
    """
    return f"cast(pmod({column} div {block_size}, {partitions}) AS string)"


def remove_if_owned(uri: str) -> bool:
    """Delete a data folder only if this process created it. Return whether it was deleted."""
    folder = _owned_folders.pop(uri, None)
    if folder:
        folder.remove()
    return folder is not None


class Table:
    """A versioned table, optionally partitioned by a SQL expression (see ``partition_by_month``)."""

    def __init__(
        self, spark: SparkSession, location: str, partition_by: str | None = None
    ):
        self.spark = spark
        self._root = Folder(spark, location)
        self._partition_by = partition_by
        self._last_used: dict[OwnedFolder, int] = {}
        self._known = _TableVersion()

    @property
    def version(self) -> int:
        """The number of committed writes, or 0 if the table does not exist."""
        return self._latest().number

    @property
    def schema(self) -> StructType:
        """The schema of the latest version."""
        schema = self._latest().schema
        if schema is None:
            raise FileNotFoundError(f"no table has been written at {self._root.uri}")
        return StructType.fromJson(schema)

    def locations(self) -> list[str]:
        """Return the URIs of the Parquet folders in the current version."""
        return self._uris(self._latest().folders())

    def position(self, writer: str) -> int | None:
        """Return the writer's last committed position, or ``None`` if it has none."""
        return self._latest().marks.get(writer)

    def includes(self, mark: ProgressMarker | None) -> bool:
        """Return whether the write with this progress marker has already been committed."""
        committed_position = None if mark is None else self.position(mark.writer)
        return committed_position is not None and committed_position >= mark.position

    def folder_counts(self) -> dict[str, int]:
        """Return the number of data folders (one per write) in each non-empty partition."""
        return {
            label: len(folders) for label, folders in self._latest().partitions.items()
        }

    def unused_folders(self) -> list[str]:
        """Return replaced or uncommitted data folders that the current version does not reference.

        A job only deletes folders it wrote, so an operator must clean up those from earlier runs.
        """
        unreferenced = set(self._root.names("data")) - self._latest().writes()
        return [f"{self._root.uri}/data/{name}" for name in sorted(unreferenced)]

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition labels for the rows in ``df``."""
        if self._partition_by is None:
            return {_DEFAULT_PARTITION}
        return {
            row[0] for row in df.selectExpr(self._partition_by).distinct().collect()
        }

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current version. If ``partitions`` is given, only those are listed and scanned."""
        return self._scan(self._latest().folders(partitions))

    def appended_since(self, version: int) -> DataFrame:
        """Return the rows appended after the given version, skipping overwrites."""
        snapshots = (
            self._load(number).folders() for number in range(version, self.version + 1)
        )
        added_folders = (
            after - before for before, after in pairwise(snapshots) if before <= after
        )
        return self._scan(set().union(*added_folders))

    def append(self, df: DataFrame, mark: ProgressMarker | None = None) -> None:
        """Append rows, creating the table if needed. An empty DataFrame adds no data folder."""
        base = self._latest()
        new_folders = self._write(df)
        if (
            self._partition_by is None
            and self._scan({*new_folders.values()}, df.schema).isEmpty()
        ):
            remove_if_owned(f"{self._root.uri}/{new_folders.pop(_DEFAULT_PARTITION)}")
        self._publish(base, base.partitions, new_folders, df.schema, mark)

    def replace(
        self,
        df: DataFrame,
        partitions: set[str] | None = None,
        mark: ProgressMarker | None = None,
    ) -> None:
        """Overwrite the table or only the given partitions, clearing any that receive no rows."""
        base = self._latest()
        new_folders = self._write(df)
        retained = {}
        if partitions is not None:
            if unexpected := new_folders.keys() - partitions:
                raise ValueError(
                    f"rows fall outside the partitions to replace: {sorted(unexpected)}"
                )
            retained = {
                label: base.partitions[label]
                for label in base.partitions.keys() - partitions
            }
        self._publish(base, retained, new_folders, df.schema, mark)

    def replace_with_accepted(self, df: DataFrame, error_column: str) -> DataFrame:
        """Overwrite an unpartitioned table with the valid rows and return the rejected rows.

        A row is valid if ``error_column`` is null. Both sets are written in one pass without a
        shuffle. Rejected rows are stored next to the table's data files and share their lifetime.
        """
        base = self._latest()
        label_expr = when(isnull(error_column), _DEFAULT_PARTITION)
        new_folders = self._write_labelled(
            df.withColumn(_PARTITION_COLUMN, label_expr.otherwise(_REJECTED))
        )
        rejected_folders = (
            {new_folders.pop(_REJECTED)} if _REJECTED in new_folders else set()
        )
        self._publish(base, {}, new_folders, df.drop(error_column).schema, None)
        return self._scan(rejected_folders, df.schema)

    def link(self, location: str) -> None:
        """Register external Parquet data in this table without copying or modifying it.

        This operation is idempotent. Table columns missing from the external data are read as null.
        """
        base = self._latest()
        uri = Folder(self.spark, location).uri
        if uri not in base.folders():
            self._publish(
                base, base.partitions, {_DEFAULT_PARTITION: uri}, self.schema, None
            )

    def _load(self, number: int) -> _TableVersion:
        if number == 0:
            return _TableVersion()
        return _TableVersion(**json.loads(self._root.read_text(_version_file(number))))

    def _latest(self) -> _TableVersion:
        """Find the latest version by exponential search, as streams create too many to list."""
        number, step = self._known.number, 1
        while step:
            if self._root.has(_version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._known.number:
            self._known = self._load(number)
        return self._known

    def _uris(self, folders: set[str]) -> list[str]:
        return [
            f"{self._root.uri}/{f}" if f.startswith("data/") else f
            for f in sorted(folders)
        ]

    def _scan(self, folders: set[str], schema: StructType | None = None) -> DataFrame:
        schema = schema or self.schema
        if not folders:
            null_columns = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        return self.spark.read.schema(schema).parquet(*self._uris(folders))

    def _new_folder(self) -> OwnedFolder:
        target = OwnedFolder(self.spark, f"{self._root.uri}/data")
        self._last_used[target] = self._known.number
        _owned_folders[target.uri] = target
        return target

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write rows to a new folder and return a mapping of partition label to relative path."""
        if self._partition_by is None:
            target = self._new_folder()
            df.write.parquet(target.uri)
            return {_DEFAULT_PARTITION: f"data/{target.name}"}
        # Rebalance to write one file per small partition and split large partitions.
        labelled_df = df.withColumn(_PARTITION_COLUMN, expr(self._partition_by)).hint(
            "rebalance", _PARTITION_COLUMN
        )
        return self._write_labelled(labelled_df)

    def _write_labelled(self, labelled_df: DataFrame) -> dict[str, str]:
        target = self._new_folder()
        relative_path = f"data/{target.name}"
        labelled_df.write.partitionBy(_PARTITION_COLUMN).parquet(target.uri)
        return {
            entry.removeprefix(f"{_PARTITION_COLUMN}="): f"{relative_path}/{entry}"
            for entry in self._root.names(relative_path)
            if entry.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _publish(
        self,
        base: _TableVersion,
        retained: dict[str, list[str]],
        added: dict[str, str],
        schema: StructType,
        mark: ProgressMarker | None,
    ) -> None:
        partitions = retained | {
            label: [*retained.get(label, ()), added[label]] for label in added
        }
        marks = base.marks | ({mark.writer: mark.position} if mark else {})
        version = _TableVersion(base.number + 1, schema.jsonValue(), partitions, marks)
        self._root.create_text(
            _version_file(version.number), json.dumps(asdict(version))
        )
        self._known = version
        self._remove_own_replaced_folders()

    def _remove_own_replaced_folders(self) -> None:
        in_use = self._known.writes()
        for folder, last_used in list(self._last_used.items()):
            if folder.name in in_use:
                self._last_used[folder] = self._known.number
            elif self._known.number - last_used > GRACE_VERSIONS:
                remove_if_owned(folder.uri)
                del self._last_used[folder]


def _version_file(number: int) -> str:
    return f"versions/{number:010d}.json"


class Warehouse:
    """A folder of versioned tables. Defaults to a new scratch folder if no location is given."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = str(
            location or OwnedFolder(spark, get_scratch_root(spark)).uri
        ).rstrip("/")

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return a handle to a table. The table is created on first write."""
        return Table(self.spark, f"{self.location}/{name}", partition_by)

    def section(self, name: str) -> "Warehouse":
        """Return a nested warehouse rooted at the named subfolder."""
        return Warehouse(self.spark, f"{self.location}/{name}")

    def stored(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the named tables, skipping any that do not exist."""
        tables = {name: self.table(name) for name in names}
        return {name: table.read() for name, table in tables.items() if table.version}

    def tables(self) -> list[Table]:
        """Return the existing tables in this warehouse, excluding those in nested sections."""
        names = Folder(self.spark, self.location).names("")
        return [table for table in map(self.table, sorted(names)) if table.version]

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads its new contents."""
        table = self.table(name)
        table.replace(df)
        return table.read()
