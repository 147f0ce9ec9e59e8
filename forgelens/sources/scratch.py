"""Intermediate results, written as Parquet under the cluster's ``spark.checkpoint.dir``.

A written table survives the loss of any executor, cuts the lineage of a loop, lets later steps
read single columns, and gives the planner a measured size for choosing joins. Whatever is left
when the process exits is removed then.
"""

import atexit
import tempfile
from collections.abc import Callable
from contextlib import suppress
from functools import cache

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from forgelens.sources.folders import OwnedFolder

# A function that materializes a DataFrame for reuse: ``materialize`` or ``Scratch.save``.
SaveFn = Callable[[DataFrame], DataFrame]

_application_folders: dict[tuple[str, str], OwnedFolder] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return checkpoint_dir or _create_local_temp_dir().name


def get_scratch_root(spark: SparkSession) -> str:
    """Return the URI of this application's scratch folder in the shared checkpoint directory."""
    checkpoint_dir = get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    return _application_folders.setdefault(key, OwnedFolder(spark, checkpoint_dir)).uri


def clear_scratch() -> None:
    """Delete this process's intermediate results, invalidating any DataFrames that read them."""
    while _application_folders:
        _application_folders.popitem()[1].remove()


@atexit.register
def _clear_scratch_if_spark_is_reachable() -> None:
    with suppress(Py4JError, ConnectionError):
        clear_scratch()


@cache
def _create_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Create a temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="forgelens-", ignore_cleanup_errors=True)


class Scratch:
    """Tracks intermediate results and, when used as a context manager, deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._saved: list[OwnedFolder] = []

    def save(self, frame: DataFrame) -> DataFrame:
        """Eagerly write a DataFrame to Parquet and return a DataFrame that reads it back."""
        folder = OwnedFolder(self._spark, get_scratch_root(self._spark))
        self._saved.append(folder)
        frame.write.parquet(folder.uri)
        return self._spark.read.schema(frame.schema).parquet(folder.uri)

    def advance(self, frame: DataFrame) -> DataFrame:
        """Save the result of the current iteration and delete all earlier results."""
        saved_df = self.save(frame)
        while len(self._saved) > 1:
            self._saved.pop(0).remove()
        return saved_df

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        while self._saved:
            self._saved.pop().remove()


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse. Its files are retained until ``clear_scratch`` runs."""
    return Scratch(frame.sparkSession).save(frame)
