"""Helpers for running Arrow and NumPy code inside Spark tasks on size-bounded batches of text."""

import hashlib
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from forgelens.sources.folders import Folder
from forgelens.sources.scratch import get_checkpoint_dir

# Intermediate arrays use about 20 times as much memory as the input text.
SLICE_BYTES = 1 << 20

# The JVM and the Python worker both keep off-heap buffers several times the size of a batch.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Batches = Iterable[pa.RecordBatch]

_shipped_app_ids: set[str] = set()


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size unless already configured."""
    _ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors, whether or not it is installed there.

    The archive name includes a content hash, so applications on the same version reuse it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).resolve().parents[1]
    if package_dir.is_dir():
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for path in sorted(package_dir.rglob("*.py")):
                entry = zipfile.ZipInfo(path.relative_to(package_dir.parent).as_posix())
                zip_file.writestr(entry, path.read_bytes())
        archive_name = f"{package_dir.name}-{hashlib.sha256(archive.getvalue()).hexdigest()[:16]}.zip"
        folder = Folder(spark, get_checkpoint_dir(spark))
        if not folder.has(archive_name):
            with suppress(FileExistsError):
                folder.create_bytes(archive_name, archive.getvalue())
        sc.addPyFile(f"{folder.uri}/{archive_name}")
    _shipped_app_ids.add(sc.applicationId)


def sanitize_text(column: Column | str) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 sequences."""
    return make_valid_utf8(coalesce(column, lit("")))


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array into slices of about ``size`` bytes. Individual values are never split."""
    lengths = pc.binary_length(texts).to_numpy()
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    split_points = np.flatnonzero(np.diff(starts // size)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def map_columns(
    func: Callable[..., pa.Array], result_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to the given columns as an Arrow UDF that returns one value per input row."""
    _prepare_session(SparkSession.active())
    is_single_column = len(columns) == 1

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        yield from (
            func(arrays) if is_single_column else func(*arrays) for arrays in batches
        )
        _release_worker_memory()

    return arrow_udf(apply, result_type)(*columns)


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Like ``map_columns`` for one text column; ``func`` receives size-bounded slices with no nulls."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    return map_columns(apply_in_slices, result_type, sanitize_text(text))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Stream each partition's Arrow batches through ``func``."""
    _prepare_session(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        _release_worker_memory()

    return df.mapInArrow(apply, schema)


def _release_worker_memory() -> None:
    """Release unused Arrow memory, since Spark's idle workers would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def group_sorted_batches(
    batches: Batches, key: str, max_rows: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per integer ``key`` of a sorted stream, splitting groups every ``max_rows`` rows."""
    pending = None
    for batch in batches:
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        keys = batch[key].to_numpy()
        boundaries = [
            0,
            *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(),
            len(keys),
        ]
        step = max_rows or max(len(keys), 1)
        starts = [
            offset
            for start, end in pairwise(boundaries)
            for offset in range(start, end, step)
        ]
        yield from (batch[start:end] for start, end in pairwise(starts))
        pending = batch[starts[-1] :] if starts else None
    if pending is not None:
        yield pending


def coalesce_batches(
    chunks: Iterable[dict[str, np.ndarray]], min_rows: int = 1 << 16
) -> Batches:
    """Combine small dicts of columns into larger record batches to reduce transfer overhead."""
    buffer, num_rows = [], 0

    def build_batch() -> pa.RecordBatch:
        return pa.record_batch(
            {name: np.concatenate([c[name] for c in buffer]) for name in buffer[0]}
        )

    for chunk in chunks:
        if length := len(next(iter(chunk.values()))):
            buffer.append(chunk)
            num_rows += length
        if num_rows >= min_rows:
            yield build_batch()
            buffer, num_rows = [], 0
    if buffer:
        yield build_batch()
