"""Read and write a corpus as flat files of token ids that a trainer can memory-map.

A folder holds shards in ascending ``doc_id`` order. Each is three headerless little-endian files:

    NAME.tokens    unsigned 16-bit or 32-bit: the concatenated token ids of the shard's documents
    NAME.offsets   unsigned 64-bit: each document's start offset in the shard, then the end offset
    NAME.doc_ids   signed 64-bit: the document ids; empty for a shard of documents with null ids

The Parquet table ``manifest`` lists the shards with their ``base``, the total number of tokens in
all earlier shards. It is written last, and every task attempt uses unique file names, so orphaned
files from a lost executor are never read.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, xxhash64

from forgelens.llm.arrays import Ragged
from forgelens.llm.tasks import Batches, map_batches, iter_slices, sanitize_text
from forgelens.llm.tokenizing import ENCODE_BYTES, Encoding
from forgelens.sources.folders import Folder
from forgelens.sources.scratch import Scratch

MANIFEST = "manifest"

_SHARD_SCHEMA = "partition long, part long, name string, has_ids boolean, n_documents long, n_tokens long"
_TOKENS_PER_READ = 1 << 20


def write_token_files(
    documents_df: DataFrame,
    location: str,
    encoding: Encoding,
    shard_tokens: int = 1 << 28,
) -> DataFrame:
    """Tokenize each document's ``text``, write shards to shared storage and return the manifest.

    A task starts a new shard once it has written ``shard_tokens`` tokens. A null or empty text is
    encoded as just the EOS token, and texts are never split or truncated. Every row is written,
    including duplicates. Rows with the same ``doc_id`` are ordered by a hash of their text, and rows
    with a null id come first. Other columns are ignored. Empty input produces an empty manifest.
    Raises ``FileExistsError`` if the folder already has a manifest.
    """
    spark = documents_df.sparkSession
    folder = Folder(spark, location)
    if folder.has(MANIFEST):
        raise FileExistsError(f"{folder.uri} already holds token files")
    sorted_df = (
        documents_df.select(
            col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
        .withColumn("tie", xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    id_bytes = encoding.id_bytes()
    write_fn = partial(_write_partition, folder.uri, encoding, id_bytes, shard_tokens)
    # An unpartitioned window is fine here: the prefix sum runs over only one row per shard.
    shard_window = Window.orderBy("partition", "part")
    with Scratch(spark) as scratch:
        scratch.save(map_batches(sorted_df, write_fn, _SHARD_SCHEMA)).select(
            (row_number().over(shard_window) - 1).alias("shard"),
            (F.sum("n_tokens").over(shard_window) - col("n_tokens")).alias("base"),
            *("name", "has_ids", "n_documents", "n_tokens"),
            lit(id_bytes).alias("id_bytes"),
        ).write.parquet(f"{folder.uri}/{MANIFEST}")
    return spark.read.parquet(f"{folder.uri}/{MANIFEST}")


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    uri = Folder(spark, location).uri
    manifest = spark.read.parquet(f"{uri}/{MANIFEST}")
    partitioned_manifest = manifest.repartitionById(max(manifest.count(), 1), "shard")
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(partitioned_manifest, partial(_read_shards, uri), schema)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def _write_partition(
    uri: str, encoding: Encoding, id_bytes: int, shard_tokens: int, batches: Batches
) -> Batches:
    fs, folder = _resolve_file_system(uri)
    fs.create_dir(folder)
    partition_id = TaskContext.get().partitionId()
    shards = groupby(_encode_batches(batches, encoding, shard_tokens), itemgetter(0))
    for part, ((has_ids, _), chunks) in enumerate(shards):
        shard_name, n_documents, n_tokens = (
            f"{partition_id:06}-{part:03}-{uuid4().hex}",
            0,
            0,
        )
        with ExitStack() as stack:
            tokens_file, offsets_file, doc_ids_file = (
                stack.enter_context(
                    fs.open_output_stream(f"{folder}/{shard_name}.{extension}")
                )
                for extension in ("tokens", "offsets", "doc_ids")
            )
            offsets_file.write(np.zeros(1, "<u8"))
            for _, doc_ids, token_ids in chunks:
                tokens_file.write(token_ids.values.astype(f"<u{id_bytes}"))
                offsets_file.write((n_tokens + token_ids.bounds[1:]).astype("<u8"))
                doc_ids_file.write(doc_ids.drop_null().to_numpy().astype("<i8"))
                n_documents, n_tokens = n_documents + len(token_ids), n_tokens + len(
                    token_ids.values
                )
        metadata = {
            "partition": partition_id,
            "part": part,
            "name": shard_name,
            "has_ids": has_ids,
        }
        counts = {"n_documents": n_documents, "n_tokens": n_tokens}
        yield pa.RecordBatch.from_pylist([metadata | counts])


def _encode_batches(
    batches: Batches, encoding: Encoding, shard_tokens: int
) -> Iterator[tuple]:
    """Tokenize documents in chunks, yielding (shard key, document ids, token ids)."""
    tokens_written = 0
    for batch in batches:
        null_id_count = batch["doc_id"].null_count
        for has_ids, rows in (
            (False, batch[:null_id_count]),
            (True, batch[null_id_count:]),
        ):
            for row_slice in (
                iter_slices(rows["text"], min(ENCODE_BYTES, shard_tokens))
                if len(rows)
                else ()
            ):
                token_ids = encoding.encode(rows["text"][row_slice])
                yield (has_ids, tokens_written // shard_tokens), rows["doc_id"][
                    row_slice
                ], token_ids
                tokens_written += len(token_ids.values)


def _read_shards(uri: str, manifest: Batches) -> Batches:
    fs, folder = _resolve_file_system(uri)
    # Only locally mounted files can be memory-mapped; remote stores use range reads.
    open_file = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    for shard in (row for batch in manifest for row in batch.to_pylist()):
        path_prefix = f"{folder}/{shard['name']}"
        id_bytes = shard["id_bytes"]
        with (
            open_file(f"{path_prefix}.tokens") as tokens_file,
            open_file(f"{path_prefix}.offsets") as offsets_file,
            open_file(f"{path_prefix}.doc_ids") as doc_ids_file,
        ):
            offsets = np.frombuffer(offsets_file.read_buffer(), "<u8").astype(np.int64)
            split_points = np.flatnonzero(np.diff(offsets[:-1] // _TOKENS_PER_READ)) + 1
            for start, end in pairwise(
                [0, *split_points.tolist(), shard["n_documents"]]
            ):
                chunk_offsets = offsets[start : end + 1] - offsets[start]
                raw_ids = np.frombuffer(
                    tokens_file.read_buffer(chunk_offsets[-1] * id_bytes),
                    f"<u{id_bytes}",
                )
                token_ids = Ragged(raw_ids.astype("<u4"), chunk_offsets)
                doc_ids = pa.nulls(len(token_ids), pa.int64())
                if shard["has_ids"]:
                    doc_ids = np.frombuffer(
                        doc_ids_file.read(8 * len(token_ids)), "<i8"
                    )
                corpus_offsets = shard["base"] + offsets[start:end]
                columns = [
                    doc_ids,
                    corpus_offsets,
                    token_ids.lengths,
                    token_ids.to_binary(),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
