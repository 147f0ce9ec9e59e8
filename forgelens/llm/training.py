"""Deterministic, size-limited document sampling for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, xxhash64


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Return whether a document is in the held-out evaluation fold, or null if its id is null."""
    return crc32(doc_id.cast("string")) % folds == 0


def get_known_labels(documents: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents labelled 0 or 1. Conflicts resolve to 1."""
    return (
        labels.select("doc_id", col(column).cast("int").alias("label"))
        .where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )


def sample_by_hash(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample up to ``limit`` rows by the hash of ``doc_id``, which must be unique."""
    return df.orderBy(xxhash64("doc_id", lit(seed)), "doc_id").limit(limit)


def with_texts(sample: DataFrame, documents: DataFrame) -> DataFrame:
    """Join ``text`` onto the result of ``sample_by_hash``, whose limit caps the broadcast size."""
    return documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
