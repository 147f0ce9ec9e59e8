"""Queries that run each operator with production settings on a full table in a source folder.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html), each stored at
``<source>/<table>.parquet``.
"""

import os
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from forgelens.llm.lsh_forest import find_near_duplicates
from forgelens.llm.main_text import extract_main_text
from forgelens.llm.mixing import MixConfig, mix_sources
from forgelens.llm.nn_descent import find_near_duplicate_vectors
from forgelens.llm.packing import split_into_pieces, pack_pieces
from forgelens.llm.personal_data import BASE_PII_KINDS, find_pii_spans
from forgelens.llm.quality import train_quality_model
from forgelens.llm.token_files import read_token_files, write_token_files
from forgelens.llm.tokenizing import Encoding
from forgelens.llm.toxicity import ToxicityModel, train_toxicity_model
from forgelens.llm.training import is_held_out
from forgelens.sources.folders import OwnedFolder
from forgelens.sources.scratch import get_scratch_root

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 4096
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def _cyclic_weights(sources: list[str | None]) -> list[int]:
    return list(islice(cycle((3, 1, 2)), len(sources)))


MIX_CONFIG = MixConfig(_cyclic_weights, volume=1.5, max_epochs=2)


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the source folder."""
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def load_default_encoding(tokenizer_dir: str | None = None) -> Encoding:
    """Return the word-level BPE encoding in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Encoding(os.path.join(folder, TOKENIZER_FILE), EOS_TOKEN_ID)


def token_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum.

    If ``output`` is not set, the files go to scratch space and are kept until the process exits.
    """
    output = output or OwnedFolder(spark, get_scratch_root(spark)).uri
    documents_df = read_table(spark, source, "documents")
    write_token_files(documents_df, output, load_default_encoding(tokenizer_dir))
    return _with_checksum(read_token_files(spark, output))


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_near_duplicates(read_table(spark, source, "documents"))


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Cluster vectors with a cosine similarity of at least 0.9."""
    return find_near_duplicate_vectors(read_table(spark, source, "embeddings"))


def page_articles(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every page."""
    pages_df = read_table(spark, source, "pages")
    articles_df = pages_df.select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return articles_df.withColumn("n_chars", length("text").cast("long"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of them from training."""
    documents_df = read_table(spark, source, "documents")
    model = fit_toxicity_model(documents_df, read_table(spark, source, "labels"))
    return _with_predictions(documents_df, model.score("text"), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for quality, holding out 20% of them from training."""
    documents_df = read_table(spark, source, "documents")
    model = train_quality_model(
        _exclude_held_out(documents_df), read_table(spark, source, "labels")
    )
    return _with_predictions(documents_df, model.score("text"), QUALITY_THRESHOLD)


def packed_sequences(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece's position and checksum."""
    return build_packing_plan(
        read_table(spark, source, "documents"), load_default_encoding(tokenizer_dir)
    )


def personal_data_report(spark: SparkSession, source: str) -> DataFrame:
    """Return per-document counts and a digest of the four base PII kinds, plus all detected spans."""
    documents_df = read_table(spark, source, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return documents_df.select("doc_id", find_pii_spans("text").alias("found")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        sha2(serialize_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        serialize_spans("found").alias("spans"),
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Mix sources with cyclic 3:1:2 weights to 150% of the corpus and return per-document usage."""
    return mix_sources(read_table(spark, source, "documents"), MIX_CONFIG).usage()


def fit_toxicity_model(documents_df: DataFrame, labels_df: DataFrame) -> ToxicityModel:
    """Train the toxicity classifier, excluding the labels and texts of held-out documents."""
    return train_toxicity_model(_exclude_held_out(documents_df), labels_df)


def build_packing_plan(documents_df: DataFrame, encoding: Encoding) -> DataFrame:
    """Return the position of each document piece, with its token ids replaced by a checksum."""
    pieces_df = split_into_pieces(documents_df, encoding, SEQUENCE_LENGTH)
    return pack_pieces(_with_checksum(pieces_df), SEQUENCE_LENGTH)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")


def _exclude_held_out(documents_df: DataFrame) -> DataFrame:
    return documents_df.where(~is_held_out(col("doc_id")))


def _with_predictions(
    documents_df: DataFrame, score: Column, threshold: float
) -> DataFrame:
    held_out = is_held_out(col("doc_id")).alias("held_out")
    scored_df = documents_df.select("doc_id", held_out, score.alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
