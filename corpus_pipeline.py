"""From raw documents to packed training sequences, in five stages.

    python corpus_pipeline.py SOURCE OUTPUT

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source table directory, and
processes the full output of the previous stage. All stages except the last preserve their input
columns, so extra columns pass through regardless of name. No stage truncates long texts for
performance, and every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from forgelens.llm import queries
from forgelens.llm.lsh_forest import drop_near_duplicates
from forgelens.llm.mixing import build_mixed_documents
from forgelens.llm.personal_data import mask_pii
from forgelens.llm.toxicity import drop_toxic
from forgelens.session import build_session, tune_shuffle_partitions
from forgelens.sources.folders import OwnedFolder
from forgelens.sources.scratch import clear_scratch, get_scratch_root


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on ``labels`` and ``docs``, then drop the rows it flags.

    Null and empty texts are kept. Rows with a null or duplicate id are scored on their text as usual.
    """
    model = queries.fit_toxicity_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Texts with no words and rows with a null id are kept. Rows sharing an id are reduced to one.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. All rows are kept; nulls and PII-free texts are unchanged."""
    return _refresh_char_count(docs.withColumn("text", mask_pii("text")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample and excerpt documents to reach each source's target word count.

    A document sampled twice yields two rows with the same id. Texts with no words are excluded.
    A null source forms its own group, and rows with a null or duplicate id are sampled as usual.
    """
    return _refresh_char_count(build_mixed_documents(docs, queries.MIX_CONFIG))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences. Null or empty text is one EOS token."""
    return queries.build_packing_plan(docs, queries.load_default_encoding())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, write each to ``<output>/<stage>`` and return the last.

    The stage directories must not already exist. ``output`` defaults to a scratch directory.
    """
    output = output or OwnedFolder(spark, get_scratch_root(spark)).uri
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if the column exists, for rows with non-null text."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "source", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that gets one table for each stage")
    args = parser.parse_args()
    spark = build_session()
    tune_shuffle_partitions(spark, args.source)
    packing_plan = run(spark, args.source, args.output)
    packing_plan.selectExpr(
        "count_if(offset = 0) AS sequences", "sum(length) AS tokens"
    ).show()
    clear_scratch()


if __name__ == "__main__":
    main()
