"""Test the toxicity and quality classifiers for held-out accuracy and valid scores on all rows."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from forgelens.llm import queries
from forgelens.llm.arrays import Ragged, lengths_to_offsets, sigmoid
from forgelens.llm.boosting import BoostingConfig, fit_trees
from forgelens.llm.quality import train_quality_model
from forgelens.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    minimise_pu_risk,
    train_toxicity_model,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words

SCORERS = [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")]


def make_labels_df(spark, column: str, rows):
    return spark.createDataFrame(list(rows), f"doc_id long, {column} int")


def score_texts(spark, model, texts) -> list[float]:
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in sorted(scored_df.collect())]


@pytest.mark.parametrize("job, column", SCORERS)
def test_held_out_accuracy(spark, large_sample, job, column):
    labels_df = queries.read_table(spark, large_sample, "labels")
    rows = job(spark, large_sample).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    positive_rates = [
        np.mean([r.predicted for r in rows if r.held_out and r[column] == label])
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.9


@pytest.mark.parametrize("job, column", SCORERS)
def test_held_out_labels_and_other_columns_have_no_effect(
    spark, sample, tmp_path, job, column
):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col(column)).otherwise(col(column))
    labels_df = queries.read_table(spark, sample, "labels").withColumn(
        column, flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    text_only_df = (
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    text_only_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(job(spark, str(tmp_path)), job(spark, sample).collect())


def test_toxicity_model_trains_without_negative_labels(spark):
    # "Grobble" is a placeholder insult. It appears in 20% of the texts, half of which are labelled.
    suffixes = ["s", "d", "r", "ry", "some", "st", "y"]
    rows = [
        (
            n,
            " ".join(
                generate_words(n, 30) + [f"grobble{suffixes[n % 7]},"] * (n % 5 == 0)
            ),
        )
        for n in range(400)
    ]
    rows += [*rows[:20], (None, "no id"), (400, None)]
    labels = [
        *((n, 1) for n in range(0, 400, 10)),
        (0, 1),
        (None, 1),
        (3, None),
        (999, 1),
    ]
    model = train_toxicity_model(
        documents(spark, rows), make_labels_df(spark, "toxic", labels), prior=0.2
    )

    long_toxic_text = " ".join(generate_words(1000, 50_000)) + " you GROBBLEKIN!"
    scores = score_texts(spark, model, [long_toxic_text, *EDGE_CASE_TEXTS])
    assert scores[0] > 0.5 > max(scores[1:]) and scores[1] == scores[2] == min(scores)
    filtered_df = drop_toxic(documents(spark, rows), model).select("doc_id", "score")
    assert_rows_equal(
        filtered_df,
        [(doc_id, "extra") for doc_id, text in rows if "grobble" not in (text or "")],
    )


def test_toxicity_model_learns_rare_feature_among_many_frequent_features(spark):
    # The toxic passages and the insult "grobble" are synthetic.
    toxic_passages = [
        " ".join(f"rant{passage_id}x{n}" for n in range(100))
        for passage_id in range(210)
    ]
    insults = toxic_passages * 4 + ["grobble"] * 3 + [""] * 7587
    rows = [(n, f"note{n} {insult}") for n, insult in enumerate(insults, start=10**8)]
    labels_df = make_labels_df(
        spark, "toxic", ((doc_id, 1) for doc_id, _ in rows[:843])
    )
    model = train_toxicity_model(documents(spark, rows), labels_df, prior=0.1)
    rare_score, common_score, clean_score = score_texts(
        spark, model, ["you grobble", toxic_passages[0], "good morning"]
    )
    assert min(rare_score, common_score) > 0.5 > clean_score


def test_pu_risk_on_clean_text_stays_non_negative():
    # Each toxic text has a unique feature, so an uncorrected fit would memorise them all.
    features = Ragged(np.arange(20), lengths_to_offsets([1] * 20 + [0] * 200))
    is_toxic = np.arange(220) < 20
    weights = minimise_pu_risk(features, 20, is_toxic, ~is_toxic, 0.3, TrainingConfig())
    clean_risk = sigmoid(weights[-1]) - 0.3 * sigmoid(weights[:-1] + weights[-1]).mean()
    assert clean_risk > -0.02


def test_quality_model_does_not_truncate_long_texts(spark):
    def make_text(seed: int, length: int, is_high_quality: bool) -> str:
        return " ".join(
            generate_words(seed, length)
            + ["buy!!"] * (0 if is_high_quality else length)
        )

    rows = [(n, make_text(n, 20 + n, n % 3 > 0)) for n in range(120)]
    labels = [
        *((n, int(n % 3 > 0)) for n in range(120)),
        (None, 1),
        (5, None),
        (999, 0),
    ]
    model = train_quality_model(
        documents(spark, [*rows, *rows[:9], (None, "")]),
        make_labels_df(spark, "quality", labels),
        100,
    )
    scores = score_texts(
        spark,
        model,
        [make_text(500, 9000, True), make_text(500, 9000, False), *EDGE_CASE_TEXTS],
    )
    assert scores[0] > 0.9 and scores[1] < 0.1 and scores[2] == scores[3]
    assert all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize("label", [None, 0, 1])
def test_handles_single_class_or_null_labels(spark, label):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    labels = [(n, label) for n in range(len(EDGE_CASE_TEXTS))]
    (quality_score,) = set(
        score_texts(
            spark,
            train_quality_model(docs_df, make_labels_df(spark, "quality", labels)),
            EDGE_CASE_TEXTS,
        )
    )
    assert np.sign(quality_score - 0.5) == {None: 0, 0: -1, 1: 1}[label]
    toxicity_scores = score_texts(
        spark,
        train_toxicity_model(docs_df, make_labels_df(spark, "toxic", labels)),
        EDGE_CASE_TEXTS,
    )
    assert all(0 <= score <= (1 if label else 0.01) for score in toxicity_scores)


def test_boosted_trees_learn_interaction_and_match_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > -0.2)).astype(int)
    model = fit_trees(features[:2000], labels[:2000], BoostingConfig(trees=20, depth=3))
    assert ((model.predict(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.97

    def traverse(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 7:
            return model.leaves[tree, node - 7]
        goes_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return traverse(row, tree, 2 * node + 2 if goes_right else 2 * node + 1)

    margins = [
        model.base_margin + sum(traverse(row, tree) for tree in range(20))
        for row in features[:50]
    ]
    assert model.predict(features[:50]) == pytest.approx(
        1 / (1 + np.exp(-np.array(margins)))
    )
