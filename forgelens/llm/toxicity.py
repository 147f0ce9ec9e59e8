"""Toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation confirms toxic documents but rarely clean ones. The risk on clean text can still be
estimated as the risk on unlabelled text minus the contribution of its toxic fraction. Overfitting
drives that estimate below zero, in which case training applies a correction (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

Cues are words and word prefixes, so the model generalises to unseen inflections. The model is
linear, with one weight for a cue's presence and one for its repetition. Weights are non-negative,
so adding harmless text cannot lower the score of a toxic document.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
)

from forgelens.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    lengths_to_offsets,
    mix64,
    sigmoid,
)
from forgelens.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    iter_slices,
    sanitize_text,
)
from forgelens.llm.training import sample_by_hash, get_known_labels, with_texts
from forgelens.llm.words import TokenizedTexts, split_normalized_words
from forgelens.sources.scratch import Scratch

PREFIX_LENGTHS = range(4, 9)

# Bias of the fallback model used when there are no toxic training examples.
_NON_TOXIC_MARGIN = -20.0
_FLAG_COLUMNS = ("is_toxic", "is_unlabelled")


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and training hyperparameters.

    Training reads the full text of at most ``max_toxic`` confirmed toxic and ``max_unlabelled``
    unlabelled documents. A feature is selected if it occurs in at least ``min_support`` toxic
    texts, has an estimated precision of at least ``min_precision``, and has a log-likelihood ratio
    of at least ``min_evidence`` against the null hypothesis that it is equally common in all texts.
    ``penalty`` is the L1 cost per unit of weight, measured in misclassified toxic examples.
    """

    max_toxic: int = 10_000
    max_unlabelled: int = 50_000
    min_support: int = 2
    min_precision: float = 0.6
    min_evidence: float = 4.0
    penalty: float = 0.05
    steps: int = 400
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model consisting of sorted cue hashes, two weights per cue, and a bias."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Score the full text from 0 to 1. Null and empty texts get the model's minimum score."""
        return map_texts(self.score_batch, "double", text)

    def score_batch(self, texts: pa.Array) -> pa.Array:
        """Score an in-memory Arrow array of texts."""
        features = _extract_features(self.cues, texts)
        margins = (
            features.holding(self.weights[features.values]).reduce(np.add) + self.bias
        )
        return pa.array(sigmoid(margins))


class _SampleSizes(NamedTuple):
    """Counts of toxic, unlabelled and all texts in the training sample."""

    toxic: int
    unlabelled: int
    texts: int


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on ``text``, with ``toxic`` = 1 in ``labels`` as positives and all rows as unlabelled.

    ``prior`` is the fraction of all documents that are toxic. It defaults to the fraction among
    labelled documents, which is the only use of ``toxic`` = 0; set it explicitly if labelling was
    biased towards suspect documents. Null labels, labels without a matching document, rows without
    a ``doc_id`` and extra columns are ignored. Ids and texts are deduplicated. If there are no
    toxic examples, every text scores near 0.
    """
    known_labels = get_known_labels(documents, labels, "toxic")
    with Scratch(documents.sparkSession) as scratch:
        known_labels = scratch.save(known_labels)
        if prior is None:
            n_toxic, n_labelled = known_labels.agg(
                count_if(col("label") == 1), count("*")
            ).first()
            prior = n_toxic / (n_labelled + 1)
        sample = scratch.save(_sample_training_texts(documents, known_labels, config))
        sizes = _SampleSizes(
            *sample.agg(*map(count_if, _FLAG_COLUMNS), count("*")).first()
        )
        if not sizes.toxic:
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), _NON_TOXIC_MARGIN)
        cues, is_selected = _select_features(sample, sizes, prior, config)

        def extract_selected_features(texts: pa.Array) -> pa.Array:
            features = _extract_features(cues, texts)
            return (
                features.where(is_selected[features.values])
                .to_arrow()
                .cast(pa.list_(pa.int32()))
            )

        features_col = map_texts(extract_selected_features, "array<int>", "text").alias(
            "has"
        )
        rows = (
            sample.select("doc_id", *_FLAG_COLUMNS, features_col)
            .toArrow()
            .sort_by("doc_id")
        )
    flags = (rows[name].to_numpy() for name in _FLAG_COLUMNS)
    params = minimise_pu_risk(
        Ragged.from_arrow(rows["has"]), 2 * len(cues), *flags, prior, config
    )
    weights = params[:-1].reshape(-1, 2)
    is_used = weights.any(axis=1)
    return ToxicityModel(cues[is_used], weights[is_used].ravel(), float(params[-1]))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``text`` scores below ``threshold``. Each row is scored independently."""
    return documents.where(model.score("text") < threshold)


def minimise_pu_risk(
    features: Ragged,
    n_features: int,
    is_toxic: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Minimise the non-negative PU risk with projected Adam; return the weights, then the bias.

    ``features`` holds the feature indices of each text. With the sigmoid loss, the risk is

        prior * mean(1 - score | toxic)
        + max(0, mean(score | unlabelled) - prior * mean(score | toxic))
    """
    toxic_weights = prior * is_toxic / is_toxic.sum()
    clean_weights = is_unlabelled / is_unlabelled.sum() - toxic_weights
    l1_penalty = config.penalty * toxic_weights.max()
    row_indices = features.owners
    params = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    first_moment = np.zeros_like(params)
    second_moment = 0.0
    for step in range(1, config.steps + 1):
        scores = sigmoid(
            np.bincount(row_indices, params[features.values], len(features))
            + params[-1]
        )
        is_overfitted = clean_weights @ scores < 0
        margin_grads = (
            (-clean_weights if is_overfitted else clean_weights - toxic_weights)
            * scores
            * (1 - scores)
        )
        weight_grads = (
            np.bincount(features.values, margin_grads[row_indices], n_features)
            + l1_penalty
        )
        gradient = np.append(weight_grads, margin_grads.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        gradient_rms = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12
        params -= config.learning_rate * first_moment / (1 - 0.9**step) / gradient_rms
        np.maximum(params[:-1], 0, out=params[:-1])
    return params


def _sample_training_texts(
    documents: DataFrame, known_labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample distinct texts, flagged as confirmed toxic, as unlabelled, or as both."""
    toxic = sample_by_hash(
        known_labels.where("label = 1"), config.max_toxic, config.seed
    )
    all_doc_ids = documents.select("doc_id").dropna().distinct()
    unlabelled = sample_by_hash(all_doc_ids, config.max_unlabelled, config.seed + 1)
    sample = toxic.select("doc_id", lit(True).alias("is_toxic")).union(
        unlabelled.select("doc_id", lit(False))
    )
    flag_aggs = [bool_or(name).alias(name) for name in _FLAG_COLUMNS]
    sample = (
        sample.withColumn("is_unlabelled", ~col("is_toxic"))
        .groupBy("doc_id")
        .agg(*flag_aggs)
    )
    texts = with_texts(sample, documents).withColumn("text", sanitize_text("text"))
    return texts.groupBy("text").agg(F.min("doc_id").alias("doc_id"), *flag_aggs)


def _select_features(
    sample: DataFrame, sizes: _SampleSizes, prior: float, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cues that are predictive of toxicity and a mask of their selected features."""
    cues = _find_frequent_cues(sample.where("is_toxic"), config.min_support)
    schema = ", ".join(f"{name} long" for name in ("feature", *_SampleSizes._fields))
    counts = map_batches(
        sample, partial(_count_document_frequencies, cues), schema
    ).groupBy("feature")
    counts = counts.agg(*(F.sum(name).alias(name) for name in _SampleSizes._fields))
    toxic_count, unlabelled_count, total_count = map(col, _SampleSizes._fields)
    log_likelihood_ratio = (
        _log_likelihood(toxic_count, sizes.toxic)
        + _log_likelihood(total_count - toxic_count, sizes.texts - sizes.toxic)
        - _log_likelihood(total_count, sizes.texts)
    )
    is_precise = prior * toxic_count / sizes.toxic >= (
        config.min_precision * unlabelled_count / sizes.unlabelled
    )
    is_significant = (toxic_count >= config.min_support) & (
        log_likelihood_ratio >= config.min_evidence
    )
    selected = counts.where(is_significant & is_precise).select("feature")
    is_selected = np.zeros((len(cues), 2), bool)
    is_selected.flat[selected.toArrow()["feature"].to_numpy()] = True
    is_used = is_selected.any(axis=1)
    return cues[is_used], is_selected[is_used].ravel()


def _find_frequent_cues(toxic_texts: DataFrame, min_support: int) -> np.ndarray:
    def extract_distinct_cues(texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts)
        cues = (
            words.codes.distinct()
            .expand(_hash_vocabulary_cues(words).to_arrow())
            .distinct()
        )
        return cues.to_arrow().cast(pa.list_(pa.int64()))

    cues = toxic_texts.select(
        explode(map_texts(extract_distinct_cues, "array<long>", "text")).alias("cue")
    )
    frequent_cues = cues.groupBy("cue").count().where(col("count") >= min_support)
    return np.sort(frequent_cues.select("cue").toArrow()["cue"].to_numpy())


def _log_likelihood(successes: Column, trials: int) -> Column:
    """Return the Bernoulli log-likelihood at the maximum-likelihood success rate."""
    return sum(
        n * log(greatest(n, lit(1)) / max(trials, 1))
        for n in (successes, trials - successes)
    )


def _count_document_frequencies(cues: np.ndarray, batches: Batches) -> Batches:
    counts = {name: np.zeros(2 * len(cues), np.int64) for name in _SampleSizes._fields}
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            features = _extract_features(cues, batch["text"][row_slice])
            np.add.at(counts["texts"], features.values, 1)
            for name, flag_column in zip(counts, _FLAG_COLUMNS):
                is_flagged = batch[flag_column][row_slice].to_numpy(
                    zero_copy_only=False
                )
                np.add.at(counts[name], features.values[is_flagged[features.owners]], 1)
    feature_indices = np.arange(2 * len(cues))
    yield pa.record_batch({"feature": feature_indices, **counts}).filter(
        counts["texts"] > 0
    )


def _hash_vocabulary_cues(words: TokenizedTexts) -> Ragged:
    """Return the hashes of each vocabulary word and its prefixes."""
    max_length = max(PREFIX_LENGTHS)
    prefixes = pc.utf8_slice_codeunits(words.vocabulary, 0, max_length).to_numpy(
        zero_copy_only=False
    )
    code_points = (
        prefixes.astype(f"U{max_length}").view(np.uint32).reshape(-1, max_length)
    )
    position_multipliers = mix64(
        np.arange(1, max_length + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    end_indices = np.array(PREFIX_LENGTHS) - 1
    prefix_hashes = np.cumsum(code_points * position_multipliers, axis=1)[
        :, end_indices
    ]
    hashes = np.column_stack([words.vocabulary_hashes(), prefix_hashes]).view(np.int64)
    is_valid = np.column_stack(
        [np.ones(len(code_points), bool), code_points[:, end_indices] > 0]
    )
    return Ragged(hashes[is_valid], lengths_to_offsets(is_valid.sum(axis=1)))


def _find_cue_occurrences(cues: np.ndarray, texts: pa.Array) -> Ragged:
    """Return the index into ``cues`` of every cue occurrence in each text."""
    words = split_normalized_words(texts)
    candidates = _hash_vocabulary_cues(words)
    cue_indices = (
        pc.index_in(candidates.values, pa.array(cues)).fill_null(-1).to_numpy()
    )
    return words.codes.expand(
        candidates.holding(cue_indices).where(cue_indices >= 0).to_arrow()
    )


def _extract_features(cues: np.ndarray, texts: pa.Array) -> Ragged:
    """Return features per text: ``2 * n`` if cue ``n`` occurs, and ``2 * n + 1`` if it repeats."""
    cue_indices, counts = _find_cue_occurrences(cues, texts).tally()
    features = Ragged.ranges(2 * cue_indices.values, np.minimum(counts, 2))
    return Ragged(features.values, features.bounds[cue_indices.bounds])
