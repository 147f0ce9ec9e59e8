"""Quality classifier: boosted trees over text statistics that separate prose from spam and noise."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.llm.arrays import Ragged, to_ragged_bytes
from forgelens.llm.boosting import BoostingConfig, TreeEnsemble, fit_trees
from forgelens.llm.tasks import map_texts
from forgelens.llm.training import sample_by_hash, get_known_labels, with_texts
from forgelens.llm.words import COMMON_WORDS, hash_shingles, split_lines, split_words

_CHARACTER_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "spaces": b" \t\n\v\f\r",
    "full_stops": b".",
    "commas": b",",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/=@\\^_`~",
    "bars_and_brackets": b"|<>[]{}",
    "beyond_ascii": bytes(range(128, 256)),
}


@dataclass(frozen=True)
class QualityModel:
    """Tree ensemble over the features from ``compute_document_statistics``, in the same order."""

    trees: TreeEnsemble

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty text."""
        return map_texts(
            lambda texts: pa.array(self.trees.predict(_build_feature_matrix(texts))),
            "double",
            text,
        )


def train_quality_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 50_000,
    boosting_config: BoostingConfig = BoostingConfig(),
    seed: int = 0,
) -> QualityModel:
    """Train on the ``text`` of up to ``max_examples`` documents with a ``quality`` in ``labels_df``.

    Null labels, labels with no matching document, rows with a null ``doc_id`` and extra columns are
    ignored. Duplicate ids count once. With no examples, every text scores 0.5. With examples of
    only one class, every text gets the same score, favoring that class.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_build_feature_matrix(texts)), pa.list_(pa.float64()))

    sampled_df = sample_by_hash(
        get_known_labels(documents_df, labels_df, "quality"), max_examples, seed
    )
    examples = (
        with_texts(sampled_df, documents_df)
        .select(
            "doc_id",
            "label",
            map_texts(extract_features, "array<double>", "text").alias("row"),
        )
        .groupBy("doc_id", "label")
        .agg(F.max("row").alias("row"))
        .toArrow()
        .sort_by("doc_id")
    )
    num_features = len(compute_document_statistics(pa.array([""])))
    features = Ragged.from_arrow(examples["row"]).values.reshape(-1, num_features)
    return QualityModel(
        fit_trees(features, examples["label"].to_numpy(), boosting_config)
    )


def compute_document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute lengths and character, word, n-gram and line ratios; all zero for an empty text."""
    text_bytes = to_ragged_bytes(texts)
    words = split_words(texts)
    lines = split_lines(texts)
    statistics = {"bytes": text_bytes.lengths, "words": words.codes.lengths}
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in text_bytes]
    ).reshape(-1, 256)
    for char_class, class_bytes in _CHARACTER_CLASSES.items():
        statistics[char_class] = _ratio_per_text(
            byte_counts[:, list(class_bytes)].sum(axis=1), text_bytes
        )

    word_lengths = words.mapped(pc.utf8_length(words.vocabulary).to_numpy())
    statistics["word_length"] = _mean_per_text(word_lengths)
    statistics["longest_word"] = word_lengths.reduce(np.maximum)
    statistics["common_words"] = _mean_per_text(words.among(COMMON_WORDS))
    statistics["words_per_line"] = _ratio_per_text(words.codes.lengths, lines.codes)
    for name, units, mask in (
        ("alphabetic_words", words, pc.utf8_is_alpha(words.vocabulary)),
        ("shouted_words", words, pc.utf8_is_upper(words.vocabulary)),
        (
            "finished_lines",
            lines,
            pc.match_substring_regex(lines.vocabulary, r'[.!?"。]\s*$'),
        ),
        (
            "bullet_lines",
            lines,
            pc.match_substring_regex(lines.vocabulary, r"^\s*[-*•]"),
        ),
    ):
        statistics[name] = _mean_per_text(
            units.mapped(mask.to_numpy(zero_copy_only=False))
        )

    hashes = words.hashes()
    for name, units in (
        ("words", words.codes),
        ("pairs", hash_shingles(hashes, 2)),
        ("phrases", hash_shingles(hashes, 5)),
        ("lines", lines.codes),
    ):
        distinct, frequencies = units.tally()
        statistics[f"distinct_{name}"] = _ratio_per_text(distinct.lengths, units)
        max_frequency = distinct.holding(frequencies).reduce(np.maximum)
        statistics[f"commonest_{name}"] = _ratio_per_text(max_frequency, units)
    return statistics


def _ratio_per_text(counts: np.ndarray, units: Ragged) -> np.ndarray:
    return counts / np.maximum(units.lengths, 1)


def _mean_per_text(units: Ragged) -> np.ndarray:
    return _ratio_per_text(units.reduce(np.add, np.int64), units)


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_document_statistics(texts).values()))
