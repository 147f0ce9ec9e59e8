"""Predict pull request merge probability and time to merge from creation-time features."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
    lower,
    regexp_extract,
    when,
)

from forgelens.defaults import TRAINING_CUTOFF
from forgelens.functions.dates import hours_between, timestamp_ntz_lit
from forgelens.functions.measures import lines_changed
from forgelens.learning.linear import (
    HASH_BITS,
    sigmoid,
    with_group_effects,
    with_hashed_features,
    with_linear_score,
    tokenize_field,
)
from forgelens.models.current import read_current
from forgelens.sources.entities import PULL_REQUESTS
from forgelens.sources.scratch import materialize

# The fields that are known when a pull request is opened.
_CREATION_TIME_FIELDS = """
    author_id author_type author_association pr_title base_branch created_at
    additions deletions changed_files commit_count
""".split()

# Log-scaled size features are quantized to this many steps per unit.
STEPS_PER_LOG = 8

# Prior weights: the total observation weight at which a repo or author effect is shrunk by half.
MERGE_SHRINKAGE = {"repo": 10.0, "author_id": 3.0}
DURATION_SHRINKAGE = {"repo": 5.0, "author_id": 30.0}


def _feature_terms() -> Column:
    """Build the terms to hash: title tokens, categorical tags and log-scaled sizes.

    Tags look like ``intent=fix``, where the intent is the title's first word. A feature's value is
    its term frequency, so each size is encoded by repeating its term.
    """
    categoricals = {
        "intent": lower(regexp_extract("pr_title", r"\p{L}+", 0)),
        "association": col("author_association"),
        "account": col("author_type"),
        "branch": col("base_branch"),
        "sized": isnotnull(lines_changed()),
    }
    sizes = {
        "lines": lines_changed(),
        "files": "changed_files",
        "commits": "commit_count",
    }
    tags = (concat_ws("=", lit(name), value) for name, value in categoricals.items())
    term_counts = (
        F.round(STEPS_PER_LOG * log1p(greatest(n, lit(0)))) for n in sizes.values()
    )
    size_terms = (
        array_repeat(lit(name), n.cast("int")) for name, n in zip(sizes, term_counts)
    )
    return concat(tokenize_field("pr_title"), array(*tags), *size_terms)


def _score_new_pull_requests(
    pull_requests: DataFrame,
    outcome: Column,
    label: Column,
    cut: datetime,
    hash_bits: int,
    logistic: bool,
) -> DataFrame:
    """Fit ``label`` before ``cut``; return later pull requests with ``outcome`` and ``score``."""
    is_new = coalesce(col("created_at") >= timestamp_ntz_lit(cut), lit(False))
    examples = materialize(
        pull_requests.select(
            "pr_id",
            "repo",
            "author_id",
            is_new.alias("is_new"),
            outcome.alias("outcome"),
            when(~is_new, label.cast("double")).alias("label"),
            _feature_terms().alias("terms"),
        ).where(col("is_new") | isnotnull("label"))
    )
    scored_df = with_linear_score(
        with_hashed_features(examples, hash_bits), logistic
    ).drop("terms", "features")
    shrinkage = MERGE_SHRINKAGE if logistic else DURATION_SHRINKAGE
    return with_group_effects(scored_df, shrinkage, logistic).where("is_new")


def predict_pr_merge(
    spark: SparkSession,
    source: str,
    cut: datetime = TRAINING_CUTOFF,
    hash_bits: int = HASH_BITS,
) -> DataFrame:
    """Train on pull requests closed before the cutoff; predict merge probability for new ones."""
    fields = [*_CREATION_TIME_FIELDS, "pr_state", "is_merged", "closed_at"]
    was_merged = when(col("pr_state") == "closed", col("is_merged"))
    closed_before_cutoff = (col("created_at") < timestamp_ntz_lit(cut)) & (
        col("closed_at") < timestamp_ntz_lit(cut)
    )
    scored_df = _score_new_pull_requests(
        read_current(spark, source, PULL_REQUESTS, fields),
        outcome=was_merged,
        label=when(closed_before_cutoff, was_merged),
        cut=cut,
        hash_bits=hash_bits,
        logistic=True,
    )
    return scored_df.select(
        "pr_id",
        col("outcome").alias("was_merged"),
        F.round(sigmoid(col("score")), 6).alias("merge_probability"),
    )


def predict_time_to_merge(
    spark: SparkSession,
    source: str,
    cut: datetime = TRAINING_CUTOFF,
    hash_bits: int = HASH_BITS,
) -> DataFrame:
    """Train on pull requests merged before the cutoff; predict hours to merge for new ones.

    Merge times are long-tailed, so the model fits ln(1 + hours) and predicts a typical time rather
    than the mean.
    """
    fields = [*_CREATION_TIME_FIELDS, "is_merged", "merged_at"]
    hours = hours_between("created_at", "merged_at")
    actual_hours = when(col("is_merged") & (hours >= 0), hours)
    scored_df = _score_new_pull_requests(
        read_current(spark, source, PULL_REQUESTS, fields),
        outcome=actual_hours,
        label=when(col("merged_at") < timestamp_ntz_lit(cut), log1p(actual_hours)),
        cut=cut,
        hash_bits=hash_bits,
        logistic=False,
    )
    return scored_df.select(
        "pr_id",
        col("outcome").alias("actual_hours"),
        F.round(expm1(greatest("score", lit(0.0))), 3).alias("predicted_hours"),
    )
