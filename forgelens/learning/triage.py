"""Issue triage: label classification and assignee recommendation for new issues."""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    col,
    concat,
    count_if,
    desc,
    element_at,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from forgelens.defaults import TRAINING_CUTOFF
from forgelens.functions.dates import timestamp_ntz_lit
from forgelens.functions.text import normalized_set
from forgelens.learning.linear import (
    HASH_BITS,
    fit_to_convergence,
    get_label_stats,
    with_hashed_features,
    tokenize_field,
)
from forgelens.models.current import read_current
from forgelens.operators.relational import lookup_join, top_n_per_group
from forgelens.sources.entities import ISSUES
from forgelens.sources.scratch import materialize

# Issue classes, named after the labels that identify them.
CLASSES = ("bug", "feature", "question", "docs")

# Candidate scoring weights: points per past assignment in the repository, a bonus if that issue
# had the same class, and points per issue the developer reported there.
ASSIGNMENT_POINTS = 8
SAME_KIND_POINTS = 1
REPORT_POINTS = 2


def issue_class() -> Column:
    """Return the issue's class, or null unless its labels match exactly one class."""
    matched_classes = array_intersect(normalized_set("label_names"), lit(list(CLASSES)))
    return when(size(matched_classes) == 1, get(matched_classes, 0))


def suggest_issue_label(
    spark: SparkSession,
    source: str,
    cut: datetime = TRAINING_CUTOFF,
    hash_bits: int = HASH_BITS,
) -> DataFrame:
    """Classify new and unlabelled issues as bug, feature, question or docs from their text.

    The model is a multinomial logistic regression on title and body tokens. L1 regularization
    drops the many tokens that do not predict the class.
    """
    fields = ["label_names", "created_at", "issue_title", "body"]
    classes = lit(list(CLASSES))
    # Class indices are 1-based, which also keeps the model multinomial if only two classes occur.
    class_index = array_position(classes, col("actual_label"))
    examples_df = materialize(
        read_current(spark, source, ISSUES, fields)
        .withColumn("actual_label", issue_class())
        .select(
            "issue_id",
            "actual_label",
            when(col("created_at") < timestamp_ntz_lit(cut), class_index).alias(
                "label"
            ),
            concat(tokenize_field("issue_title"), tokenize_field("body")).alias(
                "terms"
            ),
        )
    )
    suggested_label = element_at(classes, col("prediction").cast("int")).alias(
        "suggested_label"
    )
    predictions_df = _classify_unlabelled(with_hashed_features(examples_df, hash_bits))
    return predictions_df.select("issue_id", "actual_label", suggested_label)


def _classify_unlabelled(examples_df: DataFrame) -> DataFrame:
    """Train on the labelled rows and return the unlabelled rows with a ``prediction`` column."""
    training_df = examples_df.where(isnotnull("label"))
    unlabelled_df = examples_df.where(isnull("label"))
    num_examples, min_label, max_label = get_label_stats(training_df)
    if min_label == max_label:
        return unlabelled_df.withColumn("prediction", lit(min_label or 1))
    # Spurious token-class correlations shrink with the square root of the sample size.
    classifier = LogisticRegression(
        regParam=0.5 / math.sqrt(num_examples), elasticNetParam=1.0
    )
    return fit_to_convergence(classifier, training_df).transform(unlabelled_df)


def recommend_assignees(
    spark: SparkSession, source: str, cut: datetime = TRAINING_CUTOFF, places: int = 3
) -> DataFrame:
    """Recommend assignees for each new issue based on its repository's assignment history.

    Candidates are the repository's past assignees, scored by their assignments (with a bonus for
    those of the same issue class) and by the issues they reported. They are ranked once per
    repository and class, so each issue joins only to the top ``places`` candidates.
    """
    login_columns = ["assignee_login", "author_login"]
    issues_df = materialize(
        read_current(
            spark, source, ISSUES, ["label_names", "created_at", *login_columns]
        ).select(
            "issue_id",
            "repo",
            "created_at",
            *login_columns,
            issue_class().alias("kind")
        )
    )
    is_assignee = col("role") == "assignee_login"
    assignment_count = count_if(is_assignee)
    score = (
        ASSIGNMENT_POINTS * assignment_count
        + SAME_KIND_POINTS * count_if(is_assignee & (col("past_kind") == col("kind")))
        + REPORT_POINTS * count_if(~is_assignee)
    )
    candidates_df = (
        issues_df.where(col("created_at") < timestamp_ntz_lit(cut))
        .withColumnRenamed("kind", "past_kind")
        .unpivot(["repo", "past_kind"], login_columns, "role", "suggested_login")
        .where(isnotnull("suggested_login"))
        .withColumn("kind", explode(lit([*CLASSES, None])))
        .groupBy("repo", "kind", "suggested_login")
        .agg(assignment_count.alias("assignments"), score.alias("score"))
        .where(col("assignments") > 0)
    )
    top_candidates_df = top_n_per_group(
        candidates_df, ["repo", "kind"], [desc("score"), "suggested_login"], places
    )
    new_issues_df = issues_df.where(col("created_at") >= timestamp_ntz_lit(cut))
    return lookup_join(
        new_issues_df, top_candidates_df, ["repo", "kind"], "inner"
    ).select(
        "issue_id",
        "place",
        col("assignee_login").alias("actual_login"),
        "suggested_login",
    )
