"""Contributor models: churn prediction and segmentation by activity."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    log1p,
    struct,
    when,
)

from forgelens.defaults import TRAINING_CUTOFF
from forgelens.functions.dates import hours_between, timestamp_ntz_lit, week_start
from forgelens.learning.linear import fit_to_convergence, sigmoid, with_linear_score
from forgelens.models.current import human_activity, read_contributions
from forgelens.sources.entities import COMMITS, ENTITIES, ISSUES, PULL_REQUESTS
from forgelens.sources.scratch import materialize

_KIND_BY_COUNT_COLUMN = {
    "commits": COMMITS.kind,
    "prs": PULL_REQUESTS.kind,
    "issues": ISSUES.kind,
}
_PROFILE_COLUMNS = (*_KIND_BY_COUNT_COLUMN, "active_weeks")

# K-means converges to a local optimum, so keep the best of several random initializations.
RANDOM_STARTS = 3


def predict_contributor_lapse(
    spark: SparkSession,
    source: str,
    cut: datetime = TRAINING_CUTOFF,
    period: timedelta = timedelta(days=180),
) -> DataFrame:
    """Predict which contributors active in the period before ``cut`` will be inactive in the next.

    The model is trained on a snapshot taken one period earlier, whose labels are known at the
    cutoff. No data from after the cutoff leaks into the predicted probabilities.
    """
    activity_at = col("activity_at")
    as_of = col("vantage")
    period_interval = lit(period)
    is_past = activity_at < as_of
    is_recent = is_past & (activity_at >= as_of - period_interval)
    days_ago = when(is_past, hours_between(activity_at, as_of) / 24)
    feature_exprs = [
        count_if(is_recent),
        count_if(is_past),
        count_if(days_ago <= period.days / 4),
        F.min(days_ago),
        F.max(days_ago),
        *(count_if(is_recent & (col("kind") == entity.kind)) for entity in ENTITIES),
    ]
    snapshots_df = materialize(
        human_activity(read_contributions(spark, source))
        .withColumn(
            "vantage",
            explode(array(timestamp_ntz_lit(cut - period), timestamp_ntz_lit(cut))),
        )
        .groupBy("author_id", "vantage")
        .agg(
            count_if(is_recent).alias("recent_activities"),
            (count_if(~is_past & (activity_at < as_of + period_interval)) == 0).alias(
                "lapsed"
            ),
            array(*(log1p(expr) for expr in feature_exprs)).alias("signals"),
        )
        .where(col("recent_activities") > 0)
    )
    training_label = when(as_of < timestamp_ntz_lit(cut), col("lapsed").cast("double"))
    features = array_to_vector(col("signals"))
    examples_df = snapshots_df.withColumns(
        {"label": training_label, "features": features}
    )
    return (
        with_linear_score(examples_df, logistic=True)
        .where(as_of == timestamp_ntz_lit(cut))
        .withColumn("lapse_probability", F.round(sigmoid(col("score")), 6))
        .select("author_id", "recent_activities", "lapsed", "lapse_probability")
    )


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the squared ``distance`` and ``index`` of the centroid nearest to ``point``."""
    distance_exprs = (
        "named_struct('distance', {}, 'index', {})".format(
            " + ".join(
                f"pow(point[{axis}] - {x!r}D, 2)" for axis, x in enumerate(centroid)
            ),
            index,
        )
        for index, centroid in enumerate(centroids)
    )
    return F.expr(f"array_min(array({', '.join(distance_exprs)}))")


def _fit_centroids(points_df: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit k-means on weighted distinct points and return the centroids of non-empty clusters.

    K-means can produce fewer non-empty clusters than requested. In that case, the point farthest
    from its centroid is added as a new centroid, until there are ``num_clusters`` of them.
    """
    num_points = points_df.count()
    if num_points <= num_clusters:
        return [row.point for row in points_df.collect()] or [
            [0.0] * len(_PROFILE_COLUMNS)
        ]
    # The points are distinct, so random initialization always yields k distinct centroids.
    kmeans = KMeans(k=num_clusters, initMode="random", weightCol="count")
    features_df = points_df.withColumn("features", array_to_vector(col("point")))
    models = (
        fit_to_convergence(kmeans.setSeed(seed), features_df)
        for seed in range(RANDOM_STARTS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    while True:
        farthest_per_cluster = (
            points_df.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.index")
            .agg(F.max(struct("nearest.distance", "point")))
            .collect()
        )
        centroids = [centroids[index] for index, _ in sorted(farthest_per_cluster)]
        if len(centroids) == num_clusters:
            return centroids
        centroids.append(max(farthest for _, farthest in farthest_per_cluster).point)


def contributor_segments(
    spark: SparkSession, source: str, segments: int = 5
) -> DataFrame:
    """Cluster contributors by activity volume and mix; segment 0 is the least active.

    The features are ln(1 + x) of the four counts. Most contributors have the same counts as many
    others, so clustering runs on the distinct profiles, weighted by their number of contributors.
    """
    profiles_df = materialize(
        human_activity(read_contributions(spark, source))
        .groupBy("author_id")
        .agg(
            *(
                count_if(col("kind") == kind).alias(name)
                for name, kind in _KIND_BY_COUNT_COLUMN.items()
            ),
            count_distinct(week_start("activity_at")).alias("active_weeks"),
        )
    ).withColumn("point", array(*(log1p(name) for name in _PROFILE_COLUMNS)))
    centroids = sorted(
        _fit_centroids(materialize(profiles_df.groupBy("point").count()), segments),
        key=sum,
    )
    return profiles_df.select(
        "author_id",
        *_PROFILE_COLUMNS,
        _nearest_centroid(centroids)["index"].alias("segment"),
    )
