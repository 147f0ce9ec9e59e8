"""Build individual warehouse relations directly from the raw tables.

Use these jobs to inspect or repair a single relation; ``forgelens.plans.refresh`` builds all of
them and parses each raw table only once. Marts and KPI tables are overwritten in ``output``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forgelens.models import kpis, marts
from forgelens.models.marts import ACTIVITY_FIELDS, FACT_SPECS
from forgelens.models.staging import register_views, stage_raw
from forgelens.operators.relational import union_all
from forgelens.session import run_concurrently
from forgelens.sources.entities import COMMITS, ISSUES, PULL_REQUESTS, Entity
from forgelens.sources.inputs import read_raw
from forgelens.sources.scratch import SaveFn, Scratch, materialize
from forgelens.sources.tables import Warehouse


def read_staged(
    spark: SparkSession, source: str, fields: Mapping[Entity, Sequence[str]]
) -> dict[Entity, DataFrame]:
    """Return a lazy staging DataFrame with the requested fields for each entity."""
    return {
        entity: stage_raw(read_raw(spark, source, entity), entity, field_names)
        for entity, field_names in fields.items()
    }


def read_fact(spark: SparkSession, source: str, entity: Entity) -> DataFrame:
    """Return the pull request or commit fact table as a lazy DataFrame."""
    spec = FACT_SPECS[entity]
    return spec.build(stage_raw(read_raw(spark, source, entity), entity, spec.fields))


def read_contributors(spark: SparkSession, source: str) -> DataFrame:
    """Return the contributor dimension as a lazy DataFrame."""
    return marts.dim_contributors(activity_log(spark, source))


def read_marts(
    spark: SparkSession, source: str, *fact_entities: Entity, save: SaveFn = materialize
) -> dict[str, DataFrame]:
    """Return the contributor dimension and the given entities' fact tables, keyed by table name.

    Documents that feed both a fact table and the dimension are parsed once into a narrow table.
    The remaining entities are concurrently aggregated into author histories.
    """
    staged_dfs = read_staged(spark, source, marts.get_required_fields(fact_entities))
    non_fact_dfs = {
        entity: df for entity, df in staged_dfs.items() if entity not in fact_entities
    }
    lazy_dfs = {entity: staged_dfs[entity] for entity in fact_entities}
    lazy_dfs["others"] = marts.combine_identities(
        marts.to_milestones(marts.build_activity_log(non_fact_dfs))
    )
    saved_dfs = run_concurrently(spark, lambda key: save(lazy_dfs[key]), lazy_dfs)
    history_df = union_all(
        [
            saved_dfs.pop("others"),
            marts.to_milestones(marts.build_activity_log(saved_dfs)),
        ]
    )
    fact_dfs = {
        FACT_SPECS[entity].table: FACT_SPECS[entity].build(df)
        for entity, df in saved_dfs.items()
    }
    contributors_df = marts.classify_identities(marts.combine_identities(history_df))
    return {"dim_contributors": contributors_df, **fact_dfs}


def _read_staging_view(
    spark: SparkSession, source: str, entity: Entity, strict: bool
) -> DataFrame:
    staged_df = stage_raw(read_raw(spark, source, entity), entity, strict=strict)
    register_views({entity.staging_view: staged_df})
    return staged_df


def stg_pull_requests(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Expose raw pull request documents as a flattened, typed view."""
    return _read_staging_view(spark, source, PULL_REQUESTS, strict)


def stg_commits(spark: SparkSession, source: str, strict: bool = False) -> DataFrame:
    """Expose raw commits as a typed view with separate columns for Git identities and accounts."""
    return _read_staging_view(spark, source, COMMITS, strict)


def stg_issues(spark: SparkSession, source: str, strict: bool = False) -> DataFrame:
    """Expose raw issue documents as a flattened, typed view."""
    return _read_staging_view(spark, source, ISSUES, strict)


def activity_log(spark: SparkSession, source: str) -> DataFrame:
    """Union pull requests, issues and commits into a single contributor activity log."""
    return marts.build_activity_log(read_staged(spark, source, ACTIVITY_FIELDS))


def dim_contributors(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the dimension table of pull request, issue and commit authors."""
    return Warehouse(spark, output).publish(
        "dim_contributors", read_contributors(spark, source)
    )


def fact_pull_requests(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the pull request fact table, with total and net line changes."""
    fact_df = read_fact(spark, source, PULL_REQUESTS)
    return Warehouse(spark, output).publish("fact_pull_requests", fact_df)


def fact_commits(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the commit fact table, classifying commits as local or web-based."""
    return Warehouse(spark, output).publish(
        "fact_commits", read_fact(spark, source, COMMITS)
    )


def with_human_authors(spark: SparkSession, source: str) -> DataFrame:
    """Return the rows of both fact tables that count toward the KPIs, once per author login."""
    mart_dfs = read_marts(spark, source, *FACT_SPECS)
    facts_df = union_all(
        mart_dfs[spec.table].select(
            lit(spec.table).alias("fact"),
            col(entity.key).cast("string").alias("item_key"),
            "author_id",
            col("total_changes").cast("long"),
        )
        for entity, spec in FACT_SPECS.items()
    )
    return kpis.join_human_authors(facts_df, mart_dfs["dim_contributors"])


def _read_pull_request_marts(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    mart_dfs = read_marts(spark, source, PULL_REQUESTS)
    return mart_dfs["fact_pull_requests"], mart_dfs["dim_contributors"]


def pr_merge_times(spark: SparkSession, source: str) -> DataFrame:
    """Return the hours from creation to merge for merged, human-authored pull requests."""
    return kpis.build_pr_merge_times(*_read_pull_request_marts(spark, source))


def open_pr_staleness(spark: SparkSession, source: str) -> DataFrame:
    """Return open, non-draft, human-authored pull requests with their week and staleness bucket."""
    return kpis.build_open_pr_staleness(*_read_pull_request_marts(spark, source))


def _publish_kpi(
    spark: SparkSession, source: str, output: str | None, name: str, fact_entity: Entity
) -> DataFrame:
    with Scratch(spark) as scratch:
        mart_dfs = read_marts(spark, source, fact_entity, save=scratch.save)
        return Warehouse(spark, output).publish(
            name, kpis.KPI_BUILDERS[name](mart_dfs, scratch.save)
        )


def contributor_work(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each developer's weekly commit counts by type, line changes and mean commit size."""
    return _publish_kpi(spark, source, output, "contributor_work", COMMITS)


def contributor_impact(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish weekly pull request volume by developer and size, with the overall weekly average."""
    return _publish_kpi(spark, source, output, "contributor_impact", PULL_REQUESTS)


def contributor_impact_per_developer(spark: SparkSession, source: str) -> DataFrame:
    """Return pull request volume with one row per developer and week, not split by size."""
    return kpis.build_contributor_impact(
        *_read_pull_request_marts(spark, source), split_by_size=False
    )


def cycle_time_by_author(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each developer's monthly merge time, comments and commits per pull request."""
    return _publish_kpi(spark, source, output, "cycle_time_by_author", PULL_REQUESTS)


def wip_tracking(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish open pull request counts and sizes by week opened, developer and staleness bucket."""
    return _publish_kpi(spark, source, output, "wip_tracking", PULL_REQUESTS)
