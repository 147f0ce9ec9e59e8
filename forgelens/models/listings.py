"""Extract documents from landed API responses by joining listing items to their detail responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    from_json,
    greatest,
    isnotnull,
    json_object_keys,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from forgelens.functions.json_text import (
    is_empty_json_array,
    with_array_elements,
    with_column_evaluated_once,
    with_parsed_json,
    with_plain_emoji,
)
from forgelens.operators.relational import keep_greatest, lookup_join, union_all
from forgelens.sources.entities import COMMITS, ENTITIES, ISSUES, PULL_REQUESTS, Entity

DEFAULT_MAX_PAGES = 10

# HTTP statuses: success, pagination limit exceeded, and gateway failure.
HTTP_OK = 200
HTTP_PAST_LAST_PAGE = 422
HTTP_BAD_GATEWAY = 502

LISTINGS = [entity.listing for entity in ENTITIES]
# Items in these listings lack line counts, so each one needs a separate detail request.
LISTINGS_WITH_DETAILS = (PULL_REQUESTS.listing, COMMITS.listing)

LISTING_KEY = ["run_id", "entity"]
DETAIL_KEY = ("run_id", "entity", "item_key")
LISTING_ORDER_COLUMNS = ("run_id", "page", "position")

_SUCCESSFUL_BODY = f"IF(status = {HTTP_OK}, body, NULL)"


def get_rejected_runs(runs: DataFrame) -> DataFrame:
    """Return the runs with ``max_pages`` below 1. No data is loaded from these runs."""
    return runs.where(col("max_pages") < 1)


def explode_page_items(pages: DataFrame) -> DataFrame:
    """Explode successful pages into one row per item, with ``position``, ``item`` and ``item_key``.

    ``item_key`` is the join key for details: the SHA for commits and the number for other items.
    """
    items = (
        with_array_elements(pages.where(col("status") == HTTP_OK), "items", "body")
        .select("*", posexplode("items").alias("position", "item"))
        .withColumn("item", with_plain_emoji(col("item")))
        .drop("status", "body", "items")
    )
    identifiers = from_json("item", "sha string, number string")
    number = identifiers["number"].try_cast("bigint").cast("string")
    item_key = when(col("entity") == COMMITS.listing, identifiers["sha"]).otherwise(
        number
    )
    return with_column_evaluated_once(items, "item_key", item_key)


def listed_items(
    runs: DataFrame, pages: DataFrame, default_max_pages: int = DEFAULT_MAX_PAGES
) -> DataFrame:
    """Return the items within each run's valid page range, with the run's ``repo``.

    The range spans page 1 to the run's page limit and stops before the first empty or HTTP 422
    page. Other failed pages count toward the limit but do not end the listing. Duplicate pages are
    dropped, but an item that appears on two different pages is returned twice.

    Issue listings also contain pull requests, identified by the presence of a ``pull_request``
    key; these have ``is_wanted`` set to false. Actual issues (``is_issue``) need no detail request
    and have their document in ``issue``. Pages are filtered before parsing and shuffled only once.
    """
    pages = pages.where(col("page") >= 1)
    page_key = [*LISTING_KEY, "page"]
    valid_keys = _filter_to_page_range(
        pages.select(page_key).distinct(), runs, pages, default_max_pages
    )
    # Join and deduplicate on the same key columns so both operations share one shuffle.
    valid_pages = (
        pages.where(col("status") == HTTP_OK)
        .join(valid_keys, page_key)
        .dropDuplicates(page_key)
    )
    return _classify_items(valid_pages)


def listed_keys(
    runs: DataFrame, pages: DataFrame, default_max_pages: int = DEFAULT_MAX_PAGES
) -> DataFrame:
    """Return ``listed_items`` without ``item`` and ``issue``, which avoids shuffling JSON text."""
    pages = pages.where(col("page") >= 1)
    item_keys = _classify_items(pages).drop("item", "issue")
    valid_keys = _filter_to_page_range(item_keys, runs, pages, default_max_pages)
    return valid_keys.dropDuplicates(["entity", *LISTING_ORDER_COLUMNS])


def _classify_items(pages: DataFrame) -> DataFrame:
    item = col("item")
    is_issue_object = (
        (col("entity") == ISSUES.listing) & item.isNotNull() & item.startswith("{")
    )
    is_pull_request = is_issue_object & array_contains(
        json_object_keys(item), "pull_request"
    )
    return (
        explode_page_items(pages.drop("fetched_at"))
        .withColumn("is_wanted", ~is_pull_request)
        .withColumn("is_issue", is_issue_object & col("is_wanted"))
        .withColumn("issue", when(col("is_issue"), item))
    )


def _filter_to_page_range(
    df: DataFrame, runs: DataFrame, pages: DataFrame, default_max_pages: int
) -> DataFrame:
    """Keep the rows within their listing's valid page range and add the run's ``repo``."""
    joined = lookup_join(
        df, _get_last_pages(runs, pages, default_max_pages), LISTING_KEY, "inner"
    )
    return joined.where(col("page") <= col("last_page")).drop("last_page")


def _is_end_of_listing() -> Column:
    status = col("status")
    return (status == HTTP_PAST_LAST_PAGE) | (
        (status == HTTP_OK) & is_empty_json_array(col("body"))
    )


def _page_limit(default_max_pages: int) -> Column:
    if default_max_pages < 1:
        raise ValueError(f"the page cap must be at least 1, not {default_max_pages}")
    return coalesce("max_pages", lit(default_max_pages))


def _get_last_pages(
    runs: DataFrame, pages: DataFrame, default_max_pages: int
) -> DataFrame:
    last_page = least(_page_limit(default_max_pages), col("end") - 1)
    return (
        pages.groupBy(*LISTING_KEY)
        .agg(F.min(when(_is_end_of_listing(), col("page"))).alias("end"))
        .join(runs, "run_id")
        .select(*LISTING_KEY, "repo", last_page.alias("last_page"))
    )


def _explode_listings(runs: DataFrame) -> DataFrame:
    return runs.withColumn("entity", explode(lit(LISTINGS)))


def summarize_listing_outcomes(
    runs: DataFrame, pages: DataFrame, default_max_pages: int = DEFAULT_MAX_PAGES
) -> DataFrame:
    """Report why pagination ended and the read, failed and missing page counts per run and entity."""
    pages = pages.where(col("page") >= 1)
    page_statuses = (
        with_parsed_json(pages, "items", _SUCCESSFUL_BODY, "array<string>")
        .withColumns({"is_read": isnotnull("items"), "is_end": _is_end_of_listing()})
        .select(*LISTING_KEY, "page", "status", "is_read", "is_end")
        .distinct()
    )
    page = col("page")
    page_limit = _page_limit(default_max_pages)
    is_in_range = page <= col("last_page")
    page_stats = (
        lookup_join(
            page_statuses,
            _get_last_pages(runs, pages, default_max_pages),
            LISTING_KEY,
            "inner",
        )
        .groupBy(*LISTING_KEY)
        .agg(
            count_if(is_in_range & col("is_read")).alias("pages_read"),
            count_if(is_in_range & ~col("is_read")).alias("pages_failed"),
            F.max(page).alias("furthest"),
            F.min(when(col("is_end"), struct("page", "status"))).alias("end"),
        )
    )
    has_ended = col("end.page") <= page_limit
    outcome = (
        when(page_limit < 1, "refused")
        .when(has_ended & (col("end.status") == HTTP_OK), "exhausted")
        .when(has_ended, "service_limit")
        .when(col("furthest") >= page_limit, "page_cap")
        .otherwise("stopped")
    )
    expected_pages = greatest(
        least(page_limit, "furthest", col("end.page") - 1), lit(0)
    )
    return (
        _explode_listings(runs)
        .join(page_stats, LISTING_KEY, "left")
        .fillna(0, ["pages_read", "pages_failed", "furthest"])
        .select(
            *LISTING_KEY,
            "repo",
            outcome.alias("outcome"),
            "pages_read",
            "pages_failed",
            (expected_pages - col("pages_read") - col("pages_failed")).alias(
                "pages_missing"
            ),
        )
    )


def with_usable_flag(details: DataFrame) -> DataFrame:
    """Add ``is_usable``, which is true if the request succeeded and returned a valid JSON object."""
    parsed = with_parsed_json(
        details, "is_usable", _SUCCESSFUL_BODY, "struct<id:string>"
    )
    return parsed.withColumn("is_usable", col("is_usable").isNotNull())


def filter_usable_details(details: DataFrame) -> DataFrame:
    """Return the successful pull request and commit detail responses with a valid JSON body."""
    successful = details.where(
        col("entity").isin(*LISTINGS_WITH_DETAILS) & (col("status") == HTTP_OK)
    )
    return with_usable_flag(successful).where("is_usable").drop("is_usable")


def get_detail_documents(
    items: DataFrame, details: DataFrame, entity: Entity
) -> DataFrame:
    """Join listed pull requests or commits to their run's latest usable detail as ``contents``."""
    matches_entity = col("entity") == entity.listing
    usable_details = filter_usable_details(details.where(matches_entity)).select(
        *DETAIL_KEY, "fetched_at", col("body").alias("contents")
    )
    latest_details = keep_greatest(
        usable_details, DETAIL_KEY, ["fetched_at", "contents"]
    )
    matched_items = lookup_join(
        items.where(matches_entity), latest_details, DETAIL_KEY, "inner"
    )
    return matched_items.select(*LISTING_ORDER_COLUMNS, "repo", "item_key", "contents")


def get_issue_documents(items: DataFrame) -> DataFrame:
    """Return the listed issues, with the JSON from the listing as ``contents``."""
    issues = items.where((col("entity") == ISSUES.listing) & isnotnull("issue"))
    return issues.select(
        *LISTING_ORDER_COLUMNS, "repo", "item_key", col("issue").alias("contents")
    )


def summarize_extraction(
    runs: DataFrame, items: DataFrame, fetched_keys: DataFrame
) -> DataFrame:
    """Count the listed, extracted and skipped items per run and entity, defaulting to 0.

    ``fetched_keys`` holds the ``DETAIL_KEY`` of every item with a usable detail response. Any
    issues in it are ignored.
    """
    detail_flags = (
        fetched_keys.where(col("entity").isin(*LISTINGS_WITH_DETAILS))
        .select(*DETAIL_KEY, lit(True).alias("has_detail"))
        .distinct()
    )
    outcomes = lookup_join(items, detail_flags, DETAIL_KEY).select(
        *LISTING_KEY,
        "is_wanted",
        (isnotnull("has_detail") | col("is_issue")).alias("has_document"),
    )
    return (
        union_all([outcomes, _explode_listings(runs).select(*LISTING_KEY)])
        .where(col("entity").isin(LISTINGS))
        .groupBy(*LISTING_KEY)
        .agg(
            count("is_wanted").alias("listed"),
            count_if("has_document").alias("extracted"),
            count_if(col("is_wanted") & ~col("has_document")).alias("skipped"),
        )
    )


def find_unfetched_items(
    runs: DataFrame, items: DataFrame, details: DataFrame
) -> DataFrame:
    """Return listed pull requests and commits with no usable detail in any run of their repository."""
    join_keys = ["repo", "entity", "item_key"]
    listing_counts = (
        items.where(col("entity").isin(*LISTINGS_WITH_DETAILS) & isnotnull("item_key"))
        .groupBy(*join_keys)
        .agg(count_distinct("run_id").alias("listed_runs"))
    )
    # Bodies are only needed to deduplicate failed requests, so avoid shuffling the large usable ones.
    requests = (
        with_usable_flag(details)
        .withColumn("body", when(~col("is_usable"), col("body")))
        .distinct()
    )
    attempts = (
        lookup_join(requests, runs.select("run_id", "repo"), ["run_id"], "inner")
        .groupBy(*join_keys)
        .agg(
            F.max("is_usable").alias("is_fetched"),
            count("*").alias("failed_requests"),
            F.max("fetched_at").alias("last_tried_at"),
        )
    )
    return (
        listing_counts.join(attempts, join_keys, "left")
        .fillna({"is_fetched": False, "failed_requests": 0})
        .where(~col("is_fetched"))
        .drop("is_fetched")
    )
