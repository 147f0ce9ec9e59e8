"""Job registry. Each job takes ``(spark, source)`` plus options and returns a DataFrame."""

from forgelens.analytics import (
    contributors,
    estimates,
    files,
    issues,
    pull_requests,
    repositories,
    reviews,
)
from forgelens.graphs import ancestry, collaboration, identities
from forgelens.learning import forecast, merges, people, triage
from forgelens.plans import (
    extraction,
    history,
    incremental,
    maintenance,
    refresh,
    relations,
)
from forgelens.quality import audits, payloads, reports
from forgelens.streaming import commits, current_state, responses, review_queue

JOBS = {
    job.__name__: job
    for job in (
        extraction.extract_to_raw,
        extraction.ingest_pull_requests,
        extraction.ingest_commits,
        extraction.ingest_issues,
        extraction.flatten_pages,
        extraction.ingest_summary,
        extraction.listing_outcomes,
        extraction.refetch_backlog,
        relations.stg_pull_requests,
        relations.stg_commits,
        relations.stg_issues,
        relations.activity_log,
        relations.dim_contributors,
        relations.fact_pull_requests,
        relations.fact_commits,
        relations.with_human_authors,
        relations.pr_merge_times,
        relations.open_pr_staleness,
        relations.contributor_work,
        relations.contributor_impact,
        relations.contributor_impact_per_developer,
        relations.cycle_time_by_author,
        relations.wip_tracking,
        refresh.refresh_tables,
        refresh.publish_warehouse,
        refresh.refresh_deduplicated,
        refresh.extract_and_refresh,
        refresh.adhoc_row_counts,
        incremental.upsert_pull_requests,
        incremental.incremental_dim_contributors,
        incremental.incremental_contributor_work,
        maintenance.partitioned_facts,
        maintenance.compact_raw_tables,
        maintenance.snapshot_current_items,
        history.pr_state_history,
        history.contributor_login_history,
        reports.quality_report,
        reports.check_unique,
        reports.check_not_null,
        reports.check_accepted_values,
        reports.check_relationships,
        reports.check_accepted_ranges,
        payloads.payload_quarantine,
        payloads.payload_key_drift,
        payloads.source_freshness,
        payloads.missing_item_numbers,
        audits.kpi_inflation_audit,
        audits.merge_commit_reconciliation,
        audits.outdated_reloads,
        pull_requests.open_pr_idle_time,
        pull_requests.pr_size_staleness_correlation,
        pull_requests.cycle_time_percentiles,
        pull_requests.merge_outlook_by_age,
        pull_requests.concurrent_open_prs,
        reviews.time_to_first_review,
        reviews.merge_approval_audit,
        issues.issue_resolution_by_label,
        issues.assignee_workload,
        issues.issue_fix_lead_time,
        repositories.repo_monthly_scorecard,
        repositories.weekly_open_backlog,
        repositories.activity_rollup,
        repositories.top_contributors,
        repositories.contributor_concentration,
        files.file_hotspots,
        files.orphaned_files,
        files.file_change_coupling,
        contributors.retention_cohorts,
        contributors.onboarding_funnel,
        contributors.rolling_contributor_work,
        contributors.contribution_streaks,
        estimates.approx_active_contributors,
        estimates.approx_change_size_quantiles,
        estimates.approx_repo_overlap,
        commits.stream_fact_commits,
        commits.stream_daily_commits,
        commits.stream_commit_sessions,
        current_state.stream_upsert_issues,
        current_state.stream_wip_tracking,
        current_state.stream_dim_contributors,
        review_queue.stream_review_queue,
        responses.stream_ingest_details,
        responses.stream_request_failures,
        identities.resolve_identities,
        identities.attribute_unlinked_commits,
        ancestry.commit_history_depth,
        ancestry.pull_request_commits,
        collaboration.maintainer_rank,
        collaboration.contributor_communities,
        merges.predict_pr_merge,
        merges.predict_time_to_merge,
        forecast.forecast_weekly_prs,
        triage.suggest_issue_label,
        triage.recommend_assignees,
        people.predict_contributor_lapse,
        people.contributor_segments,
    )
}
