-- uses: stg_issues contributor_work contributor_impact cycle_time_by_author wip_tracking
-- Row counts and control totals of the ten relations.
SELECT relation, layer, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'stg_pull_requests', 'staging', count(*), sum(comment_count)
    FROM stg_pull_requests
    UNION ALL
    SELECT 'stg_commits', 'staging', count(*), sum(comment_count)
    FROM stg_commits
    UNION ALL
    SELECT 'stg_issues', 'staging', count(*), sum(comment_count)
    FROM stg_issues
    UNION ALL
    SELECT 'dim_contributors', 'marts', count(*), sum((user_type = 'user')::INTEGER)
    FROM dim_contributors
    UNION ALL
    SELECT 'fact_pull_requests', 'marts', count(*), sum(total_changes)
    FROM fact_pull_requests
    UNION ALL
    SELECT 'fact_commits', 'marts', count(*), sum(total_changes)
    FROM fact_commits
    UNION ALL
    SELECT 'contributor_work', 'kpis', count(*), sum(total_lines_touched)
    FROM contributor_work
    UNION ALL
    SELECT 'contributor_impact', 'kpis', count(*), sum(total_lines_touched)
    FROM contributor_impact
    UNION ALL
    SELECT 'cycle_time_by_author', 'kpis', count(*), sum(num_prs)
    FROM cycle_time_by_author
    UNION ALL
    SELECT 'wip_tracking', 'kpis', count(*), sum(num_prs)
    FROM wip_tracking
) AS totals (relation, layer, row_count, total)
