"""Replicate the input tables to generate a larger dataset for scale testing.

    python -m tools.enlarge SOURCE TARGET COPIES [skew]

Each copy gets its own synthetic IDs, SHAs, logins, repositories and runs. ``skew`` adds hot keys:
a third of the copies share one repository, account, email address, file and run, and another third
reuse a single key for each of pull requests, commits, issues and detail responses.
"""

import sys
from pathlib import Path

import duckdb

HOT_ACCOUNT = '"login":"hot","id":1,"type":"User"'


def apply_replacements(sql_expr: str, *rules: tuple[str, str]) -> str:
    for pattern, replacement in rules:
        sql_expr = f"regexp_replace({sql_expr}, '{pattern}', '{replacement}', 'g')"
    return sql_expr


def rewrite_document_sql(
    column: str, copy_index: int, is_hot_group: bool, is_hot_item: bool
) -> str:
    rules = [
        (r'("id": ?"?\d+)', rf"\1{copy_index:03d}"),
        (r'(sha": ?")[0-9a-f]{3}', rf"\1{copy_index:03x}"),
        (r'("login": ?")', rf"\1c{copy_index}-"),
        (r"@", f"+{copy_index}@"),
        (r"(T\d\d:\d\d):\d\dZ", rf"\1:{copy_index % 60:02d}Z"),
    ]
    if is_hot_group:
        rules += [
            (r'"(user|author|assignee)": ?\{"login[^}]*', r'"\1":{' + HOT_ACCOUNT),
            (r'("email": ?")[^"]*', r"\1hot@test.example"),
            (r'("filename": ?")[^"]*', r"\1hot.py"),
            (r'("number": ?\d+)', rf"\1{copy_index:03d}"),
        ]
    if is_hot_item and column == "contents":
        rules += [
            (r'^\{"id": ?"?\d+"?', '{"id":7'),
            (r'^\{"sha": ?"\w+', '{"sha":"hot'),
        ]
    return apply_replacements(column, *rules)


def main() -> None:
    source = sys.argv[1]
    target = Path(sys.argv[2])
    num_copies = int(sys.argv[3])
    add_skew = sys.argv[4:] == ["skew"]
    for copy_index in range(num_copies):
        is_hot_group = add_skew and copy_index % 3 == 0
        is_hot_item = add_skew and copy_index % 3 == 1
        repo_expr = "'hot/repo'" if is_hot_group else f"'c{copy_index}-' || repo"
        run_id_expr = "1::BIGINT" if is_hot_group else f"run_id + {copy_index * 10_000}"
        raw_columns = f"{repo_expr} AS repo, {rewrite_document_sql('contents', copy_index, is_hot_group, is_hot_item)} AS contents"
        body_column = f"{rewrite_document_sql('body', copy_index, is_hot_group, is_hot_item)} AS body"
        page_expr = (
            f"(page + run_id % 10000 * 100 + {copy_index * 1_000_000})::INT"
            if is_hot_group
            else "page"
        )
        number_expr = f"item_key || '{copy_index:03d}'" if is_hot_group else "item_key"
        item_key_expr = (
            f"if(entity = 'commits', '{copy_index:03x}' || item_key[4:], {number_expr})"
        )
        detail_run_id_expr, detail_key_expr = (
            ("2::BIGINT", "'7'") if is_hot_item else (run_id_expr, item_key_expr)
        )
        detail_columns = (
            f"{detail_run_id_expr} AS run_id, {detail_key_expr} AS item_key"
        )
        max_pages_expr = "2000000000" if is_hot_group else "max_pages"
        table_rewrites = {
            "raw_data_pull_requests": (raw_columns, ""),
            "raw_data_commits": (raw_columns, ""),
            "raw_data_issues": (raw_columns, ""),
            "extraction_runs": (
                f"{run_id_expr} AS run_id, {repo_expr} AS repo, {max_pages_expr} AS max_pages",
                f"LIMIT {int(copy_index == 0)}" if is_hot_group else "",
            ),
            "api_pages": (
                f"{run_id_expr} AS run_id, {page_expr} AS page, {body_column}",
                "WHERE status != 422 AND length(body) > 9" if is_hot_group else "",
            ),
            "api_details": (f"{detail_columns}, {body_column}", ""),
            "pull_request_reviews": (
                f"review_id * 1000 + {copy_index} AS review_id, "
                f"{'7::BIGINT' if is_hot_item else f'pr_id * 1000 + {copy_index}'} AS pr_id, "
                f"{'1::BIGINT' if is_hot_group else f'reviewer_id * 1000 + {copy_index}'} AS reviewer_id",
                "",
            ),
        }
        for table, (columns, filter_clause) in table_rewrites.items():
            table_dir = target / f"{table}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            duckdb.sql(
                f"COPY (SELECT * REPLACE ({columns}) FROM '{source}/{table}.parquet' {filter_clause}) "
                f"TO '{table_dir}/part-{copy_index}.parquet' (COMPRESSION zstd)"
            )


if __name__ == "__main__":
    main()
