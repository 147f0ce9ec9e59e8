"""Builders for small input tables. All accounts, addresses and repositories are synthetic."""

import json
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

_TIMESTAMP_TYPE = pa.timestamp("us")
_RAW_FIELDS = {
    "repo": pa.string(),
    "contents": pa.string(),
    "_extracted_at": _TIMESTAMP_TYPE,
}
_REQUEST_FIELDS = {"run_id": pa.int64(), "entity": pa.string()}
_RESPONSE_FIELDS = {
    "status": pa.int32(),
    "body": pa.string(),
    "fetched_at": _TIMESTAMP_TYPE,
}
_RUN_FIELDS = {
    "run_id": pa.int64(),
    "repo": pa.string(),
    "started_at": _TIMESTAMP_TYPE,
    "max_pages": pa.int32(),
}
_REVIEW_FIELDS = {
    **dict.fromkeys(["review_id", "pr_id", "reviewer_id"], pa.int64()),
    **dict.fromkeys(["reviewer_login", "reviewer_type", "state"], pa.string()),
    "submitted_at": _TIMESTAMP_TYPE,
}

TABLES = {
    "pulls": ("raw_data_pull_requests", _RAW_FIELDS),
    "commits": ("raw_data_commits", _RAW_FIELDS),
    "issues": ("raw_data_issues", _RAW_FIELDS),
    "runs": ("extraction_runs", _RUN_FIELDS),
    "pages": ("api_pages", {**_REQUEST_FIELDS, "page": pa.int32(), **_RESPONSE_FIELDS}),
    "details": (
        "api_details",
        {**_REQUEST_FIELDS, "item_key": pa.string(), **_RESPONSE_FIELDS},
    ),
    "reviews": ("pull_request_reviews", _REVIEW_FIELDS),
}


def write_source(source_dir: Path, **tables: list[tuple]) -> str:
    """Append a Parquet file to each given source table and create any missing tables as empty."""
    for alias, (table_name, columns) in TABLES.items():
        table_dir = Path(source_dir) / f"{table_name}.parquet"
        if alias in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            rows = [dict(zip(columns, row)) for row in tables.get(alias, [])]
            table = pa.Table.from_pylist(rows, pa.schema(columns))
            # Spark ignores dotfiles, so writing then renaming hides partial files from a stream.
            pq.write_table(table, table_dir / ".landing")
            (table_dir / ".landing").rename(table_dir / f"{uuid4().hex}.parquet")
    return str(source_dir)


def parse_timestamp(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def format_timestamp(timestamp: str | datetime | None) -> str | None:
    """Format a timestamp in the API's ISO 8601 format."""
    return (
        timestamp
        and f"{parse_timestamp(timestamp) if isinstance(timestamp, str) else timestamp:%Y-%m-%dT%H:%M:%SZ}"
    )


def raw(document, loaded: str | None = "2024-03-01", repo: str = "acme/app") -> tuple:
    contents = json.dumps(document) if isinstance(document, dict) else document
    return repo, contents, parse_timestamp(loaded)


def account(number: int, login: str | None = None, kind: str = "User") -> dict:
    return {"id": number, "login": login or f"dev{number}", "type": kind}


def pull_request(
    number: int, user=None, created="2024-01-01", updated=None, **fields
) -> dict:
    return {
        "id": number,
        "number": number,
        "state": "open",
        "draft": False,
        "merged": False,
        "user": user,
        "created_at": format_timestamp(created),
        "updated_at": format_timestamp(updated or created),
        **fields,
    }


def merged_pull_request(number: int, user, created, merged, **fields) -> dict:
    merge_fields = {
        "closed_at": format_timestamp(merged),
        "merged_at": format_timestamp(merged),
        **fields,
    }
    return pull_request(
        number, user, created, merged, state="closed", merged=True, **merge_fields
    )


def issue(number: int, user=None, created="2024-01-01", **fields) -> dict:
    timestamps = {
        "created_at": format_timestamp(created),
        "updated_at": format_timestamp(created),
    }
    return {
        "id": number,
        "number": number,
        "state": "open",
        "user": user,
        **timestamps,
        **fields,
    }


def commit(
    sha: str,
    author=None,
    authored="2024-01-01",
    *,
    committer=None,
    committed=None,
    lines=(1, 0),
    parents=(),
    email=None,
    **fields,
) -> dict:
    return {
        "sha": sha,
        "commit": {
            "author": {"email": email, "date": format_timestamp(authored)},
            "committer": {"date": format_timestamp(committed or authored)},
            "message": "Change things",
        },
        "author": author,
        "committer": committer,
        "parents": [{"sha": parent} for parent in parents],
        "stats": {"additions": lines[0], "deletions": lines[1], "total": sum(lines)},
        **fields,
    }


def run_row(run_id: int, max_pages: int | None = None, repo: str = "acme/app") -> tuple:
    return run_id, repo, parse_timestamp("2025-01-02"), max_pages


def response_row(
    run_id: int, entity: str, page_or_key, body, status=200, fetched="2025-01-02"
) -> tuple:
    """Build an ``api_pages`` row from a page number or an ``api_details`` row from an item key."""
    body_text = json.dumps(body) if isinstance(body, dict | list) else body
    return run_id, entity, page_or_key, status, body_text, parse_timestamp(fetched)


def review_row(
    number: int, pr_id, reviewer_id, submitted_at, state="COMMENTED", kind="User"
) -> tuple:
    return (
        number,
        pr_id,
        reviewer_id,
        f"dev{reviewer_id}",
        kind,
        state,
        parse_timestamp(submitted_at),
    )
