"""Randomized synthetic input tables with many edge-case rows.

Values are drawn from small pools, so ties, duplicates and boundary cases are common: timestamps on
bucket boundaries and in a daylight-saving gap, extreme counts, missing and mistyped fields,
deliberately corrupted documents, reused logins, and dangling or cyclic parent references.
"""

import json
import random
from datetime import datetime, timedelta

from tests.builders import parse_timestamp, format_timestamp

REPOS = ["acme/app", "acme/app", "acme/App", "acme/lib", "solo", "über/größe/x"]
LOGINS = ["ana", "Ana", "bo", "cy", "dee", "zoë", "\U0001f600", "￮", None]
EMAILS = [f"person{n}@test.example" for n in range(40)] + [
    " ÄNA@test.example",
    "",
    "  ",
    None,
]
LABELS = [
    "bug",
    " Bug ",
    "feature",
    "DOCS",
    "question",
    "Größe",
    "",
    "wip \U0001f6a7",
    'a "b"',
    None,
]
COUNTS = [
    0,
    1,
    2,
    3,
    25,
    49,
    50,
    100,
    200,
    201,
    -4,
    500_000,
    500_001,
    1_000_001,
    2**31 - 1,
]
START_TIMES = [
    "2023-12-25",
    "2023-12-31 23:59:59",
    "2024-01-01",
    "2024-01-08 10:59",
    "2024-03-10 02:30",
    "2024-06-30 23:00",
    "2024-07-01",
    "2024-11-03 01:30",
    "2024-12-02",
    "2024-12-30",
]
HOUR_OFFSETS = [0, 0, 0.03, 1, 2, 2.001, 4, 23, 24, 167, 168, 336, 719, 720, -5]
LOAD_TIMES = [
    None,
    "2024-01-08",
    "2024-01-31",
    "2024-07-01",
    "2024-12-24 23:59:59",
    "2024-12-25",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "{}",
    "[]",
    "null",
    "7",
    "<html>",
    '{"message": "wait"}',
    '[{"id": 1}]',
]
REVIEW_STATES = [
    "APPROVED",
    "CHANGES_REQUESTED",
    "DISMISSED",
    "COMMENTED",
    "approved",
    None,
]
BODIES = [
    "Fixes #{}",
    "closes  #{} and FIXED #3",
    "prefixes #{}",
    "resolve #00{}",
    "fix#{}",
    "x_fix #{}",
    "(Resolved #{})\nfix #99999999999",
    "Closed\t#{}",
]


class _MessyDataGenerator(random.Random):
    def time(self, base_time: datetime | None = None) -> datetime:
        return (base_time or parse_timestamp(self.choice(START_TIMES))) + timedelta(
            hours=self.choice(HOUR_OFFSETS)
        )

    def spoiled(self, document: dict, corruption_rate: float = 0.06) -> dict:
        """Return a copy with random fields dropped, nulled, stringified or given the wrong type."""
        result = {}
        for key, value in document.items():
            if self.random() > corruption_rate:
                result[key] = value
            elif self.random() < 0.75:
                quoted = json.dumps(value) if isinstance(value, int) else None
                result[key] = self.choice(
                    [None, quoted, quoted, "n/a", {"odd": [1, None]}, [7]]
                )
        return result

    def account(self) -> dict | None:
        number = self.randint(0, 14)
        login = self.choice(LOGINS) if self.random() < 0.03 else f"dev{number}"
        account_type = (
            "Bot"
            if number == 1
            else self.choice(["User"] * 30 + ["user", "Organization"])
        )
        return (
            self.spoiled({"id": number, "login": login, "type": account_type}, 0.02)
            if number
            else None
        )

    def ticket(self, number: int) -> dict:
        created_at = self.time()
        return {
            "id": number * 400_000,
            "number": self.choice([number] * 8 + [0, -1, 65_536, 200_000, 2**31 - 1]),
            "title": self.choice(["Fix it", 'Add \t"it"', "кэш \U0001f600", ""]),
            "state": self.choice(["open"] * 4 + ["closed"] * 4 + ["CLOSED", "closed "]),
            "locked": self.random() < 0.2,
            "user": self.account(),
            "created_at": format_timestamp(created_at),
            "updated_at": format_timestamp(self.time(created_at)),
            "closed_at": self.choice([None, format_timestamp(self.time(created_at))]),
            "comments": self.choice(COUNTS),
            "body": self.choice(BODIES).format(self.randint(1, 40)),
        }

    def pull_request(self, number: int) -> dict:
        ticket = self.ticket(number)
        fields = {
            "draft": self.random() < 0.15,
            "merged": self.random() < 0.6,
            "merged_at": format_timestamp(
                self.time(parse_timestamp(ticket["created_at"][:-1]))
            ),
            "merged_by": self.account(),
            "merge_commit_sha": f"c{self.randint(1, 160)}",
            "review_comments": self.randint(0, 2),
            "commits": self.choice([-1, 0, 1, 2, 3, 5, 40, 2**31 - 1]),
            "additions": self.choice(COUNTS),
            "deletions": self.choice([0, self.choice(COUNTS)]),
            "changed_files": self.randint(0, 9),
            "base": {"ref": "main"},
            "head": {"ref": f"topic/{number}"},
        }
        return self.spoiled(ticket | fields)

    def issue(self, number: int) -> dict:
        label_names = self.sample(LABELS, number % 4)
        fields = {
            "labels": [{"name": name, "default": False} for name in label_names],
            "assignee": self.account(),
            "state_reason": self.choice([None, "completed", "not_planned"]),
        }
        return self.spoiled(self.ticket(number) | fields)

    def commit(self, number: int) -> dict:
        def make_signature() -> dict:
            date = format_timestamp(
                self.choice(
                    [self.time()] * 30
                    + [parse_timestamp("1970-01-01"), parse_timestamp("2037-05-05")]
                )
            )
            return self.spoiled(
                {"name": "N", "email": self.choice(EMAILS), "date": date}
            )

        def make_file_entry() -> dict | None:
            entry = {
                "filename": self.choice("abcdefghijkLMé"),
                "additions": self.choice(COUNTS),
            }
            return self.choice([self.spoiled(entry | {"deletions": 1})] * 9 + [None])

        author = self.account()
        first_parent = self.choice([number - 1] * 12 + [number, number + 2, 999])
        parents = [{"sha": f"c{n}"} for n in (first_parent, self.randint(1, 160), 5)]
        stats = {
            name: self.choice(COUNTS) for name in ("additions", "deletions", "total")
        }
        git_metadata = {
            "author": make_signature(),
            "committer": make_signature(),
            "message": "m",
        }
        document = {
            "sha": f"c{number}",
            "commit": self.spoiled(git_metadata | {"comment_count": number % 3}),
            "author": author,
            "committer": self.choice([author, self.account()]),
            "parents": parents[: self.choice([0] + [1] * 10 + [2] * 8 + [3])],
            "stats": self.spoiled(stats),
            "files": [make_file_entry() for _ in range(self.randint(0, 5))],
        }
        return self.spoiled(document, 0.03)

    def raw_rows(self, factory, item_count: int) -> list[tuple]:
        rows = [
            (self.choice(REPOS), text, parse_timestamp(self.choice(LOAD_TIMES)))
            for text in MALFORMED_PAYLOADS
        ]
        for number in range(1, item_count + 1):
            repo, document = self.choice(REPOS), factory(number)
            for _ in range(self.randint(1, 4)):
                same_updated_at = {
                    key: document[key] for key in document.keys() & {"updated_at"}
                }
                document = self.choice(
                    [document, factory(number), factory(number) | same_updated_at]
                )
                text = json.dumps(document)
                text = self.choice([text] * 40 + [text[:-9], text + " x"])
                row_repo = self.choice([repo] * 9 + [self.choice(REPOS)])
                rows += [
                    (row_repo, text, parse_timestamp(self.choice(LOAD_TIMES)))
                ] * self.choice([1, 1, 1, 2])
        self.shuffle(rows)
        return rows

    def responses(
        self, run_id: int, entity: str, factory
    ) -> tuple[list[tuple], list[tuple]]:
        pages, details = [], []
        for page in self.sample(range(13), 11):
            fetched_at = parse_timestamp("2024-03-31 22:45") + timedelta(
                minutes=15 * self.randint(0, 6)
            )
            numbers = [self.randint(100, 190) for _ in range(self.randint(1, 4))]
            items = [factory(number) | {"number": number} for number in numbers]
            if entity == "issues":
                pr_markers = [
                    {},
                    {},
                    {"pull_request": None},
                    {"origin": {"pull_request": 1}},
                ]
                items = [item | self.choice(pr_markers) for item in items]
            body = json.dumps(
                items + self.choice([[], [], [], [None], [{}], ["{}", 5], [[1]]])
            )
            failures = [
                (502, "<html>"),
                (None, None),
                (200, body[:-3]),
                (200, "{}"),
                (403, body),
            ]
            terminal_pages = [(422, "{}"), (200, "[ \n]")]
            status, body = self.choice([(200, body)] * 22 + failures + terminal_pages)
            pages += [(run_id, entity, page, status, body, fetched_at)] * self.choice(
                [1, 1, 2]
            )
            for number in numbers * (entity != "issues"):
                details += self.details(run_id, entity, number, factory, fetched_at)
        return pages, details

    def details(
        self, run_id: int, entity: str, number: int, factory, listed_at: datetime
    ) -> list[tuple]:
        rows = []
        key = f"c{number}" if entity == "commits" else str(number)
        new_account = {
            "id": 900 + number % 3,
            "login": f"new{number % 3}",
            "type": "User",
        }
        for _ in range(self.randint(0, 3)):
            author_overrides = self.choice(
                [{}, {}, {"user": new_account, "author": new_account}]
            )
            body = json.dumps(factory(number) | author_overrides, ensure_ascii=False)
            failures = [
                (404, "{}"),
                (None, None),
                (502, ""),
                (200, body[:-2]),
                (200, f"[{body}]"),
            ]
            status, body = self.choice([(200, body)] * 8 + failures)
            for seconds in self.choices(
                [-1, 0, 5, 5, 3600, 3601], k=self.randint(1, 2)
            ):
                fetched_at = listed_at + timedelta(seconds=seconds)
                rows.append((run_id, entity, key, status, body, fetched_at))
        return rows

    def reviews(self, count: int) -> list[tuple]:
        rows = []
        for number in range(count):
            pr_id = self.choice([self.randint(1, 160) * 400_000] * 20 + [None, 400_000])
            reviewer_id = self.choice([*range(1, 6), None])
            account_type = self.choice(["User"] * 8 + ["Bot", "user", None])
            submitted_at = self.choice([self.time()] * 9 + [None])
            row = (
                number,
                pr_id,
                reviewer_id,
                self.choice(LOGINS),
                account_type,
                self.choice(REVIEW_STATES),
                submitted_at,
            )
            rows += [row] * self.choice([1, 1, 2])
        return rows


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all input tables, keyed by the names ``builders.write_source`` uses."""
    generator = _MessyDataGenerator(seed)
    factories = {
        "pulls": generator.pull_request,
        "commits": generator.commit,
        "issues": generator.issue,
    }
    tables = {
        entity: generator.raw_rows(factory, 150)
        for entity, factory in factories.items()
    }
    limits = [None, 3, 0, 12, None, -1]
    tables["runs"] = [
        (7000 * n, generator.choice(REPOS[:4]), parse_timestamp("2025-01-02"), limit)
        for n, limit in enumerate(limits)
    ]
    tables["pages"], tables["details"] = [], []
    for run_id in (0, 7000, 14_000, 21_000, 99):
        for entity, factory in factories.items():
            pages, details = generator.responses(run_id, entity, factory)
            tables["pages"] += pages
            tables["details"] += details
    tables["reviews"] = generator.reviews(400)
    return tables
