"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Callable, Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One  TWO\tthree\nfour",
    "ΟΔΟΣ Éé é İ 語語 😀 a b c d\x00e\x1ff",
    "it's 12,5%... <|endoftext|> well?! x.y,z; so: 's",
    "x" * 20_000,
]

# Column names that the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = (
    """score row key size version tie node family piece length start ids digest count
    identity ranges items it sketch kept""".split()
)


def generate_words(seed: int, length: int) -> list[str]:
    """Generate distinct, seed-specific words, with a stop word in every fourth position."""
    rng = random.Random(seed)
    stop_words = ["the", "of", "and", "is"]
    return [
        rng.choice(stop_words) if i % 4 == 0 else f"w{seed}x{i}" for i in range(length)
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows.

    Extra columns are added to test name collisions and dotted column names.
    """
    padded_rows = [(*row, "web")[:3] for row in rows]
    df = spark.createDataFrame(padded_rows, "doc_id long, text string, source string")
    extra_columns = {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    return df.coalesce(partitions).withColumns(extra_columns)


def brute_force_components(
    nodes: Iterable[int], has_edge: Callable[[int, int], bool]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    labels = {node: node for node in nodes}
    for a, b in combinations(labels, 2):
        if labels[a] != labels[b] and has_edge(a, b):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def are_similar(a: set, b: set) -> bool:
    return bool(a) and 4 * len(a & b) >= 3 * len(a | b)
