"""Test LSH Forest and fingerprint matching against a brute-force all-pairs comparison."""

import random
import re
import string

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from forgelens.definitions import build_sql_definition
from forgelens.llm import queries
from forgelens.llm.families import in_tiles, link_similar_sets
from forgelens.llm.lsh_forest import (
    ForestConfig,
    drop_near_duplicates,
    find_near_duplicates,
    find_sorted_candidate_pairs,
    compute_shingle_sets,
)
from forgelens.llm.membership import bloom_might_contain
from forgelens.llm.spot_signatures import (
    fingerprint,
    jaccard_similarity,
    match_fingerprints,
    spot_signatures,
)
from forgelens.llm.words import COMMON_WORDS
from forgelens.sources.scratch import Scratch
from tests.comparing import assert_rows_equal, connect_duckdb
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    are_similar,
    brute_force_components,
    documents,
    generate_words,
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles_of(text: str | None) -> set[tuple]:
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(_LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def spots_of(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    anchors = [i for i, word in enumerate(words) if word in COMMON_WORDS] or range(
        len(words)
    )
    return {
        (words[i], *[w for w in words[i + 1 :] if w not in COMMON_WORDS][:2])
        for i in anchors
    }


def replace_random_words(
    words: list[str], seed: int, num_replacements: int
) -> list[str]:
    positions = random.Random(seed).sample(range(len(words)), num_replacements)
    return [f"e{seed}x{i}" if i in positions else word for i, word in enumerate(words)]


def make_edge_cases() -> list[tuple]:
    hub_words = generate_words(1, 300)
    chain_words = generate_words(2, 500)
    groups = [
        # Threshold boundary: one pair shares exactly 75 of 100 shingles, the other only 74.
        [
            generate_words(3, 104),
            generate_words(3, 79),
            generate_words(4, 104),
            generate_words(4, 78),
        ],
        # Star: every variant matches the hub (last), but variants rarely match each other.
        [*(replace_random_words(hub_words, n, 8) for n in range(150)), hub_words],
        # Chain: each sliding window matches only its neighbours.
        [chain_words[start : start + 100] for start in range(0, 400, 12)],
        # Documents that share a template, with only one true near-duplicate pair.
        [generate_words(5, 80) + generate_words(100 + n, 20) for n in range(120)]
        + [generate_words(5, 80) + generate_words(100, 12)],
        [replace_random_words(generate_words(6, 120), n, n % 7) for n in range(60)],
    ]
    texts = [" ".join(words) for group in groups for words in group]
    return list(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "É", "é"], start=-20
        )
    )


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé \n\x0b ", max_size=40), min_size=2, max_size=4))
def test_shingle_hashing_preserves_set_overlap(texts):
    hash_sets = [set(values) for values in compute_shingle_sets(pa.array(texts), 5)]
    shingle_sets = list(map(shingles_of, texts))
    assert [len(hashes & hash_sets[0]) for hashes in hash_sets] == [
        len(shingles & shingle_sets[0]) for shingles in shingle_sets
    ]
    assert list(map(len, hash_sets)) == list(map(len, shingle_sets))


def test_oversized_bucket_is_split_on_longer_prefix():
    dense_paths = [[0, 1, 1, 1], [0, 1, 1, 2], [0, 1, 1, 3], [0, 1, 2, 1], [0, 1, 3, 1]]
    sparse_paths = [[0, 5, 1, 1], [0, 5, 2, 1], [0, 5, 3, 1]]
    paths = np.array([*dense_paths, *sparse_paths, [1, 5, 3, 1]])
    pairs = set(
        zip(*find_sorted_candidate_pairs(paths, ForestConfig(min_depth=1, leaf_size=3)))
    )
    assert pairs == {(0, 1), (1, 2), (0, 2), (2, 3), (3, 4), (5, 6), (6, 7), (5, 7)}


def test_components_match_brute_force(spark):
    rows = make_edge_cases()
    shingle_sets = {doc_id: shingles_of(text) for doc_id, text in rows}
    labels = brute_force_components(
        shingle_sets, lambda a, b: are_similar(shingle_sets[a], shingle_sets[b])
    )
    assert [labels[doc_id] for doc_id in range(-20, -16)] == [-20, -20, -18, -17]
    result_df = find_near_duplicates(
        documents(spark, [*rows, *rows[:3], (None, rows[0][1])])
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
            for doc_id, label in labels.items()
        ],
    )


def test_handles_large_exact_and_near_duplicate_clusters(spark):
    def make_text(doc_id: int) -> str:
        return " ".join(
            [
                generate_words(0, 40),
                [*generate_words(1, 40), f"end{doc_id}"],
                generate_words(doc_id, 40),
            ][doc_id % 3]
        )

    result_df = find_near_duplicates(
        documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(3600)])
    )
    expected = [(doc_id, [0, 1, doc_id][doc_id % 3]) for doc_id in range(3600)]
    assert_rows_equal(result_df.select("doc_id", "component_id"), expected)


def test_finds_pair_among_many_documents_with_shared_passage(spark):
    def make_row(doc_id: int, num_unique_words: int) -> tuple:
        return doc_id, " ".join(
            generate_words(0, 104)
            + [f"own{doc_id}x{n}" for n in range(num_unique_words)]
        )

    # The pair has Jaccard similarity 0.76. The distractors have similarity 0.41 to the pair and
    # separate its two documents in every tree.
    pair = [make_row(4094, 16), make_row(4095, 16)]
    distractors = [make_row(doc_id, 130) for doc_id in range(4000)]
    assert are_similar(*(shingles_of(text) for _, text in pair))
    result_df = find_near_duplicates(documents(spark, distractors + pair))
    assert_rows_equal(
        result_df.where("NOT kept").select("doc_id", "component_id"), [(4095, 4094)]
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = " ".join(generate_words(1, 50))
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (3, None),
        (4, None),
        (None, text),
    ]
    input_df = documents(spark, [*rows, (5, "either this"), (5, "or that")])
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "key"),
        [(doc_id, "extra") for doc_id in (1, 3, 4, 5, None)],
    )


def test_near_duplicates_match_sql_definition_on_sample_data(spark, sample):
    connection = connect_duckdb(sample)
    connection.execute(f"CREATE TABLE documents AS FROM '{sample}/documents.parquet'")
    expected = connection.sql(
        build_sql_definition("near_duplicate_documents")
    ).fetchall()
    assert_rows_equal(queries.near_duplicate_documents(spark, sample), expected)


def test_splitting_candidate_group_into_blocks_preserves_components(spark):
    hash_sets = {
        doc_id: {hash(shingle) for shingle in shingles_of(text)}
        for doc_id, text in make_edge_cases()
    }
    hash_sets = {doc_id: hashes for doc_id, hashes in hash_sets.items() if hashes}
    rows = [(0, doc_id, sorted(hashes)) for doc_id, hashes in hash_sets.items()]
    members_df = spark.createDataFrame(
        rows, "family long, node long, items array<long>"
    )
    with Scratch(spark) as scratch:
        edges = set(
            map(
                frozenset,
                link_similar_sets(members_df, 0.75, scratch, 40_000).collect(),
            )
        )
    expected = brute_force_components(
        hash_sets, lambda a, b: are_similar(hash_sets[a], hash_sets[b])
    )
    assert brute_force_components(hash_sets, lambda a, b: {a, b} in edges) == expected


def test_tiling_skips_core_to_core_comparisons(spark):
    members_df = spark.range(5000).selectExpr(
        "0 family", "id node", "1 weight", "id > 9 AS is_core"
    )
    tile_sizes = [
        row["count"]
        for row in in_tiles(members_df, 100).groupBy("tile").count().collect()
    ]
    assert sum(tile_sizes) == 4990 + 10 * 51 and max(tile_sizes) < 160


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = spark.range(20_000).where(
        bloom_might_contain(spark.range(0, 20_000, 10), col("id"))
    )
    assert filtered_df.where("id % 10 = 0").count() == 2000
    assert filtered_df.count() < 2400


def test_fingerprints_and_jaccard_similarity_match_reference(spark):
    base_text = "The river rose in the night, and the bridge was closed to traffic."
    pairs = [
        (base_text, base_text.upper().replace(",", " ;")),
        (base_text, "Home News Sport " + base_text),
        (base_text, base_text.replace("bridge", "road")),
        (base_text, "A cat is asleep."),
        ("red green blue", "red green black"),
        (None, "..."),
        ("", base_text),
        (" ".join(generate_words(1, 3000)), " ".join(generate_words(1, 2990))),
    ]
    signatures_df = spark.createDataFrame(pairs, "a string, b string").select(
        spot_signatures("a").alias("a"), spot_signatures("b").alias("b")
    )
    actual = signatures_df.select(
        jaccard_similarity("a", "b"), fingerprint("a") == fingerprint("b")
    ).collect()
    signature_pairs = [(spots_of(a), spots_of(b)) for a, b in pairs]
    assert actual == [
        (len(a & b) / len(a | b) if a | b else 1.0, a == b) for a, b in signature_pairs
    ]
    assert [row[0] for row in actual[:2]] == [1.0, 1.0] and 0.99 < actual[-1][0] < 1

    unequal_sizes_df = spark.range(1).select(
        lit([1, 2]).alias("a"), lit([1, 2, 3, 4]).alias("b")
    )
    assert unequal_sizes_df.select(
        jaccard_similarity("a", "b", 0.5), jaccard_similarity("a", "b", 0.6)
    ).first() == (0.5, 0.0)


def test_fingerprint_components_match_brute_force(spark):
    rows = make_edge_cases()
    signatures = {doc_id: spots_of(text) for doc_id, text in rows}
    expected = brute_force_components(
        signatures, lambda a, b: are_similar(signatures[a], signatures[b])
    )
    result_df = match_fingerprints(
        documents(spark, [*rows, *rows[:3], (None, "no id")])
    )
    assert_rows_equal(result_df, expected.items())
    assert match_fingerprints(documents(spark, [])).collect() == []
