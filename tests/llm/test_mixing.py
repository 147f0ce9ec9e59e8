"""Test that source mixing meets its token targets in full blocks and respects the epoch cap."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelens.llm import queries
from forgelens.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    draw_counts,
    mix_sources,
    build_mixed_documents,
    permute,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words

RECIPE = MixConfig(
    {"hot": 1, "rare": 5, None: 1}, volume=0.9, block_size=16, shard_blocks=8
)
ROWS = [
    *((n, " ".join(generate_words(n, n)), "hot") for n in range(100)),
    *(
        (n, text, None)
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, " ".join(generate_words(0, 2500))], start=100
        )
    ),
    *[(200, "said three times over", "rare")] * 3,
    (200, "same id but other words", "rare"),
    (None, "no id at all", "rare"),
    (201, "has no weight", "other"),
    (202, "", "wordless"),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def reference_target_sizes(
    sizes: list[int], weights: list[int], volume: float
) -> list[float]:
    capped = set()
    while True:
        remaining_budget = volume * sum(sizes) - sum(2 * sizes[i] for i in capped)
        total_weight = sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        targets = [
            2 * sizes[i] if i in capped else remaining_budget * w / total_weight
            for i, w in enumerate(weights)
        ]
        if not (
            over_cap := {i for i, target in enumerate(targets) if target > 2 * sizes[i]}
        ):
            return targets
        capped |= over_cap


@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 3)), min_size=1, max_size=8)
)
def test_capped_targets_match_iterative_redistribution(sources):
    sizes, weights = zip(*sources)
    assert compute_capped_targets(sizes, weights, 1.5, 2) == pytest.approx(
        reference_target_sizes(sizes, weights, 1.5)
    )


@settings(deadline=None)
@given(st.integers(1, 3000), st.integers(0, 2**64 - 1))
def test_permute_is_bijective(size, key):
    permuted = permute(
        np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
    )
    assert sorted(permuted) == list(range(size))
    assert size < 50 or (permuted == np.arange(size)).mean() < 0.3


def test_shard_counts_have_multinomial_variance_and_meet_quotas():
    quotas = np.array([60_000, 0, 30_000, 10_050])
    counts = np.array(list(draw_counts(quotas, 100, np.random.default_rng(0))))
    assert (counts.sum(axis=0) == quotas).all() and set(counts[:-1].sum(axis=1)) == {
        100
    }
    assert counts[:500, 0].var() == pytest.approx(100 * 0.6 * 0.4, rel=0.2)


def test_mix_meets_targets_and_packs_blocks_deterministically(spark):
    mix = mix_sources(documents(spark, ROWS), RECIPE)
    spans = mix.spans.collect()
    usage = mix.usage().collect()
    assert Counter(row[:2] for row in usage) == Counter(
        (r[0], len(split_words(r[1]))) for r in ROWS
    )
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    for source, target in {(row.source, row.target) for row in usage}:
        assert (
            abs(sum(row.taken for row in usage if row.source == source) - target) <= 0.5
        )
    assert all(row.taken == 2 * row.size for row in usage if row.source == "rare")

    block_lengths = defaultdict(int)
    for span in sorted(spans, key=lambda span: span.offset):
        assert span.offset == block_lengths[span.shard, span.slot]
        block_lengths[span.shard, span.slot] += span.length
    assert sorted(block_lengths) == [divmod(i, 8) for i in range(len(block_lengths))]
    assert sum(length != 16 for length in block_lengths.values()) <= 2 * 3
    tokens = [
        (s.source, s.epoch, s.start + s.first + i)
        for s in spans
        for i in range(s.length)
    ]
    assert len(set(tokens)) == len(tokens)
    assert_rows_equal(
        mix_sources(documents(spark, ROWS[::-1], partitions=1), RECIPE).spans, spans
    )


def test_mixed_documents_match_sampled_spans(spark):
    input_df = documents(spark, ROWS)
    texts = {(doc_id, len(split_words(text))): text for doc_id, text, _ in ROWS}
    expected = Counter(
        (span.doc_id, word)
        for span in mix_sources(input_df, RECIPE).spans.collect()
        for word in split_words(texts[span.doc_id, span.size])[
            span.first : span.first + span.length
        ]
    )
    mixed_df = build_mixed_documents(input_df, RECIPE)
    rows = mixed_df.collect()
    assert mixed_df.dtypes == input_df.dtypes
    assert (
        Counter((row.doc_id, word) for row in rows for word in split_words(row.text))
        == expected
    )
    assert sum(row.text == "said three times over" for row in rows) == 6


def test_source_mix_matches_reference_on_sample_data(spark, sample):
    rows = queries.read_table(spark, sample, "documents").collect()
    sources = sorted({row.source for row in rows})
    sizes = [
        sum(len(split_words(row.text)) for row in rows if row.source == source)
        for source in sources
    ]
    targets = reference_target_sizes(
        sizes, [(3, 1, 2)[i % 3] for i in range(len(sources))], 1.5
    )
    grouped_by_source = queries.source_mix(spark, sample).groupBy(
        "source", "source_size", "target"
    )
    expected = zip(
        sources, sizes, map(float, targets), (int(target + 0.5) for target in targets)
    )
    assert_rows_equal(grouped_by_source.sum("taken"), expected)
