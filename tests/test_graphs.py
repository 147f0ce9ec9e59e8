"""Compare graph jobs with brute-force results on long chains, hubs, cycles and dangling edges."""

import random
from collections import Counter, defaultdict

import pytest

from forgelens.graphs.collaboration import contributor_communities, maintainer_rank
from forgelens.operators.chains import find_chain_roots, assign_node_ids, walk_chains
from forgelens.operators.communities import find_communities
from forgelens.operators.components import connected_components
from forgelens.sources.scratch import materialize
from tests.builders import account, commit, merged_pull_request, raw, write_source
from tests.comparing import assert_rows_equal, query_definition, recorded_plans


def follow_chain(parents, node, limit=None):
    """Return the distinct known nodes visited from ``node`` and the pointer where traversal stopped."""
    path = {}
    while node in parents and node not in path and len(path) != limit:
        path[node], node = None, parents[node]
    return list(path), node


@pytest.fixture(scope="module")
def parents():
    rng = random.Random(5)
    long_chain = {0: None} | {n: n - 1 for n in range(1, 700)}
    cycle_with_tail = {1000: 1063} | {n: n - 1 for n in range(1001, 1080)}
    star = {n: 350 for n in range(2000, 2200)}
    random_graph = {
        n: rng.choice([None, *range(3000, 3110)]) for n in range(3000, 3100)
    }
    return long_chain | cycle_with_tail | star | random_graph | {4000: 4000}


@pytest.fixture(scope="module")
def parent_frame(spark, parents):
    return assign_node_ids(
        spark.createDataFrame(parents.items(), "node long, parent long")
    )


def test_chain_roots(parents, parent_frame):
    expected = []
    for node in parents:
        path, end = follow_chain(parents, node)
        root_and_depth = (None, None) if end in parents else (path[-1], len(path) - 1)
        expected.append((node, *root_and_depth, end is None))
    assert_rows_equal(find_chain_roots(parent_frame), expected)


def test_walks_stop_at_max_length_missing_node_or_cycle(spark, parents, parent_frame):
    nodes = [699, 64, 63, 7, 1079, 1000, 2100, 3001, 3050, 4000, 9999, None]
    lengths = [None, -1, 0, 1, 2, 8, 9, 64, 65, 2**31 - 1]
    starts = [
        (f"{node}/{length}", node, length) for node in nodes for length in lengths
    ]
    expected = [
        (walk_id, step, visited)
        for walk_id, node, length in starts
        for step, visited in enumerate(
            follow_chain(parents, node, max(length or 0, 0))[0], start=1
        )
    ]
    starts_df = spark.createDataFrame(starts, "walk string, node long, length int")
    assert_rows_equal(walk_chains(starts_df, parent_frame), expected)


def test_connected_components(spark):
    rng = random.Random(11)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((599, n) for n in range(400, 599)), (7000, 7000)]
    edges += [(rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(120)]
    edges += [(8000, None), (None, 8001), (None, None), edges[0]]
    components = {node: {node} for edge in edges for node in edge if node is not None}
    for a, b in (edge for edge in edges if None not in edge):
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    actual_df = connected_components(
        materialize(spark.createDataFrame(edges, "a long, b long"))
    )
    assert_rows_equal(
        actual_df, [(node, min(component)) for node, component in components.items()]
    )


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_maintainer_rank_matches_reference_power_iteration(spark, request, tables):
    source = request.getfixturevalue(tables)
    query = """SELECT author_id, merged_by_id
        FROM result WHERE is_merged AND author_id != merged_by_id"""
    merges = query_definition("current_pull_requests", source, query)
    out_degree, in_degree = (Counter(side) for side in zip(*merges))
    accounts = {*out_degree, *in_degree}
    scores = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(20):
        dangling_mass = sum(scores[node] for node in accounts - out_degree.keys())
        contributions = dict.fromkeys(accounts, dangling_mass / len(accounts))
        for author, merger in merges:
            contributions[merger] += scores[author] / out_degree[author]
        scores = {
            node: 0.15 / len(accounts) + 0.85 * contributions[node] for node in accounts
        }

    ranked = maintainer_rank(spark, source).collect()
    assert {row.account_id: row.score for row in ranked} == pytest.approx(
        scores, rel=1e-12
    )
    assert [row.merged_for_others for row in ranked] == [
        in_degree[row.account_id] for row in ranked
    ]


def test_detects_planted_communities_across_repos(spark, tmp_path):
    commits, merges = [], []
    for team in range(1, 9):
        members = range(100 * team, 100 * team + 6)
        commits += [
            (account(member), f"team{team}/repo{member % 2}") for member in members
        ] * 3
        commits += [
            (account(1, "helper", "Bot"), f"team{team}/repo0"),
            (None, f"team{team}/repo0"),
        ]
        merges += [(a, b) for a in members for b in members if (a - b) % 2]
        merges += [(100 * team, 100 * (team % 8 + 1) + 1), (100 * team, 100 * team)]
    day = "2024-01-01"
    source = write_source(
        tmp_path,
        commits=[
            raw(commit(f"c{n}", author), repo=repo)
            for n, (author, repo) in enumerate(commits)
        ],
        pulls=[
            raw(merged_pull_request(n, account(a), day, day, merged_by=account(b)))
            for n, (a, b) in enumerate(merges)
        ],
    )
    rows = contributor_communities(spark, source).collect()
    assert len(rows) == 48
    for row in rows:
        team = row.account_id // 100
        assert (row.community_id, row.community_size, row.community_repos) == (
            100 * team,
            6,
            2,
        )
        assert row.main_repo.startswith(f"team{team}/") and row.inside_share > 0.8


def test_communities_have_high_internal_share_and_bounded_size(spark, large_sample):
    shares = defaultdict(list)
    for row in contributor_communities(spark, large_sample).collect():
        shares[row.community_id].append(row.inside_share)
    contributor_count = sum(map(len, shares.values()))
    assert max(map(len, shares.values())) < contributor_count / 4
    assert sum(map(sum, shares.values())) / contributor_count > 0.75


def test_communities_merge_until_modularity_stops_improving(spark):
    # Edge weights decrease across groups of 2, 4 and 8, so each 8-node community needs three levels.
    edges = [
        (node, node ^ bit, weight)
        for node in range(128)
        for bit, weight in ((1, 9), (2, 3), (4, 1))
    ]
    edges_df = materialize(
        spark.createDataFrame(edges, "node long, neighbour long, weight long")
    )
    singletons_df = spark.range(128).selectExpr("id AS node", "id AS community")
    communities = defaultdict(set)
    for node, community in find_communities(edges_df, singletons_df).collect():
        communities[community].add(node)
    assert sorted(map(sorted, communities.values())) == [
        list(range(n, n + 8)) for n in range(0, 128, 8)
    ]


def test_community_detection_never_broadcasts_graph(spark):
    # The first level forms pairs and the second merges them into groups of four.
    edges = [
        (node, node ^ bit, weight)
        for node in range(32)
        for bit, weight in ((1, 3), (2, 1))
    ]
    edges_df = materialize(
        spark.createDataFrame(edges, "node long, neighbour long, weight long")
    )
    singletons_df = spark.range(32).selectExpr("id AS node", "id AS community")
    with recorded_plans(spark) as plans:
        assignments_df = find_communities(edges_df, singletons_df)
    assert plans and sum(plan.count("BroadcastExchange") for plan in plans) == 0
    communities = defaultdict(set)
    for node, community in assignments_df.collect():
        communities[community].add(node)
    assert sorted(map(sorted, communities.values())) == [
        list(range(n, n + 4)) for n in range(0, 32, 4)
    ]
