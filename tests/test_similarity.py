import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from shoptrail.operators import markov, neighbors, similarity
from shoptrail.operators.clusters import connected_components, cluster_items
from shoptrail.operators.strong_pairs import find_similar_pairs
from shoptrail.workspace import create_local_df
from tests.support import assert_rows, make_events_df

# Items 1 and 3 co-occur only through a page view.
EVENTS = [
    (1, 1, "buy", 0),
    (1, 2, "fav", 0),
    (1, 2, "cart", 0),
    (1, 2, "buy", 0),
    (2, 1, "cart", 0),
    (2, 3, "pv", 0),
    (3, 2, "buy", 0),
    (3, 3, "fav", 0),
]


def generate_random_edges(seed, wide_users):
    rng = random.Random(seed)
    degrees = [rng.randint(8, 30) for _ in range(wide_users)] + [
        rng.randint(1, 5) for _ in range(40)
    ]
    return {
        (user, item): rng.randint(1, 3)
        for user, degree in enumerate(degrees)
        for item in rng.sample(range(40), degree)
    }


def make_edges_df(spark, edges):
    rows = [(*edge, count) for edge, count in edges.items()]
    return create_local_df(
        spark, rows, "user_id long, item_id long, interaction_count long"
    )


def group_users_by_item(edges):
    users_by_item = defaultdict(set)
    for user, item in edges:
        users_by_item[item].add(user)
    return users_by_item


def test_similarity_is_asymmetric_and_can_exceed_one(spark):
    counts = [
        (1, 1, 2, 2),
        (2, 2, 4, 4),
        (3, 3, 1, 1),
        (1, 2, 2, 3),
        (2, 1, 4, 1),
        (2, 3, 4, 1),
        (3, 2, 1, 1),
    ]
    pairs = similarity.item_similarity(
        similarity.count_interactions(make_events_df(spark, EVENTS))
    )
    assert_rows(pairs, [(*pair, math.sqrt(pair[3] / pair[2])) for pair in counts])


def test_cosine_similarity_ignores_repeated_interactions(spark):
    pairs = similarity.cosine_similarity(
        similarity.count_interactions(make_events_df(spark, EVENTS))
    )
    assert_rows(pairs, [(1, 2, 2, 2, 1, 0.5), (2, 3, 2, 1, 1, 1 / math.sqrt(2))])


@pytest.mark.parametrize("wide_users", [1, 70])
def test_top_neighbors_are_exact_with_any_number_of_high_degree_users(
    spark, as_if_large, wide_users
):
    edges = generate_random_edges(1, wide_users)
    expected = []
    for item, users in group_users_by_item(edges).items():
        counts = Counter()
        for (user, other_item), count in edges.items():
            if user in users and other_item != item:
                counts[other_item] += count
        top_k = sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))[:3]
        expected += [(item, rank, *pair) for rank, pair in enumerate(top_k, start=1)]
    actual = neighbors.top_neighbors(make_edges_df(spark, edges), 3)
    assert_rows(actual, expected, "item_id", "rank", "other_item_id", "co_count")


def test_high_degree_user_does_not_cause_pair_explosion(spark):
    """Enumerating this user's ten billion item pairs would take hours."""
    bot_edges = spark.range(100_000).selectExpr(
        "0L AS user_id", "id AS item_id", "1L AS interaction_count"
    )
    edges = bot_edges.unionByName(make_edges_df(spark, {(1, 70): 1, (1, 80): 1}))
    neighbor_counts = (
        neighbors.top_neighbors(edges, 1).groupBy("other_item_id", "co_count").count()
    )
    assert_rows(neighbor_counts, [(0, 1, 99_997), (1, 1, 1), (70, 2, 1), (80, 2, 1)])
    assert_rows(find_similar_pairs(edges, 0.3, min_common=2), [(70, 80, 2, 1.0)])


@pytest.mark.parametrize(
    ("min_cosine", "min_common", "min_users"), [(0.3, 2, 1), (0.5, 1, 5), (0.75, 1, 1)]
)
def test_find_similar_pairs_matches_brute_force(
    spark, min_cosine, min_common, min_users
):
    edges = generate_random_edges(2, wide_users=7)
    near_duplicates = {
        (user, item + 100): 1 for user, item in edges if item < 15 and user % 3
    }
    edges |= near_duplicates
    users_by_item = group_users_by_item(edges)
    expected = [
        (a, b, overlap)
        for a, b in combinations(sorted(users_by_item), 2)
        if (overlap := len(users_by_item[a] & users_by_item[b])) >= min_common
        and min(len(users_by_item[a]), len(users_by_item[b])) >= min_users
        and overlap**2
        >= Fraction(str(min_cosine)) ** 2
        * len(users_by_item[a])
        * len(users_by_item[b])
    ]
    assert expected
    assert_rows(
        find_similar_pairs(
            make_edges_df(spark, edges), min_cosine, min_common, min_users
        ).drop("cosine"),
        expected,
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(3).sample(range(1, 201), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 600)),
        (-1, -2),
        (-2, -1),
        (7, 7),
    ]
    roots = connected_components(create_local_df(spark, edges, "a long, b long"))
    components = {1: range(2, 201), 500: [*range(501, 600), 900], -2: [-1]}
    assert_rows(
        roots, [(node, root) for root, nodes in components.items() for node in nodes]
    )


def test_items_with_identical_users_are_clustered_without_enumerating_pairs(spark):
    identical_item_edges = spark.range(200_000).selectExpr(
        "id % 2 AS user_id", "10 + id DIV 2 AS item_id", "1L AS interaction_count"
    )
    other_edges = make_edges_df(
        spark, dict.fromkeys([(0, 1), (1, 1), (2, 1), (3, 2), (3, 3)], 1)
    )
    clusters = (
        cluster_items(identical_item_edges.unionByName(other_edges))
        .groupBy("cluster_id", "cluster_size")
        .count()
    )
    assert_rows(clusters, [(1, 100_001, 100_001), (2, 1, 1), (3, 1, 1)])


def test_random_walk_always_teleports_from_dangling_node(spark):
    items = create_local_df(spark, [(0,), (1,)], "item_id long")
    transitions = create_local_df(
        spark, [(0, 1, 1.0)], "item_id long, next_item_id long, probability double"
    )
    probabilities = dict(
        markov.random_walk_probabilities(
            items, transitions, steps=2, follow=0.8
        ).collect()
    )
    assert probabilities == pytest.approx({0: 0.38, 1: 0.62})
