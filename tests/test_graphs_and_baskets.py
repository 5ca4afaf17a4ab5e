"""Tests comparing the iterative graph and basket operators with brute-force results."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from salesmill.operators.baskets import frequent_pairs, frequent_itemsets
from salesmill.operators.graphs import connected_components, page_rank
from salesmill.plans.products.queries import product_journey_rank
from salesmill.plans.shop.queries import clean_orders
from salesmill.sources import workspace
from tests.support import make_df, collect_sorted


def reference_page_rank(nodes, edge_weights, damping=0.85):
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in edge_weights.items():
        weights[node_index[source], node_index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    damped_transitions = damping * (weights / weights.sum(axis=1, keepdims=True)).T
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - damped_transitions, teleport))
    )


def test_connected_components_on_chain_star_and_ring(spark):
    chain = range(100)
    star = range(1000, 1500)
    ring = (-1, -2, -3)
    star_edges = [(leaf, star[-1]) for leaf in star]
    self_loop = (77777, 77777)
    edges = [*pairwise(chain), *star_edges, *pairwise(ring * 2), self_loop]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, "a long, b long", edges)
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(ring),
        set(chain),
        set(star),
    ]


def test_connected_components_cleans_up_intermediate_results(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    components_df = connected_components(
        make_df(spark, "a long, b long", list(pairwise(range(8))))
    )
    assert len(list(tmp_path.iterdir())) == 1 and components_df.count() == 8


def test_page_rank_handles_dangling_nodes_isolated_nodes_and_cycles(spark):
    nodes = [1, 2, 3, 4, 5, 6]
    edge_weights = {(1, 2): 3, (2, 1): 1, (3, 1): 1, (3, 4): 5, (5, 4): 1}
    edges_df = make_df(
        spark,
        "source int, target int, weight long",
        [(*edge, weight) for edge, weight in edge_weights.items()],
    )
    scores_df = page_rank(
        make_df(spark, "node int", [(node,) for node in nodes]), edges_df, damping=0.5
    )
    assert dict(scores_df.collect()) == pytest.approx(
        reference_page_rank(nodes, edge_weights, 0.5), abs=1e-8
    )


def test_journey_rank_matches_reference_page_rank(spark, awkward_dir):
    orders_df = clean_orders(spark, awkward_dir)
    orders = collect_sorted(
        orders_df, "customer_id", "order_date", "order_id", "product_id"
    )
    transitions = Counter(
        (prev[3], curr[3])
        for prev, curr in pairwise(orders)
        if prev[0] == curr[0] and prev[3] != curr[3]
    )
    products = sorted({order[3] for order in orders})
    expected_scores = reference_page_rank(products, transitions)
    assert collect_sorted(product_journey_rank(spark, awkward_dir)) == [
        (
            product,
            sum(transitions[other, product] for other in products),
            sum(transitions[product, other] for other in products),
            pytest.approx(expected_scores[product], abs=1e-8),
        )
        for product in products
    ]


@pytest.mark.parametrize("min_owners", [1, 3])
def test_frequent_pairs_are_exact_when_large_basket_count_exceeds_probe_limit(
    spark, min_owners
):
    rng = Random(0)
    baskets = {(owner, 0): rng.sample(range(170), 150) for owner in range(4)}
    for visit in (1, 2):
        baskets |= {(owner, visit): rng.choices(range(9), k=3) for owner in range(9)}
    owners_by_pair = defaultdict(set)
    for (owner, _), items in baskets.items():
        for pair in combinations(sorted(set(items)), 2):
            owners_by_pair[pair].add(owner)
    rows = [
        (*basket_key, item) for basket_key, items in baskets.items() for item in items
    ]
    pairs_df = frequent_pairs(
        make_df(spark, "owner int, visit int, item int", rows), min_owners
    )
    assert collect_sorted(pairs_df) == sorted(
        (*pair, len(owners))
        for pair, owners in owners_by_pair.items()
        if len(owners) >= min_owners
    )


def test_frequent_itemsets_are_exact_when_probed_baskets_dominate_support(spark):
    rng = Random(0)
    small_baskets = [set(rng.sample(range(10), rng.randint(1, 5))) for _ in range(25)]
    baskets = [
        set(range(2000)),
        set(range(1, 2000, 2)),
        set(range(3, 1500)),
        *small_baskets,
    ]
    candidates = {
        itemset
        for basket in small_baskets
        for size in range(2, 6)
        for itemset in combinations(sorted(basket), size)
    }
    support = {
        itemset: sum(set(itemset) <= basket for basket in baskets)
        for itemset in candidates
    }
    rows = [(owner, item) for owner, basket in enumerate(baskets) for item in basket]
    itemsets_df = frequent_itemsets(
        make_df(spark, "owner int, item int", rows), min_owners=4
    )
    assert collect_sorted(itemsets_df) == sorted(
        (list(itemset), n) for itemset, n in support.items() if n >= 4
    )
