"""Connected components on chains, rings and repeated or useless edges."""

from __future__ import annotations

import random

from touchledger.operators.components import connected_components


def test_a_long_chain_in_random_order_is_one_component(spark):
    names = list(range(1000))
    random.Random(4).shuffle(names)
    edges = [(a, b) if i % 2 else (b, a) for i, (a, b) in enumerate(zip(names, names[1:]))]
    random.Random(5).shuffle(edges)
    extra = [(2000, 2001), (2001, 2000), (2001, 2002), (3000, 3000), (None, 5), (5, None)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges + extra, "src long, dst long")).collect()}
    assert got == dict.fromkeys(names, 0) | {2000: 2000, 2001: 2000, 2002: 2000}


def test_no_edges_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "src string, dst string")).collect() == []
