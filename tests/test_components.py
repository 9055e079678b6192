"""Components match a union-find over random links."""

import random

from starloom.operators.components import components


def test_components_match_union_find(spark):
    rng = random.Random(3)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(n, n + 1) for n in range(1000, 1060)]
    links += [(5, 5), (2000, 2000)]
    parent = {node: node for link in links for node in link}

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    found = components(spark.createDataFrame([*links, (None, 4)], "a long, b long")).collect()
    assert {row["node"]: row["component"] for row in found} == {node: root(node) for node in parent}
    assert len(found) == len(parent)


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
