"""Components against a plain search."""

import random

from tierlake.llm.components import components


def test_random_graphs_and_a_chain(spark):
    rnd = random.Random(4)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(160)]
    edges += [(i, i + 1) for i in range(1000, 1040)] + [(5000, 5000), (7, 7)]
    parent = {x: x for e in edges for x in e}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.id: r.component for r in got} == {x: root(x) for x in parent} and len(got) == len(parent)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
