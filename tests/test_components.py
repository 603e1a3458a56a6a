import random

from campuslake.operators.components import connected_components
from campuslake.plans.lineage import components


def _by_union(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_random_graph_equals_union_find(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(230)] + [(400, 400)]
    links = spark.createDataFrame([*pairs, (None, 3), (4, None)], "src long, dst long")
    assert {r.node: r.component for r in connected_components(links).collect()} == _by_union(pairs)


def test_node_between_two_small_ones_joins_them(spark):
    links = spark.createDataFrame([(9, 3), (9, 1), (8, 3), (8, 2)], "src long, dst long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {n: 1 for n in (1, 2, 3, 8, 9)}


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_long_chain_of_id_changes_is_one_component(spark):
    order = random.Random(1).sample(range(1, 401), 400)
    rows = [(c, 1000 + i + step) for i, c in enumerate(order) for step in (0, 1)]
    got = components(spark.createDataFrame(rows, "unitid long, opeid long")).collect()
    assert len(got) == 400 and {r.label for r in got} == {1}
