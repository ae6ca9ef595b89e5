import random
from collections import defaultdict

from recordloom.operators.graph import find_roots, connected_components
from tests.brute_force import find_components
from tests.tables import create_dataframe, collect_sorted_tuples


def test_connected_components_handles_paths_stars_and_cycles(spark):
    rng = random.Random(2)
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(100, n) for n in range(101, 300)]
        + [(7, 8), (8, 7)]
    )
    edges += [tuple(rng.sample(range(400, 520), 2)) for _ in range(60)]
    components_df = connected_components(
        create_dataframe(spark, edges, "a bigint, b bigint")
    )
    vertices_by_component = defaultdict(list)
    for vertex, component in collect_sorted_tuples(components_df):
        vertices_by_component[component].append(vertex)
    assert sorted(vertices_by_component.values()) == sorted(
        map(sorted, find_components(edges))
    )


def test_connected_components_ignores_self_loops(spark):
    assert (
        connected_components(
            create_dataframe(spark, [(1, 1)], "a bigint, b bigint")
        ).count()
        == 0
    )


def test_find_roots_handles_long_chains_missing_parents_and_cycles(unbroadcast):
    parents = {n: n - 1 for n in range(1, 70)} | {0: None, 100: 999, 101: 100}
    parents |= {200: 200, 201: 200, 300: 301, 301: 302, 302: 300, 303: 302}
    parents |= {n: 5 for n in range(400, 460)}

    def walk_to_root(node):
        for hops in range(len(parents)):
            if parents[node] not in parents:
                return node, hops
            node = parents[node]
        return None, None

    edges_df = create_dataframe(
        unbroadcast, list(parents.items()), "node int, parent int"
    )
    assert collect_sorted_tuples(find_roots(edges_df)) == [
        (node, *walk_to_root(node)) for node in sorted(parents)
    ]
