"""Graph algorithms whose iteration count grows logarithmically with path length."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from recordloom.operators.execution import (
    materialize,
    materialize_with_metrics,
    union_all,
)
from recordloom.operators.joins import join_dimension

_PROGRESS_METRICS = ("count_if(arrived)", "count_if(NOT arrived)")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `vertex` of the undirected bigint edges `(a, b)` with its `component`.

    A component is identified by one of its vertices.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every
    vertex into the neighbour with the smallest hash, shrinking the graph by a constant factor
    regardless of topology. Fully contracted components drop out, and iteration stops when no edges
    remain. The first iteration compares vertex ids instead of hashes, so a star centred on its
    smallest vertex needs only one.
    """
    edges = materialize(edges.filter("a != b"))
    mappings, remaining = [], True
    while remaining:
        mappings.append(materialize(_merge_into_neighbours(edges, seed=len(mappings))))
        edges, remaining = materialize_with_metrics(
            _contract_edges(edges, mappings[-1]), "count(*)"
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("vertex AS component", "component AS final")
        labels = join_dimension(
            mapping, final_labels, "component", spread_by="vertex"
        ).selectExpr("vertex", "coalesce(final, component) AS component")
    return labels


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve `(node, parent)` edges to the `root` of each `node` and its distance in `hops`.

    A node is a root if its parent is null or unknown. Both outputs are null for nodes in a cycle
    and their descendants. Uses pointer jumping, which doubles the distance covered each iteration.
    """
    nodes = edges.selectExpr("node AS parent", "true AS linked")
    initial = join_dimension(edges, nodes, "parent", spread_by="node").selectExpr(
        "node",
        "if(linked, parent, node) AS root",
        "if(linked, 1L, 0L) AS hops",
        "linked IS NULL AS arrived",
    )
    current, num_resolved, num_pending = materialize_with_metrics(
        initial, *_PROGRESS_METRICS
    )
    resolved = [current.filter("arrived")]
    # A path has a node at every depth, so if an iteration resolves no nodes, the rest lead to cycles.
    while num_resolved and num_pending:
        pending = current.filter("NOT arrived").drop("arrived")
        targets = union_all([*resolved[:-1], current]).selectExpr(
            "node AS root", "root AS next_root", "hops AS further", "arrived"
        )
        jumped = join_dimension(
            pending, targets, "root", spread_by="node", how="inner"
        ).selectExpr("node", "next_root AS root", "hops + further AS hops", "arrived")
        current, num_resolved, num_pending = materialize_with_metrics(
            jumped, *_PROGRESS_METRICS
        )
        resolved.append(current.filter("arrived"))
    return union_all([*resolved, current.filter("NOT arrived").select("node")]).drop(
        "arrived"
    )


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    # The endpoint with the smaller hash is the candidate label for both endpoints of an edge.
    ranks = {end: xxhash64(lit(seed), end) if seed else col(end) for end in "ab"}
    label = least(
        *[struct(ranks[end].alias("lot"), col(end).alias("id")) for end in "ab"]
    )
    return (
        edges.select(explode(array("a", "b")).alias("vertex"), label.alias("offer"))
        .groupBy("vertex")
        .agg(min_by("offer.id", "offer.lot").alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges
    for end, other in ("ab", "ba"):
        labels = mapping.selectExpr(f"vertex AS {end}", f"component AS new_{end}")
        relabelled = join_dimension(
            relabelled, labels, end, spread_by=other, how="inner", sample_from=edges
        )
    return (
        relabelled.filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
