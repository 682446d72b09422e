"""Connected components and community detection by iterative graph contraction.

Edges have the columns `a`, `b` and `weight`. Results have one row per `node` in the edge list, with
its `group` (the group's minimum node id) and the group's `size`.
"""

from pyspark.sql import DataFrame

from tillhouse.functions.sql import named_exprs
from tillhouse.operators.joins import FactTable, sample_keys, join_dimension
from tillhouse.scratch import materialize

HOPS_PER_PASS = 4


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)", "* EXCEPT (a, b)")


def _join_node_attribute(
    edges: DataFrame, nodes: DataFrame, column: str, how: str
) -> DataFrame:
    """Join a column of `nodes` to both edge endpoints as `a_<column>` and `b_<column>`."""
    sample = sample_keys(edges)
    for endpoint in ("a", "b"):
        values = nodes.selectExpr(
            f"node AS {endpoint}", f"{column} AS {endpoint}_{column}"
        )
        edges = join_dimension(edges, values, endpoint, how, sample)
    return edges


def _merged(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Contract nodes into their `mapping` targets, summing the weights of parallel edges."""
    endpoints = "coalesce(a_target, a), coalesce(b_target, b)"
    return (
        _join_node_attribute(edges, mapping, "target", "left")
        .groupBy(*named_exprs(a=f"least({endpoints})", b=f"greatest({endpoints})"))
        .agg(*named_exprs(weight="sum(weight)"))
    )


def _groups(mappings: list[DataFrame]) -> DataFrame:
    """Compose the per-pass mappings into each original node's group, smallest tables first."""
    resolved = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        final_targets = resolved.selectExpr("node AS target", "target AS onward")
        resolved = join_dimension(mapping, final_targets, "target").selectExpr(
            "node", "coalesce(onward, target) AS target"
        )
    resolved = materialize(resolved)
    groups = resolved.groupBy("target").agg(
        *named_exprs(group="min(node)", size="count(*)")
    )
    return join_dimension(resolved, groups, "target", "inner").drop("target")


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, ignoring edge weights.

    Each pass rehashes the nodes and merges each into the node with the minimum hash within a few
    hops. This shrinks any graph by a constant factor, so long paths need few extra passes.
    """
    edges = materialize(edges.selectExpr("a", "b", "1 AS weight"))
    mappings = []
    while not mappings or not edges.isEmpty():
        min_hash_target = named_exprs(
            target=f"min_by(target, xxhash64({len(mappings)}, target))"
        )
        adjacency = edges.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (node, neighbour)"
        )
        by_neighbour = FactTable(adjacency, "neighbour")
        mapping = (
            adjacency.withColumnRenamed("neighbour", "target")
            .groupBy("node")
            .agg(*min_hash_target)
        )
        for _ in range(HOPS_PER_PASS - 1):
            neighbour_targets = by_neighbour.join(
                mapping.withColumnRenamed("node", "neighbour")
            )
            mapping = neighbour_targets.groupBy("node").agg(*min_hash_target)
        mappings.append(materialize(mapping))
        edges = materialize(_merged(edges, mappings[-1]).filter("a != b"))
    return _groups(mappings)


def _select_best_neighbours(scored_edges: DataFrame, tie_break: str) -> DataFrame:
    best_neighbour = f"max_by(b, struct(affinity, {tie_break}))"
    return (
        _symmetrise_edges(scored_edges)
        .groupBy(*named_exprs(node="a"))
        .agg(*named_exprs(choice=best_neighbour))
    )


def _attach_singletons(groups: DataFrame, scored_edges: DataFrame) -> DataFrame:
    """Merge each singleton into the group of its highest-affinity neighbour.

    A chain of singletons reaches at most one larger group, so those groups are never merged.
    """
    groups = materialize(groups)
    singleton_edges = _select_best_neighbours(scored_edges, "b").join(
        groups.filter("size = 1"), "node", "left_semi"
    )
    components = connected_components(singleton_edges.toDF("a", "b"))
    return _groups(
        [df.selectExpr("node", "group AS target") for df in (groups, components)]
    )


def detect_communities(
    edges: DataFrame, min_affinity: float, attach_loners: bool = False
) -> DataFrame:
    """Detect densely connected communities by agglomerative clustering.

    The affinity of two groups is the weight between them divided by the geometric mean of their
    weighted degrees. This down-weights hubs and is independent of graph size. Each pass merges
    mutual best neighbours, along with any groups whose best neighbour is one of the pair. Merging
    stops when no affinity reaches `min_affinity`. With `attach_loners`, each remaining singleton
    then joins its best neighbour, regardless of the threshold.
    """
    mappings = []
    while True:
        edges = materialize(edges)
        strengths = (
            _symmetrise_edges(edges)
            .groupBy(*named_exprs(node="a"))
            .agg(*named_exprs(strength="sum(weight)"))
        )
        scored_edges = _join_node_attribute(
            edges.filter("a != b"), strengths, "strength", "inner"
        ).selectExpr(
            "a",
            "b",
            "round(weight / sqrt(double(a_strength) * b_strength), 12) AS affinity",
            "xxhash64(a, b) AS lot",
        )
        best_neighbours = materialize(
            _select_best_neighbours(
                scored_edges.filter(f"affinity >= {min_affinity}"), "lot"
            )
        )
        if mappings and best_neighbours.isEmpty():
            return (
                _attach_singletons(_groups(mappings), scored_edges)
                if attach_loners
                else _groups(mappings)
            )
        mutual_pairs = (
            best_neighbours.groupBy(
                *named_exprs(
                    target="least(node, choice)", other="greatest(node, choice)"
                )
            )
            .count()
            .filter("count = 2")
            .selectExpr("explode(array(target, other)) AS choice", "target")
        )
        merge_targets = join_dimension(best_neighbours, mutual_pairs, "choice", "inner")
        mapping = strengths.join(merge_targets, "node", "left")
        mappings.append(
            materialize(mapping.selectExpr("node", "coalesce(target, node) AS target"))
        )
        edges = _merged(edges, mappings[-1])
