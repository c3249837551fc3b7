"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazledger.operators.grouping import summarize
from hazledger.operators.joins import join_skewed
from hazledger.sources.scratch import IterationCheckpointer, materialize


def connected_components(
    edges: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Label every `node` that has an edge to another node with its `component`, identified by one of its members.

    `edges` has columns `a` and `b` of the same type, plus the non-null `partition_cols`, which separate independent
    graphs. Each iteration merges every node into one at most two hops away. The graph shrinks by a constant
    factor, and a hub absorbs all its leaves at once, so the iteration count is logarithmic in the size of the
    largest component. No task collects a node's neighbours or a component's members.
    """
    merge_history: list[DataFrame] = []
    checkpointer = IterationCheckpointer("edges")
    while True:
        canonical_edges = (
            edges.where("a != b")
            .selectExpr(*partition_cols, "least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges = checkpointer.write(canonical_edges)
        if merge_history and edges.isEmpty():
            break
        merge_targets = materialize(
            _find_merge_targets(edges, partition_cols, seed=len(merge_history)),
            "leaders",
        )
        merge_history.append(merge_targets)
        for endpoint in ("a", "b"):
            relabelled = join_skewed(
                edges.withColumnRenamed(endpoint, "node"),
                merge_targets,
                [*partition_cols, "node"],
            )
            edges = relabelled.drop("node").withColumnRenamed("component", endpoint)

    labels = merge_history.pop()
    for merge_targets in reversed(merge_history):
        later_merges = labels.selectExpr(
            *partition_cols, "node AS component", "component AS merged_into"
        )
        labels = join_skewed(
            merge_targets, later_merges, [*partition_cols, "component"], "left"
        ).selectExpr(
            *partition_cols, "node", "coalesce(merged_into, component) AS component"
        )
    return labels


def _find_merge_targets(
    edges: DataFrame, partition_cols: Sequence[str], seed: int
) -> DataFrame:
    """Map each node to its min-hash neighbour or that neighbour's min-hash neighbour, whichever hashes lower.

    The hash depends only on the node and the iteration's seed, so task retries are deterministic.
    """
    adjacency = edges.selectExpr(
        *partition_cols, "stack(2, a, b, b, a) AS (node, neighbour)"
    )
    one_hop = summarize(
        adjacency,
        *partition_cols,
        "node",
        near=f"min_by(neighbour, xxhash64({seed}, neighbour))",
    )
    two_hops = join_skewed(
        one_hop, one_hop.toDF(*partition_cols, "near", "far"), [*partition_cols, "near"]
    )
    target_expr = f"if(xxhash64({seed}, near) < xxhash64({seed}, far), near, far)"
    return two_hops.selectExpr(*partition_cols, "node", f"{target_expr} AS component")
