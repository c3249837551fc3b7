"""Traversal of parent-child hierarchies of any depth, including those with cycles.

`links` has one row per `node`, whose `parent` is another node or null. Both operators use pointer jumping, which
doubles the distance covered in each iteration, so depth d takes about log2(d) iterations over one row per node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazledger.operators.grouping import summarize
from hazledger.operators.joins import join_skewed
from hazledger.sources.scratch import IterationCheckpointer, materialize


def find_roots(links: DataFrame) -> DataFrame:
    """Add each node's `root` and `depth`. If its path leads into a cycle, both are null and `looped` is true."""
    state = links.selectExpr(
        "node",
        "parent",
        "coalesce(parent, node) AS top",
        "bigint(parent IS NOT NULL) AS steps",
        "parent IS NULL AS ended",
    )
    # Resolved nodes are not rewritten: later iterations look them up in the output of the one that resolved them.
    resolved = state.limit(0)
    prev_unresolved_count = None
    while True:
        state = materialize(state, "roots")
        unresolved_count = state.where("NOT ended").count()
        # Depths are contiguous, so if an iteration resolves no nodes, all remaining paths lead into cycles.
        if unresolved_count in (0, prev_unresolved_count):
            break
        ancestors = resolved.union(state).toDF(
            "top", "next_parent", "next_top", "next_steps", "next_ended"
        )
        resolved = resolved.union(state.where("ended"))
        prev_unresolved_count = unresolved_count
        state = join_skewed(state.where("NOT ended"), ancestors, "top").selectExpr(
            "node",
            "parent",
            "next_top AS top",
            "steps + next_steps AS steps",
            "next_ended AS ended",
        )
    return resolved.union(state).selectExpr(
        "node",
        "parent",
        "if(ended, top, NULL) AS root",
        "if(ended, int(steps), NULL) AS depth",
        "NOT ended AS looped",
    )


def sum_descendants(links: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Add `total_<col>` for each of the non-null `value_cols`: its sum over the node and all its descendants.

    After k iterations, a node holds the sums of its descendants fewer than 2^k hops away and propagates them to
    its ancestor exactly 2^k hops up. This would count the members of a cycle repeatedly. However, every node that
    leads into a cycle is a descendant of all its members, so they are assigned one shared total at the end instead.
    """
    totals = {f"total_{col}": col for col in value_cols}
    initial_state = links.selectExpr(
        "*",
        "parent AS ancestor",
        "node AS least",
        *(f"{col} AS {total}" for total, col in totals.items()),
    )
    checkpointer = IterationCheckpointer("families")
    state = checkpointer.write(initial_state)
    prev_ancestor_count = None
    while True:
        state = checkpointer.write(
            _pointer_jumping_step(state, links.columns, list(totals))
        )
        ancestor_count, changed_count = (
            state.where("reached").selectExpr("count(*)", "count_if(moved)").first()
        )
        # Once the set of ancestors stops shrinking, it contains exactly the cycle members.
        if ancestor_count in (0, prev_ancestor_count) and not changed_count:
            break
        prev_ancestor_count = ancestor_count

    cycles = state.where("reached").selectExpr("node AS ancestor", "least AS loop")
    cycle_descendants = join_skewed(
        state.select("ancestor", *value_cols), cycles, "ancestor"
    )
    cycle_totals = summarize(
        cycle_descendants,
        "loop",
        **{f"loop_{total}": f"sum({col})" for total, col in totals.items()},
    )
    state = join_skewed(
        state.selectExpr("*", "if(reached, least, NULL) AS loop"),
        cycle_totals,
        "loop",
        "left",
    )
    return state.selectExpr(
        *links.columns,
        *(f"coalesce(loop_{total}, {total}) AS {total}" for total in totals),
    )


def _pointer_jumping_step(
    state: DataFrame, passthrough_cols: Sequence[str], total_cols: Sequence[str]
) -> DataFrame:
    """Run one iteration. `least` is the smallest node visited so far, which converges to a cycle member's cycle ID."""
    ancestors = state.selectExpr(
        "node AS ancestor", "ancestor AS next_ancestor", "least AS next_least"
    )
    propagated = summarize(
        state,
        "ancestor",
        **{f"handed_{total}": f"sum({total})" for total in total_cols},
    )
    propagated = propagated.withColumnRenamed("ancestor", "node").selectExpr(
        "*", "true AS was_handed"
    )
    return (
        join_skewed(state, ancestors, "ancestor", "left")
        .join(propagated, "node", "left")
        .selectExpr(
            *passthrough_cols,
            "next_ancestor AS ancestor",
            "least(least, next_least) AS least",
            "next_least < least AS moved",
            "was_handed IS NOT NULL AS reached",
            *(
                f"{total} + coalesce(handed_{total}, 0) AS {total}"
                for total in total_cols
            ),
        )
    )
