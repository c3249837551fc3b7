"""Mix sources to target weights using entropy-balanced sampling rates, rounded to whole document copies.

A document's size is its word count. The budget is allocated to sources by weight. Each source is capped at
`max_copies` times its size, and any excess is redistributed to the others. Rates come from
`hazledger.llm.balancing`. Besides meeting the targets, they keep the mix close to the corpus in document length and
in any additional covariates, which reweighting the sources alone would shift.

Any number of sources is supported, and null counts as a source. A document without words has size zero and gets no
copies. Duplicate rows are treated as separate documents. Copy counts depend only on the rows and the seed, not on
row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    expr,
    least,
    lit,
    regexp_count,
    struct,
    when,
)

from hazledger.llm.balancing import solve_balancing_dual
from hazledger.llm.documents import (
    WORD_PATTERN,
    replicate_rows,
    row_key,
    row_variant,
    stored,
    sanitize_text,
)
from hazledger.operators.grouping import summarize
from hazledger.operators.joins import join_null_safe, join_skewed
from hazledger.operators.ranking import add_running_totals, top_k

# Number of documents on each side of a source's sampling cutoff that are considered to fill the rest of its target.
NUM_BOUNDARY_DOCUMENTS = 16


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for mixing sources.

    `weights` is either a mapping from source to weight, where missing sources get zero, or a sequence assigned
    round-robin to the sources in code point order, nulls last. `budget` is the size of the mix as a multiple of the
    corpus size. `covariates` are SQL expressions over a document, such as "lang = 'en'"; null results count as zero.
    A smaller `slack` balances them more tightly, at the cost of more variation in the rates within a source.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 3
    covariates: Sequence[str] = ()
    slack: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError(
                "a mixture needs weights, which must be finite and not negative"
            )


def allocate_source_targets(
    sources: DataFrame, total: float, max_copies: float
) -> DataFrame:
    """Add a `target` column that allocates `total` by `weight`, capped at `max_copies * source_size`.

    Each iteration redistributes the excess to uncapped sources, until no more reach their cap. All may end up capped.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_copies)
    share, prev_num_capped = lit(0.0), -1
    while True:
        is_capped = share > cap
        num_capped, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(share, cap))
        share = weight * (total - capped_total) / uncapped_weight
        prev_num_capped = num_capped


def plan_mix(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return each row's sampling plan: `doc_id`, `size`, `source`, `source_size`, `target`, `rate` and `copies`."""
    plan = _build_plan(docs, mixture, variant=lit(0))
    return plan.select(
        "key.doc_id", "size", "source", "source_size", "target", "rate", "copies"
    )


def mix_documents(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Replicate each row of `docs` according to its copy count in the sampling plan."""
    copy_counts = _build_plan(docs, mixture, row_variant()).selectExpr(
        "struct(key, variant) AS key", "copies"
    )
    return replicate_rows(
        docs, struct(row_key("source"), row_variant()).alias("key"), copy_counts
    )


def _build_plan(docs: DataFrame, mixture: MixtureConfig, variant: Column) -> DataFrame:
    covariate_cols = [
        coalesce(expr(expression).cast("double"), lit(0.0))
        for expression in mixture.covariates
    ]
    features = docs.select(
        row_key("source"),
        variant.alias("variant"),
        col("source").cast("string"),
        regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long").alias("size"),
        array(*covariate_cols).alias("given"),
    )
    # Materializing makes the row ids stable; they are the only way to distinguish duplicate rows.
    features = features.selectExpr(
        "* EXCEPT (given)",
        "array(ln(1 + size)) || given AS covariates",
        "monotonically_increasing_id() AS row",
    )
    num_covariates = 1 + len(covariate_cols)
    rows = _standardize_covariates(stored(features, "sizes"), num_covariates)
    cells = stored(summarize(rows, "source", "covariates", tokens="sum(size)"), "cells")
    solution = solve_balancing_dual(
        cells,
        _summarize_sources(cells, mixture),
        num_covariates,
        mixture.max_copies,
        mixture.slack,
    )
    # Round the rates because their last digits depend on floating-point summation order.
    return _round_rates_to_copies(
        solution.apply(rows).withColumn(
            "rate", expr("if(size > 0, round(rate, 9), 0)")
        ),
        mixture.seed,
    )


def _summarize_sources(cells: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return each `source` with its `source_number` (1-based, in code point order), `source_size` and `target`."""
    source_sizes = summarize(cells, "source", source_size="sum(tokens)").withColumn(
        "one", lit(1)
    )
    sources, corpus_totals = add_running_totals(
        source_sizes,
        [asc_nulls_last("source")],
        {"source_number": "one", "words": "source_size"},
    )
    if isinstance(mixture.weights, Mapping):
        names = pa.array(list(mixture.weights), pa.string())
        weights = np.fromiter(mixture.weights.values(), float)
        source_weights = cells.sparkSession.createDataFrame(
            pa.table({"source": names, "weight": weights})
        )
        sources = join_null_safe(sources, source_weights, "source", "left").fillna(
            {"weight": 0.0}
        )
    else:
        weight_cycle = lit([float(weight) for weight in mixture.weights])
        sources = sources.withColumn(
            "weight", weight_cycle[(col("source_number") - 1) % len(mixture.weights)]
        )
    sources = stored(
        sources.select("source", "source_number", "source_size", "weight"), "sources"
    )
    return allocate_source_targets(
        sources, mixture.budget * corpus_totals["words"], mixture.max_copies
    ).drop("weight")


def _standardize_covariates(df: DataFrame, num_covariates: int) -> DataFrame:
    """Standardize each of the `covariates` to zero mean and unit variance, weighted by word count."""
    moment_exprs = [
        f"try_divide(sum(size * pow(covariates[{k}], {power})), sum(size))"
        for k in range(num_covariates)
        for power in (1, 2)
    ]
    means, mean_squares = (
        np.nan_to_num(np.array(df.selectExpr(*moment_exprs).first(), float))
        .reshape(num_covariates, 2)
        .T
    )
    has_variance = mean_squares - means**2 > 1e-12 * mean_squares
    scales = has_variance / np.sqrt(np.where(has_variance, mean_squares - means**2, 1))
    standardized = [
        (col("covariates")[k] - float(means[k])) * float(scales[k])
        for k in range(num_covariates)
    ]
    return df.withColumn("covariates", array(*standardized))


def _round_rates_to_copies(df: DataFrame, seed: int) -> DataFrame:
    """Round each `rate` up or down to integer `copies`, so that every source is as close as possible to its target.

    Documents are ranked by Pareto sampling (Rosén, 1997), so each rounds up with probability close to its rate's
    fractional part. They are rounded up in rank order while within the target; near the cutoff, the best subset is used.
    """
    uniform_expr = f"(shiftrightunsigned(xxhash64({seed}, key), 12) + 0.5D) / {2**52}"
    ranked = df.selectExpr(
        "* EXCEPT (covariates, free, offset, exponent)",
        "floor(rate) AS whole",
        "if(rate > whole, size, 0) AS offered",
        f"{uniform_expr} AS draw",
        "try_divide(draw * (1 + whole - rate), (1 - draw) * (rate - whole)) AS turn",
    )
    ranked, _ = add_running_totals(
        ranked,
        ["source_number", "turn", "key", "variant", "row"],
        {"reached": "offered"},
    )
    ranked = stored(ranked, "queue")
    cutoff_expr = (
        "min(reached - offered) + bigint(round(max(target))) - sum(whole * size)"
    )
    ranked = join_skewed(
        ranked,
        stored(summarize(ranked, "source_number", room=cutoff_expr), "rooms"),
        "source_number",
    )

    candidates = ranked.where("offered > 0").selectExpr(
        "source_number", "row", "size", "room - (reached - size) AS gap"
    )
    boundary_rows = top_k(
        candidates.selectExpr("*", "size <= gap AS fits"),
        ["source_number", "fits"],
        [expr("abs(gap - size)")],
        NUM_BOUNDARY_DOCUMENTS,
    )
    selections = boundary_rows.groupBy("source_number").applyInArrow(
        _select_rows_to_fill_gap, "row long, lands boolean"
    )
    round_up_expr = "offered > 0 AND coalesce(lands, reached <= room)"
    return ranked.join(selections, "row", "left").withColumn(
        "copies", expr(f"whole + int({round_up_expr})")
    )


def _select_rows_to_fill_gap(near_cut: pa.Table) -> pa.Table:
    """Select the subset of a source's rows whose total size is closest to the first row's `gap`, preferring earlier rows."""
    rows = near_cut.sort_by([("gap", "descending")]).to_pylist()
    gap = max(rows[0]["gap"], 0)
    # Subset-sum bitsets: bit n is set if a subset of the rows so far has n words. Sums over 2 * gap are never closer.
    sum_bitsets, mask = [1], (2 << 2 * gap) - 1
    for row in rows:
        sum_bitsets.append((sum_bitsets[-1] | sum_bitsets[-1] << row["size"]) & mask)
    reachable_sums = (
        n for n, bit in enumerate(reversed(f"{sum_bitsets[-1]:b}")) if bit == "1"
    )
    remaining = min(reachable_sums, key=lambda n: abs(n - gap))
    is_selected = {}
    for row, prev_bitset in zip(reversed(rows), reversed(sum_bitsets[:-1])):
        is_selected[row["row"]] = not prev_bitset >> remaining & 1
        remaining -= row["size"] * is_selected[row["row"]]
    return pa.table({"row": list(is_selected), "lands": list(is_selected.values())})
