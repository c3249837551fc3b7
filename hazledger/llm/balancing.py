"""Entropy balancing (Hainmueller, 2012) with capped sampling rates, solved by Newton's method on the dual.

Subject to linear constraints on token counts, the rates that minimize the token-weighted relative entropy from a
uniform rate of one have the form

    rate = min(cap, exp(offset[source] + tilt . covariates)).

Each offset is the Lagrange multiplier of a hard constraint: its source must contribute exactly its target token
count. Each tilt is the multiplier of a soft constraint: the covariate should sum to zero over the sampled tokens.
A solution therefore exists whenever the targets are feasible under the cap.

The offsets stay in a DataFrame, so the solver scales to any number of sources. Their block of the Hessian is
diagonal, so a single aggregation eliminates them all (Schur complement). Only the reduced system, with one equation
per covariate, is collected to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, least, lit

from hazledger.llm.documents import stored
from hazledger.operators.grouping import summarize
from hazledger.operators.joins import join_null_safe

# Offset magnitude that saturates a source's rate at `cap` (positive) or zero (negative), regardless of the tilts.
SATURATION_LIMIT = 200
TOLERANCE, MAX_STEPS = 1e-7, 200


@dataclass(frozen=True)
class DualPoint:
    """Dual variables: the `tilts`, and a `sources` table with each `offset` and a `free` flag if it is optimized."""

    sources: DataFrame
    tilts: np.ndarray
    cap: float

    def apply(self, df: DataFrame) -> DataFrame:
        """Join `df` to `sources` on `source`, and add `exponent` and `rate`. Requires a `covariates` array column."""
        exponent = col("offset") + _dot_product("covariates", self.tilts)
        rate = least(exp(exponent), lit(float(self.cap)))
        return join_null_safe(df, self.sources, "source").withColumns(
            {"exponent": exponent, "rate": rate}
        )


def solve_balancing_dual(
    cells: DataFrame, sources: DataFrame, num_covariates: int, cap: float, slack: float
) -> DualPoint:
    """Solve the dual problem and return the optimal offsets and tilts.

    `cells` holds the `tokens` for each `source` and `covariates` array of length `num_covariates`. `sources` holds
    the `source_size` and `target` for each `source`. A larger `slack` allows larger soft constraint violations.
    """
    initial_sources = sources.selectExpr(
        "*", f"target > 0 AND target < {cap} * source_size AS free"
    ).selectExpr(
        "*",
        f"if(free, ln(target / source_size), if(target > 0, {SATURATION_LIMIT}, -{SATURATION_LIMIT})) AS offset",
    )
    point = DualPoint(initial_sources, np.zeros(num_covariates), cap)
    if initial_sources.where("free").isEmpty():
        return point

    current = _DualObjective(
        point, _compute_dual_terms(cells, point), slack, radius=1.0
    )
    for _ in range(MAX_STEPS):
        if current.error <= TOLERANCE:
            return current.point
        point = current.newton_step()
        candidate = _DualObjective(
            point, _compute_dual_terms(cells, point), slack, current.radius * 2
        )
        # Allow a small tolerance: near the optimum, rounding error exceeds the decrease in the objective.
        current = (
            candidate
            if candidate.value <= current.value + 1e-11
            else _DualObjective(
                current.point, current.moments, slack, current.radius / 8
            )
        )
    raise ArithmeticError(
        f"entropy balancing is still off by {current.error:.2g} after {MAX_STEPS} steps"
    )


def _compute_dual_terms(cells: DataFrame, point: DualPoint) -> DataFrame:
    """Compute each source's contribution to the dual objective (`value`), its gradient and its Hessian.

    The gradient is `excess` for the offset and `imbalance` for the tilts. The Hessian consists of `diagonal` (the
    offset entry), `coupling` (the offset-tilt cross terms) and `corner` (the flattened tilt-tilt block).
    """
    covariates = [f"covariates[{k}]" for k in range(len(point.tilts))]
    sampled_tokens = "tokens * rate"
    uncapped_tokens = f"tokens * if(rate < {point.cap}, rate, 0)"
    moments = summarize(
        point.apply(cells),
        *point.sources.columns,
        value=f"sum({sampled_tokens} * (1 + greatest(exponent - {math.log(point.cap)!r}D, 0))) - offset * target",
        excess=f"sum({sampled_tokens}) - target",
        imbalance=_array_of_sums_sql([f"{sampled_tokens} * {x}" for x in covariates]),
        diagonal=f"sum({uncapped_tokens}) + 1e-12 * target",
        coupling=_array_of_sums_sql([f"{uncapped_tokens} * {x}" for x in covariates]),
        corner=_array_of_sums_sql(
            [f"{uncapped_tokens} * {x} * {y}" for x in covariates for y in covariates]
        ),
    )
    return stored(moments, "moments")


class _DualObjective:
    """The dual objective at `point`, with its per-token `value` and the maximum relative constraint `error`.

    The dual has no curvature where rates are capped, so the Hessian is damped to limit the step to about `radius`.
    """

    def __init__(
        self, point: DualPoint, moments: DataFrame, slack: float, radius: float
    ):
        self.point = point
        self.moments = moments
        self.radius = radius
        self._inverse = f"if(free, 1 / (diagonal + abs(excess) / {radius!r}D), 0)"
        tilts, num_tilts = point.tilts, len(point.tilts)
        factors = [f"coupling[{k}] * {self._inverse}" for k in range(num_tilts)]
        totals = summarize(
            moments,
            tokens="sum(target)",
            value="sum(value)",
            worst="max(abs(excess / target)) FILTER (WHERE free)",
            imbalance=_array_of_sums_sql([f"imbalance[{k}]" for k in range(num_tilts)]),
            absorbed=_array_of_sums_sql([f"{factor} * excess" for factor in factors]),
            reduced=_array_of_sums_sql(
                [
                    f"corner[{k}] - {factors[k // num_tilts]} * coupling[{k % num_tilts}]"
                    for k in range(num_tilts**2)
                ]
            ),
        ).first()
        ridge = slack * totals.tokens
        imbalance = np.array(totals.imbalance) + ridge * tilts
        self.value = totals.value / totals.tokens + slack / 2 * tilts @ tilts
        self.error = max(totals.worst, np.abs(imbalance).max() / totals.tokens)
        self._gradient = imbalance - totals.absorbed
        self._hessian = np.reshape(totals.reduced, (num_tilts, num_tilts)) + np.diag(
            ridge + np.abs(imbalance) / radius
        )

    def newton_step(self) -> DualPoint:
        """Return the next iterate: solve the reduced system for the tilts, then back-substitute for each offset."""
        tilt_step = np.linalg.solve(self._hessian, -self._gradient)
        offset = col("offset") - (
            col("excess") + _dot_product("coupling", tilt_step)
        ) * expr(self._inverse)
        sources = self.moments.withColumn("offset", offset).select(
            self.point.sources.columns
        )
        return DualPoint(sources, self.point.tilts + tilt_step, self.point.cap)


def _array_of_sums_sql(terms: list[str]) -> str:
    return f"array({', '.join(f'sum({term})' for term in terms)})"


def _dot_product(array_col: str, vector: np.ndarray) -> Column:
    return sum(col(array_col)[k] * value for k, value in enumerate(vector.tolist()))
