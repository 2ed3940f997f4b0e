"""Sigmoid (Platt) calibration of a raw classifier score.

The calibrated probability is p = 1 / (1 + exp(A s + B)). A and B minimise
the cross-entropy against Platt's smoothed targets: (N+ + 1) / (N+ + 2) for
positives and 1 / (N- + 2) for negatives, which keeps the fit finite even when
the classes are separable. The fit is Newton's method with backtracking, as
in Lin, Lin and Weng (2007), "A note on Platt's probabilistic outputs for
support vector machines". Each step is one aggregation over the rows reduced
to (score, positives, negatives); only the five sums of a step reach the
driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Platt:
    a: float
    b: float

    def probability(self, score: Column) -> Column:
        """p = 1 / (1 + exp(A s + B)), computed without overflow."""
        f = F.lit(self.a) * score.cast("double") + F.lit(self.b)
        return F.when(f >= 0, F.exp(-f) / (F.lit(1.0) + F.exp(-f))).otherwise(
            F.lit(1.0) / (F.lit(1.0) + F.exp(f))
        )


def _softplus(f: Column) -> Column:
    """log(1 + exp(f)) without overflow."""
    return F.when(f > 0, f + F.log1p(F.exp(-f))).otherwise(F.log1p(F.exp(f)))


def fit_platt(df: DataFrame, score: str, label: str, max_iter: int = 100, tol: float = 1e-10) -> Platt:
    """Fit A and B on the rows of ``df`` (label 1 positive, 0 negative)."""
    grouped = (
        df.select(F.col(score).cast("double").alias("s"), F.col(label).cast("int").alias("y"))
        .groupBy("s")
        .agg(
            F.sum(F.when(F.col("y") == 1, 1).otherwise(0)).cast("double").alias("np"),
            F.sum(F.when(F.col("y") == 1, 0).otherwise(1)).cast("double").alias("nn"),
        )
        .cache()
    )
    try:
        totals = grouped.agg(F.sum("np").alias("p"), F.sum("nn").alias("n")).first()
        n_pos, n_neg = float(totals["p"] or 0.0), float(totals["n"] or 0.0)
        if n_pos + n_neg == 0:
            raise ValueError("no rows to calibrate on")
        t_pos = (n_pos + 1.0) / (n_pos + 2.0)
        t_neg = 1.0 / (n_neg + 2.0)

        def evaluate(a: float, b: float) -> tuple[float, ...]:
            """Objective, gradient and Hessian at (a, b), in one aggregation.

            Row loss: log(1 + e^f) - (1 - t) f with f = a s + b; its first
            derivative in f is t - p and its second p (1 - p).
            """
            f = F.lit(a) * F.col("s") + F.lit(b)
            p = F.when(f >= 0, F.exp(-f) / (1.0 + F.exp(-f))).otherwise(1.0 / (1.0 + F.exp(f)))
            loss = F.col("np") * (_softplus(f) - F.lit(1.0 - t_pos) * f) + F.col("nn") * (
                _softplus(f) - F.lit(1.0 - t_neg) * f
            )
            d1 = F.col("np") * (F.lit(t_pos) - p) + F.col("nn") * (F.lit(t_neg) - p)
            d2 = (F.col("np") + F.col("nn")) * p * (1.0 - p)
            row = grouped.agg(
                F.sum(loss),
                F.sum(d1 * F.col("s")),
                F.sum(d1),
                F.sum(d2 * F.col("s") * F.col("s")),
                F.sum(d2 * F.col("s")),
                F.sum(d2),
            ).first()
            return tuple(float(x) for x in row)

        a, b = 0.0, math.log((n_neg + 1.0) / (n_pos + 1.0))
        fval, ga, gb, h11, h12, h22 = evaluate(a, b)
        scale = max(1.0, n_pos + n_neg)
        for _ in range(max_iter):
            if abs(ga) < tol * scale and abs(gb) < tol * scale:
                break
            h11 += 1e-12
            h22 += 1e-12
            det = h11 * h22 - h12 * h12
            da = -(h22 * ga - h12 * gb) / det
            db = -(-h12 * ga + h11 * gb) / det
            slope = ga * da + gb * db
            step = 1.0
            while step >= 1e-10:
                cand = evaluate(a + step * da, b + step * db)
                if cand[0] < fval + 1e-4 * step * slope:
                    a, b = a + step * da, b + step * db
                    fval, ga, gb, h11, h12, h22 = cand
                    break
                step /= 2.0
            else:
                break
        return Platt(a, b)
    finally:
        grouped.unpersist()


def calibrate(df: DataFrame, score: str, model: Platt, output: str = "churn_prob") -> DataFrame:
    """Add the calibrated probability of ``score`` as ``output``."""
    return df.withColumn(output, model.probability(F.col(score)))
