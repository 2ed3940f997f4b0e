"""Evaluation metrics as distributed aggregations.

ROC AUC is computed exactly, ties counted half, as the Mann-Whitney
statistic: for every distinct score, its positives times (negatives scored
lower + half the negatives with the same score). The count of negatives
scored lower is a running total over distinct scores, done with bucketed
prefix sums so a large group is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.ordering import prefix_totals, quantile_bucket


def roc_auc(df: DataFrame, label: str, score: str, by: list[str] | None = None, buckets: int = 64) -> DataFrame:
    """Exact ROC AUC per ``by`` group: columns ``by``, ``auc``, ``n_pos``, ``n_neg``.

    Labels are 1 (positive) and 0 (negative); rows with a NULL score or label
    are ignored. ``auc`` is NULL when a group lacks positives or negatives.
    """
    by = list(by or [])
    rows = df.select(*by, F.col(label).cast("int").alias("_y"), F.col(score).cast("double").alias("_s")).filter(
        F.col("_y").isNotNull() & F.col("_s").isNotNull()
    )
    per_score = rows.groupBy(*by, "_s").agg(
        F.sum(F.when(F.col("_y") == 1, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("_pos"),
        F.sum(F.when(F.col("_y") == 0, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("_neg"),
    )
    bucketed = quantile_bucket(per_score, by, "_s", buckets)
    ranked = prefix_totals(bucketed, by, "_bucket", ["_s"], "_neg", "_neg_below")
    wins = F.col("_pos").cast("double") * (F.col("_neg_below").cast("double") + 0.5 * F.col("_neg").cast("double"))
    agg = ranked.groupBy(*by).agg(
        F.sum(wins).alias("_wins"),
        F.coalesce(F.sum("_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
    )
    auc = F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
        F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
    )
    return agg.select(*by, auc.alias("auc"), "n_pos", "n_neg")


def roc_auc_value(df: DataFrame, label: str, score: str) -> float | None:
    """The single AUC of a whole frame, gathered to the driver."""
    row = roc_auc(df, label, score).first()
    return None if row is None else row["auc"]


def mean_absolute_error(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: ``n`` rows compared and their ``mae``."""
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col(label).cast("double") - F.col(prediction).cast("double"))).alias("mae"),
    )
