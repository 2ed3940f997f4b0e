"""Readers of the published score tables: the reports behind the lifetime
value, churn and cross-sell pages, and the recommendation documents.

They read a score table and never train; every top-k carries a full
tie-break so that its rows are always the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_clv(clv_scores: DataFrame, k: int = 20) -> DataFrame:
    """Households with the highest predicted value; ``clv`` as DOUBLE."""
    return (
        clv_scores.orderBy(F.desc("clv_pred"), F.asc("hshd_num"))
        .limit(k)
        .select("hshd_num", F.col("clv_pred").cast("double").alias("clv"))
    )


def top_churn(churn_scores: DataFrame, k: int = 20) -> DataFrame:
    """Households most likely to churn, ties by household id."""
    return churn_scores.orderBy(F.desc("churn_prob"), F.asc("hshd_num")).limit(k).select("hshd_num", "churn_prob")


def top_cross_sell(cross_sell: DataFrame, k: int = 10) -> DataFrame:
    """Strongest rules over all seeds, ties by seed then target."""
    return (
        cross_sell.orderBy(F.desc("prob_attach"), F.asc("seed_prod"), F.asc("target_prod"))
        .limit(k)
        .select("seed_prod", "target_prod", "prob_attach")
    )


def cross_sell_seeds(cross_sell: DataFrame) -> DataFrame:
    """Seeds with at least one recommendation."""
    return cross_sell.select("seed_prod").distinct()


def cross_sell_for_seed(cross_sell: DataFrame, seed: int, k: int = 10) -> DataFrame:
    """Best ``k`` targets of one seed; no rows for a seed without scores."""
    return (
        cross_sell.filter(F.col("seed_prod") == F.lit(seed))
        .orderBy(F.desc("prob_attach"), F.asc("target_prod"))
        .limit(k)
        .select("target_prod", "prob_attach")
    )


def recommendation_documents(ranked: DataFrame) -> DataFrame:
    """One row per seed with ``recommendations``: a JSON array of
    ``{"TARGET_PROD", "PROB_ATTACH"}`` objects in rank order.

    ``ranked`` holds at most k rows per seed (``top_targets_per_seed``), so
    each array is bounded by k.
    """
    grouped = ranked.groupBy("seed_prod").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("rank").alias("r"),
                    F.col("target_prod").alias("TARGET_PROD"),
                    F.col("prob_attach").alias("PROB_ATTACH"),
                )
            )
        ).alias("items")
    )
    docs = F.to_json(F.transform("items", lambda x: F.struct(x["TARGET_PROD"].alias("TARGET_PROD"), x["PROB_ATTACH"].alias("PROB_ATTACH"))))
    return grouped.select("seed_prod", docs.alias("recommendations"))


def write_recommendation_documents(docs: DataFrame, out_dir: str) -> None:
    """Write one JSON document per seed: ``out_dir/seed_prod=<id>/part-*.txt``."""
    docs.select("seed_prod", "recommendations").repartition("seed_prod").write.mode("overwrite").partitionBy(
        "seed_prod"
    ).text(out_dir)


# Reference SQL (DuckDB) for the score readers over attachment-probability
# scores (see ``baskets.ATTACH_PROBABILITY_SQL``).


def _over_attach(body: str) -> str:
    from cartwheel.operators.baskets import ATTACH_PROBABILITY_SQL

    return f"WITH cross_sell AS ({ATTACH_PROBABILITY_SQL})\n{body}"


TOP_CROSS_SELL_SQL = _over_attach(
    "SELECT seed_prod, target_prod, prob_attach FROM cross_sell "
    "ORDER BY prob_attach DESC, seed_prod, target_prod LIMIT 10"
)

CROSS_SELL_SEEDS_SQL = _over_attach("SELECT DISTINCT seed_prod FROM cross_sell")

CROSS_SELL_FOR_SEED_SQL = _over_attach(
    "SELECT target_prod, prob_attach FROM cross_sell "
    "WHERE seed_prod = (SELECT product_num FROM transactions GROUP BY product_num "
    "ORDER BY count(*) DESC, product_num LIMIT 1) "
    "ORDER BY prob_attach DESC, target_prod LIMIT 10"
)
