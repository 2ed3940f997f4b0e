"""All dashboard datasets in one job.

The dashboard shows weekly spend, the top departments, the top product pairs,
the strongest cross-sell rules and the list of seeds with recommendations.
Each dataset is small (bounded by its k or by the number of weeks), so they
are stacked into one long table ``dataset, position, label, value`` that a
single Spark job produces; cross-sell rules come from attachment
probabilities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators import baskets, reports, scores
from cartwheel.session import reliable_checkpoint


def _positions(df: DataFrame, dataset: str, label, value, order) -> DataFrame:
    # Every input here is already cut to a small k (or to the calendar's
    # weeks), so numbering rows over one ordered window is cheap.
    w = Window.orderBy(*order)
    return df.select(
        F.lit(dataset).alias("dataset"),
        F.row_number().over(w).cast("int").alias("position"),
        label.cast("string").alias("label"),
        value.cast("double").alias("value"),
    )


def dashboard_datasets(tx: DataFrame, products: DataFrame, n_seeds: int = 40) -> DataFrame:
    weekly = reports.weekly_spend(tx)
    depts = reports.top_departments(tx, products, 10)
    pairs = baskets.top_product_pairs(tx, products, 15)
    # Two datasets read it: at most a row for each seed and product.
    attach = reliable_checkpoint(baskets.attach_probability(tx, baskets.seed_products(tx, n_seeds)))
    rules = scores.top_cross_sell(attach, 10)
    seeds = scores.cross_sell_seeds(attach)
    parts = [
        _positions(weekly, "weekly_spend", F.col("period"), F.col("total"), [F.col("period")]),
        _positions(depts, "top_departments", F.col("department"), F.col("total"),
                   [F.desc_nulls_last("total"), F.asc_nulls_first("department")]),
        _positions(pairs, "top_product_pairs", F.col("pair"), F.col("cnt"),
                   [F.desc("cnt"), F.asc("product_a"), F.asc("product_b")]),
        _positions(rules, "top_cross_sell",
                   F.concat_ws(" -> ", F.col("seed_prod").cast("string"), F.col("target_prod").cast("string")),
                   F.col("prob_attach"), [F.desc("prob_attach"), F.asc("seed_prod"), F.asc("target_prod")]),
        _positions(seeds, "cross_sell_seeds", F.col("seed_prod"), F.lit(None), [F.asc("seed_prod")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
