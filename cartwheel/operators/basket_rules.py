"""Rules from the products in a basket to one more product.

Frequent product sets of any size come from Spark's parallel FP-growth, which
deals conditional baskets out by product. Only frequent products can be part of
a frequent set, so all others leave the baskets first: what is gathered for a
basket is bounded by the number of frequent products, however large the basket.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import reliable_checkpoint


def least_baskets(min_support: float, total: int) -> int:
    """The smallest whole number of baskets that is at least ``min_support`` of ``total``."""
    return max(math.ceil(Decimal(str(min_support)) * total), 1)


def frequent_sets(tx: DataFrame, least: int) -> DataFrame:
    """``items`` (ascending) and ``baskets`` of every set of products that ``least`` baskets or more contain."""
    bought = tx.select("basket_num", "product_num").distinct()
    single = bought.groupBy("product_num").agg(F.count(F.lit(1)).alias("baskets")).filter(F.col("baskets") >= least)
    kept = bought.join(single.select("product_num"), "product_num", "left_semi")
    baskets = kept.groupBy("basket_num").agg(F.collect_list("product_num").alias("items")).filter(F.size("items") > 1)
    alone = single.select(F.array("product_num").alias("items"), "baskets")
    # FP-growth reads the baskets several times.
    baskets = reliable_checkpoint(baskets)
    n = baskets.count()
    if n < least:
        return alone
    # Half a basket below the limit, so that rounding in the share cannot move it.
    growth = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n)
    sets = growth.fit(baskets).freqItemsets.filter(F.size("items") > 1)
    return alone.unionByName(sets.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets")))


def basket_rules(tx: DataFrame, min_support: float = 0.005) -> DataFrame:
    """One row per frequent set of two or more products and each product in it.

    ``basket_prods`` holds the others, ``prob_attach`` is the share of their
    baskets that also contain ``target_prod``, and ``lift`` compares it with the
    target's share of all baskets. Repeated lines of a basket count once.
    """
    total = tx.select("basket_num").distinct().count()
    sets = frequent_sets(tx, least_baskets(min_support, total))
    sets = reliable_checkpoint(sets)
    rules = (
        sets.filter(F.size("items") > 1)
        .withColumn("target_prod", F.explode("items"))
        .withColumn("basket_prods", F.array_remove("items", F.col("target_prod")))
    )
    # Every part of a frequent set is frequent itself, so both joins find their row.
    others = sets.select(F.col("items").alias("basket_prods"), F.col("baskets").alias("others"))
    target = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("target_prod"), F.col("baskets").alias("alone"))
    prob = F.col("baskets").cast("double") / F.col("others")
    return (
        rules.join(others, "basket_prods")
        .join(target, "target_prod")
        .select("basket_prods", "target_prod", "baskets", prob.alias("prob_attach"), (prob / (F.col("alone") / F.lit(float(total)))).alias("lift"))
    )
