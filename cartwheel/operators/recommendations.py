"""Products to offer each household: the best ones of ranked lists that it has never bought.

A list belongs to a product, and a household follows the lists of the products
it has bought. What it has bought is struck out of each list first, and only the
best targets left in each are merged, so the rows that are sorted depend on how
many products are wanted and not on the length of lists or purchase histories.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import as_date
from cartwheel.operators.baskets import attach_probability, seed_products
from cartwheel.session import reliable_checkpoint

BROADCAST_ROWS = 1_000_000  # lists with more targets than this in all are not sent to every task
BEST_SELLERS = -1  # the list that every household follows; no product has this id


def ranked_lists(scores: DataFrame) -> DataFrame:
    """``scores`` (list, target, score) with each target's ``place`` in its list, ties by target."""
    order = Window.partitionBy("list").orderBy(F.desc("score"), "target")
    return scores.select("list", "target", "score", F.row_number().over(order).alias("place"))


def best_unbought(owned: DataFrame, lists: DataFrame, k: int) -> DataFrame:
    """The ``k`` best targets of each household's lists that it has not bought.

    ``owned`` has hshd_num, ``products`` (all distinct ones bought) and
    ``follows`` (more lists to read, or an empty array). A target on several
    lists counts with its best score; ``list`` is the smallest one that gives
    it. Returns hshd_num, rank, target, list and score.
    """
    longest = owned.agg(F.max(F.size("products"))).first()[0] or 0
    entries = F.array_sort(F.collect_list(F.struct("place", "target", "score")))
    # One row per list; the callers' seeds bound their number.
    lists = reliable_checkpoint(
        lists.filter(F.col("place") <= k + longest)
        .groupBy("list")
        .agg(entries.alias("entries"))
        .select("list", F.col("entries.target").alias("targets"), F.col("entries.score").alias("scores"))
    )
    lengths = {r["list"]: r["n"] for r in lists.select("list", F.size("targets").alias("n")).collect()}
    known = F.array(*map(F.lit, lengths)).cast("array<bigint>")
    if sum(lengths.values()) <= BROADCAST_ROWS:
        lists = F.broadcast(lists)
    followed = owned.select(
        "hshd_num", "products", F.explode(F.array_intersect(F.concat("products", "follows"), known)).alias("list")
    )
    # A household has bought at most as many targets of a list as it has bought products.
    reach = F.slice("targets", 1, F.size("products") + k)
    left = F.slice(F.array_except(reach, "products"), 1, k)
    found = followed.join(lists, "list").select(
        "hshd_num", "list", "targets", "scores", F.explode(left).alias("target")
    )
    score = F.element_at("scores", F.array_position("targets", F.col("target")).cast("int"))
    merged = (
        found.select("hshd_num", "target", F.struct(score.alias("score"), (-F.col("list")).alias("list")).alias("entry"))
        .groupBy("hshd_num", "target")
        .agg(F.max("entry").alias("best"))
    )
    order = Window.partitionBy("hshd_num").orderBy(F.desc("best.score"), "target")
    ranked = merged.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("hshd_num", "rank", "target", (-F.col("best.list")).alias("list"), F.col("best.score").alias("score"))


def bought_products(tx: DataFrame) -> DataFrame:
    """Per household the distinct products of all its lines; the catalogue bounds their number."""
    return tx.groupBy("hshd_num").agg(F.collect_set("product_num").alias("products")).withColumn(
        "follows", F.array().cast("array<bigint>")
    )


def household_recommendations(tx: DataFrame, n_seeds: int = 40, k: int = 10) -> DataFrame:
    """Each household's ``k`` likeliest products that it has never bought, by attachment to the seeds it has bought."""
    scores = attach_probability(tx, seed_products(tx, n_seeds)).select(
        F.col("seed_prod").alias("list"), F.col("target_prod").alias("target"), F.col("prob_attach").alias("score")
    )
    best = best_unbought(bought_products(tx), ranked_lists(scores), k)
    return best.select(
        "hshd_num",
        "rank",
        F.col("target").alias("target_prod"),
        F.col("list").alias("seed_prod"),
        F.col("score").alias("prob_attach"),
    )


def best_seller_offers(tx: DataFrame, k: int = 10) -> DataFrame:
    """Each household's ``k`` products on the most lines among those it has never bought."""
    sold = tx.groupBy(F.col("product_num").alias("target")).agg(F.count(F.lit(1)).cast("double").alias("score"))
    lists = ranked_lists(sold.withColumn("list", F.lit(BEST_SELLERS).cast("bigint")))
    everyone = bought_products(tx).withColumn("follows", F.array(F.lit(BEST_SELLERS).cast("bigint")))
    return best_unbought(everyone, lists, k).select("hshd_num", "rank", F.col("target").alias("target_prod"))


def recommendation_backtest(tx: DataFrame, cutoff: str | dt.date = "2019-08-17", n_seeds: int = 40, k: int = 10) -> DataFrame:
    """How often households later buy what was offered, by method and rank.

    Offers are made from the lines before ``cutoff`` alone. Only households with
    a recommendation and a line from the cutoff on count. The methods are
    ``recommendations`` and ``top_sellers``; each has ``k`` rows.
    """
    history, later = tx.filter(F.col("purchase") < as_date(cutoff)), tx.filter(F.col("purchase") >= as_date(cutoff))
    recommended = reliable_checkpoint(household_recommendations(history, n_seeds, k).select("hshd_num", "rank", "target_prod"))
    tested = recommended.select("hshd_num").distinct().join(later.select("hshd_num").distinct(), "hshd_num", "left_semi")
    offers = recommended.withColumn("method", F.lit("recommendations")).unionByName(
        best_seller_offers(history, k).withColumn("method", F.lit("top_sellers"))
    )
    bought = later.select("hshd_num", F.col("product_num").alias("target_prod")).distinct().withColumn("hit", F.lit(1))
    counted = (
        offers.join(tested, "hshd_num", "left_semi")
        .join(bought, ["hshd_num", "target_prod"], "left")
        .groupBy("method", "rank")
        .agg(F.count(F.lit(1)).alias("households"), F.count("hit").alias("hits"))
    )
    methods = F.explode(F.array(F.lit("recommendations"), F.lit("top_sellers")))
    grid = tx.sparkSession.range(1, k + 1).select(methods.alias("method"), F.col("id").cast("int").alias("rank"))
    households, hits = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("households", "hits"))
    return grid.join(counted, ["method", "rank"], "left").select(
        "method",
        "rank",
        households.alias("households"),
        hits.alias("hits"),
        F.when(households > 0, hits / households).alias("hit_rate"),
    )
