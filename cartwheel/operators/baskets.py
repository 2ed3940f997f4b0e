"""Market-basket operators: per-basket features, same-basket product pairs,
seed baskets and attachment probabilities.

Work that pairs lines of a basket is done on lines already reduced to one row
per (basket, product) with its multiplicity, so repeated lines cost nothing
extra: the pair count is the sum of the multiplicity products, which equals
the number of joined line pairs. Baskets are never capped or skipped; a
basket of n distinct products yields its n(n-1)/2 pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import pair_label, spend_as_double, weekday_name
from cartwheel.operators.reports import top_products
from cartwheel.session import reliable_checkpoint

BROADCAST_PRODUCTS = 1_000_000  # longer lists of products are not sent to every task


def basket_summary(tx: DataFrame) -> DataFrame:
    """One row per basket: exact spend, line count, first day and its weekday."""
    agg = tx.groupBy("basket_num").agg(
        F.sum("spend").alias("basket_spend"),
        F.count(F.lit(1)).alias("basket_items"),
        F.min("purchase").alias("first_purchase"),
    )
    return agg.select(
        "basket_num",
        "basket_spend",
        "basket_items",
        "first_purchase",
        weekday_name(F.col("first_purchase")).alias("dow"),
    )


def product_weights(products: DataFrame) -> DataFrame:
    """Per catalogue product: how many rows list it and its smallest department.

    The row count multiplies pair counts the way a join to a catalogue with a
    repeated id does; ``min`` ignores NULL departments.
    """
    return products.groupBy("product_num").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("department").alias("department"),
    )


def _weighted_basket_products(tx: DataFrame, products: DataFrame) -> DataFrame:
    """(basket, product, weight) for lines of known products.

    weight = lines of that product in the basket x catalogue rows of it.
    """
    per_basket = tx.groupBy("basket_num", "product_num").agg(F.count(F.lit(1)).alias("lines"))
    weights = product_weights(products).select("product_num", "rows")
    return per_basket.join(weights, "product_num").select(
        "basket_num", "product_num", (F.col("lines") * F.col("rows")).alias("weight")
    )


def pair_counts(tx: DataFrame, products: DataFrame) -> DataFrame:
    """(product_a, product_b, cnt) with a < b for every pair sharing a basket.

    cnt is the number of line pairs of the two products in the same baskets,
    after joining each line to its catalogue rows.
    """
    items = _weighted_basket_products(tx, products)
    a = items.select(
        "basket_num", F.col("product_num").alias("product_a"), F.col("weight").alias("weight_a")
    )
    b = items.select(
        "basket_num", F.col("product_num").alias("product_b"), F.col("weight").alias("weight_b")
    )
    pairs = a.join(b, "basket_num").filter(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(
        F.sum(F.col("weight_a") * F.col("weight_b")).alias("cnt")
    )


def label_pairs(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``pair`` label: smallest department of a, ``' & '``, smallest of b."""
    depts = product_weights(products).select("product_num", "department")
    da = depts.select(F.col("product_num").alias("product_a"), F.col("department").alias("dept_a"))
    db = depts.select(F.col("product_num").alias("product_b"), F.col("department").alias("dept_b"))
    return pairs.join(da, "product_a").join(db, "product_b").select(
        "product_a", "product_b", pair_label(F.col("dept_a"), F.col("dept_b")).alias("pair"), "cnt"
    )


def product_pair_counts(tx: DataFrame, products: DataFrame) -> DataFrame:
    """The complete labelled table of same-basket product pair counts."""
    return label_pairs(pair_counts(tx, products), products)


def pair_limits(tx: DataFrame, products: DataFrame) -> DataFrame:
    """(product_num, most): no pair of the product has a higher count than ``most``.

    A product adds to a pair its weight times the other's in every basket, so at
    most its weight times the highest weight there.
    """
    heaviest = F.max("weight").over(Window.partitionBy("basket_num"))
    items = _weighted_basket_products(tx, products).withColumn("most", F.col("weight") * heaviest)
    return items.groupBy("product_num").agg(F.sum("most").alias("most"))


def top_product_pairs(tx: DataFrame, products: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most frequent pairs, ties by product ids; labels joined after the cut.

    Pairs of the products with the highest limits are counted first. The count of
    the ``k``-th best of them rules out every product whose limit is lower, which
    is nearly all, and only pairs of the others are counted.
    """
    order = [F.desc("cnt"), F.asc("product_a"), F.asc("product_b")]
    limits = reliable_checkpoint(pair_limits(tx, products))

    def best_among(chosen: DataFrame) -> DataFrame:
        lines = tx.join(chosen.select("product_num"), "product_num", "left_semi")
        return pair_counts(lines, products).orderBy(*order).limit(k)

    first = best_among(F.broadcast(limits.orderBy(F.desc("most"), "product_num").limit(10 * k)))
    found = [r["cnt"] for r in first.select("cnt").collect()]
    likely = limits.filter(F.col("most") >= (min(found, default=0) if len(found) == k else 0))
    if likely.count() <= BROADCAST_PRODUCTS:
        likely = F.broadcast(likely)
    return label_pairs(best_among(likely), products).orderBy(*order)


def seed_products(tx: DataFrame, n_seeds: int = 40) -> DataFrame:
    """The cross-sell seeds: the ``n_seeds`` products on the most lines."""
    return top_products(tx, n_seeds).select(F.col("product_num").alias("seed_prod"))


def seed_baskets(tx: DataFrame, seeds: DataFrame) -> DataFrame:
    """Distinct (seed_prod, basket_num) for every basket holding a seed line.

    The seed list has at most ``n_seeds`` rows, so broadcasting it is bounded
    by that parameter, not by the data.
    """
    return (
        tx.select("basket_num", "product_num")
        .join(F.broadcast(seeds), F.col("product_num") == F.col("seed_prod"))
        .select("seed_prod", "basket_num")
        .distinct()
    )


def seed_basket_features(tx: DataFrame, seeds: DataFrame) -> DataFrame:
    """Per (seed, basket holding it): basket spend, lines, weekday, top other product.

    One aggregate per basket serves all its seeds: it carries the set of seeds
    in the basket (at most ``n_seeds``) and the highest product that is none,
    which together tell each seed's highest other product. The lines are
    shuffled by basket once, already reduced within each task.
    """
    lines = tx.select("basket_num", "product_num", "spend", "purchase")
    marked = lines.join(F.broadcast(seeds), F.col("product_num") == F.col("seed_prod"), "left")
    baskets = marked.groupBy("basket_num").agg(
        F.collect_set("seed_prod").alias("seeds"),
        F.max(F.when(F.col("seed_prod").isNull(), F.col("product_num"))).alias("other"),
        F.sum("spend").alias("basket_spend"),
        F.count(F.lit(1)).alias("basket_items"),
        F.min("purchase").alias("first_purchase"),
    )
    per_seed = baskets.withColumn("seed_prod", F.explode("seeds"))
    return per_seed.select(
        "seed_prod",
        "basket_num",
        F.greatest("other", F.array_max(F.array_remove("seeds", F.col("seed_prod")))).alias("target_prod"),
        spend_as_double(F.col("basket_spend")).alias("basket_spend"),
        "basket_items",
        weekday_name(F.col("first_purchase")).alias("dow"),
    )


def attach_probability(tx: DataFrame, seeds: DataFrame) -> DataFrame:
    """Share of each seed's baskets that also hold product t, for every t bought with it.

    Baskets are counted, not lines, and there is no catalogue join, so
    products missing from the catalogue are targets too.
    """
    basket_items = tx.select("basket_num", "product_num").distinct()
    sb = seed_baskets(tx, seeds)
    seed_totals = sb.groupBy("seed_prod").agg(F.count(F.lit(1)).alias("seed_baskets"))
    both = (
        sb.join(basket_items, "basket_num")
        .filter(F.col("product_num") != F.col("seed_prod"))
        .groupBy("seed_prod", F.col("product_num").alias("target_prod"))
        .agg(F.count(F.lit(1)).alias("both"))
    )
    # seed_totals has one row per seed, bounded by n_seeds.
    return both.join(F.broadcast(seed_totals), "seed_prod").select(
        "seed_prod",
        "target_prod",
        (F.col("both").cast("double") / F.col("seed_baskets").cast("double")).alias("prob_attach"),
    )


def attach_lift(tx: DataFrame, seeds: DataFrame) -> DataFrame:
    """Attachment probability against the target's overall basket share.

    ``target_share`` is the share of all baskets holding the target and
    ``lift`` is ``prob_attach / target_share``: above 1 the seed makes the
    target more likely, so products common everywhere stop topping every
    seed's list. The basket total is one number, gathered to the driver.
    """
    basket_items = tx.select("basket_num", "product_num").distinct()
    total = tx.select("basket_num").distinct().count()
    share = basket_items.groupBy(F.col("product_num").alias("target_prod")).agg(
        (F.count(F.lit(1)).cast("double") / F.lit(float(total))).alias("target_share")
    )
    return attach_probability(tx, seeds).join(share, "target_prod").select(
        "seed_prod",
        "target_prod",
        "prob_attach",
        "target_share",
        (F.col("prob_attach") / F.col("target_share")).alias("lift"),
    )

def top_targets_per_seed(scores: DataFrame, k: int = 10) -> DataFrame:
    """Each seed's ``k`` best targets by prob_attach, ties by target id, with ``rank``.

    ``row_number() <= k`` becomes a partial per-group limit ahead of the
    shuffle, so a seed with very many targets ships only k rows per task.
    """
    w = Window.partitionBy("seed_prod").orderBy(F.desc("prob_attach"), F.asc("target_prod"))
    ranked = scores.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "seed_prod", "target_prod", "prob_attach", F.col("rank").cast("int").alias("rank")
    )


def cross_sell_candidates(seeds: DataFrame) -> DataFrame:
    """Every ordered pair of two different seeds: n(n-1) rows for n seeds.

    The seed list is bounded by ``n_seeds``; it is gathered into one array
    (at most n_seeds entries) and each seed is expanded against it.
    """
    seed_list = seeds.agg(F.collect_list("seed_prod").alias("targets"))
    expanded = seed_list.select(F.explode("targets").alias("seed_prod"), "targets")
    return expanded.select("seed_prod", F.explode("targets").alias("target_prod")).filter(
        F.col("seed_prod") != F.col("target_prod")
    )


def basket_training_set(features: DataFrame) -> DataFrame:
    """Seed-basket rows labelled 1, plus a copy of each labelled 0 with target -1.

    Each row is emitted twice by exploding a two-element label array, so the
    features are computed once rather than once per copy. A ``split`` that the
    features have goes to both copies.
    """
    doubled = features.withColumn("label", F.explode(F.array(F.lit(1), F.lit(0))))
    return doubled.select(
        "seed_prod",
        "basket_num",
        "label",
        F.when(F.col("label") == 0, F.lit(-1).cast("bigint")).otherwise(F.col("target_prod")).alias("target_prod"),
        "basket_spend",
        "basket_items",
        "dow",
        *[c for c in features.columns if c == "split"],
    )

# Reference SQL (DuckDB, over views named after the tables), in the plain
# line-level shape: line self-joins and per-seed subqueries.


BASKET_SUMMARY_SQL = """
SELECT basket_num, sum(spend) AS basket_spend, count(*) AS basket_items,
       min(purchase) AS first_purchase, dayname(min(purchase)) AS dow
FROM transactions GROUP BY basket_num
"""

_SEEDS_SQL = """
seeds AS (SELECT product_num AS seed_prod FROM transactions
          GROUP BY product_num ORDER BY count(*) DESC, product_num LIMIT 40)
"""

SEED_BASKET_FEATURES_SQL = f"""
WITH {_SEEDS_SQL},
seed_baskets AS (SELECT DISTINCT s.seed_prod, t.basket_num
                 FROM transactions t JOIN seeds s ON t.product_num = s.seed_prod)
SELECT sb.seed_prod, sb.basket_num,
       max(CASE WHEN t.product_num <> sb.seed_prod THEN t.product_num END) AS target_prod,
       CAST(sum(t.spend) AS DOUBLE) AS basket_spend, count(*) AS basket_items,
       dayname(min(t.purchase)) AS dow
FROM seed_baskets sb JOIN transactions t ON t.basket_num = sb.basket_num
GROUP BY sb.seed_prod, sb.basket_num
"""

BASKET_TRAINING_SET_SQL = f"""
WITH f AS ({SEED_BASKET_FEATURES_SQL})
SELECT seed_prod, basket_num, 1 AS label, target_prod, basket_spend, basket_items, dow FROM f
UNION ALL
SELECT seed_prod, basket_num, 0 AS label, -1 AS target_prod, basket_spend, basket_items, dow FROM f
"""

ATTACH_PROBABILITY_SQL = f"""
WITH {_SEEDS_SQL},
seed_baskets AS (SELECT DISTINCT s.seed_prod, t.basket_num
                 FROM transactions t JOIN seeds s ON t.product_num = s.seed_prod),
totals AS (SELECT seed_prod, count(*) AS n FROM seed_baskets GROUP BY seed_prod),
items AS (SELECT DISTINCT basket_num, product_num FROM transactions)
SELECT sb.seed_prod, i.product_num AS target_prod, CAST(count(*) AS DOUBLE) / any_value(tt.n) AS prob_attach
FROM seed_baskets sb
JOIN items i ON i.basket_num = sb.basket_num AND i.product_num <> sb.seed_prod
JOIN totals tt ON tt.seed_prod = sb.seed_prod
GROUP BY sb.seed_prod, i.product_num
"""

ATTACH_TOP_TARGETS_SQL = f"""
SELECT * FROM (
  SELECT seed_prod, target_prod, prob_attach,
         CAST(row_number() OVER (PARTITION BY seed_prod ORDER BY prob_attach DESC, target_prod) AS INTEGER) AS rank
  FROM ({ATTACH_PROBABILITY_SQL}))
WHERE rank <= 10
"""

CROSS_SELL_CANDIDATES_SQL = f"""
WITH {_SEEDS_SQL}
SELECT a.seed_prod, b.seed_prod AS target_prod FROM seeds a, seeds b WHERE a.seed_prod <> b.seed_prod
"""

ATTACH_LIFT_SQL = f"""
WITH a AS ({ATTACH_PROBABILITY_SQL}),
share AS (
  SELECT product_num AS target_prod,
         CAST(count(DISTINCT basket_num) AS DOUBLE) / (SELECT count(DISTINCT basket_num) FROM transactions)
           AS target_share
  FROM transactions GROUP BY product_num)
SELECT a.seed_prod, a.target_prod, a.prob_attach, share.target_share, a.prob_attach / share.target_share AS lift
FROM a JOIN share ON a.target_prod = share.target_prod
"""
