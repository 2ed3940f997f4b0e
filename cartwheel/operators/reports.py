"""Reports over purchase lines: lookups, weekly and department spend, product
popularity and load checks.

Joins to ``products`` and ``households`` are inner joins keyed on the id, so a
line whose product or household is missing drops out and a dimension row
listed twice multiplies the line. The product catalogue is bounded (it stops
growing at about 60,000 rows), so Spark's size-checked broadcast join handles
it; aggregations reduce the fact table per product before that join wherever
the result allows, so the join sees one row per product instead of per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import period_label


def search_order() -> list:
    """Order of the search page: newest purchase first, then a full tie-break
    so that the first ``limit`` rows are always the same rows."""
    return [
        F.desc("purchase"),
        F.asc_nulls_first("basket_num"),
        F.asc_nulls_first("product_num"),
        F.asc_nulls_first("department"),
        F.asc_nulls_first("commodity"),
    ]


def household_search(tx: DataFrame, products: DataFrame, hshd: int = 10, limit: int = 100) -> DataFrame:
    """Latest ``limit`` purchase lines of one household with department and commodity."""
    lines = tx.filter(F.col("hshd_num") == F.lit(hshd)).select(
        "hshd_num", "basket_num", "purchase", "product_num"
    )
    joined = lines.join(products.select("product_num", "department", "commodity"), "product_num")
    return joined.orderBy(*search_order()).limit(limit).select(
        "hshd_num", "basket_num", "purchase", "product_num", "department", "commodity"
    )


def household_recent_lines(tx: DataFrame, products: DataFrame, limit: int = 100) -> DataFrame:
    """The search result of every household at once, with each row's 1-based rank.

    ``row_number() <= limit`` over a per-household window lets Spark place a
    partial group limit before the shuffle, so a very active household ships
    at most ``limit`` rows per task rather than all of its lines.
    """
    joined = tx.select("hshd_num", "basket_num", "purchase", "product_num").join(
        products.select("product_num", "department", "commodity"), "product_num"
    )
    w = Window.partitionBy("hshd_num").orderBy(*search_order())
    ranked = joined.withColumn("line_rank", F.row_number().over(w))
    return ranked.filter(F.col("line_rank") <= limit).select(
        "hshd_num",
        F.col("line_rank").cast("int").alias("line_rank"),
        "basket_num",
        "purchase",
        "product_num",
        "department",
        "commodity",
    )


def household_detail(
    tx: DataFrame, products: DataFrame, households: DataFrame, hshd: int = 10
) -> DataFrame:
    """Every line of one household with product and profile columns, sample-page order."""
    lines = tx.filter(F.col("hshd_num") == F.lit(hshd))
    profile = households.filter(F.col("hshd_num") == F.lit(hshd))
    joined = lines.join(products, "product_num").join(profile, "hshd_num")
    out = joined.select(
        "hshd_num",
        "basket_num",
        F.col("purchase").alias("date"),
        "product_num",
        "department",
        "commodity",
        "spend",
        "units",
        "store_r",
        "week_num",
        "year",
        "l",
        "age_range",
        "marital",
        "income_range",
        "homeowner",
        "hshd_composition",
        "hh_size",
        "children",
    )
    # The page's order, then every remaining column, so that lines equal in
    # the page's keys still come out in one fixed order.
    return out.orderBy(*[F.asc_nulls_first(c) for c in out.columns])


def weekly_spend(tx: DataFrame) -> DataFrame:
    """Total spend per stored (year, week_num), labelled ``YYYY-WW``, in calendar order."""
    agg = tx.groupBy("year", "week_num").agg(F.sum("spend").alias("total"))
    return agg.orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("week_num")).select(
        period_label(F.col("year"), F.col("week_num")).alias("period"), "total"
    )


def department_spend(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Total spend per department as stored (case and spaces kept, NULL a group).

    Lines are summed per product first (a partial aggregate that shrinks the
    fact table to one row per product); joining those sums to the product
    rows then counts a product listed twice twice, exactly as a line-level
    join would.
    """
    per_product = tx.groupBy("product_num").agg(F.sum("spend").alias("spend"))
    joined = per_product.join(products.select("product_num", "department"), "product_num")
    # Summing twice widens the decimal; the total is the same exact value a
    # single sum of the lines gives, so it goes back to that type.
    return joined.groupBy("department").agg(F.sum("spend").cast("decimal(28,2)").alias("total"))


def top_departments(tx: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` departments with the highest spend; NULL totals last, ties by name."""
    return (
        department_spend(tx, products)
        .orderBy(F.desc_nulls_last("total"), F.asc_nulls_first("department"))
        .limit(k)
        .select("department", "total")
    )


def department_weekly_spend(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Spend per department and stored (year, week_num), labelled ``YYYY-WW``.

    Lines are summed per (product, year, week) before the catalogue join, so
    the join sees one row per product-week; departments group exactly as
    stored. Ordered by year, week, then department, NULLs first.
    """
    per_product = tx.groupBy("product_num", "year", "week_num").agg(F.sum("spend").alias("spend"))
    joined = per_product.join(products.select("product_num", "department"), "product_num")
    agg = joined.groupBy("department", "year", "week_num").agg(F.sum("spend").cast("decimal(28,2)").alias("total"))
    return agg.orderBy(
        F.asc_nulls_first("year"), F.asc_nulls_first("week_num"), F.asc_nulls_first("department")
    ).select("department", period_label(F.col("year"), F.col("week_num")).alias("period"), "total")

def refunds_and_coupons(tx: DataFrame) -> DataFrame:
    """Refund lines (units -1) and coupon lines (units 0) per household and
    stored week, with their spend, for weeks that have any.

    Both carry negative spend, so separating them from purchases tells
    returns apart from discounts in the spend reports. One partial
    aggregation over the lines.
    """
    refund = F.col("units") == -1
    coupon = F.col("units") == 0
    agg = tx.filter(refund | coupon).groupBy("hshd_num", "year", "week_num").agg(
        F.count(F.when(refund, F.lit(1))).alias("refund_lines"),
        F.sum(F.when(refund, F.col("spend"))).alias("refund_spend"),
        F.count(F.when(coupon, F.lit(1))).alias("coupon_lines"),
        F.sum(F.when(coupon, F.col("spend"))).alias("coupon_spend"),
    )
    return agg.select(
        "hshd_num",
        period_label(F.col("year"), F.col("week_num")).alias("period"),
        "refund_lines",
        "refund_spend",
        "coupon_lines",
        "coupon_spend",
    )

def product_line_counts(tx: DataFrame) -> DataFrame:
    """Number of purchase lines per product, repeated lines counted each time."""
    return tx.groupBy("product_num").agg(F.count(F.lit(1)).alias("line_count"))


def top_products(tx: DataFrame, k: int = 40) -> DataFrame:
    """The ``k`` products on the most lines, ties by product id: the cross-sell seeds."""
    return (
        product_line_counts(tx)
        .orderBy(F.desc("line_count"), F.asc_nulls_first("product_num"))
        .limit(k)
        .select("product_num", "line_count")
    )


def transactions_summary(tx: DataFrame) -> DataFrame:
    """One row of load-check figures over the whole purchase table."""
    return tx.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("basket_num").alias("baskets"),
        F.count_distinct("hshd_num").alias("households"),
        F.count_distinct("product_num").alias("products"),
        F.sum("spend").alias("total_spend"),
        F.count(F.when(F.col("spend").isNull(), F.lit(1))).alias("null_spend"),
        F.min("purchase").alias("first_purchase"),
        F.max("purchase").alias("last_purchase"),
    )


# Reference SQL (DuckDB, over views named after the tables) stating what each
# report returns, written in the plain line-level shape so that it checks the
# aggregate-before-join plans above independently.

HOUSEHOLD_SEARCH_SQL = """
SELECT t.hshd_num, t.basket_num, t.purchase, t.product_num, p.department, p.commodity
FROM transactions t JOIN products p ON t.product_num = p.product_num
WHERE t.hshd_num = 10
ORDER BY t.purchase DESC, t.basket_num NULLS FIRST, t.product_num NULLS FIRST,
         p.department NULLS FIRST, p.commodity NULLS FIRST
LIMIT 100
"""

HOUSEHOLD_RECENT_LINES_SQL = """
SELECT * FROM (
  SELECT t.hshd_num,
         CAST(row_number() OVER (PARTITION BY t.hshd_num ORDER BY t.purchase DESC, t.basket_num NULLS FIRST,
              t.product_num NULLS FIRST, p.department NULLS FIRST, p.commodity NULLS FIRST) AS INTEGER) AS line_rank,
         t.basket_num, t.purchase, t.product_num, p.department, p.commodity
  FROM transactions t JOIN products p ON t.product_num = p.product_num)
WHERE line_rank <= 100
"""

HOUSEHOLD_DETAIL_SQL = """
SELECT t.hshd_num, t.basket_num, t.purchase AS date, t.product_num, p.department, p.commodity,
       t.spend, t.units, t.store_r, t.week_num, t.year,
       h.l, h.age_range, h.marital, h.income_range, h.homeowner, h.hshd_composition, h.hh_size, h.children
FROM transactions t
JOIN products p ON t.product_num = p.product_num
JOIN households h ON t.hshd_num = h.hshd_num
WHERE t.hshd_num = 10
ORDER BY ALL NULLS FIRST
"""

WEEKLY_SPEND_SQL = """
SELECT concat(coalesce(CAST(year AS VARCHAR), ''), '-',
              coalesce(right('0' || CAST(week_num AS VARCHAR), 2), '')) AS period,
       sum(spend) AS total
FROM transactions
GROUP BY year, week_num
ORDER BY year NULLS FIRST, week_num NULLS FIRST
"""

TOP_DEPARTMENTS_SQL = """
SELECT p.department, sum(t.spend) AS total
FROM transactions t JOIN products p ON t.product_num = p.product_num
GROUP BY p.department
ORDER BY total DESC NULLS LAST, p.department ASC NULLS FIRST
LIMIT 10
"""

TOP_PRODUCTS_SQL = """
SELECT product_num, count(*) AS line_count
FROM transactions GROUP BY product_num
ORDER BY line_count DESC, product_num
LIMIT 40
"""

TRANSACTIONS_SUMMARY_SQL = """
SELECT count(*) AS lines, count(DISTINCT basket_num) AS baskets, count(DISTINCT hshd_num) AS households,
       count(DISTINCT product_num) AS products, sum(spend) AS total_spend,
       count(*) FILTER (WHERE spend IS NULL) AS null_spend,
       min(purchase) AS first_purchase, max(purchase) AS last_purchase
FROM transactions
"""

DEPARTMENT_WEEKLY_SPEND_SQL = """
SELECT p.department,
       concat(coalesce(CAST(t.year AS VARCHAR), ''), '-',
              coalesce(right('0' || CAST(t.week_num AS VARCHAR), 2), '')) AS period,
       sum(t.spend) AS total
FROM transactions t JOIN products p ON t.product_num = p.product_num
GROUP BY p.department, t.year, t.week_num
ORDER BY t.year NULLS FIRST, t.week_num NULLS FIRST, p.department NULLS FIRST
"""

REFUNDS_AND_COUPONS_SQL = """
SELECT hshd_num,
       concat(coalesce(CAST(year AS VARCHAR), ''), '-',
              coalesce(right('0' || CAST(week_num AS VARCHAR), 2), '')) AS period,
       count(*) FILTER (WHERE units = -1) AS refund_lines,
       sum(spend) FILTER (WHERE units = -1) AS refund_spend,
       count(*) FILTER (WHERE units = 0) AS coupon_lines,
       sum(spend) FILTER (WHERE units = 0) AS coupon_spend
FROM transactions
WHERE units IN (-1, 0)
GROUP BY hshd_num, year, week_num
"""
