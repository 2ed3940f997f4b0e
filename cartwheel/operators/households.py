"""Per-household training frames for the churn and lifetime value models.

Each frame is built in two aggregation levels: lines are first reduced per
(household, basket), then per household. The first level spreads a very
active household over many tasks (its baskets hash apart) and turns the
distinct basket count into a plain count; both levels aggregate partially
before their shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import as_date, spend_as_double


def churn_features(tx: DataFrame, as_of: str | dt.date = "2020-08-15", inactive_days: int = 56) -> DataFrame:
    """Spend, baskets, last purchase and recency per household; churn if recency > inactive_days.

    The label is a function of ``recency_days``, which is also a feature, so
    a model trained on this frame learns the rule back (its test AUC is near
    1). ``churn_features_forward`` is the frame whose label is in the future.
    """
    per_basket = tx.groupBy("hshd_num", "basket_num").agg(
        F.sum("spend").alias("spend"), F.max("purchase").alias("last")
    )
    per_hh = per_basket.groupBy("hshd_num").agg(
        F.sum("spend").alias("tot_spend"),
        F.count(F.lit(1)).alias("tot_baskets"),
        F.max("last").alias("last_date"),
    )
    recency = F.datediff(as_date(as_of), F.col("last_date"))
    return per_hh.select(
        "hshd_num",
        spend_as_double(F.col("tot_spend")).alias("tot_spend"),
        "tot_baskets",
        "last_date",
        recency.alias("recency_days"),
        F.when(recency > F.lit(inactive_days), F.lit(1)).otherwise(F.lit(0)).alias("churn"),
    )


def churn_features_forward(
    tx: DataFrame, as_of: str | dt.date = "2020-08-15", inactive_days: int = 56
) -> DataFrame:
    """Churn frame whose label lies in the future of its features.

    With anchor = as_of - inactive_days: features come from lines before the
    anchor; churn is 1 when the household has no line from the anchor to
    as_of inclusive. Lines after as_of are ignored; households without a line
    before the anchor have no row.
    """
    anchor = F.date_sub(as_date(as_of), inactive_days)
    before = F.col("purchase") < anchor
    window = (F.col("purchase") >= anchor) & (F.col("purchase") <= as_date(as_of))
    per_basket = tx.groupBy("hshd_num", "basket_num").agg(
        F.sum(F.when(before, F.col("spend"))).alias("spend"),
        F.max(F.when(before, F.col("purchase"))).alias("last"),
        F.max(F.when(window, F.lit(1)).otherwise(F.lit(0))).alias("active"),
    )
    per_hh = per_basket.groupBy("hshd_num").agg(
        F.sum("spend").alias("tot_spend"),
        F.count("last").alias("tot_baskets"),
        F.max("last").alias("last_date"),
        F.max("active").alias("active"),
    )
    return per_hh.filter(F.col("last_date").isNotNull()).select(
        "hshd_num",
        spend_as_double(F.col("tot_spend")).alias("tot_spend"),
        "tot_baskets",
        "last_date",
        F.datediff(anchor, F.col("last_date")).alias("recency_days"),
        (F.lit(1) - F.col("active")).cast("int").alias("churn"),
    )


def clv_features(tx: DataFrame, cutoff: str | dt.date = "2019-08-17") -> DataFrame:
    """History before ``cutoff`` and spend from ``cutoff`` on, per household.

    The cutoff day counts as future. Households without later spend are
    dropped; households new since the cutoff stay, with NULL history and
    zero baskets.
    """
    before = F.col("purchase") < as_date(cutoff)
    per_basket = tx.groupBy("hshd_num", "basket_num").agg(
        F.sum(F.when(before, F.col("spend"))).alias("hist"),
        F.max(F.when(before, F.col("purchase"))).alias("last"),
        F.sum(F.when(~before, F.col("spend"))).alias("future"),
    )
    per_hh = per_basket.groupBy("hshd_num").agg(
        F.sum("hist").alias("hist_spend"),
        F.count("last").alias("hist_baskets"),
        F.max("last").alias("last_purchase"),
        F.sum("future").alias("future_spend"),
    )
    return per_hh.filter(F.col("future_spend").isNotNull()).select(
        "hshd_num",
        spend_as_double(F.col("hist_spend")).alias("hist_spend"),
        "hist_baskets",
        "last_purchase",
        spend_as_double(F.col("future_spend")).alias("future_spend"),
        F.datediff(as_date(cutoff), F.col("last_purchase")).alias("recency_days"),
    )


def churn_by_segment(churn: DataFrame, households: DataFrame, attribute: str = "income_range") -> DataFrame:
    """Churn rate per household profile segment.

    Profiles are taken as stored; exact duplicate profile rows count once,
    and a household listed with two different profiles counts in both
    segments. Households without a profile form the NULL segment. The
    profile table joins once per household, so the join is keyed on the
    household id and never grows beyond the profile duplicates.
    """
    profiles = households.select("hshd_num", F.col(attribute).alias("segment")).distinct()
    joined = churn.select("hshd_num", "churn").join(profiles, "hshd_num", "left")
    agg = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("households"),
        F.sum("churn").cast("bigint").alias("churned"),
    )
    return agg.select(
        "segment", "households", "churned", (F.col("churned") / F.col("households")).alias("churn_rate")
    ).orderBy(F.asc_nulls_first("segment"))

def household_visit_rhythm(tx: DataFrame) -> DataFrame:
    """Per household: baskets, active days, first and last day, and the mean
    and longest gap in days between consecutive active days (NULL with a
    single active day).

    Lines are reduced to distinct (household, day) first; the window that
    finds each day's predecessor then runs over one household's active days,
    which the calendar bounds (about 730 for two years) however many lines
    the household has.
    """
    days = tx.select("hshd_num", "purchase").distinct()
    w = Window.partitionBy("hshd_num").orderBy("purchase")
    gaps = days.withColumn("gap", F.datediff(F.col("purchase"), F.lag("purchase").over(w)))
    per_day = gaps.groupBy("hshd_num").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.min("purchase").alias("first_day"),
        F.max("purchase").alias("last_day"),
        F.max("gap").alias("max_gap_days"),
    )
    baskets_per = tx.groupBy("hshd_num", "basket_num").agg(F.lit(1).alias("_one")).groupBy("hshd_num").agg(
        F.count(F.lit(1)).alias("baskets")
    )
    span = F.datediff(F.col("last_day"), F.col("first_day"))
    return per_day.join(baskets_per, "hshd_num").select(
        "hshd_num",
        "baskets",
        "active_days",
        "first_day",
        "last_day",
        F.when(F.col("active_days") > 1, span / (F.col("active_days") - 1)).alias("mean_gap_days"),
        F.col("max_gap_days").cast("int").alias("max_gap_days"),
    )

def churn_features_forward_rhythm(
    tx: DataFrame, as_of: str | dt.date = "2020-08-15", inactive_days: int = 56
) -> DataFrame:
    """The forward churn frame with visit-rhythm columns computed from the
    same lines before the anchor, so no feature sees the label window."""
    anchor = F.date_sub(as_date(as_of), inactive_days)
    rhythm = household_visit_rhythm(tx.filter(F.col("purchase") < anchor)).select(
        "hshd_num", "active_days", "mean_gap_days", "max_gap_days"
    )
    return churn_features_forward(tx, as_of, inactive_days).join(rhythm, "hshd_num")

# Reference SQL (DuckDB, over a view named transactions), using distinct
# counts and conditional aggregates directly on the lines.

CHURN_FEATURES_FORWARD_SQL = """
SELECT hshd_num,
       CAST(sum(spend) FILTER (WHERE purchase < DATE '2020-06-20') AS DOUBLE) AS tot_spend,
       count(DISTINCT basket_num) FILTER (WHERE purchase < DATE '2020-06-20') AS tot_baskets,
       max(purchase) FILTER (WHERE purchase < DATE '2020-06-20') AS last_date,
       CAST(date_diff('day', max(purchase) FILTER (WHERE purchase < DATE '2020-06-20'), DATE '2020-06-20') AS INTEGER)
         AS recency_days,
       CASE WHEN count(*) FILTER (WHERE purchase >= DATE '2020-06-20' AND purchase <= DATE '2020-08-15') > 0
            THEN 0 ELSE 1 END AS churn
FROM transactions GROUP BY hshd_num
HAVING count(*) FILTER (WHERE purchase < DATE '2020-06-20') > 0
"""

HOUSEHOLD_LAST_PURCHASE_SQL = """
SELECT hshd_num, CAST(sum(spend) AS DOUBLE) AS tot_spend, count(DISTINCT basket_num) AS tot_baskets,
       max(purchase) AS last_date
FROM transactions GROUP BY hshd_num
"""

HOUSEHOLD_VISIT_RHYTHM_SQL = """
WITH d AS (SELECT DISTINCT hshd_num, purchase FROM transactions),
g AS (SELECT hshd_num, purchase,
             date_diff('day', lag(purchase) OVER (PARTITION BY hshd_num ORDER BY purchase), purchase) AS gap
      FROM d),
b AS (SELECT hshd_num, count(DISTINCT basket_num) AS baskets FROM transactions GROUP BY hshd_num)
SELECT g.hshd_num, any_value(b.baskets) AS baskets, count(*) AS active_days, min(purchase) AS first_day,
       max(purchase) AS last_day,
       CASE WHEN count(*) > 1 THEN date_diff('day', min(purchase), max(purchase)) / (count(*) - 1) END
         AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g JOIN b ON g.hshd_num = b.hshd_num
GROUP BY g.hshd_num
"""
