"""Household cohorts by starting month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Active households and spend of every starting month's households in each month since.

    A household's cohort is the month of its first purchase. Months up to the
    table's last one appear even if nobody bought anything in them. Lines are
    summed up per household and month first, so the window that finds the
    cohort meets one household's months, which the calendar bounds.
    """
    month = F.trunc("purchase", "month")
    monthly = tx.groupBy("hshd_num", month.alias("month")).agg(F.sum("spend").alias("spend"))
    cohort = F.min("month").over(Window.partitionBy("hshd_num"))
    cells = (
        monthly.withColumn("cohort", cohort)
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("active"), F.sum("spend").cast("decimal(28,2)").alias("spend"))
    )
    # From here on everything has at most one row per pair of months.
    sizes = cells.filter(F.col("month") == F.col("cohort")).select("cohort", F.col("active").alias("cohort_size"))
    last = tx.agg(F.trunc(F.max("purchase"), "month").alias("last"))
    calendar = sizes.join(last, F.col("cohort") <= F.col("last")).select(
        "cohort", "cohort_size", F.posexplode(F.sequence("cohort", "last", F.expr("interval 1 month"))).alias("months_since", "month")
    )
    active = F.coalesce("active", F.lit(0)).cast("bigint")
    return calendar.join(cells, ["cohort", "month"], "left").select(
        "cohort",
        "months_since",
        "cohort_size",
        active.alias("active"),
        (active / F.col("cohort_size")).alias("retention"),
        "spend",
    )


# Reference SQL (DuckDB, over a view named transactions): the calendar joined to distinct households per month.

COHORT_RETENTION_SQL = """
WITH lines AS (SELECT hshd_num, CAST(date_trunc('month', purchase) AS DATE) AS month, spend FROM transactions),
starts AS (SELECT hshd_num, min(month) AS cohort FROM lines GROUP BY hshd_num),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM starts GROUP BY cohort),
calendar AS (SELECT cohort, cohort_size, k AS months_since, CAST(cohort + to_months(CAST(k AS INTEGER)) AS DATE) AS month
             FROM sizes, range(0, 1200) AS r(k)
             WHERE cohort + to_months(CAST(k AS INTEGER)) <= (SELECT max(month) FROM lines))
SELECT c.cohort, CAST(c.months_since AS INTEGER) AS months_since, c.cohort_size,
       count(DISTINCT l.hshd_num) AS active, count(DISTINCT l.hshd_num) / c.cohort_size AS retention,
       CAST(sum(l.spend) AS DECIMAL(28, 2)) AS spend
FROM calendar c
LEFT JOIN (SELECT s.cohort, l.* FROM lines l JOIN starts s ON s.hshd_num = l.hshd_num) l
  ON l.cohort = c.cohort AND l.month = c.month
GROUP BY c.cohort, c.months_since, c.cohort_size
"""
