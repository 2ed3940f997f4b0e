"""Running aggregates over arriving purchase lines: weekly spend and each
household's spend, basket count and last purchase.

Both are stateful streaming aggregations without a watermark: a late line
updates its own week or household whenever it arrives and nothing is
dropped for lateness. State is one row per week, or per household plus one
key per (household, basket) seen; the household job writes only the
households a batch changed; the distinct basket count comes from
deduplicating (household, basket) pairs across batches, so a basket whose
lines arrive in several batches counts once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.columns import period_label, spend_as_double
from cartwheel.sources import store
from cartwheel.streaming.sources import latest_rows, write_latest_rows, write_versions


def weekly_spend_totals(lines: DataFrame) -> DataFrame:
    """Streaming total spend per stored (year, week_num)."""
    return lines.groupBy("year", "week_num").agg(F.sum("spend").alias("total"))


def household_state(lines: DataFrame) -> DataFrame:
    """Streaming per-household spend, distinct baskets and last purchase.

    Every line contributes its spend and date; the first line of each
    (household, basket) seen also contributes one basket.
    """
    spend = lines.select("hshd_num", "spend", "purchase", F.lit(0).alias("new_basket"))
    first_lines = lines.dropDuplicates(["hshd_num", "basket_num"]).select(
        "hshd_num",
        F.lit(None).cast("decimal(18,2)").alias("spend"),
        F.lit(None).cast("date").alias("purchase"),
        F.lit(1).alias("new_basket"),
    )
    return (
        spend.unionByName(first_lines)
        .groupBy("hshd_num")
        .agg(
            F.sum("spend").alias("tot_spend"),
            F.sum("new_basket").alias("tot_baskets"),
            F.max("purchase").alias("last_date"),
        )
    )


def start_weekly_spend(lines: DataFrame, state_dir: str, available_now: bool = True) -> StreamingQuery:
    return write_versions(
        weekly_spend_totals(lines), os.path.join(state_dir, "result"), os.path.join(state_dir, "checkpoint"),
        available_now=available_now,
    )


def start_household_state(
    lines: DataFrame, state_dir: str, available_now: bool = True, compact_every: int = 10
) -> StreamingQuery:
    """Each batch stores only the households it changed (``update`` mode)."""
    return write_latest_rows(household_state(lines), state_dir, ["hshd_num"], available_now, compact_every)


def read_weekly_spend(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current weekly spend table: ``period, total`` in calendar order."""
    current = store.read_current(spark, os.path.join(state_dir, "result"))
    if current is None:
        return spark.createDataFrame([], "period string, total decimal(28,2)")
    return current.orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("week_num")).select(
        period_label(F.col("year"), F.col("week_num")).alias("period"), "total"
    )


def read_household_state(spark: SparkSession, state_dir: str) -> DataFrame:
    current = latest_rows(
        spark, os.path.join(state_dir, "snapshots"), os.path.join(state_dir, "updates"), ["hshd_num"]
    )
    if current is None:
        return spark.createDataFrame([], "hshd_num bigint, tot_spend double, tot_baskets bigint, last_date date")
    return current.select(
        "hshd_num",
        spend_as_double(F.col("tot_spend")).alias("tot_spend"),
        F.col("tot_baskets").cast("bigint").alias("tot_baskets"),
        "last_date",
    )
