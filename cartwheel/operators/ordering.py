"""Order statistics that stay distributed: running totals in a sort order,
exact medians and exact ranks.

A window ordered over a whole group runs in one task per group, and a global
one in a single task. These operators avoid that with two levels: rows are
put in ordered buckets (hash-prefix buckets for pseudo-random orders,
approximate-quantile buckets for value orders), a small table of bucket
totals gives each bucket its offset, and a window over (group, bucket) does
the rest. Each window partition then holds about 1/``buckets`` of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import reliable_checkpoint

DEFAULT_BUCKETS = 256


def prefix_totals(
    df: DataFrame,
    by: list[str],
    bucket: str,
    order: list[str | Column],
    weight: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the rows of the same ``by`` group
    that come strictly before the row in (``bucket``, ``order``) order.

    ``bucket`` must agree with ``order``: every row of a lower bucket sorts
    before every row of a higher one. Rows should be unique in ``order``
    within a group, otherwise ties get an arbitrary but consistent split.
    """
    grp = [*by, bucket]
    totals = df.groupBy(*grp).agg(F.sum(weight).alias("_bucket_total"))
    before_bucket = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *grp, F.coalesce(F.sum("_bucket_total").over(before_bucket), F.lit(0)).alias("_bucket_offset")
    )
    before_row = Window.partitionBy(*grp).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local_before", F.coalesce(F.sum(weight).over(before_row), F.lit(0)))
    return (
        local.join(offsets, grp)
        .withColumn(name, F.col("_bucket_offset") + F.col("_local_before"))
        .drop("_bucket_offset", "_local_before")
    )


def quantile_bucket(df: DataFrame, by: list[str], col: str, buckets: int = DEFAULT_BUCKETS, name: str = "_bucket") -> DataFrame:
    """Add ``name``: the index of ``col``'s approximate-quantile bucket within its group.

    Cut points come from ``percentile_approx`` (one small sketch per group);
    the bucket is the number of cut points below the value, so it never
    decreases as the value grows and equal values share a bucket.
    """
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = df.groupBy(*by).agg(F.percentile_approx(col, fractions, 10 * buckets).alias("_cuts"))
    value = F.col(col)
    bucket_expr = F.size(F.filter(F.col("_cuts"), lambda c: c < value))
    if by:
        # Cut points are approximate: fixed once so every use sees the same.
        return df.join(reliable_checkpoint(cuts), by).withColumn(name, bucket_expr).drop("_cuts")
    # Without groups there is one sketch: its cut points (buckets - 1 values)
    # come back to the driver and enter the plan as a literal array.
    row = cuts.first()
    points = [] if row is None or row["_cuts"] is None else list(row["_cuts"])
    if not points:
        return df.withColumn(name, F.lit(0))
    literal = F.array(*[F.lit(p) for p in points])
    return df.withColumn(name, F.size(F.filter(literal, lambda c: c < value)))


def exact_median(df: DataFrame, col: str, by: list[str] | None = None, buckets: int = DEFAULT_BUCKETS) -> list:
    """Exact median of ``col`` per ``by`` group, gathered as rows of
    (``by``..., ``median``) with the median as DOUBLE.

    NULLs are ignored; an even count gives the mean of the two middle values;
    a group with no value has no row. Values are first counted per distinct
    value (kept in memory for the few passes that follow), then ranked with
    bucketed running totals, so no task holds a whole group. Only one row per
    group comes back to the driver.
    """
    by = list(by or [])
    vals = df.select(*by, F.col(col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    counted = vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_n")).persist()
    try:
        fractions = [i / buckets for i in range(1, buckets)]
        stats = counted.groupBy(*by).agg(
            F.sum("_n").alias("_size"),
            F.percentile_approx("_v", fractions, 10 * buckets).alias("_cuts"),
        )
        if by:
            # Cut points are approximate: fixed once so every use sees the same.
            sized = counted.join(reliable_checkpoint(stats), by)
        else:
            row = stats.first()
            if row is None or row["_size"] is None:
                return []
            sized = counted.withColumns(
                {"_size": F.lit(row["_size"]), "_cuts": F.array(*[F.lit(p) for p in row["_cuts"]])}
            )
        value = F.col("_v")
        bucketed = sized.withColumn("_bucket", F.size(F.filter(F.col("_cuts"), lambda c: c < value))).drop("_cuts")
        ranked = prefix_totals(bucketed, by, "_bucket", ["_v"], "_n", "_before")
        lo_rank = F.floor((F.col("_size") + 1) / 2)
        hi_rank = F.floor(F.col("_size") / 2) + 1

        def covers(rank: Column) -> Column:
            return (F.col("_before") < rank) & (rank <= F.col("_before") + F.col("_n"))

        picked = ranked.filter(covers(lo_rank) | covers(hi_rank)).select(
            *by,
            F.when(covers(lo_rank), F.col("_v")).alias("_lo"),
            F.when(covers(hi_rank), F.col("_v")).alias("_hi"),
        )
        return picked.groupBy(*by).agg(((F.max("_lo") + F.max("_hi")) / 2).alias("median")).collect()
    finally:
        counted.unpersist()


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact median of each column over the whole frame, gathered to the driver.

    The columns are stacked into (column name, value) rows and their medians
    found together as one grouped median, so the frame is read once however
    many columns there are. A column without values maps to None.
    """
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_value")) for c in cols])
        ).alias("_cell")
    ).select("_cell._col", "_cell._value")
    found = {r["_col"]: float(r["median"]) for r in exact_median(stacked, "_value", by=["_col"])}
    return {c: found.get(c) for c in cols}
