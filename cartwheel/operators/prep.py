"""Model preparation: repeatable exact splits, median filling and weekday
one-hot encoding.

Splits rank rows by a seeded 64-bit hash of their key, so membership depends
only on the seed and the key, never on row order or partitioning, and each
stratum holds out exactly ceil(fraction x n) rows. Ranking uses hash-prefix
buckets (see ``ordering``), so even a stratum holding most rows is ranked by
many tasks.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.ordering import exact_medians, prefix_totals

# 65,536 hash-prefix buckets per stratum: only non-empty buckets exist, so a
# small stratum costs nothing extra, and a stratum of 10^10 rows still ranks
# in window partitions of about 150,000 rows.
HASH_BUCKET_BITS = 16


def split_hash(seed: int, key_cols: list[str]) -> Column:
    """A seeded 64-bit hash of the key columns: the pseudo-random sort key."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])


def ceil_fraction(n: Column, fraction: float) -> Column:
    """ceil(fraction x n) computed from the exact ratio (0.2 x 15 is 3, not 4)."""
    frac = Fraction(str(fraction)).limit_denominator(10**9)
    num, den = frac.numerator, frac.denominator
    return F.floor((n * F.lit(num) + F.lit(den - 1)) / F.lit(den))


def stratum_ranks(df: DataFrame, key_cols: list[str], strata: list[str], seed: int) -> DataFrame:
    """Add ``_rank`` (1-based position in seeded hash order within the stratum)
    and ``_stratum_size``. With no strata the whole frame is one stratum and
    its size is counted once on the driver."""
    h = split_hash(seed, key_cols)
    hashed = df.withColumns(
        {"_h": h, "_hb": F.shiftrightunsigned(h, 64 - HASH_BUCKET_BITS), "_one": F.lit(1)}
    )
    ranked = prefix_totals(hashed, strata, "_hb", ["_h", *key_cols], "_one", "_before")
    if strata:
        sizes = hashed.groupBy(*strata).agg(F.count(F.lit(1)).alias("_stratum_size"))
        ranked = ranked.join(sizes, strata)
    else:
        ranked = ranked.withColumn("_stratum_size", F.lit(df.count()))
    return ranked.withColumn("_rank", F.col("_before") + F.lit(1)).drop("_h", "_hb", "_one", "_before")


def split_holdout(
    df: DataFrame, key_cols: list[str], test_fraction: float = 0.2, seed: int = 117, strata: list[str] | None = None
) -> DataFrame:
    """Add ``split``: 'test' for the first ceil(test_fraction x n) rows of each
    stratum in seeded hash order, 'train' for the rest."""
    ranked = stratum_ranks(df, key_cols, list(strata or []), seed)
    n_test = ceil_fraction(F.col("_stratum_size"), test_fraction)
    return ranked.withColumn(
        "split", F.when(F.col("_rank") <= n_test, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_rank", "_stratum_size")


def split_three_way(
    df: DataFrame,
    key_cols: list[str],
    strata: list[str],
    held_fraction: float = 0.4,
    test_share: float = 0.5,
    seed: int = 42,
) -> DataFrame:
    """Add ``split``: per stratum, ceil(held_fraction x n) rows are held out, of
    which ceil(test_share x held) are 'test' and the rest 'calibration'; the
    remaining rows are 'train'."""
    ranked = stratum_ranks(df, key_cols, strata, seed)
    held = ceil_fraction(F.col("_stratum_size"), held_fraction)
    test = ceil_fraction(held, test_share)
    return ranked.withColumn(
        "split",
        F.when(F.col("_rank") <= test, F.lit("test"))
        .when(F.col("_rank") <= held, F.lit("calibration"))
        .otherwise(F.lit("train")),
    ).drop("_rank", "_stratum_size")


def fill_nulls(df: DataFrame, fills: dict[str, float | None], cast: str = "double") -> DataFrame:
    """Cast each column to ``cast`` and replace its NULLs by the fill value.

    A column whose fill value is None keeps its NULLs.
    """
    cols = {}
    for c, v in fills.items():
        col = F.col(c).cast(cast)
        cols[c] = col if v is None else F.coalesce(col, F.lit(v).cast(cast))
    return df.withColumns(cols)


def impute_median(df: DataFrame, cols: list[str], fit_df: DataFrame | None = None) -> tuple[DataFrame, dict]:
    """Fill NULLs of ``cols`` with exact medians learned on ``fit_df`` (default: ``df``)."""
    medians = exact_medians(fit_df if fit_df is not None else df, cols)
    return fill_nulls(df, medians), medians


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = 10000) -> dict[str, float | None]:
    """One-pass approximate medians: rank error at most n / ``accuracy``."""
    row = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in cols]
    ).first()
    return {c: (None if row[c] is None else float(row[c])) for c in cols}


def impute_median_approx(df: DataFrame, cols: list[str], accuracy: int = 10000) -> tuple[DataFrame, dict]:
    """Fill NULLs with approximate medians computed in a single aggregation."""
    medians = approx_medians(df, cols, accuracy)
    return fill_nulls(df, medians), medians


def weekday_categories(df: DataFrame, col: str = "dow") -> list[str]:
    """The distinct non-NULL values of ``col``, ascending by code point.

    The column holds weekday names, so at most seven values come back.
    """
    row = df.agg(F.sort_array(F.collect_set(col)).alias("cats")).first()
    return sorted(row["cats"] or [], key=lambda v: [ord(ch) for ch in v])


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def weekday_columns(categories: list[str], input_col: str = "dow", prefix: str = "dow_is_") -> SQLTransformer:
    """A pipeline stage adding one DOUBLE column per category: 1.0 where the
    row's value is that category, else 0.0; NULL and unseen values give all
    zeros. The categories travel inside the saved stage."""
    cols = ", ".join(
        f"CAST(CASE WHEN {input_col} = {_sql_text(c)} THEN 1.0 ELSE 0.0 END AS DOUBLE) AS {prefix}{i}"
        for i, c in enumerate(categories)
    )
    return SQLTransformer(statement=f"SELECT *{', ' + cols if cols else ''} FROM __THIS__")


def weekday_column_names(categories: list[str], prefix: str = "dow_is_") -> list[str]:
    return [f"{prefix}{i}" for i in range(len(categories))]


def one_hot_weekday(df: DataFrame, input_col: str = "dow") -> DataFrame:
    """Add ``dow_vec`` as ARRAY<DOUBLE> with one entry per weekday seen in ``df``."""
    cats = weekday_categories(df, input_col)
    value = F.col(input_col)
    vec = F.array(*[F.when(value == F.lit(c), F.lit(1.0)).otherwise(F.lit(0.0)) for c in cats])
    return df.withColumn("dow_vec", vec.cast("array<double>"))

# Reference SQL (DuckDB): medians filling the lifetime value frame, and the
# weekday encoding of the cross-sell rows.

ONE_HOT_WEEKDAY_SQL = """
WITH seeds AS (SELECT product_num AS seed_prod FROM transactions
               GROUP BY product_num ORDER BY count(*) DESC, product_num LIMIT 40),
sb AS (SELECT DISTINCT s.seed_prod, t.basket_num FROM transactions t JOIN seeds s ON t.product_num = s.seed_prod),
f AS (SELECT sb.seed_prod, sb.basket_num, dayname(min(t.purchase)) AS dow
      FROM sb JOIN transactions t ON t.basket_num = sb.basket_num GROUP BY sb.seed_prod, sb.basket_num),
c AS (SELECT list(DISTINCT dow ORDER BY dow) AS cats FROM f WHERE dow IS NOT NULL)
SELECT seed_prod, basket_num, dow,
       list_transform(cats, lambda x: CASE WHEN x = dow THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS dow_vec
FROM f, c
"""
