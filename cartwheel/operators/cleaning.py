"""The cleaned purchase table: every line once, with tidy text and one set of attributes per id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel import schemas

PRODUCT_ATTRIBUTES = [f.name for f in schemas.PRODUCTS.fields[1:]]
HOUSEHOLD_ATTRIBUTES = [f.name for f in schemas.HOUSEHOLDS.fields[1:]]


def tidy(text: Column) -> Column:
    """Upper case without outer spaces; NULL for empty text and for NULL written as text."""
    clean = F.upper(F.trim(text))
    return F.when(~clean.isin("", "NULL"), clean)


def single_attributes(table: DataFrame, key: str, attributes: list[str], known: str) -> DataFrame:
    """One row per id: of each attribute the smallest tidy value among the id's rows, and ``known``, which is true."""
    merged = table.groupBy(key).agg(*[F.min(tidy(F.col(c))).alias(c) for c in attributes])
    return merged.withColumn(known, F.lit(True))


def clean_purchase_lines(tx: DataFrame, products: DataFrame, households: DataFrame) -> DataFrame:
    """Every purchase line with the attributes of its product and household.

    No line is dropped or multiplied. ``known_product`` and ``known_household``
    tell whether the id is listed at all. A missing year or week comes from the
    purchase date.
    """
    lines = tx.withColumns(
        {
            "store_r": tidy(F.col("store_r")),
            "year": F.coalesce("year", F.year("purchase")),
            "week_num": F.coalesce("week_num", F.floor((F.dayofyear("purchase") - 1) / 7).cast("int") + 1),
        }
    )
    return (
        lines.join(single_attributes(products, "product_num", PRODUCT_ATTRIBUTES, "known_product"), "product_num", "left")
        .join(single_attributes(households, "hshd_num", HOUSEHOLD_ATTRIBUTES, "known_household"), "hshd_num", "left")
        .select(
            *[f.name for f in schemas.TRANSACTIONS.fields],
            F.coalesce("known_product", F.lit(False)).alias("known_product"),
            *PRODUCT_ATTRIBUTES,
            F.coalesce("known_household", F.lit(False)).alias("known_household"),
            *HOUSEHOLD_ATTRIBUTES,
        )
    )


# Reference SQL (DuckDB): attributes looked up line by line.


def _tidy_sql(column: str) -> str:
    return f"CASE WHEN upper(trim({column})) NOT IN ('', 'NULL') THEN upper(trim({column})) END"


def _lookup_sql(column: str, table: str, key: str) -> str:
    return f"(SELECT min({_tidy_sql(f'x.{column}')}) FROM {table} x WHERE x.{key} = t.{key}) AS {column}"


CLEAN_PURCHASE_LINES_SQL = f"""
SELECT hshd_num, basket_num, purchase, product_num, spend, units, {_tidy_sql('store_r')} AS store_r,
       coalesce(week_num, (dayofyear(purchase) - 1) // 7 + 1) AS week_num, coalesce(year, year(purchase)) AS year,
       product_num IN (SELECT product_num FROM products) AS known_product,
       {', '.join(_lookup_sql(c, 'products', 'product_num') for c in PRODUCT_ATTRIBUTES)},
       hshd_num IN (SELECT hshd_num FROM households) AS known_household,
       {', '.join(_lookup_sql(c, 'households', 'hshd_num') for c in HOUSEHOLD_ATTRIBUTES)}
FROM transactions t
"""
