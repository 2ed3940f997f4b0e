"""Table schemas.

The three source tables hold purchase lines, the product catalogue and the
household profiles; the three score tables are what the model jobs publish.
Column order here is the column order of every table the library writes.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRANSACTIONS = T.StructType(
    [
        T.StructField("hshd_num", T.LongType()),
        T.StructField("basket_num", T.LongType()),
        T.StructField("purchase", T.DateType()),
        T.StructField("product_num", T.LongType()),
        T.StructField("spend", T.DecimalType(18, 2)),
        T.StructField("units", T.IntegerType()),
        T.StructField("store_r", T.StringType()),
        T.StructField("week_num", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_num", T.LongType()),
        T.StructField("department", T.StringType()),
        T.StructField("commodity", T.StringType()),
    ]
)

HOUSEHOLDS = T.StructType(
    [
        T.StructField("hshd_num", T.LongType()),
        T.StructField("l", T.StringType()),
        T.StructField("age_range", T.StringType()),
        T.StructField("marital", T.StringType()),
        T.StructField("income_range", T.StringType()),
        T.StructField("homeowner", T.StringType()),
        T.StructField("hshd_composition", T.StringType()),
        T.StructField("hh_size", T.StringType()),
        T.StructField("children", T.StringType()),
    ]
)

UPLOAD_LINES = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("target", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

CLV_SCORES = T.StructType(
    [
        T.StructField("hshd_num", T.LongType()),
        T.StructField("clv_pred", T.DecimalType(19, 4)),
    ]
)

CHURN_SCORES = T.StructType(
    [
        T.StructField("hshd_num", T.LongType()),
        T.StructField("churn_prob", T.DoubleType()),
    ]
)

CROSS_SELL = T.StructType(
    [
        T.StructField("seed_prod", T.LongType()),
        T.StructField("target_prod", T.LongType()),
        T.StructField("prob_attach", T.DoubleType()),
    ]
)

# The tables a CSV upload may reload, each with its key: the first column.
RELOADABLE = {
    "transactions": TRANSACTIONS,
    "products": PRODUCTS,
    "households": HOUSEHOLDS,
}
