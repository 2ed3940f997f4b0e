import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from cartwheel import schemas


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cartwheel-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="cartwheel-test-ck-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cartwheel-test-")


def d(s):
    return dt.date.fromisoformat(s)


# A small hand-made purchase history: repeated lines, an unknown product
# (999), a refund, a NULL spend, and dates on both sides of the churn and
# lifetime value boundaries (as of 2020-08-15, cutoff 2019-08-17).
TX_ROWS = [
    (10, 1, d("2019-08-16"), 100, Decimal("2.50"), 1, "EAST", 33, 2019),
    (10, 1, d("2019-08-16"), 100, Decimal("2.50"), 1, "EAST", 33, 2019),
    (10, 1, d("2019-08-16"), 200, Decimal("4.00"), 2, "EAST", 33, 2019),
    (10, 2, d("2019-08-17"), 100, Decimal("3.00"), 1, "EAST", 33, 2019),
    (10, 2, d("2019-08-17"), 300, Decimal("7.00"), 1, "EAST", 33, 2019),
    (10, 3, d("2020-06-20"), 100, Decimal("1.00"), 1, "EAST", 25, 2020),
    (20, 4, d("2020-06-19"), 200, Decimal("5.00"), 1, "WEST", 25, 2020),
    (20, 4, d("2020-06-19"), 300, Decimal("6.00"), 1, "WEST", 25, 2020),
    (30, 5, d("2019-01-05"), 100, Decimal("8.00"), 1, "WEST", 1, 2019),
    (30, 5, d("2019-01-05"), 999, Decimal("9.00"), 1, "WEST", 1, 2019),
    (40, 6, d("2020-08-15"), 400, Decimal("-2.00"), -1, "SOUTH", 33, 2020),
    (50, 7, d("2020-01-10"), 200, None, 1, "SOUTH", 2, 2020),
]

PRODUCT_ROWS = [
    (100, "FOOD", "DAIRY"),
    (200, "FOOD", "BAKERY"),
    (300, "NON-FOOD", "PET"),
    (400, None, "MISC"),
    (500, "PHARMA", "VITAMINS"),
]

HOUSEHOLD_ROWS = [
    (10, "Y", "35-44", "Married", "50-74K", "Homeowner", "2 Adults and Kids", "4", "2"),
    (20, "N", "25-34", "Single", "35-49K", "Renter", "1 Adult", "1", None),
    (40, "Y", None, None, None, None, None, None, None),
    (50, "Y", "65-74", "Married", "75-99K", "Homeowner", "2 Adults", "2", None),
    (60, "N", "45-54", "Single", "100-150K", "Renter", "1 Adult", "1", None),
]


@pytest.fixture(scope="session")
def tx(spark):
    return spark.createDataFrame(TX_ROWS, schemas.TRANSACTIONS)


@pytest.fixture(scope="session")
def products(spark):
    return spark.createDataFrame(PRODUCT_ROWS, schemas.PRODUCTS)


@pytest.fixture(scope="session")
def households(spark):
    return spark.createDataFrame(HOUSEHOLD_ROWS, schemas.HOUSEHOLDS)
