"""Results do not depend on how the input is partitioned or ordered."""

import os

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import baskets, households, prep, reports
from cartwheel.sources.tables import read_products, read_transactions


@pytest.fixture(scope="module")
def small(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    return read_transactions(spark, folder), read_products(spark, folder)


def _same(a, b):
    rows_a = sorted((tuple(r) for r in a.collect()), key=repr)
    rows_b = sorted((tuple(r) for r in b.collect()), key=repr)
    assert rows_a == rows_b


@pytest.mark.parametrize("build", [
    lambda tx, pr: baskets.product_pair_counts(tx, pr),
    lambda tx, pr: baskets.seed_basket_features(tx, baskets.seed_products(tx, 10)),
    lambda tx, pr: baskets.attach_probability(tx, baskets.seed_products(tx, 10)),
    lambda tx, pr: households.churn_features(tx),
    lambda tx, pr: households.clv_features(tx),
    lambda tx, pr: reports.household_recent_lines(tx, pr, 5),
    lambda tx, pr: prep.split_holdout(households.clv_features(tx), ["hshd_num"], 0.2, 117).select("hshd_num", "split"),
])
def test_repartitioning_changes_nothing(small, build):
    tx, pr = small
    shuffled = tx.repartition(5).orderBy(F.rand(11)).repartition(3)
    _same(build(tx, pr), build(shuffled, pr.repartition(2)))
