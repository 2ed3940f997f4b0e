"""Physical plan properties that matter at scale."""

import os

import pytest

from cartwheel import jobs

PLAIN_JOBS = [
    "household_search", "household_recent_lines", "household_detail", "weekly_spend", "top_departments",
    "top_product_pairs", "product_pair_counts", "top_products", "transactions_summary", "basket_summary",
    "seed_basket_features", "churn_features", "churn_features_forward", "clv_features", "attach_probability",
    "attach_top_targets", "basket_training_set", "split_holdout", "split_stratified", "split_three_way",
    "top_cross_sell", "cross_sell_seeds", "csv_ingest", "dashboard_datasets",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_household_filter_reaches_the_scan(spark, folder):
    plan = _plan(jobs.household_search(spark, folder))
    assert "PushedFilters: [IsNotNull(hshd_num), EqualTo(hshd_num,10)" in plan


def test_scans_read_only_needed_columns(spark, folder):
    plan = _plan(jobs.top_departments(spark, folder))
    assert "ReadSchema: struct<product_num:bigint,spend:decimal(18,2)>" in plan


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_cartesian_products_or_python(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan, bad


def test_dashboard_computes_attachment_once(spark, folder):
    plan = _plan(jobs.dashboard_datasets(spark, folder))
    assert plan.count("Scan ExistingRDD[seed_prod") == 2  # the best rules and the list of seeds


def test_per_household_limit_runs_before_the_shuffle(spark, folder):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.household_recent_lines(spark, folder))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan
