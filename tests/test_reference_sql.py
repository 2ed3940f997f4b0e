"""Each job against its reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from cartwheel import jobs
from cartwheel.operators import baskets, cleaning, cohorts, households, prep, reports, scores

CASES = {
    "household_search": (jobs.household_search, reports.HOUSEHOLD_SEARCH_SQL),
    "household_recent_lines": (jobs.household_recent_lines, reports.HOUSEHOLD_RECENT_LINES_SQL),
    "household_detail": (jobs.household_detail, reports.HOUSEHOLD_DETAIL_SQL),
    "weekly_spend": (jobs.weekly_spend, reports.WEEKLY_SPEND_SQL),
    "top_departments": (jobs.top_departments, reports.TOP_DEPARTMENTS_SQL),
    "department_weekly_spend": (jobs.department_weekly_spend, reports.DEPARTMENT_WEEKLY_SPEND_SQL),
    "attach_lift": (jobs.attach_lift, baskets.ATTACH_LIFT_SQL),
    "cohort_retention": (jobs.cohort_retention, cohorts.COHORT_RETENTION_SQL),
    "clean_purchase_lines": (jobs.clean_purchase_lines, cleaning.CLEAN_PURCHASE_LINES_SQL),
    "top_products": (jobs.top_products, reports.TOP_PRODUCTS_SQL),
    "transactions_summary": (jobs.transactions_summary, reports.TRANSACTIONS_SUMMARY_SQL),
    "basket_summary": (jobs.basket_summary, baskets.BASKET_SUMMARY_SQL),
    "seed_basket_features": (jobs.seed_basket_features, baskets.SEED_BASKET_FEATURES_SQL),
    "basket_training_set": (jobs.basket_training_set, baskets.BASKET_TRAINING_SET_SQL),
    "attach_probability": (jobs.attach_probability, baskets.ATTACH_PROBABILITY_SQL),
    "attach_top_targets": (jobs.attach_top_targets, baskets.ATTACH_TOP_TARGETS_SQL),
    "cross_sell_candidates": (jobs.cross_sell_candidates, baskets.CROSS_SELL_CANDIDATES_SQL),
    "household_visit_rhythm": (jobs.household_visit_rhythm, households.HOUSEHOLD_VISIT_RHYTHM_SQL),
    "refunds_and_coupons": (jobs.refunds_and_coupons, reports.REFUNDS_AND_COUPONS_SQL),
    "churn_features_forward": (jobs.churn_features_forward, households.CHURN_FEATURES_FORWARD_SQL),
    "one_hot_weekday": (jobs.one_hot_weekday, prep.ONE_HOT_WEEKDAY_SQL),
    "top_cross_sell": (jobs.top_cross_sell, scores.TOP_CROSS_SELL_SQL),
    "cross_sell_seeds": (jobs.cross_sell_seeds, scores.CROSS_SELL_SEEDS_SQL),
    "cross_sell_for_seed": (jobs.cross_sell_for_seed, scores.CROSS_SELL_FOR_SEED_SQL),
}

# Row order is part of these results.
ORDERED = {"churn_by_segment", "household_search", "household_detail", "weekly_spend", "top_departments", "top_products",
           "top_product_pairs", "top_cross_sell", "cross_sell_for_seed"}


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows, ordered):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return out if ordered else sorted(out, key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in ("transactions", "products", "households"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    got = job(spark, folder).collect()
    want = con.execute(sql).fetchall()
    assert _rows(got, name in ORDERED) == _rows(want, name in ORDERED)


def test_dates_are_dates(spark, tables):
    folder, _ = tables
    row = jobs.churn_features(spark, folder).first()
    assert isinstance(row.last_date, dt.date)
