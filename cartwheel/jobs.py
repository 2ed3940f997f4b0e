"""Runnable jobs: each takes a session and the folder holding the source
tables (``transactions.parquet``, ``products.parquet``, ``households.parquet``,
``upload_lines.parquet``) and returns the job's result as a DataFrame.

Parameters default to the production values: churn as of 2020-08-15 with 56
inactive days, the lifetime value cutoff 2019-08-17, 40 cross-sell seeds.
Jobs that write (score tables, models, reloaded tables, stream state) write
under a new folder inside the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.operators import baskets, cleaning, cohorts, households, prep, recommendations, reports, scores
from cartwheel.operators import basket_rules as rules
from cartwheel.plans import churn as churn_plan
from cartwheel.plans import clv as clv_plan
from cartwheel.plans import cross_sell as cross_sell_plan
from cartwheel.plans import dashboard as dashboard_plan
from cartwheel.plans import refresh as refresh_plan
from cartwheel.plans.modeling import write_json
from cartwheel.session import job_folder
from cartwheel.sources import store
from cartwheel.sources.tables import (
    table_path,
    read_households,
    read_products,
    read_transactions,
    read_upload_lines,
)
from cartwheel.sources.uploads import Uploads

log = logging.getLogger("cartwheel")

AS_OF = "2020-08-15"
INACTIVE_DAYS = 56
CUTOFF = "2019-08-17"
N_SEEDS = 40
CHURN_TEST_DATES = ["2020-04-25", "2020-06-20", "2020-08-15"]
CLV_FEATURES = ["hist_spend", "hist_baskets", "recency_days"]


# Reports -----------------------------------------------------------------


def household_search(spark: SparkSession, tables_dir: str, hshd: int = 10, limit: int = 100) -> DataFrame:
    """A household's latest lines with department and commodity."""
    return reports.household_search(read_transactions(spark, tables_dir), read_products(spark, tables_dir), hshd, limit)


def household_recent_lines(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """Every household's latest lines at once, with each line's rank."""
    return reports.household_recent_lines(read_transactions(spark, tables_dir), read_products(spark, tables_dir), limit)


def household_detail(spark: SparkSession, tables_dir: str, hshd: int = 10) -> DataFrame:
    """All lines of one household with product and profile columns."""
    return reports.household_detail(
        read_transactions(spark, tables_dir),
        read_products(spark, tables_dir),
        read_households(spark, tables_dir),
        hshd,
    )


def weekly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per stored year and week, labelled YYYY-WW."""
    return reports.weekly_spend(read_transactions(spark, tables_dir))


def top_departments(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The departments with the highest spend."""
    return reports.top_departments(read_transactions(spark, tables_dir), read_products(spark, tables_dir), k)


def department_weekly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per department and stored week."""
    return reports.department_weekly_spend(read_transactions(spark, tables_dir), read_products(spark, tables_dir))


def refunds_and_coupons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund and coupon lines and their spend per household and week."""
    return reports.refunds_and_coupons(read_transactions(spark, tables_dir))


def top_product_pairs(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The product pairs most often bought in the same basket."""
    return baskets.top_product_pairs(read_transactions(spark, tables_dir), read_products(spark, tables_dir), k)


def product_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All same-basket product pair counts with department labels."""
    return baskets.product_pair_counts(read_transactions(spark, tables_dir), read_products(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str, k: int = 40) -> DataFrame:
    """The products on the most lines: the cross-sell seeds."""
    return reports.top_products(read_transactions(spark, tables_dir), k)


def transactions_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of counts, total spend and date range of the purchase table."""
    return reports.transactions_summary(read_transactions(spark, tables_dir))


def basket_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per basket: spend, lines, first day and weekday."""
    return baskets.basket_summary(read_transactions(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active households and spend per starting month and month since."""
    return cohorts.cohort_retention(read_transactions(spark, tables_dir))


def clean_purchase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the purchase lines with tidy text and one set of product and household attributes."""
    table_dir = os.path.join(job_folder(spark, "clean_purchase_lines"), "purchase_lines")
    lines = cleaning.clean_purchase_lines(
        read_transactions(spark, tables_dir), read_products(spark, tables_dir), read_households(spark, tables_dir)
    )
    store.replace_table(lines, table_dir)
    return store.read_current(spark, table_dir)


# Training frames and preparation -------------------------------------------


def churn_features(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Per-household churn frame with the recency-based label."""
    return households.churn_features(read_transactions(spark, tables_dir), as_of, inactive_days)


def household_visit_rhythm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per household: active days and the gaps between them."""
    return households.household_visit_rhythm(read_transactions(spark, tables_dir))


def churn_by_segment(spark: SparkSession, tables_dir: str, attribute: str = "income_range") -> DataFrame:
    """Churn rate per household profile segment."""
    return households.churn_by_segment(churn_features(spark, tables_dir), read_households(spark, tables_dir), attribute)


def churn_features_forward(
    spark: SparkSession, tables_dir: str, as_of: str = AS_OF, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Per-household churn frame whose label is the next inactive_days days."""
    return households.churn_features_forward(read_transactions(spark, tables_dir), as_of, inactive_days)


def clv_features(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Per-household history before and spend from the cutoff."""
    return households.clv_features(read_transactions(spark, tables_dir), cutoff)


def seed_basket_features(spark: SparkSession, tables_dir: str, n_seeds: int = N_SEEDS) -> DataFrame:
    """Per seed and basket holding it: spend, lines, weekday and top other product."""
    tx = read_transactions(spark, tables_dir)
    return baskets.seed_basket_features(tx, baskets.seed_products(tx, n_seeds))


def basket_training_set(spark: SparkSession, tables_dir: str, n_seeds: int = N_SEEDS) -> DataFrame:
    """Seed-basket rows labelled 1 plus copies labelled 0 with target -1."""
    return baskets.basket_training_set(seed_basket_features(spark, tables_dir, n_seeds))


def one_hot_weekday(spark: SparkSession, tables_dir: str, n_seeds: int = N_SEEDS) -> DataFrame:
    """Weekday one-hot arrays for the seed-basket rows."""
    rows = seed_basket_features(spark, tables_dir, n_seeds)
    return prep.one_hot_weekday(rows).select("seed_prod", "basket_num", "dow", "dow_vec")


def impute_median(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Lifetime value features with NULLs filled by exact medians."""
    filled, _ = prep.impute_median(clv_features(spark, tables_dir, cutoff), CLV_FEATURES)
    return filled.select("hshd_num", *CLV_FEATURES)


def impute_median_approx(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Lifetime value features with NULLs filled by one-pass approximate medians."""
    filled, _ = prep.impute_median_approx(clv_features(spark, tables_dir, cutoff), CLV_FEATURES)
    return filled.select("hshd_num", *CLV_FEATURES)


def split_holdout(spark: SparkSession, tables_dir: str, test_fraction: float = 0.2, seed: int = 117) -> DataFrame:
    """Exact seeded 80/20 split of the lifetime value frame."""
    frame = clv_features(spark, tables_dir)
    return prep.split_holdout(frame, ["hshd_num"], test_fraction, seed).select("hshd_num", "split")


def split_stratified(spark: SparkSession, tables_dir: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Exact seeded 80/20 split of the cross-sell rows within each seed and label."""
    rows = basket_training_set(spark, tables_dir)
    keys = ["seed_prod", "basket_num", "label"]
    return prep.split_holdout(rows, keys[:2], test_fraction, seed, strata=["seed_prod", "label"]).select(*keys, "split")


def split_three_way(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Exact seeded 60/20/20 split of the churn frame within each label."""
    frame = churn_features(spark, tables_dir)
    return prep.split_three_way(frame, ["hshd_num"], ["churn"], 0.4, 0.5, seed).select("hshd_num", "split")


# Attachment-probability recommendations -----------------------------------


def attach_probability(spark: SparkSession, tables_dir: str, n_seeds: int = N_SEEDS) -> DataFrame:
    """Share of each seed's baskets that also hold each other product."""
    tx = read_transactions(spark, tables_dir)
    return baskets.attach_probability(tx, baskets.seed_products(tx, n_seeds))


def attach_lift(spark: SparkSession, tables_dir: str, n_seeds: int = N_SEEDS) -> DataFrame:
    """Attachment probability against the target's share of all baskets."""
    tx = read_transactions(spark, tables_dir)
    return baskets.attach_lift(tx, baskets.seed_products(tx, n_seeds))


def attach_top_targets(spark: SparkSession, tables_dir: str, n_seeds: int = N_SEEDS, k: int = 10) -> DataFrame:
    """Each seed's best targets by attachment probability, with rank."""
    return baskets.top_targets_per_seed(attach_probability(spark, tables_dir, n_seeds), k)


def basket_rules(spark: SparkSession, tables_dir: str, min_support: float = 0.005) -> DataFrame:
    """Rules from any number of products in a basket to one more."""
    return rules.basket_rules(read_transactions(spark, tables_dir), min_support)


def household_recommendations(spark: SparkSession, tables_dir: str, n_seeds: int = N_SEEDS, k: int = 10) -> DataFrame:
    """Every household's likeliest products that it has never bought."""
    return recommendations.household_recommendations(read_transactions(spark, tables_dir), n_seeds, k)


def recommendation_backtest(
    spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF, n_seeds: int = N_SEEDS, k: int = 10
) -> DataFrame:
    """How often households later buy what was recommended to them, next to best sellers."""
    return recommendations.recommendation_backtest(read_transactions(spark, tables_dir), cutoff, n_seeds, k)


def cross_sell_candidates(spark: SparkSession, tables_dir: str, n_seeds: int = N_SEEDS) -> DataFrame:
    """Every ordered pair of two different seeds."""
    return baskets.cross_sell_candidates(baskets.seed_products(read_transactions(spark, tables_dir), n_seeds))


def top_cross_sell(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The strongest cross-sell rules over all seeds."""
    return scores.top_cross_sell(attach_probability(spark, tables_dir), k)


def cross_sell_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeds that have recommendations."""
    return scores.cross_sell_seeds(attach_probability(spark, tables_dir))


def cross_sell_for_seed(spark: SparkSession, tables_dir: str, seed: int | None = None, k: int = 10) -> DataFrame:
    """Recommendations of one seed; by default the seed on the most lines."""
    tx = read_transactions(spark, tables_dir)
    if seed is None:
        seed = int(reports.top_products(tx, 1).first()["product_num"])
    return scores.cross_sell_for_seed(baskets.attach_probability(tx, baskets.seed_products(tx, N_SEEDS)), seed, k)


def cross_sell_json(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Write one recommendation document per seed and return them."""
    out = os.path.join(job_folder(spark, "cross_sell_json"), "documents")
    docs = scores.recommendation_documents(attach_top_targets(spark, tables_dir, N_SEEDS, k))
    scores.write_recommendation_documents(docs, out)
    written = spark.read.text(out)
    return written.select(F.col("seed_prod").cast("bigint").alias("seed_prod"), F.col("value").alias("recommendations"))


# Uploads and reloads ---------------------------------------------------------


def upload_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every upload, keep the results as a table and quarantine the
    lines of rejected uploads."""
    folder = job_folder(spark, "upload_validation")
    lines = read_upload_lines(spark, tables_dir)
    uploads = Uploads(lines)
    store.replace_table(uploads.validation, os.path.join(folder, "upload_validation"))
    result = store.read_current(spark, os.path.join(folder, "upload_validation"))
    rejected = result.filter(~F.col("accepted")).select("upload_id")
    store.replace_table(lines.join(rejected, "upload_id", "left_semi"), os.path.join(folder, "quarantine"))
    return result


def _report(spark: SparkSession, folder: str, job: str, report: dict) -> None:
    """Keep a job's figures (metrics, row counts) next to its output."""
    payload = {k: v for k, v in report.items() if isinstance(v, (int, float, str, dict, type(None)))}
    # Display figures as the pages print them: MAE to cents, AUC to 3 places
    # (Python's round is half-even, like Spark's bround).
    for key, places in (("mae", 2), ("test_auc", 3)):
        if isinstance(payload.get(key), float):
            payload[f"{key}_display"] = round(payload[key], places)
    write_json(spark, os.path.join(folder, "report.json"), payload)
    log.info("%s: %s", job, payload)


def _reload(spark: SparkSession, tables_dir: str, table: str, current: DataFrame) -> DataFrame:
    folder = job_folder(spark, f"reload_{table}")
    result = refresh_plan.reload_table(Uploads(read_upload_lines(spark, tables_dir)), table, current, folder)
    _report(spark, folder, f"reload_{table}", {"upload_id": result.upload_id, "rows_loaded": result.rows_loaded})
    return result.table


def reload_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase table after applying every accepted upload in arrival order."""
    return _reload(spark, tables_dir, "transactions", read_transactions(spark, tables_dir))


def reload_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product table after applying every accepted upload in arrival order."""
    return _reload(spark, tables_dir, "products", read_products(spark, tables_dir))


def reload_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The household table after applying every accepted upload in arrival order."""
    return _reload(spark, tables_dir, "households", read_households(spark, tables_dir))


def csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every accepted transactions upload."""
    rows = Uploads(read_upload_lines(spark, tables_dir)).accepted_rows("transactions")
    return rows.select("upload_id", "line_no", *[f.name for f in schemas.TRANSACTIONS.fields])


def transactions_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append accepted transactions uploads to a stored table, each upload once."""
    appended_dir = os.path.join(job_folder(spark, "transactions_append"), "appended")
    staging = csv_ingest(spark, tables_dir)
    return refresh_plan.append_transactions(read_transactions(spark, tables_dir), staging, appended_dir)


# Models ------------------------------------------------------------------------


def score_clv(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Train, evaluate and publish lifetime value scores; save the model."""
    folder = job_folder(spark, "score_clv")
    table, report = clv_plan.score_clv(clv_features(spark, tables_dir, cutoff), folder)
    _report(spark, folder, "score_clv", report)
    return table


def clv_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out MAE of linear regression, random forest and boosted trees."""
    return clv_plan.compare_models(clv_features(spark, tables_dir))


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of a lifetime value model before and after save and load."""
    model_dir = os.path.join(job_folder(spark, "model_roundtrip"), "clv_model")
    return clv_plan.model_roundtrip(clv_features(spark, tables_dir), model_dir)


def score_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, calibrate, evaluate and publish churn scores; save the model."""
    folder = job_folder(spark, "score_churn")
    table, report = churn_plan.score_churn(churn_features(spark, tables_dir), folder)
    _report(spark, folder, "score_churn", report)
    return table


def score_churn_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The churn job on the forward-looking frame."""
    folder = job_folder(spark, "score_churn_forward")
    table, report = churn_plan.score_churn(churn_features_forward(spark, tables_dir), folder)
    _report(spark, folder, "score_churn_forward", report)
    return table


def score_churn_rhythm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forward churn model with visit-rhythm features added."""
    folder = job_folder(spark, "score_churn_rhythm")
    frame = households.churn_features_forward_rhythm(read_transactions(spark, tables_dir), AS_OF, INACTIVE_DAYS)
    table, report = churn_plan.score_churn(
        frame, folder, features=churn_plan.FEATURES + churn_plan.RHYTHM_FEATURES
    )
    _report(spark, folder, "score_churn_rhythm", report)
    return table


def churn_backtest(spark: SparkSession, tables_dir: str, test_dates: list[str] | None = None) -> DataFrame:
    """The forward churn model tested on later periods than it learned from."""
    return churn_plan.backtest_churn(read_transactions(spark, tables_dir), test_dates or CHURN_TEST_DATES, INACTIVE_DAYS)


def score_cross_sell(spark: SparkSession, tables_dir: str, n_seeds: int = N_SEEDS) -> DataFrame:
    """Per-seed cross-sell models, ten targets per seed, published; models saved."""
    folder = job_folder(spark, "score_cross_sell")
    table, report = cross_sell_plan.score_cross_sell(read_transactions(spark, tables_dir), folder, n_seeds)
    _report(spark, folder, "score_cross_sell", {"rows": report["rows"],
                                                "auc": {str(k): v for k, v in report["auc"].items()}})
    return table


def cross_sell_probe_scores(spark: SparkSession, tables_dir: str, n_seeds: int = N_SEEDS) -> DataFrame:
    """Probe-basket scores of every seed-target candidate."""
    tx = read_transactions(spark, tables_dir)
    return cross_sell_plan.probe_scores(tx, cross_sell_plan.train_cross_sell(tx, n_seeds), n_seeds)


def cross_sell_metrics(spark: SparkSession, tables_dir: str, n_seeds: int = N_SEEDS) -> DataFrame:
    """Per-seed hold-out AUC and mean training probability of the cross-sell models."""
    return cross_sell_plan.seed_metrics(cross_sell_plan.train_cross_sell(read_transactions(spark, tables_dir), n_seeds))


# Whole-site jobs ---------------------------------------------------------------


def dashboard_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All dashboard datasets stacked in one table."""
    return dashboard_plan.dashboard_datasets(read_transactions(spark, tables_dir), read_products(spark, tables_dir))


def nightly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload from uploads, then rebuild every score table and model; one report row per step."""
    return refresh_plan.nightly_refresh(
        spark,
        read_upload_lines(spark, tables_dir),
        read_transactions(spark, tables_dir),
        read_products(spark, tables_dir),
        read_households(spark, tables_dir),
        job_folder(spark, "nightly_refresh"),
    )


# Streams -------------------------------------------------------------------------
#
# Each stream job reads its table as a stream, processes everything available
# (``availableNow``) with its checkpoint under a new job folder, stops, and
# returns the maintained result. Run again with the same folder, a stream
# resumes from its checkpoint and processes only files that arrived since.


def _stream_lines(spark: SparkSession, tables_dir: str, name: str, schema):
    from cartwheel.streaming.sources import stream_table

    return stream_table(spark, table_path(tables_dir, name), schema)


def weekly_spend_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Weekly spend kept current from a stream of purchase lines."""
    from cartwheel.streaming import aggregates
    from cartwheel.streaming.sources import run_until_caught_up, use_rocksdb_state

    use_rocksdb_state(spark)
    state_dir = state_dir or job_folder(spark, "weekly_spend_stream")
    lines = _stream_lines(spark, tables_dir, "transactions", schemas.TRANSACTIONS)
    run_until_caught_up(aggregates.start_weekly_spend(lines, state_dir))
    return aggregates.read_weekly_spend(spark, state_dir)


def household_last_purchase_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-household spend, baskets and last purchase kept current from a stream."""
    from cartwheel.streaming import aggregates
    from cartwheel.streaming.sources import run_until_caught_up, use_rocksdb_state

    use_rocksdb_state(spark)
    state_dir = state_dir or job_folder(spark, "household_last_purchase_stream")
    lines = _stream_lines(spark, tables_dir, "transactions", schemas.TRANSACTIONS)
    run_until_caught_up(aggregates.start_household_state(lines, state_dir))
    return aggregates.read_household_state(spark, state_dir)


def product_pair_counts_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Same-basket pair counts kept current from a stream of purchase lines."""
    from cartwheel.streaming import pairs
    from cartwheel.streaming.sources import run_until_caught_up

    state_dir = state_dir or job_folder(spark, "product_pair_counts_stream")
    products = read_products(spark, tables_dir)
    lines = _stream_lines(spark, tables_dir, "transactions", schemas.TRANSACTIONS)
    run_until_caught_up(pairs.start_pair_counts(lines, products, state_dir))
    return pairs.read_pair_counts(spark, products, state_dir)


def upload_ingest_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Accepted transactions uploads ingested from a stream of upload lines."""
    from cartwheel.streaming import uploads as upload_stream
    from cartwheel.streaming.sources import run_until_caught_up

    state_dir = state_dir or job_folder(spark, "upload_ingest_stream")
    lines = _stream_lines(spark, tables_dir, "upload_lines", schemas.UPLOAD_LINES)
    run_until_caught_up(upload_stream.start_upload_ingest(lines, state_dir))
    return upload_stream.read_ingested(spark, state_dir)
