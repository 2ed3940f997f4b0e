"""Model jobs on small frames with a planted signal. Boosting rounds are cut
down here to keep the tests quick; the jobs' defaults are the full ones."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.operators import baskets
from cartwheel.operators.prep import split_holdout
from cartwheel.sources.tables import read_transactions
from cartwheel.plans import churn, clv, cross_sell, modeling
from cartwheel.plans.modeling import fill_stage, persisted


def _clv_frame(spark, n=400):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(n):
        hist = None if i % 13 == 0 else float(rng.gamma(2, 50))
        baskets = 0 if hist is None else int(rng.integers(1, 30))
        recency = None if hist is None else int(rng.integers(1, 300))
        future = (hist or 20.0) * 1.5 + float(rng.normal(0, 5))
        rows.append((i, hist, baskets, recency, future))
    return spark.createDataFrame(rows, "hshd_num bigint, hist_spend double, hist_baskets bigint, recency_days int, future_spend double")


def test_fill_stage_round_trips_exact_values(spark):
    df = spark.createDataFrame([(None,), (1.5,)], "x double")
    out = fill_stage({"x": 0.1 + 0.2}).transform(df).collect()
    assert [r.f_x for r in out] == [0.1 + 0.2, 1.5]


def test_clv_scores_every_row_and_round_trips(spark, scratch):
    frame = _clv_frame(spark)
    fit = clv.fit_clv(frame, clv.boosted_trees(max_iter=5))
    assert fit.n_test == 80 and fit.mae >= 0
    scores = clv.clv_scores(fit.model, frame)
    assert scores.schema["clv_pred"].dataType.simpleString() == "decimal(19,4)"
    assert scores.count() == 400 and scores.filter(F.col("clv_pred").isNull()).count() == 0
    path = os.path.join(scratch, "clv_model")
    clv.save_pipeline(fit.model, path)
    again = clv.load_and_score(path, frame)
    assert sorted(tuple(r) for r in scores.collect()) == sorted(tuple(r) for r in again.collect())


def test_clv_job_publishes_a_score_for_every_household(spark, scratch):
    frame = _clv_frame(spark, 200)
    published, report = clv.score_clv(frame, scratch)
    scores = {r.hshd_num: r.clv_pred for r in published.collect()}
    assert report["rows"] == 200 and report["n_test"] == 40
    again = clv.load_and_score(report["model"], frame)
    assert scores == {r.hshd_num: r.clv_pred for r in again.collect()}
    assert set(scores) == set(range(200)) and None not in scores.values()


def test_model_comparison_rows(spark):
    frame = _clv_frame(spark)
    split = clv.split_holdout(frame, ["hshd_num"], 0.2, 117)
    fit = clv.fit_clv(frame, clv.boosted_trees(max_iter=3), split=split)
    lr = clv.fit_clv(frame, clv.LinearRegression(featuresCol="features", labelCol="future_spend"), split=split)
    assert fit.n_test == lr.n_test == 80
    # future spend is linear in past spend here, so the linear model wins
    assert lr.mae < fit.mae


def _churn_frame(spark, n=600):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(n):
        recency = int(rng.integers(0, 200))
        rows.append((i, float(rng.gamma(2, 100)), int(rng.integers(1, 50)), recency, 1 if recency > 56 else 0))
    return spark.createDataFrame(rows, "hshd_num bigint, tot_spend double, tot_baskets bigint, recency_days int, churn int")


def test_churn_calibrated_scores(spark, scratch):
    frame = _churn_frame(spark)
    fit = churn.fit_churn(frame, max_iter=10)
    assert fit.test_auc >= 0.99
    scored = churn.churn_scores(fit.model, frame)
    probs = [r.churn_prob for r in scored.collect()]
    assert len(probs) == 600 and all(0.0 <= p <= 1.0 for p in probs)
    path = fit.model.save(os.path.join(scratch, "churn"))
    loaded = churn.CalibratedChurnModel.load(path)
    again = sorted(tuple(r) for r in churn.churn_scores(loaded, frame).collect())
    assert again == sorted(tuple(r) for r in scored.collect())


def test_churn_scores_households_that_all_share_a_label(spark):
    for label in (0, 1):
        frame = _churn_frame(spark, 50).withColumn("churn", F.lit(label))
        fit = churn.fit_churn(frame, max_iter=2)
        assert fit.test_auc is None
        assert all(abs(r.churn_prob - label) < 0.1 for r in churn.churn_scores(fit.model, frame).collect())


@pytest.mark.parametrize("job", ["churn", "clv"])
def test_model_jobs_compute_their_frame_once(spark, scratch, job):
    rows = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows.add(len(batch))
            yield batch

    frame = _churn_frame(spark, 100) if job == "churn" else _clv_frame(spark, 100)
    frame = frame.mapInPandas(counted, frame.schema)
    if job == "churn":
        churn.score_churn(frame, scratch, max_iter=1)
    else:
        clv.fit_clv(frame, clv.boosted_trees(max_iter=1))
    assert rows.value == 100


SPLIT = "seed_prod long, basket_num long, label int, basket_spend double, basket_items long, dow string, split string"


def test_cross_sell_copies_cannot_be_told_apart(spark):
    rows = []
    for b in range(60):
        for label in (0, 1):
            rows.append((11, b, label, None if b == 7 else 10.0 + b, 3 + b % 4, "Saturday" if b % 2 else None, "test" if b % 5 == 0 else "train"))
    rows += [(12, 99, label, 5.0, 1, "Monday", "test") for label in (0, 1)]
    got = {r.seed_prod: r for r in cross_sell.fit_seed_models(spark.createDataFrame(rows, SPLIT), max_iter=5).collect()}
    assert (got[11].n_train, got[11].n_test) == (96, 24)
    assert (got[12].n_train, got[12].n_test) == (0, 2)
    for r in got.values():
        assert (r.auc, r.base_prob, r.probe_prob) == pytest.approx((0.5, 0.5, 0.5))


def test_cross_sell_models_find_a_signal(spark):
    rows = [(11, b, int(b % 50 > 25 and b % 3 > 0), float(b % 50), b % 3, "Monday", "test" if b % 7 == 0 else "train") for b in range(2000)]
    r = cross_sell.fit_seed_models(spark.createDataFrame(rows, SPLIT)).first()
    assert r.auc > 0.98
    assert r.probe_prob < 0.1


def test_baskets_are_split_before_they_are_labelled(spark, tx):
    split = cross_sell.training_split(tx, n_seeds=3)
    plan = split._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode([1,0])") < plan.index("Window")
    features = baskets.seed_basket_features(tx, baskets.seed_products(tx, 3))
    keys = ["seed_prod", "basket_num"]
    labelled = split_holdout(baskets.basket_training_set(features), keys, 0.2, 42, strata=["seed_prod", "label"])
    assert sorted(map(str, split.select(labelled.columns).collect())) == sorted(map(str, labelled.collect()))


def test_cross_sell_keeps_the_smallest_targets(spark, scratch, data_root):
    tx = read_transactions(spark, f"{data_root}/sf0.001")
    table, report = cross_sell.score_cross_sell(tx, scratch, n_seeds=15, max_iter=3)
    found = {}
    for r in table.collect():
        found.setdefault(r.seed_prod, set()).add(r.target_prod)
    seeds = sorted(found)
    assert len(seeds) == 15 and set(report["auc"]) == set(seeds)
    assert found == {s: set([t for t in seeds if t != s][:10]) for s in seeds}


def test_backtest_model_never_sees_later_lines(spark, data_root):
    as_of = dt.date(2020, 6, 20)
    window_start = as_of - dt.timedelta(days=56)
    tx = read_transactions(spark, os.path.join(data_root, "sf0.01"))
    changed = tx.filter(F.col("purchase") < F.lit(window_start)).unionByName(
        tx.filter(F.col("purchase") >= F.lit(window_start)).limit(50).withColumn("hshd_num", F.lit(7).cast("bigint"))
    )
    frame = churn.churn_features_forward(tx, as_of, 56)
    scores = []
    for lines in (tx, changed):
        trees, n = churn.fit_before(lines, as_of, 56, max_iter=3)
        scores.append((n, {r.hshd_num: r.probability for r in trees.transform(frame).select("hshd_num", "probability").collect()}))
    assert scores[0] == scores[1]


def test_backtest_rows(spark, tx):
    rows = churn.backtest_churn(tx, ["2018-01-01", "2020-06-19"], 56, max_iter=2).collect()
    assert tuple(rows[0])[1:] == (0, 0, None, None, None)
    assert (rows[1].n_test, rows[1].auc is None) == (3, True)


def test_frames_for_fitting_have_few_partitions(spark):
    frame = persisted(spark.range(0, 1000, 1, 64))
    assert frame.rdd.getNumPartitions() == 1
    assert sorted(r.id for r in frame.collect()) == list(range(1000))
    frame.unpersist()


def test_frames_for_fitting_have_no_more_partitions_than_cores(spark, monkeypatch):
    monkeypatch.setattr(modeling, "ROWS_PER_TASK", 10)
    cores = spark.sparkContext.defaultParallelism
    frame = persisted(spark.range(0, 1000, 1, 4 * cores))
    assert frame.rdd.getNumPartitions() == cores
    assert sorted(r.id for r in frame.collect()) == list(range(1000))
    frame.unpersist()


def test_frames_too_large_for_the_cores_have_more_partitions():
    assert modeling.tasks_for(3 * modeling.MOST_ROWS_PER_TASK, 2) == 3
