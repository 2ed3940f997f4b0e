"""Churn: train, calibrate, evaluate, score and publish.

The frame is a churn frame (``churn_features`` or the leak-free
``churn_features_forward``). A seeded, stratified 60/20/20 split gives
training, calibration and test rows. Boosted trees are fitted on the training
rows with NULL features filled by training medians; a sigmoid fitted on the
calibration rows' raw margins turns margins into probabilities; the test ROC
AUC is reported; every household is scored and the scores published as
``churn_scores``.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.calibration import Platt, fit_platt
from cartwheel.operators.households import churn_features_forward
from cartwheel.operators.metrics import roc_auc_value
from cartwheel.operators.ordering import exact_medians
from cartwheel.operators.prep import split_three_way
from cartwheel.plans.modeling import (
    assembler,
    fill_stage,
    load_pipeline,
    persisted,
    raw_margin,
    read_json,
    save_pipeline,
    write_json,
)
from cartwheel.sources.store import publish_scores, read_current

FEATURES = ["tot_spend", "tot_baskets", "recency_days"]
# Visit-rhythm features (``households.household_visit_rhythm``) that the
# forward churn model can add.
RHYTHM_FEATURES = ["active_days", "mean_gap_days", "max_gap_days"]
LABEL = "churn"


def boosted_classifier(max_iter: int = 200, learning_rate: float = 0.05, max_depth: int = 4, seed: int = 42) -> GBTClassifier:
    """Boosted trees with about 15 leaves each: depth 4 allows up to 16, and
    leaves need at least 20 rows."""
    return GBTClassifier(
        featuresCol="features",
        labelCol=LABEL,
        maxIter=max_iter,
        stepSize=learning_rate,
        maxDepth=max_depth,
        maxBins=255,
        minInstancesPerNode=20,
        seed=seed,
    )


@dataclass
class CalibratedChurnModel:
    """Fitted trees plus the sigmoid that calibrates their margin."""

    pipeline: PipelineModel
    platt: Platt

    def score(self, frame: DataFrame) -> DataFrame:
        scored = self.pipeline.transform(frame).withColumn("_margin", raw_margin())
        return scored.withColumn("churn_prob", self.platt.probability(F.col("_margin")))

    def save(self, path: str) -> str:
        spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        save_pipeline(self.pipeline, os.path.join(path, "trees"))
        write_json(spark, os.path.join(path, "calibration"), {"a": self.platt.a, "b": self.platt.b})
        return path

    @staticmethod
    def load(path: str) -> "CalibratedChurnModel":
        spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        params = read_json(spark, os.path.join(path, "calibration"))
        return CalibratedChurnModel(load_pipeline(os.path.join(path, "trees")), Platt(params["a"], params["b"]))


@dataclass
class ChurnFit:
    model: CalibratedChurnModel
    medians: dict
    test_auc: float | None
    split: DataFrame


def fit_trees(train: DataFrame, medians: dict, max_iter: int = 200, learning_rate: float = 0.05, seed: int = 42) -> PipelineModel:
    """Boosted trees on the features that ``medians`` names, whose NULLs it fills."""
    stages = [fill_stage(medians), assembler([f"f_{c}" for c in medians]), boosted_classifier(max_iter, learning_rate, seed=seed)]
    return Pipeline(stages=stages).fit(train)


def fit_churn(
    frame: DataFrame,
    max_iter: int = 200,
    learning_rate: float = 0.05,
    seed: int = 42,
    features: list[str] | None = None,
) -> ChurnFit:
    """Split, fit and calibrate. Where all households share one label, say after
    a short table was loaded, the model answers that label's smoothed share and
    there is no AUC."""
    features = list(features or FEATURES)
    split = persisted(split_three_way(frame, ["hshd_num"], [LABEL], 0.4, 0.5, seed))
    train = split.filter(F.col("split") == "train")
    if train.isEmpty():
        split.unpersist()
        raise ValueError("there are no churn training rows")
    medians = exact_medians(train, features)
    trees = fit_trees(train, medians, max_iter, learning_rate, seed)
    calibration_rows = trees.transform(split.filter(F.col("split") == "calibration")).withColumn(
        "_margin", raw_margin()
    )
    platt = fit_platt(calibration_rows, "_margin", LABEL)
    model = CalibratedChurnModel(trees, platt)
    test_auc = roc_auc_value(model.score(split.filter(F.col("split") == "test")), LABEL, "churn_prob")
    return ChurnFit(model, medians, test_auc, split)


def churn_scores(model: CalibratedChurnModel, frame: DataFrame) -> DataFrame:
    return model.score(frame).select("hshd_num", F.col("churn_prob").cast("double").alias("churn_prob"))


def score_churn(
    frame: DataFrame, out_dir: str, max_iter: int = 200, features: list[str] | None = None
) -> tuple[DataFrame, dict]:
    """Fit, calibrate, report the test AUC, save the model, publish ``churn_scores``.

    The split and the scoring read the frame several times, so it is computed once."""
    frame = persisted(frame)
    fit = fit_churn(frame, max_iter=max_iter, features=features)
    model_dir = fit.model.save(os.path.join(out_dir, "models", "churn"))
    rows = publish_scores(churn_scores(fit.model, frame), os.path.join(out_dir, "churn_scores"), ["hshd_num"])
    fit.split.unpersist()
    frame.unpersist()
    report = {"test_auc": fit.test_auc, "rows": rows, "model": model_dir, "medians": fit.medians}
    return read_current(frame.sparkSession, os.path.join(out_dir, "churn_scores")), report


def fit_before(tx: DataFrame, as_of: dt.date, inactive_days: int, max_iter: int) -> tuple[PipelineModel | None, int]:
    """Trees learned from the frame whose labels end the day before those of the ``as_of`` frame begin,
    and its number of rows; no trees without a row. Lines after that day cannot reach the model."""
    end = as_of - dt.timedelta(days=inactive_days + 1)
    train = persisted(churn_features_forward(tx.filter(F.col("purchase") <= F.lit(end)), end, inactive_days))
    try:
        n_train = train.count()
        return fit_trees(train, exact_medians(train, FEATURES), max_iter) if n_train else None, n_train
    finally:
        train.unpersist()


def backtest_churn(tx: DataFrame, test_dates: list[str], inactive_days: int = 56, max_iter: int = 200) -> DataFrame:
    """How well the forward churn model ranks households of a later period than it learned from.

    Each test date has a model of its own (see ``fit_before``). ``recency_auc`` ranks the same households by the days since their last
    purchase. An AUC is NULL when the test rows hold one class only, ``auc``
    also without training rows. The dates are fitted side by side, since each
    fit is a long row of small Spark jobs.
    """

    def run(as_of: dt.date) -> tuple:
        trees, n_train = fit_before(tx, as_of, inactive_days, max_iter)
        test = persisted(churn_features_forward(tx, as_of, inactive_days))
        try:
            n_test, churned = test.agg(F.count(F.lit(1)), F.sum(LABEL)).first()
            recency_auc = roc_auc_value(test, LABEL, "recency_days") if n_test else None
            auc = None
            if trees and recency_auc is not None:
                auc = roc_auc_value(trees.transform(test).withColumn("_margin", raw_margin()), LABEL, "_margin")
            return as_of, n_train, n_test, churned / n_test if n_test else None, recency_auc, auc
        finally:
            test.unpersist()

    dates = [dt.date.fromisoformat(d) for d in test_dates]
    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(inheritable_thread_target(tx.sparkSession)(run), dates))
    schema = "as_of date, n_train bigint, n_test bigint, churn_rate double, recency_auc double, auc double"
    return tx.sparkSession.createDataFrame(rows, schema)
