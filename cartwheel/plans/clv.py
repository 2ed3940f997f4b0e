"""Customer lifetime value: train, evaluate, score and publish.

The frame is ``clv_features``: history before a cutoff and spend from the
cutoff on. A seeded exact 80/20 split holds out rows, medians of the training
rows fill missing features, boosted regression trees are fitted on the
training rows, and the hold-out MAE is reported. Every row of the frame,
training rows included, is then scored and published as ``clv_scores``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.metrics import mean_absolute_error
from cartwheel.operators.ordering import exact_medians
from cartwheel.operators.prep import split_holdout
from cartwheel.plans.modeling import assembler, fill_stage, load_pipeline, persisted, save_pipeline
from cartwheel.sources.store import publish_scores, read_current

FEATURES = ["hist_spend", "hist_baskets", "recency_days"]
LABEL = "future_spend"


def boosted_trees(max_iter: int = 100, max_depth: int = 3, learning_rate: float = 0.1, seed: int = 42) -> GBTRegressor:
    """Squared-loss boosted trees.

    MLlib fits each tree to the loss gradient, which for squared error is
    twice the residual, so a step size of half the learning rate gives the
    usual residual-fitting update with that learning rate.
    """
    return GBTRegressor(
        featuresCol="features",
        labelCol=LABEL,
        maxIter=max_iter,
        maxDepth=max_depth,
        stepSize=learning_rate / 2.0,
        lossType="squared",
        seed=seed,
    )


def clv_pipeline(medians: dict, regressor) -> Pipeline:
    return Pipeline(
        stages=[fill_stage(medians), assembler([f"f_{c}" for c in FEATURES]), regressor]
    )


@dataclass
class ClvFit:
    model: PipelineModel
    medians: dict
    mae: float | None
    n_test: int
    split: DataFrame


def split_frame(frame: DataFrame, test_fraction: float = 0.2, seed: int = 117) -> DataFrame:
    """The frame with its hold-out ``split``. Splitting reads the frame several times, so it is computed once."""
    rows = persisted(frame)
    try:
        return persisted(split_holdout(rows, ["hshd_num"], test_fraction, seed))
    finally:
        rows.unpersist()


def fit_clv(
    frame: DataFrame,
    regressor=None,
    test_fraction: float = 0.2,
    split_seed: int = 117,
    split: DataFrame | None = None,
) -> ClvFit:
    """Split, learn training medians, fit, and measure hold-out MAE."""
    if split is None:
        split = split_frame(frame, test_fraction, split_seed)
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    medians = exact_medians(train, FEATURES)
    model = clv_pipeline(medians, regressor or boosted_trees()).fit(train)
    err = mean_absolute_error(model.transform(test), LABEL, "prediction").first()
    return ClvFit(model, medians, err["mae"], int(err["n"]), split)


def clv_scores(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """``hshd_num, clv_pred`` for every row, the prediction as DECIMAL(19,4)."""
    return model.transform(frame).select(
        "hshd_num", F.col("prediction").cast("decimal(19,4)").alias("clv_pred")
    )


def score_clv(frame: DataFrame, out_dir: str) -> tuple[DataFrame, dict]:
    """Fit, evaluate, save the model with its medians, publish ``clv_scores``.

    Returns the published table and a report with the hold-out MAE, the
    number of held-out rows and the published row count.
    """
    fit = fit_clv(frame)
    model_dir = save_pipeline(fit.model, os.path.join(out_dir, "models", "clv"))
    rows = publish_scores(clv_scores(fit.model, fit.split), os.path.join(out_dir, "clv_scores"), ["hshd_num"])
    fit.split.unpersist()
    spark = frame.sparkSession
    report = {"mae": fit.mae, "n_test": fit.n_test, "rows": rows, "model": model_dir, "medians": fit.medians}
    return read_current(spark, os.path.join(out_dir, "clv_scores")), report


def compare_models(frame: DataFrame, seed: int = 42) -> DataFrame:
    """Hold-out MAE of linear regression, random forest and boosted trees on one split."""
    split = split_frame(frame)
    candidates = {
        "linear_regression": LinearRegression(featuresCol="features", labelCol=LABEL),
        "random_forest": RandomForestRegressor(featuresCol="features", labelCol=LABEL, seed=seed),
        "gradient_boosting": boosted_trees(seed=seed),
    }
    rows = []
    for name, regressor in candidates.items():
        fit = fit_clv(frame, regressor, split=split)
        rows.append((name, fit.n_test, float(fit.mae) if fit.mae is not None else None))
    split.unpersist()
    return frame.sparkSession.createDataFrame(rows, "model string, n_test bigint, mae double")


def model_roundtrip(frame: DataFrame, model_dir: str) -> DataFrame:
    """Fit, save, load back and score every row with both models."""
    fit = fit_clv(frame)
    save_pipeline(fit.model, model_dir)
    loaded = load_pipeline(model_dir)
    fitted = fit.model.transform(fit.split).select("hshd_num", F.col("prediction").alias("pred_fitted"))
    again = loaded.transform(fit.split).select("hshd_num", F.col("prediction").alias("pred_loaded"))
    fit.split.unpersist()
    return fitted.join(again, "hshd_num").select("hshd_num", "pred_fitted", "pred_loaded")


def load_and_score(model_dir: str, frame: DataFrame) -> DataFrame:
    """Batch-score a frame with a saved lifetime value model."""
    return clv_scores(load_pipeline(model_dir), frame)

