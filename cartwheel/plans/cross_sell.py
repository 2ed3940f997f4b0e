"""The model-based cross-sell table: one boosted classifier per seed product,
each scoring a fixed probe basket (spend 20, 4 items, Saturday) for every
other seed, keeping ten targets per seed.

Its training rows pair every seed basket (label 1) with an exact copy
labelled 0, and the target product is not a feature, so the models cannot
tell the labels apart and every candidate of a seed receives the same probe
score. The per-seed top ten is therefore decided by the tie-break (smallest
target ids). ``attach_probability`` in ``operators.baskets`` measures what
the cross-sell page describes and is the recommender to use in practice.

Boosted trees only see which bin a value lies in. Baskets are therefore
counted per seed, bins, weekday, label and split in one aggregation, and all
seeds are fitted in parallel on those counts, whose number does not depend on
the number of baskets.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.baskets import (
    basket_training_set,
    cross_sell_candidates,
    seed_basket_features,
    seed_products,
    top_targets_per_seed,
)
from cartwheel.operators.prep import split_holdout
from cartwheel.session import reliable_checkpoint
from cartwheel.sources.store import publish_scores, read_current

NUMERIC = ["basket_spend", "basket_items"]
BINS = 32
PROBE = {"basket_spend": 20.0, "basket_items": 4, "dow": "Saturday"}

_MODEL = "seed_prod long, n_train long, n_test long, auc double, base_prob double, probe_prob double, model string"


def training_split(tx: DataFrame, n_seeds: int = 40, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """The labelled seed-basket rows, split 80/20 within each (seed, label);
    both rows of a basket land on the same side.

    Baskets are dealt out before they are labelled, so each is sorted once."""
    features = seed_basket_features(tx, seed_products(tx, n_seeds))
    return basket_training_set(split_holdout(features, ["seed_prod", "basket_num"], test_fraction, seed, strata=["seed_prod"]))


def binned_counts(split: DataFrame) -> DataFrame:
    """Rows per seed, bin of each number, weekday, label and split.

    Bin edges are per-seed quantiles of the training rows, whose median also
    fills missing numbers.
    """
    train = F.col("split") == "train"
    at = F.array(*[F.lit(i / BINS) for i in range(1, BINS)])
    edges = split.groupBy("seed_prod").agg(
        *[F.percentile_approx(F.when(train, F.col(c).cast("double")), at, 10000).alias(f"{c}_edges") for c in NUMERIC]
    )
    # One row per seed, a number that the caller sets.
    rows = split.join(F.broadcast(edges), "seed_prod")
    for c in NUMERIC:
        known = F.coalesce(F.col(c).cast("double"), F.element_at(f"{c}_edges", BINS // 2), F.lit(0.0))
        rows = rows.withColumn("_value", known).withColumn(
            f"{c}_bin", F.coalesce(F.size(F.filter(f"{c}_edges", lambda e: e < F.col("_value"))), F.lit(0))
        )
    keys = ["seed_prod", *[f"{c}_bin" for c in NUMERIC], "dow", "label", "split"]
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), *[F.first(f"{c}_edges").alias(f"{c}_edges") for c in NUMERIC]
    )


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))


def _grow(x: np.ndarray, n: np.ndarray, error: np.ndarray, slope: np.ndarray, depth: int) -> dict:
    """A regression tree over binned columns, each cell weighing its ``n`` rows."""
    best = (1e-9 * n.sum(), None, None)
    if depth:
        whole = error.sum() ** 2 / n.sum()
        for column in range(x.shape[1]):
            for edge in np.unique(x[:, column])[:-1]:
                left = x[:, column] <= edge
                gain = error[left].sum() ** 2 / n[left].sum() + error[~left].sum() ** 2 / n[~left].sum() - whole
                if gain > best[0]:
                    best = (gain, column, edge)
    _, column, edge = best
    if column is None:
        return {"value": float(error.sum() / max(slope.sum(), 1e-12))}
    left = x[:, column] <= edge
    sides = [_grow(x[side], n[side], error[side], slope[side], depth - 1) for side in (left, ~left)]
    return {"column": int(column), "edge": int(edge), "sides": sides}


def _tree_values(tree: dict, x: np.ndarray) -> np.ndarray:
    if "value" in tree:
        return np.full(len(x), tree["value"])
    left = x[:, tree["column"]] <= tree["edge"]
    return np.where(left, *[_tree_values(side, x) for side in tree["sides"]])


def boost(x: np.ndarray, positive: np.ndarray, n: np.ndarray, trees: int, depth: int, rate: float) -> tuple[float, list[dict]]:
    """Starting margin and trees of a boosted classifier on cells of ``n`` rows, ``positive`` of them labelled 1."""
    if not n.sum():
        return 0.0, []
    share = np.clip(positive.sum() / n.sum(), 1e-6, 1 - 1e-6)
    start = float(np.log(share / (1 - share)))
    margin, grown = np.full(len(n), start), []
    for _ in range(trees):
        p = _probability(margin)
        tree = _grow(x, n, positive - n * p, n * p * (1 - p), depth)
        margin = margin + rate * _tree_values(tree, x)
        grown.append(tree)
    return start, grown


def _auc(p: np.ndarray, positive: np.ndarray, negative: np.ndarray) -> float | None:
    """Share of (1, 0) pairs that the score puts in order, ties counted half."""
    if not positive.sum() or not negative.sum():
        return None
    _, group = np.unique(p.round(12), return_inverse=True)
    ones, zeros = np.bincount(group, weights=positive), np.bincount(group, weights=negative)
    return float((ones * (np.cumsum(zeros) - zeros / 2)).sum() / (ones.sum() * zeros.sum()))


def fit_seed_models(split: DataFrame, max_iter: int = 100, max_depth: int = 3, learning_rate: float = 0.1) -> DataFrame:
    """One row per seed: sizes, hold-out AUC, mean training probability, the
    probe basket's probability and the model as JSON (bin edges, weekdays and
    trees). A seed without training rows has no trees and answers 0.5."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        days = sorted(set(rows["dow"].dropna()))
        edges = [[] if (e := rows[f"{c}_edges"].iloc[0]) is None else [float(v) for v in e] for c in NUMERIC]

        def features(bins, dow):
            return np.column_stack([*bins, *[np.asarray(dow == day, dtype=int) for day in days]])

        x = features([rows[f"{c}_bin"] for c in NUMERIC], rows["dow"])
        cells, cell = np.unique(x, axis=0, return_inverse=True)

        def count(side, label):
            chosen = (rows["split"] == side) & (rows["label"] == label)
            return np.bincount(cell.ravel(), weights=rows["n"] * chosen, minlength=len(cells))

        ones, zeros = count("train", 1), count("train", 0)
        seen = ones + zeros > 0
        start, trees = boost(cells[seen], ones[seen], (ones + zeros)[seen], max_iter, max_depth, learning_rate)

        def score(x):
            return _probability(start + learning_rate * sum((_tree_values(t, x) for t in trees), np.zeros(len(x))))

        p = score(cells)
        bins = [[np.searchsorted(e, PROBE[c], side="left")] for c, e in zip(NUMERIC, edges, strict=True)]
        probe = score(features(bins, np.array([PROBE["dow"]])))
        test = count("test", 1), count("test", 0)
        n_train = int((ones + zeros).sum())
        model = {"edges": dict(zip(NUMERIC, edges, strict=True)), "weekdays": days, "start": start, "rate": learning_rate, "trees": trees}
        base = float((p * (ones + zeros)).sum() / n_train) if n_train else 0.5
        row = (int(rows["seed_prod"].iloc[0]), n_train, int(sum(test).sum()), _auc(p, *test), base, float(probe[0]), json.dumps(model))
        return pd.DataFrame([row], columns=[c.split()[0] for c in _MODEL.split(", ")])

    return reliable_checkpoint(binned_counts(split).groupBy("seed_prod").applyInPandas(fit, _MODEL))


def seed_metrics(models: DataFrame) -> DataFrame:
    return models.select("seed_prod", "n_train", "n_test", "auc", "base_prob")


def probe_scores(tx: DataFrame, models: DataFrame, n_seeds: int = 40) -> DataFrame:
    """Every seed-target candidate with its seed model's probe probability."""
    candidates = cross_sell_candidates(seed_products(tx, n_seeds))
    probs = models.select("seed_prod", F.col("probe_prob").alias("prob_attach"))
    # One row per seed (bounded by n_seeds).
    return candidates.join(F.broadcast(probs), "seed_prod").select("seed_prod", "target_prod", "prob_attach")


def train_cross_sell(tx: DataFrame, n_seeds: int = 40, max_iter: int = 100) -> DataFrame:
    return fit_seed_models(training_split(tx, n_seeds), max_iter=max_iter)


def score_cross_sell(tx: DataFrame, out_dir: str, n_seeds: int = 40, k: int = 10, max_iter: int = 100) -> tuple[DataFrame, dict]:
    """Fit per-seed models, keep ``k`` targets per seed, publish ``cross_sell``
    and save one model per seed."""
    models = train_cross_sell(tx, n_seeds, max_iter)
    scores = top_targets_per_seed(probe_scores(tx, models, n_seeds), k).select("seed_prod", "target_prod", "prob_attach")
    table_dir = os.path.join(out_dir, "cross_sell")
    rows = publish_scores(scores, table_dir, ["seed_prod", "target_prod"])
    models.select("seed_prod", "model").write.partitionBy("seed_prod").text(os.path.join(out_dir, "models", "cross_sell"))
    report = {"rows": rows, "auc": {r["seed_prod"]: r["auc"] for r in models.select("seed_prod", "auc").collect()}}
    return read_current(tx.sparkSession, table_dir), report
