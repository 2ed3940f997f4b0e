import numpy as np
import pandas as pd

from cartwheel.operators.metrics import mean_absolute_error, roc_auc
from cartwheel.operators.ordering import exact_median, exact_medians, prefix_totals


def _values(seed, n, distinct):
    rng = np.random.default_rng(seed)
    return rng.integers(0, distinct, n).astype(float) / 4.0


def test_exact_medians_match_numpy_with_ties_and_nulls(spark):
    vals = _values(1, 501, 40)
    rows = [(float(v) if i % 7 else None, float(i)) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = exact_medians(df, ["a", "b"])
    a = np.array([r[0] for r in rows if r[0] is not None])
    assert got["a"] == float(np.median(a))
    assert got["b"] == float(np.median(np.arange(501.0)))


def test_even_count_median_is_mean_of_middle(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (10.0,), (20.0,)], "x double")
    assert exact_medians(df, ["x"]) == {"x": 6.0}


def test_all_null_column_has_no_median(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "x double, y double")
    assert exact_medians(df, ["x", "y"]) == {"x": None, "y": 1.5}


def test_grouped_median_with_a_dominant_group(spark):
    rng = np.random.default_rng(3)
    g = np.where(rng.random(3000) < 0.7, 0, rng.integers(1, 5, 3000))
    v = rng.normal(size=3000).round(2)
    pdf = pd.DataFrame({"g": g.astype(int), "v": v})
    got = {r["g"]: r["median"] for r in exact_median(spark.createDataFrame(pdf), "v", by=["g"], buckets=16)}
    want = pdf.groupby("g")["v"].median().to_dict()
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k] - want[k]) < 1e-12


def test_prefix_totals_equal_cumulative_sums(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 400), "k": rng.permutation(400), "w": rng.integers(1, 5, 400)})
    pdf["b"] = pdf["k"] // 37
    got = prefix_totals(spark.createDataFrame(pdf), ["g"], "b", ["k"], "w", "before").toPandas()
    pdf = pdf.sort_values(["g", "k"])
    pdf["want"] = pdf.groupby("g")["w"].cumsum() - pdf["w"]
    merged = got.merge(pdf, on=["g", "k"])
    assert (merged["before"] == merged["want"]).all() and len(merged) == 400


def _brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)], "y int, s double")
    assert roc_auc(df, "y", "s").first()["auc"] == 0.875


def test_auc_matches_brute_force_per_group(spark):
    rng = np.random.default_rng(11)
    rows = [(int(g), int(y), float(s)) for g, y, s in zip(rng.integers(0, 3, 600), rng.integers(0, 2, 600),
                                                          rng.integers(0, 30, 600) / 10.0)]
    rows += [(9, 1, 0.3)]  # a group with positives only
    got = {r["g"]: r for r in roc_auc(spark.createDataFrame(rows, "g int, y int, s double"), "y", "s", by=["g"], buckets=8).collect()}
    for g in (0, 1, 2):
        sub = [(y, s) for gg, y, s in rows if gg == g]
        want = _brute_auc([y for y, _ in sub], [s for _, s in sub])
        assert abs(got[g]["auc"] - want) < 1e-12
        assert got[g]["n_pos"] + got[g]["n_neg"] == len(sub)
    assert got[9]["auc"] is None


def test_mae(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 1.0), (2.0, 2.0)], "y double, p double")
    r = mean_absolute_error(df, "y", "p").first()
    assert r["n"] == 3 and abs(r["mae"] - 1.0) < 1e-12
