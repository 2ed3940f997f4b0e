import numpy as np
import pytest

from cartwheel.operators.calibration import calibrate, fit_platt


def _objective(a, b, s, y):
    n_pos, n_neg = (y == 1).sum(), (y == 0).sum()
    t = np.where(y == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    f = a * s + b
    return float(np.sum(np.logaddexp(0, f) - (1 - t) * f))


def test_platt_reaches_the_optimum(spark):
    rng = np.random.default_rng(7)
    s = rng.integers(0, 20, 800) / 19.0
    y = (rng.random(800) < 1 / (1 + np.exp(-(4 * s - 2)))).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(s, y)], "s double, y int")
    model = fit_platt(df, "s", "y")
    best = _objective(model.a, model.b, s, y)
    for da, db in ((1e-3, 0), (-1e-3, 0), (0, 1e-3), (0, -1e-3)):
        assert _objective(model.a + da, model.b + db, s, y) > best
    # the fitted slope is negative for a score that grows with the label
    assert model.a < 0


def test_platt_on_separable_classes_stays_finite(spark):
    df = spark.createDataFrame([(0.1, 0)] * 30 + [(0.9, 1)] * 10, "s double, y int")
    model = fit_platt(df, "s", "y")
    assert np.isfinite(model.a) and np.isfinite(model.b)
    probs = {r.s: r.p for r in calibrate(df, "s", model, "p").distinct().collect()}
    assert 0 < probs[0.1] < probs[0.9] < 1
    # the optimum reproduces Platt's smoothed targets on separable data
    assert abs(probs[0.9] - 11 / 12) < 1e-6 and abs(probs[0.1] - 1 / 32) < 1e-6


def test_platt_refuses_empty_input(spark):
    with pytest.raises(ValueError):
        fit_platt(spark.createDataFrame([], "s double, y int"), "s", "y")
