"""Model fitting checked by optimality conditions and closed forms, and scoring by NumPy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from hydroframe.operators import models, svr


def _problem(n=120, d=6, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    y = np.sin(x[:, 0]) + 0.5 * x[:, 1] + 0.05 * rng.normal(size=n)
    return x, y


@pytest.mark.parametrize("c,eps", [(1.0, 0.01), (0.1, 0.0001), (10.0, 0.1)])
def test_kernel_svr_satisfies_kkt(c, eps):
    x, y = _problem()
    gamma = svr.scale_gamma(x)
    m = svr.fit_kernel_svr(x, y, c, eps, gamma, tol=1e-6)
    beta = np.zeros(len(y))
    beta[m.support] = m.coef
    assert abs(beta.sum()) < 1e-9
    assert np.all(np.abs(beta) <= c + 1e-12)
    r = y - (svr.rbf(x, x, gamma) @ beta + m.intercept)
    tol = 1e-4
    free_pos = (beta > 0) & (beta < c)
    free_neg = (beta < 0) & (beta > -c)
    assert np.all(np.abs(r[free_pos] - eps) < tol)
    assert np.all(np.abs(r[free_neg] + eps) < tol)
    assert np.all(np.abs(r[beta == 0]) <= eps + tol)
    assert np.all(r[beta >= c] >= eps - tol)
    assert np.all(r[beta <= -c] <= -eps + tol)


def test_kernel_svr_default_tolerance_near_optimal_objective():
    x, y = _problem(300, 20)
    gamma = svr.scale_gamma(x)
    loose = svr.fit_kernel_svr(x, y, 1.0, 0.01, gamma)
    tight = svr.fit_kernel_svr(x, y, 1.0, 0.01, gamma, tol=1e-8)
    assert abs(loose.objective - tight.objective) <= 1e-3 * abs(tight.objective)


def test_linear_svr_primal_not_improved_by_perturbation():
    x, y = _problem(80, 4)
    c, eps = 1.0, 0.05
    w, b = svr.fit_linear_svr(x, y, c, eps, tol=1e-9)

    def primal(w_, b_):
        loss = np.maximum(0, np.abs(y - x @ w_ - b_) - eps).sum()
        return 0.5 * (w_ @ w_ + b_ * b_) + c * loss

    best = primal(w, b)
    rng = np.random.default_rng(0)
    for _ in range(200):
        dw = rng.normal(scale=1e-3, size=w.shape)
        db = rng.normal(scale=1e-3)
        assert primal(w + dw, b + db) >= best - 1e-7


def test_principal_components_match_svd():
    rng = np.random.default_rng(5)
    z = rng.normal(size=(30, 8)) @ rng.normal(size=(8, 8))
    mean, comps, explained = svr.principal_components(z, 3)
    u, s, vt = np.linalg.svd(z - z.mean(0), full_matrices=False)
    for i in range(3):
        assert math.isclose(abs(comps[i] @ vt[i]), 1.0, rel_tol=1e-8)
    assert np.allclose(explained, (s[:3] ** 2) / (s ** 2).sum())
    wide = rng.normal(size=(6, 40))
    _, comps_w, _ = svr.principal_components(wide, 2)
    _, _, vt_w = np.linalg.svd(wide - wide.mean(0), full_matrices=False)
    assert math.isclose(abs(comps_w[0] @ vt_w[0]), 1.0, rel_tol=1e-8)


def test_fit_and_score_jobs_agree_with_numpy(spark):
    x, y = _problem(60, 5)
    base = dt.date(2000, 1, 1)
    rows = [("s", base + dt.timedelta(days=i), float(y[i]), [float(v) for v in x[i]]) for i in range(len(y))]
    rows += [("t", base + dt.timedelta(days=i), float(-y[i]), [float(v) for v in x[i]]) for i in range(30)]
    matrix = spark.createDataFrame(rows, "station_id string, date date, target double, features array<double>")
    fitted = models.fit_rbf_models(matrix)
    table = {r["station_id"]: r for r in fitted.collect()}
    assert table["s"]["n_train"] == 60 and table["t"]["n_train"] == 30
    preds = {(r["station_id"], r["date"]): r["predicted"]
             for r in models.score_models(matrix, fitted).collect()}
    assert len(preds) == 90
    m = table["s"]
    z = (x - np.array(m["feature_mean"])) / np.array(m["feature_scale"])
    f = svr.rbf(z, np.array(m["support_vectors"]), m["gamma"]) @ np.array(m["coef"]) + m["intercept"]
    expected = m["target_mean"] + m["target_scale"] * f
    got = np.array([preds[("s", base + dt.timedelta(days=i))] for i in range(60)])
    assert np.allclose(got, expected, rtol=1e-9, atol=1e-9)
    assert math.isclose(svr.r2_score(y, expected), m["train_r2"], rel_tol=1e-9)
    # Stations without a model get no rows.
    only_s = models.score_models(matrix, fitted.filter("station_id = 's'"))
    assert only_s.filter("station_id = 't'").count() == 0


def test_scenario_backtest_fits_once_per_fold(spark):
    from hydroframe.operators import splits
    x, y = _problem(40, 4)
    base = dt.date(2000, 1, 1)
    rows = [("s", base + dt.timedelta(days=i), float(y[i]), [float(v) for v in x[i]]) for i in range(40)]
    matrix = spark.createDataFrame(rows, "station_id string, date date, target double, features array<double>")
    folds = splits.expanding_splits(matrix, k=2, m=5, gap=1)
    # Substituted rows identical to the observed ones must get identical predictions.
    same = matrix.select("station_id", "date", "target", "features").crossJoin(
        spark.createDataFrame([(1, "normal"), (2, "dry")], "lead int, scenario string"))
    got = models.scenario_backtest(matrix, folds, same).toPandas()
    assert len(got) == 2 * 5 * 3
    assert set(got["fold"]) == {0, 1}
    lead0 = got[got["lead"] == 0].set_index(["date", "fold"])["predicted"]
    for lead in (1, 2):
        other = got[got["lead"] == lead].set_index(["date", "fold"])["predicted"]
        assert np.allclose(other.loc[lead0.index].to_numpy(), lead0.to_numpy())
    # Fold 0 trains on rows 0-28 only: its prediction for row 30 equals a direct fit.
    z_m, z_s = svr.zscore_params(x[:29])
    y_m, y_s = svr.zscore_params(y[:29][:, None])
    z = (x - z_m) / z_s
    g = svr.scale_gamma(z[:29])
    m = svr.fit_kernel_svr(z[:29], (y[:29] - y_m[0]) / y_s[0], 1.0, 0.01, g)
    direct = y_m[0] + y_s[0] * svr.predict_kernel(z[:29][m.support], m.coef, m.intercept, g, z[30:31])
    assert math.isclose(lead0.loc[(base + dt.timedelta(days=30), 0)], direct[0], rel_tol=1e-9)


def _related(n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Scaled rows of 720 features that are nearly copies of each other, like blocks of one season."""
    rng = np.random.default_rng(seed)
    season = np.stack([np.sin(np.arange(n) / 58 + i) + np.cumsum(rng.normal(size=n)) / n**0.5 for i in range(4)], 1)
    x = np.concatenate([np.roll(season, 10 * k, 0) * (1 + 0.05 * s) for k in range(36) for s in range(5)], 1)
    x += rng.normal(scale=0.01, size=x.shape)
    y = x[:, :8].sum(1) + 0.3 * np.abs(rng.normal(size=n))**3
    return (x - x.mean(0)) / x.std(0), (y - y.mean()) / y.std()


@pytest.mark.parametrize(("c", "eps"), [(1.0, 0.01), (100.0, 0.0)])
def test_linear_svr_of_strongly_related_features(c, eps):
    x, y = _related(1204)
    w, b = svr.fit_linear_svr(x, y, c, eps)
    residual = y - x @ w - b
    primal = 0.5 * (w @ w + b * b) + c * np.maximum(np.abs(residual) - eps, 0).sum()
    # No pull within its limits gives a dual value above the primal one; this one comes close to it.
    tight = svr.fit_linear_svr(x, y, c, eps, tol=2e-6)
    best = 0.5 * (tight[0] @ tight[0] + tight[1]**2) + c * np.maximum(np.abs(y - x @ tight[0] - tight[1]) - eps, 0).sum()
    assert best * (1 - 1e-5) <= primal <= best * (1 + 1e-4)


def test_warm_start_reaches_the_same_optimum():
    x, y = _problem(300, 20)
    gamma = svr.scale_gamma(x)
    cold = svr.fit_kernel_svr(x, y, 2.0, 0.01, gamma, tol=1e-7)
    warm = svr.fit_kernel_svr(x, y, 2.0, 0.01, gamma, tol=1e-7, start=2 * svr.fit_kernel_svr(x, y, 1.0, 0.1, gamma).weights)
    assert math.isclose(cold.objective, warm.objective, rel_tol=1e-8)
    assert np.allclose(cold.fitted, warm.fitted, atol=1e-5)
    assert np.allclose(svr.predict_kernel(x[cold.support], cold.coef, cold.intercept, gamma, x), cold.fitted)
    with pytest.raises(ValueError, match="missing"):
        svr.fit_kernel_svr(x, np.where(y == y[3], np.nan, y), 1.0, 0.1, gamma)


@pytest.mark.parametrize("linear", [False, True])
def test_search_scores_every_candidate_and_flags_edges(spark, linear):
    x, y = _problem(70, 3)
    base = dt.date(2000, 1, 1)
    rows = [("s", base + dt.timedelta(days=i), float(y[i]), [float(v) for v in x[i]], 0, "fit" if i < 50 else "validate") for i in range(70)]
    matrix = spark.createDataFrame(rows, "station_id string, date date, target double, features array<double>, fold int, role string")
    grid = models.parameter_grid(spark, (0.1, 1.0, 5.0), (0.1, 0.01), (1.0,) if linear else (0.3, 1.0, 4.0))
    scores = models.fold_scores(matrix.drop("fold", "role"), matrix.select("station_id", "date", "fold", "role"), grid, linear=linear)
    (xm, xs), (ym, ys) = svr.zscore_params(x[:50]), svr.zscore_params(y[:50, None])
    z, found, expected = (x - xm) / xs, {}, {}
    for r in scores.collect():
        found[r.c, r.epsilon, r.gamma_factor] = r.val_r2
        if linear:
            w, b = svr.fit_linear_svr(z[:50], (y[:50] - ym) / ys, r.c, r.epsilon)
            seen = z[50:] @ w + b
        else:
            gamma = svr.scale_gamma(z[:50]) * r.gamma_factor
            m = svr.fit_kernel_svr(z[:50], (y[:50] - ym) / ys, r.c, r.epsilon, gamma)
            seen = svr.predict_kernel(z[:50][m.support], m.coef, m.intercept, gamma, z[50:])
        expected[r.c, r.epsilon, r.gamma_factor] = svr.r2_score(y[50:], ym + ys * seen)
    assert found.keys() == expected.keys() and len(found) == grid.count()
    assert all(math.isclose(found[k], expected[k], abs_tol=2e-3) for k in found)
    best = models.best_candidates(models.tuning_surface(scores), grid).first()
    assert found[best.c, best.epsilon, best.gamma_factor] == best.best_r2 == max(found.values())
    assert best.c_at_edge == (best.c != 1.0) and best.eps_at_edge
    assert best.gamma_at_edge == (not linear and best.gamma_factor != 1.0)


def test_a_long_record_computes_each_part_of_its_kernel_once(monkeypatch):
    x, y = _problem(n=600)
    gamma, calls, distances = svr.scale_gamma(x), [], svr.squared_distances
    whole = svr.fit_kernel_svr(x, y, 1.0, 0.01, gamma, tol=1e-5)
    monkeypatch.setattr(svr, "KERNEL_CACHE_BYTES", 700_000)  # room for one of three parts
    monkeypatch.setattr(svr, "squared_distances", lambda a, b: calls.append(len(a)) or distances(a, b))
    filed = svr.fit_kernel_svr(x, y, 1.0, 0.01, gamma, tol=1e-5)
    assert sorted(calls) == [88, 256, 256]
    assert math.isclose(whole.objective, filed.objective, rel_tol=1e-6)


def test_kernels_of_longer_records_take_single_precision_and_the_fit_reuses_them(monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(svr.DOUBLE_ROWS + 10, 6))
    y = x[:, 0] + np.sin(x[:, 1])
    kernel = svr.training_kernel(svr.training_distances(x), 0.1)
    assert kernel.row(3).dtype == np.float32
    assert np.allclose(kernel.row(3), svr.rbf(x[3:4], x, 0.1)[0], atol=1e-6)

    monkeypatch.setattr(svr, "predict_kernel", None)  # the fit already knows what it says of its own rows
    rows = pd.DataFrame({"station_id": "A", "features": list(x[:60]), "target": y[:60], "c": 1.0, "epsilon": 0.01, "gamma_factor": 1.0})
    assert models._fit_rbf_task(rows)["train_r2"].iloc[0] > 0.9


def test_each_fit_of_a_search_begins_from_the_nearest_candidate_before(monkeypatch):
    x, y = _problem(200, 5)
    fit, begun = svr.fit_kernel_svr, []

    def watched(zf, zy, c, epsilon, gamma, kernel=None, start=None):
        model = fit(zf, zy, c, epsilon, gamma, kernel=kernel, start=start)
        begun.append((c, epsilon, start, model.weights))
        return model

    monkeypatch.setattr(svr, "fit_kernel_svr", watched)
    grid = [(0, 0.1, 0.001, 1.0), (1, 0.1, 0.01, 1.0), (2, 0.2, 0.001, 1.0), (3, 0.2, 0.01, 1.0)]
    scores = list(models._radial_scores(x, y, x[:50], grid))
    assert sorted(candidate for candidate, _, _ in scores) == grid
    weights = {(c, epsilon): own for c, epsilon, _, own in begun}
    starts = {(c, epsilon): start for c, epsilon, start, _ in begun}
    assert starts[0.1, 0.001] is None
    np.testing.assert_array_equal(starts[0.1, 0.01], weights[0.1, 0.001])
    np.testing.assert_allclose(starts[0.2, 0.001], 2 * weights[0.1, 0.001])
    np.testing.assert_array_equal(starts[0.2, 0.01], weights[0.2, 0.001])


def test_long_models_predict_in_single_precision(monkeypatch):
    x, _ = _problem(60, 5)
    coef = np.linspace(-1, 1, 60)
    exact = svr.predict_kernel(x, coef, 0.5, 0.2, x)
    np.testing.assert_allclose(exact, svr.rbf(x, x, 0.2) @ coef + 0.5, rtol=1e-12)
    monkeypatch.setattr(svr, "DOUBLE_ROWS", 10)
    kernel, kinds = svr.rbf, set()
    monkeypatch.setattr(svr, "rbf", lambda a, b, gamma: kinds.add((a.dtype.name, b.dtype.name)) or kernel(a, b, gamma))
    np.testing.assert_allclose(svr.predict_kernel(x, coef, 0.5, 0.2, x), exact, atol=1e-5)
    assert kinds == {("float32", "float32")}
