"""Per-station model jobs: scaling, components, fitting, scoring and tuning.

Spark ML has no support vector regression, so fitting runs in grouped
``applyInPandas`` tasks: Spark shuffles each task's rows (one station, or one
station and fold) to one Python worker over Arrow, the worker fits with the
NumPy solvers in :mod:`hydroframe.operators.svr`, and the results come back as
rows.  A task holds one station's matrix rows, bounded by the length of its
daily record however much telemetry the gauge sent.  Models are rows of a
``models`` table (scaler, support vectors, coefficients), never pickles.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import groupby, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydroframe.operators import series, svr

# Defaults of a single fit: penalty and tube width on the scaled target.
DEFAULT_C = 1.0
DEFAULT_EPSILON = 0.01
# Search grid of the tuning jobs: C = logspace(-1.2, -0.7, 5), epsilon = logspace(-4, -3, 4).
C_RANGE = [float(v) for v in np.logspace(-1.2, -0.7, 5)]
EPSILON_RANGE = [float(v) for v in np.logspace(-4, -3, 4)]

MODEL_SCHEMA = (
    "station_id string, c double, epsilon double, gamma double, "
    "feature_mean array<double>, feature_scale array<double>, target_mean double, target_scale double, "
    "support_vectors array<array<double>>, coef array<double>, intercept double, "
    "n_train bigint, n_support bigint, train_r2 double")
LINEAR_SCHEMA = ("station_id string, c double, epsilon double, "
                 "feature_mean array<double>, feature_scale array<double>, target_mean double, "
                 "target_scale double, n_train bigint, weights array<double>, intercept double, train_r2 double")
SCORE_SCHEMA = ("station_id string, fold int, n_components int, candidate_id int, c double, epsilon double, gamma_factor double, "
                "train_r2 double, val_r2 double")
PREDICTION_SCHEMA = "station_id string, date date, fold int, predicted double, observed double"


def parameter_grid(spark, c_range=None, epsilon_range=None, gamma_factors=(1.0,)) -> DataFrame:
    """(candidate_id, c, epsilon, gamma_factor): the product of the axes, C-major, ids from 0.

    A ``gamma_factor`` multiplies the kernel width that follows from the data.
    """
    axes = product(c_range or C_RANGE, epsilon_range or EPSILON_RANGE, gamma_factors)
    return spark.createDataFrame([(i, float(c), float(e), float(g)) for i, (c, e, g) in enumerate(axes)],
                                 "candidate_id int, c double, epsilon double, gamma_factor double")


@dataclass(frozen=True)
class PackedMatrix:
    """A feature matrix whose features are made where they are used.

    ``rows`` are those of :func:`series.packed_matrix`: a few dozen values a day take the way to a
    task, where its features would be several hundred.
    """
    rows: DataFrame
    t_unit: int
    t_length: int

    def dates(self) -> DataFrame:
        """(station_id, date) of the matrix rows."""
        return self.rows.filter("usable").select("station_id", "date")

    def of(self, stations: DataFrame) -> PackedMatrix:
        """The matrix of the stations in ``stations`` alone."""
        return replace(self, rows=self.rows.join(stations, "station_id", "left_semi"))


def _stack(arrays: pd.Series) -> np.ndarray:
    return np.asarray(np.stack(arrays.to_numpy()), dtype=np.float64)


def _with_params(matrix: DataFrame, params: DataFrame | None, c: float, epsilon: float) -> DataFrame:
    """Rows with the c, epsilon and gamma_factor of their station in ``params``, or the defaults."""
    usual = {"c": c, "epsilon": epsilon, "gamma_factor": 1.0}
    if params is None:
        return matrix.withColumns({name: F.lit(value) for name, value in usual.items()})
    own = [name for name in usual if name in params.columns]
    return (matrix.join(params.select("station_id", *own), "station_id", "left")
            .withColumns({name: F.coalesce(name, F.lit(value)) if name in own else F.lit(value) for name, value in usual.items()}))


def _on_folds(matrix: DataFrame | PackedMatrix, splits: DataFrame, task: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
              params: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """The results of ``task`` for the rows of each station and fold, which ``params`` may give further columns.

    A station's rows meet the folds of their dates in one task, so features are shipped once
    however many folds there are; the folds of a station are taken one after the other.  The rows
    of a packed matrix are small, so each fold gets its own and a task.
    """
    # Folds are made from the matrix itself; new columns keep the two sides of the grouping apart.
    folds = splits.dropna(subset=["station_id", "date"]).select(*[F.col(c).alias(c) for c in ("station_id", "date", "fold", "role")])

    def station(rows: pd.DataFrame, folds: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or folds.empty:
            return pd.DataFrame(columns=names)
        if lags:
            rows = series.unpacked_station(rows.drop(columns="fold"), *lags)
        placed = folds.merge(rows.drop(columns="station_id"), on="date")
        done = [task(fold.reset_index(drop=True)) for _, fold in placed.groupby("fold")]
        done = [part for part in done if len(part)]
        return pd.concat(done, ignore_index=True) if done else pd.DataFrame(columns=names)

    names = [column.split()[0] for column in schema.split(", ")]
    packed = isinstance(matrix, PackedMatrix)
    lags = (matrix.t_unit, matrix.t_length) if packed else None
    if packed:
        numbers = folds.groupBy("station_id").agg(F.collect_set("fold").alias("folds"))
        rows = params(matrix.rows).join(numbers, "station_id").withColumn("fold", F.explode("folds")).drop("folds")
        keys = ["station_id", "fold"]
        rows, folds = series.by_station(rows, "fold"), series.by_station(folds, "fold")
    else:
        rows, keys = params(matrix.select("station_id", "date", "target", "features")), ["station_id"]
    return rows.groupBy(*keys).cogroup(folds.groupBy(*keys)).applyInPandas(station, schema)


def _on_stations(matrix: DataFrame | PackedMatrix, params: DataFrame | None, c: float, epsilon: float,
                 task: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """The results of ``task`` for all rows of each station."""
    if not isinstance(matrix, PackedMatrix):
        rows = _with_params(matrix.select("station_id", "target", "features"), params, c, epsilon)
        return rows.groupBy("station_id").applyInPandas(task, schema)
    lags = matrix.t_unit, matrix.t_length

    def station(rows: pd.DataFrame) -> pd.DataFrame:
        rows = series.unpacked_station(rows, *lags)
        return task(rows) if len(rows) else pd.DataFrame(columns=[column.split()[0] for column in schema.split(", ")])

    return series.by_station(_with_params(matrix.rows, params, c, epsilon)).groupBy("station_id").applyInPandas(station, schema)


def _params(pdf: pd.DataFrame) -> tuple[float, float, float]:
    return tuple(float(pdf[name].iloc[0]) for name in ("c", "epsilon", "gamma_factor"))


def _fit_group(x: np.ndarray, y: np.ndarray, c: float, epsilon: float, gamma_factor: float = 1.0):
    xm, xs = svr.zscore_params(x)
    ym, ys = svr.zscore_params(y[:, None])
    z = (x - xm) / xs
    zy = (y - ym[0]) / ys[0]
    model = svr.fit_kernel_svr(z, zy, c, epsilon, svr.scale_gamma(z) * gamma_factor)
    return xm, xs, float(ym[0]), float(ys[0]), z, model


def _fit_rbf_task(pdf: pd.DataFrame) -> pd.DataFrame:
    x, y = _stack(pdf["features"]), pdf["target"].to_numpy(dtype=np.float64)
    c, eps, factor = _params(pdf)
    xm, xs, ym, ys, z, model = _fit_group(x, y, c, eps, factor)
    return pd.DataFrame([{
        "station_id": pdf["station_id"].iloc[0], "c": c, "epsilon": eps, "gamma": model.gamma,
        "feature_mean": xm.tolist(), "feature_scale": xs.tolist(), "target_mean": ym, "target_scale": ys,
        "support_vectors": z[model.support].tolist(), "coef": model.coef.tolist(),
        "intercept": model.intercept, "n_train": len(y), "n_support": len(model.support),
        "train_r2": svr.r2_score(y, ym + ys * model.fitted)}])


def fit_rbf_models(matrix: DataFrame | PackedMatrix, params: DataFrame | None = None,
                   c: float = DEFAULT_C, epsilon: float = DEFAULT_EPSILON) -> DataFrame:
    """One RBF model row per station, fitted on all its z-scored matrix rows.

    ``params`` (station_id, c, epsilon and perhaps gamma_factor) overrides the defaults per station.
    """
    return _on_stations(matrix, params, c, epsilon, _fit_rbf_task, MODEL_SCHEMA)


def _fit_linear_task(pdf: pd.DataFrame) -> pd.DataFrame:
    x, y = _stack(pdf["features"]), pdf["target"].to_numpy(dtype=np.float64)
    c, eps, _ = _params(pdf)
    xm, xs = svr.zscore_params(x)
    ym, ys = svr.zscore_params(y[:, None])
    z = (x - xm) / xs
    w, b = svr.fit_linear_svr(z, (y - ym[0]) / ys[0], c, eps)
    fitted = ym[0] + ys[0] * (z @ w + b)
    return pd.DataFrame([{
        "station_id": pdf["station_id"].iloc[0], "c": c, "epsilon": eps,
        "feature_mean": xm.tolist(), "feature_scale": xs.tolist(), "target_mean": float(ym[0]),
        "target_scale": float(ys[0]), "n_train": len(y), "weights": w.tolist(), "intercept": b,
        "train_r2": svr.r2_score(y, fitted)}])


def fit_linear_models(matrix: DataFrame | PackedMatrix, params: DataFrame | None = None,
                      c: float = DEFAULT_C, epsilon: float = DEFAULT_EPSILON) -> DataFrame:
    """One linear model row per station (weights on the z-scored features)."""
    return _on_stations(matrix, params, c, epsilon, _fit_linear_task, LINEAR_SCHEMA)


def _score_task(rows: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
    if rows.empty or models.empty:
        return pd.DataFrame({"station_id": pd.Series(dtype=str), "date": pd.Series(dtype="object"),
                             "predicted": pd.Series(dtype=float)})
    m = models.iloc[0]
    z = (_stack(rows["features"]) - np.asarray(m["feature_mean"])) / np.asarray(m["feature_scale"])
    sv = _stack(pd.Series(list(m["support_vectors"]))) if len(m["coef"]) else np.zeros((0, z.shape[1]))
    f = svr.predict_kernel(sv, np.asarray(m["coef"], dtype=np.float64), float(m["intercept"]),
                           float(m["gamma"]), z)
    return pd.DataFrame({"station_id": rows["station_id"].to_numpy(), "date": rows["date"].to_numpy(),
                         "predicted": float(m["target_mean"]) + float(m["target_scale"]) * f})


def score_models(features: DataFrame, models: DataFrame) -> DataFrame:
    """(station_id, date, predicted) for every feature row of a station with a model.

    Feature rows and the station's model meet in one co-grouped task, so a
    model is shipped once per station rather than broadcast to every task.
    """
    rows = features.select("station_id", "date", "features")
    return (rows.groupBy("station_id").cogroup(models.groupBy("station_id"))
            .applyInPandas(_score_task, "station_id string, date date, predicted double"))


def _standardize_task(pdf: pd.DataFrame) -> pd.DataFrame:
    train = (pdf["role"] == "train").to_numpy()
    x, y = _stack(pdf["features"]), pdf["target"].to_numpy(dtype=np.float64)
    if train.any():
        xm, xs = svr.zscore_params(x[train])
        ym, ys = svr.zscore_params(y[train][:, None])
    else:
        xm, xs = np.zeros(x.shape[1]), np.ones(x.shape[1])
        ym, ys = np.zeros(1), np.ones(1)
    z = (x - xm) / xs
    return pd.DataFrame({"station_id": pdf["station_id"].to_numpy(), "date": pdf["date"].to_numpy(),
                         "fold": pdf["fold"].to_numpy(), "z_target": (y - ym[0]) / ys[0],
                         "z_features": list(z)})


def standardize(matrix: DataFrame | PackedMatrix, splits: DataFrame) -> DataFrame:
    """Z-scores per station and fold from the fold's train rows, applied to all its rows."""
    return _on_folds(matrix, splits, _standardize_task,
                     "station_id string, date date, fold int, z_target double, z_features array<double>")


def _components_task(n: int):
    def task(pdf: pd.DataFrame) -> pd.DataFrame:
        out = _standardize_task(pdf)
        z = _stack(out["z_features"])
        train = (pdf["role"] == "train").to_numpy()
        mean, comps, explained = svr.principal_components(z[train] if train.any() else z, n)
        return out[["station_id", "date", "fold"]].assign(scores=list((z - mean) @ comps.T), explained=[explained.tolist()] * len(out))
    return task


def pca_features(matrix: DataFrame | PackedMatrix, splits: DataFrame, n: int = 10) -> DataFrame:
    """Scores on the ``n`` leading components of each station-fold's train rows, after z-scoring.

    A fold is standardized and projected in one task: its z-scores are as large as the matrix
    itself, its scores small.
    """
    return _on_folds(matrix, splits, _components_task(n),
                     "station_id string, date date, fold int, scores array<double>, explained array<double>")


def _design(pdf: pd.DataFrame, components: int | None, fit_mask: np.ndarray):
    """Scaled (and optionally projected) features and target, scaling from ``fit_mask`` rows."""
    x, y = _stack(pdf["features"]), pdf["target"].to_numpy(dtype=np.float64)
    xm, xs = svr.zscore_params(x[fit_mask])
    ym, ys = svr.zscore_params(y[fit_mask][:, None])
    z = (x - xm) / xs
    if components:
        mean, comps, _ = svr.principal_components(z[fit_mask], components)
        z = (z - mean) @ comps.T
    return z, y, float(ym[0]), float(ys[0])


def _radial_scores(zf, zy, zv, grid):
    """Candidate and predictions of fit and validation rows, each fit begun from that of the nearest candidate before.

    That is the one with the next smaller epsilon, or for the smallest epsilon the one with the next smaller C.
    """
    several = len({g[3] for g in grid}) > 1
    distances, apart, gamma = svr.training_distances(zf, keep=several), svr.squared_distances(zv, zf), svr.scale_gamma(zf)
    for factor, same_width in groupby(sorted(grid, key=lambda g: (g[3], g[1], g[2])), key=lambda g: g[3]):
        kernel, seen = svr.training_kernel(distances, gamma * factor), np.exp(-gamma * factor * apart)
        start, last = None, 1.0
        for c, same_c in groupby(same_width, key=lambda g: g[1]):
            near = None if start is None else np.clip(start * (c / last), -c, c)
            start, last = None, c
            for candidate in same_c:
                model = svr.fit_kernel_svr(zf, zy, c, candidate[2], gamma * factor, kernel=kernel, start=near)
                near = model.weights
                start = near if start is None else start
                yield candidate, model.fitted, seen @ model.weights + model.intercept


def _linear_scores(zf, zy, zv, grid):
    for candidate in grid:
        w, b = svr.fit_linear_svr(zf, zy, *candidate[1:3])
        yield candidate, zf @ w + b, zv @ w + b


def _search_task(grid: list[tuple[int, float, float, float]], components: list[int] | None, linear: bool):
    def task(pdf: pd.DataFrame) -> pd.DataFrame:
        fit = (pdf["role"] == "fit").to_numpy()
        val = (pdf["role"] == "validate").to_numpy()
        out = []
        if fit.sum() >= 2 and val.any():
            # The components of the largest size hold those of every smaller one.
            z, y, ym, ys = _design(pdf, max(components) if components else None, fit)
            zy = (y[fit] - ym) / ys
            for size in components or [None]:
                scores = (_linear_scores if linear else _radial_scores)(z[fit, :size], zy, z[val, :size], grid)
                for candidate, fitted, seen in scores:
                    out.append((pdf["station_id"].iloc[0], int(pdf["fold"].iloc[0]), size, *candidate,
                                svr.r2_score(y[fit], ym + ys * fitted), svr.r2_score(y[val], ym + ys * seen)))
        return pd.DataFrame(out, columns=["station_id", "fold", "n_components", "candidate_id", "c", "epsilon", "gamma_factor",
                                          "train_r2", "val_r2"]).astype({"n_components": "Int64"})
    return task


def fold_scores(matrix: DataFrame | PackedMatrix, inner: DataFrame, grid: DataFrame,
                components: list[int] | None = None, linear: bool = False) -> DataFrame:
    """Per station, fold and candidate: r2 on the fold's fit rows and on its validation rows.

    One task per station gets its rows once and fits every candidate on each fold; radial
    ones share the distances between rows, whatever their kernel width.
    """
    cands = [(int(r["candidate_id"]), float(r["c"]), float(r["epsilon"]), float(r["gamma_factor"])) for r in grid.collect()]
    return _on_folds(matrix, inner,
                     _search_task(cands, components, linear), SCORE_SCHEMA)


def tuning_surface(scores: DataFrame) -> DataFrame:
    """Mean fit and validation r2 per station, component count and candidate, and their gap."""
    return (scores.groupBy("station_id", "n_components", "candidate_id", "c", "epsilon", "gamma_factor")
            .agg(F.avg("train_r2").alias("mean_train_r2"), F.avg("val_r2").alias("mean_val_r2"))
            .withColumn("gap", F.col("mean_train_r2") - F.col("mean_val_r2")))


def best_candidates(surface: DataFrame, grid: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Highest mean validation r2 per station, ties to smaller keys; flags for winners at the edge of an axis.

    A kernel width that was not searched has no edge.
    """
    keys, axes = extra_keys or [], {"c": "c_at_edge", "epsilon": "eps_at_edge", "gamma_factor": "gamma_at_edge"}
    w = Window.partitionBy("station_id").orderBy(F.col("mean_val_r2").desc_nulls_last(), *keys, *axes)
    bounds = grid.agg(*[f(a).alias(f"{a}_{n}") for a in axes for n, f in (("min", F.min), ("max", F.max))])
    best = surface.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)

    def at_edge(a: str):
        low, high = F.col(f"{a}_min"), F.col(f"{a}_max")
        return (F.col(a) == low) | (F.col(a) == high) if a != "gamma_factor" else (low < high) & F.col(a).isin(low, high)

    return (best.crossJoin(F.broadcast(bounds))
            .select("station_id", *keys, "c", "epsilon", "gamma_factor", F.col("mean_val_r2").alias("best_r2"),
                    *[at_edge(a).alias(flag) for a, flag in axes.items()]))


def _holdout_task(components: int | None, linear: bool):
    def task(pdf: pd.DataFrame) -> pd.DataFrame:
        train = (pdf["role"] == "train").to_numpy()
        test = (pdf["role"] == "test").to_numpy()
        cols = ["station_id", "date", "fold", "predicted", "observed"]
        if train.sum() < 2 or not test.any():
            return pd.DataFrame([], columns=cols)
        z, y, ym, ys = _design(pdf, components, train)
        c, eps, factor = _params(pdf)
        if linear:
            w, b = svr.fit_linear_svr(z[train], (y[train] - ym) / ys, c, eps)
            pred = ym + ys * (z[test] @ w + b)
        else:
            gamma = svr.scale_gamma(z[train]) * factor
            model = svr.fit_kernel_svr(z[train], (y[train] - ym) / ys, c, eps, gamma)
            pred = ym + ys * svr.predict_kernel(z[train][model.support], model.coef, model.intercept, gamma, z[test])
        return pd.DataFrame({"station_id": pdf["station_id"].to_numpy()[test], "date": pdf["date"].to_numpy()[test],
                             "fold": pdf["fold"].to_numpy()[test], "predicted": pred, "observed": y[test]})
    return task


def holdout_predictions(matrix: DataFrame | PackedMatrix, splits: DataFrame, params: DataFrame | None = None,
                        c: float = DEFAULT_C, epsilon: float = DEFAULT_EPSILON,
                        components: int | None = None, linear: bool = False) -> DataFrame:
    """Fit on each station-fold's train rows and predict its test rows.

    ``splits`` holds (station_id, date, fold, role) with roles 'train' and 'test'.
    """
    return _on_folds(matrix, splits, _holdout_task(components, linear), PREDICTION_SCHEMA,
                     lambda rows: _with_params(rows, params, c, epsilon))


BACKTEST_SCHEMA = ("station_id string, date date, fold int, lead int, scenario string, "
                   "observed double, predicted double")


def _backtest_task(components: int | None):
    def task(pdf: pd.DataFrame) -> pd.DataFrame:
        cols = ["station_id", "date", "fold", "lead", "scenario", "observed", "predicted"]
        role = pdf["role"].to_numpy()
        train, test, shifted = role == "train", role == "test", role == "shifted"
        if train.sum() < 2 or not (test.any() or shifted.any()):
            return pd.DataFrame([], columns=cols)
        x, y = _stack(pdf["features"]), pdf["target"].to_numpy(dtype=np.float64)
        xm, xs = svr.zscore_params(x[train])
        ym, ys = svr.zscore_params(y[train][:, None])
        z = (x - xm) / xs
        if components:
            mean, comps, _ = svr.principal_components(z[train], components)
            z = (z - mean) @ comps.T
        c, eps, factor = _params(pdf)
        gamma = svr.scale_gamma(z[train]) * factor
        model = svr.fit_kernel_svr(z[train], (y[train] - ym[0]) / ys[0], c, eps, gamma)
        keep = test | shifted
        pred = ym[0] + ys[0] * svr.predict_kernel(z[train][model.support], model.coef, model.intercept,
                                                  gamma, z[keep])
        out = pdf.loc[keep, ["station_id", "date", "fold", "lead", "scenario"]].copy()
        out["observed"] = y[keep]
        out["predicted"] = pred
        return out[cols]
    return task


def scenario_backtest(matrix: DataFrame, folds: DataFrame, substituted: DataFrame,
                      params: DataFrame | None = None, c: float = DEFAULT_C,
                      epsilon: float = DEFAULT_EPSILON, components: int | None = None) -> DataFrame:
    """Walk-forward predictions per test date: observed weather and every (lead, scenario).

    Each station-fold task receives its train rows, its test rows and the
    test dates' substituted rows as one group, fits once on the train rows
    and predicts the rest; the model is not refitted per lead.
    """
    base = folds.join(matrix.select("station_id", "date", "target", "features"), ["station_id", "date"])
    own = base.select("station_id", "fold", "date", "role", F.lit(0).alias("lead"),
                      F.lit("observed").alias("scenario"), "target", "features")
    tests = folds.filter(F.col("role") == "test").select("station_id", "date", "fold")
    shifted = substituted.join(tests, ["station_id", "date"]).select(
        "station_id", "fold", "date", F.lit("shifted").alias("role"), "lead", "scenario", "target", "features")
    rows = _with_params(own.unionByName(shifted), params, c, epsilon)
    return rows.groupBy("station_id", "fold").applyInPandas(_backtest_task(components), BACKTEST_SCHEMA)


def _hidden_block_task(groups: int, size: int, lags: int):
    """Scores of one fold's test rows, whole and with each block of ``size`` features at its mean."""
    def task(pdf: pd.DataFrame) -> pd.DataFrame:
        train, test = ((pdf["role"] == role).to_numpy() for role in ("train", "test"))
        cols = ["station_id", "block", "lag", "r2", "r2_loss"]
        if train.sum() < 2 or not test.any():
            return pd.DataFrame([], columns=cols)
        x, y = _stack(pdf["features"]), pdf["target"].to_numpy(dtype=np.float64)
        xm, xs, ym, ys, z, model = _fit_group(x[train], y[train], *_params(pdf))
        support, seen = z[model.support], (x[test] - xm) / xs
        apart = (seen**2).sum(1)[:, None] + (support**2).sum(1)[None, :] - 2 * seen @ support.T

        def score(distances: np.ndarray) -> float:
            fitted = np.exp(-model.gamma * np.maximum(distances, 0)) @ model.coef + model.intercept
            return svr.r2_score(y[test], ym + ys * fitted)

        whole, out = score(apart), []
        for block in range(groups):
            for lag in range(lags):
                at = [(block * size + i + 1) * lags - 1 - lag for i in range(size)]
                own = seen[:, at]  # a feature at its mean is zero, which changes only its part of the distance
                hidden = apart - (own**2).sum(1)[:, None] + 2 * own @ support[:, at].T
                out.append((pdf["station_id"].iloc[0], block, lag, whole, whole - score(hidden)))
        return pd.DataFrame(out, columns=cols)
    return task


def hidden_block_losses(matrix: DataFrame | PackedMatrix, fold: DataFrame, params: DataFrame, groups: int, size: int, lags: int) -> DataFrame:
    """How much r2 a station's test rows lose when the model can't see one block of features.

    ``fold`` holds a single fold with roles 'train' and 'test'.  Features run in ``groups``
    groups of ``size`` series with ``lags`` values each, newest last.  A hidden block, the
    ``size`` values of a group at one lag, takes its mean over the train rows; the model is
    fitted once.  Columns: station_id, ``block`` (group), ``lag``, ``r2`` and ``r2_loss``.
    """
    return _on_folds(matrix, fold, _hidden_block_task(groups, size, lags),
                     "station_id string, block int, lag int, r2 double, r2_loss double",
                     lambda rows: _with_params(rows, params, DEFAULT_C, DEFAULT_EPSILON))
