"""Low flow, station files, outline checks and model explanations by hand-worked values."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydroframe.operators import low_flow, models, network, svr
from hydroframe.schemas import DAILY_INPUTS
from hydroframe.sources import station_files

START = dt.date(2018, 1, 1)


def _daily(spark, years: int, flow):
    days = [START + dt.timedelta(days=i) for i in range(365 * years)]
    return spark.createDataFrame([("a", d, float(flow(d))) for d in days], "station_id string, date date, q double")


def test_episodes_end_at_absent_days_and_cross_the_year(spark):
    # Years of flow 10 but for one of flow 2: its 30-day means lie below the quartile of four years.
    low = lambda d: dt.date(2018, 12, 1) <= d < dt.date(2019, 2, 1)
    daily = _daily(spark, 6, lambda d: 2 if low(d) else 10).where("date <> '2019-01-10'")
    observed, window = {}, []
    for row in daily.orderBy("date").collect():
        window = [*window[-29:], row.q]
        if len(window) == 30:
            observed[row.date] = sum(window) / 30
    runs = []
    for day, value in observed.items():
        same = [v for d, v in observed.items() if d.timetuple().tm_yday == day.timetuple().tm_yday]
        missing = np.quantile(same, 0.25) - value
        if missing <= 1e-9 * np.quantile(same, 0.25):
            continue
        if not runs or runs[-1][1] + dt.timedelta(days=1) != day:
            runs.append([day, day, 0, 0.0])
        runs[-1] = [runs[-1][0], day, runs[-1][2] + 1, runs[-1][3] + 86400 * missing]
    got = low_flow.low_flow_episodes(daily).orderBy("start_date").collect()
    assert len(runs) > 1 and [(r.start_date, r.end_date, r.n_days) for r in got] == [tuple(r[:3]) for r in runs]
    assert [r.deficit_m3 for r in got] == pytest.approx([r[3] for r in runs])


def test_outlook_takes_the_latest_issue_and_keeps_unknown_stations(spark):
    day = dt.date(2021, 6, 1)
    issued = spark.createDataFrame(
        [("a", day, 10, 4.0), ("a", day, 10, 8.0), ("a", day, 20, 11.0), ("a", dt.date(2021, 5, 1), 30, 1.0), ("x", day, 10, 1.0)],
        "station_id string, issue_date date, lead_days int, discharge double")
    got = low_flow.low_flow_outlook(issued, _daily(spark, 2, lambda d: 10)).orderBy("station_id", "lead_days").collect()
    assert [(r.station_id, r.lead_days, r.valid_date, r.discharge, r.clim_q25, r.low) for r in got] == [
        ("a", 10, dt.date(2021, 6, 11), 6.0, 10.0, True), ("a", 20, dt.date(2021, 6, 21), 11.0, 10.0, False),
        ("x", 10, dt.date(2021, 6, 11), 1.0, None, None)]


def test_station_files_hold_any_id_and_every_value(spark, tmp_path):
    path = str(tmp_path / "files")
    ids = ["GS01", "gs01", "0047", " a b ", "x/y=%2F+", "Über", "", "null", "*.{a}"]
    numbers = [0.1 + 0.2, -0.0, 1e-300, 123456789.12345679, float("nan"), None]
    rows = [(i, START + dt.timedelta(days=n), v, *[v] * 20) for i in ids for n, v in enumerate(numbers)]
    inputs = spark.createDataFrame([*rows, rows[0]], DAILY_INPUTS)
    station_files.export_station_files(inputs.where("station_id <> 'GS01'"), path)
    files = {f: f.stat().st_mtime_ns for f in (tmp_path / "files").rglob("*.csv")}
    assert len(files) == len(ids) - 1
    for _ in range(2):
        station_files.export_station_files(inputs, path)
    later = {f: f.stat().st_mtime_ns for f in (tmp_path / "files").rglob("*.csv")}
    assert len(later) == len(ids) and files.items() <= later.items()
    got = station_files.read_station_files(spark, path)
    assert got.columns == DAILY_INPUTS.names
    expected = {(i, d, None if v != v else v) for i, d, v, *_ in rows}
    assert {(r.station_id, r.date, r.Q) for r in got.collect()} == expected and got.count() == len(rows)


def test_no_inputs_give_no_station_files(spark, tmp_path):
    for _ in range(2):
        station_files.export_station_files(spark.createDataFrame([], DAILY_INPUTS), str(tmp_path / "none"))
    assert station_files.read_station_files(spark, str(tmp_path / "none")).count() == 0


def test_cells_count_once_in_both_outlines(spark):
    outline = spark.createDataFrame([("a", 0.0, 0.0), ("a", 0.0, 1.0), ("b", 5.0, 5.0)], "station_id string, x double, y double")
    basins = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.0), (2, 9.0, 9.0)], "basin_id long, x double, y double")
    closure = spark.createDataFrame([("a", 1, 0), ("a", 2, 1), ("c", 3, 0)], "station_id string, basin_id long, depth int")
    got = network.compare_cells(outline, basins, closure).collect()
    assert {tuple(r) for r in got} == {("a", 2, 2, 1), ("b", 1, 0, 0), ("c", 0, 0, 0)}


def test_hiding_the_block_that_matters_costs_skill(spark):
    # Two groups of two series with three lags; the target follows group 1 at lag 1.
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 12))
    at = [(1 * 2 + i + 1) * 3 - 1 - 1 for i in range(2)]
    y = x[:, at].sum(axis=1)
    days = [START + dt.timedelta(days=i) for i in range(300)]
    matrix = spark.createDataFrame([("a", d, float(t), f.tolist()) for d, t, f in zip(days, y, x, strict=True)],
                                   "station_id string, date date, target double, features array<double>")
    fold = matrix.select("station_id", "date", F.lit(3).alias("fold"), F.when(F.col("date") < days[200], "train").otherwise("test").alias("role"))
    params = spark.createDataFrame([("a", 1.0, 0.01)], "station_id string, c double, epsilon double")
    got = {(r.block, r.lag): r for r in models.hidden_block_losses(matrix, fold, params, 2, 2, 3).collect()}
    assert len(got) == 6 and max(got, key=lambda k: got[k].r2_loss) == (1, 1)
    mean, scale = svr.zscore_params(x[:200])
    ym, ys = y[:200].mean(), y[:200].std()
    z = (x - mean) / scale
    fit = svr.fit_kernel_svr(z[:200], (y[:200] - ym) / ys, 1.0, 0.01, svr.scale_gamma(z[:200]))
    hidden = z[200:].copy()
    hidden[:, at] = 0
    whole, without = (svr.r2_score(y[200:], ym + ys * svr.predict_kernel(z[:200][fit.support], fit.coef, fit.intercept, fit.gamma, rows))
                      for rows in (z[200:], hidden))
    assert (got[1, 1].r2, got[1, 1].r2_loss) == pytest.approx((whole, whole - without))
