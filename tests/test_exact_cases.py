"""Small hand-worked cases of the series, split, metric, geometry and network rules."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from hydroframe.functions import metrics
from hydroframe.functions.projection import project_point
from hydroframe.operators import discharge, network, series, splits
from hydroframe.operators.verification import low_flow_skill
from hydroframe.functions import geometry


def _d(day: int, month: int = 1, year: int = 2000) -> dt.date:
    return dt.date(year, month, day)


def test_trailing_mean_counts_rows_across_absent_days(spark):
    df = spark.createDataFrame([("s", _d(1), 1.0), ("s", _d(2), 2.0), ("s", _d(5), 3.0), ("s", _d(6), 4.0)],
                               "station_id string, date date, q double")
    got = df.select("date", discharge.trailing_mean("q", 2).alias("m")).orderBy("date").collect()
    assert [r["m"] for r in got] == [None, 1.5, 2.5, 3.5]


def test_lag_counts_calendar_days(spark):
    df = spark.createDataFrame([("s", _d(1), 1.0), ("s", _d(2), 2.0), ("s", _d(5), 3.0), ("s", _d(6), 4.0)],
                               "station_id string, date date, v double")
    lagged = series.lagged_blocks(df, ["v"], 1, [1]).orderBy("date").collect()
    assert [r["_blocks"][0] if r["_blocks"][0] is None else r["_blocks"][0][0] for r in lagged] == [None, 1.0, None, 3.0]


def test_feature_matrix_shape_and_order(spark):
    # 400 complete days of 20 series; 36 blocks of 10 days give 41 rows of 720 values.
    from hydroframe.schemas import DAILY_COLUMNS
    rows = []
    for i in range(400):
        day = _d(1) + dt.timedelta(days=i)
        rows.append(("s", day, *[float(i * 100 + c) for c in range(20)], float(i)))
    schema = "station_id string, date date, " + ", ".join(f"{c} double" for c in DAILY_COLUMNS) + ", Q double"
    rolled = series.rolling_block_stats(spark.createDataFrame(rows, schema), 10)
    m = series.feature_matrix(rolled, 10, 36).orderBy("date").collect()
    assert len(m) == 41
    first = m[0]
    assert len(first["features"]) == 720
    # First complete row is day 359: its oldest block is the 10-day mean ending on day 9.
    assert first["date"] == _d(1) + dt.timedelta(days=359)
    assert first["features"][0] == 450.0         # T, block 35: mean of days 0-9
    assert first["features"][35] == 35450.0      # T, block 0: mean of days 350-359
    assert first["features"][36] == 451.0        # T5, block 35
    assert first["target"] == sum(range(330, 360)) / 30


def test_expanding_splits_positions(spark):
    df = spark.createDataFrame([("s", _d(1) + dt.timedelta(days=i)) for i in range(20)],
                               "station_id string, date date")
    got = splits.expanding_splits(df, k=2, m=4, gap=2).collect()
    pos = {r["date"]: (r["date"] - _d(1)).days for r in got}
    roles = {}
    for r in got:
        roles.setdefault((r["fold"], r["role"]), []).append(pos[r["date"]])
    assert sorted(roles[(0, "train")]) == list(range(0, 10))
    assert sorted(roles[(0, "test")]) == list(range(12, 16))
    assert sorted(roles[(1, "train")]) == list(range(0, 14))
    assert sorted(roles[(1, "test")]) == list(range(16, 20))


def test_blocked_folds_sizes_and_purge(spark):
    df = spark.createDataFrame([("s", _d(1) + dt.timedelta(days=i)) for i in range(11)],
                               "station_id string, date date")
    got = splits.blocked_folds(df, k=3, gap=1).collect()
    tests = {}
    for r in got:
        if r["role"] == "test":
            tests.setdefault(r["fold"], []).append((r["date"] - _d(1)).days)
    assert [len(tests[j]) for j in range(3)] == [4, 4, 3]
    middle_train = sorted((r["date"] - _d(1)).days for r in got if r["fold"] == 1 and r["role"] == "train")
    # Middle fold tests rows 4-7: gap + 1 = 2 rows before and gap - 1 = 0 after are purged.
    assert middle_train == [0, 1, 8, 9, 10]


def test_leave_year_out_cycles(spark):
    rows = [("s", _d(1, 1, y), 1.0) for y in range(2000, 2005)]
    df = spark.createDataFrame(rows, "station_id string, date date, q double")
    got = discharge.leave_year_out_splits(df).filter("test_year = 2001 AND n_train = 2").collect()
    assert sorted(r["train_year"] for r in got) == [2000, 2004]


def test_r2_rmse_smape(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 4.0)], "observed double, predicted double")
    r = df.agg(metrics.r2().alias("r2"), metrics.rmse().alias("rmse"), metrics.smape().alias("smape")).first()
    assert math.isclose(r["r2"], -0.5)
    assert math.isclose(r["rmse"], 1.0)
    assert math.isclose(r["smape"], 45.07936507936508, rel_tol=1e-9)


@pytest.mark.parametrize("pred,expected", [((2.0, 3.0), 0.0), ((1.0, 1.0), 1.0)])
def test_r2_constant_observations(spark, pred, expected):
    df = spark.createDataFrame([(1.0, pred[0]), (1.0, pred[1])], "observed double, predicted double")
    assert df.agg(metrics.r2().alias("r2")).first()["r2"] == expected


def test_smape_zero_pair_counts(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 3.0)], "observed double, predicted double")
    assert math.isclose(df.agg(metrics.smape().alias("s")).first()["s"], 50.0)


def test_low_flow_strict_threshold(spark):
    pairs = [(4, 4), (4, 6), (6, 4), (6, 6), (5, 4), (4, 5)]
    df = spark.createDataFrame([("s", 0, float(o), float(p), 5.0) for o, p in pairs],
                               "station_id string, lead int, observed double, predicted double, clim_q25 double")
    r = low_flow_skill(df).first()
    assert math.isclose(r["sensitivity"], 1 / 3)
    assert math.isclose(r["specificity"], 1 / 2)
    assert math.isclose(r["precision"], 1 / 2)
    assert r["number"] == 3


def test_projection_reference_points():
    x, y = project_point(8.0, 50.0)
    assert abs(x) < 1e-6 and abs(y) < 1e-6
    x, y = project_point(11.0, 46.0)
    # Fixed by the projection formula: same sphere, cone and origin.
    assert math.isclose(x, 232225.0, rel_tol=0.01)


def test_point_in_square_with_boundary(spark):
    square = [[{"x": 0.0, "y": 0.0}, {"x": 2.0, "y": 0.0}, {"x": 2.0, "y": 2.0}, {"x": 0.0, "y": 2.0},
               {"x": 0.0, "y": 0.0}]]
    shapes = spark.createDataFrame([("a", [square])], "sid string, polygons array<array<array<struct<x double, y double>>>>")
    pts = spark.createDataFrame([(f"{i}{j}", float(i), float(j)) for i in range(-1, 4) for j in range(-1, 4)],
                                "pid string, px double, py double")
    edges = geometry.multipolygon_edges(shapes, ["sid"], "polygons")
    got = geometry.locate_points(pts, ["pid"], "px", "py", edges, ["sid"], band=0.5).collect()
    with_boundary = {r["pid"] for r in got if r["inside"] or r["on_edge"]}
    strict = {r["pid"] for r in got if r["inside"] and not r["on_edge"]}
    assert len(with_boundary) == 9
    assert strict == {"11"}


def test_upstream_closure_small_tree(spark):
    basins = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, 2)], "basin_id long, next_down_id long")
    origins = spark.createDataFrame([("g1", 1), ("g4", 4)], "station_id string, basin_id long")
    got = network.upstream_closure(origins, basins).collect()
    by = {}
    for r in got:
        by.setdefault(r["station_id"], set()).add(r["basin_id"])
    assert by["g1"] == {1, 2, 3, 4}
    assert by["g4"] == {4}


def test_upstream_closure_terminates_on_cycle(spark):
    basins = spark.createDataFrame([(1, 0), (2, 3), (3, 2), (5, 1)], "basin_id long, next_down_id long")
    origins = spark.createDataFrame([("g", 2)], "station_id string, basin_id long")
    got = {(r["basin_id"], r["depth"]) for r in network.upstream_closure(origins, basins).collect()}
    assert got == {(2, 0), (3, 1)}
    faults = {r["basin_id"]: r["fault"] for r in network.network_faults(basins).collect()}
    assert faults == {2: "cycle", 3: "cycle"}


def test_upstream_closure_deep_chain_crosses_checkpoints(spark):
    # A chain 10 -> 9 -> ... -> 1 -> outlet, deeper than the checkpoint interval.
    basins = spark.createDataFrame([(k, k - 1) for k in range(1, 11)], "basin_id long, next_down_id long")
    origins = spark.createDataFrame([("g", 1)], "station_id string, basin_id long")
    got = {(r["basin_id"], r["depth"]) for r in network.upstream_closure(origins, basins).collect()}
    assert got == {(k, k - 1) for k in range(1, 11)}
