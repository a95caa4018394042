"""Stored tables, river walks, outlines and station grids by hand-worked values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hydroframe.operators import daily_input, network, spatial
from hydroframe.plans import spatial as spatial_jobs
from hydroframe.plans import studies, telemetry
from hydroframe.sources import grid, store
from conftest import data_dir

DAY = dt.date(2020, 1, 1)


def test_an_append_repeated_adds_nothing(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([("a", 1, 2.0), ("a", 1, 1.0), ("b", 1, 3.0)], "k string, d int, v double")
    first = store.append_rows(spark, path, rows, ["k", "d"]).collect()
    again = store.append_rows(spark, path, rows.withColumn("v", F.col("v") + 9), ["k", "d"]).collect()
    assert sorted(first) == sorted(again) == [("a", 1, 1.0), ("b", 1, 3.0)]


def test_the_newest_version_of_each_key_counts(spark, tmp_path):
    path = str(tmp_path / "t")
    store.write_version(spark.createDataFrame([("run1", 1), ("run2", 2)], "run string, v int"), path)
    store.write_version(spark.createDataFrame([("run1", 7)], "run string, v int"), path)
    assert sorted(store.newest_version(spark, path, ["run"]).collect()) == [("run1", 7), ("run2", 2)]
    assert store.newest_version(spark, path).collect() == [("run1", 7)]


def test_only_new_stations_are_built(spark, tmp_path):
    built = []

    def build(stations):
        built.append(sorted(r.station_id for r in stations.collect()))
        return stations.where("station_id <> '02'").withColumn("v", F.lit(1))

    root = str(tmp_path / "inputs")
    for ids in (["01", "02"], ["01", "02"], ["01", "02", "03"]):
        stations = spark.createDataFrame([(i,) for i in ids], "station_id string")
        rows = store.stage_by_station(spark, root, "t", stations, build)
    assert built == [["01", "02"], ["03"]]
    assert sorted(r.station_id for r in rows.collect()) == ["01", "03"]


def test_a_rebuild_is_what_later_calls_read(spark, tmp_path):
    stations = spark.createDataFrame([("01",)], "station_id string")
    for value, rebuild, expected in ((1, False, 1), (2, True, 2), (3, False, 2)):
        rows = store.stage_by_station(spark, str(tmp_path), "r", stations, lambda s, v=value: s.withColumn("v", F.lit(v)), rebuild)
        assert [r.v for r in rows.collect()] == [expected]


def test_new_days_and_readings_reach_stored_stages(spark, tmp_path):
    root, source = str(tmp_path), data_dir("sf0.001")
    jobs = {"gauge_readings": ("observed_at", telemetry.ingest_gauge_readings), "weather_grid": ("ts", spatial_jobs.clean_weather_grid)}
    for name, (time, job) in jobs.items():
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        newest = F.to_date(F.lit(rows.agg(F.max(F.to_date(time))).first()[0]))
        rows.where(F.to_date(time) < newest).write.parquet(f"{root}/{name}.parquet")
        before = job(spark, root).count()
        rows.where(F.to_date(time) >= newest).write.mode("append").parquet(f"{root}/{name}.parquet")
        assert before < job(spark, root).count() == job(spark, source).count()


def test_a_table_without_rows_keeps_its_columns(spark, tmp_path):
    empty = spark.createDataFrame([], "station_id string, v double")
    for _ in range(2):
        assert store.stage(spark, str(tmp_path), "e", lambda: empty, ["station_id"]).schema.names == ["station_id", "v"]


def test_river_walks_of_two_thousand_levels_and_a_cycle(spark):
    edges = [(i, i - 1) for i in range(1, 2001)] + [(3001, 3002), (3002, 3003), (3003, 3001), (3004, 3001), (4000, 9999)]
    basins = spark.createDataFrame(edges, "basin_id long, next_down_id long")
    origins = spark.createDataFrame([("a", 1), ("b", 1500), ("b2", 1500), ("c", 3002)], "station_id string, basin_id long")
    found = {(r.station_id, r.basin_id): r.depth for r in network.upstream_closure(origins, basins).collect()}
    expected = {("a", i): i - 1 for i in range(1, 2001)} | {(s, i): i - 1500 for i in range(1500, 2001) for s in ("b", "b2")}
    assert found == expected | {("c", 3002): 0, ("c", 3001): 1, ("c", 3003): 2, ("c", 3004): 2}
    assert {r.basin_id: r.fault for r in network.network_faults(basins).collect()} == {
        3001: "cycle", 3002: "cycle", 3003: "cycle", 3004: "no_outlet", 4000: "dangling"}


def test_outline_of_a_ring_of_squares_has_a_hole(spark):
    square = lambda x, y: [(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y)]
    cells = [(x, y) for x in range(3) for y in range(3) if (x, y) != (1, 1)]
    basins = spark.createDataFrame([(i, [tuple(map(float, p)) for p in square(*c)]) for i, c in enumerate(cells)],
                                   "basin_id long, polygon array<struct<x: double, y: double>>")
    closure = spark.createDataFrame([("s", i, 0) for i in range(8)], "station_id string, basin_id long, depth int")
    row = network.delineate(closure, basins).first()
    (outer, hole), = row.polygons
    assert (row.n_basins, row.nothing_upstream, outer[0], hole[0]) == (8, False, outer[-1], hole[-1])
    assert {(p.x, p.y) for p in hole} == {(1, 1), (1, 2), (2, 1), (2, 2)}
    assert len(outer) == 13


def test_the_nearest_raster_line_at_any_distance(spark):
    points = spark.createDataFrame([("s", 0.0), ("t", 290000.0), ("tie", -130000.0)], "station_id string, x double")
    lines = spark.createDataFrame([(-200000.0,), (-60000.0,), (300000.0,)], "x double")
    found = {r.station_id: r.x for r in spatial._nearest_axis(points, lines, "x").collect()}
    assert found == {"s": -60000.0, "t": 300000.0, "tie": -200000.0}


@pytest.fixture
def two_cells(spark):
    """Two cells in a row, one of them the station's; the second day has no value there."""
    rows = [("T", DAY, 0.0, 0.0, 5.0), ("E", DAY, 0.0, 0.0, 7.0), ("T", DAY, 5500.0, 0.0, 6.0),
            ("T", DAY + dt.timedelta(days=1), 99000.0, 0.0, 1.0)]
    clean = spark.createDataFrame(rows, "family string, date date, x double, y double, value double")
    return clean, spark.createDataFrame([("s", 0.0, 0.0)], "station_id string, x double, y double")


def test_daily_cube_has_every_grid_date(two_cells):
    rows = daily_input.daily_cube(*two_cells).orderBy("date").collect()
    assert [(r.nx, r.ny, r["values"]) for r in rows] == [(1, 1, [5.0, None, None, 7.0]), (1, 1, [None] * 4)]


def test_lag_tensor_places_blocks_by_date(spark):
    rows = [("T", DAY + dt.timedelta(days=i), 0.0, 0.0, float(i)) for i in range(5)]
    clean = spark.createDataFrame(rows, "family string, date date, x double, y double, value double")
    members = spark.createDataFrame([("s", 0.0, 0.0)], "station_id string, x double, y double")
    found = daily_input.lag_tensor(clean, members, t_unit=2, t_length=2).orderBy("date").collect()
    assert [r["values"][:2] for r in found] == [[None, 0.5], [None, 1.5], [0.5, 2.5], [1.5, 3.5]]
    assert all(r["values"][2:] == [None] * 6 for r in found)


def test_cells_outside_are_left_out_before_the_grid_is_grouped(spark):
    raw = spark.createDataFrame(
        [("t2m", dt.datetime(2020, 1, 1, 12), x, 0.0, 273.15 + x, f"t2m_{year}.nc") for x in (0.0, 1.0) for year in (2020, 2019)],
        "variable string, ts timestamp_ntz, x double, y double, value double, source_file string")
    clean = grid.clean_cells(raw, spark.createDataFrame([(1.0, 0.0)], "x double, y double"))
    assert [(r.family, r.x, round(r.value, 6)) for r in clean.collect()] == [("T", 1.0, 1.0)]
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join LeftSemi")


def test_study_keys_survive_any_station_id(spark):
    ids = ["a#b", 'q"x', "a", ""]
    rows = studies.unkeyed(studies.keyed(spark.createDataFrame([(i,) for i in ids], "station_id string"), 12), "n").collect()
    assert [(r.station_id, r.n) for r in rows] == [(i, "12") for i in ids]


def test_history_is_tested_on_whole_years(spark):
    ends = [dt.date(y, m + 1, 1) - dt.timedelta(days=1) for y in range(2015, 2020) for m in range(1, 12) if (y, m) != (2018, 5)]
    folds = studies.last_year_folds(spark.createDataFrame([("s", d) for d in ends], "station_id string, date date"), 2).collect()
    tested = {f: sorted(r.date for r in folds if r.fold == f and r.role == "validate") for f in (1, 2)}
    assert tested[2] == [d for d in ends if d > dt.date(2018, 11, 30)]
    assert tested[1] == [d for d in ends if dt.date(2017, 11, 30) < d <= dt.date(2018, 11, 30)]
    assert all(r.date < tested[r.fold][0] for r in folds if r.role == "fit")
