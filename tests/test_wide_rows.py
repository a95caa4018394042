"""Rows with all their features are made where they are used: shuffling them would fill the disks."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from hydroframe.operators import models, series, splits
from hydroframe.schemas import DAILY_COLUMNS


@pytest.fixture
def rolled(spark):
    days = [(s, dt.date(2020, 1, 1) + dt.timedelta(days=i), float(i % 7), *[float((i * (c + 3)) % 11) for c in range(20)])
            for s in "ab" for i in range(120) if i != 40]
    return spark.createDataFrame(days, "station_id string, date date, Q double, " + ", ".join(f"{c} double" for c in DAILY_COLUMNS))


def shuffled_columns(df):
    """The columns that go through each shuffle of a plan."""
    plan = df.sparkSession._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)


def test_stations_are_dealt_out_in_several_parts_to_a_core(spark):
    rows = spark.createDataFrame([(str(i),) for i in range(50)], "station_id string")
    assert series.by_station(rows).rdd.getNumPartitions() >= 8 * spark.sparkContext.defaultParallelism


def test_packed_matrix_gives_the_same_fits_from_smaller_rows(spark, rolled):
    packed, whole = models.PackedMatrix(series.packed_matrix(rolled, 10, 3), 10, 3), series.feature_matrix(rolled, 10, 3)
    folds = splits.expanding_splits(packed.dates(), 2, 20, 10)
    grid = models.parameter_grid(spark, [1.0], [0.1])
    inner = splits.inner_validation_split(folds, 10, 5)
    for fit in (models.fit_rbf_models, models.fit_linear_models, lambda m: models.holdout_predictions(m, folds),
                lambda m: models.fold_scores(m, inner, grid)):
        small, large = (sorted(map(str, fit(m).collect())) for m in (packed, whole))
        assert small == large and small
    assert not any("features" in columns for columns in shuffled_columns(models.holdout_predictions(packed, folds)))
    one = packed.of(spark.createDataFrame([("a",)], "station_id string"))
    assert {r.station_id for r in models.fit_rbf_models(one).collect()} == {"a"}
