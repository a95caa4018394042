"""Jobs that turn the daily input into rolled features, climatologies and folds.

The rolled daily input, the feature matrix and the scenarios are stored tables: the
first job that needs one writes it, and the others read it back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.operators import climatology as clim
from hydroframe.operators import series, splits, substitution
from hydroframe.operators.models import PackedMatrix
from hydroframe.plans.spatial import build_daily_input
from hydroframe.sources import store
from hydroframe.sources.tables import read_table

T_UNIT = 10
T_LENGTH = 36
MONTH_UNIT = 30
MONTH_COLUMNS = series.family_columns(("T", "P", "E"))


def rolled(spark: SparkSession, root: str, t_unit: int = T_UNIT) -> DataFrame:
    """Trailing block statistics of every daily series, stored."""
    return store.stage(spark, root, f"rolled_{t_unit}",
                       lambda: series.rolling_block_stats(build_daily_input(spark, root), t_unit))


def rolling_block_stats(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 10-row block statistics of every daily series."""
    return rolled(spark, root)


def stored_packed_matrix(spark: SparkSession, root: str, name: str, rolled_rows: Callable[[], DataFrame]) -> PackedMatrix:
    """The same stored matrix for tasks that unpack it themselves."""
    return PackedMatrix(store.stage(spark, root, name, lambda: series.packed_matrix(rolled_rows(), T_UNIT, T_LENGTH)), T_UNIT, T_LENGTH)


def stored_matrix(spark: SparkSession, root: str, name: str, rolled_rows: Callable[[], DataFrame]) -> DataFrame:
    """The feature matrix of ``rolled_rows``, stored with each block once and unpacked when read."""
    packed = stored_packed_matrix(spark, root, name, rolled_rows)
    return series.unpacked_matrix(series.by_station(packed.rows), T_UNIT, T_LENGTH)


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Lagged block features and 30-day mean discharge target per station and date, stored."""
    return stored_matrix(spark, root, "packed_matrix", lambda: rolled(spark, root))


def packed_matrix(spark: SparkSession, root: str) -> PackedMatrix:
    """The feature matrix for model jobs, whose tasks make the features."""
    return stored_packed_matrix(spark, root, "packed_matrix", lambda: rolled(spark, root))


def direct_lead_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows for direct models at leads 1-5, without snow."""
    return series.direct_lead_matrix(build_daily_input(spark, root), T_UNIT, T_LENGTH)


def daily_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Day-of-year means of the rolled series."""
    return clim.daily_climatology(rolled(spark, root)).select(
        "station_id", F.col("doy").cast("int"), *clim.SUMMARY)


def precip_quartile_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Day-of-year means with quartiles of rolled precipitation."""
    return clim.precip_quartile_climatology(rolled(spark, root))


def scenarios(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Day-of-year weather scenarios of every station, stored without discharge."""
    return store.stage(spark, root, "strict_scenarios" if strict else "scenarios",
                       lambda: clim.analog_scenarios(rolled(spark, root), strict=strict))


def analog_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Normal, dry and wet day-of-year scenarios with fallback to the plain mean."""
    return clim.scenario_summary(scenarios(spark, root))


def analog_climatology_strict(spark: SparkSession, root: str) -> DataFrame:
    """Dry and wet scenarios from analog rows only."""
    return clim.scenario_summary(scenarios(spark, root, strict=True))


def monthly_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-month climatology of 30-row rolled series."""
    return clim.monthly_climatology(rolled(spark, root, MONTH_UNIT), MONTH_UNIT).select(
        "station_id", F.col("month").cast("int"), "Q", "T", "P", "E")


def substitute_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Forecast inputs at leads 1-5 under normal, dry and wet climatology."""
    return substitution.substitute_climatology(feature_matrix(spark, root), scenarios(spark, root), T_UNIT, T_LENGTH)


def month_end_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Month-end rows of the 30-day, no-snow matrix at lead 0."""
    m = series.direct_lead_matrix(build_daily_input(spark, root), MONTH_UNIT, T_LENGTH, leads=(0,))
    return series.month_end_rows(m).drop("lead")


def substitute_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Month-end inputs at leads 1-7 with recent blocks from monthly climatology."""
    monthly = clim.monthly_climatology(rolled(spark, root, MONTH_UNIT), MONTH_UNIT, MONTH_COLUMNS)
    return substitution.substitute_monthly(month_end_matrix(spark, root), monthly,
                                           MONTH_COLUMNS, T_LENGTH)


def expanding_splits(spark: SparkSession, root: str) -> DataFrame:
    """Walk-forward folds of each station's matrix rows."""
    return splits.expanding_splits(feature_matrix(spark, root), 4, 730, T_UNIT)


def inner_validation_split(spark: SparkSession, root: str) -> DataFrame:
    """Fit and validation parts of each fold's training rows."""
    return splits.inner_validation_split(expanding_splits(spark, root), 730, 30)


def blocked_folds(spark: SparkSession, root: str) -> DataFrame:
    """Contiguous folds with purged neighbours."""
    return splits.blocked_folds(feature_matrix(spark, root), 4, 30)


def substitute_members(spark: SparkSession, root: str) -> DataFrame:
    """Month-end inputs at leads 1-7 with recent blocks from each seasonal forecast member."""
    return substitution.substitute_members(month_end_matrix(spark, root), read_table(spark, root, "seasonal_members"),
                                           MONTH_COLUMNS, T_LENGTH)
