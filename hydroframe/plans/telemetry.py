"""Jobs over discharge telemetry, legacy exports and the daily discharge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.functions.calendar import calendar_columns
from hydroframe.operators import discharge as ops
from hydroframe.session import scratch_path
from hydroframe.sources import exports, store, telemetry
from hydroframe.sources.tables import read_table


def daily(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily discharge (station_id, date, q, n_readings), a folder per station."""
    return store.stage(spark, root, "daily_discharge",
                       lambda: telemetry.daily_discharge(read_table(spark, root, "gauge_readings")), ["station_id"])


def ingest_gauge_readings(spark: SparkSession, root: str) -> DataFrame:
    """Validated daily mean discharge per gauge and day; rejected readings go to quarantine."""
    quarantine_gauge_readings(spark, root)
    return daily(spark, root).select("station_id", "date", "q", "n_readings")


def quarantine_gauge_readings(spark: SparkSession, root: str) -> DataFrame:
    """The stored quarantine: telemetry rows that fail validation, with the first failing rule."""
    return store.stage(spark, root, "quarantined_readings",
                       lambda: telemetry.quarantine(read_table(spark, root, "gauge_readings")))


def upsert_gauge_readings(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the telemetry into the current-state table at ``table``, by default a new one.

    Readings not yet held join the table's log, and the state that follows is its
    next version; merging the same readings again leaves its rows as they are.
    """
    path = table or scratch_path(spark, "current-readings")
    log = store.append_rows(spark, f"{path}/readings", read_table(spark, root, "gauge_readings"), ["reading_id"])
    store.write_version(telemetry.current_state(log), f"{path}/current")
    return store.newest_version(spark, f"{path}/current")


def hot_gauge_daily_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean discharge by hour of day for sub-daily gauges."""
    return telemetry.hourly_profile(read_table(spark, root, "gauge_readings"))


def normalize_gauge_exports(spark: SparkSession, root: str) -> DataFrame:
    """Legacy exports parsed to daily rows; bad dates rejected, bad values null."""
    return exports.normalize_exports(read_table(spark, root, "gauge_exports"))


def calendar_table(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of every daily discharge date."""
    return daily(spark, root).select("station_id", "date", *calendar_columns("date"))


def resample_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-month mean discharge per station."""
    return ops.resample_monthly(daily(spark, root))


def gauge_record_gaps(spark: SparkSession, root: str) -> DataFrame:
    """First and last day, days present and missing, and longest gap per gauge."""
    return ops.record_gaps(daily(spark, root))


def interpolate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Daily discharge filled to every day by linear interpolation."""
    return ops.interpolate_gaps(daily(spark, root))


def leave_year_out_splits(spark: SparkSession, root: str) -> DataFrame:
    """Training years for each test year and training size."""
    return ops.leave_year_out_splits(daily(spark, root))


def dedupe_dates(spark: SparkSession, root: str) -> DataFrame:
    """One discharge per station and day from telemetry and exports, telemetry first."""
    return ops.first_source_per_day(daily(spark, root), normalize_gauge_exports(spark, root))


def discharge_band(spark: SparkSession, root: str) -> DataFrame:
    """Day-of-year mean and quartiles of 30-day mean discharge."""
    return ops.discharge_band(ops.observed_30day(daily(spark, root)))


def approx_discharge_band(spark: SparkSession, root: str) -> DataFrame:
    """As discharge_band with approximate quartiles (rank error well under 1%)."""
    return ops.discharge_band(ops.observed_30day(daily(spark, root)), approx_accuracy=10000)


# Plain-SQL statements of what the jobs above return, over the raw tables
# registered as views under their own names.  The tests run them in DuckDB
# and compare; they state results, not how the Spark jobs compute them.
DAILY_DISCHARGE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, observed_at
                               ORDER BY received_at DESC, reading_id DESC) AS rn
  FROM gauge_readings)
SELECT station_id, CAST(observed_at AS DATE) AS date, avg(discharge_m3_s) AS q,
       count(*) AS n_readings
FROM ranked
WHERE rn = 1 AND discharge_m3_s IS NOT NULL AND discharge_m3_s >= 0 AND quality <> 'missing'
GROUP BY 1, 2
"""

QUARANTINE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, observed_at
                               ORDER BY received_at DESC, reading_id DESC) AS rn
  FROM gauge_readings)
SELECT reading_id, station_id, observed_at,
       CASE WHEN discharge_m3_s IS NULL THEN 'null_discharge'
            WHEN discharge_m3_s < 0 THEN 'negative_discharge'
            WHEN quality = 'missing' THEN 'flag_missing'
            ELSE 'superseded' END AS reason
FROM ranked
WHERE discharge_m3_s IS NULL OR discharge_m3_s < 0 OR quality = 'missing' OR rn > 1
"""

RECORD_GAPS_SQL = f"""
WITH d AS ({DAILY_DISCHARGE_SQL}),
g AS (SELECT station_id, date,
             date_diff('day', lag(date) OVER (PARTITION BY station_id ORDER BY date), date) - 1 AS gap
      FROM d)
SELECT station_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days,
       date_diff('day', min(date), max(date)) + 1 - count(*) AS n_missing,
       coalesce(max(gap), 0) AS longest_gap
FROM g GROUP BY 1
"""

RESAMPLE_MONTHLY_SQL = f"""
WITH d AS ({DAILY_DISCHARGE_SQL})
SELECT station_id, CAST(date_trunc('month', date) AS DATE) AS month, avg(q) AS q, count(*) AS n_days
FROM d GROUP BY 1, 2
"""

DISCHARGE_BAND_SQL = f"""
WITH d AS ({DAILY_DISCHARGE_SQL}),
o AS (SELECT station_id, date,
             CASE WHEN count(q) OVER w = 30 THEN avg(q) OVER w END AS observed
      FROM d WINDOW w AS (PARTITION BY station_id ORDER BY date
                          ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT station_id, CAST(dayofyear(date) AS INTEGER) AS doy, avg(observed) AS clim_mean,
       quantile_cont(observed, 0.25) AS clim_q25, quantile_cont(observed, 0.75) AS clim_q75,
       count(observed) AS n_years
FROM o WHERE observed IS NOT NULL GROUP BY 1, 2
"""
