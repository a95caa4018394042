"""Discharge telemetry: versioning, validation and the daily discharge table.

Telemetry is re-sent: the same (station, observation time) may arrive several
times with new reading ids and later receipt times, sometimes corrected.  Every
job here first reduces the readings to their latest version per key with an
aggregate (``max_by``), which Spark computes with a map-side partial
aggregation, so a gauge that sends a large share of all readings is combined
on the map side rather than in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

READING_KEY = ["station_id", "observed_at"]


def version_order():
    """Ordering of re-sent versions: later receipt first wins, then the larger reading id."""
    return F.struct("received_at", "reading_id")
READING_FIELDS = ["reading_id", "discharge_m3_s", "stage_cm", "quality", "received_at"]


def latest_versions(readings: DataFrame) -> DataFrame:
    """One row per (station_id, observed_at): the version received last.

    Ties on ``received_at`` go to the larger ``reading_id``.  The result does
    not depend on row order or on how often a row was re-sent, and it carries
    ``versions``, the number of input rows with that key.
    """
    latest = F.max_by(F.struct(*READING_FIELDS), version_order())
    return (
        readings.groupBy(*READING_KEY)
        .agg(latest.alias("v"), F.count(F.lit(1)).alias("versions"))
        .select(*READING_KEY, *[F.col("v." + c).alias(c) for c in READING_FIELDS], "versions")
    )


def is_valid(discharge: str = "discharge_m3_s", quality: str = "quality"):
    """Validation rule: discharge present and not negative, quality not 'missing'. Zero is valid."""
    return (F.col(discharge).isNotNull() & (F.col(discharge) >= 0)
            & (F.col(quality) != F.lit("missing")))


def valid_latest_versions(readings: DataFrame) -> DataFrame:
    """Latest versions that pass validation."""
    return latest_versions(readings).filter(is_valid())


def daily_discharge(readings: DataFrame) -> DataFrame:
    """Daily mean discharge per gauge from raw telemetry.

    Columns: station_id, date, q (mean of the day's valid latest versions),
    n_readings.  Days without a valid version produce no row.
    """
    return (
        valid_latest_versions(readings)
        .groupBy("station_id", F.to_date("observed_at").alias("date"))
        .agg(F.avg("discharge_m3_s").alias("q"), F.count(F.lit(1)).alias("n_readings"))
    )


def quarantine(readings: DataFrame) -> DataFrame:
    """Rows that fail a rule, with the first failing rule as ``reason``.

    Rules in order: null_discharge, negative_discharge, flag_missing,
    superseded (a later version of the same station and observation time exists).
    """
    by_key = Window.partitionBy(*READING_KEY)
    newest = F.max(version_order()).over(by_key)
    reason = (
        F.when(F.col("discharge_m3_s").isNull(), "null_discharge")
        .when(F.col("discharge_m3_s") < 0, "negative_discharge")
        .when(F.col("quality") == "missing", "flag_missing")
        .when(version_order() < newest, "superseded")
    )
    return (
        readings.select("reading_id", "station_id", "observed_at", "discharge_m3_s",
                        "quality", "received_at")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("reading_id", "station_id", "observed_at", "reason")
    )


def current_state(readings: DataFrame) -> DataFrame:
    """Keyed current-state table: the latest received version of every reading key.

    Equivalent to applying all rows in receipt order as upserts into an empty
    table; a newer null replaces an older value.  Duplicated deliveries of one
    reading id count once, so replaying input changes nothing.
    """
    once = readings.dropDuplicates(["reading_id"])
    return latest_versions(once).select(
        "station_id", "observed_at", "reading_id", "discharge_m3_s", "stage_cm",
        "quality", "received_at", "versions")


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Mean discharge by hour of day for gauges that report below daily resolution.

    A gauge whose valid readings all fall at midnight is a daily gauge and is
    left out.  ``share`` is the hour's readings over the gauge's total.
    """
    valid = valid_latest_versions(readings).select(
        "station_id", "discharge_m3_s",
        F.hour("observed_at").alias("hour"),
        (F.col("observed_at") != F.date_trunc("day", "observed_at")).alias("off_midnight"))
    hours = valid.groupBy("station_id", "hour").agg(
        F.avg("discharge_m3_s").alias("q"), F.count(F.lit(1)).alias("n"),
        F.max(F.col("off_midnight").cast("int")).alias("off"))
    per_station = Window.partitionBy("station_id")
    return (
        hours.withColumn("total", F.sum("n").over(per_station))
        .withColumn("sub_daily", F.max("off").over(per_station))
        .filter(F.col("sub_daily") == 1)
        .select("station_id", F.col("hour").cast("int").alias("hour"), "q", "n",
                (F.col("n") / F.col("total")).alias("share"))
    )
