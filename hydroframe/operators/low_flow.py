"""Low flow: past episodes below the usual lower quartile, and forecasts that fall below it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroframe.functions.calendar import doy
from hydroframe.operators.discharge import by_station_date, discharge_band, observed_30day
from hydroframe.operators.hindcast_store import dedupe_forecasts
from hydroframe.operators.verification import climatology_band_rows

SECONDS_PER_DAY = 86400
#: Relative difference up to which a flow counts as equal to its threshold.
EQUAL_WITHIN = 1e-9


def low_flow_episodes(daily: DataFrame) -> DataFrame:
    """Longest runs of consecutive low days per station, with the water missing to the quartile.

    A day is low when its 30-day mean discharge lies below the lower quartile of its day
    of year.  Days without a row or without a 30-day mean end an episode.
    """
    missing = F.col("clim_q25") - F.col("observed")
    low = climatology_band_rows(daily).filter(missing > EQUAL_WITHIN * F.abs("clim_q25"))
    # Consecutive dates minus their row numbers are one and the same date.
    run = F.date_sub("date", F.row_number().over(by_station_date()))
    return (low.select("station_id", "date", missing.alias("missing"), run.alias("run"))
            .groupBy("station_id", "run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).alias("n_days"), (SECONDS_PER_DAY * F.sum("missing")).alias("deficit_m3"))
            .drop("run"))


def low_flow_outlook(issued: DataFrame, daily: DataFrame) -> DataFrame:
    """Each station's latest forecasts beside the mean and lower quartile of the day they are valid.

    Stations without a record keep their forecasts, with nulls for what is usual.
    """
    latest = issued.groupBy("station_id").agg(F.max("issue_date").alias("issue_date"))
    forecasts = dedupe_forecasts(issued.join(latest, ["station_id", "issue_date"]))
    valid = F.date_add("issue_date", F.col("lead_days"))
    band = discharge_band(observed_30day(daily)).select("station_id", "doy", "clim_mean", "clim_q25")
    return (forecasts.withColumns({"valid_date": valid, "doy": doy(valid)})
            .join(band, ["station_id", "doy"], "left")
            .select("station_id", "issue_date", "lead_days", "valid_date", "discharge", "clim_mean", "clim_q25",
                    (F.col("discharge") < F.col("clim_q25")).alias("low")))
