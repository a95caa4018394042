"""Forecast verification: line up predictions with smoothed observations and score them.

The verification table is long: one row per (station_id, date, lead) with
``observed``, ``predicted`` and the day-of-year climatology band.  Lead 0 is
the stored hindcast, leads 1 and 2 the issued 10- and 20-day forecasts.  All
scores are grouped aggregates over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydroframe.functions import metrics
from hydroframe.functions.calendar import doy, season
from hydroframe.operators.discharge import discharge_band, observed_30day

# Issued forecast horizons in days and the lead index each one is scored as.
FORECAST_LEADS = {10: 1, 20: 2}
R2_SERIES = ["clim", "lead0", "lead1", "lead2"]


def mean_of_copies(value: str):
    """Mean of repeated values; exactly the value when all copies agree."""
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))


def hindcast_predictions(modelled: DataFrame) -> DataFrame:
    """Lead-0 predictions from the stored hindcast, copies averaged."""
    return (modelled.groupBy("station_id", "date")
            .agg(mean_of_copies("discharge").alias("predicted"))
            .withColumn("lead", F.lit(0)))


def forecast_predictions(issued: DataFrame) -> DataFrame:
    """Issued forecasts keyed by target date, reissued copies averaged."""
    lead = F.lit(None).cast("int")
    for days, index in FORECAST_LEADS.items():
        lead = F.when(F.col("lead_days") == days, F.lit(index)).otherwise(lead)
    return (issued.filter(F.col("lead_days").isin(list(FORECAST_LEADS)))
            .groupBy("station_id", "issue_date", "lead_days")
            .agg(mean_of_copies("discharge").alias("predicted"))
            .select("station_id", F.date_add("issue_date", F.col("lead_days")).alias("date"),
                    "predicted", lead.alias("lead")))


def verification_table(daily: DataFrame, modelled: DataFrame, issued: DataFrame) -> DataFrame:
    """(station_id, date, lead, season, observed, predicted, clim_mean, clim_q25, clim_q75)."""
    observed = observed_30day(daily).filter(F.col("observed").isNotNull())
    band = discharge_band(observed)
    preds = hindcast_predictions(modelled).unionByName(forecast_predictions(issued))
    return (preds.join(observed, ["station_id", "date"])
            .withColumn("doy", doy("date"))
            .join(band.drop("n_years"), ["station_id", "doy"], "left")
            .select("station_id", "date", F.col("lead").cast("int").alias("lead"),
                    season("date").alias("season"),
                    "observed", "predicted", "clim_mean", "clim_q25", "clim_q75"))


def climatology_band_rows(daily: DataFrame) -> DataFrame:
    """Every day with a smoothed observation and its day-of-year band (no forecasts)."""
    observed = observed_30day(daily).filter(F.col("observed").isNotNull())
    band = discharge_band(observed)
    return (observed.withColumn("doy", doy("date"))
            .join(band.drop("n_years"), ["station_id", "doy"], "left")
            .withColumn("season", season("date")))


def climatology_skill_by_season(daily: DataFrame) -> DataFrame:
    """Per station and season: days, low-flow days and R² of the day-of-year mean."""
    rows = climatology_band_rows(daily)
    return (rows.groupBy("station_id", "season")
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.count_if(F.col("observed") < F.col("clim_q25")).alias("low_days"),
                 metrics.r2("observed", "clim_mean").alias("r2")))


def r2_by_lead(verif: DataFrame) -> DataFrame:
    """R² per station of the climatology baseline and each lead, pooled over folds."""
    clim = verif.filter(F.col("lead") == 0).select(
        "station_id", F.lit("clim").alias("series"), "observed", F.col("clim_mean").alias("predicted"))
    leads = verif.select("station_id", F.concat(F.lit("lead"), F.col("lead").cast("string")).alias("series"),
                         "observed", "predicted")
    return (clim.unionByName(leads).groupBy("station_id", "series")
            .agg(metrics.r2().alias("r2"), metrics.pair_count().alias("n"))
            .filter(F.col("n") > 0))


def rmse_by_lead(verif: DataFrame) -> DataFrame:
    """RMSE per station and lead, plus a lead-null row for the climatology baseline."""
    clim = verif.filter(F.col("lead") == 0).select(
        "station_id", F.lit(None).cast("int").alias("lead"), "observed", F.col("clim_mean").alias("predicted"))
    rows = verif.select("station_id", "lead", "observed", "predicted").unionByName(clim)
    return rows.groupBy("station_id", "lead").agg(metrics.rmse().alias("rmse"), metrics.pair_count().alias("n"))


def rmse_by_month(verif: DataFrame) -> DataFrame:
    """RMSE per station, lead and calendar month of the target date, all twelve months."""
    return (verif.groupBy("station_id", "lead", F.month("date").cast("int").alias("month"))
            .agg(metrics.rmse().alias("rmse"), metrics.pair_count().alias("n")))


def smape_by_lead(verif: DataFrame) -> DataFrame:
    """Symmetric mean absolute percentage error per station and lead."""
    return verif.groupBy("station_id", "lead").agg(metrics.smape().alias("smape"))


def low_flow_skill(verif: DataFrame, by_season: bool = False) -> DataFrame:
    """Detection of flow below the day's lower quartile, per station and lead (and season).

    With ``by_season`` every station and lead gets all four seasons; an empty
    season has number 0 and null ratios.
    """
    keys = ["station_id", "lead"] + (["season"] if by_season else [])
    scored = verif.groupBy(*keys).agg(*metrics.low_flow_counts("observed", "predicted", "clim_q25"))
    if not by_season:
        return scored
    seasons = verif.sparkSession.range(4).select(F.col("id").cast("int").alias("season"))
    spine = verif.select("station_id", "lead").distinct().crossJoin(F.broadcast(seasons))
    return (spine.join(scored, keys, "left")
            .select(*keys, "sensitivity", "specificity", "precision",
                    F.coalesce("number", F.lit(0)).cast("long").alias("number")))


def anomalies(verif: DataFrame) -> DataFrame:
    """Observed minus its day-of-year band mean; predicted minus the lead's own day-of-year mean."""
    pred_clim = F.avg("predicted").over(Window.partitionBy("station_id", "lead", doy("date")))
    return verif.select("station_id", "date", "lead",
                        (F.col("observed") - F.col("clim_mean")).alias("obs_anomaly"),
                        (F.col("predicted") - pred_clim).alias("pred_anomaly"))


def model_climatology(verif: DataFrame) -> DataFrame:
    """Day-of-year mean of the lead-0 hindcast and of its observations."""
    return (verif.filter(F.col("lead") == 0)
            .groupBy("station_id", doy("date").alias("doy"))
            .agg(F.avg("predicted").alias("predicted"), F.avg("observed").alias("observed"),
                 F.count(F.lit(1)).alias("n")))


def r2_wide(r2: DataFrame) -> DataFrame:
    """R² series as columns r2_clim, r2_lead0, r2_lead1, r2_lead2 (one row per station)."""
    return r2.groupBy("station_id").agg(
        *[F.max(F.when(F.col("series") == s, F.col("r2"))).alias(f"r2_{s}") for s in R2_SERIES])


def best_history_by_region(gauges: DataFrame, r2: DataFrame) -> DataFrame:
    """Per region: largest catchment's gauge, number of gauges and gauges beating climatology."""
    wide = r2_wide(r2)
    largest = F.min_by("station_id", F.struct(F.col("area_km2").isNull(), -F.col("area_km2"), "station_id"))
    beats = (F.col("r2_lead0") > F.col("r2_clim")) & F.col("r2_lead0").isNotNull() & F.col("r2_clim").isNotNull()
    return (gauges.select("station_id", "region", "area_km2").join(wide, "station_id", "left")
            .groupBy("region")
            .agg(largest.alias("largest_station"), F.count(F.lit(1)).alias("n_stations"),
                 F.count_if(beats).alias("n_beating")))


def block_length_comparison(scores: DataFrame, t_units=(5, 10, 30)) -> DataFrame:
    """Scores at several block lengths side by side, keyed by lead in days (lead × t_unit)."""
    keyed = scores.select("station_id", "t_unit", (F.col("lead") * F.col("t_unit")).cast("int").alias("lead_days"), "r2")
    return keyed.groupBy("station_id", "lead_days").agg(
        *[F.max(F.when(F.col("t_unit") == t, F.col("r2"))).alias(f"r2_{t}") for t in t_units])


def station_scorecard(gauges: DataFrame, elevation: DataFrame, r2: DataFrame, low_flow: DataFrame) -> DataFrame:
    """Skill next to catchment attributes; one row per station found in any input."""
    lf = low_flow.filter(F.col("lead") == 0).select("station_id", "sensitivity", "specificity", "precision")
    out = (gauges.select("station_id", "area_km2")
           .join(elevation.select("station_id", "mean_elevation"), "station_id", "full")
           .join(r2_wide(r2), "station_id", "full")
           .join(lf, "station_id", "full"))
    return out.select("station_id", "area_km2", "mean_elevation", "r2_clim", "r2_lead0", "r2_lead1",
                      "r2_lead2", "sensitivity", "specificity", "precision")
