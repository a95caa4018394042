"""Jobs that score stored hindcasts and issued forecasts against observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.operators import hindcast_store as store
from hydroframe.operators import low_flow
from hydroframe.operators import verification as ver
from hydroframe.plans import telemetry as tel
from hydroframe.plans.telemetry import daily
from hydroframe.session import scratch_path
from hydroframe.sources import store as stored
from hydroframe.sources.tables import read_table


def forecast_verification(spark: SparkSession, root: str) -> DataFrame:
    """Hindcasts and forecasts lined up with observed 30-day discharge and its band."""
    return ver.verification_table(daily(spark, root), read_table(spark, root, "modelled_discharge"),
                                  read_table(spark, root, "issued_forecasts"))


def r2_by_lead(spark: SparkSession, root: str) -> DataFrame:
    return ver.r2_by_lead(forecast_verification(spark, root))


def rmse_by_lead(spark: SparkSession, root: str) -> DataFrame:
    return ver.rmse_by_lead(forecast_verification(spark, root))


def rmse_by_month(spark: SparkSession, root: str) -> DataFrame:
    return ver.rmse_by_month(forecast_verification(spark, root))


def smape(spark: SparkSession, root: str) -> DataFrame:
    return ver.smape_by_lead(forecast_verification(spark, root))


def low_flow_skill(spark: SparkSession, root: str) -> DataFrame:
    return ver.low_flow_skill(forecast_verification(spark, root))


def low_flow_skill_by_season(spark: SparkSession, root: str) -> DataFrame:
    return ver.low_flow_skill(forecast_verification(spark, root), by_season=True)


def low_flow_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every gauge's droughts: first and last day, length and missing water."""
    return low_flow.low_flow_episodes(daily(spark, root))


def low_flow_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Latest forecasts of each station that fall below the lower quartile of their day."""
    return low_flow.low_flow_outlook(read_table(spark, root, "issued_forecasts"), daily(spark, root))


def climatology_skill_by_season(spark: SparkSession, root: str) -> DataFrame:
    return ver.climatology_skill_by_season(daily(spark, root))


def anomalies(spark: SparkSession, root: str) -> DataFrame:
    return ver.anomalies(forecast_verification(spark, root))


def model_climatology(spark: SparkSession, root: str) -> DataFrame:
    return ver.model_climatology(forecast_verification(spark, root))


def best_history_by_region(spark: SparkSession, root: str) -> DataFrame:
    return ver.best_history_by_region(read_table(spark, root, "gauges"), r2_by_lead(spark, root))


def station_high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    return store.high_water_marks(read_table(spark, root, "modelled_discharge"),
                                  read_table(spark, root, "gauges"))


def dedupe_modelled(spark: SparkSession, root: str) -> DataFrame:
    """The stored hindcast with one row per station and date, written as a new table version."""
    repaired = store.dedupe_modelled(read_table(spark, root, "modelled_discharge"))
    return stored.write_version(repaired, scratch_path(spark, "modelled-discharge"))


def dedupe_issued_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return store.dedupe_forecasts(read_table(spark, root, "issued_forecasts"))


def forecast_wide_view(spark: SparkSession, root: str) -> DataFrame:
    return store.forecast_wide(dedupe_issued_forecasts(spark, root))


def ensemble_mean(spark: SparkSession, root: str) -> DataFrame:
    return store.ensemble_mean(read_table(spark, root, "seasonal_members"))


def station_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Skill next to area, mean catchment elevation and lead-0 low-flow detection."""
    from hydroframe.plans.spatial import catchment_elevation
    verif = forecast_verification(spark, root)
    return ver.station_scorecard(read_table(spark, root, "gauges"), catchment_elevation(spark, root),
                                 ver.r2_by_lead(verif), ver.low_flow_skill(verif))


def block_length_comparison(spark: SparkSession, root: str) -> DataFrame:
    """R2 per lead in days across block lengths; the stored scores count as 10-day blocks."""
    scores = (r2_by_lead(spark, root).filter(F.col("series") != "clim")
              .select("station_id", F.lit(10).alias("t_unit"),
                      F.regexp_extract("series", r"(\d+)$", 1).cast("int").alias("lead"), "r2"))
    return ver.block_length_comparison(scores)


def append_modelled(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Stored hindcast after an idempotent append of a batch of new rows.

    The batch is each station's last 10 stored days plus the same rows moved
    10 days later, so half of it is already stored and half is new.
    """
    target = read_table(spark, root, "modelled_discharge")
    last = target.groupBy("station_id").agg(F.max("date").alias("_last"))
    recent = (target.join(last, "station_id")
              .filter(F.col("date") > F.date_sub("_last", 10)).drop("_last"))
    batch = recent.unionByName(recent.withColumn("date", F.date_add("date", 10)))
    path = table or scratch_path(spark, "modelled-discharge")
    if not stored.is_stored(spark, path):
        stored.write_table(target, path)
    return stored.append_rows(spark, path, batch, store.MODELLED_KEY).select(*target.columns)


def retract_unmeasured(spark: SparkSession, root: str) -> DataFrame:
    """Stored hindcast without its unmeasured rows."""
    kept = store.retract(read_table(spark, root, "modelled_discharge"), "unmeasured")
    return stored.write_version(kept, scratch_path(spark, "modelled-discharge"))


def append_metrics(spark: SparkSession, root: str, run_id: str = "run-0001", table: str | None = None) -> DataFrame:
    """Score rows of one run, added to the results table; those of a repeated run id take their place.

    Rows hold the R² series and lead-0 low-flow skill with the last modelled date.
    """
    verif = forecast_verification(spark, root)
    path = table or scratch_path(spark, "metrics")
    stored.write_version(store.metrics_rows(run_id, ver.r2_by_lead(verif), ver.low_flow_skill(verif),
                                            station_high_water_marks(spark, root)), path)
    return stored.newest_version(spark, path, ["run_id"])


# Plain-SQL statements of the verification table and its scores, over the raw
# tables registered as views under their own names (used by the tests).
FORECAST_VERIFICATION_SQL = f"""
WITH d AS ({tel.DAILY_DISCHARGE_SQL}),
o AS (SELECT station_id, date,
             CASE WHEN count(q) OVER w = 30 THEN avg(q) OVER w END AS observed
      FROM d WINDOW w AS (PARTITION BY station_id ORDER BY date
                          ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)),
band AS (SELECT station_id, dayofyear(date) AS doy, avg(observed) AS clim_mean,
                quantile_cont(observed, 0.25) AS clim_q25, quantile_cont(observed, 0.75) AS clim_q75
         FROM o WHERE observed IS NOT NULL GROUP BY 1, 2),
pred AS (
  SELECT station_id, date, 0 AS lead, avg(discharge) AS predicted
  FROM modelled_discharge GROUP BY 1, 2
  UNION ALL
  SELECT station_id, CAST(issue_date + lead_days AS DATE) AS date,
         CASE lead_days WHEN 10 THEN 1 ELSE 2 END AS lead, avg(discharge) AS predicted
  FROM issued_forecasts WHERE lead_days IN (10, 20) GROUP BY station_id, issue_date, lead_days)
SELECT p.station_id, p.date, CAST(p.lead AS INTEGER) AS lead,
       CAST((month(p.date) % 12) // 3 AS INTEGER) AS season,
       o.observed, p.predicted, b.clim_mean, b.clim_q25, b.clim_q75
FROM pred p
JOIN o ON o.station_id = p.station_id AND o.date = p.date AND o.observed IS NOT NULL
LEFT JOIN band b ON b.station_id = p.station_id AND b.doy = dayofyear(p.date)
"""

R2_BY_LEAD_SQL = f"""
WITH v AS ({FORECAST_VERIFICATION_SQL}),
s AS (SELECT station_id, 'clim' AS series, observed AS o, clim_mean AS p FROM v WHERE lead = 0
      UNION ALL
      SELECT station_id, 'lead' || CAST(lead AS VARCHAR), observed, predicted FROM v),
f AS (SELECT * FROM s WHERE o IS NOT NULL AND p IS NOT NULL)
SELECT station_id, series,
       CASE WHEN min(o) = max(o) THEN (CASE WHEN max(abs(o - p)) = 0 THEN 1.0 ELSE 0.0 END)
            ELSE 1 - sum((o - p) * (o - p)) / sum((o - mean_o) * (o - mean_o)) END AS r2,
       count(*) AS n
FROM (SELECT *, avg(o) OVER (PARTITION BY station_id, series) AS mean_o FROM f)
GROUP BY 1, 2
"""

RMSE_BY_LEAD_SQL = f"""
WITH v AS ({FORECAST_VERIFICATION_SQL}),
s AS (SELECT station_id, lead, observed AS o, predicted AS p FROM v
      UNION ALL
      SELECT station_id, NULL, observed, clim_mean FROM v WHERE lead = 0)
SELECT station_id, CAST(lead AS INTEGER) AS lead,
       sqrt(avg(CASE WHEN o IS NOT NULL AND p IS NOT NULL THEN (p - o) * (p - o) END)) AS rmse,
       count(CASE WHEN o IS NOT NULL AND p IS NOT NULL THEN 1 END) AS n
FROM s GROUP BY 1, 2
"""

SMAPE_SQL = f"""
WITH v AS ({FORECAST_VERIFICATION_SQL})
SELECT station_id, lead,
       avg(CASE WHEN observed IS NOT NULL AND predicted IS NOT NULL THEN
                coalesce(200 * abs(predicted - observed) / nullif(abs(observed) + abs(predicted), 0), 0) END) AS smape
FROM v GROUP BY 1, 2
"""

# Low-flow scores over verification rows ``v``; strict comparisons, so the
# tests feed it the Spark verification rows to compare counts exactly.
LOW_FLOW_SCORES_SQL = """
SELECT station_id, lead,
       count(*) FILTER (WHERE observed < clim_q25 AND predicted < clim_q25)
         / nullif(count(*) FILTER (WHERE observed < clim_q25), 0) AS sensitivity,
       count(*) FILTER (WHERE observed > clim_q25 AND predicted > clim_q25)
         / nullif(count(*) FILTER (WHERE observed > clim_q25), 0) AS specificity,
       count(*) FILTER (WHERE observed < clim_q25 AND predicted < clim_q25)
         / nullif(count(*) FILTER (WHERE predicted < clim_q25 AND observed <> clim_q25), 0) AS precision,
       count(*) FILTER (WHERE observed < clim_q25) AS number
FROM v GROUP BY 1, 2
"""

LOW_FLOW_SKILL_SQL = f"""
WITH v AS ({FORECAST_VERIFICATION_SQL})
{LOW_FLOW_SCORES_SQL}
"""

# Per-season climatology scores over band rows ``r`` (station_id, date,
# observed, clim_mean, clim_q25).
CLIMATOLOGY_SCORES_SQL = """
WITH s AS (SELECT station_id, CAST((month(date) % 12) // 3 AS INTEGER) AS season,
                  observed AS ob, clim_mean AS p, clim_q25 FROM r WHERE observed IS NOT NULL)
SELECT station_id, season, count(*) AS n_days, count(*) FILTER (WHERE ob < clim_q25) AS low_days,
       CASE WHEN min(ob) = max(ob) THEN (CASE WHEN max(abs(ob - p)) = 0 THEN 1.0 ELSE 0.0 END)
            ELSE 1 - sum((ob - p) * (ob - p)) / sum((ob - mean_o) * (ob - mean_o)) END AS r2
FROM (SELECT *, avg(ob) OVER (PARTITION BY station_id, season) AS mean_o FROM s)
GROUP BY 1, 2
"""

CLIMATOLOGY_SKILL_BY_SEASON_SQL = f"""
WITH d AS ({tel.DAILY_DISCHARGE_SQL}),
o AS (SELECT station_id, date,
             CASE WHEN count(q) OVER w = 30 THEN avg(q) OVER w END AS observed
      FROM d WINDOW w AS (PARTITION BY station_id ORDER BY date
                          ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)),
band AS (SELECT station_id, dayofyear(date) AS doy, avg(observed) AS clim_mean,
                quantile_cont(observed, 0.25) AS clim_q25
         FROM o WHERE observed IS NOT NULL GROUP BY 1, 2),
r AS (SELECT o.station_id, o.date, o.observed, b.clim_mean, b.clim_q25
      FROM o JOIN band b ON b.station_id = o.station_id AND b.doy = dayofyear(o.date))
{CLIMATOLOGY_SCORES_SQL}
"""

DEDUPE_ISSUED_FORECASTS_SQL = """
SELECT station_id, issue_date, lead_days, avg(discharge) AS discharge, count(*) AS n_copies,
       min(discharge) <> max(discharge) AS conflict
FROM issued_forecasts GROUP BY 1, 2, 3
"""

DEDUPE_MODELLED_SQL = """
SELECT station_id, date, avg(discharge) AS discharge, bool_or(measured) AS measured, count(*) AS copies
FROM modelled_discharge GROUP BY 1, 2
"""

ENSEMBLE_MEAN_SQL = """
WITH m AS (SELECT station_id, issued, lead, series, member, avg(value) AS value
           FROM seasonal_members GROUP BY 1, 2, 3, 4, 5)
SELECT station_id, issued, lead, series, avg(value) AS mean, count(value) AS n_members,
       stddev_pop(value) AS spread
FROM m GROUP BY 1, 2, 3, 4
"""
