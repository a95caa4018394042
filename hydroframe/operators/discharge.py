"""Operators on the daily discharge table ``(station_id, date, q)``.

Windows here are partitioned by station and ordered by date over daily rows,
so a partition holds at most one row per day of a station's record (about
15,000 rows for forty years) however many readings the gauge sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydroframe.functions.calendar import doy



def by_station_date() -> Window:
    """Rows of one station in date order (a window spec needs an active session)."""
    return Window.partitionBy("station_id").orderBy("date")


def trailing_mean(col: str, n: int, window: Window | None = None):
    """Mean of the last ``n`` rows (not days); null unless all ``n`` rows exist and are non-null."""
    frame = (window or by_station_date()).rowsBetween(1 - n, 0)
    return F.when(F.count(col).over(frame) == n, F.avg(col).over(frame))


def trailing_sum(col: str, n: int, window: Window | None = None):
    """Sum of the last ``n`` rows; null unless all ``n`` rows exist and are non-null."""
    frame = (window or by_station_date()).rowsBetween(1 - n, 0)
    return F.when(F.count(col).over(frame) == n, F.sum(col).over(frame))


def observed_30day(daily: DataFrame, window_rows: int = 30) -> DataFrame:
    """(station_id, date, observed): trailing 30-row mean of daily discharge."""
    return daily.select("station_id", "date",
                        trailing_mean("q", window_rows).alias("observed"))


def discharge_band(observed: DataFrame, value: str = "observed", approx_accuracy: int | None = None) -> DataFrame:
    """Day-of-year mean and quartiles of smoothed discharge per station.

    Quartiles interpolate linearly between order statistics (exact
    ``percentile``); with ``approx_accuracy`` they come from
    ``percentile_approx``, whose rank error is at most ``1 / approx_accuracy``
    of the group size.  Groups are (station, day of year), so an exact
    percentile holds at most one value per year of record in memory.
    """
    rows = observed.filter(F.col(value).isNotNull()).select(
        "station_id", doy("date").alias("doy"), F.col(value).alias("_v"))
    if approx_accuracy:
        quart = F.percentile_approx("_v", [0.25, 0.75], approx_accuracy)
    else:
        quart = F.percentile("_v", F.array(F.lit(0.25), F.lit(0.75)))
    return (rows.groupBy("station_id", "doy")
            .agg(F.avg("_v").alias("clim_mean"), quart.alias("_q"), F.count("_v").alias("n_years"))
            .select("station_id", "doy", "clim_mean",
                    F.col("_q")[0].cast("double").alias("clim_q25"),
                    F.col("_q")[1].cast("double").alias("clim_q75"), "n_years"))


def resample_monthly(daily: DataFrame) -> DataFrame:
    """Calendar-month mean of daily discharge: (station_id, month first day, q, n_days)."""
    return (daily.groupBy("station_id", F.trunc("date", "month").alias("month"))
            .agg(F.avg("q").alias("q"), F.count(F.lit(1)).alias("n_days")))


def record_gaps(daily: DataFrame) -> DataFrame:
    """First and last day, days present, days missing in between and the longest run of missing days."""
    gap = F.datediff("date", F.lag("date").over(by_station_date())) - 1
    return (daily.select("station_id", "date", gap.alias("_gap"))
            .groupBy("station_id")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("n_days"),
                 F.coalesce(F.max("_gap"), F.lit(0)).cast("long").alias("longest_gap"))
            .select("station_id", "first_date", "last_date", "n_days",
                    (F.datediff("last_date", "first_date") + 1 - F.col("n_days")).cast("long").alias("n_missing"),
                    "longest_gap"))


def interpolate_gaps(daily: DataFrame) -> DataFrame:
    """Fill every calendar day between a station's first and last day.

    Missing days take the linear interpolation in time between the nearest
    present days around them.  Only the missing days are generated (from each
    present day to the next), so no date spine is joined back.
    """
    nxt_date = F.lead("date").over(by_station_date())
    nxt_q = F.lead("q").over(by_station_date())
    base = daily.select("station_id", "date", "q", nxt_date.alias("_nd"), nxt_q.alias("_nq"))
    present = base.select("station_id", "date", "q", F.lit(False).alias("filled"))
    gaps = (base.filter(F.datediff("_nd", "date") > 1)
            .select("station_id", "date", "q", "_nd", "_nq",
                    F.explode(F.sequence(F.date_add("date", 1), F.date_sub("_nd", 1))).alias("_d"))
            .select("station_id", F.col("_d").alias("date"),
                    (F.col("q") + (F.col("_nq") - F.col("q"))
                     * F.datediff("_d", "date") / F.datediff("_nd", "date")).alias("q"),
                    F.lit(True).alias("filled")))
    return present.unionByName(gaps)


def leave_year_out_splits(daily: DataFrame) -> DataFrame:
    """For each test year and training size N, the N cyclically preceding years.

    Years are a station's distinct calendar years with data, numbered 0..Y-1.
    The per-station year list is small (one entry per year of record).
    """
    years = (daily.select("station_id", F.year("date").alias("year")).distinct()
             .groupBy("station_id").agg(F.array_sort(F.collect_list("year")).alias("ys")))
    n = F.size("ys")
    return (
        years.select("station_id", "ys", F.posexplode("ys").alias("t", "test_year"))
        .select("station_id", "ys", "t", "test_year",
                F.explode(F.when(n >= 2, F.sequence(F.lit(1), n - 1))).alias("n_train"))
        .select("station_id", "ys", "t", "test_year", "n_train",
                F.explode(F.sequence(F.lit(1), F.col("n_train"))).alias("i"))
        .select("station_id", F.col("test_year").cast("int"), F.col("n_train").cast("int"),
                F.element_at("ys", (F.pmod(F.col("t") - F.col("i"), n) + 1).cast("int"))
                .cast("int").alias("train_year"))
    )


def first_source_per_day(telemetry_daily: DataFrame, exports: DataFrame) -> DataFrame:
    """One discharge value per station and day from overlapping sources.

    Telemetry wins; among export lines the earliest file name, then line number.
    """
    tel = telemetry_daily.select("station_id", "date", "q", F.lit("telemetry").alias("origin"),
                                 F.struct(F.lit(0).alias("rank"), F.lit("").alias("file"),
                                          F.lit(0).alias("line")).alias("_order"))
    exp = exports.filter(F.col("q").isNotNull()).select(
        "station_id", "date", "q", F.lit("export").alias("origin"),
        F.struct(F.lit(1).alias("rank"), F.col("source").alias("file"),
                 F.col("line_no").alias("line")).alias("_order"))
    first = F.min_by(F.struct("q", "origin"), F.col("_order"))
    return (tel.unionByName(exp).groupBy("station_id", "date").agg(first.alias("_f"))
            .select("station_id", "date", F.col("_f.q").alias("q"), F.col("_f.origin").alias("origin")))
