"""Rolled block statistics and lagged feature matrices per station.

All windows are partitioned by station and ordered by date, so one exchange
on ``station_id`` serves every rolling and lag expression of a job; a
station's partition holds one row per day of its record.

Lags count calendar days, not rows: the block ``k`` of date ``d`` is the row
dated exactly ``d - k * t_unit``.  Rolling happens first, over the rows as
they are; then each station's record is made dense by adding one null row
per absent day (generated from the gaps themselves, so only the missing days
are created and no date spine is joined), and every lag becomes a plain
``lag`` by a fixed number of rows, which Spark computes for all lags in one
sorted pass.  The 20 daily columns travel as one array so each lag is a
single window expression.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydroframe.operators.discharge import by_station_date, trailing_mean, trailing_sum
from hydroframe.schemas import DAILY_COLUMNS, FAMILIES, STAT_SUFFIXES

Q_WINDOW = 30
SUM_FAMILIES = ("P", "E")
PARTS_PER_CORE = 8


def family_columns(families=FAMILIES) -> list[str]:
    """Daily statistic columns of the given families, family-major."""
    return [f + s for f in families for s in STAT_SUFFIXES]


def rolling_block_stats(daily_input: DataFrame, t_unit: int = 10, q_window: int = Q_WINDOW,
                        columns: list[str] = DAILY_COLUMNS) -> DataFrame:
    """Trailing ``t_unit``-row mean (T, S) or sum (P, E) of every weather column; 30-row mean of Q.

    Values are null unless the whole window exists and is non-null.
    """
    rolled = []
    for col in columns:
        fn = trailing_sum if col[0] in SUM_FAMILIES else trailing_mean
        rolled.append(fn(col, t_unit, by_station_date()).alias(col))
    return daily_input.select("station_id", "date", *rolled,
                              trailing_mean("Q", q_window, by_station_date()).alias("Q"))


def fill_calendar(rows: DataFrame) -> DataFrame:
    """``rows`` plus one row per absent day between a station's first and last date.

    Added rows carry nulls in every other column and ``_real`` false.  Only the
    (station_id, date) keys pass through the gap-finding window, so the extra
    shuffle moves keys, not values.
    """
    keys = rows.select("station_id", "date", F.lead("date").over(by_station_date()).alias("_next"))
    missing = (keys.filter(F.datediff("_next", "date") > 1)
               .select("station_id",
                       F.explode(F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))).alias("date")))
    fields = {f.name: f.dataType for f in rows.schema.fields}
    filler = missing.select("station_id", "date", *[
        F.lit(None).cast(fields[c]).alias(c) for c in rows.columns if c not in ("station_id", "date")])
    return (rows.withColumn("_real", F.lit(True))
            .unionByName(filler.withColumn("_real", F.lit(False))))


def by_station(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out by station, and by further ``keys`` if any, so that later steps on whole stations need not shuffle what is made of them.

    Wide rows made from narrow ones stay where they are.  The number of parts is fixed, as the
    narrow rows' size says little about the work that follows.  There are several parts to a core:
    stations that fall into one part are fitted one after the other, while other cores are idle.
    """
    spark = rows.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), PARTS_PER_CORE * spark.sparkContext.defaultParallelism)
    return rows.repartition(parts, "station_id", *keys)


def lagged_blocks(rolled: DataFrame, columns: list[str], t_unit: int, lags: list[int],
                  extra: list[Column] | None = None) -> DataFrame:
    """Adds ``_blocks`` and ``_oks``, one entry per lag ``k`` in ``lags``.

    ``_blocks[i]`` is the array of ``columns`` on the row dated
    ``d - lags[i] * t_unit`` (null if no such row); ``_oks[i]`` is true when
    that row exists and all its ``columns`` are non-null.  Output has one row
    per input row.
    """
    ok = F.lit(True)
    for c in columns:
        ok = ok & F.col(c).isNotNull()
    vec = F.array(*[F.col(c) for c in columns]).alias("_vec")
    base = rolled.select("station_id", "date", *(extra or []), vec, ok.alias("_ok"))
    kept = [c for c in base.columns if c not in ("_vec", "_ok")]
    dense = fill_calendar(base)

    def at(col: str, k: int) -> Column:
        return F.col(col) if k == 0 else F.lag(col, k * t_unit).over(by_station_date())

    return (dense.select(*kept, "_real",
                         F.array(*[at("_vec", k) for k in lags]).alias("_blocks"),
                         F.array(*[at("_ok", k) for k in lags]).alias("_oks"))
            .filter("_real").drop("_real"))


def all_true(flags: Column) -> Column:
    """True when no flag is false or null."""
    return F.coalesce(~F.array_contains(flags, F.lit(False)), F.lit(False))


def column_major(blocks: Column, n_lags: int) -> Column:
    """Flatten ``n_lags`` block vectors (oldest first) to column-major order.

    ``arrays_zip`` transposes the blocks into one struct per column, holding
    that column's value at every lag; each struct becomes an array and the
    arrays are concatenated.
    """
    zipped = F.arrays_zip(*[F.element_at(blocks, i + 1) for i in range(n_lags)])
    return F.flatten(F.transform(zipped, lambda s: F.array(*[s[str(i)] for i in range(n_lags)])))


def packed_matrix(rolled: DataFrame, t_unit: int = 10, t_length: int = 36,
                  columns: list[str] = DAILY_COLUMNS) -> DataFrame:
    """The feature matrix with each block once: station_id, date, target, usable and ``block``.

    Each of a block's values is a feature of ``t_length`` dates.  There is a row for each
    day of a station's record; it is ``usable`` if it has a target and no feature of it is null.
    :func:`unpacked_matrix` makes features of it in Spark, :func:`unpacked_station` in a task.
    """
    vec = F.array(*[F.col(c) for c in columns])
    rows = fill_calendar(rolled.select("station_id", "date", F.col("Q").alias("target"), vec.alias("block")))
    whole = F.coalesce(F.forall("block", lambda v: v.isNotNull()), F.lit(False))
    lags = [F.coalesce(F.lag(F.col("_whole"), k * t_unit).over(by_station_date()), F.lit(False)) for k in range(1, t_length)]
    usable = reduce(Column.__and__, lags, F.col("_real") & F.col("_whole") & F.col("target").isNotNull())
    return by_station(rows).withColumn("_whole", whole).select("station_id", "date", "target", usable.alias("usable"), "block")


def unpacked_matrix(packed: DataFrame, t_unit: int = 10, t_length: int = 36) -> DataFrame:
    """(station_id, date, target, features) of the usable rows of a packed matrix."""
    blocks = F.array(*[F.lag("block", k * t_unit).over(by_station_date()) if k else F.col("block")
                       for k in range(t_length - 1, -1, -1)])
    return (packed.select("station_id", "date", "target", "usable", blocks.alias("_blocks")).filter("usable")
            .select("station_id", "date", "target", column_major(F.col("_blocks"), t_length).alias("features")))


def unpacked_station(rows: pd.DataFrame, t_unit: int, t_length: int) -> pd.DataFrame:
    """The rows that :func:`unpacked_matrix` makes of one station's packed matrix, with its other columns."""
    rows = rows.sort_values("date", ignore_index=True)
    at = np.flatnonzero(rows["usable"].to_numpy(dtype=bool))
    kept = rows.iloc[at].drop(columns=["usable", "block"]).reset_index(drop=True)
    if not len(at):
        return kept.assign(features=pd.Series(dtype=object))
    absent = np.full(len(rows["block"].iloc[at[0]]), np.nan)
    blocks = np.stack([absent if block is None else block for block in rows["block"]]).astype(np.float64, copy=False)
    lagged = blocks[at[:, None] - t_unit * np.arange(t_length - 1, -1, -1)]
    return kept.assign(features=list(lagged.transpose(0, 2, 1).reshape(len(at), -1)))


def feature_matrix(rolled: DataFrame, t_unit: int = 10, t_length: int = 36,
                   columns: list[str] = DAILY_COLUMNS) -> DataFrame:
    """(station_id, date, target, features) with ``len(columns) * t_length`` lagged block values.

    Features run family (T, S, P, E), then statistic (mean, 5, 25, 75, 95),
    then lag from ``t_length - 1`` down to 0.  Rows with any null are dropped.
    """
    return unpacked_matrix(packed_matrix(rolled, t_unit, t_length, columns), t_unit, t_length)


def direct_lead_matrix(daily_input: DataFrame, t_unit: int = 10, t_length: int = 36,
                       leads=(1, 2, 3, 4, 5)) -> DataFrame:
    """Feature rows for direct models: blocks ``lead .. lead + t_length - 1`` of T, P and E.

    The target is the trailing ``t_unit``-row mean of Q at the row's date.
    """
    cols = family_columns(("T", "P", "E"))
    rolled = rolling_block_stats(daily_input, t_unit, q_window=t_unit)
    n = t_length + max(leads)
    # Lags oldest first: position i holds lag n - 1 - i, so lead L keeps the
    # t_length positions ending just before the newest L lags.
    lagged = lagged_blocks(rolled, cols, t_unit, list(range(n - 1, -1, -1)),
                           [F.col("Q").alias("target")])
    lead = F.explode(F.array(*[F.lit(x) for x in leads])).alias("lead")
    start = F.lit(n - t_length + 1) - F.col("lead")
    kept = (lagged.filter(F.col("target").isNotNull()).select("station_id", "date", "target", "_blocks", "_oks", lead)
            .filter(all_true(F.slice("_oks", start, F.lit(t_length)))))
    return kept.select("station_id", "date", F.col("lead").cast("int"), "target",
                       column_major(F.slice("_blocks", start, F.lit(t_length)), t_length).alias("features"))


def month_end_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("date") == F.last_day("date"))
