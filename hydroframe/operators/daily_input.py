"""Grid to daily station input: clip cells to catchments and reduce them per day.

The grid is scanned once for all stations and joined to the cell membership
table on (x, y).  Nested catchments share cells, so membership is
many-to-many; aggregation then shuffles on (station, date, family), which
spreads even a catchment covering a whole region over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydroframe.operators.discharge import trailing_mean, trailing_sum
from hydroframe.operators.series import fill_calendar
from hydroframe.schemas import DAILY_COLUMNS, FAMILIES, QUANTILES, STAT_SUFFIXES

# Trailing reducer of each family: block mean for temperature and snow, block
# sum for precipitation and evapotranspiration.
FAMILY_REDUCER = {"T": "mean", "S": "mean", "P": "sum", "E": "sum"}
WARMUP_FLOOR = "1980-01-01"
WARMUP_DAYS = 366
# Tile edge, in grid metres, of the equi-join between station boxes and grid
# cells (eight 5,500 m cells).
RECT_TILE_M = 44000.0


def clipped(clean: DataFrame, membership: DataFrame) -> DataFrame:
    """(station_id, family, date, x, y, value) for every member cell's grid rows."""
    return clean.join(membership, ["x", "y"]).select("station_id", "family", "date", "x", "y", "value")


def weather_stats(clean: DataFrame, membership: DataFrame) -> DataFrame:
    """Daily spatial statistics of every family, one row per station and grid date.

    Per family: mean and the 5/25/75/95 % quantiles, interpolating linearly
    between order statistics, over the member cells with a value.  The
    clipped rows are shuffled once on (station, date); the ranking window and
    the per-family aggregate on (station, date, family), and the pivot on
    (station, date), all reuse that partitioning.  Each quantile is two
    conditional picks by rank in a code-generated hash aggregate, so no
    group is buffered as an object.
    """
    clip = clipped(clean, membership).repartition("station_id", "date")
    by_family = Window.partitionBy("station_id", "date", "family")
    ranked = clip.select(
        "station_id", "date", "family", "value",
        F.row_number().over(by_family.orderBy(F.col("value").asc_nulls_last())).alias("_rn"),
        F.count("value").over(by_family).alias("_n"))
    picks = []
    for i, q in enumerate(QUANTILES):
        lo = F.floor((F.col("_n") - 1) * F.lit(q)) + 1
        picks.append(F.max(F.when(F.col("_rn") == lo, F.col("value"))).alias(f"_lo{i}"))
        picks.append(F.max(F.when(F.col("_rn") == lo + 1, F.col("value"))).alias(f"_hi{i}"))
    per_family = ranked.groupBy("station_id", "date", "family").agg(
        F.avg("value").alias("_mean"), F.max("_n").alias("_n"), *picks)
    stats = [F.col("_mean").alias("_s0")]
    n = F.col("_n")
    for i, q in enumerate(QUANTILES):
        pos = (n - 1) * F.lit(q)
        frac = pos - F.floor(pos)
        lo_v, hi_v = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        value = F.when(frac == 0, lo_v).otherwise((F.lit(1.0) - frac) * lo_v + frac * hi_v)
        stats.append(F.when(n > 0, value).cast("double").alias(f"_s{i + 1}"))
    per_family = per_family.select("station_id", "date", "family", *stats)
    out = []
    for fam in FAMILIES:
        is_f = F.col("family") == fam
        for j, suffix in enumerate(STAT_SUFFIXES):
            out.append(F.max(F.when(is_f, F.col(f"_s{j}"))).alias(fam + suffix))
    return per_family.groupBy("station_id", "date").agg(*out)


def daily_input(weather: DataFrame, discharge: DataFrame) -> DataFrame:
    """The model input table: 20 weather statistics and discharge Q per station and day."""
    q = discharge.select("station_id", "date", F.col("q").alias("Q"))
    return weather.join(q, ["station_id", "date"]).select("station_id", "date", *DAILY_COLUMNS, "Q")


def spatial_mean(clean: DataFrame, membership: DataFrame, discharge: DataFrame) -> DataFrame:
    """Catchment-mean daily weather per family with discharge: T, S, P, E, Q."""
    means = (clipped(clean, membership).groupBy("station_id", "date", "family")
             .agg(F.avg("value").alias("_m"))
             .groupBy("station_id", "date")
             .agg(*[F.max(F.when(F.col("family") == f, F.col("_m"))).alias(f) for f in FAMILIES]))
    q = discharge.select("station_id", "date", F.col("q").alias("Q"))
    return means.join(q, ["station_id", "date"]).select("station_id", "date", *FAMILIES, "Q")


def pad_warmup(weather: DataFrame, discharge: DataFrame) -> DataFrame:
    """Daily input with a year of weather-only days before the discharge record.

    Keeps every weather row on or after ``s - 366`` days, where ``s`` is the
    later of 1980-01-01 and the station's first discharge date; Q is null
    before ``s``.
    """
    first = discharge.groupBy("station_id").agg(F.min("date").alias("_first"))
    start = F.greatest(F.col("_first"), F.lit(WARMUP_FLOOR).cast("date"))
    q = discharge.select("station_id", "date", F.col("q").alias("_q"))
    return (weather.join(first, "station_id")
            .filter(F.col("date") >= F.date_sub(start, WARMUP_DAYS))
            .join(q, ["station_id", "date"], "left")
            .select("station_id", "date", *DAILY_COLUMNS,
                    F.when(F.col("date") >= start, F.col("_q")).alias("Q")))


def extend_horizon(daily: DataFrame, horizon: int = 20) -> DataFrame:
    """Add placeholder days D+1 .. D+horizon after each station's last date, values null."""
    value_cols = [c for c in daily.columns if c not in ("station_id", "date")]
    last = daily.groupBy("station_id").agg(F.max("date").alias("_last"))
    future = last.select("station_id", F.explode(F.sequence(F.date_add("_last", 1),
                                                            F.date_add("_last", horizon))).alias("date"))
    future = future.select("station_id", "date", *[F.lit(None).cast("double").alias(c) for c in value_cols],
                           F.lit(True).alias("placeholder"))
    return daily.withColumn("placeholder", F.lit(False)).unionByName(future)


def station_rectangles(clean: DataFrame, membership: DataFrame) -> DataFrame:
    """Grid cells within each station's member-cell box, with member flag and position.

    Positions run y descending then x ascending; ``ncell``, ``nx`` and ``ny``
    give the rectangle's size.
    """
    def tile(c):
        return F.floor(F.col(c) / F.lit(RECT_TILE_M)).cast("long")

    # Boxes and cells meet on tile keys (an equi-join), each box listed in the
    # tiles it overlaps and each cell in its own tile, then the exact box test.
    cells = clean.select("x", "y").distinct().select("x", "y", tile("x").alias("_tx"), tile("y").alias("_ty"))
    box = membership.groupBy("station_id").agg(F.min("x").alias("x0"), F.max("x").alias("x1"),
                                               F.min("y").alias("y0"), F.max("y").alias("y1"))
    box_tiles = (box.select("*", F.explode(F.sequence(tile("x0"), tile("x1"))).alias("_tx"))
                 .select("*", F.explode(F.sequence(tile("y0"), tile("y1"))).alias("_ty")))
    rect = (box_tiles.join(cells, ["_tx", "_ty"])
            .filter((F.col("x") >= F.col("x0")) & (F.col("x") <= F.col("x1"))
                    & (F.col("y") >= F.col("y0")) & (F.col("y") <= F.col("y1")))
            .select("station_id", "x", "y"))
    rect = rect.join(membership.withColumn("member", F.lit(True)), ["station_id", "x", "y"], "left") \
        .withColumn("member", F.coalesce("member", F.lit(False)))
    w = Window.partitionBy("station_id").orderBy(F.col("y").desc(), F.col("x").asc())
    per = Window.partitionBy("station_id")
    return rect.select("station_id", "x", "y", "member",
                       (F.row_number().over(w) - 1).alias("pos"),
                       F.count(F.lit(1)).over(per).alias("ncell"),
                       F.size(F.collect_set("x").over(per)).alias("nx"),
                       F.size(F.collect_set("y").over(per)).alias("ny"))


def _family_index():
    expr = F.lit(None).cast("int")
    for i, fam in enumerate(FAMILIES):
        expr = F.when(F.col("family") == fam, F.lit(i)).otherwise(expr)
    return expr


def _dense(slots: Column, total: Column) -> Column:
    """An array of ``total`` values from (slot, value) pairs in slot order, null between them."""
    before = F.concat(F.array(F.lit(-1)), F.slice(slots["slot"], 1, F.size(slots) - 1))
    gaps = F.arrays_zip(slots["slot"].alias("slot"), slots["value"].alias("value"), before.alias("before"))
    nothing = F.lit(None).cast("double")
    filled = F.flatten(F.transform(gaps, lambda g: F.concat(
        F.array_repeat(nothing, g["slot"] - g["before"] - 1), F.array(g["value"]))))
    return F.concat(filled, F.array_repeat(nothing, total - F.element_at(slots["slot"], -1) - 1))


def daily_cube(clean: DataFrame, membership: DataFrame) -> DataFrame:
    """Per station and grid date: all four families' rectangle cells as one flat array.

    Layout is family (T, S, P, E) then cell position; non-member cells and
    missing values are null.  A date without any value for the station's cells has
    a row of nulls.
    """
    rect = station_rectangles(clean, membership)
    sizes = rect.groupBy("station_id").agg(*[F.max(c).cast("int").alias(c) for c in ("nx", "ny", "ncell")])
    held = (clean.filter(F.col("value").isNotNull()).join(rect.filter("member"), ["x", "y"])
            .select("station_id", "date", (_family_index() * F.col("ncell") + F.col("pos")).cast("int").alias("slot"), "value")
            .filter(F.col("slot").isNotNull())
            .groupBy("station_id", "date").agg(F.array_sort(F.collect_list(F.struct("slot", "value"))).alias("slots")))
    total = F.col("ncell") * len(FAMILIES)
    # Every station has a row for every date of the grid: the pairs are the result's own keys.
    keys = sizes.crossJoin(clean.select("date").distinct())
    return keys.join(held, ["station_id", "date"], "left").select(
        "station_id", "date", "nx", "ny",
        F.when(F.col("slots").isNull(), F.array_repeat(F.lit(None).cast("double"), total))
        .otherwise(_dense(F.col("slots"), total)).alias("values"))


def cells_wide_long(clean: DataFrame, membership: DataFrame) -> DataFrame:
    """Per-station export layout in long form: column name ``{family}x{i}y{j}`` per member cell."""
    wx = Window.partitionBy("station_id").orderBy("x")
    wy = Window.partitionBy("station_id").orderBy("y")
    ranked = membership.select("station_id", "x", "y",
                               (F.dense_rank().over(wx) - 1).alias("i"),
                               (F.dense_rank().over(wy) - 1).alias("j"))
    return (clean.join(ranked, ["x", "y"])
            .select("station_id", "date",
                    F.concat(F.col("family"), F.lit("x"), F.col("i").cast("string"),
                             F.lit("y"), F.col("j").cast("string")).alias("column_name"),
                    "value"))


def rolled_cells(clean: DataFrame, t_unit: int = 10) -> DataFrame:
    """Each cell's family series rolled over ``t_unit`` rows (mean for T and S, sum for P and E)."""
    w = Window.partitionBy("family", "x", "y").orderBy("date")
    rolled = F.when(F.col("family").isin("T", "S"), trailing_mean("value", t_unit, w)) \
        .otherwise(trailing_sum("value", t_unit, w))
    return clean.select("family", "date", "x", "y", rolled.alias("value"))


def lag_tensor(clean: DataFrame, membership: DataFrame, t_unit: int = 10, t_length: int = 36) -> DataFrame:
    """Per station and date: every cell's rolled block value at lags 0..t_length-1.

    Layout is family, then lag (oldest first), then cell position.  Block k of
    date d is the rolled value dated d - k * t_unit.  Rows exist where at
    least one member cell has a complete window at d.  The lags are taken from each
    station's daily array, so no grid row is copied.
    """
    cube = daily_cube(rolled_cells(clean, t_unit), membership)
    dense = fill_calendar(cube.withColumnRenamed("values", "block"))
    by_date = Window.partitionBy("station_id").orderBy("date")
    blocks = dense.select("station_id", "date", "nx", "ny", "_real", "block", F.array(
        *[F.lag("block", k * t_unit).over(by_date) if k else F.col("block") for k in range(t_length - 1, -1, -1)]).alias("blocks"))
    cells = F.col("nx") * F.col("ny")
    nothing = F.array_repeat(F.lit(None).cast("double"), cells)

    def family(i: int) -> Column:
        return F.flatten(F.transform("blocks", lambda b: F.when(b.isNull(), nothing).otherwise(F.slice(b, cells * i + 1, cells))))

    return (blocks.filter(F.col("_real") & F.exists("block", lambda v: v.isNotNull()))
            .select("station_id", "date", "nx", "ny", F.concat(*[family(i) for i in range(len(FAMILIES))]).alias("values")))
