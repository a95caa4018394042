"""Time-ordered fold assignment of each station's matrix rows.

Row numbers and counts come from one window partitioned by station (or by
station and fold); folds are then assigned by arithmetic on the row number
and exploded into one row per (fold, row), so no fold ever materialises a
copy of the feature arrays.  Only keys travel; features are joined back by
the jobs that need them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _numbered(rows: DataFrame, part: list[str]) -> DataFrame:
    w = Window.partitionBy(*part).orderBy("date")
    return rows.select(*part, "date", (F.row_number().over(w) - 1).alias("r"),
                       F.count(F.lit(1)).over(Window.partitionBy(*part)).alias("n"))


def expanding_splits(matrix: DataFrame, k: int = 4, m: int = 730, gap: int = 10) -> DataFrame:
    """Walk-forward folds: fold j tests rows [s, s+m) with s = n - (k-j)*m, trains on [0, s-gap)."""
    rows = _numbered(matrix.select("station_id", "date"), ["station_id"]) \
        .filter(F.col("n") >= k * m + gap)
    fold = F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold")
    start = F.col("n") - (F.lit(k) - F.col("fold")) * m
    role = (F.when((F.col("r") >= start) & (F.col("r") < start + m), "test")
            .when(F.col("r") < start - gap, "train"))
    return (rows.select("station_id", "date", "r", "n", fold)
            .select("station_id", "date", F.col("fold").cast("int"), role.alias("role"))
            .filter(F.col("role").isNotNull()))


def inner_validation_split(splits: DataFrame, v: int = 730, gap: int = 30) -> DataFrame:
    """Per station and fold, the last ``v`` train rows validate; rows before t - v - gap fit."""
    train = splits.filter(F.col("role") == "train")
    rows = _numbered(train.select("station_id", "fold", "date"), ["station_id", "fold"])
    role = (F.when(F.col("r") >= F.col("n") - v, "validate")
            .when(F.col("r") < F.col("n") - v - gap, "fit"))
    return (rows.select("station_id", "date", "fold", role.alias("role"))
            .filter(F.col("role").isNotNull()))


def _fold_of(r: Column, base: Column, extra: Column) -> Column:
    big = extra * (base + 1)
    return F.when(r < big, F.floor(r / (base + 1))).otherwise(extra + F.floor((r - big) / base))


def _fold_start(j: Column, base: Column, extra: Column) -> Column:
    return j * base + F.least(j, extra)


def blocked_folds(matrix: DataFrame, k: int = 4, gap: int = 30) -> DataFrame:
    """Contiguous unshuffled folds with rows next to the test block purged from training.

    The first ``n mod k`` folds hold one extra row.  Purged: the ``gap`` rows
    after the first fold, the ``gap`` rows before the last, and ``gap + 1``
    before / ``gap - 1`` after a middle fold.
    """
    rows = _numbered(matrix.select("station_id", "date"), ["station_id"]).filter(F.col("n") >= k)
    base = F.floor(F.col("n") / k)
    extra = F.col("n") % k
    j = F.col("fold")
    a = _fold_start(j, base, extra)
    b = _fold_start(j + 1, base, extra)
    r = F.col("r")
    before = F.when(j == 0, 0).when(j == k - 1, gap).otherwise(gap + 1)
    after = F.when(j == 0, gap).when(j == k - 1, 0).otherwise(gap - 1)
    role = (F.when((r >= a) & (r < b), "test")
            .when((r >= a - before) & (r < a), None)
            .when((r >= b) & (r < b + after), None)
            .otherwise("train"))
    return (rows.select("station_id", "date", "r", "n",
                        F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
            .select("station_id", "date", F.col("fold").cast("int"), role.alias("role"))
            .filter(F.col("role").isNotNull()))
