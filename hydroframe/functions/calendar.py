"""Calendar parts of dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def season(date: Column | str) -> Column:
    """Meteorological season: 0 Dec-Feb, 1 Mar-May, 2 Jun-Aug, 3 Sep-Nov."""
    return F.floor((F.month(date) % 12) / 3).cast("int")


def doy(date: Column | str) -> Column:
    """Plain day of year (1-366); 29 February and 1 March share day 60 in leap and common years."""
    return F.dayofyear(date).cast("int")


def calendar_columns(date: Column | str = "date") -> list[Column]:
    """doy, month, month_name, year, month_end, is_month_end and season of a date column."""
    d = F.col(date) if isinstance(date, str) else date
    return [
        doy(d).alias("doy"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.year(d).cast("int").alias("year"),
        F.last_day(d).alias("month_end"),
        (d == F.last_day(d)).alias("is_month_end"),
        season(d).alias("season"),
    ]
