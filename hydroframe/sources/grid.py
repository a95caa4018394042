"""Weather grid consolidation: one clean value per family, day and cell.

Yearly grid files overlap at year ends (the next file repeats the last days).
For each (variable, date, cell) the row from the file of the date's own year
wins, else the largest value among the other files' rows; both are plain
conditional maxima, so Spark combines them map-side in a hash aggregate
without sorting the grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Grid variable -> family letter of the daily input.
VARIABLE_FAMILY = {"t2m": "T", "swe_tot": "S", "tp": "P", "pet": "E"}
KELVIN_OFFSET = 273.15
METRES_TO_MM = 1000.0


def nan_to_null(col):
    """Spark aggregates do not skip NaN, so NaN becomes null on read."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def family_of(variable):
    expr = F.lit(None).cast("string")
    for var, fam in VARIABLE_FAMILY.items():
        expr = F.when(variable == var, F.lit(fam)).otherwise(expr)
    return expr


def converted_value(variable, value):
    """Units of the daily input: degrees C, mm per day; negative snow is invalid."""
    return (F.when(variable == "t2m", value - KELVIN_OFFSET)
            .when(variable.isin("tp", "pet"), value * METRES_TO_MM)
            .when(variable == "swe_tot", F.when(value >= 0, value))
            .otherwise(value))


def clean_grid(grid: DataFrame) -> DataFrame:
    """(family, date, x, y, value): deduplicated across files, converted, invalid values null."""
    variable = F.col("variable")
    date = F.to_date("ts")
    file_year = F.regexp_extract("source_file", r"(\d{4})", 1)
    own_year = F.coalesce(file_year == F.year(date).cast("string"), F.lit(False))
    rows = (grid.filter(variable.isin(list(VARIABLE_FAMILY)))
            .select(family_of(variable).alias("family"), date.alias("date"), "x", "y",
                    converted_value(variable, nan_to_null("value")).alias("value"),
                    own_year.alias("_own")))
    return (rows.groupBy("family", "date", "x", "y")
            .agg(F.max("_own").alias("_has_own"),
                 F.max(F.when(F.col("_own"), F.col("value"))).alias("_own_value"),
                 F.max(F.when(~F.col("_own"), F.col("value"))).alias("_other_value"))
            .select("family", "date", "x", "y",
                    F.when(F.col("_has_own"), F.col("_own_value")).otherwise(F.col("_other_value")).alias("value")))


def clean_cells(grid: DataFrame, cells: DataFrame) -> DataFrame:
    """The clean grid on the given cells (x, y) alone, left out before anything is shuffled by date."""
    return clean_grid(grid.join(cells.select("x", "y").distinct(), ["x", "y"], "left_semi"))


def mask_glaciers(clean: DataFrame, mask: DataFrame) -> DataFrame:
    """Blank snow values on cells whose glacier mask is nonzero; other rows unchanged."""
    glacier = (mask.groupBy("x", "y").agg(F.max(F.col("mask") != 0).alias("_glacier"))
               .filter("_glacier"))
    joined = clean.join(glacier, ["x", "y"], "left")
    value = F.when((F.col("family") == "S") & F.coalesce(F.col("_glacier"), F.lit(False)),
                   F.lit(None).cast("double")).otherwise(F.col("value"))
    return joined.select("family", "date", "x", "y", value.alias("value"))
