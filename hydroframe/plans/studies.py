"""Studies: how skill depends on inputs, representation, lead and history length.

Every study runs all its variants as one set of keyed Spark jobs: the study
variant (family set, representation, lead or history length) becomes part of
the task key next to the station, so tuning and walk-forward testing of all
variants share the same grouped fitting jobs and run in parallel.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.functions import metrics
from hydroframe.operators import models, series, splits
from hydroframe.plans import features as fe
from hydroframe.plans import models as mo
from hydroframe.plans import spatial as sp
from hydroframe.schemas import STAT_SUFFIXES
from hydroframe.session import cut_lineage, scratch_path
from hydroframe.sources import store

FAMILY_BLOCK = len(STAT_SUFFIXES) * fe.T_LENGTH   # features per family in the matrix
FAMILY_POSITION = {"T": 0, "S": 1, "P": 2, "E": 3}
PCA_SIZES = (10, 50)
HISTORY_UNIT = 30
HISTORY_LENGTHS = range(1, 12)
HISTORY_FOLDS = 8
# Folds of a learning curve are numbered test_year * YEAR_FOLD + training years.
YEAR_FOLD = 100_000


KEY = "station_id string, variant string"


def keyed(df: DataFrame, variant) -> DataFrame:
    """Put a study variant (a value or a column) into the task key, as JSON that any id survives."""
    variant = variant if isinstance(variant, Column) else F.lit(str(variant))
    return df.withColumn("station_id", F.to_json(F.struct("station_id", variant.cast("string").alias("variant"))))


def unkeyed(df: DataFrame, name: str) -> DataFrame:
    """Split the task key back into ``station_id`` and the variant column ``name``."""
    key = F.from_json("station_id", KEY)
    return df.withColumns({name: key["variant"], "station_id": key["station_id"]})


def walk_forward_r2(spark: SparkSession, matrix: DataFrame, components: int | None = None) -> DataFrame:
    """Tune per key on inner splits, then pool r2 of walk-forward test predictions per key."""
    m = series.by_station(cut_lineage(matrix))
    inner = splits.inner_validation_split(splits.expanding_splits(m, mo.FOLDS, mo.TEST_SIZE, fe.T_UNIT),
                                          mo.VALIDATION_SIZE, mo.INNER_GAP)
    grid = models.parameter_grid(spark)
    surface = models.tuning_surface(models.fold_scores(m, inner, grid, [components] if components else None))
    tuned = models.best_candidates(surface, grid)
    outer = splits.expanding_splits(m, mo.FOLDS, mo.TEST_SIZE, fe.T_UNIT)
    preds = models.holdout_predictions(m, outer, tuned, components=components)
    return preds.groupBy("station_id").agg(metrics.r2("observed", "predicted").alias("r2"))


def _drop_family(features, family: str):
    start = FAMILY_POSITION[family] * FAMILY_BLOCK
    return F.concat(F.slice(features, 1, start) if start else F.array().cast("array<double>"),
                    F.slice(features, start + FAMILY_BLOCK + 1, 4 * FAMILY_BLOCK))


def family_ablation(spark: SparkSession, root: str) -> DataFrame:
    """Pooled walk-forward r2 per station with all inputs, without snow, and without evapotranspiration."""
    m = fe.feature_matrix(spark, root)
    variants = [keyed(m, "all"),
                keyed(m.withColumn("features", _drop_family(F.col("features"), "S")), "no_snow"),
                keyed(m.withColumn("features", _drop_family(F.col("features"), "E")), "no_et")]
    rows = variants[0].unionByName(variants[1]).unionByName(variants[2])
    return unkeyed(walk_forward_r2(spark, rows), "variant").select("station_id", "variant", "r2")


def representation_comparison(spark: SparkSession, root: str, pca_sizes=PCA_SIZES) -> DataFrame:
    """Pooled walk-forward r2 per station for spatial statistics, spatial means and two PCA sizes."""
    stats = fe.feature_matrix(spark, root)
    means = sp.spatial_mean_input(spark, root)
    mean_matrix = series.feature_matrix(
        series.rolling_block_stats(means, fe.T_UNIT, columns=["T", "S", "P", "E"]),
        fe.T_UNIT, fe.T_LENGTH, columns=["T", "S", "P", "E"])
    parts = [unkeyed(walk_forward_r2(spark, keyed(stats, "stats").unionByName(keyed(mean_matrix, "mean"))),
                     "variant")]
    for label, n in zip(("pca_a", "pca_b"), pca_sizes):
        parts.append(walk_forward_r2(spark, stats, components=n).withColumn("variant", F.lit(label)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("station_id", "variant", "r2")


def direct_lead_backtest(spark: SparkSession, root: str, leads=(1, 2, 3, 4, 5)) -> DataFrame:
    """Separate tuned model per station and lead on weather older than the lead; pooled test r2."""
    direct = series.direct_lead_matrix(sp.build_daily_input(spark, root), fe.T_UNIT, fe.T_LENGTH, leads)
    rows = keyed(direct, F.col("lead")).drop("lead")
    out = unkeyed(walk_forward_r2(spark, rows), "lead")
    return out.select("station_id", F.col("lead").cast("int"), "r2")


def last_year_folds(rows: DataFrame, folds: int = HISTORY_FOLDS) -> DataFrame:
    """(station_id, date, fold, role): each of the last ``folds`` years of a record, and all before it.

    Years count back from the last date.  Fold 1 tests the earliest of them.
    """
    last = rows.groupBy("station_id").agg(F.max("date").alias("last"))
    age = F.floor(F.months_between("last", "date") / 12).cast("int")
    return (rows.select("station_id", "date").join(last, "station_id")
            .select("station_id", "date", age.alias("age"), F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("tested"))
            .filter(F.col("age") >= F.col("tested"))
            .select("station_id", "date", (F.lit(folds) - F.col("tested")).cast("int").alias("fold"),
                    F.when(F.col("age") == F.col("tested"), "validate").otherwise("fit").alias("role")))


def select_history_length(spark: SparkSession, root: str, lengths=HISTORY_LENGTHS, table: str | None = None) -> DataFrame:
    """Best number of 30-day blocks and (C, epsilon) per station by mean r2 over one-year test folds.

    Month-end rows only; each fold trains on all earlier rows.  The winner is fitted
    again on all rows of its station and saved as a new version of ``table``.
    """
    daily = sp.build_daily_input(spark, root)
    parts = [keyed(series.month_end_rows(series.direct_lead_matrix(daily, HISTORY_UNIT, n, leads=(0,))).drop("lead"), n)
             for n in lengths]
    rows = cut_lineage(reduce(DataFrame.unionByName, parts))
    grid = models.parameter_grid(spark)
    surface = models.tuning_surface(models.fold_scores(rows, last_year_folds(rows), grid))
    best = cut_lineage(models.best_candidates(
        unkeyed(surface, "t_length").withColumn("t_length", F.col("t_length").cast("int")), grid, ["t_length"]))
    winners = keyed(best, F.col("t_length")).select("station_id", "c", "epsilon")
    fitted = models.fit_rbf_models(rows.join(winners, "station_id", "left_semi"), winners)
    store.write_version(unkeyed(fitted, "t_length"), table or scratch_path(spark, "history-models"))
    return best.select("station_id", "t_length", "c", "epsilon", "best_r2")


def _year_folds(rows: DataFrame) -> DataFrame:
    """(station_id, date, fold, role) for leave-year-out fits on month-end rows.

    ``fold`` encodes test year and training size as ``test_year * YEAR_FOLD + n_train``;
    train rows are those of the N cyclically preceding years of the station's
    record, test rows those of the test year.
    """
    from hydroframe.operators.discharge import leave_year_out_splits
    years = leave_year_out_splits(rows.select("station_id", "date"))
    fold = (F.col("test_year") * YEAR_FOLD + F.col("n_train")).cast("int").alias("fold")
    keyed_rows = rows.select("station_id", "date", F.year("date").alias("_year"))
    train = (years.join(keyed_rows.withColumnRenamed("_year", "train_year"), ["station_id", "train_year"])
             .select("station_id", "date", fold, F.lit("train").alias("role")))
    test = (years.select("station_id", "test_year", "n_train").distinct()
            .join(keyed_rows.withColumnRenamed("_year", "test_year"), ["station_id", "test_year"])
            .select("station_id", "date", fold, F.lit("test").alias("role")))
    return train.unionByName(test)


def _leave_one_year_out_folds(rows: DataFrame) -> DataFrame:
    """Leave-year-out folds with the largest training size only (all other years)."""
    from hydroframe.operators.discharge import leave_year_out_splits
    years = leave_year_out_splits(rows.select("station_id", "date"))
    most = years.groupBy("station_id").agg(F.max("n_train").alias("_max"))
    years = years.join(most, "station_id").filter(F.col("n_train") == F.col("_max")).drop("_max")
    keyed_rows = rows.select("station_id", "date", F.year("date").alias("_year"))
    fold = F.col("test_year").cast("int").alias("fold")
    train = (years.join(keyed_rows.withColumnRenamed("_year", "train_year"), ["station_id", "train_year"])
             .select("station_id", "date", fold, F.lit("train").alias("role")))
    test = (years.select("station_id", "test_year").distinct()
            .join(keyed_rows.withColumnRenamed("_year", "test_year"), ["station_id", "test_year"])
            .select("station_id", "date", fold, F.lit("test").alias("role")))
    return train.unionByName(test)


def learning_curve(spark: SparkSession, root: str) -> DataFrame:
    """Month-end skill by number of training years, each year tested in turn.

    Per station and training size N: r2 of lead-0 predictions pooled over
    test years, and r2 of the baseline, the calendar-month mean target of the
    same N training years.
    """
    rows = cut_lineage(fe.month_end_matrix(spark, root))
    folds = cut_lineage(_year_folds(rows))
    preds = models.holdout_predictions(rows, folds)
    train = folds.filter(F.col("role") == "train").join(rows.select("station_id", "date", "target"),
                                                        ["station_id", "date"])
    baseline = (train.groupBy("station_id", "fold", F.month("date").alias("month"))
                .agg(F.avg("target").alias("clim")))
    scored = (preds.withColumn("month", F.month("date"))
              .join(baseline, ["station_id", "fold", "month"], "left")
              .withColumn("n_train", (F.col("fold") % YEAR_FOLD).cast("int")))
    return (scored.groupBy("station_id", "n_train")
            .agg(metrics.r2("observed", "predicted").alias("r2"), metrics.r2("observed", "clim").alias("r2_clim"),
                 F.count(F.lit(1)).alias("n")))


def seasonal_ensemble_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Leave-one-year-out month-end predictions from each seasonal member at leads 1-7, and their mean.

    Each station and test year is fitted once on all other years; the test
    year's rows are predicted with observed weather (lead 0) and with every
    member's forecast substituted for the newest blocks.
    """
    from hydroframe.operators import substitution
    from hydroframe.sources.tables import read_table
    rows = cut_lineage(fe.month_end_matrix(spark, root))
    folds = _leave_one_year_out_folds(rows)
    members = substitution.substitute_members(rows, read_table(spark, root, "seasonal_members"),
                                              fe.MONTH_COLUMNS, fe.T_LENGTH)
    shifted = members.withColumn("scenario", F.format_string("m%d", "member")).drop("member")
    preds = cut_lineage(models.scenario_backtest(rows, folds, shifted))
    per_member = preds.select("station_id", "date", F.col("fold").alias("test_year"), "lead",
                              F.when(F.col("scenario") == "observed", None)
                              .otherwise(F.substring("scenario", 2, 10).cast("int")).alias("member"),
                              "observed", "predicted")
    mean = (per_member.filter(F.col("member").isNotNull())
            .groupBy("station_id", "date", "test_year", "lead")
            .agg(F.first("observed").alias("observed"), F.avg("predicted").alias("predicted"))
            .select("station_id", "date", "test_year", "lead", F.lit(None).cast("int").alias("member"),
                    "observed", "predicted", F.lit(True).alias("ensemble_mean")))
    return (per_member.withColumn("ensemble_mean", F.lit(False)).unionByName(mean)
            .select("station_id", "date", "test_year", "lead", "member", "ensemble_mean", "observed", "predicted"))
