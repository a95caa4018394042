"""Model jobs: scaling, components, fitting, scoring, tuning and held-out predictions.

All jobs read the stored feature matrix.  Fitted models and the scores of every fold
and candidate are stored tables too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.functions.calendar import doy
from hydroframe.operators import models, splits, substitution
from hydroframe.operators.discharge import discharge_band
from hydroframe.plans import features as fe
from hydroframe.session import cut_lineage, scratch_path
from hydroframe.sources import store

FOLDS = 4
TEST_SIZE = 730
VALIDATION_SIZE = 730
INNER_GAP = 30
BLOCKED_GAP = 30
PCA_COMPONENTS = 10
PCA_COMPONENTS_RANGE = (10, 20, 50)
MODEL_COLUMNS = ["station_id", "n_train", "n_support", "train_r2"]


def outer_splits(matrix: DataFrame) -> DataFrame:
    return splits.expanding_splits(matrix, FOLDS, TEST_SIZE, fe.T_UNIT)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Z-scored target and features per station and walk-forward fold, from train rows."""
    m = fe.feature_matrix(spark, root)
    return models.standardize(m, outer_splits(m))


def pca_features(spark: SparkSession, root: str, n: int = PCA_COMPONENTS) -> DataFrame:
    """Scores on the leading components of each station-fold's standardized train rows."""
    m = fe.feature_matrix(spark, root)
    return models.pca_features(m, outer_splits(m), n)


def model_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored models (scaler, support vectors, coefficients), one per station."""
    return store.stage(spark, root, "models", lambda: models.fit_rbf_models(fe.packed_matrix(spark, root)))


def fit_rbf_models(spark: SparkSession, root: str) -> DataFrame:
    """Summary of the RBF model fitted to each station's whole matrix."""
    return model_table(spark, root).select(*MODEL_COLUMNS)


def fit_linear_models(spark: SparkSession, root: str) -> DataFrame:
    """Linear model per station: weights, intercept and training r2."""
    return models.fit_linear_models(fe.packed_matrix(spark, root)).select(
        "station_id", "n_train", "weights", "intercept", "train_r2")


def score_models(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of each station's stored model on its feature rows."""
    return models.score_models(fe.feature_matrix(spark, root), model_table(spark, root))


def model_store(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Save the models as a new version of ``table``, reload the newest of each station, and summarise it."""
    path = table or scratch_path(spark, "models")
    store.write_version(model_table(spark, root), path)
    return store.newest_version(spark, path, ["station_id"]).select(*MODEL_COLUMNS, "c", "epsilon", "gamma")


def search_scores(spark: SparkSession, root: str, components: tuple[int, ...] = ()) -> DataFrame:
    """The stored scores of every walk-forward fold, component count and candidate."""
    return store.stage(spark, root, "-".join(["fold_scores", *map(str, components)]),
                       lambda: fold_scores(fe.packed_matrix(spark, root), components))


def fold_scores(matrix: DataFrame | models.PackedMatrix, components: tuple[int, ...] = (), grid: DataFrame | None = None,
                linear: bool = False) -> DataFrame:
    """Fit and validation r2 of every candidate on the inner split of every walk-forward fold."""
    dates = matrix.dates() if isinstance(matrix, models.PackedMatrix) else matrix
    inner = splits.inner_validation_split(outer_splits(dates), VALIDATION_SIZE, INNER_GAP)
    grid = grid or models.parameter_grid(dates.sparkSession)
    return models.fold_scores(matrix, inner, grid, list(components) or None, linear)


def tuning_surface(spark: SparkSession, root: str) -> DataFrame:
    """Mean fit and validation r2 per station and candidate."""
    return models.tuning_surface(search_scores(spark, root)).select(
        "station_id", "candidate_id", "c", "epsilon", "mean_train_r2", "mean_val_r2", "gap")


def nested_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Best (C, epsilon) per station by mean validation r2, with grid-edge flags."""
    surface = models.tuning_surface(search_scores(spark, root))
    return models.best_candidates(surface, models.parameter_grid(spark)).drop("gamma_factor", "gamma_at_edge")


def nested_grid_search_pca(spark: SparkSession, root: str,
                           components_range=PCA_COMPONENTS_RANGE) -> DataFrame:
    """Best component count, C and epsilon per station; ties to fewer components."""
    surface = models.tuning_surface(search_scores(spark, root, tuple(components_range)))
    best = models.best_candidates(surface, models.parameter_grid(spark), ["n_components"])
    return best.select("station_id", F.col("n_components").cast("int"), "c", "epsilon", "best_r2")


def out_of_fold_hindcast(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """One held-out prediction per matrix date from blocked folds, with tuned parameters.

    Dates that the modelled-discharge table at ``table`` lacks are added to it.

    Stations the walk-forward search cannot tune (too short a record) use the
    default C and epsilon.
    """
    m = fe.feature_matrix(spark, root)
    tuned = cut_lineage(nested_grid_search(spark, root))
    folds = splits.blocked_folds(m, FOLDS, BLOCKED_GAP)
    path = scratch_path(spark, "hindcast")
    preds = models.holdout_predictions(m, folds, tuned).withColumn("measured", F.lit(True))
    store.write_version(preds, path)
    hindcast = store.newest_version(spark, path)
    store.append_rows(spark, table or f"{path}-modelled", hindcast.select(
        "station_id", "date", F.col("predicted").alias("discharge"), "measured"), ["station_id", "date"])
    return hindcast.select("station_id", "date", "fold", "predicted", "observed", "measured")


def backtest(rolled: DataFrame, matrix: DataFrame, scenarios: DataFrame, tuned: DataFrame) -> DataFrame:
    """Walk-forward predictions of every test date beside what is usual on its day of the year.

    Lead 0 sees the observed weather, later leads that of ``scenarios``.  Rows carry the
    observed 30-day discharge and its day-of-year mean and quartiles over the whole record
    (test years included, so scores compare with the stored ones).
    """
    folds = outer_splits(matrix)
    tested = matrix.join(folds.filter(F.col("role") == "test").select("station_id", "date").distinct(),
                         ["station_id", "date"], "left_semi")
    shifted = substitution.substitute_climatology(tested, scenarios, fe.T_UNIT, fe.T_LENGTH)
    preds = models.scenario_backtest(matrix, folds, shifted, tuned)
    band = discharge_band(rolled.select("station_id", "date", F.col("Q").alias("observed"))).drop("n_years")
    return (preds.withColumn("doy", doy("date")).join(band, ["station_id", "doy"], "left")
            .select("station_id", "date", "fold", "lead", "scenario", "observed", "predicted",
                    "clim_mean", "clim_q25", "clim_q75"))


def scenario_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Walk-forward backtest with observed weather and leads 1-5 under three scenarios."""
    return backtest(fe.rolled(spark, root), fe.feature_matrix(spark, root), fe.scenarios(spark, root),
                    nested_grid_search(spark, root))
