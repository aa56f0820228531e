"""Batch scoring with the saved models and evaluation of prediction accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pedalcast.jobs.evaluate import METRICS_FILE, predict_with_each, save_metrics
from pedalcast.models.base import PREDICTED, DemandModel
from pedalcast.operators import metrics
from pedalcast.plans import catalog
from pedalcast.runtime import new_run_dir, spread
from pedalcast.schema import COUNT_COLUMN, FLAG_SOURCE_COLUMNS, SAMPLE_COLUMN


def score_stored_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every hour of the history with the saved GLM."""
    return _score(catalog.load_glm(spark, data_dir), catalog.history(spark, data_dir))


def score_stored_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every hour of the history with the saved tree model."""
    return _score(
        catalog.load_tree_model(spark, data_dir),
        spread(catalog.history(spark, data_dir)),
    )


def tree_staged_deviance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation deviance after each tree, to help choose the tree count."""
    model = catalog.load_tree_model(spark, data_dir)
    return model.staged_deviance(catalog.load_samples(spark, data_dir), SAMPLE_COLUMN)


def stored_models_metrics_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation metrics for both saved models, grouped by season, rain and snow."""
    condition_columns = ["seasons", *FLAG_SOURCE_COLUMNS]
    validation_df = catalog.load_validation_sample(spark, data_dir).filter(
        col("seasons").isNotNull()
    )
    predictions_df = predict_with_each(
        catalog.load_models(spark, data_dir), validation_df, condition_columns
    )
    return metrics.regression_metrics(
        predictions_df, ["model", *condition_columns]
    ).drop("n_skipped", "bias")


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deviance, RMSE, MAE and R-squared for each logged model and save them as JSON."""
    metrics_df = metrics.regression_metrics(
        _load_forecast_log(spark, data_dir), ["model"]
    ).drop("bias")
    return save_metrics(
        metrics_df, f"{new_run_dir(spark, 'forecast-metrics')}/{METRICS_FILE}"
    )


def forecast_metrics_by_system_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for each logged model, grouped by system and hour."""
    valid_df = _load_forecast_log(spark, data_dir).filter(metrics.usable())
    return metrics.regression_metrics(valid_df, ["model", "system_id", "hour"]).drop(
        "n_skipped"
    )


def tweedie_deviance_by_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's normal, Poisson, compound Poisson-gamma and gamma deviance."""
    return metrics.deviance_by_power(_load_forecast_log(spark, data_dir), ["model"])


def predicted_vs_actual_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each logged model's predicted and actual values into a 2D grid over a common range."""
    return metrics.predicted_vs_actual_grid(
        _load_forecast_log(spark, data_dir), ["model"]
    )


def model_comparison_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare GLM and tree model accuracy per zone, on the hours that both models forecast."""
    return metrics.compare_by_zone(
        _load_forecast_log(spark, data_dir), incumbent="glm", challenger="trees"
    )


def _load_forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.table(spark, data_dir, "forecast_log")


def _score(model: DemandModel, history_df: DataFrame) -> DataFrame:
    actual = col(COUNT_COLUMN).alias("actual")
    return model.transform(history_df).select(
        *catalog.OBSERVATION_KEYS, actual, PREDICTED
    )
