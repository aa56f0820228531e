"""Permutation importance and partial dependence of the saved models on the validation sample."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pedalcast.features.spec import FeatureSpec
from pedalcast.models import explain
from pedalcast.models.base import DemandModel
from pedalcast.operators.splits import filter_sample
from pedalcast.plans import catalog
from pedalcast.runtime import materialise, new_run_dir
from pedalcast.schema import VALIDATION, numeric_columns, row_key_columns


def glm_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the linear model's inputs by the increase in deviance when each is permuted."""
    return _compute_importances(
        spark, data_dir, "glm", catalog.load_glm(spark, data_dir)
    )


def tree_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the tree model's inputs by the increase in deviance when each is permuted."""
    return _compute_importances(
        spark, data_dir, "trees", catalog.load_tree_model(spark, data_dir)
    )


def glm_partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's partial dependence on each numeric input."""
    validation_df = catalog.load_validation_sample(spark, data_dir)
    numeric_inputs = [
        name
        for name in FeatureSpec().inputs(validation_df)
        if name in numeric_columns(validation_df)
    ]
    curves_df = explain.partial_dependence(
        catalog.load_glm(spark, data_dir), validation_df, numeric_inputs
    )
    return curves_df.drop("level", "n")


def tree_partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tree model's partial dependence on each continuous weather input."""
    model = catalog.load_tree_model(spark, data_dir)
    validation_df = catalog.load_validation_sample(spark, data_dir)
    return explain.partial_dependence(model, validation_df, FeatureSpec().numeric).drop(
        "level", "n"
    )


def holiday_partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean prediction with all validation rows set to each holiday level."""
    samples_df = catalog.load_samples(spark, data_dir)
    validation_df = filter_sample(samples_df, VALIDATION)
    grid_df = explain.dependence_grid(
        validation_df, ["holiday"], levels_from=samples_df
    )
    curve_dfs = [
        model.mean_response(validation_df, grid_df).withColumn("model", lit(name))
        for name, model in catalog.load_models(spark, data_dir).items()
    ]
    ranked_df = explain.rank_levels(
        functools.reduce(DataFrame.unionByName, curve_dfs), ["model"]
    )
    return ranked_df.select("model", "level", "n", "mean_prediction", "rank")


def top_features_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partial dependence for the tree model's five most important inputs."""
    model = catalog.load_tree_model(spark, data_dir)
    samples_df = catalog.load_samples(spark, data_dir)
    validation_df = filter_sample(samples_df, VALIDATION)
    required_columns = dict.fromkeys(
        [
            *row_key_columns(validation_df),
            *FeatureSpec().model_frame(validation_df).columns,
        ]
    )
    input_df = materialise(validation_df.select(*required_columns))
    importances_df = explain.permutation_importance({"trees": model}, input_df)
    return explain.top_dependence(
        model, input_df, importances_df, levels_from=samples_df
    ).drop("n")


def _compute_importances(
    spark: SparkSession, data_dir: str, model_name: str, model: DemandModel
) -> DataFrame:
    validation_df = catalog.load_validation_sample(spark, data_dir)
    importances_df = explain.permutation_importance(
        {model_name: model}, validation_df
    ).drop("model")
    explain.save_importances(
        importances_df, new_run_dir(spark, f"feature-importance-{model_name}")
    )
    return importances_df
