"""Loaders for the tables and models in a data directory, used as query inputs."""

from pyspark.sql import DataFrame, SparkSession

from pedalcast.models import stored
from pedalcast.models.base import DemandModel
from pedalcast.models.linear_model import LinearModel
from pedalcast.models.settings import Settings
from pedalcast.models.tree_model import TreeModel
from pedalcast.models.tuning import N_FOLDS
from pedalcast.operators.splits import (
    FOLD_COLUMN,
    build_modelling_samples,
    filter_sample,
    with_hash_bucket,
)
from pedalcast.runtime import spread
from pedalcast.schema import TRAIN, VALIDATION
from pedalcast.sources.deliveries import load_deliveries
from pedalcast.sources.tables import load_processed, read_table

OBSERVATION_KEYS = ("obs_id", "system_id", "zone_id")
SYSTEM_ZONE_KEYS = ("system_id", "zone_id")


def location(data_dir: str, name: str) -> str:
    """Return the Parquet path of the table ``name``."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without transforming it."""
    return read_table(spark, location(data_dir, name))


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files, one per row."""
    return load_deliveries(spark, location(data_dir, "rental_files"))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hourly history with calendar columns, flags and only finite measure values."""
    return load_processed(spark, location(data_dir, "hourly_demand"))


def load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history's functioning hours, labelled as train or validation."""
    return build_modelling_samples(spread(history(spark, data_dir)))


def load_train_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the train sample."""
    return filter_sample(load_samples(spark, data_dir), TRAIN)


def load_validation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the validation sample."""
    return filter_sample(load_samples(spark, data_dir), VALIDATION)


def load_zone_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the train sample split into five folds, with all rows of a zone in the same fold."""
    return with_hash_bucket(
        load_train_sample(spark, data_dir), SYSTEM_ZONE_KEYS, N_FOLDS, FOLD_COLUMN
    )


def load_tuned_settings(
    spark: SparkSession, data_dir: str, model_name: str
) -> Settings:
    """Load the hyperparameters selected for ``glm`` or ``trees`` by a previous tuning run."""
    return stored.settings_from_table(
        table(spark, data_dir, "saved_params"), model_name
    )


def load_glm(spark: SparkSession, data_dir: str) -> LinearModel:
    """Load the saved log-linear model."""
    return stored.linear_model_from_terms(table(spark, data_dir, "glm_terms"))


def load_tree_model(spark: SparkSession, data_dir: str) -> TreeModel:
    """Load the saved boosted-tree model."""
    return stored.tree_model_from_nodes(table(spark, data_dir, "tree_nodes"))


def load_models(spark: SparkSession, data_dir: str) -> dict[str, DemandModel]:
    """Load both saved models, keyed by name."""
    return {"glm": load_glm(spark, data_dir), "trees": load_tree_model(spark, data_dir)}
