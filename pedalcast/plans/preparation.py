"""Train/validation splits, cross-validation folds and feature encoding for both models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, get, lit

from pedalcast.features import statistics
from pedalcast.features.cyclical import CyclicalEncoder
from pedalcast.features.encoding import Encoding
from pedalcast.features.spec import PERIODS, DesignSpec, FeatureSpec
from pedalcast.jobs.train import split_and_save
from pedalcast.models.tuning import N_FOLDS
from pedalcast.operators import splits
from pedalcast.operators.splits import FOLD_COLUMN
from pedalcast.plans import catalog
from pedalcast.runtime import create_local_dataframe, new_run_dir
from pedalcast.schema import COUNT_COLUMN, FLAG_SOURCE_COLUMNS, SAMPLE_COLUMN

_HOURLY_KEYS = (*catalog.OBSERVATION_KEYS, "date", "hour")


def hash_split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split operating hours by a stable hash of date and hour, save them and read them back."""
    source_path = catalog.location(data_dir, "hourly_demand")
    return split_and_save(spark, source_path, new_run_dir(spark, "split"))


def hash_split_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out entire zones, so that validation uses locations unseen in training."""
    keys_df = catalog.history(spark, data_dir).select(*catalog.OBSERVATION_KEYS)
    return splits.split_samples(
        keys_df, "id_hash", keys=catalog.SYSTEM_ZONE_KEYS, bucket_column="bucket"
    )


def random_split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random split with exactly 80% of the rows in the training set."""
    hourly_df = catalog.history(spark, data_dir).select(*_HOURLY_KEYS, COUNT_COLUMN)
    return splits.split_samples(hourly_df, "random")


def shuffled_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to five shuffled folds of equal size."""
    return splits.assign_folds(
        catalog.load_train_sample(spark, data_dir).select(*_HOURLY_KEYS), N_FOLDS
    )


def split_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each system's two splits have the target sizes and similar distributions."""
    return splits.balance_report(catalog.load_samples(spark, data_dir), ["system_id"])


def cyclical_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode hour, month and weekday as cyclical sine/cosine features."""
    calendar_df = catalog.history(spark, data_dir).select("obs_id", *PERIODS)
    return (
        CyclicalEncoder(list(PERIODS), PERIODS).fit(calendar_df).transform(calendar_df)
    )


def preprocessing_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training medians, means and standard deviations for imputation and scaling."""
    train_df = statistics.assign_holdout_fold(
        catalog.load_train_sample(spark, data_dir)
    )
    return _imputation_and_scaling_stats(train_df, n_folds=1).drop(FOLD_COLUMN)


def zone_fold_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute imputation and scaling statistics per zone fold, excluding that fold's rows."""
    return _imputation_and_scaling_stats(
        catalog.load_zone_folds(spark, data_dir), N_FOLDS
    ).drop("scale")


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each categorical feature's imputed level, indicators and levels unseen in training."""
    return statistics.vocabulary(
        catalog.load_samples(spark, data_dir), FeatureSpec().binary
    )


def glm_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build GLM features, fitting imputation, scaling and one-hot encoding on the training set."""
    samples_df = catalog.load_samples(spark, data_dir)
    indicators = [f"{flag}_1" for flag in FLAG_SOURCE_COLUMNS]
    return _build_design_matrix(
        samples_df, FeatureSpec().linear_design(samples_df), indicators
    )


def tree_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build tree model features: imputed but unscaled, with only string flags one-hot encoded."""
    samples_df = catalog.load_samples(spark, data_dir)
    return _build_design_matrix(samples_df, FeatureSpec().tree_design(samples_df), [])


def _imputation_and_scaling_stats(folds_df: DataFrame, n_folds: int) -> DataFrame:
    design = FeatureSpec().linear_design(folds_df)
    feature_names = [feature.name for feature in design.numeric]
    stats_df = statistics.compute_numeric_statistics(
        folds_df.select(FOLD_COLUMN, *design.columns()), feature_names, n_folds
    )
    fold_features = [(fold, name) for fold in range(n_folds) for name in feature_names]
    fold_features = create_local_dataframe(
        folds_df.sparkSession, fold_features, f"{FOLD_COLUMN} int, feature string"
    )
    joined_df = fold_features.join(broadcast(stats_df), fold_features.columns, "left")
    return joined_df.fillna(0, ["n_present", "n_missing"]).drop("least")


def _build_design_matrix(
    samples_df: DataFrame, design: DesignSpec, indicators: Sequence[str]
) -> DataFrame:
    """Fit and save the encoding, then return the encoded features as separate columns.

    The holiday indicators depend on the data, so ``holiday_term`` names the active one instead.
    """
    spark = samples_df.sparkSession
    encoding = Encoding.fit(samples_df, design)
    encoding.save(spark, f"{new_run_dir(spark, 'design')}/encoding.json")
    base_encoding = encoding.without("holiday")
    feature_exprs = {
        name: get("features", index) for index, name in enumerate(base_encoding.names)
    }
    feature_names = [*[feature.name for feature in design.numeric], *indicators]
    return base_encoding.transform(samples_df).select(
        "obs_id",
        SAMPLE_COLUMN,
        COUNT_COLUMN,
        *[feature_exprs.get(name, lit(0.0)).alias(name) for name in feature_names],
        encoding.indicator_name("holiday").alias("holiday_term"),
    )
