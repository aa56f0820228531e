"""Exploratory analysis queries: distributions, frequencies, mean demand and correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pedalcast.jobs import explore
from pedalcast.operators import correlations, describe, distributions, levels, series
from pedalcast.operators.bootstrap import mean_intervals
from pedalcast.operators.splits import filter_functioning_hours
from pedalcast.plans import catalog
from pedalcast.schema import (
    CALENDAR_LEVELS,
    COUNT_COLUMN,
    LABEL_COLUMNS,
    MEASURE_COLUMNS,
)

_SYSTEM_KEYS = ["system_id"]
_DEMAND_AND_WEATHER_COLUMNS = (COUNT_COLUMN, *MEASURE_COLUMNS)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed, reporting each column's type and number of values."""
    return describe.profile_columns(catalog.table(spark, data_dir, "rental_feed"))


def label_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of each string column in the raw feed."""
    return describe.describe_labels(catalog.table(spark, data_dir, "rental_feed"))


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles per numeric history column."""
    return describe.describe_numbers(
        catalog.history(spark, data_dir), explore.SUMMARY_COLUMNS
    )


def approximate_system_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate demand and weather statistics per system, using low-cost sketches."""
    history_df = catalog.history(spark, data_dir)
    return describe.approximate_profiles(
        history_df, _DEMAND_AND_WEATHER_COLUMNS, _SYSTEM_KEYS
    )


def zone_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each zone has exactly one row per hour of every day, as the analysis assumes."""
    return describe.time_coverage(
        catalog.history(spark, data_dir), catalog.SYSTEM_ZONE_KEYS
    )


def demand_histogram_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of hourly rentals per system, over that system's own range."""
    counts_df = series.value_counts(
        catalog.history(spark, data_dir), [COUNT_COLUMN], _SYSTEM_KEYS
    )
    return distributions.histogram(counts_df, explore.DEMAND_BINS, _SYSTEM_KEYS).drop(
        "feature"
    )


def weather_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of each weather measure."""
    values_df = series.stack_finite_values(
        catalog.history(spark, data_dir), MEASURE_COLUMNS
    )
    return distributions.histogram(values_df, explore.WEATHER_BINS)


def precipitation_intensity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bin histograms of non-zero rainfall and snowfall."""
    values_df = series.stack_finite_values(
        catalog.history(spark, data_dir),
        explore.precipitation_intensity_columns(suffix=""),
    )
    return distributions.histogram(values_df, explore.INTENSITY_BINS)


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density curves to overlay on the demand, weather and precipitation histograms."""
    value_columns = {
        name: col(name) for name in _DEMAND_AND_WEATHER_COLUMNS
    } | explore.precipitation_intensity_columns()
    return distributions.density_curves(catalog.history(spark, data_dir), value_columns)


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for demand and each weather measure."""
    counts_df = series.value_counts(
        catalog.history(spark, data_dir), _DEMAND_AND_WEATHER_COLUMNS
    )
    return distributions.box_statistics(series.rank_values(counts_df))


def demand_outliers_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly rows whose demand is a box plot outlier within their system."""
    hourly_df = catalog.history(spark, data_dir).select(
        *catalog.OBSERVATION_KEYS, "date", "hour", COUNT_COLUMN
    )
    return distributions.box_outliers(hourly_df, COUNT_COLUMN, _SYSTEM_KEYS)


def demand_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin demand against each weather measure into a 2D grid that can be plotted at any size."""
    return distributions.scatter_grid(catalog.history(spark, data_dir), MEASURE_COLUMNS)


def calendar_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations by hour, weekday and month to show how evenly they are covered."""
    history_df = catalog.history(spark, data_dir)
    return explore.calendar_frequencies(
        levels.count_levels(history_df, list(CALENDAR_LEVELS))
    )


def label_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three label columns' levels by frequency to reveal imbalance and misspellings."""
    return levels.ranked_frequencies(
        levels.count_levels(catalog.history(spark, data_dir), LABEL_COLUMNS)
    )


def precipitation_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportion of hours with and without rain, and likewise for snow."""
    return levels.precipitation_occurrence(catalog.history(spark, data_dir))


def hourly_profile_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean demand by system and hour of day."""
    return levels.mean_demand(catalog.history(spark, data_dir), [*_SYSTEM_KEYS, "hour"])


def mean_demand_by_hour_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean demand by hour of day and season."""
    return levels.mean_demand(catalog.history(spark, data_dir), ["hour", "seasons"])


def mean_demand_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean demand for each level of the calendar and label columns."""
    return levels.mean_demand_by_level(
        catalog.history(spark, data_dir), explore.CATEGORICAL_FEATURES
    )


def ordered_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frequency, mean demand and chart position per level, including empty levels."""
    return levels.summarize_ordered_levels(
        catalog.history(spark, data_dir), explore.CHART_LEVELS
    )


def mean_demand_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for mean demand per level (1,000 resamples)."""
    history_df = catalog.history(spark, data_dir)
    return mean_intervals(
        levels.demand_counts(history_df, explore.CATEGORICAL_FEATURES)
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the numeric features to identify redundant ones."""
    return correlations.correlation_matrix(
        catalog.history(spark, data_dir), explore.CORRELATION_COLUMNS
    )


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric features by their correlation with demand."""
    history_df = catalog.history(spark, data_dir)
    return correlations.rank_by_correlation(
        history_df, explore.RANK_CORRELATION_COLUMNS
    )


def target_correlations_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weather measure's correlation with demand per system, on functioning days."""
    functioning_df = filter_functioning_hours(catalog.history(spark, data_dir))
    return correlations.target_correlations(
        functioning_df, MEASURE_COLUMNS, _SYSTEM_KEYS
    )
