"""Clean CSV deliveries into the processed table and write exploratory data analysis reports."""

import functools
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pedalcast.functions.values import positive_or_null
from pedalcast.operators import correlations, describe, distributions, levels, series
from pedalcast.operators.bootstrap import mean_intervals
from pedalcast.operators.cleaning import accepted_rows, judge_files, refused_files
from pedalcast.runtime import cached, run_in_parallel, materialise
from pedalcast.schema import (
    CALENDAR_LEVELS,
    COUNT_COLUMN,
    FLAG_SOURCE_COLUMNS,
    LABEL_COLUMNS,
    MEASURE_COLUMNS,
)
from pedalcast.sources.deliveries import FILE_ID_COLUMNS, parse_deliveries
from pedalcast.sources.tables import save_table

DEMAND_BINS = 50
WEATHER_BINS = 30
INTENSITY_BINS = 20
CATEGORICAL_FEATURES = (*CALENDAR_LEVELS, *LABEL_COLUMNS)
# Bar order for each feature's charts. Holiday levels are taken from the data.
CHART_LEVELS = {
    **CALENDAR_LEVELS,
    "seasons": ("Spring", "Summer", "Autumn", "Winter"),
    "functioning_day": ("Yes", "No", "Unknown"),
    "holiday": None,
}
SUMMARY_COLUMNS = (COUNT_COLUMN, "hour", *MEASURE_COLUMNS)
CORRELATION_COLUMNS = (*MEASURE_COLUMNS, *CALENDAR_LEVELS, *FLAG_SOURCE_COLUMNS)
RANK_CORRELATION_COLUMNS = (*MEASURE_COLUMNS, *CALENDAR_LEVELS, COUNT_COLUMN)


def precipitation_intensity_columns(suffix: str = "_positive") -> dict[str, Column]:
    """Return rain and snow columns with only positive values; zeros would dominate the distribution."""
    return {
        name + suffix: positive_or_null(col(name))
        for name in FLAG_SOURCE_COLUMNS.values()
    }


def calendar_frequencies(level_counts_df: DataFrame) -> DataFrame:
    """Return the row count for each hour, weekday and month, derived from level counts."""
    frequencies_df = levels.frequencies_for_levels(
        level_counts_df, CALENDAR_LEVELS
    ).drop("position")
    return frequencies_df.withColumn("level", col("level").cast("int"))


def explore_and_clean(
    deliveries_df: DataFrame, output_path: str, report_dir: str
) -> DataFrame:
    """Write the cleaned rows of all valid deliveries to ``output_path`` and return the saved table.

    ``report_dir`` receives the rejected files with their reasons, summary statistics for the raw
    columns, and the :func:`write_exploration_report` tables for the cleaned rows. The files are
    parsed only once.
    """
    with cached(parse_deliveries(deliveries_df, keep_files=True)) as parsed_df:
        validation_df = materialise(judge_files(parsed_df))
        cleaned_df = save_table(accepted_rows(parsed_df, validation_df), output_path)
        raw_df = parsed_df.filter(col("row_no").isNotNull()).drop(
            *FILE_ID_COLUMNS, "row_no", "header_complete"
        )
        builders = {
            "refused_files": lambda: refused_files(deliveries_df, validation_df),
            "raw_columns": lambda: describe.profile_columns(raw_df),
            "raw_numbers": lambda: describe.describe_numbers(raw_df),
            "raw_labels": lambda: describe.describe_labels(raw_df),
        }
        _save_tables(
            deliveries_df.sparkSession,
            builders | _get_report_builders(cleaned_df),
            report_dir,
        )
    return cleaned_df


def write_exploration_report(processed_df: DataFrame, report_dir: str) -> DataFrame:
    """Write all exploration tables under ``report_dir`` and return each table's name and size."""
    saved_tables = _save_tables(
        processed_df.sparkSession, _get_report_builders(processed_df), report_dir
    )
    size_dfs = [
        df.select(
            lit(name).alias("table_name"),
            lit(len(df.columns)).alias("n_columns"),
            count("*").alias("n_rows"),
        )
        for name, df in saved_tables.items()
    ]
    return functools.reduce(DataFrame.union, size_dfs)


def _get_report_builders(processed_df: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each report table, keyed by table name.

    To avoid one scan per table, most are derived from two small aggregates: value counts per
    numeric column and demand value counts per categorical level.
    """
    numeric_columns = {
        name: col(name) for name in SUMMARY_COLUMNS
    } | precipitation_intensity_columns()
    summary_tasks = {
        "values": lambda: materialise(
            series.rank_values(series.value_counts(processed_df, numeric_columns))
        ),
        "demand": lambda: materialise(
            levels.demand_counts(processed_df, CATEGORICAL_FEATURES)
        ),
    }
    ranked_df, demand_counts_df = run_in_parallel(
        processed_df.sparkSession, summary_tasks
    ).values()
    level_counts_df = demand_counts_df.groupBy("feature", "level").agg(
        F.sum("n").alias("n")
    )
    density_features = [
        COUNT_COLUMN,
        *MEASURE_COLUMNS,
        *precipitation_intensity_columns(),
    ]

    def filter_features(df: DataFrame, *features: str) -> DataFrame:
        return df.filter(col("feature").isin(*features))

    return {
        "mean_demand_by_level": lambda: mean_intervals(demand_counts_df),
        "feature_correlations": lambda: correlations.correlation_matrix(
            processed_df, CORRELATION_COLUMNS
        ),
        "scatter_grid": lambda: distributions.scatter_grid(
            processed_df, MEASURE_COLUMNS
        ),
        "target_correlations": lambda: correlations.rank_by_correlation(
            processed_df, RANK_CORRELATION_COLUMNS
        ),
        "densities": lambda: distributions.density_of_series(
            ranked_df, describe.describe_ranked(ranked_df, density_features)
        ),
        "columns": lambda: describe.profile_columns(processed_df),
        "numbers": lambda: describe.describe_ranked(ranked_df, SUMMARY_COLUMNS),
        "labels": lambda: describe.describe_level_counts(
            level_counts_df, LABEL_COLUMNS
        ),
        "demand_histogram": lambda: distributions.histogram(
            filter_features(ranked_df, COUNT_COLUMN), DEMAND_BINS
        ),
        "weather_histograms": lambda: distributions.histogram(
            filter_features(ranked_df, *MEASURE_COLUMNS), WEATHER_BINS
        ),
        "intensity_histograms": lambda: distributions.histogram(
            filter_features(ranked_df, *precipitation_intensity_columns()),
            INTENSITY_BINS,
        ),
        "boxes": lambda: distributions.box_statistics(
            filter_features(ranked_df, COUNT_COLUMN, *MEASURE_COLUMNS)
        ),
        "calendar_frequencies": lambda: calendar_frequencies(level_counts_df),
        "label_frequencies": lambda: levels.ranked_frequencies(
            filter_features(level_counts_df, *LABEL_COLUMNS)
        ),
        "precipitation_occurrence": lambda: levels.precipitation_occurrence(
            processed_df
        ),
        "mean_demand_by_hour_season": lambda: levels.mean_demand(
            processed_df, ["hour", "seasons"]
        ),
    }


def _save_tables(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
) -> dict[str, DataFrame]:
    def build_and_save(name: str) -> DataFrame:
        return save_table(builders[name](), f"{output_dir}/{name}")

    return run_in_parallel(
        spark, {name: functools.partial(build_and_save, name) for name in builders}
    )
