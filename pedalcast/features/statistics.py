"""Imputation, scaling, binning and level statistics, computed for all groups and folds at once.

Input rows have a ``fold`` column. Statistics for fold ``k`` are computed from all other folds,
which prevents leakage from the held-out rows. Each value is counted for all folds in a single
aggregation, so the rows are scanned once and never replicated per fold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    broadcast,
    ceil,
    col,
    collect_list,
    concat_ws,
    count_if,
    floor,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
    zip_with,
)

from pedalcast.features.spec import Binning
from pedalcast.functions.values import ZERO_TOLERANCE, snap_to_zero
from pedalcast.operators import series
from pedalcast.operators.levels import count_levels, stack_levels
from pedalcast.operators.splits import FOLD_COLUMN
from pedalcast.runtime import materialise
from pedalcast.schema import SAMPLE_COLUMN, TRAIN, VALIDATION, require_columns

TRAIN_ONLY_FOLD = -1
MIN_STDDEV = 1e-9


def assign_holdout_fold(split_df: DataFrame) -> DataFrame:
    """Represent a train/validation split as a single fold that holds out the validation rows."""
    require_columns(split_df, [SAMPLE_COLUMN])
    return split_df.withColumn(
        FOLD_COLUMN, when(col(SAMPLE_COLUMN) == TRAIN, TRAIN_ONLY_FOLD).otherwise(0)
    )


def compute_numeric_statistics(
    df: DataFrame,
    features: Sequence[str],
    n_folds: int = 1,
    group_cols: Sequence[str] = (),
    binning: Binning | None = None,
) -> DataFrame:
    """Compute the exact median per group, fold and feature, along with the mean and population
    standard deviation after median imputation.

    If ``binning`` is set, the result also has a ``cuts`` column with the bin thresholds.
    """
    stacked_df = series.stack_values(df, features, [*group_cols, FOLD_COLUMN])
    counts_df = _count_out_of_fold(
        stacked_df, [*group_cols, "feature_no", "value"], n_folds
    )
    null_count = when(col("value").isNull(), col("n")).otherwise(0)
    counts_df = counts_df.withColumns(
        {"missing": null_count, "n": col("n") - null_count}
    )
    ranked_df = series.rank_values(
        series.restore_feature_names(counts_df, features), [*group_cols, FOLD_COLUMN]
    )

    n_present = F.sum("n")
    n_missing = F.sum("missing")
    median = series.quantile(0.5)
    missing_fraction = n_missing / (n_present + n_missing)
    median_offset = median - series.mean()
    sum_squares = (
        series.sum_squared_deviations()
        + n_present * missing_fraction * median_offset * median_offset
    )
    std = sqrt(sum_squares / (n_present + n_missing))
    keys = [*group_cols, FOLD_COLUMN, "feature"]
    stats_df = ranked_df.groupBy(*keys).agg(
        n_present.alias("n_present"),
        n_missing.alias("n_missing"),
        F.min("value").alias("least"),
        snap_to_zero(median).alias("median"),
        snap_to_zero(series.mean() + missing_fraction * median_offset).alias("mean"),
        snap_to_zero(std).alias("std"),
        when(std < MIN_STDDEV, 1.0).otherwise(std).alias("scale"),
        *([_fill_value_thresholds().alias("around_fill")] if binning else []),
    )
    if binning is None:
        return stats_df
    thresholds = sort_array(array_compact(array_union("cuts", "around_fill")))
    binned_df = stats_df.join(
        _compute_bin_thresholds(ranked_df, keys, binning), keys, "left"
    )
    return binned_df.withColumn("cuts", thresholds).drop("around_fill")


def compute_level_counts(
    df: DataFrame,
    features: Sequence[str],
    n_folds: int = 1,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the count ``n`` of each non-null level per group, fold and categorical input."""
    stacked_df = stack_levels(df, features, [*group_cols, FOLD_COLUMN])
    return _count_out_of_fold(stacked_df, [*group_cols, "feature", "level"], n_folds)


def vocabulary(split_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Describe how each level is one-hot encoded, including levels unseen in training.

    The first training level in sort order is the reference level and has no indicator. Nulls are
    imputed with the most frequent training level.
    """
    level, n_train = col("level"), col("n_train")
    counts_df = (
        count_levels(split_df, features, [SAMPLE_COLUMN])
        .groupBy("feature", "level")
        .agg(
            *[
                F.sum(when(col(SAMPLE_COLUMN) == name, col("n")).otherwise(0)).alias(
                    f"n_{name}"
                )
                for name in (TRAIN, VALIDATION)
            ]
        )
    )
    counts_df = materialise(counts_df)
    train_stats_df = (
        counts_df.filter(n_train > 0)
        .groupBy("feature")
        .agg(
            F.min(level).alias("base"),
            F.min(struct(-n_train, level))["level"].alias("fill"),
        )
    )
    is_encoded = (n_train > 0) & (level != col("base"))
    return counts_df.join(broadcast(train_stats_df), "feature", "left").select(
        *counts_df.columns,
        when(is_encoded, "encoded")
        .when(n_train > 0, "reference")
        .otherwise("unseen")
        .alias("role"),
        when(is_encoded, concat_ws("_", "feature", level)).alias("term"),
        level.eqNullSafe(col("fill")).alias("is_fill"),
    )


def _count_out_of_fold(
    stacked_df: DataFrame, keys: Sequence[str], n_folds: int
) -> DataFrame:
    out_of_fold_counts = array(
        *[count_if(col(FOLD_COLUMN) != fold) for fold in range(n_folds)]
    )
    return (
        stacked_df.groupBy(*keys)
        .agg(out_of_fold_counts.alias("outside"))
        .select(*keys, posexplode("outside").alias(FOLD_COLUMN, "n"))
        .filter(col("n") > 0)
    )


def _compute_bin_thresholds(
    ranked_df: DataFrame, keys: Sequence[str], binning: Binning
) -> DataFrame:
    """Compute midpoints between adjacent bins, reserving two thresholds for the imputed value.

    For low-cardinality features, distinct values are spread evenly across the bins. Otherwise a
    value is binned by the mean of its row rank and its distinct-value rank: the former follows the
    data density, and the latter stops a frequent value (e.g. zeros at night) using half the bins.
    """
    n_bins = binning.max_bins - 2
    scaled_row_rank, scaled_distinct_rank = (
        n_bins * col(f"{prefix}_before") / col(f"{prefix}_total")
        for prefix in ("rows", "distinct")
    )
    is_low_cardinality = col("distinct_total") <= 2 * n_bins
    bin_index = floor(
        when(is_low_cardinality, scaled_distinct_rank).otherwise(
            (scaled_row_rank + scaled_distinct_rank) / 2
        )
    )
    edges = struct(F.min("value").alias("lo"), F.max("value").alias("hi"))
    next_bins = F.slice("bins", 2, binning.max_bins)
    thresholds = zip_with(
        "bins", next_bins, lambda lower, upper: _midpoint(lower["hi"], upper["lo"])
    )
    return (
        ranked_df.filter(col("value").isNotNull())
        .groupBy(*keys, bin_index)
        .agg(edges.alias("edges"))
        .groupBy(*keys)
        .agg(sort_array(collect_list("edges")).alias("bins"))
        .select(*keys, thresholds.alias("cuts"))
    )


def _fill_value_thresholds() -> Column:
    """Give the imputed value its own bin, as missing values occur in runs and often carry signal."""
    rows_before = col("rows_before")
    value = col("value")
    median = series.quantile(0.5)
    median_rank = (col("rows_total") - 1) / 2
    value_below = F.max(when(rows_before + col("n") <= ceil(median_rank), value))
    value_above = F.min(when(rows_before > floor(median_rank), value))
    thresholds = array(_midpoint(value_below, median), _midpoint(median, value_above))
    return when(F.sum("missing") > 0, thresholds).otherwise(array())


def _midpoint(lower: Column, upper: Column) -> Column:
    return when(upper - lower > ZERO_TOLERANCE, (lower + upper) / 2)
