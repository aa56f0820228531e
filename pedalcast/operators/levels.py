"""Frequencies and mean demand by level of the calendar and categorical columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from pedalcast.functions.values import column
from pedalcast.operators.skew import with_running_totals
from pedalcast.runtime import create_local_dataframe, materialise
from pedalcast.schema import COUNT_COLUMN, FLAG_SOURCE_COLUMNS, require_columns

# Report labels for each precipitation flag, indexed by flag value (0 or 1).
OCCURRENCE_LABELS = {
    "rain_binary": ("No Rainfall", "Rainfall > 0"),
    "snow_binary": ("No Snowfall", "Snowfall > 0"),
}


def stack_levels(
    df: DataFrame, features: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and non-null feature, with ``level`` cast to string."""
    level_structs = [
        struct(lit(name).alias("feature"), column(name).cast("string").alias("level"))
        for name in features
    ]
    level_array = array(*level_structs).cast(
        "array<struct<feature: string, level: string>>"
    )
    return df.select(*id_columns, inline(level_array)).filter(col("level").isNotNull())


def count_levels(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``n``) per group, feature and non-null level.

    Level combinations are aggregated before unpivoting, so each row costs one hash lookup rather
    than one per feature.
    """
    features = require_columns(df, features)
    combinations_df = df.groupBy(*by, *map(column, features)).agg(
        count("*").alias("_n")
    )
    stacked_df = stack_levels(combinations_df, features, [*by, "_n"])
    return stacked_df.groupBy(*by, "feature", "level").agg(F.sum("_n").alias("n"))


def frequencies_for_levels(
    counts_df: DataFrame, levels: Mapping[str, Iterable]
) -> DataFrame:
    """Return one row per requested level, with its 1-based ``position`` in its feature's list.
    Levels absent from the data get an ``n`` of 0, and repeated levels are deduplicated.
    """
    requested_levels = [
        (name, level, position)
        for name in levels
        for position, level in enumerate(
            dict.fromkeys(map(_format_level, levels[name])), 1
        )
    ]
    requested_levels = create_local_dataframe(
        counts_df.sparkSession,
        requested_levels,
        "feature string, level string, position int",
    )
    join_keys = ["feature", "level"]
    matched_df = counts_df.join(broadcast(requested_levels), join_keys, "semi")
    return requested_levels.join(matched_df, join_keys, "left").fillna(0, ["n"])


def ranked_frequencies(counts_df: DataFrame) -> DataFrame:
    """Compute each level's proportion and rank within its feature, ordered by descending count
    with ties broken by level."""
    n = col("n")
    order_by = [n.desc(), col("level")]
    ranked_df = with_running_totals(
        counts_df, ["feature"], order_by, {"rows": n, "levels": lit(1)}
    )
    return ranked_df.select(
        "feature",
        "level",
        "n",
        (n / col("rows_total")).alias("proportion"),
        (col("levels_before") + 1).cast("int").alias("rank"),
    )


def precipitation_occurrence(processed_df: DataFrame) -> DataFrame:
    """Compute the count and proportion of hours with and without rain, and likewise for snow."""
    require_columns(processed_df, FLAG_SOURCE_COLUMNS)
    outcomes = []
    for flag, labels in OCCURRENCE_LABELS.items():
        for value, label in enumerate(labels):
            n = count_if(col(flag) == value)
            outcomes.append(
                struct(
                    lit(flag).alias("feature"),
                    lit(label).alias("label"),
                    n.alias("n"),
                    try_divide(n, count("*")).alias("proportion"),
                )
            )
    counts_df = processed_df.agg(array(*outcomes).alias("outcomes")).select(
        inline("outcomes")
    )
    return counts_df.filter(col("n") > 0)


def mean_demand(
    df: DataFrame, by: Sequence[str], target: str = COUNT_COLUMN
) -> DataFrame:
    """Compute ``n`` and ``mean_count`` per observed group, excluding rows with a null key."""
    by = require_columns(df, by)
    require_columns(df, [target])
    return (
        df.dropna(subset=by)
        .groupBy(*by)
        .agg(count(target).alias("n"), avg(target).alias("mean_count"))
    )


def demand_counts(
    df: DataFrame, features: Sequence[str], target: str = COUNT_COLUMN
) -> DataFrame:
    """Count rows (``n``) per feature, level and target ``value``."""
    features = require_columns(df, features)
    require_columns(df, [target])
    values_df = df.withColumn("_value", column(target).cast("double")).dropna(
        subset=["_value"]
    )
    return (
        stack_levels(values_df, features, ["_value"])
        .groupBy("feature", "level", col("_value").alias("value"))
        .agg(count("*").alias("n"))
    )


def mean_demand_by_level(
    df: DataFrame, features: Sequence[str], target: str = COUNT_COLUMN
) -> DataFrame:
    """Compute ``n`` and ``mean_count`` per feature and level in a single scan."""
    feature_names = require_columns(df, features)
    require_columns(df, [target])
    combinations_df = df.groupBy(*map(column, feature_names)).agg(
        count(target).alias("_n"), F.sum(column(target).cast("double")).alias("_sum")
    )
    return (
        stack_levels(combinations_df, feature_names, ["_n", "_sum"])
        .groupBy("feature", "level")
        .agg(
            F.sum("_n").alias("n"),
            try_divide(F.sum("_sum"), F.sum("_n")).alias("mean_count"),
        )
    )


def summarize_ordered_levels(
    df: DataFrame, levels: Mapping[str, Iterable | None], target: str = COUNT_COLUMN
) -> DataFrame:
    """Build bar chart data per feature: ``level``, 1-based ``position``, ``n`` and ``mean_count``.

    A feature mapped to a list gets exactly those levels in that order, with a null mean for levels
    without rows. A feature mapped to ``None`` gets all observed levels, sorted as strings by code
    point. A null or unlisted value excludes its row from that feature only.
    """
    means_df = materialise(mean_demand_by_level(df, list(levels), target))
    explicit_levels = {
        name: order for name, order in levels.items() if order is not None
    }
    summary_df = frequencies_for_levels(means_df, explicit_levels)
    if unordered_features := [name for name in levels if name not in explicit_levels]:
        observed_df = means_df.filter(col("feature").isin(unordered_features))
        ranked_df = with_running_totals(
            observed_df, ["feature"], [col("level")], {"levels": lit(1)}
        )
        positioned_df = ranked_df.withColumn(
            "position", (col("levels_before") + 1).cast("int")
        )
        summary_df = summary_df.union(positioned_df.select(*summary_df.columns))
    return summary_df


def _format_level(level: object) -> str:
    """Format a level to match Spark's cast to string."""
    return str(level).lower() if isinstance(level, bool) else str(level)
