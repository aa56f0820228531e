"""Numeric series in long format and their exact order statistics.

A *series table* has the columns ``feature``, ``value`` and ``n`` (the value's row count), plus any
grouping columns. Spark's exact ``percentile`` collects all of a group's distinct values in one
task's memory. To avoid that, this module counts the values, ranks them with running totals, and
computes each quantile with a regular aggregate.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    try_divide,
    when,
)

from pedalcast.functions.values import column, finite_or_null
from pedalcast.operators.skew import MAX_WINDOW_ROWS, with_running_totals
from pedalcast.schema import require_columns

ValueColumns = Sequence[str] | Mapping[str, Column]


def resolve_value_columns(df: DataFrame, values: ValueColumns) -> dict[str, Column]:
    """Resolve column names or named expressions to doubles, with non-finite values set to null."""
    if not isinstance(values, Mapping):
        values = {name: column(name) for name in require_columns(df, values)}
    return {
        name: finite_or_null(value.cast("double")) for name, value in values.items()
    }


def stack_values(
    df: DataFrame, values: ValueColumns, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and value column, indexed by ``feature_no``. Nulls are kept.

    Aggregations and joins use the index as their key because it is far cheaper to hash than a name.
    """
    exploded = posexplode(array(*resolve_value_columns(df, values).values()))
    return df.select(*id_columns, exploded.alias("feature_no", "value"))


def restore_feature_names(indexed_df: DataFrame, values: ValueColumns) -> DataFrame:
    """Replace the ``feature_no`` index with the corresponding ``feature`` name."""
    named_df = indexed_df.withColumn("feature_no", lit(list(values))[col("feature_no")])
    return named_df.withColumnRenamed("feature_no", "feature")


def stack_finite_values(df: DataFrame, values: ValueColumns) -> DataFrame:
    """Return a series table with one row per finite observation, without a shuffle."""
    stacked_df = stack_values(df, values).filter(col("value").isNotNull())
    return restore_feature_names(stacked_df, values).withColumn("n", lit(1))


def value_counts(
    df: DataFrame, values: ValueColumns, by: Sequence[str] = ()
) -> DataFrame:
    """Return a series table with one row per distinct finite value."""
    stacked_df = stack_values(df, values, by).filter(col("value").isNotNull())
    counts_df = stacked_df.groupBy(*by, "feature_no", "value").agg(
        count("*").alias("n")
    )
    return restore_feature_names(counts_df, values)


def rank_values(
    counts_df: DataFrame, by: Sequence[str] = (), *, window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Rank each distinct value within its series, as required by the aggregates below.

    Adds running and overall totals of the row count, distinct count and value sum: ``rows_before``,
    ``rows_total``, ``distinct_before``, ``distinct_total``, ``sum_before`` and ``sum_total``.
    """
    n, value = col("n"), col("value")
    weights = {"rows": n, "distinct": value.isNotNull().cast("int"), "sum": n * value}
    return with_running_totals(
        counts_df, [*by, "feature"], [value], weights, window_rows=window_rows
    )


def quantile(p: float) -> Column:
    """Aggregate ranked values into a quantile, interpolating linearly at ``p * (n - 1)``."""
    rows_before = col("rows_before")
    position = p * (col("rows_total") - 1)
    lower = F.max(when(rows_before <= floor(position), col("value")))
    upper = F.max(when(rows_before <= ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))


def mean() -> Column:
    """Aggregate ranked values into their mean, clamped to [min, max] in case of rounding error."""
    return greatest(F.min("value"), least(F.max("value"), F.max(_series_mean())))


def sum_squared_deviations() -> Column:
    """Aggregate ranked values into the sum of squared deviations from the mean."""
    sum_of_squares = F.sum(col("n") * F.pow(col("value") - _series_mean(), 2))
    return when(F.min("value") < F.max("value"), sum_of_squares).otherwise(0.0)


def quartiles() -> list[Column]:
    """Aggregate ranked values into ``q1``, ``median`` and ``q3``."""
    return [
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q3"),
    ]


def _series_mean() -> Column:
    return try_divide("sum_total", "rows_total")
