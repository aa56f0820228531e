"""Skew-resistant joins, running totals and deduplication.

Joins and running totals count their input first. They use a cheap plan up to a fixed threshold,
and an exact plan that splits hot keys across tasks above it.
"""

import functools
import math
import operator
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    pmod,
    spark_partition_id,
    struct,
)

from pedalcast.runtime import materialise

BROADCAST_ROWS = 500_000
MAX_WINDOW_ROWS = 1_000_000
NUM_SALT_BUCKETS = 64


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    *,
    n_keys: int | None = None,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to a summary with one row per key, using null-safe equality.

    A small summary is broadcast to avoid shuffling ``df``. A large one uses a salted join that
    distributes each key's rows across many tasks. Pass ``n_keys`` to skip counting the summary
    when its row count is already known.
    """
    summary_df = summary_df.withColumnsRenamed({key: f"_of_{key}" for key in keys})
    if n_keys is None:
        summary_df = materialise(summary_df)
        n_keys = summary_df.count()
    if n_keys <= broadcast_rows:
        summary_df = broadcast(summary_df)
    else:
        df = df.withColumn("_salt", pmod(F.hash("*"), lit(NUM_SALT_BUCKETS)))
        summary_df = summary_df.withColumn(
            "_of__salt", explode(lit(list(range(NUM_SALT_BUCKETS))))
        )
        keys = [*keys, "_salt"]
    join_conditions = [col(key).eqNullSafe(col(f"_of_{key}")) for key in keys]
    joined_df = df.join(summary_df, functools.reduce(operator.and_, join_conditions))
    return joined_df.drop("_salt", *[f"_of_{key}" for key in keys])


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    weights: Mapping[str, Column],
    *,
    window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` per weight: its sum over the key's preceding rows
    and over all of the key's rows. ``order_by`` must be unique within a key.

    A window sorts all rows of a key in one task, so inputs above ``window_rows`` are instead
    range-partitioned. Each partition is summed independently, and only the partition totals go
    through a per-key window.
    """
    df = materialise(df)
    n_rows = df.count()
    if n_rows <= window_rows:
        return df.withColumns(_window_sums(weights, keys, order_by))

    partitioned_df = df.repartitionByRange(
        2 * math.ceil(n_rows / window_rows), *keys, *order_by
    )
    partitioned_df = materialise(
        partitioned_df.withColumn("_range", spark_partition_id())
    )
    range_keys = [*keys, "_range"]
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(*[F.sum(weight).alias(f"_{name}") for name, weight in weights.items()])
        .withColumns(
            _window_sums({n: col(f"_{n}") for n in weights}, keys, [col("_range")])
        )
        .drop(*[f"_{name}" for name in weights])
    )
    partition_sums = _window_sums(weights, range_keys, order_by)
    running_total_columns = [f"{name}_before" for name in weights]
    return (
        join_summary(partitioned_df, offsets_df, range_keys)
        .withColumns(
            {name: col(name) + partition_sums[name] for name in running_total_columns}
        )
        .drop("_range")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's row with the greatest ``order_by`` (nulls lowest), plus any ``aggregates``.

    Uses an aggregation rather than a window, so hot keys are partially aggregated before the
    shuffle and streaming DataFrames are supported.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_columns), struct(*order_by)).alias("_winner")
    aggregated_df = df.groupBy(*keys).agg(latest_row, *aggregates)
    return aggregated_df.select(
        *keys, "_winner.*", *aggregated_df.columns[len(keys) + 1 :]
    )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key in a stream.

    Streaming deduplication has no partial aggregation, so all duplicates of a hot key would reach
    one task. Each Arrow batch is therefore deduplicated before the shuffle; only the key column
    leaves the JVM for that step.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(ids, ids), pa.array(np.arange(len(ids))))

    return stream_df.filter(is_first_in_batch.asNondeterministic()(key)).dropDuplicates(
        [key]
    )


def _window_sums(
    weights: Mapping[str, Column], keys: Sequence[str], order_by: Sequence[Column]
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name, weight in weights.items():
        sums[f"{name}_before"] = coalesce(F.sum(weight).over(preceding_window), lit(0))
        sums[f"{name}_total"] = F.sum(weight).over(full_window)
    return sums
