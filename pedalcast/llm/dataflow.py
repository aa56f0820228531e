"""Shared helpers for the corpus operators: row keys, scratch tables and size-aware broadcasts."""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from pedalcast.functions.values import constant
from pedalcast.operators.skew import BROADCAST_ROWS
from pedalcast.runtime import materialise, new_run_dir
from pedalcast.sources import files

Materializer = Callable[[DataFrame], DataFrame]

# monotonically_increasing_id() stores the row number in this many low bits, below the partition id.
_ROW_NUMBER_BITS = 33


def document_key() -> Column:
    """Return a composite key that distinguishes documents even with duplicate or null ids.

    The key sorts by id, nulls last. As a struct, it matches in joins even when a field is null.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to shared storage and reads it back.

    The tables survive executor loss and are deleted when the context exits. Unlike checkpoints,
    they support column pruning and give the planner accurate sizes in every iteration of a loop.
    """
    scratch_dir = new_run_dir(spark, "scratch")
    table_ids = itertools.count()

    def write_and_reload(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield write_and_reload
    finally:
        files.discard_scratch(spark, scratch_dir)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small. Expects a materialised, narrow DataFrame."""
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def hash_sample(df: DataFrame, n_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``n_rows`` rows, selected and ordered by row hash.

    A hash threshold first filters the input to slightly more than ``n_rows``, so that each
    partition does not contribute that many rows to the limit.
    """
    row_hash = xxhash64(*df.columns)
    fraction = (n_rows + 10 * math.sqrt(n_rows)) / max(df.count(), 1)
    return materialise(
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(n_rows)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def numbered(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a zero-based global row number in the given order, using a single distributed sort."""
    sorted_df = materialise(
        df.orderBy(*order_by).withColumn(index_col, monotonically_increasing_id())
    )
    partition_id = shiftright(index_col, _ROW_NUMBER_BITS)
    local_index = col(index_col) % 2**_ROW_NUMBER_BITS
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = itertools.accumulate(
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    return sorted_df.withColumn(
        index_col, constant([0, *offsets], "array<bigint>")[partition_id] + local_index
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def indices(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())
