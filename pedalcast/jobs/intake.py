"""Clean the record feed into the processed table and upsert it into the demand history."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, first, lit, struct, trunc, when
from pyspark.sql.types import StructType

from pedalcast.functions.values import column
from pedalcast.operators.cleaning import clean_records, refused_records
from pedalcast.operators.skew import BROADCAST_ROWS, latest_per_key
from pedalcast.runtime import run_in_parallel
from pedalcast.schema import (
    COUNT_COLUMN,
    LABEL_COLUMNS,
    MEASURE_COLUMNS,
    ZONE_HOUR_KEYS,
)
from pedalcast.sources import files
from pedalcast.sources.tables import is_write_complete, save_table

HISTORY_SCHEMA = ", ".join(
    [
        f"zone_id bigint, system_id bigint, source_id bigint, date date, {COUNT_COLUMN} bigint",
        "hour smallint",
        *[f"{name} double" for name in MEASURE_COLUMNS],
        *[f"{name} string" for name in LABEL_COLUMNS],
        "outcome string, received_at timestamp_ntz, month_start date",
    ]
)

_OBSERVATION_COLUMNS = (
    "zone_id",
    "system_id",
    "date",
    COUNT_COLUMN,
    "hour",
    *MEASURE_COLUMNS,
    *LABEL_COLUMNS,
)
_PARTITION_COLUMN = "month_start"
# Include the month in the merge key so that filters on it still prune base table partitions.
_MERGE_KEY = [_PARTITION_COLUMN, *ZONE_HOUR_KEYS]
_PRECEDENCE_COLUMNS = ["received_at", "source_id"]
_MERGES, _FINISHED = "_merges", "_FINISHED"


def clean_feed(
    feed_df: DataFrame, output: str, quarantine: str | None = None
) -> DataFrame:
    """Write valid records in the processed schema and return the saved table.

    Invalid records go to ``quarantine`` with their rejection reasons. Without a quarantine path
    the job runs in strict mode: it fails on the first validation error and writes nothing.
    """
    cleaned_df = clean_records(feed_df, strict=quarantine is None)
    tasks = {"cleaned": lambda: save_table(cleaned_df, output)}
    if quarantine is not None:
        tasks["refused"] = lambda: quarantine_feed(feed_df, quarantine)
    return run_in_parallel(feed_df.sparkSession, tasks)["cleaned"]


def quarantine_feed(feed_df: DataFrame, quarantine: str) -> DataFrame:
    """Write deduplicated rejected records with all raw columns, their reasons and ``n_copies``.

    Duplicates are identified by ``record_id``, or by all columns if that column is absent.
    """
    rejected_df = refused_records(feed_df)
    n_copies = count("*").alias("n_copies")
    if "record_id" in rejected_df.columns:
        grouped = rejected_df.select("record_id", struct("*").alias("record")).groupBy(
            "record_id"
        )
        deduplicated_df = grouped.agg(first("record").alias("record"), n_copies)
        return save_table(deduplicated_df.select("record.*", "n_copies"), quarantine)
    return save_table(
        rejected_df.groupBy(*map(column, rejected_df.columns)).agg(n_copies), quarantine
    )


def create_history_table(history: DataFrame, table: str) -> None:
    """Create the history table, partitioned by month, from the latest observation per zone-hour.

    An existing table is left unchanged, including everything already merged into it.
    """
    if is_write_complete(history.sparkSession, table):
        return
    versions_df = history.select(
        *_OBSERVATION_COLUMNS,
        col("obs_id").alias("source_id"),
        lit("kept").alias("outcome"),
        lit(None).cast("timestamp_ntz").alias("received_at"),
    )
    latest_df = latest_per_key(versions_df, ZONE_HOUR_KEYS, ["source_id"])
    # Rebalance to write few files per month while still splitting oversized months.
    save_table(
        _with_month_partition(latest_df).hint("rebalance", _PARTITION_COLUMN),
        table,
        _PARTITION_COLUMN,
    )


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """Read the history table, returning the current row for each zone, date and hour.

    Committed changes are applied to the base table (merge-on-read). If the change set is small,
    its keys are broadcast so that unaffected rows are not shuffled.
    """
    files.require_exists(spark, table, "history table")
    base_df = spark.read.schema(HISTORY_SCHEMA).parquet(table)
    if not (merge_dirs := _list_committed_merges(spark, table)):
        return base_df
    changes_df = spark.read.schema(HISTORY_SCHEMA).parquet(*merge_dirs)
    if changes_df.count() > BROADCAST_ROWS:
        return _resolve_upserts(base_df, changes_df)
    changed_keys_df = broadcast(changes_df.select(*_MERGE_KEY))
    matched_df, unmatched_df = (
        base_df.join(changed_keys_df, _MERGE_KEY, how) for how in ("semi", "anti")
    )
    return (
        _resolve_upserts(matched_df, changes_df)
        .unionByName(unmatched_df)
        .select(*base_df.columns)
    )


def merge_feed(feed_df: DataFrame, table: str) -> None:
    """Clean the feed and upsert it into the history table by zone, date and hour.

    The latest ``received_at`` takes precedence, then the highest id, and feed records always
    override the original history. The precedence columns are stored with each row, so batches
    can be replayed or arrive out of order.

    Only the batch's latest row per key is written, to a separate directory that becomes visible
    once its commit marker exists. Existing data is never read or overwritten, so an interrupted
    merge cannot corrupt the table.
    """
    spark = feed_df.sparkSession
    files.require_exists(spark, table, "history table")
    versions_df = clean_records(feed_df).select(
        *_OBSERVATION_COLUMNS,
        col("record_id").alias("source_id"),
        lit("inserted").alias("outcome"),
        "received_at",
    )
    latest_df = _with_month_partition(
        latest_per_key(versions_df, ZONE_HOUR_KEYS, _PRECEDENCE_COLUMNS)
    )
    merge_dir = f"{table}/{_MERGES}/{uuid.uuid4().hex}"
    try:
        latest_df.to(StructType.fromDDL(HISTORY_SCHEMA)).write.parquet(merge_dir)
        files.write_bytes(spark, f"{merge_dir}/{_FINISHED}", b"")
    except BaseException:
        files.discard_scratch(spark, merge_dir)
        raise


def compact_history(spark: SparkSession, table: str, output: str) -> None:
    """Write the current snapshot as a new table that can be read without merging changes."""
    snapshot_df = read_history(spark, table).hint("rebalance", _PARTITION_COLUMN)
    snapshot_df.write.parquet(output, partitionBy=_PARTITION_COLUMN)


def _list_committed_merges(spark: SparkSession, table: str) -> list[str]:
    merge_dirs = (
        f"{table}/{_MERGES}/{name}"
        for name in files.list_dir(spark, f"{table}/{_MERGES}")
    )
    return [
        merge_dir
        for merge_dir in merge_dirs
        if files.exists(spark, f"{merge_dir}/{_FINISHED}")
    ]


def _resolve_upserts(base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    outcome = col("outcome")
    merged_outcome = when(F.min(outcome) == F.max(outcome), F.min(outcome)).otherwise(
        "updated"
    )
    latest_df = latest_per_key(
        base_df.unionByName(changes_df),
        _MERGE_KEY,
        _PRECEDENCE_COLUMNS,
        merged_outcome.alias("both"),
    )
    return latest_df.withColumn("outcome", col("both")).select(*changes_df.columns)


def _with_month_partition(rows: DataFrame) -> DataFrame:
    return rows.withColumn(_PARTITION_COLUMN, trunc("date", "month"))
