"""Parquet streaming sources and explicit schemas for deliveries, the feed and the forecast log."""

import math

from pyspark.sql import DataFrame, SparkSession

from pedalcast.schema import COUNT_COLUMN, FEED_MEASURE_COLUMNS, LABEL_COLUMNS
from pedalcast.sources import files
from pedalcast.sources.tables import read_table

BATCH_BYTES = 16 * 2**30

FEED_SCHEMA = ", ".join(
    [
        "record_id bigint, system_id bigint, zone_id bigint, received_at timestamp_ntz",
        f"date_text string, {COUNT_COLUMN} bigint, hour int",
        *[f"{name} double" for name in FEED_MEASURE_COLUMNS.values()],
        *[f"{name} string" for name in (*LABEL_COLUMNS, "remark")],
    ]
)
DELIVERY_SCHEMA = """file_id bigint, system_id bigint, zone_id bigint, file_name string,
    received_at timestamp_ntz, csv_bytes binary"""
FORECAST_SCHEMA = """forecast_id bigint, model string, system_id bigint, zone_id bigint, date date,
    hour smallint, actual bigint, predicted double, logged_at timestamp_ntz"""


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``folder``. Each micro-batch reads up
    to ``batch_bytes``, but always at least one file."""
    files.require_exists(spark, folder, "landing folder")
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(str(folder))


def replay_table(
    spark: SparkSession, table: str, schema: str, landing: str, batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream to backfill a streaming job. The table is read in about
    ``batches`` micro-batches, or more if needed to keep each within ``BATCH_BYTES``.

    A directory is read in place. A single file is first repartitioned and written to ``landing``.
    """
    source_df = read_table(spark, table)
    if files.is_file(spark, table):
        source_df.repartition(
            batches * max(source_df.rdd.getNumPartitions(), 1)
        ).write.parquet(landing)
        table = landing
    bytes_per_batch = math.ceil(files.total_size_bytes(spark, table) / batches)
    return read_parquet_stream(spark, table, schema, min(bytes_per_batch, BATCH_BYTES))
