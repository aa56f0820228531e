"""Backfills that run each streaming job over a stored table until all its rows are processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pedalcast.plans import catalog
from pedalcast.runtime import new_run_dir, session_settings
from pedalcast.streaming import inputs, jobs
from pedalcast.streaming.outputs import Destination, StreamJob

_SCHEMAS = {
    "rental_files": inputs.DELIVERY_SCHEMA,
    "rental_feed": inputs.FEED_SCHEMA,
    "forecast_log": inputs.FORECAST_SCHEMA,
}


def stream_csv_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV deliveries as they arrive and return the totals per system."""
    return _run_backfill(spark, data_dir, "rental_files", jobs.csv_intake)


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed stream, deduplicate redelivered records and return the processed table."""
    return _run_backfill(spark, data_dir, "rental_feed", jobs.clean_feed)


def stream_latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation per zone and hour, including arbitrarily late corrections."""
    return _run_backfill(spark, data_dir, "rental_feed", jobs.latest_observations)


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid records and rejections by rule, per system and arrival date."""
    return _run_backfill(spark, data_dir, "rental_feed", jobs.feed_quality)


def stream_hour_season_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each system's mean demand by hour and season."""
    return _run_backfill(spark, data_dir, "rental_feed", jobs.hour_season_means)


def stream_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming record with both saved models, keeping the actual count."""
    models = catalog.load_models(spark, data_dir)
    return _run_backfill(spark, data_dir, "rental_feed", jobs.score_feed, models=models)


def stream_daily_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics per logged model, attributing late rows to their event date."""
    return _run_backfill(spark, data_dir, "forecast_log", jobs.daily_forecast_metrics)


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job: Callable[..., StreamJob],
    **options,
) -> DataFrame:
    run_dir = new_run_dir(spark, job.__name__)
    table_path = catalog.location(data_dir, table_name)
    stream_df = inputs.replay_table(
        spark, table_path, _SCHEMAS[table_name], f"{run_dir}/landing"
    )
    # The number of state partitions is fixed when a query first starts, so size it to the table.
    n_splits = catalog.table(spark, data_dir, table_name).rdd.getNumPartitions()
    n_partitions = max(n_splits, spark.sparkContext.defaultParallelism)
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
        return job(stream_df, Destination(run_dir), **options).finish()
