"""Streaming jobs. They reuse the batch operators unchanged, so batch and streaming results match.

Results are independent of arrival order, batch size and restarts, and late data is never dropped.
Redelivered records are deduplicated by id.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull
from pyspark.sql.types import StructType

from pedalcast.models.base import DemandModel
from pedalcast.operators import cleaning
from pedalcast.operators.levels import mean_demand
from pedalcast.operators.metrics import regression_metrics
from pedalcast.operators.skew import deduplicate_stream, latest_per_key
from pedalcast.operators.splits import filter_functioning_hours
from pedalcast.runtime import cached
from pedalcast.schema import COUNT_COLUMN, FLAG_SOURCE_COLUMNS, ZONE_HOUR_KEYS
from pedalcast.sources.deliveries import parse_deliveries
from pedalcast.streaming.outputs import Destination, KeyedTable, StreamJob, write_batch

# Maps each cleaning rule to the column that counts the records it rejects.
RULE_COUNTERS = {
    "date": "n_bad_date",
    "hour": "n_bad_hour",
    "negative_count": "n_negative_count",
    "missing_number": "n_missing_number",
}
_INTAKE_COUNTERS = ("n_files", "n_accepted", "n_refused", "n_rows", "total_rentals")


def clean_feed(feed: DataFrame, to: Destination) -> StreamJob:
    """Deduplicate the feed, appending valid records to ``cleaned`` and the rest to ``quarantine``."""
    cleaned_job = to.append(_clean_and_deduplicate(feed), "cleaned")
    quarantine_job = to.append(
        deduplicate_stream(cleaning.refused_records(feed), "record_id"), "quarantine"
    )
    return StreamJob([*cleaned_job.queries, *quarantine_job.queries], cleaned_job.read)


def latest_observations(feed: DataFrame, to: Destination) -> StreamJob:
    """Maintain the latest observation and its version count for each zone and hour."""
    records = _clean_and_deduplicate(feed.drop("remark")).drop(
        "month", "day_of_week", *FLAG_SOURCE_COLUMNS
    )
    n_versions = count("*").alias("n_versions")
    latest = latest_per_key(
        records, ZONE_HOUR_KEYS, ["received_at", "record_id"], n_versions
    )
    return to.keep_current(latest, "latest_observations", ZONE_HOUR_KEYS)


def feed_quality(feed: DataFrame, to: Destination) -> StreamJob:
    """Count records per system and received date, broken down by the first rule they fail."""
    keys = ["system_id", "received_date"]
    rule = col("rule")
    received_date = col("received_at").cast("date")
    validated = feed.withColumns(
        {"received_date": received_date, "rule": cleaning.first_broken_rule(feed)}
    )
    counts = validated.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        count_if(rule.isNull()).alias("n_valid"),
        *[
            count_if(rule == name).alias(counter)
            for name, counter in RULE_COUNTERS.items()
        ],
    )
    return to.keep_current(counts, "feed_quality", keys)


def hour_season_means(feed: DataFrame, to: Destination) -> StreamJob:
    """Maintain each system's mean demand by hour and season."""
    keys = ["system_id", "hour", "seasons"]
    records = cleaning.clean_records(feed).select("record_id", *keys, COUNT_COLUMN)
    means = mean_demand(deduplicate_stream(records, "record_id"), keys)
    return to.keep_current(means, "hour_season_means", keys)


def score_feed(
    feed: DataFrame, to: Destination, models: Mapping[str, DemandModel]
) -> StreamJob:
    """Append the actual count and each model's prediction for every functioning hour."""
    functioning_hours = filter_functioning_hours(
        _clean_and_deduplicate(feed.drop("remark"))
    )
    scored = functioning_hours.select(
        "record_id",
        "system_id",
        *ZONE_HOUR_KEYS,
        col(COUNT_COLUMN).alias("actual"),
        *[
            model.prediction(functioning_hours).alias(f"{name}_predicted")
            for name, model in models.items()
        ],
    )
    return to.append(scored, "predictions")


def daily_forecast_metrics(log: DataFrame, to: Destination) -> StreamJob:
    """Maintain metrics per model and forecast date, updating past dates as late data arrives."""
    keys = ["model", "date"]
    forecasts = deduplicate_stream(
        log.select("forecast_id", *keys, "actual", "predicted"), "forecast_id"
    )
    metrics = regression_metrics(forecasts, keys).drop("bias")
    return to.keep_current(metrics, "daily_forecast_metrics", keys)


def csv_intake(deliveries: DataFrame, to: Destination) -> StreamJob:
    """Ingest CSV files, accepting or rejecting each as a whole. Write accepted rows to ``cleaned``,
    rejection reasons to ``refused_files`` and running totals per system to ``totals``.
    """
    bigint_fields = [f"{name} bigint" for name in ("system_id", *_INTAKE_COUNTERS)]
    schema = StructType.fromDDL(
        ", ".join([*bigint_fields, "first_date date", "last_date date"])
    )
    totals = KeyedTable(
        deliveries.sparkSession, to.table("totals"), ["system_id"], schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(parse_deliveries(batch_df, keep_files=True)) as lines,
            cached(cleaning.judge_files(lines)) as file_statuses,
        ):
            rejected_files = file_statuses.filter(col("verdict") != cleaning.ACCEPTED)
            write_batch(rejected_files, to.table("refused_files"), batch_id)
            accepted_df = cleaning.accepted_rows(lines, file_statuses)
            written_df = write_batch(accepted_df, to.table("cleaned"), batch_id)
            totals.upsert(
                _update_intake_totals(
                    totals.read(before=batch_id), file_statuses, written_df
                ),
                batch_id,
            )

    query = to.each_batch(
        deliveries.dropDuplicates(["file_id"]), "csv_intake", process_batch
    )
    return StreamJob([query], totals.read)


def _clean_and_deduplicate(feed: DataFrame) -> DataFrame:
    return deduplicate_stream(cleaning.clean_records(feed), "record_id")


def _update_intake_totals(
    previous_totals: DataFrame, file_statuses: DataFrame, accepted_df: DataFrame
) -> DataFrame:
    is_accepted = (col("verdict") == cleaning.ACCEPTED).cast("int")
    file_increments = file_statuses.select(
        "system_id",
        lit(1).alias("n_files"),
        is_accepted.alias("n_accepted"),
        (1 - is_accepted).alias("n_refused"),
    )
    row_increments = accepted_df.select(
        "system_id",
        lit(1).alias("n_rows"),
        col(COUNT_COLUMN).alias("total_rentals"),
        col("date").alias("first_date"),
        col("date").alias("last_date"),
    )
    return (
        previous_totals.unionByName(file_increments, allowMissingColumns=True)
        .unionByName(row_increments, allowMissingColumns=True)
        .groupBy("system_id")
        .agg(
            *[zeroifnull(F.sum(name)).alias(name) for name in _INTAKE_COUNTERS],
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
