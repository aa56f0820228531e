"""Ingestion, validation and cleaning of raw data from the rental systems."""

from pyspark.sql import DataFrame, SparkSession

from pedalcast.jobs import intake
from pedalcast.operators.cleaning import audit_rules, judge_files
from pedalcast.plans import catalog
from pedalcast.runtime import new_run_dir
from pedalcast.schema import COUNT_COLUMN
from pedalcast.sources.deliveries import check_headers, parse_deliveries
from pedalcast.sources.tables import load_processed


def read_rental_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all CSV deliveries into one typed raw table, mapping columns by each file's header."""
    return parse_deliveries(catalog.deliveries(spark, data_dir))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing and extra headers of each CSV delivery."""
    return check_headers(catalog.table(spark, data_dir, "rental_files"))


def csv_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first validation rule that each delivery violates and where it fails."""
    return judge_files(
        parse_deliveries(catalog.deliveries(spark, data_dir), keep_files=True)
    )


def load_archive_with_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the legacy table with parsed dates and calendar columns, quarantining invalid dates."""
    archive_path = catalog.location(data_dir, "demand_archive")
    return load_processed(
        spark, archive_path, quarantine=new_run_dir(spark, "archive-quarantine")
    )


def feed_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records that violate each validation rule, per column."""
    return audit_rules(catalog.table(spark, data_dir, "rental_feed"))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected records with all their rule violations, so that senders can correct them."""
    feed_df = catalog.table(spark, data_dir, "rental_feed")
    rejected_df = intake.quarantine_feed(feed_df, new_run_dir(spark, "feed-quarantine"))
    record_columns = [
        "record_id",
        *catalog.SYSTEM_ZONE_KEYS,
        "date_text",
        "hour",
        COUNT_COLUMN,
    ]
    return rejected_df.select(*record_columns, "first_rule", "all_rules", "n_copies")


def clean_rental_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed, write the valid records in the processed schema and read them back."""
    feed_df = catalog.table(spark, data_dir, "rental_feed")
    run_dir = new_run_dir(spark, "clean-feed")
    return intake.clean_feed(feed_df, f"{run_dir}/cleaned", f"{run_dir}/quarantine")


def upsert_demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the history and return the latest row for each zone and hour."""
    table_path = new_run_dir(spark, "merged-history")
    intake.create_history_table(catalog.history(spark, data_dir), table_path)
    intake.merge_feed(catalog.table(spark, data_dir, "rental_feed"), table_path)
    return intake.read_history(spark, table_path).drop("received_at", "month_start")
