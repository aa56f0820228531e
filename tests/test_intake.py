"""Tests for loading deliveries and stored tables, cleaning the feed, and upserting the history."""

from datetime import date
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pedalcast.errors import DataValidationError, MissingColumnsError
from pedalcast.jobs import intake
from pedalcast.plans import catalog, equivalent_sql
from pedalcast.sources import files
from pedalcast.sources.deliveries import load_deliveries, parse_deliveries
from pedalcast.sources.tables import load_processed, save_table
from tests.support import assert_same_rows, assert_same_table, run_sql


@pytest.fixture
def feed(spark, awkward_dir):
    return catalog.table(spark, awkward_dir, "rental_feed")


def test_partitioned_directory_matches_deliveries_table(spark, awkward_dir, tmp_path):
    expected_df = catalog.deliveries(spark, awkward_dir)
    for row in expected_df.collect():
        partition_dirs = [
            f"{name}={row[name]}" for name in ("system_id", "zone_id", "file_id")
        ]
        tmp_path.joinpath(*partition_dirs).mkdir(parents=True)
        tmp_path.joinpath(*partition_dirs, row["file_name"]).write_bytes(
            row["csv_bytes"]
        )
    loaded_df = load_deliveries(spark, tmp_path)
    assert_same_rows(loaded_df, expected_df)
    assert_same_rows(parse_deliveries(loaded_df), parse_deliveries(expected_df))


def test_empty_files_and_special_character_names_load_without_local_relation(
    spark, tmp_path
):
    contents = {"a b+c%20.csv": b"x", "empty +%.csv": b"", "_hidden": b""}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    loaded_df = load_deliveries(spark, tmp_path).select("file_name", "csv_bytes")
    assert sorted(loaded_df.collect()) == list(contents.items())[:2]
    assert (
        "LocalRelation"
        not in loaded_df._jdf.queryExecution().optimizedPlan().toString()
    )


@pytest.mark.parametrize("load", [load_deliveries, load_processed])
def test_missing_input_error_includes_path(spark, tmp_path, load):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        load(spark, tmp_path / "nowhere")


@pytest.mark.parametrize(
    ("condition", "message"),
    [
        ("true", "'date' is broken in date_text"),
        ("record_id = 1012 OR record_id = 1014", "'hour' is broken in hour"),
        ("record_id = 1014", "'missing_number' is broken in rented_bike_count"),
    ],
)
def test_strict_mode_reports_first_failed_rule_and_writes_nothing(
    feed, tmp_path, condition, message
):
    with pytest.raises(DataValidationError, match=message):
        intake.clean_feed(feed.where(condition), tmp_path / "cleaned")
    assert not any(tmp_path.iterdir())


def test_cleaning_overwrites_output_and_accounts_for_all_records(spark, feed, tmp_path):
    for _ in range(2):
        cleaned_df = intake.clean_feed(feed, tmp_path / "cleaned", tmp_path / "refused")
    rejected_df = spark.read.parquet(str(tmp_path / "refused"))
    assert rejected_df.columns == [*feed.columns, "first_rule", "all_rules", "n_copies"]
    assert (
        cleaned_df.count() + rejected_df.agg(F.sum("n_copies")).first()[0]
        == feed.count()
    )


def test_save_table_does_not_overwrite_unrelated_files(feed, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            save_table(feed, path)
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_unparseable_dates_are_quarantined_or_raise(spark, awkward_dir, tmp_path):
    archive_path = catalog.location(awkward_dir, "demand_archive")
    with pytest.raises(DataValidationError, match="unreadable dates"):
        load_processed(spark, archive_path)
    loaded_df = load_processed(spark, archive_path, quarantine=tmp_path / "aside")
    assert len(pd.read_parquet(tmp_path / "aside")) == 8
    assert loaded_df.count() + 8 == len(pd.read_parquet(archive_path))


def test_loading_pandas_parquet_preserves_existing_calendar_columns(spark, tmp_path):
    source_pdf = pd.DataFrame(
        {"date": pd.to_datetime(["2017-12-01", "1969-12-31"]), "month": [1, 1]}
    )
    source_pdf.to_parquet(tmp_path / "nanoseconds.parquet")
    loaded_df = load_processed(spark, tmp_path / "nanoseconds.parquet")
    assert loaded_df.collect() == [
        (date(2017, 12, 1), 1, 4),
        (date(1969, 12, 31), 1, 2),
    ]
    assert spark.conf.get("spark.sql.legacy.parquet.nanosAsLong") == "false"
    no_calendar_df = load_processed(
        spark, tmp_path / "nanoseconds.parquet", add_calendar=False
    )
    assert no_calendar_df.columns == ["date", "month"]
    source_pdf[["month"]].to_parquet(tmp_path / "undated.parquet")
    with pytest.raises(MissingColumnsError, match="date"):
        load_processed(spark, tmp_path / "undated.parquet")


def assert_fully_merged(spark, table_path, data_dir):
    merged_df = intake.read_history(spark, table_path).drop(
        "received_at", "month_start"
    )
    expected = run_sql(
        data_dir, equivalent_sql.load_statements()["upsert_demand_history"]
    )
    assert_same_table(merged_df.toArrow(), expected)


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_merge_is_order_independent_and_idempotent(
    spark, feed, awkward_dir, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(intake, "BROADCAST_ROWS", broadcast_rows)
    table_path = str(tmp_path / "history")
    intake.create_history_table(catalog.history(spark, awkward_dir), table_path)
    unaffected_files = set(Path(table_path, "month_start=2022-06-01").iterdir())
    for condition in ("record_id % 3 > 0", "false", "record_id % 3 < 2"):
        intake.merge_feed(feed.where(condition), table_path)
    intake.create_history_table(catalog.history(spark, awkward_dir), table_path)
    assert_fully_merged(spark, table_path, awkward_dir)
    assert set(Path(table_path, "month_start=2022-06-01").iterdir()) == unaffected_files


def test_interrupted_merge_causes_no_data_loss(
    spark, feed, awkward_dir, tmp_path, monkeypatch
):
    table_path = str(tmp_path / "history")
    intake.create_history_table(catalog.history(spark, awkward_dir), table_path)
    original_df = intake.read_history(spark, table_path)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(files, "write_bytes", raise_interrupted)
        with pytest.raises(InterruptedError):
            intake.merge_feed(feed, table_path)
        assert not any(Path(table_path, "_merges").iterdir())
        patched.setattr(files, "discard_scratch", raise_interrupted)
        with pytest.raises(InterruptedError):
            intake.merge_feed(feed.where("record_id % 2 = 0"), table_path)
    assert_same_rows(intake.read_history(spark, table_path), original_df)
    intake.merge_feed(feed.where("record_id % 2 = 1"), table_path)
    intake.merge_feed(feed.where("record_id % 2 = 0"), table_path)
    assert_fully_merged(spark, table_path, awkward_dir)


def test_merge_succeeds_after_compaction(spark, feed, awkward_dir, tmp_path):
    table_path = str(tmp_path / "history")
    compacted_path = str(tmp_path / "compacted")
    intake.create_history_table(catalog.history(spark, awkward_dir), table_path)
    intake.merge_feed(feed.where("record_id % 3 > 0"), table_path)
    intake.compact_history(spark, table_path, compacted_path)
    intake.merge_feed(feed.where("record_id % 3 < 2"), compacted_path)
    assert_fully_merged(spark, compacted_path, awkward_dir)
