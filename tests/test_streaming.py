"""Tests for stopping and resuming streaming jobs, and for the tables they maintain."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType
from pytest import approx

from pedalcast.operators.skew import deduplicate_stream
from pedalcast.plans import catalog, equivalent_sql, streams
from pedalcast.streaming import inputs, jobs
from pedalcast.streaming.outputs import Destination, KeyedTable, write_batch
from tests import brute_force
from tests.support import run_sql


def expected_table(data_dir, query_name):
    return run_sql(data_dir, equivalent_sql.load_statements()[query_name])


def test_hot_key_duplicates_are_dropped_before_the_stateful_operator(spark, tmp_path):
    skewed_df = spark.range(5_000).selectExpr("if(id < 10, id, 0) AS record_id")
    skewed_df.coalesce(1).write.parquet(str(tmp_path / "in"))
    deduplicated_df = deduplicate_stream(
        inputs.read_parquet_stream(spark, tmp_path / "in", skewed_df.schema),
        "record_id",
    )
    job = Destination(str(tmp_path / "out")).append(deduplicated_df, "records")
    assert sorted(row["record_id"] for row in job.finish().collect()) == list(range(10))
    (state_operator,) = job.queries[0].lastProgress.stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] == 0


def test_stream_scores_match_reference_predictions_on_cleaned_feed(spark, data_dir):
    cleaned_pdf = expected_table(data_dir, "stream_clean_feed").to_pandas()
    cleaned_pdf = cleaned_pdf[cleaned_pdf["functioning_day"] == "Yes"].sort_values(
        "record_id"
    )
    scored_pdf = (
        streams.stream_score_feed(spark, data_dir).toPandas().sort_values("record_id")
    )
    assert scored_pdf["record_id"].tolist() == cleaned_pdf["record_id"].tolist()
    for model_name, predict in brute_force.load_predictors(data_dir).items():
        assert scored_pdf[f"{model_name}_predicted"].to_numpy() == approx(
            predict(cleaned_pdf), rel=1e-9
        )


def test_replay_runs_multiple_batches_and_propagates_failures(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_upsert = KeyedTable.upsert

    def fail_in_third_batch(table, changes, batch_no):
        assert batch_no < 2, "third batch"
        original_upsert(table, changes, batch_no)

    monkeypatch.setattr(KeyedTable, "upsert", fail_in_third_batch)
    table_path = catalog.location(awkward_dir, "rental_feed")
    feed_df = inputs.replay_table(
        spark, table_path, inputs.FEED_SCHEMA, str(tmp_path / "landing")
    )
    with pytest.raises(StreamingQueryException, match="third batch"):
        jobs.feed_quality(feed_df, Destination(str(tmp_path))).finish()


def test_replay_limits_batch_size_by_bytes_for_large_tables(
    spark, tmp_path, monkeypatch
):
    spark.range(0, 600, 1, 6).write.parquet(str(tmp_path / "table"))
    monkeypatch.setattr(inputs, "BATCH_BYTES", 1)
    stream_df = inputs.replay_table(
        spark, str(tmp_path / "table"), "id bigint", "unused"
    )
    batch_sizes = []
    destination = Destination(str(tmp_path / "out"))
    destination.each_batch(
        stream_df, "sizes", lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).awaitTermination()
    assert batch_sizes == [100] * 6


def test_keyed_table_skips_uncommitted_batches_and_reads_from_snapshot(spark, tmp_path):
    schema = StructType.fromDDL("key int, value string")
    table = KeyedTable(spark, str(tmp_path), ["key"], schema, snapshot_interval=2)
    assert not table.read().collect()
    for batch_no, rows in enumerate([[(1, "a"), (2, "b")], [(2, None)], [(3, "c")]]):
        table.upsert(spark.createDataFrame(rows, schema), batch_no)
    write_batch(spark.createDataFrame([(1, "unfinished")], schema), table.folder, 3)
    assert sorted(table.read().collect()) == [(1, "a"), (2, None), (3, "c")]
    scanned_partitions = {
        Path(file_path).parent.name for file_path in table.read().inputFiles()
    }
    assert scanned_partitions == {"batch_no=1", "batch_no=2"}
