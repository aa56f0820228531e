"""Helpers for comparing results."""

import uuid
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def run_sql(data_dir, statement):
    """Run DuckDB SQL over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(statement))


def assert_same_table(actual, expected, tolerance=1e-9):
    """Assert two Arrow tables are equal, ignoring row order and allowing a float tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            arrays = actual[name].to_numpy(), expected[name].to_numpy()
            np.testing.assert_allclose(
                *arrays, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Compare two DataFrames on the columns of ``actual`` using :func:`assert_same_table`."""
    assert_same_table(
        actual.toArrow(), expected.select(*actual.columns).toArrow(), tolerance
    )


def collect_by_key(df, *keys):
    """Collect a DataFrame into a dict of rows by key, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        tuple(row[k] for k in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def capture_stages(spark, action):
    """Run ``action`` and return Spark's status store data for each stage it executed."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    tracker = context.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag))
    planned_stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    executed_stage_ids = [
        stage.stageId for stage in planned_stages if stage and stage.numCompletedTasks
    ]
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in executed_stage_ids
    ]
