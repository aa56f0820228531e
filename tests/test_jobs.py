"""Tests for batch jobs and their output files. Hyperparameter searches use few candidates."""

import json
from dataclasses import replace

import pandas as pd
import pytest
from pytest import approx
from pedalcast.errors import SettingsError
from pedalcast.jobs.explore import write_exploration_report
from pedalcast.plans import catalog, exploration
from tests.brute_force import counts, deviance
from tests.support import assert_same_rows, collect_by_key


def test_report_tables_match_standalone_queries(spark, awkward_dir, tmp_path):
    manifest = collect_by_key(
        write_exploration_report(catalog.history(spark, awkward_dir), tmp_path),
        "table_name",
    )
    assert manifest.keys() == {path.name for path in tmp_path.iterdir()}
    assert manifest["demand_histogram"]["n_rows"] == 50
    queries = {
        "numbers": exploration.numeric_describe,
        "weather_histograms": exploration.weather_histograms,
        "densities": exploration.density_curves,
        "boxes": exploration.box_statistics,
        "calendar_frequencies": exploration.calendar_frequencies,
        "label_frequencies": exploration.label_frequencies,
    }
    for name, query in queries.items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)), query(spark, awkward_dir), 1e-6
        )
