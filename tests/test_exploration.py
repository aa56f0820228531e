"""Tests for the accuracy of approximate exploration tables and for operator input validation."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from pedalcast.operators import series
from pedalcast.plans import catalog, exploration
from pedalcast.schema import COUNT_COLUMN
from tests.support import assert_same_rows, collect_by_key


def assert_density_matches_reference(curve, values):
    curve = curve.sort_values("point_no")
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(values.min(), values.max(), 200)
    kernels = np.exp(-0.5 * ((x[:, None] - values) / bandwidth) ** 2)
    density = kernels.mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)
    assert (curve["n"] == len(values)).all()
    assert curve["x"].to_numpy() == approx(x)
    assert curve["bandwidth"].to_numpy() == approx(bandwidth)
    assert curve["density"].to_numpy() == approx(density, abs=2e-4 * density.max())


def test_density_curves_match_exact_kde(spark, data_dir):
    history = catalog.history(spark, data_dir).toPandas()
    curves = exploration.density_curves(spark, data_dir).toPandas().groupby("series")
    constant_series = {
        name for name in ("rainfall", "snowfall") if history[name].nunique() <= 2
    }
    assert len(curves) == 11 - len(constant_series)
    for name, curve in curves:
        values = history[name.removesuffix("_positive")].dropna().to_numpy(float)
        assert_density_matches_reference(
            curve, values[values > 0] if name.endswith("_positive") else values
        )


def test_approximate_profiles_are_within_error_bounds(spark, data_dir):
    history_by_system = catalog.history(spark, data_dir).toPandas().groupby("system_id")
    profiles = exploration.approximate_system_profiles(spark, data_dir)
    profiles = collect_by_key(profiles, "system_id", "feature")
    assert len(profiles) == 9 * len(history_by_system)
    for (system_id, feature), row in profiles.items():
        values = history_by_system.get_group(system_id)[feature].dropna()
        assert row["n"] == len(values)
        assert row["n_distinct"] == approx(values.nunique(), rel=0.03, abs=1)
        if values.empty:
            assert row[3:] == (0, *[None] * 6)
            continue
        assert (row["mean"], row["min_value"]) == approx((values.mean(), values.min()))
        for p, estimate in zip((0.25, 0.5, 0.75), row[6:9], strict=True):
            assert (values < estimate).sum() <= (p + 0.002) * len(values) + 1
            assert (values <= estimate).sum() >= (p - 0.002) * len(values) - 1


def test_bootstrap_intervals_match_normal_approximation(spark, data_dir):
    history = catalog.history(spark, data_dir).toPandas()
    intervals_df = exploration.mean_demand_bootstrap_intervals(
        spark, data_dir
    ).checkpoint()
    assert_same_rows(exploration.mean_demand_by_level(spark, data_dir), intervals_df)
    for feature, level, n, mean, lower, upper in intervals_df.collect():
        values = history[COUNT_COLUMN][history[feature].astype(str) == level]
        assert values.min() <= lower <= upper <= values.max()
        if n >= 100:
            std_error = values.sem()
            assert (lower, upper) == approx(
                (mean - 1.96 * std_error, mean + 1.96 * std_error), abs=0.7 * std_error
            )
