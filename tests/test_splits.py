"""Tests that splits and folds are correctly sized, unbiased and independent of row order."""

import hashlib
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from pedalcast.errors import MissingColumnsError
from pedalcast.operators import splits
from pedalcast.plans import catalog, preparation
from tests.support import assert_same_rows, collect_by_key


def assert_unbiased_split(rows, is_selected, fraction):
    deciles = (rows["obs_id"].rank() - 1) * 10 // len(rows)
    for groups in (
        rows["system_id"],
        rows["hour"],
        pd.to_datetime(rows["date"]).dt.month,
        deciles,
    ):
        group_sizes = is_selected.groupby(groups).size()
        n_selected = is_selected.groupby(groups).sum()
        assert (
            (n_selected - fraction * group_sizes).abs() <= 2.5 * np.sqrt(group_sizes)
        ).all()


def test_random_split_is_exact_and_unbiased(spark, data_dir):
    rows = preparation.random_split_exact(spark, data_dir).toPandas()
    assert len(rows) == catalog.history(spark, data_dir).count()
    assert (rows["sample"] == "train").sum() == round(0.8 * len(rows))
    assert_unbiased_split(rows, rows["sample"] == "train", 0.8)


@pytest.mark.parametrize(
    ("n", "fraction", "n_train"), [(0, 0.8, 0), (1, 0.8, 1), (5, 0.5, 2), (9, 0.01, 0)]
)
def test_random_split_handles_tiny_inputs(spark, n, fraction, n_train):
    split_df = splits.random_split(
        spark.range(n), train_fraction=fraction, sample_column="part"
    )
    assert [row["part"] for row in split_df.collect()].count("train") == n_train


def test_random_split_depends_on_seed_not_row_order_or_partitioning(spark):
    df = spark.range(200)
    split_df = splits.random_split(df)
    assert_same_rows(
        splits.random_split(df.orderBy("id", ascending=False).repartition(3)), split_df
    )
    assert collect_by_key(splits.random_split(df, seed=1), "id") != collect_by_key(
        split_df, "id"
    )


def test_split_and_fold_sizes_are_exact_with_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(splits, "_COPIES_PER_ROW", 50)
    df = spark.range(1_000).selectExpr("nullif(id % 3, 0) AS value", "1 AS system_id")
    split_pdf = splits.random_split(df).toPandas()
    assert (
        list(split_pdf) == [*df.columns, "sample"]
        and (split_pdf["sample"] == "train").sum() == 800
    )
    assert sorted(split_pdf["value"].value_counts(dropna=False)) == [333, 333, 334]
    for folds_df in splits.assign_folds(df), splits.assign_folds_by_group(
        df, ["system_id"]
    ):
        assert np.bincount(folds_df.toPandas()["fold"]).tolist() == [200] * 5


def test_folds_are_balanced_and_unbiased(spark, data_dir):
    rows = preparation.shuffled_folds(spark, data_dir).toPandas()
    n_train = catalog.load_train_sample(spark, data_dir).count()
    assert np.bincount(rows["fold"]).tolist() == [
        n_train // 5 + (k < n_train % 5) for k in range(5)
    ]
    for fold in range(5):
        assert_unbiased_split(rows, rows["fold"] == fold, 0.2)


def test_grouped_folds_match_single_group_assignment(spark, awkward_dir):
    train_df = catalog.load_train_sample(spark, awkward_dir)
    group_folds_df = splits.assign_folds_by_group(train_df, ["system_id"]).where(
        "system_id = 2"
    )
    assert_same_rows(
        group_folds_df, splits.assign_folds(train_df.where("system_id = 2"))
    )


@pytest.mark.parametrize("modulo", [2, 97, 1_000, 2**31 - 1])
def test_hash_buckets_match_full_md5_digest_modulo(spark, modulo):
    rows = [
        (
            date(2017, 12, k + 1),
            datetime(2020, 1, 1, k, 0, 0, k % 3 * 500),
            -k,
            f"é{k}",
            k > 9,
        )
        for k in range(20)
    ]
    keys = ["_".join(map(str, [pd.Timestamp(row[0]), *row[1:]])) for row in rows]
    schema = "a date, b timestamp_ntz, c int, d string, e boolean"
    df = spark.createDataFrame([*rows, (None,) * 5], schema)
    digests = [
        hashlib.md5(key.encode()).hexdigest()
        for key in [*keys, "NaT_NaT_nan_None_None"]
    ]
    bucketed = splits.with_hash_bucket(df, df.columns, modulo, "bucket").collect()
    assert [row["bucket"] for row in bucketed] == [
        int(digest, 16) % modulo for digest in digests
    ]


@pytest.mark.parametrize(
    ("method", "options", "error"),
    [
        ("by_time", {}, ValueError),
        ("random", {"train_fraction": 0}, ValueError),
        ("id_hash", {"keys": ["id"], "train_fraction": 1}, ValueError),
        ("id_hash", {"keys": ["id"], "modulo": 1}, ValueError),
        ("id_hash", {}, ValueError),
        ("id_hash", {"keys": ["id", "hour"]}, MissingColumnsError),
    ],
)
def test_rejects_invalid_split_options(spark, method, options, error):
    with pytest.raises(error):
        splits.split_samples(spark.range(4), method, **options)


@pytest.mark.parametrize("n_folds", [1, 5])
def test_rejects_too_few_or_too_many_folds(spark, n_folds):
    with pytest.raises(ValueError, match="folds"):
        splits.assign_folds(spark.range(4), n_folds)
