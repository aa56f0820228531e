"""Compare single-task and distributed boosted trees with a leaf-by-leaf reference."""

import functools
import json
import os
import pickle
import socket
import tracemalloc
from contextlib import closing
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pytest import approx
from pedalcast.features.encoding import Encoding, Term
from pedalcast.features.spec import Feature, FeatureSpec
from pedalcast.features.statistics import assign_holdout_fold
from pedalcast.models import blocks
from pedalcast.models.leaf_masks import Split, TreeScorer
from pedalcast.operators.splits import assign_folds
from pedalcast.runtime import get_shared_dir, ship_package
from pedalcast.schema import COUNT_COLUMN, SAMPLE_COLUMN, TRAIN
from tests.brute_force import counts, deviance


def thresholds(samples_df):
    encoding = Encoding.fit(samples_df, FeatureSpec().tree_design(samples_df))
    return {term.feature.name: term.cuts for term in encoding.terms}


def make_synthetic_train_df(spark, n_rows):
    """Build a training DataFrame with hash-generated features and counts."""
    ranges = (
        dict.fromkeys([COUNT_COLUMN, *FeatureSpec().numeric], 500)
        | FeatureSpec().cyclical
    )
    columns = [
        pmod(F.hash("id", lit(name)), n).alias(name) for name, n in ranges.items()
    ]
    return spark.range(n_rows).select("id", lit(TRAIN).alias(SAMPLE_COLUMN), *columns)


def test_worker_sockets_enable_tcp_nodelay(spark):
    def count_tcp_connections(block, request):
        """Count the worker's TCP connections with TCP_NODELAY off and on, in that order."""
        socket_counts = np.zeros(2)
        for fd in [
            int(path.name) for path in Path("/dev/fd").iterdir() if path.is_socket()
        ]:
            with socket.socket(fileno=os.dup(fd)) as sock:
                if sock.family != socket.AF_UNIX:
                    socket_counts[
                        int(sock.getsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY) > 0)
                    ] += 1
        return socket_counts

    ship_package(spark)
    df = spark.range(2, numPartitions=2).select(lit(0).alias(blocks.GROUP))
    with closing(blocks.DistributedBlocks(df, {0: len})) as distributed_blocks:
        n_nagle, n_nodelay = distributed_blocks.total(
            count_tcp_connections, {0: None}, 2
        )[0]
    assert n_nagle == 0 and n_nodelay >= 2


def make_synthetic_block(n_rows, n_candidates):
    """Return a synthetic two-feature block and a fit problem that holds out one of five folds."""
    rng = np.random.default_rng(0)
    a, b = rng.random((2, n_rows))
    y = rng.poisson(5 + 50 * a * b) * 1.0
    fold = np.arange(n_rows) % 5
    cuts = tuple(k / 250 for k in range(1, 250))
    terms = tuple(Term(Feature(name), 0.5, cuts=cuts) for name in "ab")
    encoding = Encoding(terms, "y", np.count_nonzero(fold), y[fold > 0].mean())
    problem = blocks.FitProblem(0, 0, tuple(range(1, n_candidates + 1)), encoding)
    return pa.table({"a": a, "b": b, "y": y, "fold": fold}), problem


@pytest.mark.parametrize("n_leaves", [1, 16, 17, 64, 65, 200])
def test_bitmask_scoring_matches_tree_traversal(n_leaves):
    rng = np.random.default_rng(n_leaves)

    def make_random_tree(size):
        tree = {1: rng.normal()}
        for _ in range(size - 1):
            leaves = [
                node for node, value in tree.items() if not isinstance(value, Split)
            ]
            node = leaves[rng.integers(len(leaves))]
            tree[node] = Split(
                int(rng.integers(4)), float(rng.integers(9)), rng.random() < 0.5
            )
            tree[2 * node], tree[2 * node + 1] = rng.normal(size=2)
        return tree

    def traverse(tree, row, node=1):
        while isinstance(split := tree[node], Split):
            value = row[split.feature]
            go_left = (
                split.missing_left if np.isnan(value) else value <= split.threshold
            )
            node = 2 * node + (not go_left)
        return tree[node]

    trees = [
        make_random_tree(n_leaves if k % 50 == 0 else min(n_leaves, 3))
        for k in range(140)
    ]
    rows = np.where(rng.random((60, 4)) < 0.1, np.nan, rng.integers(-1, 10, (60, 4)))
    expected = np.array(
        [[traverse(tree, row) for tree in trees] for row in rows]
    ).cumsum(axis=1)
    assert TreeScorer(trees).staged_scores(rows) == approx(expected)
    assert TreeScorer(trees).scores(rows) == approx(expected[:, -1])
