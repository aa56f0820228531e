"""Training rows packed into bounded-size NumPy blocks, and aggregations over those blocks.

Both fitting methods only need sums over rows: gradients and Hessians for the linear model, and
histograms for the trees. They use the same interface whether the blocks are local or distributed.

Distributed blocks are stored in an RDD, as in Spark's own iterative estimators. Boosting runs
thousands of small jobs over the same data, and an RDD avoids query planning overhead for each.
"""

import functools
import gc
import itertools
import math
import operator
import pickle
import socket
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from contextlib import suppress
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from pedalcast.features.encoding import Encoding
from pedalcast.operators.splits import FOLD_COLUMN
from pedalcast.runtime import enable_checkpoints
from pedalcast.sources import files

GROUP = "_group"
BLOCK_ROWS = 65_536
# A block built for just one of several folds can hold more rows.
FOLD_BLOCK_ROWS = 4 * BLOCK_ROWS
CHECKPOINT_INTERVAL = 20
DIRECT_RESULT_BYTES = 64 * 2**20
FAN_IN = 64
VALUES_PER_CHUNK = 65_536

_LARGE_ARRAY_BYTES = 30 * 2**20
_DESERIALIZED_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_SERIALIZED_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK


class FitProblem(NamedTuple):
    """The candidates to fit on one group's rows, with one fold held out."""

    group: Hashable
    fold: int
    candidates: tuple[int, ...]
    encoding: Encoding

    def arrays(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Return a block's feature matrix, codes, targets and number of training rows. Training
        rows precede held-out rows, and each set is sorted by code."""
        is_holdout = table[FOLD_COLUMN].to_numpy() == self.fold
        codes = self.encoding.codes(table)
        order = np.lexsort([codes, is_holdout])
        table = table.take(order)
        targets = table[self.encoding.target].to_numpy()
        return self.encoding.matrix(table), codes[order], targets, (~is_holdout).sum()


class GroupFoldKey(NamedTuple):
    """Used instead of a group key to build separate blocks per fold over all the group's rows."""

    group: Hashable
    fold: int


# Maps each group to a function that builds a block from a table of its rows.
BlockBuilders = Mapping[Hashable, Callable[[pa.Table], Any]]


class LocalBlocks:
    """In-memory blocks for one small group, local to the task that fits it."""

    def __init__(self, table: pa.Table, builders: BlockBuilders):
        self._blocks = {group: build(table) for group, build in builders.items()}

    def total(self, stats_fn: Callable, group_args: Mapping, n_values: int) -> dict:
        """Return ``stats_fn(block, group_args[group])`` for each requested group."""
        return {
            group: stats_fn(self._blocks[group], arg)
            for group, arg in group_args.items()
        }

    def update(self, update_fn: Callable, group_args: Mapping) -> None:
        """Apply ``update_fn(block, group_args[group])`` to each requested group's block."""
        for group, arg in group_args.items():
            update_fn(self._blocks[group], arg)

    def close(self) -> None:
        """Free the blocks."""
        self._blocks.clear()


class DistributedBlocks:
    """Blocks for groups of any size, cached across the executors.

    Lost blocks are recomputed from lineage, which is periodically truncated by a reliable
    checkpoint. ``compact`` blocks are cached as is, to avoid decompressing them on every pass.
    """

    def __init__(self, rows: DataFrame, builders: BlockBuilders, compact: bool = False):
        keys_by_group = defaultdict(list)
        for key in builders:
            keys_by_group[key.group if isinstance(key, GroupFoldKey) else key].append(
                key
            )
        n_folds = max(map(len, keys_by_group.values()), default=1)
        block_rows = BLOCK_ROWS if n_folds == 1 else FOLD_BLOCK_ROWS

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group, table in _iter_group_tables(batches, block_rows):
                for fold_index, key in enumerate(keys_by_group[group]):
                    keyed_block = key, builders[key](table)
                    yield pa.record_batch(
                        {"place": [fold_index], "block": [pickle.dumps(keyed_block)]}
                    )

        self._spark = rows.sparkSession
        enable_checkpoints(self._spark)
        blocks_rdd = rows.mapInArrow(build_blocks, "place bigint, block binary").rdd
        if n_folds > 1:
            blocks_rdd = _repartition_by_fold(blocks_rdd, n_folds)
        self._level = (
            _DESERIALIZED_STORAGE_LEVEL if compact else _SERIALIZED_STORAGE_LEVEL
        )
        self._blocks = blocks_rdd.values().map(pickle.loads).persist(self._level)
        self._n_partitions = blocks_rdd.getNumPartitions()
        self._n_answering = min(
            self._n_partitions, math.ceil(self._n_partitions / n_folds) + 1
        )
        self._outdated: list[RDD] = []
        self._checkpoint: str | None = None
        self._n_updates = 0
        self._numbers = {group: group_id for group_id, group in enumerate(builders)}
        self._shuffled: RDD | None = None
        self._n_shuffled = 0

    def total(self, stats_fn: Callable, group_args: Mapping, n_values: int) -> dict:
        """Sum ``stats_fn(block, group_args[group])`` over each group's blocks in one Spark job.

        ``n_values`` is the total number of values across all results. If the partial sums are too
        large to collect from every contributing partition, they are reduced on the executors first.
        """
        partials = self._partial_sums(stats_fn, group_args)
        if 8 * n_values * self._n_answering > DIRECT_RESULT_BYTES:
            sums = _reduce_on_executors(
                partials, len(group_args) + n_values // VALUES_PER_CHUNK
            )
        else:
            sums = _sum_by_key(partials.collect())
        self._release_outdated()
        return sums

    def conclude(
        self, stats_fn: Callable, group_args: Mapping, finalise_fn: Callable
    ) -> dict:
        """Aggregate as in :meth:`total`, but keep the sums on the executors and collect only
        ``finalise_fn(group, sums)``, where ``sums`` lists the group's sums since the last update.

        Earlier sums are re-read from their shuffle files, so tasks remain stateless.
        """
        group_ids = self._numbers
        current_step = self._n_shuffled
        requested = {group_ids[group]: group for group in group_args}

        def finalise_partition(partials: Iterable[tuple]) -> Iterator[tuple]:
            _tune_worker_memory()
            sums = _sum_by_key(
                ((k, step), partial)
                for k, (step, partial) in partials
                if k in requested
            )
            sums_by_group = defaultdict(list)
            for group_id, step in sorted(sums):
                sums_by_group[requested[group_id]].append(sums[group_id, step])
            return (
                (group, finalise_fn(group, group_sums))
                for group, group_sums in sums_by_group.items()
            )

        n_tasks = min(len(group_ids), self._n_partitions)
        latest = self._partial_sums(stats_fn, group_args).map(
            lambda kv: (group_ids[kv[0]], (current_step, kv[1]))
        )
        shuffled = latest.partitionBy(n_tasks)
        if current_step:
            shuffled = self._shuffled.union(shuffled).partitionBy(n_tasks)
        self._shuffled, self._n_shuffled = shuffled, current_step + 1
        results = dict(shuffled.mapPartitions(finalise_partition).collect())
        self._release_outdated()
        return results

    def update(self, update_fn: Callable, group_args: Mapping) -> None:
        """Lazily apply ``update_fn(block, group_args[group])`` to each requested group's blocks."""

        def update_block(keyed_block: tuple) -> tuple:
            _tune_worker_memory()
            group, block = keyed_block
            if group in group_args:
                update_fn(block, group_args[group])
            return keyed_block

        self._release_shuffled()
        self._outdated.append(self._blocks)
        self._blocks = self._blocks.map(update_block).persist(self._level)
        self._n_updates += 1
        if self._n_updates % CHECKPOINT_INTERVAL == 0:
            self._blocks.checkpoint()

    def close(self) -> None:
        """Unpersist the cached blocks and delete their checkpoint."""
        self._release_shuffled()
        for blocks in (*self._outdated, self._blocks):
            blocks.unpersist()
        self._replace_checkpoint(None)

    def _partial_sums(self, stats_fn: Callable, group_args: Mapping) -> RDD:
        def sum_partition(blocks: Iterable[tuple]) -> Iterable[tuple]:
            _tune_worker_memory()
            requested = (
                (group, block) for group, block in blocks if group in group_args
            )
            return _sum_by_key(
                (group, stats_fn(block, group_args[group]))
                for group, block in requested
            ).items()

        return self._blocks.mapPartitions(sum_partition)

    def _release_shuffled(self) -> None:
        if self._n_shuffled:
            self._shuffled.cleanShuffleDependencies()
        self._shuffled, self._n_shuffled = None, 0

    def _release_outdated(self) -> None:
        if self._outdated and self._blocks.isCheckpointed():
            self._replace_checkpoint(self._blocks.getCheckpointFile())
        while self._outdated:
            self._outdated.pop().unpersist()

    def _replace_checkpoint(self, new_path: str | None) -> None:
        if self._checkpoint:
            files.discard_scratch(self._spark, self._checkpoint)
        self._checkpoint = new_path


Blocks = LocalBlocks | DistributedBlocks


class BlockSource(NamedTuple):
    """A reusable factory that builds blocks from distributed or task-local rows."""

    rows: DataFrame | pa.Table
    # Whether the rows are a subset of a table's groups, where the group count grows with the table.
    grouped: bool = False

    @property
    def on_cluster(self) -> bool:
        """Whether the rows are distributed, so that each aggregation runs as a Spark job."""
        return isinstance(self.rows, DataFrame)

    def __call__(self, builders: BlockBuilders, *, compact: bool = False) -> Blocks:
        if self.on_cluster:
            return DistributedBlocks(self.rows, builders, compact)
        return LocalBlocks(self.rows, builders)


@functools.cache
def _tune_worker_memory() -> None:
    """Reduce per-task worker overhead. Workers run garbage collection after every task, so freezing
    library objects halves the runtime of a small job. Allocating and freeing one large array makes
    the allocator reuse memory for smaller ones instead of requesting new pages from the OS.
    """
    _enable_tcp_nodelay()
    gc.freeze()
    np.empty(_LARGE_ARRAY_BYTES, np.uint8)


def _enable_tcp_nodelay() -> None:
    """Disable Nagle's algorithm on this process's sockets. It delays the end of a response until
    the rest is acknowledged, which for a few histograms takes 40 ms, longer than the job itself.
    """
    for obj in gc.get_objects():
        if type(obj) is socket.socket:
            # Closed and non-TCP sockets do not support this option.
            with suppress(OSError):
                obj.setsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY, 1)


def _sum_by_key(
    pairs: Iterable[tuple[Hashable, np.ndarray]],
) -> dict[Hashable, np.ndarray]:
    sums = {}
    for key, value in pairs:
        sums[key] = sums[key] + value if key in sums else value
    return sums


def _repartition_by_fold(blocks_rdd: RDD, n_folds: int) -> RDD:
    """Repartition blocks evenly, ordered by fold index. Each task then covers only a few folds,
    which reduces the number of partial sums to transfer and merge on each pass."""

    def assign_partition(index: int, blocks: Iterable[tuple]) -> Iterator[tuple]:
        return (
            ((fold_index * n_partitions + index) // n_folds, block)
            for fold_index, block in blocks
        )

    n_partitions = blocks_rdd.getNumPartitions()
    return blocks_rdd.mapPartitionsWithIndex(assign_partition).partitionBy(
        n_partitions, int
    )


def _reduce_on_executors(partials: RDD, n_chunks: int) -> dict[Hashable, np.ndarray]:
    """Sum arrays by group, in chunks so that even a single group is reduced across many tasks.
    Adjacent partitions are reduced first, so no task fetches a chunk from every partition.
    """

    def split_into_chunks(index: int, sums: Iterable[tuple]) -> Iterator[tuple]:
        for group, values in sums:
            for start in range(0, values.size, chunk_size):
                chunk = values.ravel()[start : start + chunk_size]
                yield ((group, values.shape, start), index // fan_in), chunk

    n_partitions = partials.getNumPartitions()
    fan_in = FAN_IN
    chunk_size = VALUES_PER_CHUNK
    n_sums = n_chunks * math.ceil(n_partitions / fan_in)
    chunks = partials.mapPartitionsWithIndex(split_into_chunks)
    chunks = chunks.reduceByKey(operator.add, min(n_partitions, n_sums))
    chunks = chunks.map(lambda kv: (kv[0][0], kv[1]))
    if n_partitions > fan_in:
        chunks = chunks.reduceByKey(operator.add, min(n_partitions, n_chunks))
    sums = {}
    for (group, shape, start), chunk in chunks.collect():
        if group not in sums:
            sums[group] = np.empty(shape)
        sums[group].ravel()[start : start + len(chunk)] = chunk
    return sums


def _iter_group_tables(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[tuple[Hashable, pa.Table]]:
    """Split a partition into single-group tables of about ``n_rows`` rows each."""
    for group, runs in itertools.groupby(
        _iter_group_runs(batches), operator.itemgetter(0)
    ):
        buffer = []
        for _, run in runs:
            buffer.append(run)
            if sum(map(len, buffer)) >= n_rows:
                yield group, pa.Table.from_batches(buffer)
                buffer = []
        if buffer:
            yield group, pa.Table.from_batches(buffer)


def _iter_group_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Hashable, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch[GROUP])
        bounds = itertools.pairwise([0, *runs.run_ends.to_pylist()])
        for group, (start, end) in zip(runs.values.to_pylist(), bounds, strict=True):
            yield group, batch.take(np.arange(start, end))
