"""Fit a model for every combination of group, fold and candidate.

Spark first computes all encoding statistics and group sizes. Two execution strategies then run the
same algorithm and produce the same models:

* Distributed: an ungrouped table or a large group stays partitioned across the executors, and each
  fitting step is a Spark job that aggregates over its blocks.
* Task-local: a group with at most the learner's ``task_rows`` rows is shuffled to tasks that each
  fit a subset of its models locally. There may be any number of such groups. An ungrouped table
  uses this strategy only if the learner opts in with ``replicate_rows``.

Both strategies fit models in batches to bound the state held in a single process.
"""

import functools
import itertools
import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pedalcast.errors import FitError
from pedalcast.features.encoding import Encoding, compute_encoding_statistics
from pedalcast.features.spec import DesignSpec
from pedalcast.features.statistics import assign_holdout_fold
from pedalcast.models.blocks import GROUP, BlockSource, FitProblem
from pedalcast.models.learner import Learner
from pedalcast.operators.skew import join_summary
from pedalcast.operators.splits import FOLD_COLUMN
from pedalcast.runtime import (
    collect_to_local_dataframe,
    materialise,
    ship_package,
    spread,
    staged,
)
from pedalcast.schema import require_columns

GROUP_BATCH_SIZE = 64
TASKS_PER_CORE = 2
PARTITIONS_PER_CORE = 8
# Each row counts once per fold and candidate subset fitted on it.
ROWS_PER_PARTITION = 2_000_000
# Below this, task startup overhead exceeds the run time of a single pass.
MIN_ROWS_PER_TASK = 100_000
# Maximum number of binned rows a task streams in one pass (500 MB).
MAX_ROWS_PER_TASK = 25_000_000

_RESULT_SCHEMA = """fold int, candidate int, n_fit bigint, n_held bigint, fit_deviance double,
    held_deviance double, fit_baseline double, held_baseline double, model string"""


def fit_models(
    df: DataFrame,
    learner: Learner,
    *,
    n_folds: int = 1,
    by: str | None = None,
    choices: DataFrame | None = None,
) -> DataFrame:
    """Fit models and return one row per group, fold and candidate, with row counts, mean training
    and holdout deviances for the model and the baseline, and learner-specific columns.

    The model for fold ``k`` is trained on rows whose ``fold`` is not ``k``. If those rows have no
    positive target, no model is fitted and only the counts are populated. ``choices`` (columns
    ``by`` and ``candidate``) restricts each group to its selected candidate; groups missing from
    it get no candidate.
    """
    ship_package(df.sparkSession)
    require_columns(df, [FOLD_COLUMN, by] if by else [FOLD_COLUMN])
    design = learner.design(df)
    group_col = col(by) if by else lit(0)
    with staged(
        df.select(group_col.alias(GROUP), FOLD_COLUMN, *design.columns())
    ) as input_df:
        statistics_df = compute_encoding_statistics(input_df, design, n_folds, [GROUP])
        requests_df = _compute_fold_sizes(input_df, n_folds, by).join(
            statistics_df, [GROUP, FOLD_COLUMN], "left"
        )
        if choices is None:
            requests_df = requests_df.withColumn(
                "candidates", lit(list(learner.numbered))
            )
        else:
            requests_df = requests_df.join(
                choices.select(group_col.alias(GROUP), "candidate"), GROUP, "left"
            )
            requests_df = requests_df.withColumn("candidates", array("candidate")).drop(
                "candidate"
            )
        dispatcher = _FitDispatcher(
            input_df, learner, design, n_folds, grouped=by is not None
        )
        if by is None:
            return dispatcher.fit_whole_table(requests_df).drop(GROUP)
        return dispatcher.fit_groups(materialise(requests_df)).withColumnRenamed(
            GROUP, by
        )


def fit_holdout(samples_df: DataFrame, learner: Learner) -> DataFrame:
    """Run :func:`fit_models` on the training split and evaluate on the validation split."""
    return require_successful_fits(fit_models(assign_holdout_fold(samples_df), learner))


def require_successful_fits(fits_df: DataFrame) -> DataFrame:
    """Raise ``FitError`` unless every fit of an ungrouped table produced a model."""
    if any(
        row["fit_deviance"] is None for row in fits_df.select("fit_deviance").collect()
    ):
        raise FitError("a model needs at least one training row with a positive count")
    return fits_df


def _compute_fold_sizes(input_df: DataFrame, n_folds: int, by: str | None) -> DataFrame:
    """Count total and holdout rows per group and fold. An ungrouped table returns one row per
    fold even when it is empty."""
    holdout_counts = array(
        *[count_if(col(FOLD_COLUMN) == fold) for fold in range(n_folds)]
    )
    counts = count("*").alias("size"), holdout_counts.alias("held")
    sizes_df = (
        input_df.groupBy(GROUP).agg(*counts)
        if by
        else input_df.agg(lit(0).alias(GROUP), *counts)
    )
    return sizes_df.select(
        GROUP, "size", posexplode("held").alias(FOLD_COLUMN, "n_held")
    )


@dataclass(frozen=True)
class _FitDispatcher:
    """Dispatches fit requests to task-local or distributed execution. Each request is a row with
    a group, its size, a fold, its encoding statistics and its candidates."""

    inputs: DataFrame
    learner: Learner
    design: DesignSpec
    n_folds: int
    grouped: bool

    def fit_whole_table(self, requests_df: DataFrame) -> DataFrame:
        requests_df = collect_to_local_dataframe(requests_df)
        requests = requests_df.collect()
        n_rows = requests[0]["size"] if requests else 0
        if 0 < n_rows <= self.learner.replicate_rows:
            return collect_to_local_dataframe(self._in_tasks(requests_df, 1, n_rows))
        workload = n_rows * self.n_folds * len(self.learner.candidates)
        n_tasks = min(self._cores, 1 + math.ceil(workload / MIN_ROWS_PER_TASK))
        if n_tasks < self._cores:
            return self._on_cluster(requests, self.inputs.repartition(n_tasks))
        if self.learner.many_passes:
            n_tasks *= math.ceil(workload / (n_tasks * MAX_ROWS_PER_TASK)) or 1
            return self._on_cluster(requests, self.inputs.repartition(n_tasks))
        return self._on_cluster(requests, spread(self.inputs))

    def fit_groups(self, requests_df: DataFrame) -> DataFrame:
        is_small = col("size") <= self.learner.task_rows
        groups_df = requests_df.where(col(FOLD_COLUMN) == 0).select(GROUP, "size")
        n_null_groups, n_small_groups, n_small_rows = groups_df.agg(
            count_if(col(GROUP).isNull()),
            count_if(is_small),
            zeroifnull(F.sum(when(is_small, col("size")))),
        ).first()
        if n_null_groups:
            raise FitError("rows without a group cannot be fitted by group")
        fit_dfs = [
            materialise(
                self._in_tasks(
                    requests_df.where(is_small), n_small_groups, n_small_rows
                )
            )
        ]
        for batch in itertools.batched(
            groups_df.where(~is_small).toLocalIterator(), GROUP_BATCH_SIZE
        ):
            group_sizes = dict(batch)
            requests = requests_df.where(col(GROUP).isin(*group_sizes)).collect()
            fit_dfs.append(
                materialise(self._on_cluster(requests, self._dealt(group_sizes)))
            )
        return functools.reduce(DataFrame.union, fit_dfs)

    def _in_tasks(
        self, requests_df: DataFrame, n_groups: int, n_rows: int
    ) -> DataFrame:
        """Fit each group locally in a task. Groups with a large share of the workload are
        replicated into shards that split the folds and candidates. The largest groups run first.
        """
        learner = self.learner
        design = self.design
        schema = self._schema
        work_units = list(itertools.product(learner.portions(), range(self.n_folds)))
        target_rows_per_task = n_rows / (TASKS_PER_CORE * self._cores)
        rows_per_shard = max(
            min(target_rows_per_task, ROWS_PER_PARTITION / len(work_units)), 1
        )
        n_shards = least(ceil(col("size") / rows_per_shard), lit(len(work_units)))

        def fit_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            *_, shard, stride = (part.as_py() for part in key)
            # The first shard also emits results for groups that have no candidate.
            candidates_by_fold = defaultdict(lambda: set() if shard else {None})
            for candidate_subset, fold in work_units[shard::stride]:
                candidates_by_fold[fold].update(candidate_subset)
            is_request = pc.is_valid(table["_order"])
            requests = table.filter(is_request)["_order"].to_pylist()
            for request in requests:
                request["candidates"] = [
                    k
                    for k in request["candidates"]
                    if k in candidates_by_fold[request[FOLD_COLUMN]]
                ]
            block_source = BlockSource(table.filter(pc.invert(is_request)))
            return _run_fit_requests(requests, learner, design, block_source, schema)

        sizes_df = requests_df.where(col(FOLD_COLUMN) == 0).select(GROUP, "size")
        data_df = join_summary(self.inputs, sizes_df, [GROUP], n_keys=n_groups)
        # Shuffle each request as an extra row in its group to avoid repeating it on every data row.
        request_rows_df = requests_df.select(GROUP, "size", struct("*").alias("_order"))
        n_partitions = max(
            min(2 * n_groups * len(work_units) - 1, PARTITIONS_PER_CORE * self._cores),
            math.ceil(n_rows * len(work_units) / ROWS_PER_PARTITION),
        )
        return (
            data_df.unionByName(request_rows_df, allowMissingColumns=True)
            .withColumn("_n_shares", n_shards)
            .withColumn("_share", explode(sequence(lit(0), col("_n_shares") - 1)))
            .repartitionByRange(max(n_partitions, 1), desc("size"), GROUP, "_share")
            .groupBy("size", GROUP, "_share", "_n_shares")
            .applyInArrow(fit_shard, schema)
        )

    def _on_cluster(self, requests: Iterable[Mapping], df: DataFrame) -> DataFrame:
        block_source = BlockSource(df, self.grouped)
        results = _run_fit_requests(
            requests, self.learner, self.design, block_source, self._schema
        )
        return df.sparkSession.createDataFrame(results, self._schema)

    def _dealt(self, group_sizes: Mapping[Hashable, int]) -> DataFrame:
        """Repartition the given groups' rows evenly, splitting large groups across partitions."""
        n_partitions = max(
            self._cores, sum(group_sizes.values()) * self.n_folds // ROWS_PER_PARTITION
        )
        return (
            self.inputs.where(col(GROUP).isin(*group_sizes))
            .repartitionByRange(n_partitions, GROUP, F.hash(*self.inputs.columns))
            .sortWithinPartitions(GROUP)
        )

    @functools.cached_property
    def _schema(self) -> StructType:
        result_schema = StructType.fromDDL(
            f"{_RESULT_SCHEMA}, {self.learner.result_columns}"
        )
        return StructType([self.inputs.schema[GROUP], *result_schema]).toNullable()

    @property
    def _cores(self) -> int:
        return self.inputs.sparkSession.sparkContext.defaultParallelism


def _run_fit_requests(
    requests: Iterable[Mapping],
    learner: Learner,
    design: DesignSpec,
    block_source: BlockSource,
    schema: StructType,
) -> pa.Table:
    """Return one result per request and candidate, with only counts if there is nothing to fit."""
    results, problems = {}, []
    for request in requests:
        group = request[GROUP]
        fold = request[FOLD_COLUMN]
        n_holdout = request["n_held"]
        for candidate_id in request["candidates"]:
            counts = {"n_fit": request["size"] - n_holdout, "n_held": n_holdout}
            results[group, fold, candidate_id] = {
                GROUP: group,
                FOLD_COLUMN: fold,
                "candidate": candidate_id,
            } | counts
        encoding = Encoding.from_statistics(design, request["statistics"] or "[]")
        if (
            candidates := tuple(filter(None, request["candidates"]))
        ) and encoding.mean_target:
            problems.append(FitProblem(group, fold, candidates, encoding))
    for batch in learner.waves(problems):
        for result in learner.fit(batch, block_source):
            results[result[GROUP], result[FOLD_COLUMN], result["candidate"]] |= result
    return pa.Table.from_pylist(list(results.values()), to_arrow_schema(schema))
