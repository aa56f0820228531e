"""Interface for training algorithms that Spark runs across many groups and folds."""

import itertools
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame

from pedalcast.features.spec import DesignSpec, FeatureSpec
from pedalcast.functions.tweedie import DEFAULT_POWER
from pedalcast.models.blocks import GROUP, BlockSource, FitProblem
from pedalcast.models.loss import validate_fit_power
from pedalcast.models.settings import Settings
from pedalcast.operators.splits import FOLD_COLUMN

# Maximum number of rows fitted locally in one task (70 MB, half a typical partition).
MAX_LOCAL_FIT_ROWS = 500_000
# Maximum number of state values across all models fitted in one batch (240 MB).
FIT_BATCH_SIZE = 30_000_000


@dataclass(frozen=True)
class Learner(ABC):
    """A training algorithm and its candidate hyperparameter settings, numbered from 1.

    Groups with at most ``task_rows`` rows are fitted locally in tasks. An ungrouped table is fitted
    that way only if it has at most ``replicate_rows`` rows; it is then replicated to tasks that
    each fit a subset of the models.
    If ``keep_progress`` is false, retained models are evaluated only at the start and end of training.
    """

    candidates: tuple[Settings, ...]
    power: float = DEFAULT_POWER
    spec: FeatureSpec = field(default_factory=FeatureSpec)
    keep_models: bool = False
    task_rows: int = MAX_LOCAL_FIT_ROWS
    replicate_rows: int = 0
    keep_progress: bool = field(default=True, kw_only=True)

    result_columns: ClassVar[str]
    # Whether training scans the data often enough to justify a shuffle into balanced partitions.
    many_passes: ClassVar[bool] = False

    def __post_init__(self) -> None:
        validate_fit_power(self.power)
        if not self.candidates:
            raise ValueError("at least one candidate is needed")

    @property
    def numbered(self) -> dict[int, Settings]:
        """The candidates keyed by their 1-based ID."""
        return dict(enumerate(self.candidates, 1))

    @property
    def options(self) -> dict:
        """Candidate-independent options, as keyword arguments for another learner of this type."""
        return {
            k: v
            for k, v in vars(self).items()
            if k not in ("candidates", "keep_models")
        }

    def portions(self) -> list[list[int]]:
        """Return the smallest candidate subsets that justify their own task, most expensive first."""
        return [list(self.numbered)]

    def waves(self, problems: Iterable[FitProblem]) -> Iterator[list[FitProblem]]:
        """Yield batches of problems whose combined state fits within ``FIT_BATCH_SIZE``. A problem
        that exceeds the limit on its own is split by candidate across batches."""
        batch, batch_size = [], 0
        for problem in itertools.chain.from_iterable(map(self._pieces, problems)):
            if batch and batch_size + self.state_size(problem) > FIT_BATCH_SIZE:
                yield batch
                batch, batch_size = [], 0
            batch.append(problem)
            batch_size += self.state_size(problem)
        if batch:
            yield batch

    def _pieces(self, problem: FitProblem) -> Iterator[FitProblem]:
        mid = len(problem.candidates) // 2
        if not mid or self.state_size(problem) <= FIT_BATCH_SIZE:
            yield problem
            return
        for subset in problem.candidates[:mid], problem.candidates[mid:]:
            yield from self._pieces(problem._replace(candidates=subset))

    @abstractmethod
    def design(self, df: DataFrame) -> DesignSpec:
        """Return the specification of the features this learner uses from ``df``."""

    @abstractmethod
    def state_size(self, problem: FitProblem) -> int:
        """Return the number of values held in a single process while fitting this problem."""

    @abstractmethod
    def fit(
        self, problems: Sequence[FitProblem], block_source: BlockSource
    ) -> Iterator[dict]:
        """Yield one :func:`build_fit_result` row per problem and candidate."""


def build_fit_result(
    problem: FitProblem,
    candidate: int,
    baseline_totals: Sequence[float],
    final_totals: Sequence[float],
) -> dict:
    """Build a result row from the baseline and final totals, each a triple of summed training
    deviance, summed holdout deviance and holdout row count. The baseline predicts the training mean.
    """
    n_train = problem.encoding.n_rows
    n_holdout = final_totals[2]
    return {
        GROUP: problem.group,
        FOLD_COLUMN: problem.fold,
        "candidate": candidate,
        "fit_deviance": final_totals[0] / n_train,
        "fit_baseline": baseline_totals[0] / n_train,
        "held_deviance": final_totals[1] / n_holdout if n_holdout else None,
        "held_baseline": baseline_totals[1] / n_holdout if n_holdout else None,
    }
