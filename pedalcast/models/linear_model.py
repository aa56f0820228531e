"""A log-linear demand model. Scoring and explaining it are plain column expressions."""

import functools
import operator
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    lit,
    try_element_at,
    when,
    zeroifnull,
)

from pedalcast.features.encoding import LOW_CARDINALITY_THRESHOLD, Term
from pedalcast.features.spec import Feature
from pedalcast.functions.values import constant
from pedalcast.models.base import DONOR_PREFIX, DemandModel, grid_value, input_value
from pedalcast.runtime import with_columns_evaluated_once

INTERCEPT = "intercept"


class LinearModel(DemandModel):
    """Predicts ``exp(intercept + sum(coefficient * term))``."""

    def __init__(
        self, intercept: float, terms: Sequence[Term], coefficients: Sequence[float]
    ):
        self.intercept = intercept
        self.terms = list(terms)
        self.coefficients = list(coefficients)

    def prediction(self, frame: DataFrame) -> Column:
        return exp(
            self._score(self._effects(functools.partial(input_value, frame)).values())
        )

    def with_swaps(self, frame: DataFrame, inputs: Sequence[str]) -> DataFrame:
        staged, own = self._with_effects(frame)
        staged, donated = self._with_effects(staged, DONOR_PREFIX)
        score = col("_score")
        swapped = [score + (donated[k] - own[k]) if k in own else score for k in inputs]
        predictions = array(*map(exp, [score, *swapped]))
        return staged.select(*frame.columns, predictions.alias("predictions"))

    def mean_response(self, rows: DataFrame, grid: DataFrame) -> DataFrame:
        """An input multiplies the prediction by a factor of its own, so one mean per input,
        taken without that factor, gives its whole curve."""
        staged, own = self._with_effects(rows)
        score = col("_score")
        means = [
            avg(exp(score)),
            *[avg(exp(score - effect)) for effect in own.values()],
        ]
        overall, *without = staged.agg(*means).first()
        responses = [
            when(col("feature") == name, lit(mean) * exp(effect))
            for (name, effect), mean in zip(
                self._effects(grid_value).items(), without, strict=True
            )
        ]
        unaffected = lit(overall).cast("double")
        return grid.withColumn("mean_prediction", coalesce(*responses, unaffected))

    def to_dict(self) -> dict:
        terms = [asdict(term) for term in self.terms]
        return {
            INTERCEPT: self.intercept,
            "terms": terms,
            "coefficients": self.coefficients,
        }

    @classmethod
    def from_dict(cls, saved: dict) -> Self:
        return cls(
            saved[INTERCEPT],
            [*map(Term.from_dict, saved["terms"])],
            saved["coefficients"],
        )

    def _effects(self, value_of: Callable[[Feature], Column]) -> dict[str, Column]:
        """What each input that has any effect adds to the logarithm of the prediction."""
        by_input = defaultdict(list)
        for term, coefficient in zip(self.terms, self.coefficients, strict=True):
            if coefficient:
                by_input[term.feature.source].append((term, coefficient))
        return {
            name: _input_contribution(own, value_of(own[0][0].feature))
            for name, own in by_input.items()
        }

    def _with_effects(
        self, frame: DataFrame, prefix: str = ""
    ) -> tuple[DataFrame, dict[str, Column]]:
        effects = self._effects(functools.partial(input_value, frame, prefix=prefix))
        names = {
            source: f"{prefix}_effect_{place}" for place, source in enumerate(effects)
        }
        staged = with_columns_evaluated_once(
            frame, {names[source]: effects[source] for source in effects}
        )
        columns = {source: col(name) for source, name in names.items()}
        return (
            staged.withColumn(f"{prefix}_score", self._score(columns.values())),
            columns,
        )

    def _score(self, effects: Iterable[Column]) -> Column:
        return functools.reduce(operator.add, effects, lit(self.intercept))


def _input_contribution(
    weighted: Sequence[tuple[Term, float]], value: Column
) -> Column:
    """The sum of one input's terms. Many indicators become one lookup of the row's level."""
    if len(weighted) <= LOW_CARDINALITY_THRESHOLD or any(
        term.feature.level is None for term, _ in weighted
    ):
        return functools.reduce(
            operator.add, [b * term.of(value) for term, b in weighted]
        )
    known = [(term, b / term.spread) for term, b in weighted if term.fill is not None]
    steps = constant(
        {term.feature.level: b for term, b in known}, "map<string, double>"
    )
    if_missing = sum(b * t.fill for t, b in known)
    offset = sum(b * t.center for t, b in known)
    if_present = zeroifnull(try_element_at(steps, value.cast("string")))
    return when(value.isNull(), if_missing).otherwise(if_present) - offset
