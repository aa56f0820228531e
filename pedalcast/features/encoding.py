"""Encode rows as numeric model features using a design spec and its fitted statistics."""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    concat,
    lit,
    nvl,
    struct,
    to_json,
    when,
)

from pedalcast.errors import DataValidationError
from pedalcast.features.spec import DesignSpec, Feature
from pedalcast.features.statistics import (
    assign_holdout_fold,
    compute_level_counts,
    compute_numeric_statistics,
)
from pedalcast.functions.values import ZERO_TOLERANCE, column, constant, snap_to_zero
from pedalcast.operators.splits import FOLD_COLUMN, filter_sample
from pedalcast.runtime import with_columns_evaluated_once
from pedalcast.schema import TRAIN, require_columns
from pedalcast.sources import files

# An input with more indicators than this is index-encoded instead of expanded to one-hot columns.
LOW_CARDINALITY_THRESHOLD = 16


@dataclass(frozen=True)
class Term:
    """A feature with its imputation value, scaling and, for trees, candidate split thresholds.
    ``fill`` is None if the training data had no values; the term is then always 0."""

    feature: Feature
    fill: float | None
    center: float = 0.0
    spread: float = 1.0
    cuts: tuple[float, ...] = ()

    def of(self, value: Column) -> Column:
        """Compute the imputed and scaled feature from its source column."""
        if self.fill is None:
            return lit(0.0)
        imputed = nvl(self.feature.of(value), lit(self.fill))
        needs_scaling = (self.center, self.spread) != (0, 1)
        return (imputed - self.center) / self.spread if needs_scaling else imputed

    @classmethod
    def from_dict(cls, data: dict) -> "Term":
        """Deserialise a term from the output of ``dataclasses.asdict``."""
        return cls(
            **data
            | {"feature": Feature(**data["feature"]), "cuts": tuple(data["cuts"])}
        )


@dataclass(frozen=True)
class Encoding:
    """The terms fitted on ``n_rows`` training rows, whose mean target is ``mean_target``."""

    terms: tuple[Term, ...]
    target: str
    n_rows: int
    mean_target: float

    @classmethod
    def fit(cls, split_df: DataFrame, design: DesignSpec) -> "Encoding":
        """Fit the encoding on the training rows of a split table."""
        train_df = assign_holdout_fold(filter_sample(split_df, TRAIN)).select(
            FOLD_COLUMN, *design.columns()
        )
        stats_rows = compute_encoding_statistics(train_df, design).collect()
        return cls.from_statistics(
            design, stats_rows[0]["statistics"] if stats_rows else "[]"
        )

    @classmethod
    def from_statistics(cls, design: DesignSpec, stats_json: str) -> "Encoding":
        """Build the encoding from one row of :func:`compute_encoding_statistics`."""
        entries = json.loads(stats_json)
        numeric_stats = {
            entry["feature"]: entry for entry in entries if "level" not in entry
        }
        target_stats = numeric_stats.get(design.target, {})
        if target_stats.get("n_missing") or target_stats.get("least", 0) < 0:
            raise DataValidationError(
                f"{design.target} must never be missing or negative in training"
            )
        terms = [
            _build_numeric_term(design, f, numeric_stats.get(f.name, {}))
            for f in design.numeric
        ]
        for name in design.categorical:
            level_counts = {
                entry["level"]: entry["n"]
                for entry in entries
                if entry["feature"] == name
            }
            terms += _build_indicator_terms(name, level_counts)
        return cls(
            tuple(terms),
            design.target,
            target_stats.get("n_present", 0),
            target_stats.get("mean", 0.0),
        )

    @property
    def names(self) -> list[str]:
        """The term names, in order."""
        return [term.feature.name for term in self.terms]

    @cached_property
    def coded_terms(self) -> list[Term]:
        """The indicator terms of the highest-cardinality input, if it exceeds the threshold. At
        most one is active per row, so model fitting reads its index from :meth:`codes`.
        """
        indicator_counts = Counter(
            t.feature.source for t in self.terms if t.feature.level is not None
        )
        source, n_terms = next(iter(indicator_counts.most_common(1)), (None, 0))
        return self._terms_of(source) if n_terms > LOW_CARDINALITY_THRESHOLD else []

    @cached_property
    def plain_terms(self) -> list[Term]:
        """The terms that are not index-encoded, which model fitting reads from :meth:`matrix`."""
        coded_sources = {term.feature.source for term in self.coded_terms}
        return [term for term in self.terms if term.feature.source not in coded_sources]

    def transform(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Add all terms as one array column. Separate columns could collide, since levels may
        differ only in case and Spark column names are case-insensitive."""
        require_columns(df, [term.feature.source for term in self.terms])
        numeric_terms = [term for term in self.terms if term.feature.level is None]
        term_cols = {
            f"_term_{i}": t.of(column(t.feature.source))
            for i, t in enumerate(numeric_terms)
        }
        categorical_sources = dict.fromkeys(
            term.feature.source for term in self.terms[len(numeric_terms) :]
        )
        numeric_array = array(*[snap_to_zero(col(name)) for name in term_cols])
        encoded = concat(numeric_array, *map(self._indicators, categorical_sources))
        return (
            with_columns_evaluated_once(df, term_cols)
            .withColumn(output_col, encoded)
            .drop(*term_cols)
        )

    def without(self, source: str) -> "Encoding":
        """Return a copy without the terms derived from ``source``."""
        return replace(
            self, terms=tuple(t for t in self.terms if t.feature.source != source)
        )

    def indicator_name(self, source: str) -> Column:
        """Return the name of each row's active indicator for ``source``, or null if it has none."""
        if not self._terms_of(source):
            return lit(None).cast("string")
        levels, level = self._levels_and_value(source)
        return when(array_contains(levels, level), concat(lit(f"{source}_"), level))

    def matrix(self, batch: pa.Table) -> np.ndarray:
        """Encode a ``DesignSpec.columns`` batch within a task, one matrix row per plain term."""
        matrix = np.zeros((len(self.plain_terms), batch.num_rows))
        for row, term in zip(matrix, self.plain_terms, strict=True):
            feature = term.feature
            if feature.level is None:
                values = batch[feature.name]
            else:
                values = pc.equal(batch[feature.source], feature.level).cast(
                    pa.float64()
                )
            if term.fill is not None:
                row[:] = (
                    values.fill_null(term.fill).to_numpy() - term.center
                ) / term.spread
            if not term.cuts:
                row[np.abs(row) < ZERO_TOLERANCE] = 0.0
        return matrix

    def codes(self, batch: pa.Table) -> np.ndarray:
        """Return the 1-based index of each batch row's active coded term, or 0 if it has none."""
        if not self.coded_terms:
            return np.zeros(batch.num_rows, np.uint8)
        values = batch[self.coded_terms[0].feature.source]
        levels = pa.array(
            [term.feature.level for term in self.coded_terms], values.type
        )
        imputed = values.fill_null(
            pa.scalar(_get_imputed_level(self.coded_terms), values.type)
        )
        return pc.index_in(imputed, levels).fill_null(-1).to_numpy() + 1

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoding as JSON so it can be applied to new data."""
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoding":
        """Load an encoding written by :meth:`save`."""
        data = files.read_json(spark, path)
        return cls(**data | {"terms": tuple(map(Term.from_dict, data["terms"]))})

    def _terms_of(self, source: str | None) -> list[Term]:
        return [term for term in self.terms if term.feature.source == source]

    def _levels_and_value(self, source: str) -> tuple[Column, Column]:
        terms = self._terms_of(source)
        levels = constant([term.feature.level for term in terms], "array<string>")
        return levels, nvl(
            column(source).cast("string"), lit(_get_imputed_level(terms))
        )

    def _indicators(self, source: str) -> Column:
        levels, value = self._levels_and_value(source)
        return F.transform(levels, lambda level: level.eqNullSafe(value).cast("double"))


def compute_encoding_statistics(
    df: DataFrame, design: DesignSpec, n_folds: int = 1, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and fold, with its encoding statistics as JSON in ``statistics``.

    ``df`` must have ``DesignSpec.columns`` and a fold column. Each output row has one entry per
    term, so its size is proportional to that of the model fitted from it.
    """
    keys = [*group_cols, FOLD_COLUMN]
    numeric_cols = [design.target, *[feature.name for feature in design.numeric]]
    numeric_stats_df = compute_numeric_statistics(
        df, numeric_cols, n_folds, group_cols, design.binning
    )
    level_counts_df = compute_level_counts(df, design.categorical, n_folds, group_cols)
    entries_df = numeric_stats_df.unionByName(level_counts_df, allowMissingColumns=True)
    entry = struct(*[name for name in entries_df.columns if name not in keys])
    stats_json = to_json(collect_list(entry), {"ignoreNullFields": "true"})
    return entries_df.groupBy(*keys).agg(stats_json.alias("statistics"))


def _build_numeric_term(design: DesignSpec, feature: Feature, stats: dict) -> Term:
    if "median" not in stats:
        return Term(feature, None)
    scaling = (stats["mean"], stats["scale"]) if design.standardise else ()
    return Term(feature, stats["median"], *scaling, cuts=tuple(stats.get("cuts", ())))


def _get_imputed_level(indicators: Sequence[Term]) -> str | None:
    """Return the level used to impute nulls, or None if it is the reference level."""
    return next((term.feature.level for term in indicators if term.fill), None)


def _build_indicator_terms(source: str, level_counts: dict[str, int]) -> list[Term]:
    levels = sorted(level_counts)
    most_frequent = max(levels, key=level_counts.get, default=None)
    return [
        Term(
            Feature(source, level=level),
            fill=float(level == most_frequent),
            cuts=(0.5,),
        )
        for level in levels[1:]
    ]
