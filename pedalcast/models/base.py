"""Common interface for demand models, whether newly fitted or loaded from storage."""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pedalcast.features.spec import Feature
from pedalcast.functions.values import column
from pedalcast.sources import files

PREDICTED = "predicted"
DONOR_PREFIX = "_donated_"


class DemandModel(ABC):
    """Base demand model. Absent input columns count as missing values; predictions are never null."""

    def transform(self, frame: DataFrame) -> DataFrame:
        """Add the ``predicted`` column to a preprocessed batch or streaming DataFrame."""
        return frame.withColumn(PREDICTED, self.prediction(frame))

    @abstractmethod
    def prediction(self, frame: DataFrame) -> Column:
        """Return the expected count for each row of ``frame``."""

    @abstractmethod
    def with_swaps(self, frame: DataFrame, inputs: Sequence[str]) -> DataFrame:
        """Add ``predictions``: the baseline prediction, followed by one per input with that input
        replaced by its donor column (prefixed with ``DONOR_PREFIX``)."""

    @abstractmethod
    def mean_response(self, rows: DataFrame, grid: DataFrame) -> DataFrame:
        """Add ``mean_prediction`` to a small partial dependence grid (``feature``, ``point_no``,
        ``x``, ``level``): the mean over ``rows`` with ``feature`` fixed at the grid value.
        """

    @abstractmethod
    def to_dict(self) -> dict:
        """Serialise the model to a JSON-compatible dictionary."""

    @classmethod
    @abstractmethod
    def from_dict(cls, data: dict) -> Self:
        """Deserialise a model from the output of :meth:`to_dict`."""

    def to_json(self) -> str:
        """Serialise the model to a single-line JSON string."""
        return json.dumps(self.to_dict())

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialise a model from the output of :meth:`to_json`."""
        return cls.from_dict(json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        files.write_bytes(spark, path, self.to_json().encode())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls.from_json(files.read_text(spark, path))


def input_value(frame: DataFrame, feature: Feature, prefix: str = "") -> Column:
    """Return the source column of ``feature``, or a null literal if it is absent from ``frame``."""
    name = prefix + feature.source
    return column(name) if name in frame.columns else lit(None)


def grid_value(feature: Feature) -> Column:
    """Return the partial dependence grid column that replaces the source column of ``feature``."""
    return col("x" if feature.level is None else "level")
