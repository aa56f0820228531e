"""Sine/cosine encoding of periodic columns, so that hour 23 is adjacent to hour 0."""

from collections.abc import Mapping, Sequence
from numbers import Real

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, raise_error, when

from pedalcast.functions.values import TRIG_FUNCTIONS, column, snap_to_zero, wave
from pedalcast.schema import require_columns, text_columns


class CyclicalEncoder(Estimator):
    """Adds ``<column>_sin`` and ``<column>_cos`` for each column, given its period.

    Fitting only validates the parameters against the input schema; it reads no rows.
    """

    def __init__(
        self,
        columns: Sequence[str],
        periods: Mapping[str, float],
        drop_original: bool = False,
    ):
        super().__init__()
        self.columns = list(columns)
        self.periods = dict(periods)
        self.drop_original = drop_original

    def _fit(self, dataset: DataFrame) -> "CyclicalEncoderModel":
        _validate_input_columns(dataset, self.columns)
        for name in self.columns:
            if name not in self.periods:
                raise KeyError(f"no period is given for {name!r}")
            period = self.periods[name]
            if not isinstance(period, Real):
                raise TypeError(
                    f"the period of {name!r} must be a number, got {period!r}"
                )
            if not period > 0:
                raise ValueError(
                    f"the period of {name!r} must be positive, got {period}"
                )
        periods = {name: self.periods[name] for name in self.columns}
        return CyclicalEncoderModel(periods, self.drop_original, dataset.columns)


class CyclicalEncoderModel(Model):
    """A fitted :class:`CyclicalEncoder`. Numeric strings are cast; other strings fail the job."""

    def __init__(
        self, periods: Mapping[str, float], drop_original: bool, inputs: Sequence[str]
    ):
        super().__init__()
        self.periods = dict(periods)
        self.dropped = list(periods) if drop_original else []
        self.inputs = list(inputs)

    def output_columns(self, inputs: Sequence[str] | None = None) -> list[str]:
        """Return the ordered output columns of ``transform`` for the given or fitted inputs."""
        inputs = self.inputs if inputs is None else inputs
        encoded_names = [
            f"{name}_{trig_name}"
            for name in self.periods
            for trig_name in TRIG_FUNCTIONS
        ]
        return [
            name
            for name in dict.fromkeys([*inputs, *encoded_names])
            if name not in self.dropped
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        _validate_input_columns(dataset, list(self.periods))
        encoded_cols = {
            f"{name}_{trig_name}": snap_to_zero(
                wave(_cast_to_numeric(dataset, name), period, trig_name)
            )
            for name, period in self.periods.items()
            for trig_name in TRIG_FUNCTIONS
        }
        return dataset.withColumns(encoded_cols).drop(*self.dropped)


def _validate_input_columns(dataset: DataFrame, columns: Sequence[str]) -> None:
    if not isinstance(dataset, DataFrame):
        raise TypeError(f"expected a Spark DataFrame, got {type(dataset).__name__}")
    require_columns(dataset, columns)


def _cast_to_numeric(dataset: DataFrame, name: str) -> Column:
    value = column(name)
    numeric_value = value.try_cast("double")
    if name not in text_columns(dataset):
        return numeric_value
    cast_error = raise_error(
        concat(lit(f"{name} holds text that is no number: "), value)
    )
    return when(value.isNotNull() & numeric_value.isNull(), cast_error).otherwise(
        numeric_value
    )
