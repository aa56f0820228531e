"""Specifications of the model input columns and the features derived from them."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from pedalcast.functions.values import TRIG_FUNCTIONS, column, finite_or_null, wave
from pedalcast.schema import COUNT_COLUMN, numeric_columns, require_columns

# The length of each calendar cycle.
PERIODS = {"hour": 24, "month": 12, "day_of_week": 7}


@dataclass(frozen=True)
class Feature:
    """A feature derived from one column: its raw value, sine or cosine, or a one-hot indicator."""

    source: str
    wave: str | None = None
    period: float | None = None
    level: str | None = None

    @property
    def name(self) -> str:
        """Such as ``temperature``, ``hour_sin`` or ``holiday_No Holiday``."""
        suffix = self.wave or self.level
        return self.source if suffix is None else f"{self.source}_{suffix}"

    def of(self, value: Column) -> Column:
        """Compute the feature from its source column. Missing values yield null."""
        if self.level is not None:
            return (value.cast("string") == self.level).cast("double")
        numeric_value = finite_or_null(value.cast("double"))
        return (
            wave(numeric_value, self.period, self.wave) if self.wave else numeric_value
        )


@dataclass(frozen=True)
class Binning:
    """Binning configuration: at most ``max_bins`` bins per feature, regardless of row count."""

    max_bins: int = 255

    def __post_init__(self) -> None:
        if not 4 <= self.max_bins <= 255:
            raise ValueError(f"bins must number 4 to 255, got {self.max_bins}")


@dataclass(frozen=True)
class DesignSpec:
    """The target, features and preprocessing for one model type and table, before fitting."""

    target: str
    numeric: tuple[Feature, ...]
    categorical: tuple[str, ...]
    standardise: bool = False
    binning: Binning | None = None

    def columns(self) -> list[Column]:
        """Return the target and numeric features as doubles and categorical inputs as strings."""
        return [
            finite_or_null(column(self.target).cast("double")).alias(self.target),
            *[
                feature.of(column(feature.source)).alias(feature.name)
                for feature in self.numeric
            ],
            *[column(name).cast("string").alias(name) for name in self.categorical],
        ]


@dataclass(frozen=True)
class FeatureSpec:
    """Model input columns grouped by feature type. Inputs missing from a table are skipped rather
    than raising an error, so older tables can still be used for training."""

    target: str = COUNT_COLUMN
    numeric: tuple[str, ...] = (
        "dew_point_temp",
        "temperature",
        "humidity",
        "wind_speed",
        "visibility",
        "solar_radiation",
    )
    cyclical: Mapping[str, float] = field(default_factory=PERIODS.copy)
    categorical: tuple[str, ...] = ()
    binary: tuple[str, ...] = ("rain_binary", "snow_binary", "holiday")

    def inputs(self, df: DataFrame) -> list[str]:
        """Return the input columns present in ``df``."""
        configured_cols = (
            *self.numeric,
            *self.cyclical,
            *self.categorical,
            *self.binary,
        )
        return [name for name in configured_cols if name in df.columns]

    def model_frame(self, df: DataFrame) -> DataFrame:
        """Select only the input and target columns."""
        return df.select(*self.inputs(df), *require_columns(df, [self.target]))

    def linear_design(self, df: DataFrame) -> DesignSpec:
        """Build a design that standardises numeric features and one-hot encodes all flags."""
        return self._design(df, (), standardise=True)

    def tree_design(self, df: DataFrame, binning: Binning | None = None) -> DesignSpec:
        """Build a design that bins numeric features without scaling. Numeric flags stay numeric."""
        numeric_flags = tuple(
            name for name in self.binary if name in numeric_columns(df)
        )
        return self._design(df, numeric_flags, binning=binning or Binning())

    def waves(self) -> list[Feature]:
        """Return the sine and cosine features for each cyclical input."""
        periods = self.cyclical.items()
        return [
            Feature(name, trig_name, period)
            for name, period in periods
            for trig_name in TRIG_FUNCTIONS
        ]

    def _design(
        self, df: DataFrame, numeric_flags: tuple[str, ...], **options
    ) -> DesignSpec:
        require_columns(df, [self.target])
        available_cols = self.inputs(df)
        numeric = [*map(Feature, self.numeric + numeric_flags), *self.waves()]
        categorical = [
            name for name in self.categorical + self.binary if name not in numeric_flags
        ]
        return DesignSpec(
            self.target,
            tuple(feature for feature in numeric if feature.source in available_cols),
            tuple(name for name in categorical if name in available_cols),
            **options,
        )
