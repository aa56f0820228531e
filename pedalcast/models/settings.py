"""Model hyperparameters, their JSON serialisation, and the search spaces used for tuning."""

import itertools
import json
import math
from dataclasses import asdict, dataclass, fields
from numbers import Real
from typing import Self

import numpy as np

from pedalcast.errors import SettingsError

KEY_PREFIX = "model__"

# Candidate values for each hyperparameter.
GLM_SEARCH_SPACE = {
    "alpha": (0.0001, 0.001, 0.01, 0.1, 1.0),
    "l1_ratio": (0.25, 0.5, 0.75, 1.0),
}
TREE_SEARCH_SPACE = {
    "learning_rate": (0.01, 0.02, 0.03, 0.05, 0.1),
    "n_estimators": (300, 500, 800, 1200),
    "num_leaves": (15, 31, 63, 127),
    "min_child_weight": (0.001, 0.01, 0.1, 1.0),
}
N_TREE_SEARCH_SAMPLES = 20


@dataclass(frozen=True)
class Settings:
    """Base class for numeric hyperparameters, validated on construction."""

    def __post_init__(self) -> None:
        for setting in fields(self):
            value = getattr(self, setting.name)
            is_number = isinstance(value, Real) and not isinstance(value, bool)
            if not (
                is_number and math.isfinite(value) and setting.type(value) == value
            ):
                expected = (
                    "a whole number" if setting.type is int else "a finite number"
                )
                raise SettingsError(f"{setting.name} must be {expected}, got {value!r}")
            object.__setattr__(self, setting.name, setting.type(value))

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Parse settings from JSON. Missing keys use their defaults; unknown keys are rejected."""
        try:
            data = json.loads(text)
        except ValueError as error:
            raise SettingsError(f"the settings are not valid JSON: {error}") from error
        if not isinstance(data, dict):
            raise SettingsError("the settings must be a JSON object")
        if unknown_keys := data.keys() - cls().to_dict().keys():
            raise SettingsError(f"unknown settings: {', '.join(sorted(unknown_keys))}")
        return cls(
            **{key.removeprefix(KEY_PREFIX): value for key, value in data.items()}
        )

    def to_dict(self) -> dict[str, float]:
        """Return the settings with the prefixed keys used in saved files."""
        return {KEY_PREFIX + name: value for name, value in asdict(self).items()}

    def to_json(self) -> str:
        """Serialise to single-line JSON with sorted keys."""
        return json.dumps(self.to_dict(), sort_keys=True)

    @classmethod
    def grid(cls, search_space: dict[str, tuple]) -> tuple[Self, ...]:
        """Return every combination, with the alphabetically last setting varying fastest."""
        names = sorted(search_space)
        combinations = itertools.product(*[search_space[name] for name in names])
        return tuple(
            cls(**dict(zip(names, values, strict=True))) for values in combinations
        )

    @classmethod
    def draw(
        cls, search_space: dict[str, tuple], n: int, seed: int
    ) -> tuple[Self, ...]:
        """Sample ``n`` combinations uniformly without replacement."""
        grid = cls.grid(search_space)
        return tuple(
            grid[k] for k in np.random.RandomState(seed).permutation(len(grid))[:n]
        )


@dataclass(frozen=True)
class GlmSettings(Settings):
    """Elastic-net regularisation strength and L1 mixing ratio."""

    alpha: float = 0.0
    l1_ratio: float = 0.0

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.alpha < 0 or not 0 <= self.l1_ratio <= 1:
            raise SettingsError(
                f"alpha must be at least 0 and l1_ratio from 0 to 1, got {self}"
            )


@dataclass(frozen=True)
class TreeSettings(Settings):
    """Learning rate, number of trees, leaves per tree, and minimum Hessian sum per leaf."""

    learning_rate: float = 0.1
    n_estimators: int = 100
    num_leaves: int = 31
    min_child_weight: float = 0.001

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.learning_rate <= 0 or self.num_leaves < 1:
            raise SettingsError(
                f"learning_rate and num_leaves must be positive, got {self}"
            )
        if self.n_estimators < 0 or self.min_child_weight < 0:
            raise SettingsError(
                f"n_estimators and min_child_weight cannot be negative, got {self}"
            )
