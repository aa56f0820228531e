"""Tweedie unit deviances: normal (power 0), Poisson (1), compound, gamma (2) and other powers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, log, sqrt, when

from pedalcast.functions.values import finite_or_null

DEFAULT_POWER = 1.5


def validate_power(power: float) -> None:
    """Raise ``ValueError`` if no Tweedie distribution exists for ``power``."""
    if not math.isfinite(power) or 0 < power < 1:
        raise ValueError(
            f"the Tweedie power must be at most 0 or at least 1, got {power}"
        )


def in_domain(
    actual: Column, predicted: Column, power: float = DEFAULT_POWER
) -> Column:
    """Return whether the deviance is defined for these values. The result is never null."""
    validate_power(power)
    is_defined = (
        finite_or_null(actual).isNotNull() & finite_or_null(predicted).isNotNull()
    )
    if power != 0:
        is_defined &= predicted > 0
    if power >= 1:
        is_defined &= actual > 0 if power >= 2 else actual >= 0
    return is_defined


def unit_deviance(
    actual: Column, predicted: Column, power: float = DEFAULT_POWER
) -> Column:
    """Compute the per-row deviance, assuming the values satisfy :func:`in_domain`."""
    validate_power(power)
    y, mu = actual.cast("double"), predicted
    if power == 0:
        return F.pow(y - mu, 2)
    if power == 1:
        return 2 * (when(y > 0, y * log(y / mu)).otherwise(0.0) - y + mu)
    if power == 1.5:
        return 4 * F.pow(sqrt(y) - sqrt(mu), 2) / sqrt(mu)
    if power == 2:
        return 2 * (log(mu / y) + y / mu - 1)
    return 2 * (
        F.pow(greatest(y, lit(0.0)), 2 - power) / ((1 - power) * (2 - power))
        - y * F.pow(mu, 1 - power) / (1 - power)
        + F.pow(mu, 2 - power) / (2 - power)
    )
