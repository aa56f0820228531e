"""Tweedie loss with a log link, computed on the NumPy arrays of one block of rows.

A *score* is the logarithm of a prediction. For powers from 1 to 2, the loss is convex in the score.
"""

import numpy as np


def validate_fit_power(power: float) -> None:
    """Reject Tweedie powers whose distributions are unsuitable for counts that may be zero."""
    if not 1 <= power < 2:
        raise ValueError(
            f"models need a Tweedie power of at least 1 and below 2, got {power}"
        )


def gradient_and_hessian(
    y: np.ndarray, score: np.ndarray, power: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second derivatives of half the deviance with respect to the score."""
    y_term = y * np.exp((1 - power) * score)
    mu_term = np.exp((2 - power) * score)
    return mu_term - y_term, (2 - power) * mu_term + (power - 1) * y_term


def deviance(y: np.ndarray, score: np.ndarray, power: float) -> np.ndarray:
    """Return the unit deviance of each row."""
    if power == 1:
        return 2 * (y * (np.log(np.where(y > 0, y, 1)) - score - 1) + np.exp(score))
    y_term = y * np.exp((1 - power) * score)
    mu_term = np.exp((2 - power) * score)
    saturated_term = y ** (2 - power)
    return np.maximum(
        2
        * (
            (y_term - saturated_term) / (power - 1)
            + (mu_term - saturated_term) / (2 - power)
        ),
        0,
    )


def summed_deviance_and_derivatives(
    y: np.ndarray, scores: np.ndarray, power: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the summed :func:`deviance` and :func:`gradient_and_hessian` per row of ``scores``.
    They share exponential terms, and the deviance is linear in those, so it uses their sums.
    """
    if power == 1:
        return deviance(y, scores, power).sum(axis=1), *gradient_and_hessian(
            y, scores, power
        )
    mu_term = np.exp((2 - power) * scores)
    y_term = y / mu_term if power == 1.5 else y * np.exp((1 - power) * scores)
    saturated_sum = (y ** (2 - power)).sum()
    half_deviance = (y_term.sum(axis=1) - saturated_sum) / (power - 1) + (
        mu_term.sum(axis=1) - saturated_sum
    ) / (2 - power)
    gradient = np.subtract(mu_term, y_term, out=mu_term)
    y_term += (2 - power) * gradient
    return np.maximum(2 * half_deviance, 0), gradient, y_term
