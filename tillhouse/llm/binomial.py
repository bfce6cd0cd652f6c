"""Exact binomial tail probabilities and confidence bounds."""

import numpy as np


def binomial_cdf(events: int, trials: int, rate: float) -> float:
    """Return the probability of at most `events` events in `trials` independent trials. Requires `0 < rate < 1`."""
    if events >= trials:
        return 1.0
    counts = np.arange(events + 1)
    log_coefficients = np.concatenate(
        [[0.0], np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))]
    )
    return float(
        np.exp(
            np.logaddexp.reduce(
                log_coefficients
                + counts * np.log(rate)
                + (trials - counts) * np.log1p(-rate)
            )
        )
    )


def clopper_pearson_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the true rate at confidence level `1 - alpha`."""
    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (
            (low, middle)
            if binomial_cdf(events, trials, middle) <= alpha
            else (middle, high)
        )
    return high
