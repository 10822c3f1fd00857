"""Exact binomial tail probabilities and confidence bounds, with no normal approximation."""

import math


def binomial_cdf(k: int, n: int, p: float) -> float:
    """Return ``P(X <= k)`` for ``n`` independent trials with success probability ``p``."""
    if k < 0 or (p >= 1 and k < n):
        return 0.0
    if k >= n or p <= 0:
        return 1.0
    if k > n * p:
        return 1 - binomial_cdf(n - k - 1, n, 1 - p)

    # Terms decrease monotonically below the mean, so sum downward from k until they are negligible.
    total = term = 1.0
    for i in range(k, 0, -1):
        term *= i * (1 - p) / ((n - i + 1) * p)
        if total + term == total:
            break
        total += term
    log_comb = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    return total * math.exp(log_comb + k * math.log(p) + (n - k) * math.log1p(-p))


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound at confidence level ``1 - alpha``."""
    low, high = 0.0, 1.0
    while low < (mid := (low + high) / 2) < high:
        if binomial_cdf(successes, trials, mid) > alpha:
            low = mid
        else:
            high = mid
    return high
