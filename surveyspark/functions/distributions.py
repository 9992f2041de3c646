"""Normal and Student t tail probabilities and quantiles.

These act on the handful of coefficients a fit returns, so they are plain
Python.  The t distribution goes through the regularised incomplete beta
function, evaluated by its continued fraction.
"""

from __future__ import annotations

import math
from functools import lru_cache
from statistics import NormalDist

_NORMAL = NormalDist()


def normal_two_sided_p(z: float) -> float:
    if z is None or math.isnan(z):
        return float("nan")
    return 2.0 * _NORMAL.cdf(-abs(z))


def _beta_fraction(a: float, b: float, x: float) -> float:
    """1 / (1 + d1 / (1 + d2 / ...)) of the incomplete beta function (DLMF 8.17.22).

    Evaluated from its last term back, with twice the terms until the value stays.
    """
    def term(k: int) -> float:
        m = k // 2
        top = -(a + m) * (a + b + m) if k % 2 else m * (b - m)
        return top * x / ((a + k - 1) * (a + k))

    value, terms = math.inf, 32
    while terms <= 1 << 20:
        last, value = value, 1.0
        for k in range(terms, 0, -1):
            value = 1.0 + term(k) / value
        if abs(value - last) <= 4e-16 * abs(value):
            break
        terms *= 2
    return 1.0 / value


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
        + a * math.log(x) + b * math.log1p(-x)
    )
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student t with ``df`` degrees of freedom."""
    if t is None or math.isnan(t) or df is None or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    x = df / (df + t * t)
    return regularized_beta(df / 2.0, 0.5, x)


def t_cdf(t: float, df: float) -> float:
    p = 0.5 * t_two_sided_p(t, df)
    return 1.0 - p if t >= 0 else p


@lru_cache(maxsize=4096)
def t_quantile(p: float, df: float) -> float:
    """Inverse of :func:`t_cdf` by bracketing and bisection (to 1e-13)."""
    if df is None or df <= 0:
        return float("nan")
    if p == 0.5:
        return 0.0
    if p < 0.5:
        return -t_quantile(1.0 - p, df)
    lo, hi = 0.0, 1.0
    while t_cdf(hi, df) < p:
        hi *= 2.0
        if hi > 1e12:
            return float("inf")
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, hi):
            break
    return 0.5 * (lo + hi)
