"""Critical values of Student's t distribution, as a column expression."""

from __future__ import annotations

import math
from functools import cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_EXACT_DOF = 60


def critical_t(degrees_of_freedom: str, confidence: float) -> Column:
    """Return the two-sided critical t value; `degrees_of_freedom` is a SQL expression.

    Up to `_MAX_EXACT_DOF` degrees of freedom, values come from an exact lookup table. Above that,
    they use the expansion in Abramowitz and Stegun, formula 26.7.5, accurate to eight places.
    """
    if not 0 < confidence < 1:
        raise ValueError(f"Confidence has to lie between 0 and 1, not {confidence}.")
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    terms = (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    nu = f"({degrees_of_freedom})"
    series = " + ".join(
        f"{term!r}D / pow({nu}, {power})" for power, term in enumerate(terms)
    )
    lookup = ", ".join(
        f"{_solve_critical_t(n, confidence)!r}D" for n in range(1, _MAX_EXACT_DOF + 1)
    )
    return F.expr(
        f"IF({nu} > {_MAX_EXACT_DOF}, {series}, get(array({lookup}), CAST({nu} AS INT) - 1))"
    )


@cache
def _solve_critical_t(degrees_of_freedom: int, confidence: float) -> float:
    """Solve for the critical value by bisection on the integral of the density.

    Substituting t = sqrt(df) tan(a) makes the density proportional to cos(a)^(df - 1).
    """
    power = degrees_of_freedom - 1
    target = confidence * _cosine_integral(power, math.pi / 2)
    low, high = 0.0, math.pi / 2
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _cosine_integral(power, middle) < target
            else (low, middle)
        )
    return math.sqrt(degrees_of_freedom) * math.tan(low)


def _cosine_integral(power: int, angle: float) -> float:
    sine, cosine = math.sin(angle), math.cos(angle)
    integral = sine if power % 2 else angle
    for n in range(2 + power % 2, power + 1, 2):
        integral = (cosine ** (n - 1) * sine + (n - 1) * integral) / n
    return integral
