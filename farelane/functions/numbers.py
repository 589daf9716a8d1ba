"""Numeric validation and exact comparison of fractions."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check that all the given columns are non-null."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def all_finite(*columns: str, limit: float = sys.float_info.max) -> Column:
    """Check that all the given double columns are in [-limit, limit], so not NaN or infinite."""
    predicates = (
        f"{column} >= -{limit!r}D AND {column} <= {limit!r}D" for column in columns
    )
    return F.expr(" AND ".join(predicates))


def fraction_sort_key(numerator: str, denominator: str) -> list[Column]:
    """Return an exact sort key for `numerator / denominator`, avoiding floating-point ties.

    Both arguments are integer SQL expressions. The denominator must be positive and fit in 64
    bits, and the quotient may have up to 32 digits. The key is computed by long division, with
    enough precision to distinguish any two such fractions.
    """
    key_columns = []
    dividend = f"CAST({numerator} AS DECIMAL(38, 0))"
    divisor = f"CAST({denominator} AS DECIMAL(19, 0))"
    for _ in range(4):
        remainder = f"pmod({dividend}, {divisor})"
        key_columns.append(F.expr(f"({dividend} - {remainder}) / {divisor}"))
        dividend = f"({remainder} * {10**13})"
    return key_columns
