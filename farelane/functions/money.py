"""Money expressions. Amounts are summed as integer cents so totals do not depend on row order."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelane.functions.numbers import all_finite

# Data type for totals in cents. Wide enough to sum ten billion maximum amounts without overflow.
TOTAL_CENTS_TYPE = "decimal(38)"
MAX_AMOUNT = math.nextafter(1e26, 0)


def is_valid_amount(*columns: str) -> Column:
    """Check that all the given columns are finite and at most `MAX_AMOUNT` in magnitude."""
    return all_finite(*columns, limit=MAX_AMOUNT)


def is_oversized(column: str) -> Column:
    """Check whether an amount is finite but too large to sum exactly."""
    return all_finite(column) & ~is_valid_amount(column)


def to_cents(column: str) -> Column:
    """Convert dollars to cents, rounding half away from zero; null unless `is_valid_amount`.

    The slower decimal cast is used only for very large amounts or those near a half-cent boundary.
    """
    return F.expr(
        f"IF(abs({column}) < 1e11 AND abs({column} * 100 - rint({column} * 100)) < 0.49D,"
        f" try_cast(rint({column} * 100) AS BIGINT),"
        f" CAST(try_cast({column} AS DECIMAL(28, 2)) * 100 AS DECIMAL(28)))"
    )


def revenue_cents() -> Column:
    """Return trip revenue (fare plus tip) in cents."""
    return to_cents("fare_amount") + to_cents("tip_amount")


def to_dollars(column: str) -> Column:
    """Convert a column from cents to dollars."""
    return F.expr(f"{column} / 100D")
