"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

PLATFORM_RATE = Decimal("0.10")
SMALLINT_MAX = 32767
AVG_LIMIT = Decimal("100000000")  # an average of 10^8 or more overflows decimal(10,2)
MONEY_LIMIT = Decimal("10000000000000")  # 13 integer digits fit decimal(15,2)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lead_time_days(created: str | Column, completed: str | Column) -> Column:
    """Whole days from creation to completion; NULL unless completion is strictly later."""
    created, completed = col(created), col(completed)
    return F.when(completed > created, F.datediff(completed, created)).cast("int")


def report_period(created: str | Column) -> Column:
    """First day of the month in which an order was created."""
    return F.trunc(col(created), "month")


def platform_income(month_spend: str | Column, rate: Decimal = PLATFORM_RATE) -> Column:
    """The platform's share of a month's spend, rounded once, half away from zero, to cents."""
    return F.round(col(month_spend) * F.lit(rate), 2)


def exact_average(total: str | Column, count: str | Column) -> Column:
    """Mean of prices rounded once, half away from zero, to cents.

    The division keeps 13 decimal places (decimal(20,2) over decimal(10,0)), so the
    final rounding sees the exact quotient for any count below 10^11; averaging with
    ``avg`` would round to six places first and can move a cent.
    """
    quotient = col(total).cast("decimal(20,2)") / col(count).cast("decimal(10,0)")
    return F.round(quotient, 2)


def median_days(days: str | Column, frequency: str | Column | None = None) -> Column:
    """Exact interpolated median of whole days, NULLs skipped, rounded half to even.

    Rounding half to even (2.5 gives 2, 3.5 gives 4) is ``bround``; ``round`` would go
    half up and a plain cast would truncate.
    """
    if frequency is None:
        value = F.percentile(col(days), F.lit(0.5))
    else:
        value = F.percentile(col(days), F.lit(0.5), col(frequency))
    return F.bround(value, 0)


def status_is(status: str | Column, value: str) -> Column:
    return col(status) == F.lit(value)


def null_safe_differs(left: str | Column, right: str | Column) -> Column:
    """True when two values differ, treating NULL as equal to NULL."""
    return ~col(left).eqNullSafe(col(right))


def any_differs(pairs: list[tuple[str | Column, str | Column]]) -> Column:
    return reduce(lambda a, b: a | b, [null_safe_differs(l, r) for l, r in pairs])


def any_null(columns: list[str | Column]) -> Column:
    return reduce(lambda a, b: a | b, [col(c).isNull() for c in columns])


def all_not_null(columns: list[str | Column]) -> Column:
    return reduce(lambda a, b: a & b, [col(c).isNotNull() for c in columns])


def as_text(c: str | Column) -> Column:
    """Key text: dates as YYYY-MM-DD, decimals with their scale, ids in decimal."""
    return col(c).cast("string")


def key_parts(columns: list[str | Column]) -> Column:
    """A key as an array of text parts, NULL parts kept as NULL elements."""
    return F.array(*[as_text(c) for c in columns])


def first_null(columns: list[str]) -> Column:
    """Name of the first NULL column in the given order, or NULL when none is."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])


def fail_when(condition: Column, message: str, value: Column) -> Column:
    """The value, or a query failure when the condition holds."""
    return F.when(condition, F.raise_error(F.lit(message))).otherwise(value)
