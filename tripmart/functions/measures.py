"""Order-independent sums and means.

Floating-point sums depend on the order in which rows meet after a shuffle, so a
report built twice can differ in its last digits, and a refund that cancels a
fare can leave 1e-15 instead of 0.  With ``exact=True`` a fractional value is
rounded to a whole number of micro-units (1e-6) and summed as ``bigint``; integer
addition is associative, so the result is the same for any partitioning, and it
stays inside whole-stage code generation.  Money carries two decimals and
distances a few, so the rounding changes no input.  Integral inputs are summed
as ``bigint`` directly.

A value that has no micro-unit form (NaN, infinity, or a magnitude of 9e12 or
more) stops the job with a message instead of being dropped; ``exact=False``
sums such data as plain doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

MICRO = 1_000_000
MICRO_LIMIT = 9e12  # larger amounts have no micro-units within bigint; from about 9e9 a double no longer tells micro-units apart


def _is_integral(dtype: DataType | None) -> bool:
    return isinstance(dtype, IntegralType)


def micro_units(c: Column) -> Column:
    """``c`` rounded to whole micro-units as ``bigint``; NULL stays NULL."""
    return (F.when(c.isNull(), F.lit(None))
            .when(F.abs(c) < MICRO_LIMIT, F.floor(c * MICRO + 0.5))
            .otherwise(F.raise_error(F.lit("amount without an exact micro-unit form (NaN, infinite or too large); "
                                           "sum with exact=False"))))


def is_scaled(dtype: DataType | None, exact: bool = True) -> bool:
    """Whether the exact sum of a column of ``dtype`` is kept in micro-units."""
    return exact and not _is_integral(dtype)


def exact_partial_sum(name: str, dtype: DataType | None = None, exact: bool = True) -> Column:
    """Sum in its exact form: ``bigint`` (micro-units for fractional inputs), for sums summed again.

    Turn it into the value with ``from_partial``.
    """
    c = F.col(name)
    return F.sum(micro_units(c)) if is_scaled(dtype, exact) else F.sum(c)


def sum_of_partials(name: str) -> Column:
    """Sum of sums from ``exact_partial_sum``; a decimal, as totals over many groups outgrow ``bigint``."""
    return F.sum(F.col(name).cast("decimal(38,0)"))


def from_partial(total: Column, dtype: DataType | None = None, exact: bool = True) -> Column:
    """The double value of a sum produced by ``exact_partial_sum`` (or a sum of such sums)."""
    return total.cast("double") / MICRO if is_scaled(dtype, exact) else total.cast("double")


def exact_sum(name: str, dtype: DataType | None = None, exact: bool = True) -> Column:
    """Sum of the non-NULL values of ``name`` as double; NULL when there are none."""
    return from_partial(exact_partial_sum(name, dtype, exact), dtype, exact)


def exact_mean(name: str, dtype: DataType | None = None, exact: bool = True) -> Column:
    """Mean of the non-NULL values of ``name`` as double; NULL when there are none."""
    if not exact:
        return F.avg(F.col(name))
    mean = F.try_divide(exact_partial_sum(name, dtype, exact).cast("double"), F.count(F.col(name)))
    return mean / MICRO if is_scaled(dtype, exact) else mean
