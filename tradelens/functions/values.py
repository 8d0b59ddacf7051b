"""Column expressions over numeric trade values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def no_nan(c: Column) -> Column:
    """The double ``c`` with NaN turned into null, so aggregates skip it."""
    return F.nanvl(c, F.lit(None).cast("double"))


def usd() -> Column:
    """``trade_usd`` as an aggregatable value: null when missing or NaN."""
    return no_nan(F.col("trade_usd"))


def is_value(c: Column) -> Column:
    """True when the double ``c`` is neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def is_positive(c: Column) -> Column:
    """True when ``c`` is a number greater than zero (NaN is not)."""
    return is_value(c) & (c > 0)


def is_finite_positive(c: Column) -> Column:
    """True when ``c`` is greater than zero and neither infinite nor NaN."""
    return (c > 0) & (c < F.lit(float("inf")))


def mean(c: Column) -> Column:
    """Unweighted mean of the non-null values of ``c``; null when there are none."""
    return F.try_divide(F.sum(c), F.count(c).cast("double"))


def decimal_magnitude(c: Column) -> Column:
    """Largest integer m with 10**m <= c, for positive c.

    ``log10`` alone is off by one near exact powers of ten, so the estimate is
    corrected by comparing with the power it names.
    """
    m = F.floor(F.log10(c)).cast("int")
    return (
        F.when(F.pow(F.lit(10.0), m) > c, m - 1)
        .when(F.pow(F.lit(10.0), m + 1) <= c, m + 1)
        .otherwise(m)
    )
