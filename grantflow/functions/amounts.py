"""Amount handling: NaN is missing, sums do not depend on the order of rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def known(c: Column) -> Column:
    """The value, or null when it is null or NaN."""
    return F.when(~F.isnan(c), c)


def partial_sum(c: Column) -> Column:
    """Sum of an amount column skipping null and NaN, in two parts that ``merged_sum`` can add up later.

    Amounts up to 1e20 are summed as decimals with eight digits after the point, so the result does not depend on the
    order rows reach the aggregate. Only larger ones are summed as DOUBLE; none is left out.
    """
    exact = c.try_cast("decimal(28,8)")
    return F.struct(F.sum(exact).alias("exact"), F.sum(F.when(exact.isNull(), known(c))).alias("large"))


def merged_sum(part: Column) -> Column:
    """The DOUBLE total of partial sums; null over no values."""
    exact, large = F.sum(part["exact"]).cast("double"), F.sum(part["large"])
    return F.coalesce(exact + large, exact, large)


def amount_sum(c: Column) -> Column:
    """Sum of an amount column skipping null and NaN, exact as in ``partial_sum``; null over no values."""
    part = partial_sum(c)
    exact = part["exact"].cast("double")
    return F.coalesce(exact + part["large"], exact, part["large"])


def amount_sum0(c: Column) -> Column:
    """amount_sum, with 0.0 when no value remains."""
    return F.coalesce(amount_sum(c), F.lit(0.0))


def ratio(num: Column, den: Column) -> Column:
    """num / den, null when either is null or the divisor is 0."""
    return F.when(den != 0, num / den)
