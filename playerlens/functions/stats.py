"""Small statistics written as column arithmetic, so they stay inside generated code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den, or 0 when there is nothing to divide (null or zero denominator)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def dense_slope(values: Sequence[Column]) -> Column:
    """Least-squares slope of values on day 1..n, where every day holds a value."""
    n = len(values)
    mid = (n + 1) / 2.0
    sxx = sum((k - mid) ** 2 for k in range(1, n + 1))
    num = sum((F.lit(k - mid) * v.cast("double") for k, v in enumerate(values, start=1)), F.lit(0.0))
    return num / F.lit(sxx)


def sparse_slope(values: Sequence[Column]) -> Column:
    """Least-squares slope of values on day 1..n over the days whose value is not null; 0 below two points."""
    present = [F.when(v.isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0)) for v in values]
    ks = range(1, len(values) + 1)
    n = sum(present, F.lit(0.0))
    sx = sum((p * F.lit(float(k)) for k, p in zip(ks, present)), F.lit(0.0))
    sxx = sum((p * F.lit(float(k * k)) for k, p in zip(ks, present)), F.lit(0.0))
    sy = sum((F.coalesce(v.cast("double"), F.lit(0.0)) for v in values), F.lit(0.0))
    sxy = sum((F.coalesce(v.cast("double"), F.lit(0.0)) * F.lit(float(k)) for k, v in zip(ks, values)),
              F.lit(0.0))
    den = n * sxx - sx * sx
    return F.when(n >= 2, (n * sxy - sx * sy) / den).otherwise(F.lit(0.0))


def dense_rises(values: Sequence[Column]) -> Column:
    """Number of days whose value is above the previous day's."""
    return sum((F.when(b > a, 1).otherwise(0) for a, b in zip(values, values[1:])), F.lit(0)).cast("int")


def sparse_rises(values: Sequence[Column]) -> Column:
    """Rises between consecutive days that have a value, skipping days without one."""
    present = F.filter(F.array(*[v.cast("double") for v in values]), lambda x: x.isNotNull())
    steps = F.filter(F.sequence(F.lit(2), F.greatest(F.size(present), F.lit(2))),
                     lambda i: F.element_at(present, i) > F.element_at(present, i - 1))
    return F.when(F.size(present) >= 2, F.size(steps)).otherwise(F.lit(0)).cast("int")


def carried_forward(values: Sequence[Column], start: Column | None = None) -> list[Column]:
    """Each day's value, or the last earlier value when null; `start` (0) before any."""
    out: list[Column] = []
    prev = F.lit(0) if start is None else start
    for v in values:
        prev = F.coalesce(v, prev)
        out.append(prev)
    return out
