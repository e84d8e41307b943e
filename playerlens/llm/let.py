"""Name an intermediate value inside a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` applied to `value`, which is computed once per row however often it is used.

    A lambda that refers to an outer expression would compute it again for each element;
    a lambda variable holds it.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
