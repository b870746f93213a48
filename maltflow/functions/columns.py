"""Small helpers shared by the expression modules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def any_null(fields) -> Column:
    """True when any listed column is NULL; never NULL itself."""
    return reduce(lambda a, b: a | b, [F.isnull(as_column(f)) for f in fields], F.lit(False))


def same_values(fields, left: str, right: str) -> Column:
    """Null-safe equality of the listed fields of two aliased sides."""
    return reduce(
        lambda a, b: a & b,
        [F.col(f"{left}.{f}").eqNullSafe(F.col(f"{right}.{f}")) for f in fields],
        F.lit(True),
    )


def non_null_array(items) -> Column:
    """An array of the given expressions with the NULL ones left out, in order."""
    return F.filter(F.array(*items), lambda x: x.isNotNull())
