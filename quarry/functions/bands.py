"""Labelling numeric ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Census age bands: [16, 35) young, [35, 70) adult, [70, 100] retiree, else unknown.
AGE_BANDS = (("young", 16, 35, False), ("adult", 35, 70, False), ("retiree", 70, 100, True))


def bucketize(col: Column | str, bands: Sequence[tuple], default: str) -> Column:
    """Label values by bands of ``(label, low, high, high_inclusive)``; low is inclusive.

    Values in no band, and nulls, get ``default``.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for label, low, high, high_inclusive in bands:
        cond = (c >= low) & ((c <= high) if high_inclusive else (c < high))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def age_group(age: Column | str) -> Column:
    return bucketize(age, AGE_BANDS, "unknown")
