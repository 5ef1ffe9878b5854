"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = 16


def salted_join(facts: DataFrame, dims: DataFrame, keys: Sequence[str], buckets: int,
                how: str = "inner", spread_by: Sequence[str] | None = None) -> DataFrame:
    """Join many ``facts`` rows to ``dims`` (at most one row per key) with every key
    split over ``buckets`` salt values.

    Each fact row gets a salt from a hash of ``spread_by`` (default: all its
    columns), each dimension row is copied once per salt, and the join runs on the
    keys plus the salt. A key holding a third of all facts is then spread over
    ``buckets`` partitions instead of one, at the price of ``buckets`` copies of
    the dimension. Adaptive execution does the same at run time when a partition
    crosses its skew thresholds; this makes the split unconditional.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    spread = list(spread_by) if spread_by else facts.columns
    salted_facts = facts.withColumn("__salt", F.pmod(F.xxhash64(*spread), F.lit(buckets)).cast("int"))
    salted_dims = dims.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_facts.join(salted_dims, [*keys, "__salt"], how).drop("__salt")
