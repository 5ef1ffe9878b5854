"""Positional operators over series tables ``(series, pos, value)``.

A series is ordered by ``pos`` (unique within the series). Rows are sorted once by series and
position over range partitions, so a very long series (one customer may own a third of
all rows) spreads over many tasks. Only a partition's first and last series can cross its
edges; what they carry over comes from a summary with one row per partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.session import checkpoint_root


def _same(a: pa.Array, b: pa.Array) -> pa.Array:
    """Elementwise equality in which nulls equal each other, and so do NaNs."""
    same = pc.or_(pc.fill_null(pc.equal(a, b), False), pc.and_(pc.is_null(a), pc.is_null(b)))
    if pa.types.is_floating(a.type):
        same = pc.or_(same, pc.fill_null(pc.and_(pc.is_nan(a), pc.is_nan(b)), False))
    return same


def _neighbours(batches: Iterable[pa.RecordBatch], series: str, value: str) -> Iterator[pa.RecordBatch]:
    """Sorted rows with the value before each one in its series (``prev_value``,
    ``has_prev``) and the number of changes of value so far (``__changes``), as far as the
    partition tells."""
    last: tuple[pa.Array, pa.Array] | None = None
    carried = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, values = batch.column(series), batch.column(value)
        before = last or (pa.nulls(1, keys.type), pa.nulls(1, values.type))
        old_keys, old_values = (pa.concat_arrays([b, a[:-1]]) for b, a in zip(before, (keys, values)))
        inside = _same(old_keys, keys)
        changed = pc.and_(inside, pc.invert(_same(old_values, values))).to_numpy(zero_copy_only=False)
        total = carried + np.cumsum(changed)
        starts = np.flatnonzero(~inside.to_numpy(zero_copy_only=False))
        begun = np.searchsorted(starts, np.arange(len(keys)), side="right")
        changes = total - np.concatenate([[0], total[starts]])[begun]
        last, carried = (keys[-1:], values[-1:]), int(changes[-1])
        previous = pc.if_else(inside, old_values, pa.scalar(None, values.type))
        yield pa.RecordBatch.from_arrays([*batch.columns, previous, inside, pa.array(changes)],
                                         [*batch.schema.names, "prev_value", "has_prev", "__changes"])


def partition_edges(rows: DataFrame, series: str, pos: str, value: str) -> DataFrame:
    """One row per partition: its first series (``__first``), whether that began earlier
    (``__carried``) and with which value it came in (``__carry``), and how many runs of it
    were open or done up to its first element here, that one's included (``__runs``)."""
    place = F.struct(series, pos)
    row = F.struct(F.col(series).alias("s"), F.col(value).alias("v"), F.col("__changes").alias("n"))
    by_part = Window.orderBy("__part")
    edges = (rows.groupBy("__part").agg(F.min_by(row, place).alias("first"), F.max_by(row, place).alias("last"))
             .withColumn("before", F.lag("last").over(by_part))
             .withColumn("carried", F.coalesce(F.col("before.s") == F.col("first.s"), F.lit(False)))
             .withColumn("opens", (~F.col("carried") | ~F.col("before.v").eqNullSafe(F.col("first.v"))).cast("bigint"))
             .withColumn("last_series", F.col("last.s"))
             .withColumn("own", F.col("last.n") + F.when(F.col("last.s") == F.col("first.s"), F.col("opens")).otherwise(1)))
    upto = Window.partitionBy("last_series").orderBy("__part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = F.when(F.col("carried"), F.lag("done").over(by_part)).otherwise(0)
    return (edges.withColumn("done", F.sum("own").over(upto))
            .select("__part", F.col("first.s").alias("__first"), F.col("carried").alias("__carried"),
                    F.col("before.v").alias("__carry"), (earlier + F.col("opens")).alias("__runs")))


def sorted_series(df: DataFrame, series: str, pos: str, value: str, partitions: int | None = None) -> DataFrame:
    """Rows that have a series and a position, sorted, with the number of their partition
    (``__part``) and what that partition tells of the rows before them.

    They are stored once in the checkpoint folder: a second run of the same sort may cut the
    partitions at other rows.
    """
    checkpoint_root(df.sparkSession)
    keyed = df.where(F.col(series).isNotNull() & F.col(pos).isNotNull())
    spread = keyed.repartitionByRange(*([partitions] if partitions else []), series, pos)
    schema = (StructType(list(df.schema.fields)).add("__part", "integer").add("prev_value", df.schema[value].dataType)
              .add("has_prev", "boolean").add("__changes", "long"))
    return (spread.sortWithinPartitions(series, pos).withColumn("__part", F.spark_partition_id())
            .mapInArrow(lambda batches: _neighbours(batches, series, value), schema).checkpoint())


def _stitched(df: DataFrame, series: str, pos: str, value: str, partitions: int | None) -> DataFrame:
    """Sorted rows with ``prev_value``, ``has_prev`` and ``run`` across partitions."""
    rows = sorted_series(df, series, pos, value, partitions)
    in_first = F.col(series) == F.col("__first")
    comes_in = in_first & F.col("__carried") & ~F.col("has_prev")
    return (rows.join(F.broadcast(partition_edges(rows, series, pos, value)), "__part")
            .withColumn("run", F.col("__changes") + F.when(in_first, F.col("__runs")).otherwise(1))
            .withColumn("prev_value", F.when(comes_in, F.col("__carry")).otherwise(F.col("prev_value")))
            .withColumn("has_prev", F.col("has_prev") | comes_in))


def with_previous(df: DataFrame, series: str, pos: str, value: str, partitions: int | None = None) -> DataFrame:
    """Add ``prev_value`` (the value at the next smaller ``pos`` of the same series)
    and ``has_prev`` (false for a series' first element)."""
    return _stitched(df, series, pos, value, partitions).select(*df.columns, "prev_value", "has_prev")


def negate_between(df: DataFrame, value: str, lo: float = 3, hi: float = 8) -> DataFrame:
    """Flip the sign of values strictly between ``lo`` and ``hi``."""
    v = F.col(value)
    return df.withColumn(value, F.when((v > lo) & (v < hi), -v).otherwise(v))


def replace_first_max(df: DataFrame, series: str, pos: str, value: str,
                      replacement: object = 0) -> DataFrame:
    """In each series, set the first (smallest ``pos``) maximum to ``replacement``.

    The winner per series is one partial aggregate (``max(struct(value, -pos))``);
    it is joined back on ``(series, pos)``, a unique key, so no task holds a whole
    series.
    """
    winners = (df.where(F.col(value).isNotNull()).groupBy(series)
               .agg(F.max(F.struct(F.col(value).alias("v"), (-F.col(pos)).alias("np"))).alias("__w"))
               .select(series, (-F.col("__w.np")).alias(pos), F.lit(True).alias("__first_max")))
    dtype = dict(df.dtypes)[value]
    return (df.join(winners, [series, pos], "left")
            .withColumn(value, F.when(F.col("__first_max"), F.lit(replacement).cast(dtype))
                        .otherwise(F.col(value)))
            .drop("__first_max"))


def max_after_marker(df: DataFrame, series: str, pos: str, value: str, marker: object = 0,
                     partitions: int | None = None) -> DataFrame:
    """Per series, the largest value that directly follows a ``marker`` value:
    ``series, value``. Series with no such element give no row."""
    prev = with_previous(df.select(series, pos, value), series, pos, value, partitions)
    return (prev.where(F.col("has_prev") & (F.col("prev_value") == F.lit(marker)))
            .groupBy(series).agg(F.max(value).alias(value)))


def run_lengths(df: DataFrame, series: str, pos: str, value: str,
                partitions: int | None = None) -> DataFrame:
    """Collapse each series into runs of consecutive equal values:
    ``series, run (1-based), value, length``.

    A run starts where the value differs from the previous one (nulls compare equal
    to each other). ``partitions`` sets over how many tasks the rows are sorted; by default
    the session decides.
    """
    runs = _stitched(df.select(series, pos, value), series, pos, value, partitions)
    return (runs.groupBy(series, "run")
            .agg(F.first(value, ignorenulls=True).alias(value), F.count(F.lit(1)).alias("length")))


def dense_positions(df: DataFrame, order: Sequence[str | Column], pos: str = "pos",
                    start: int = 1) -> DataFrame:
    """Number the rows ``start, start+1, ...`` in ``order`` (ties in any order).

    A global sort range-partitions the rows; each partition's row count is one row
    of a tiny table whose running sum gives the partition's first position, and a
    row's place within its partition comes from ``monotonically_increasing_id``
    (partition index in the upper 31 bits, row number in the lower 33). Nothing is
    gathered into one task.

    The numbered rows are stored once in the checkpoint folder: two runs of the same
    sort may cut the partitions at different rows, so counts and places must come from
    one of them.
    """
    checkpoint_root(df.sparkSession)
    ordered = (df.orderBy(*order)
               .withColumn("__pid", F.spark_partition_id())
               .withColumn("__mid", F.monotonically_increasing_id())
               .checkpoint())
    sizes = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn("__off", F.coalesce(F.sum("__n").over(
        Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    row_in_part = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    return (ordered.join(F.broadcast(offsets.select("__pid", "__off")), "__pid")
            .withColumn(pos, (F.col("__off") + row_in_part + F.lit(start)).cast("bigint"))
            .drop("__pid", "__mid", "__off"))


def sorted_values(df: DataFrame, col: str, pos: str = "pos", start: int = 1,
                  tiebreak: Sequence[str] = ()) -> DataFrame:
    """The non-null values of ``col`` in ascending order with their 1-based position.

    ``tiebreak`` columns (ideally a unique key) extend the sort key so that the
    range partitioner can split a value that occurs very often across tasks.
    """
    values = (df.select(F.col(col).alias("value"), *tiebreak)
              .where(F.col("value").isNotNull()))
    return dense_positions(values, ["value", *tiebreak], pos, start).select(pos, "value")
