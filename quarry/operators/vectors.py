"""Vector and small-matrix operators over ``(id, vec)`` and
``(matrix_id, row_idx, vec)`` tables. Array work stays in Spark's own array
functions, except the all-pairs distance grid, whose cells are computed a block
pair at a time with NumPy; no Python runs per row."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def squared_distance(x: Column, y: Column) -> Column:
    """Sum over positions of (x_k - y_k)^2, added in position order, so the result
    is the same for (x, y) and (y, x) and exactly 0 for a vector and itself."""
    return F.aggregate(F.zip_with(x, y, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                       lambda acc, v: acc + v)


def block_count(rows: int, block_rows: int) -> int:
    """Blocks per side so that each block holds about ``block_rows`` rows."""
    return max(1, math.ceil(rows / block_rows))


def pairwise_distances(points: DataFrame, blocks: int, id_col: str = "id",
                       vec_col: str = "vec") -> DataFrame:
    """Euclidean distance for every ordered pair of equal-length vectors, self-pairs
    included: ``x_id, y_id, distance``.

    The output is quadratic by definition. It is produced as a ``blocks x blocks``
    grid: each point is hashed to a block and copied once per block of the other
    side; both copies are grouped by (x block, y block, length), so every grid cell
    is one group holding at most two blocks of input, and the cells spread over
    all tasks. Within a cell the distances are computed with NumPy over the whole
    block pair (the per-element work that Spark's array lambdas would interpret row
    by row). Choose ``blocks`` with ``block_count`` so that blocks stay a few
    hundred vectors each.
    """
    def cell_distances(left, right):
        """All distances between the points of one grid cell's two blocks.

        Components are accumulated one position at a time, left to right, so every
        pair's sum is formed in the same order as ``squared_distance``. Defined here
        so that it travels to the workers by value.
        """
        import numpy as np
        import pandas as pd

        if left.empty or right.empty:
            return pd.DataFrame({"x_id": pd.Series([], dtype="int64"),
                                 "y_id": pd.Series([], dtype="int64"),
                                 "distance": pd.Series([], dtype="float64")})
        xs = np.stack(left["xv"].to_numpy()).astype("float64", copy=False)
        ys = np.stack(right["yv"].to_numpy()).astype("float64", copy=False)
        acc = np.zeros((xs.shape[0], ys.shape[0]))
        for k in range(xs.shape[1]):
            diff = xs[:, k][:, None] - ys[:, k][None, :]
            acc += diff * diff
        return pd.DataFrame({"x_id": np.repeat(left["x_id"].to_numpy(), ys.shape[0]),
                             "y_id": np.tile(right["y_id"].to_numpy(), xs.shape[0]),
                             "distance": np.sqrt(acc).ravel()})

    grid = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    home = F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int")
    base = points.select(F.col(id_col).cast("bigint").alias("__id"),
                         F.col(vec_col).cast("array<double>").alias("__vec"),
                         F.size(vec_col).alias("dim"), home.alias("__home"))
    xs = base.select(F.col("__id").alias("x_id"), F.col("__vec").alias("xv"), "dim",
                     F.col("__home").alias("bx"), grid.alias("by"))
    ys = base.select(F.col("__id").alias("y_id"), F.col("__vec").alias("yv"), "dim",
                     grid.alias("bx"), F.col("__home").alias("by"))
    keys = ["bx", "by", "dim"]
    return (xs.groupBy(*keys).cogroup(ys.groupBy(*keys))
            .applyInPandas(cell_distances, "x_id bigint, y_id bigint, distance double"))


def flattened_elements(matrices: DataFrame, matrix_col: str = "matrix_id",
                       row_col: str = "row_idx", vec_col: str = "vec") -> DataFrame:
    """Each matrix flattened row by row in ``row_idx`` order: ``matrix_id, k, value``.

    A row's first index is the total length of the matrix's earlier rows, from a
    window over the rows of one matrix (not its elements).
    """
    rows = matrices.select(matrix_col, row_col, vec_col, F.size(vec_col).alias("__len"))
    before = Window.partitionBy(matrix_col).orderBy(row_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.withColumn("__off", F.coalesce(F.sum("__len").over(before), F.lit(0)))
    return offsets.select(matrix_col, F.col("__off").alias("__off"),
                          F.posexplode(vec_col).alias("__k", "value")) \
        .select(matrix_col, (F.col("__off") + F.col("__k")).cast("int").alias("k"), "value")


def outer_product(matrices: DataFrame, matrix_col: str = "matrix_id") -> DataFrame:
    """For each matrix, every ordered pair of its flattened elements multiplied:
    ``matrix_id, i, j, product`` (m*m rows for m elements; an equi-join on the
    matrix id, so each matrix's pairs come from its own key)."""
    elems = flattened_elements(matrices, matrix_col)
    left = elems.select(matrix_col, F.col("k").alias("i"), F.col("value").alias("__a"))
    right = elems.select(matrix_col, F.col("k").alias("j"), F.col("value").alias("__b"))
    return left.join(right, matrix_col).select(
        matrix_col, "i", "j", (F.col("__a") * F.col("__b")).alias("product"))


def rows_containing(vectors: DataFrame, patterns: Mapping[int, Sequence[int]],
                    id_col: str = "id", vec_col: str = "vec") -> DataFrame:
    """For each pattern, the vectors holding all of its elements (order and repeats
    ignored): ``pattern_id, id, vec``.

    Patterns are a parameter, so each becomes one expression evaluated row by row;
    a vector matching several patterns yields one row per pattern and nothing is
    joined or shuffled.
    """
    def holds_all(elements: Sequence[int]) -> Column:
        cond = F.lit(True)
        for e in sorted(set(elements)):
            cond = cond & F.array_contains(vec_col, F.lit(e))
        return cond

    hits = F.array(*[F.when(holds_all(el), F.lit(pid)) for pid, el in sorted(patterns.items())])
    return (vectors.select(F.explode(F.array_compact(hits)).alias("pattern_id"),
                           id_col, vec_col)
            .select(F.col("pattern_id").cast("int").alias("pattern_id"), id_col, vec_col))


def non_constant_rows(vectors: DataFrame, vec_col: str = "vec") -> DataFrame:
    """Vectors holding at least two different values."""
    return vectors.where(F.array_min(vec_col) != F.array_max(vec_col))


def distinct_vectors(vectors: DataFrame, vec_col: str = "vec", ordered: bool = False) -> DataFrame:
    """Each distinct vector once (element order matters); lexicographic on request."""
    out = vectors.select(vec_col).distinct()
    return out.orderBy(vec_col) if ordered else out


def nonzero_diagonal_product(matrices: DataFrame, matrix_col: str = "matrix_id",
                             row_col: str = "row_idx", vec_col: str = "vec") -> DataFrame:
    """Per matrix, the exact product of the non-zero diagonal elements (1 when there
    are none): ``matrix_id, product``.

    Row ``r`` contributes ``vec[r]`` when it exists. A matrix has at most as many
    diagonal elements as columns, so gathering them per matrix is bounded, and the
    product is taken in 64-bit integers rather than floating point.
    """
    diag = F.when(F.col(row_col) < F.size(vec_col), F.element_at(vec_col, F.col(row_col) + 1))
    picked = matrices.select(matrix_col, F.when(diag != 0, diag).alias("__d"))
    return picked.groupBy(matrix_col).agg(
        F.aggregate(F.collect_list("__d"), F.lit(1).cast("bigint"),
                    lambda acc, x: acc * x.cast("bigint")).alias("product"))
