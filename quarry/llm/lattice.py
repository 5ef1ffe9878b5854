"""Near-duplicate vectors by lattice hashing.

Each of several tables projects the unit vectors at random to eight dimensions and rounds
them to the nearest point of the E8 lattice, the densest packing there. Vectors at a small
angle mostly share a point; a vector also probes the neighbouring points closest to it, so
that a pair on two sides of a border meets too. Pairs that meet are verified by cosine in
double precision.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components, local_forest
from quarry.session import new_work_dir

TABLES, PROBES, SCALE = 4, 4, 2.0
BLOCK = 2048
AT_ONCE = 128  # probing vectors compared with a block at once: bounds the pairs held in memory

#: The 240 shortest vectors of E8: two entries of 1 or -1, or all halves with an even number of minus signs.
NEIGHBOURS = np.array(
    [[dict(zip(at, signs)).get(i, 0) for i in range(8)] for at in combinations(range(8), 2) for signs in product((1, -1), repeat=2)]
    + [[s / 2 for s in signs] for signs in product((1, -1), repeat=8) if signs.count(-1) % 2 == 0])


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest whole-numbered points with an even sum."""
    near = np.rint(x)
    error = x - near
    worst, odd = np.abs(error).argmax(axis=1), np.flatnonzero(near.sum(axis=1) % 2)
    near[odd, worst[odd]] += np.where(error[odd, worst[odd]] >= 0, 1, -1)
    return near


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def _projection(size: int, table: int) -> np.ndarray:
    """Random orthogonal directions, as many as the lattice has dimensions."""
    random = np.random.default_rng(table).normal(size=(size, 8))
    plane = np.zeros((size, 8))
    plane[:, :min(8, size)] = np.linalg.qr(random[:, :min(8, size)])[0] * np.sqrt(8)
    return plane


def cells(unit: np.ndarray, tables: int = TABLES, probes: int = PROBES, scale: float = SCALE) -> np.ndarray:
    """Vector x table x (own cell, then probed cells), as numbers that differ between cells."""
    found = np.empty((len(unit), tables, 1 + probes), np.int64)
    for table in range(tables):
        at = unit @ (_projection(unit.shape[1], table) * scale)
        own = nearest_points(at)
        near = np.argpartition(-((at - own) @ NEIGHBOURS.T), probes, axis=1)[:, :probes]
        points = np.concatenate([own[:, None], own[:, None] + NEIGHBOURS[near]], axis=1)
        found[:, table] = (2 * points + 128).astype(np.int64) @ (1 << 8 * np.arange(7, -1, -1, dtype=np.int64))
    return found


def _first_meeting(keys: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For pairs of rows ``a``, ``b`` of ``cells``: the number of the first meeting, by table, then whether
    the first vector probes the second's cell (2 * table) or only the reverse (2 * table + 1)."""
    first = np.full(len(a), 1 << 20)
    for table in range(keys.shape[1] - 1, -1, -1):
        own, probed = keys[:, table, 0], keys[:, table]
        first[(probed[b] == own[a][:, None]).any(axis=1)] = 2 * table + 1
        first[(probed[a] == own[b][:, None]).any(axis=1)] = 2 * table
    return first


def _compare(rows: pa.Table, least: float, options: tuple) -> pa.Table:
    """Links between the vectors that lie in a cell and those that probe it. A pair may meet
    in several cells; it counts in the first only, which either vector's cells tell."""
    ids, copies = rows.column("row").to_numpy(), rows.column("copies").to_numpy()
    vectors = np.stack(rows.column("vector").to_numpy()).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table, keys = rows.column("table")[0].as_py(), None
    inside = np.flatnonzero(rows.column("inside").to_numpy())
    probing = np.flatnonzero(~rows.column("inside").to_numpy())
    links = np.zeros(len(ids), np.int64)
    edges = [(ids[:0], ids[:0])]
    for first in range(0, len(probing), AT_ONCE):
        part = probing[first:first + AT_ONCE]
        p, q = np.nonzero(vectors[part] @ vectors[inside].T >= least)
        p, q = part[p], inside[q]
        p, q = p[ids[p] != ids[q]], q[ids[p] != ids[q]]
        if not len(p):
            continue
        if keys is None:
            keys = cells(vectors, *options)
        low = np.where(ids[p] < ids[q], p, q)
        high = p + q - low
        here = _first_meeting(keys, low, high) == 2 * table + (low != p)
        p, q = p[here], q[here]
        np.add.at(links, p, copies[q])
        np.add.at(links, q, copies[p])
        edges.append(local_forest(ids[p], ids[q]))
    a, b = local_forest(*map(np.concatenate, zip(*edges)))
    some = np.flatnonzero(links)
    return pa.table({"row": np.concatenate([ids[some], a]), "links": np.concatenate([links[some], np.zeros(len(a), np.int64)]),
                     "other": np.concatenate([ids[some], b])})


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    least_cosine: float = 0.98, tables: int = TABLES, probes: int = PROBES, scale: float = SCALE) -> DataFrame:
    """Per row: id, ``n_links`` (other rows of the same label within the cosine) and
    ``component_id`` (the smallest id reachable over such links, its own included).

    Rows link with nothing if their label is null or their vector is null, of zero length or
    holds a null, NaN or infinity. Vectors of unlike lengths don't link. Equal vectors are
    compared once and count as often as they occur. The vectors in a cell are cut into blocks
    and those probing it into parts, each by their own number; every part meets every block.
    """
    spark = vectors.sparkSession
    path = new_work_dir(spark, "vectors")
    vector = F.col("vector")
    usable = (F.col("label").isNotNull() & vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
              & F.exists(vector, lambda x: x != 0))
    (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
     .withColumn("usable", F.coalesce(usable, F.lit(False))).write.parquet(f"{path}/all"))
    rows = spark.read.parquet(f"{path}/all")
    (rows.where("usable").groupBy("label", "vector").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first"))
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/distinct"))
    distinct = spark.read.parquet(f"{path}/distinct")
    options = (tables, probes, scale)

    def place(batches):
        for batch in batches:
            values = batch.column("vector")
            sizes = values.value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                unit = np.stack(own.column("vector").to_numpy(zero_copy_only=False)).astype(np.float64)
                keys = cells(unit / np.linalg.norm(unit, axis=1, keepdims=True), *options)
                keys = np.concatenate([keys[:, :, :1], keys], axis=2)  # lies in its own cell, and probes it too
                n = tables * (2 + probes)
                yield pa.record_batch({
                    "row": np.repeat(own.column("row").to_numpy(), n), "size": np.full(len(own) * n, size, np.int32),
                    "table": np.tile(np.repeat(np.arange(tables, dtype=np.int32), 2 + probes), len(own)),
                    "cell": keys.ravel(), "inside": pa.array(np.tile(np.arange(n) % (2 + probes) == 0, len(own)))})

    placed = (distinct.select("row", "vector").mapInArrow(place, "row bigint, size int, table int, cell bigint, inside boolean")
              .join(distinct.select("row", "label"), "row"))
    placed.write.parquet(f"{path}/cells")
    placed = spark.read.parquet(f"{path}/cells")
    key = ["label", "size", "table", "cell"]
    # Only cells where a vector meets another one; large ones in blocks.
    (placed.groupBy(*key).agg(F.count_if("inside").alias("within"), F.count_if(~F.col("inside")).alias("n"))
     .where("within > 0 AND n > 1")
     .select(*key, F.ceil(F.col("within") / BLOCK).cast("int").alias("blocks"), F.ceil(F.col("n") / BLOCK).cast("int").alias("parts"))
     .write.parquet(f"{path}/full"))
    full = spark.read.parquet(f"{path}/full")
    inside, number = F.col("inside"), F.xxhash64("row")
    own = lambda count: F.array(F.pmod(number, F.col(count)).cast("int"))
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    meeting = (placed.join(full, key).withColumn("block", F.explode(F.when(inside, own("blocks")).otherwise(every("blocks"))))
               .withColumn("part", F.explode(F.when(inside, every("parts")).otherwise(own("parts")))).drop("blocks", "parts")
               .join(distinct.select("row", "vector", "copies"), "row"))
    (meeting.groupBy(*key, "block", "part").applyInArrow(lambda t: _compare(t, least_cosine, options), "row bigint, links bigint, other bigint")
     .write.parquet(f"{path}/links"))
    links = spark.read.parquet(f"{path}/links")
    groups = connected_components(links.select(F.col("row").alias("a"), F.col("other").alias("b")))
    counted = links.groupBy("row").agg(F.sum("links").alias("links"))
    named = (distinct.join(counted, "row", "left").join(groups, F.col("row") == F.col("node"), "left")
             .withColumn("component", F.coalesce("component", "row")))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    (named.join(smallest, "component")
     .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id", F.lit(True).alias("usable"))
     .write.parquet(f"{path}/named"))
    return (rows.join(spark.read.parquet(f"{path}/named"), ["usable", "label", "vector"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")))
