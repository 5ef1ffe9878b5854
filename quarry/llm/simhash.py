"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

A fingerprint holds the majority bits of the hashes of a text's word shingles, so texts that
share most shingles differ in few bits. To find all pairs within ``distance`` bits, the 64
bits are cut into so few segments that at least one segment of such a pair differs by at
most one bit. Each segment is indexed once for every one of its bits, with that bit wiped
out; a pair then shares at least one index entry. Equal entries meet in a shuffle and the
pairs among them are verified on all 64 bits.

Entries whose wiped bits lie in the same quarter of a segment have its other quarters in
full. So they travel as one row, dealt out by those quarters, and are only written out for
fingerprints that meet another one there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from quarry.llm.components import connected_components, local_forest
from quarry.session import new_work_dir

SMALL_GROUP = 1024


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """The 64 majority bits of the XXH64 hashes of all shingles of ``shingle`` words, repeats
    included. A-Z count as lower case. A shorter text is one shingle; one without words has
    fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b - 1], seed) for a, b in zip(starts, ends[shingle - 1:] or ends[-1:])),
                         np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[part:part + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, text_col: str = "text", out: str = "fingerprint", shingle: int = 3,
                      seed: int = 42) -> DataFrame:
    """``docs`` without its text column, with the fingerprint of each whole text as a signed
    64-bit number. A null text counts as empty."""
    if out in docs.columns:
        raise ValueError(f"docs has a column {out}; choose another name for the result")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = pc.fill_null(batch.column(at), "").cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py(), shingle, seed) for t in texts), np.uint64, len(texts))
            rest = [i for i in range(batch.num_columns) if i != at]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in rest), pa.array(prints.view(np.int64))],
                                             [*(batch.schema.names[i] for i in rest), out])

    return docs.mapInArrow(run, StructType([f for f in docs.schema if f.name != text_col]).add(out, LongType()))


def close_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints (distinct) within ``distance`` bits, directly or over
    others that are.

    Small groups compare all pairs. In a large one, two fingerprints are close if they agree
    once some ``distance`` of the bits that vary are wiped out; every such choice sorts the
    group once, so the work grows with the group and not with its pairs.
    """
    if len(prints) <= SMALL_GROUP:
        a, b = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= distance, 1))
        return prints[a], prints[b]
    vary = int(np.bitwise_or.reduce(prints ^ prints[0]))
    bits = [1 << i for i in range(64) if vary >> i & 1]
    found = []
    for wiped in combinations(bits, min(distance, len(bits))):
        masked = prints & np.uint64(~sum(wiped) & (1 << 64) - 1)
        order = np.argsort(masked)
        same = masked[order][1:] == masked[order][:-1]
        found.append(local_forest(prints[order][1:][same], prints[order][:-1][same]))
    return tuple(map(np.concatenate, zip(*found))) if found else (prints[:0], prints[:0])


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of rows that are equal in all columns."""
    edge = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
    return np.concatenate([[0], edge]), np.concatenate([edge, [len(columns[0])]])


def _quarters(distance: int) -> list[tuple[int, int, int]]:
    """The quarters of all segments: the bits of the segment, the first bit of the quarter and its end."""
    segments = distance // 2 + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    found = []
    for low, high in zip(edges, edges[1:]):
        cuts = [low + (high - low) * i // 4 for i in range(5)]
        found += [((1 << high) - (1 << low), first, end) for first, end in zip(cuts, cuts[1:]) if first < end]
    return found


def _index(prints: DataFrame, column: str, quarters: list[tuple[int, int, int]]) -> DataFrame:
    """Each distinct fingerprint once for every quarter, with the rest of that segment as ``key``."""
    rest = [segment & ~((1 << end) - (1 << first)) for segment, first, end in quarters]
    signed = [bits - (bits >> 63 << 64) for bits in rest]
    keys = F.array(*(F.col("print").bitwiseAND(F.lit(bits).cast("bigint")) for bits in signed))
    return prints.select(F.col(column).alias("print")).distinct().select(F.posexplode(keys).alias("quarter", "key"), "print")


def _links(batches: Iterable[pa.RecordBatch], distance: int, quarters: list[tuple[int, int, int]]) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints that have an index entry in common. Rows come sorted by
    quarter and key. Runs of equal ones may cross batches: the last one waits."""
    segment, first, end = np.array(quarters, np.uint64).T
    one = np.uint64(1)

    def within(quarter: np.ndarray, keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts, ends = _runs(quarter, keys)
        run = np.repeat(np.arange(len(starts)), ends - starts)
        open_rows = (ends - starts > 1)[run]
        found = [(prints[:0], prints[:0])]
        for n in range(int((end - first).max())):
            if not open_rows.any():
                break
            place, runs, values = quarter[open_rows], run[open_rows], prints[open_rows]
            bit = np.minimum(first[place] + np.uint64(n), end[place] - one)
            entries = values & segment[place] & ~(one << bit)
            order = np.lexsort((entries, runs))
            runs, values = runs[order], values[order]
            low, high = _runs(runs, entries[order])
            size = high - low
            pairs = low[size == 2]
            near = np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= distance
            found.append((values[pairs][near], values[pairs + 1][near]))
            some = (size > 2) & (size <= SMALL_GROUP)
            found += [close_links(values[a:b], distance) for a, b in zip(low[some], high[some])]
            # Very many equal entries: all links of their run are found at once, not bit by bit.
            for i in np.unique(runs[low[size > SMALL_GROUP]]):
                found.append(close_links(prints[starts[i]:ends[i]], distance))
                open_rows &= run != i
        a, b = local_forest(*map(np.concatenate, zip(*found)))
        return pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        quarter, keys, prints = (batch.column(i).to_numpy() for i in range(3))
        rows = quarter, keys, prints.view(np.uint64)
        cut = int(_runs(quarter, keys)[0][-1])
        if held and (quarter[0], keys[0]) != (held[-1][0][0], held[-1][1][0]):
            yield within(*map(np.concatenate, zip(*held)))
            held = []
        if cut:
            yield within(*map(np.concatenate, zip(*held, [c[:cut] for c in rows])))
            held = []
        held.append(tuple(c[cut:] for c in rows))
    if held:
        yield within(*map(np.concatenate, zip(*held)))


def near_fingerprints(prints: DataFrame, column: str = "fingerprint", distance: int = 2) -> DataFrame:
    """``node`` and ``component`` of each distinct fingerprint that lies within ``distance``
    bits of another one or is reached over such ones."""
    quarters = _quarters(distance)
    links = (_index(prints, column, quarters).repartition("quarter", "key").sortWithinPartitions("quarter", "key")
             .mapInArrow(lambda batches: _links(batches, distance, quarters), "a bigint, b bigint"))
    return connected_components(links)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    distance: int = 2) -> DataFrame:
    """Each row's id, ``fingerprint`` (64-bit number) and ``component_id``: the smallest id
    among all texts that can be reached over fingerprints within ``distance`` bits, itself
    included. Rows with a null id take part but lend their id to no component; one in which
    all ids are null has none."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "fingerprints")
    with_fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), shingle=shingle).write.parquet(path)
    prints = spark.read.parquet(path)
    near = near_fingerprints(prints, distance=distance)
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    groups = (firsts.join(near, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = new_work_dir(spark, "fingerprint-components")
    groups.join(smallest, "component").select("fingerprint", "component_id").write.parquet(named)
    # Written first, so that Spark can split a fingerprint that very many rows share.
    return (prints.join(spark.read.parquet(named), "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))
