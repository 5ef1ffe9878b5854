"""Fingerprints and their groups against brute force."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import simhash
from quarry.llm.components import connected_components


def slow_fingerprint(text):
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n\t", "one", "Two words", "a b c", "A b C d é É a b c d", "x y " * 20_000])
def test_fingerprint(text):
    assert simhash.fingerprint(text.encode()) == slow_fingerprint(text.encode())


def slow_components(prints, distance):
    root = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if bin(a ^ prints[j]).count("1") <= distance:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


@pytest.mark.parametrize("distance", [2, 3])
def test_near_fingerprints_find_every_link(spark, distance):
    rng = np.random.default_rng(distance)
    prints = {int(x) for x in rng.integers(0, 2**64, 40, dtype=np.uint64)}
    for p in list(prints):
        for _ in range(4):
            for bit in rng.integers(0, 64, rng.integers(1, distance + 3)):
                p ^= 1 << int(bit)
            prints.add(p)
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), distance=distance)
    groups = {r["node"]: r["component"] for r in found.collect()}
    want = slow_components(prints, distance)
    labels = [groups.get(p, p) for p in signed]
    assert len(set(zip(want, labels))) == len(set(want)) == len(set(labels))


def test_large_groups_link_like_small_ones(monkeypatch):
    rng = np.random.default_rng(3)
    prints = np.unique(np.uint64(77) ^ (np.uint64(1) << rng.integers(0, 24, (300, 3), dtype=np.uint64)).sum(axis=1, dtype=np.uint64))
    small = simhash.local_forest(*simhash.close_links(prints, 2))
    monkeypatch.setattr(simhash, "SMALL_GROUP", 10)
    large = simhash.local_forest(*simhash.close_links(prints, 2))
    assert np.array_equal(small, large)


def test_index_holds_a_fingerprint_once_for_each_quarter(spark):
    prints = spark.createDataFrame([(5,), (-1,), (5,), (None,)], "fingerprint long")
    index = simhash._index(prints.where("fingerprint IS NOT NULL"), "fingerprint", simhash._quarters(2))
    assert index.count() == 2 * 2 * 4
    assert {r["key"] for r in index.where("print = -1").collect()} == {
        0xFFFFFF00, 0xFFFF00FF, 0xFF00FFFF, 0x00FFFFFF, -1 << 40, 0xFFFF00FF00000000 - (1 << 64), 0xFF00FFFF00000000 - (1 << 64), 0x00FFFFFF00000000}


@pytest.mark.parametrize("distance,small_group", [(0, 3), (1, 3), (2, 3), (2, 1024), (5, 1024)])
def test_links_in_batches_join_what_is_close(monkeypatch, distance, small_group):
    monkeypatch.setattr(simhash, "SMALL_GROUP", small_group)
    rng = np.random.default_rng(distance)
    flips = (np.uint64(1) << rng.integers(0, 64, (90, 3), dtype=np.uint64)) * rng.integers(0, 2, (90, 3), dtype=np.uint64)
    prints = np.unique(np.concatenate([rng.integers(0, 2**64, 20, dtype=np.uint64), np.uint64(2**63 + 99) ^ np.bitwise_xor.reduce(flips, axis=1)]))
    quarters = simhash._quarters(distance)
    rows = sorted((n, int(p) & segment & ~((1 << end) - (1 << first)), int(p)) for p in prints for n, (segment, first, end) in enumerate(quarters))
    batches = [pa.record_batch({"quarter": np.array([r[0] for r in part], np.int32), "key": np.array([r[1] for r in part], np.uint64).view(np.int64),
                                "print": np.array([r[2] for r in part], np.uint64).view(np.int64)}) for part in (rows[i:i + 7] for i in range(0, len(rows), 7))]
    links = [(a, b) for batch in simhash._links(iter(batches), distance, quarters) for a, b in zip(*(c.to_numpy().view(np.uint64).tolist() for c in batch.columns))]
    place = {int(p): i for i, p in enumerate(prints)}
    root = list(range(len(prints)))
    for a, b in links:
        old, new = sorted((root[place[a]], root[place[b]]), reverse=True)
        root = [new if r == old else r for r in root]
    assert root == slow_components([int(p) for p in prints], distance)


def test_groups_of_documents(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(5, long), (3, long), (9, long.replace("w7 ", "W7 ")), (4, None), (2, ""), (8, "something else here"),
            (None, long), (None, "lonely text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("kept apart"))
    found = sorted(((r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert found == sorted([(5, 3), (3, 3), (9, 3), (None, 3), (4, 2), (2, 2), (8, 8), (None, None)], key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_long_paths_and_hubs(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    hub = [(7, i) for i in range(1000, 1300)] + [(5000, 1299), (3, 3)]
    found = connected_components(spark.createDataFrame(path + hub, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect() if r["node"] != r["component"]} == (
        {i: 100 for i in range(101, 161)} | {i: 7 for i in [*range(1000, 1300), 5000]})
