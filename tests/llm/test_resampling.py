"""Drawing documents like a target against a plain version, and the search for the cutoff."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.llm import resampling


def _buckets(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = words + [" ".join(pair) for pair in zip(words, words[1:])]
    return [zlib.crc32(r.encode()) % 10_000 for r in runs], len(words)


def _by_hand(docs, target):
    found = {i: _buckets(text) for i, text in docs}
    source, wanted = Counter(b for x, _ in found.values() for b in x), Counter(b for t in target for b in _buckets(t)[0])
    big, small = sum(source.values()), sum(wanted.values())
    rows = {}
    for i, (buckets, words) in found.items():
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (big + 10_000) / ((source[b] + 1) * (small + 10_000)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words]
    able = sorted((-r[2], i) for i, r in rows.items() if r[3] >= 20)
    ranks = {i: n for n, (_, i) in enumerate(able[:25 * len(able) // 100], 1)}
    return {i: (*r[:3], ranks.get(i)) for i, r in rows.items()}


@pytest.mark.parametrize("size", [0, 3, 500])
def test_whole_draw_against_a_plain_version(spark, size):
    pick = random.Random(size)
    texts = [None, "", "...", "One, two;THREE'four  Éé-漢字 2x", "y" * 3_000 + " z " + "Q" * 70]
    docs = [(i, pick.choice(texts) if i % 9 == 0 else " ".join(pick.choices([f"W{j}" for j in range(60)] + ["ß,", "a.b"], k=pick.choice([5, 19, 20, 90]))))
            for i in range(size)]
    target = [None, "w1 w2 w3 ß a", "w5 w5 w5"]
    got = resampling.resample(spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
                              spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r["doc_id"]: tuple(r)[1:] for r in got.collect()} == _by_hand(docs, target)


@pytest.mark.parametrize("wanted", [1, 333, 1_999, 2_000, 2_001])
def test_cutoff_with_many_equal_scores(spark, wanted):
    # A third of the rows have the same score.
    scored = spark.range(2_000).select("id", F.when(F.col("id") % 3 == 0, 700).otherwise(F.col("id") * 37 % 1_000).alias("score"))
    order = sorted((-r["score"], r["id"]) for r in scored.collect())
    want = None if wanted > 2_000 else (-order[wanted - 1][0], order[wanted - 1][1])
    assert resampling.find_cutoff(scored, wanted, "id", margin=0.0005) == want
