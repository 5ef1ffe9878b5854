"""Every order of the filters against applying them one after another (texts are made up)."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from quarry.llm import filter_audit

MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _failed(text: str, repeated: bool) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, failed in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search(r"[#$%&*|]", text), "E": repeated}.items() if failed}


def _by_hand(docs, labels):
    first, parts, want = {}, {}, {}
    for i, text, source in sorted(docs):
        failed = _failed(text or "", (text or "") in first)
        first.setdefault(text or "", i)
        parts.setdefault(source or "", []).append((failed, labels.get(i, (0, 0))))
    for part, rows in parts.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left, gone = rows, []
            for step, name in enumerate(order, 1):
                out = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                want[part, "".join(order), step] = [len(left), len(out), sum(name in r[0] for r in gone), sum(r[0] == {name} for r in rows),
                                                    sum(r[1][0] == 1 for r in out), sum(r[1][1] == 1 for r in out)]
                gone = gone + out
                shapley[name] += len(out)
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                want[part, "".join(order), step].append(shapley[name])
    return want


def test_all_orders_against_real_filtering(spark):
    pick = random.Random(5)
    texts = ["", None, "É" * 50 + "A", "A" + "é" * 49, "x|y"]
    for _ in range(150):
        words = pick.choices([f"w{i}" for i in range(pick.choice([40, 90, 900]))], k=pick.choice([20, 199, 200, 260]))
        words[:pick.randrange(6)] = ["ABCDEFG"] * pick.choice([0, 1, 4])
        texts.append(" ".join(words) + pick.choice(["", "", " \n", "#"]))
    docs = [(i, pick.choice(texts), pick.choice(["hot", "hot", "web", None, ""])) for i in range(400)]
    labels = {i: (pick.choice([0, 1, None]), pick.choice([0, 1])) for i in range(0, 400, 2)}
    counts = filter_audit.count_failures(spark.createDataFrame(docs, "doc_id long, text string, source string").repartition(5),
                                         spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int"))
    got = {(r["part"], r["filter_order"], r["step"]): [r[m] for m in MEASURES] for r in filter_audit.audit_orders(counts).collect()}
    assert got == _by_hand(docs, labels) and len(got) == 3 * 600


def test_tables_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, part int, failed int")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.count_failures(docs, labels)).count() == 0
