"""Budgets per source and the documents taken for them."""

import pytest
from pyspark.sql import functions as F

from quarry.llm.mixing import mix_sources, source_targets


def test_targets_share_the_excess():
    targets = source_targets({"b": 1000, "a": 10, None: 500, "c": 0})
    assert targets["a"] == 20 and targets["c"] == 0 and sum(targets.values()) == pytest.approx(1.5 * 1510)
    assert targets["b"] / 1 == pytest.approx(targets[None] / 3) or targets[None] == 1000


def test_mix(spark):
    docs = (spark.range(3000).withColumn("source", F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 2 > 0, "b"))
            .withColumn("text", F.repeat(F.lit("word "), (F.col("id") % 17).cast("int")))
            .withColumn("size", F.lit("other")))
    docs = docs.unionByName(docs.where("id < 3")).withColumn("text", F.when(F.col("id") != 20, F.col("text")))
    rows = mix_sources(docs, "id").collect()
    assert len(rows) == 3003
    assert all(r["size"] == (0 if r["id"] == 20 else r["id"] % 17) for r in rows)
    for source in ("hot", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert {r["source_size"] for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= 8
        assert max(r["copies"] for r in own) - min(r["copies"] for r in own) <= 1 and max(r["copies"] for r in own) <= 2
    assert sorted(map(str, mix_sources(docs.repartition(7), "id").collect())) == sorted(map(str, rows))
    assert mix_sources(docs.limit(0), "id").count() == 0


def test_better_documents_are_drawn_more_often(spark):
    docs = spark.range(4000).selectExpr("id", "'s' source", "'a b c' text")
    rows = mix_sources(docs, "id", weight=F.when(F.col("id") < 2000, 1.0).otherwise(0.2), share=0.5).collect()
    good = sum(r["copies"] for r in rows if r["id"] < 2000)
    assert sum(r["copies"] for r in rows) == pytest.approx(2000, abs=1) and good > 1350
