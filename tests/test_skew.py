"""A copy holding a third of all rentals: adaptive execution splits the skewed join
and results stay exact; series of a hot customer spread over many tasks."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal

import pytest

from quarry import schemas
from quarry.operators import sequences as S
from quarry.plans import rentals as R

UTC = dt.timezone.utc
SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@contextlib.contextmanager
def _conf(spark, settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _rows(schema, rows):
    names = [f.name for f in schema.fields]
    return [tuple(r.get(n) for n in names) for r in rows]


@pytest.fixture(scope="module")
def skewed(spark):
    # Synthetic rentals made up for the test: copy 1 holds a third of them.
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rentals = []
    for i in range(30_000):
        copy = 1 if i % 3 == 0 else 2 + i % 600
        rentals.append({"rental_id": i, "customer_id": i % 50, "inventory_id": copy,
                        "rental_date": start, "return_date": start + dt.timedelta(hours=1 + i % 5)})
    rental = spark.createDataFrame(_rows(schemas.RENTAL, rentals), schemas.RENTAL).repartition(8)
    inventory = spark.createDataFrame(_rows(schemas.INVENTORY, [
        {"inventory_id": c, "film_id": c % 40} for c in range(1, 602)]), schemas.INVENTORY)
    film = spark.createDataFrame(_rows(schemas.FILM, [
        {"film_id": f, "title": f"F{f}", "category_id": f % 4} for f in range(40)]), schemas.FILM)
    category = spark.createDataFrame(_rows(schemas.CATEGORY, [
        {"category_id": c, "name": f"G{c}"} for c in range(4)]), schemas.CATEGORY)
    renter = spark.createDataFrame(_rows(schemas.RENTER, [
        {"customer_id": c, "city": f"city-{c % 7}"} for c in range(50)]), schemas.RENTER)
    return dict(rental=rental, inventory=inventory, film=film, category=category, renter=renter,
                raw=rentals)


def test_skewed_copy_join_is_split_and_exact(spark, skewed):
    t = skewed
    with _conf(spark, SKEW_CONF):
        df = R.rental_hours_by_city_category(t["rental"], t["renter"], t["inventory"], t["film"],
                                             t["category"], as_of=dt.datetime(2025, 1, 1, tzinfo=UTC))
        got = {(r["city"], r["category"]): (r["rentals"], r["total_hours"]) for r in df.collect()}
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
    assert "skew=true" in out.getvalue()
    want = {}
    for r in t["raw"]:
        key = (f"city-{r['customer_id'] % 7}", f"G{(r['inventory_id'] % 40) % 4}")
        n, h = want.get(key, (0, 0.0))
        want[key] = (n + 1, h + (r["return_date"] - r["rental_date"]).total_seconds() / 3600)
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9 for k in want)


def test_hot_series_spreads_over_tasks(spark):
    # One made-up customer owns a third of 9,000 payments.
    rows = [(0 if i % 3 == 0 else 1 + i % 97, i, Decimal(i % 4)) for i in range(9_000)]
    df = spark.createDataFrame(rows, "series_id bigint, pos bigint, value decimal(5,2)")
    sorted_rows = S.sorted_series(df, "series_id", "pos", "value", partitions=30)
    per_task = [r["count"] for r in sorted_rows.where("series_id = 0").groupBy("__part").count().collect()]
    assert len(per_task) > 5 and max(per_task) < 1_000
    assert S.partition_edges(sorted_rows, "series_id", "pos", "value").count() <= 30
    runs = S.run_lengths(df, "series_id", "pos", "value", partitions=30)
    hot = sorted((r["run"], r["length"]) for r in runs.where("series_id = 0").collect())
    assert sum(n for _, n in hot) == 3_000 and [r for r, _ in hot] == list(range(1, len(hot) + 1))


def test_salted_join_gives_the_same_hours(spark, skewed):
    t = skewed
    as_of = dt.datetime(2025, 1, 1, tzinfo=UTC)
    args = (t["rental"], t["renter"], t["inventory"], t["film"], t["category"])
    plain = sorted(map(tuple, R.rental_hours_by_city_category(*args, as_of=as_of).collect()))
    salted = sorted(map(tuple, R.rental_hours_by_city_category(*args, as_of=as_of, salt_buckets=8).collect()))
    assert plain == salted
    leaders = sorted(map(tuple, R.top_category_by_city_hours(*args, as_of=as_of, salt_buckets=8).collect()))
    assert leaders == sorted(map(tuple, R.top_category_by_city_hours(*args, as_of=as_of).collect()))


def test_salted_join_spreads_a_hot_key(spark):
    from pyspark.sql import functions as F

    from quarry.operators.joins import salted_join

    rows = [(i, 1 if i % 3 == 0 else i % 50) for i in range(3_000)]
    facts = spark.createDataFrame(rows, "id bigint, k bigint")
    dims = spark.createDataFrame([(k, f"d{k}") for k in range(1, 50)], "k bigint, label string")
    joined = salted_join(facts, dims, ["k"], 6, spread_by=["id"])
    assert joined.count() == sum(1 for _, k in rows if k != 0)
    left = salted_join(facts, dims, ["k"], 6, how="left", spread_by=["id"])
    assert left.count() == len(rows) and left.where("label IS NULL").count() == sum(1 for _, k in rows if k == 0)
    hot = joined.where("k = 1").groupBy(F.pmod(F.xxhash64("id"), F.lit(6))).count().collect()
    assert len(hot) == 6
