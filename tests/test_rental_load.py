"""The rental fact table, stockouts, and payments matched to rentals, on made-up rentals."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

import pytest

from quarry.operators.asof import latest_before
from quarry.plans import rental_facts as facts
from quarry.plans.film_stock import film_stockouts
from quarry.plans.renter_behaviour import films_rented_together, renter_retention, unlinked_payments
from quarry.session import new_work_dir

START = dt.datetime(2020, 1, 1)


def _at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def _tables(spark, rentals, payments):
    """Copies 1 to 3 of film 10, copy 4 of a missing film, copy 5 of a film without category."""
    rental = spark.createDataFrame(rentals, "rental_id long, inventory_id long, customer_id long, rental_date timestamp, return_date timestamp")
    payment = spark.createDataFrame(payments, "rental_id long, amount decimal(5,2)")
    inventory = spark.createDataFrame([(1, 10, 1), (2, 10, 1), (3, 10, 2), (4, 99, 1), (5, 11, 2)], "inventory_id long, film_id long, store_id long")
    film = spark.createDataFrame([(10, 7), (11, None)], "film_id long, category_id long")
    category = spark.createDataFrame([(7, "Noir")], "category_id long, name string")
    renter = spark.createDataFrame([(1, "Ulm"), (2, "Bari")], "customer_id long, city string")
    return rental, payment, inventory, film, category, renter


def test_bad_rentals_are_set_aside_with_all_their_reasons(spark):
    rentals = [(1, 1, 1, _at(0), _at(5)), (2, 5, 2, _at(0), None), (3, 8, 1, _at(0), None), (4, 4, 3, _at(0), None),
               (5, 2, 1, _at(9), _at(8)), (6, 3, 1, _at(800), _at(800))]
    payments = [(1, Decimal("4.99")), (1, Decimal("-1.00")), (None, Decimal("3.00")), (77, Decimal("3.00")), (3, Decimal("1.00"))]
    target = new_work_dir(spark, "test-facts")
    for _ in range(2):  # a repeated run replaces both tables
        facts.load_rental_facts(facts.checked_rentals(*_tables(spark, rentals, payments)), target)
        good = {r["rental_id"]: r for r in facts.read_rental_facts(spark, target).collect()}
        bad = {r["rental_id"]: r["reasons"] for r in facts.read_bad_rentals(spark, target).collect()}
        assert bad == {3: ["unknown copy"], 4: ["unknown film", "unknown renter"], 5: ["returned before rented"]}
        assert {k: (r["city"], r["store_id"], r["category"], r["payments"], r["paid"]) for k, r in good.items()} == {
            1: ("Ulm", 1, "Noir", 2, Decimal("3.99")), 2: ("Bari", 2, None, 0, 0), 6: ("Ulm", 2, "Noir", 0, 0)}
    assert good[6]["month"] == dt.date(2020, 2, 1)
    with pytest.raises(ValueError):
        facts.load_rental_facts(facts.checked_rentals(spark.read.parquet(f"{target}/rentals=good").withColumn(
            "inventory_id", facts.F.lit(1)), *_tables(spark, rentals, payments)[1:]), target)


def test_fact_table_with_a_third_of_all_rentals_in_one_film(spark):
    rentals = [(i, 1 if i % 3 == 0 else 5 - i % 2 * 3, 1 + i % 2, _at(i), None) for i in range(6_000)]
    target = new_work_dir(spark, "test-facts")
    facts.load_rental_facts(facts.checked_rentals(*_tables(spark, rentals, [(i, Decimal(1)) for i in range(6_000)])), target)
    found = facts.read_rental_facts(spark, target)
    assert found.count() == found.where("payments = 1 AND paid = 1").count() == 6_000
    assert facts.read_bad_rentals(spark, target).isEmpty()


def _stockouts_by_minute(rentals, copies, minutes):
    """Whether all copies are out, minute by minute."""
    found = {}
    for place in set(copies.values()):
        own = [c for c, p in copies.items() if p == place]
        out = {c: set().union(*(range(max(s, 0), min(minutes if e is None else e, minutes)) for i, s, e in rentals if i == c)) for c in own}
        none_left = sorted(set.intersection(*out.values()))
        found[place] = (sum(m - 1 not in none_left for m in none_left), len(none_left))
    return found


def test_stockouts_against_every_minute(spark):
    # One film holds a third of all rentals; some are open, overlap, touch, or end before they begin.
    pick = random.Random(4)
    copies = {c: (1, 1) if c < 3 else (1 + c // 4, 1 + c % 2) for c in range(12)}
    rentals = []
    for i in range(420):
        start = pick.randrange(-300, 5_760)
        end = None if i % 90 == 0 else start + pick.choice([0, -5, 60, 300, 1_440 if i % 3 == 0 else 200])
        rentals.append((pick.randrange(3) if i % 3 == 0 else pick.randrange(14), start, end))
    rental = spark.createDataFrame([(c, _at(s / 60), None if e is None else _at(e / 60)) for c, s, e in rentals],
                                   "inventory_id long, rental_date timestamp, return_date timestamp")
    inventory = spark.createDataFrame([(c, *p) for c, p in copies.items()], "inventory_id long, film_id long, store_id long")
    got = film_stockouts(inventory, rental, dt.date(2020, 1, 1), dt.date(2020, 1, 4), slice_length=dt.timedelta(hours=7))
    got = {(r["film_id"], r["store_id"]): (r["stockouts"], round(r["hours_out"] * 60, 6)) for r in got.collect()}
    want = _stockouts_by_minute(rentals, copies, 5_760)
    assert got == want and sum(n for n, _ in want.values()) > 5


def test_latest_before_against_every_pair(spark):
    pick = random.Random(9)
    facts_ = [(1 if i % 3 == 0 else pick.randrange(6), _at(pick.randrange(3_000)), i) for i in range(600)] + [(None, _at(1), 900), (2, None, 901)]
    asked = [(i, 1 if i % 3 == 0 else pick.choice([0, 2, 5, 8, None]), _at(pick.randrange(-50, 3_000))) for i in range(300)] + [(300, 1, None)]
    got = latest_before(spark.createDataFrame(asked, "id long, k long, t timestamp"),
                        spark.createDataFrame(facts_, "k long, since timestamp, no long"), "k", "t", "since", "no", dt.timedelta(days=9))
    found = {r["id"]: r["match"] and tuple(r["match"]) for r in got.collect()}
    for i, key, time in asked:
        earlier = [(s, n) for k, s, n in facts_ if None not in (key, time, s) and k == key and s <= time]
        assert found.pop(i) == max(earlier, default=None)
    assert not found


def test_payments_without_rentals(spark):
    payment = spark.createDataFrame([(1, 5, 1, _at(3), Decimal(2)), (2, 5, None, _at(3), Decimal(0)), (3, 5, 44, _at(1), Decimal(-1)),
                                     (4, 6, 44, _at(9), Decimal(1))],
                                    "payment_id long, customer_id long, rental_id long, payment_date timestamp, amount decimal(5,2)")
    rental = spark.createDataFrame([(1, 5, _at(2)), (2, 5, _at(3)), (3, 5, _at(3)), (4, 7, _at(0))], "rental_id long, customer_id long, rental_date timestamp")
    got = {r["payment_id"]: (r["matched_rental_id"], r["rental_date"]) for r in unlinked_payments(payment, rental).collect()}
    assert got == {2: (3, _at(3)), 3: (None, None), 4: (None, None)}


def test_retention_shows_months_without_returns(spark):
    rental = spark.createDataFrame([(1, _at(0)), (1, _at(5)), (2, _at(24)), (2, _at(24 * 70)), (3, _at(24 * 40))], "customer_id long, rental_date timestamp")
    got = [tuple(r) for r in renter_retention(rental).orderBy("cohort", "months_since").collect()]
    january, february = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    assert got == [(january, 0, 2, 2, 100.0), (january, 1, 2, 0, 0.0), (january, 2, 2, 1, 50.0), (february, 0, 1, 1, 100.0), (february, 1, 1, 0, 0.0)]


def test_films_that_share_renters(spark):
    # Renter 1 is a walk-in account with a third of all rentals; renter 2 takes every copy twice.
    renters = {10: [1, 2, 3, 4], 20: [1, 2, 3], 30: [1, 2, 4, 5], 40: [1, 2], 50: [3, 4, 5], 60: [1, 6]}
    inventory = spark.createDataFrame([(f + copy, f) for f in renters for copy in (0, 1)], "inventory_id long, film_id long")
    rows = [(f + copy, r) for f, who in renters.items() for r in who for copy in ((0, 1) if r == 2 else (0,))]
    rental = spark.createDataFrame(rows + [(10, 1)] * 12 + [(999, 5)] * 3, "inventory_id long, customer_id long")
    got = [tuple(r) for r in films_rented_together(rental, inventory).orderBy("film_id", "position").collect()]
    assert got == [(10, 1, 20, 3, 3 / 4), (10, 2, 30, 3, 3 / 5), (20, 1, 10, 3, 3 / 4), (30, 1, 10, 3, 3 / 5)]
    every = films_rented_together(rental, inventory, k=1, min_common=1).orderBy("film_id").collect()
    assert [(r["film_id"], r["other_film_id"]) for r in every] == [(10, 20), (20, 10), (30, 10), (40, 20), (50, 10), (60, 40)]


def test_missing_renters_and_films_form_no_pairs(spark):
    # Rentals without a renter count as one more renter of their film, but connect no films.
    inventory = spark.createDataFrame([(1, 10), (2, 20), (3, None), (None, 30)], "inventory_id long, film_id long")
    rows = [(copy, r) for copy in (1, 2, 3, None) for r in (5, 6, 7, None, None)] + [(2, 8)]
    rental = spark.createDataFrame(rows, "inventory_id long, customer_id long")
    for min_common in (1, 2, 3):
        got = [tuple(r) for r in films_rented_together(rental, inventory, min_common=min_common).orderBy("film_id").collect()]
        assert got == [(10, 1, 20, 3, 3 / 6), (20, 1, 10, 3, 3 / 6)]
    assert films_rented_together(rental, inventory, min_common=4).isEmpty()


def test_films_that_share_renters_read_the_rentals_once(spark, tmp_path):
    spark.createDataFrame([(f, f) for f in range(6)], "inventory_id long, film_id long").write.parquet(f"{tmp_path}/inventory")
    spark.createDataFrame([(f, r) for f in range(6) for r in range(f, 9)], "inventory_id long, customer_id long").write.parquet(f"{tmp_path}/rental")
    found = films_rented_together(spark.read.parquet(f"{tmp_path}/rental"), spark.read.parquet(f"{tmp_path}/inventory"))
    found.collect()
    ran = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[inventory_id#\d+L?,customer_id", ran)) == 1
