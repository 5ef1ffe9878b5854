"""Rental reports on small hand-made tables with ties, namesakes and missing values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from quarry import schemas
from quarry.plans import rentals as R
from quarry.plans.rental_integrity import rental_integrity_check

UTC = dt.timezone.utc
AS_OF = dt.datetime(2025, 1, 1, tzinfo=UTC)


def _ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC) if s else None


def _df(spark, schema, rows):
    names = [f.name for f in schema.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def t(spark):
    # Titles, names, cities, times and amounts are made up for the test.
    category = _df(spark, schemas.CATEGORY, [
        {"category_id": 1, "name": "Children"}, {"category_id": 2, "name": "Drama"},
        {"category_id": 3, "name": "Drama"}, {"category_id": 4, "name": "Empty"}])
    film = _df(spark, schemas.FILM, [
        {"film_id": 10, "title": "A", "category_id": 1}, {"film_id": 11, "title": "B", "category_id": 1},
        {"film_id": 12, "title": "C", "category_id": 2}, {"film_id": 13, "title": "D", "category_id": 3},
        {"film_id": 14, "title": None, "category_id": None}, {"film_id": 15, "title": "F", "category_id": 99}])
    actor = _df(spark, schemas.ACTOR, [
        {"actor_id": 1, "first_name": "ANN", "last_name": "LEE"},
        {"actor_id": 2, "first_name": "ANN", "last_name": "LEE"},  # a namesake
        {"actor_id": 3, "first_name": None, "last_name": "SOLO"},
        {"actor_id": 4, "first_name": "BO", "last_name": "KIM"}])
    film_actor = _df(spark, schemas.FILM_ACTOR, [
        {"actor_id": a, "film_id": f} for a, f in [(1, 10), (1, 11), (2, 10), (2, 11), (3, 10), (4, 12), (5, 10)]])
    inventory = _df(spark, schemas.INVENTORY, [
        {"inventory_id": i, "film_id": f} for i, f in [(100, 10), (101, 11), (102, 12), (103, 13), (104, 14)]])
    renter = _df(spark, schemas.RENTER, [
        {"customer_id": 1, "city": "Abu-Dhabi", "active": 1},
        {"customer_id": 2, "city": "athens", "active": 0},
        {"customer_id": 3, "city": "athens", "active": None},
        {"customer_id": 4, "city": "Zurich", "active": 2},
        {"customer_id": 5, "city": "Zurich", "active": 0}])
    rental = _df(spark, schemas.RENTAL, [
        {"rental_id": 1, "customer_id": 1, "inventory_id": 100, "rental_date": _ts("2024-12-31T00:00:00"),
         "return_date": _ts("2024-12-31T01:30:00.5")},
        {"rental_id": 2, "customer_id": 1, "inventory_id": 102, "rental_date": _ts("2024-12-31T12:00:00"),
         "return_date": None},  # still out at as_of: 12 hours
        {"rental_id": 3, "customer_id": 2, "inventory_id": 101, "rental_date": _ts("2024-01-01T00:00:00"),
         "return_date": _ts("2024-01-01T02:00:00")},
        {"rental_id": 4, "customer_id": 2, "inventory_id": 103, "rental_date": _ts("2024-01-01T00:00:00"),
         "return_date": _ts("2024-01-01T02:00:00")},
        {"rental_id": 5, "customer_id": 5, "inventory_id": 999, "rental_date": _ts("2024-01-01T00:00:00"),
         "return_date": _ts("2024-01-01T02:00:00")}])
    payment = _df(spark, schemas.PAYMENT, [
        {"payment_id": 1, "customer_id": 1, "rental_id": 1, "amount": Decimal("5.00")},
        {"payment_id": 2, "customer_id": 1, "rental_id": 1, "amount": Decimal("-1.00")},
        {"payment_id": 3, "customer_id": 2, "rental_id": 3, "amount": Decimal("2.50")},
        {"payment_id": 4, "customer_id": 2, "rental_id": None, "amount": Decimal("100.00")},
        {"payment_id": 5, "customer_id": 2, "rental_id": 4, "amount": Decimal("3.00")}])
    return dict(category=category, film=film, actor=actor, film_actor=film_actor, inventory=inventory,
                renter=renter, rental=rental, payment=payment)


def test_films_per_category_merges_names_and_skips_empty(t):
    got = {r["category_name"]: r["films_amount"] for r in R.films_per_category(t["film"], t["category"]).collect()}
    assert got == {"Children": 2, "Drama": 2}


def test_top_actors_tie_cut_by_id_and_namesakes_apart(t):
    got = R.top_actors_by_rentals(t["rental"], t["inventory"], t["film_actor"], t["actor"], k=2).collect()
    assert [(r["actor_name"], r["total_rentals"]) for r in got] == [("ANN LEE", 2), ("ANN LEE", 2)]
    totals = {r["actor_id"]: (r["actor_name"], r["total_rentals"]) for r in
              R.actor_rental_totals(t["rental"], t["inventory"], t["film_actor"], t["actor"]).collect()}
    assert totals == {1: ("ANN LEE", 2), 2: ("ANN LEE", 2), 3: ("SOLO", 1), 4: ("BO KIM", 1)}


def test_revenue_includes_refunds_and_repeat_payments(t):
    got = {r["category_id"]: (r["payments"], r["total_spent"]) for r in
           R.revenue_by_category(t["payment"], t["rental"], t["inventory"], t["film"], t["category"]).collect()}
    assert got == {1: (3, Decimal("6.50")), 3: (1, Decimal("3.00"))}
    top = R.top_category_by_revenue(t["payment"], t["rental"], t["inventory"], t["film"], t["category"]).collect()
    assert [(r["name"], r["total_spent"]) for r in top] == [("Children", Decimal("6.50"))]


def test_films_not_in_inventory_keeps_null_title(t):
    got = sorted((r["film_id"], r["title"]) for r in R.films_not_in_inventory(t["film"], t["inventory"]).collect())
    assert got == [(15, "F")]


def test_top_actors_in_category_dense_ranks(t):
    got = sorted((r["fullname"], r["film_amount"], r["rank"]) for r in
                 R.top_actors_in_category(t["category"], t["film"], t["film_actor"], t["actor"], n=2).collect())
    assert got == [("ANN LEE", 2, 1), ("ANN LEE", 2, 1), ("SOLO", 1, 2)]


def test_activity_ignores_other_active_values(t):
    got = {r["city"]: (r["active_customers"], r["inactive_customers"])
           for r in R.customer_activity_by_city(t["renter"]).collect()}
    assert got == {"Abu-Dhabi": (1, 0), "athens": (0, 1), "Zurich": (0, 1)}


def test_city_hours_keep_fractions_and_open_rentals(t):
    got = {(r["city"], r["category"]): (r["rentals"], r["total_hours"]) for r in R.rental_hours_by_city_category(
        t["rental"], t["renter"], t["inventory"], t["film"], t["category"], as_of=AS_OF).collect()}
    assert got == {("Abu-Dhabi", "Children"): (1, 1.5 + 0.5 / 3600), ("Abu-Dhabi", "Drama"): (1, 12.0),
                   ("athens", "Children"): (1, 2.0), ("athens", "Drama"): (1, 2.0)}
    leaders = sorted((r["city"], r["category"]) for r in R.top_category_by_city_hours(
        t["rental"], t["renter"], t["inventory"], t["film"], t["category"], as_of=AS_OF).collect())
    assert leaders == [("Abu-Dhabi", "Drama"), ("athens", "Children"), ("athens", "Drama")]


def test_integrity_counts(t):
    got = {r["check_name"]: r["violations"] for r in rental_integrity_check(t).collect()}
    assert len(got) == 17
    assert got["ref:film.category_id"] == 1
    assert got["ref:film_actor.actor_id"] == 1
    assert got["ref:rental.inventory_id"] == 1
    assert got["null:payment.rental_id"] == 1
    assert got["key:film.film_id"] == 0
