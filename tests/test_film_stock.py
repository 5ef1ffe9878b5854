"""Days out of copies on a small stock (rentals are made up)."""

import datetime as dt

from quarry.plans.embeddings import label_centre_distances
from quarry.plans.film_stock import film_utilisation


def test_overlapping_late_and_open_rentals(spark):
    t = lambda day, hour=12: dt.datetime(2020, 1, day, hour, tzinfo=dt.timezone.utc)
    film = spark.createDataFrame([(1, "A"), (2, "A")], "film_id long, title string")
    inventory = spark.createDataFrame([(10, 1), (11, 1)], "inventory_id long, film_id long")
    rental = spark.createDataFrame(
        [(10, t(1), t(3)), (10, t(3), t(3, 18)), (10, t(2), t(4)), (10, t(8, 12), t(8, 11)), (11, t(9), None)],
        "inventory_id long, rental_date timestamp, return_date timestamp")
    got = {r["film_id"]: r for r in film_utilisation(film, inventory, rental, dt.date(2020, 1, 2), dt.date(2020, 1, 11)).collect()}
    assert (got[1]["copies"], got[1]["rentals"], got[1]["rentals_per_copy"]) == (2, 5, 2.5)
    assert got[1]["pct_days_out"] == 100 * (3 + 3) / 20  # days 2 to 4, and 9 to 11
    assert (got[2]["copies"], got[2]["rentals"], got[2]["rentals_per_copy"], got[2]["pct_days_out"]) == (0, 0, None, None)


def test_distance_to_label_centres(spark):
    rows = [(1, [0.0, 0.0], 7), (2, [0.0, 8.0], 7), (3, [3.0, 4.0], None), (4, [None, 1.0], 7), (5, [1.0], 8)]
    found = label_centre_distances(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {(r["vec_id"], r["label"], r["own"], r["distance"]) for r in found} == {
        (1, 7, True, 4.0), (2, 7, True, 4.0), (3, 7, False, 3.0), (5, 8, True, 0.0)}
