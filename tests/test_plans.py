"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from quarry.jobs import census, films, payments, rentals, reviews, rooms


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", [
    rentals.top_category_by_city_hours, rentals.rental_hours_by_city_category,
    rentals.top_actors_by_rentals, rentals.revenue_by_category, rentals.top_actors_in_category,
    payments.run_lengths, payments.max_after_zero, payments.replace_first_max,
    rooms.room_occupancy, reviews.most_frequent_reviews, census.age_profile_by_race_sex,
    films.sorted_lengths,
])
def test_no_python_and_no_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_scans_are_pruned_and_filtered(spark, sf001):
    df = rentals.top_category_by_city_hours(spark, sf001)
    text = _plan(df)
    assert "ReadSchema: struct<customer_id:bigint,city:string>" in text
    assert "ReadSchema: struct<rental_id" not in text  # rental_id is never read
    census_plan = _plan(census.mean_age_of_men(spark, sf001))
    assert "PushedFilters: [IsNotNull(sex), EqualTo(sex,Male)]" in census_plan


def _read_only_jobs():
    import inspect

    from quarry.jobs import census as c, embeddings as e, films as f, payments as p
    from quarry.jobs import rentals as r, reviews as v, rooms as m

    writes = ("export", "load", "publish", "roundtrip", "clean_reviews", "read_")
    for module in (c, e, f, p, r, v, m):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and not any(w in name for w in writes):
                yield f"{module.__name__.split('.')[-1]}.{name}", fn


@pytest.mark.parametrize("name,job", list(_read_only_jobs()), ids=lambda x: x if isinstance(x, str) else "")
def test_every_job_avoids_cartesian_products(spark, sf001, name, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    python_nodes = ("BatchEvalPython", "ArrowEvalPython", "FlatMapCoGroupsInPandas", "MapInPandas")
    if name != "embeddings.pairwise_distances":
        assert not any(node in plan for node in python_nodes)
