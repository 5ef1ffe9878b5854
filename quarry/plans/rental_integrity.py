"""Integrity checks of the rental tables: key, reference and not-null violations,
counted without failing the job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.operators import integrity as chk


def rental_integrity_check(t: dict[str, DataFrame]) -> DataFrame:
    """One row per declared check of the rental tables: ``check_name, violations``.

    ``t`` maps table names (category, film, actor, film_actor, inventory, renter,
    rental, payment) to DataFrames.
    """
    keys = [("category", "category_id"), ("film", "film_id"), ("actor", "actor_id"),
            ("inventory", "inventory_id"), ("renter", "customer_id"), ("rental", "rental_id"),
            ("payment", "payment_id")]
    refs = [("film", "category_id", "category"),
            ("film_actor", "film_id", "film"),
            ("film_actor", "actor_id", "actor"),
            ("inventory", "film_id", "film"),
            ("rental", "inventory_id", "inventory"),
            ("rental", "customer_id", "renter"),
            ("payment", "rental_id", "rental"),
            ("payment", "customer_id", "renter")]
    names = [f"key:{tab}.{col}" for tab, col in keys] + ["key:film_actor.actor_id+film_id"]
    names += [f"ref:{c}.{col}" for c, col, _ in refs] + ["null:payment.rental_id"]
    checks = [chk.parent_violations(t[tab], key, f"key:{tab}.{key}", [
        (t[child], col, f"ref:{child}.{col}", f"null:{child}.{col}" if f"null:{child}.{col}" in names else None)
        for child, col, parent in refs if parent == tab]) for tab, key in keys]
    checks.append(chk.key_violations(t["film_actor"], ["actor_id", "film_id"],
                                     "key:film_actor.actor_id+film_id", null_is_violation=False))
    return chk.union_checks(t["payment"].sparkSession, checks, names)


def _key_sql(table: str, col: str) -> str:
    return (f"SELECT 'key:{table}.{col}' AS check_name, coalesce(sum(CASE WHEN {col} IS NULL OR n > 1 "
            f"THEN n ELSE 0 END), 0)::BIGINT AS violations FROM (SELECT {col}, count(*) AS n "
            f"FROM {table} GROUP BY {col}) g")


def _ref_sql(child: str, col: str, parent: str, key: str) -> str:
    return (f"SELECT 'ref:{child}.{col}' AS check_name, count(*)::BIGINT AS violations FROM {child} c "
            f"WHERE c.{col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{key} = c.{col})")


RENTAL_INTEGRITY_CHECK_SQL = "\nUNION ALL\n".join([
    _key_sql("category", "category_id"), _key_sql("film", "film_id"), _key_sql("actor", "actor_id"),
    _key_sql("inventory", "inventory_id"), _key_sql("renter", "customer_id"),
    _key_sql("rental", "rental_id"), _key_sql("payment", "payment_id"),
    "SELECT 'key:film_actor.actor_id+film_id', coalesce(sum(CASE WHEN n > 1 "
    "THEN n ELSE 0 END), 0)::BIGINT FROM (SELECT actor_id, film_id, count(*) AS n "
    "FROM film_actor GROUP BY actor_id, film_id) g",
    _ref_sql("film", "category_id", "category", "category_id"),
    _ref_sql("film_actor", "film_id", "film", "film_id"),
    _ref_sql("film_actor", "actor_id", "actor", "actor_id"),
    _ref_sql("inventory", "film_id", "film", "film_id"),
    _ref_sql("rental", "inventory_id", "inventory", "inventory_id"),
    _ref_sql("rental", "customer_id", "renter", "customer_id"),
    _ref_sql("payment", "rental_id", "rental", "rental_id"),
    _ref_sql("payment", "customer_id", "renter", "customer_id"),
    "SELECT 'null:payment.rental_id', count(*) FILTER (WHERE rental_id IS NULL)::BIGINT FROM payment",
])
