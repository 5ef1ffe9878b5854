"""Declared schemas of the tables the reports read.

Reading with a declared schema avoids a schema-inference pass over the data and
makes a changed column type fail loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _I, _D = T.LongType(), T.StringType(), T.IntegerType(), T.DoubleType()
_TS, _DATE = T.TimestampType(), T.DateType()


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Film-rental store.
CATEGORY = _schema(("category_id", _L), ("name", _S), ("last_update", _TS))
FILM = _schema(
    ("film_id", _L), ("title", _S), ("description", _S), ("release_year", _I),
    ("rental_duration", _I), ("rental_rate", T.DecimalType(4, 2)), ("length", _I),
    ("replacement_cost", T.DecimalType(5, 2)), ("rating", _S),
    ("special_features", T.ArrayType(_S)), ("category_id", _L), ("last_update", _TS),
)
ACTOR = _schema(("actor_id", _L), ("first_name", _S), ("last_name", _S), ("last_update", _TS))
FILM_ACTOR = _schema(("actor_id", _L), ("film_id", _L), ("last_update", _TS))
INVENTORY = _schema(("inventory_id", _L), ("film_id", _L), ("store_id", _L), ("last_update", _TS))
RENTER = _schema(
    ("customer_id", _L), ("store_id", _L), ("first_name", _S), ("last_name", _S),
    ("email", _S), ("address_id", _L), ("address", _S), ("district", _S), ("city_id", _L),
    ("city", _S), ("country", _S), ("postal_code", _S), ("phone", _S), ("active", _I),
    ("create_date", _DATE), ("last_update", _TS),
)
RENTAL = _schema(
    ("rental_id", _L), ("rental_date", _TS), ("inventory_id", _L), ("customer_id", _L),
    ("return_date", _TS), ("staff_id", _L), ("last_update", _TS),
)
PAYMENT = _schema(
    ("payment_id", _L), ("customer_id", _L), ("staff_id", _L), ("rental_id", _L),
    ("amount", T.DecimalType(5, 2)), ("payment_date", _TS),
)

# Dormitory deliveries, flattened with each record's position in its file.
ROOMS = _schema(("id", _L), ("name", _S), ("pos_in_file", _L))
STUDENTS = _schema(
    ("id", _L), ("name", _S), ("birthday", _S), ("sex", _S), ("room", _L), ("pos_in_file", _L),
)
# One element of a students JSON-array delivery.
STUDENT_RECORD = _schema(("id", _L), ("name", _S), ("birthday", _S), ("sex", _S), ("room", _L))
ROOM_RECORD = _schema(("id", _L), ("name", _S))
# Loaded tables.
ROOMS_TABLE = _schema(("id", _L), ("name", _S))
STUDENTS_TABLE = _schema(("id", _L), ("name", _S), ("birthday", _DATE), ("sex", _S), ("room_id", _L))

# App-store reviews as the scraper delivers them.
APP_REVIEWS = _schema(
    ("review_id", _S), ("user_name", _S), ("content", _S), ("score", _D),
    ("thumbs_up_count", _L), ("review_created_version", _S), ("at", _S),
    ("reply_content", _S), ("replied_at", _S),
)
CLEAN_REVIEWS = T.StructType(APP_REVIEWS.fields + [T.StructField("created_at", _TS, True)])

# Census survey, one row per person.
CENSUS = _schema(
    ("age", _I), ("workclass", _S), ("fnlwgt", _L), ("education", _S), ("education_num", _I),
    ("marital_status", _S), ("occupation", _S), ("relationship", _S), ("race", _S),
    ("sex", _S), ("capital_gain", _L), ("capital_loss", _L), ("hours_per_week", _I),
    ("native_country", _S), ("salary", _S),
)

# Embedding vectors.
EMBEDDINGS = _schema(("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", _I))

TABLES = {
    "category": CATEGORY, "film": FILM, "actor": ACTOR, "film_actor": FILM_ACTOR,
    "inventory": INVENTORY, "renter": RENTER, "rental": RENTAL, "payment": PAYMENT,
    "rooms": ROOMS, "students": STUDENTS, "app_reviews": APP_REVIEWS, "census": CENSUS,
    "embeddings": EMBEDDINGS,
}
