"""Date and time expressions. Instants are read and bucketed explicitly in UTC, so
results do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def timestamp_literal(value: dt.datetime | None) -> Column:
    """An exact instant as a timestamp literal; ``None`` means the query's start time.

    A naive datetime is taken as UTC.
    """
    if value is None:
        return F.current_timestamp()
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def elapsed_micros(start: Column | str, end: Column | str, as_of: Column) -> Column:
    """Microseconds from ``start`` to ``end``, an open (null) end replaced by ``as_of``."""
    end_col = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", start, F.coalesce(end_col, as_of))


def strict_date(text: Column | str) -> Column:
    """The first 10 characters as a ``yyyy-MM-dd`` calendar date, else null.

    Impossible dates such as 2023-02-30 and loose forms such as 2023-2-3 give null.
    """
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(head, "yyyy-MM-dd"))


def parse_utc_time(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as a UTC instant, whatever the session zone.

    The text gets an explicit ``+00:00`` offset before parsing, so no session zone
    (and no daylight-saving gap) is involved. Malformed text and impossible dates or
    times (2023-02-30, 24:00:00) give null.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(F.concat(t, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss xxx"))


def parse_review_time(text: Column | str) -> Column:
    """A review's ``at`` text as a UTC timestamp; bad text gives null."""
    return parse_utc_time(text)


def whole_years(birthday: Column | str, as_of: Column) -> Column:
    """Completed years from ``birthday`` to ``as_of`` (both dates).

    The year difference, minus one when ``as_of``'s month-day comes before the
    birthday's; a 29 February birthday is reached on 1 March in other years.
    """
    b = F.col(birthday) if isinstance(birthday, str) else birthday
    not_reached = (F.month(as_of) < F.month(b)) | (
        (F.month(as_of) == F.month(b)) & (F.dayofmonth(as_of) < F.dayofmonth(b)))
    return (F.year(as_of) - F.year(b) - F.when(not_reached, 1).otherwise(0)).cast("int")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """The first day of the UTC month of an instant."""
    return F.trunc(utc_day(ts), "month")
