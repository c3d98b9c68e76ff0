"""Lenient reading of the record's text dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}\z"
ISO_TIME_SHAPE = r"(?s)^\d{4}-\d{2}-\d{2}T.*\z"
DMY_SHAPE = r"^\d{2}/\d{2}/\d{4}\z"


def _try_to_date(c: Column, fmt: str) -> Column:
    return F.call_function("try_to_date", c, F.lit(fmt))


def read_date(c: Column) -> Column:
    """Date from text written yyyy-MM-dd (optionally followed by 'T' and a time) or dd/MM/yyyy.

    The text is trimmed first. Other text and impossible dates such as
    31/02/2021 or 0000-00-00 give null.
    """
    t = F.trim(c)
    return F.when(t.rlike(ISO_SHAPE) | t.rlike(ISO_TIME_SHAPE), _try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")).when(
        t.rlike(DMY_SHAPE), _try_to_date(t, "dd/MM/yyyy")
    )


def date_format_kind(c: Column) -> Column:
    """How a date text is written: null, iso, iso_time, dmy, impossible or other.

    Shapes need exact digit counts and no surrounding white space; a text of a
    known shape that names no calendar date is 'impossible'.
    """
    iso_ok = _try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd").isNotNull()
    dmy_ok = _try_to_date(c, "dd/MM/yyyy").isNotNull()
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c.rlike(ISO_SHAPE), F.when(iso_ok, F.lit("iso")).otherwise(F.lit("impossible")))
        .when(c.rlike(ISO_TIME_SHAPE), F.when(iso_ok, F.lit("iso_time")).otherwise(F.lit("impossible")))
        .when(c.rlike(DMY_SHAPE), F.when(dmy_ok, F.lit("dmy")).otherwise(F.lit("impossible")))
        .otherwise(F.lit("other"))
    )


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp without time zone (no session zone involved)."""
    return F.timestamp_diff("MICROSECOND", _epoch(), c)


def ntz_from_micros(us: Column) -> Column:
    """The timestamp without time zone that many microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", us, _epoch())
