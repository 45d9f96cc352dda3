"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringscope.config import ADDRESS_PREFIX_PATTERN, COMPOSITE_SEPARATOR


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: str | Column) -> Column:
    """NULL when the text is NULL or blank after trimming, else the text
    unchanged (not trimmed)."""
    c = col(c)
    return F.when(F.trim(c) != F.lit(""), c)


def address_prefix(address: str | Column, pattern: str = ADDRESS_PREFIX_PATTERN) -> Column:
    """Street-level prefix of an address: the leading run of characters whose
    code point lies outside U+0030..U+0078, so the prefix stops at the first
    ASCII digit or Latin letter up to 'x'. Blank addresses and an empty run
    give NULL."""
    prefix = F.regexp_extract(clean(address), pattern, 0)
    return F.when(prefix != F.lit(""), prefix)


def composite_key(first: str | Column, second: str | Column) -> Column:
    """Two cleaned key parts joined by a separator; NULL if either is NULL.

    The separator keeps ('ab', 'c') and ('a', 'bc') apart."""
    return F.concat(col(first), F.lit(COMPOSITE_SEPARATOR), col(second))


def second_of_day(ts: str | Column) -> Column:
    """Whole seconds since midnight (UTC session zone) of a timestamp."""
    ts = col(ts)
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def micros(ts: str | Column) -> Column:
    return F.unix_micros(col(ts))


def time_gap_below(a: str | Column, b: str | Column, seconds: float, strict: bool = True) -> Column:
    """True when two instants are less than (or, not strict, at most)
    `seconds` apart; NULL-safe: false when either is NULL."""
    gap = F.abs(micros(a) - micros(b))
    limit = F.lit(int(round(seconds * 1_000_000)))
    test = gap < limit if strict else gap <= limit
    return F.coalesce(test, F.lit(False))


def value_gap_below(a: str | Column, b: str | Column, limit: float, strict: bool = True) -> Column:
    """True when |a - b| is below (or at most) `limit`; false on NULL."""
    gap = F.abs(col(a) - col(b))
    test = gap < F.lit(limit) if strict else gap <= F.lit(limit)
    return F.coalesce(test, F.lit(False))


def points(condition: Column, value: int) -> Column:
    """`value` when the condition holds, else 0."""
    return F.when(condition, F.lit(value)).otherwise(F.lit(0))


def hundredths(c: str | Column) -> Column:
    """Whole hundredths as a double in the natural unit."""
    return col(c).cast("double") / F.lit(100.0)


def ts_text(ts: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a timestamp, NULL stays NULL."""
    return F.date_format(col(ts), "yyyy-MM-dd HH:mm:ss")


def day_start(day: dt.date) -> Column:
    """Midnight (session time zone, UTC for the jobs) at the start of a day,
    as a timestamp literal that Parquet filter pushdown can use."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp")


def on_or_after_day(ts: str | Column, day: dt.date) -> Column:
    """ts falls on `day` or later; a pushable range test."""
    return col(ts) >= day_start(day)


def on_day(ts: str | Column, day: dt.date) -> Column:
    """ts falls on `day`; a pushable range test."""
    return (col(ts) >= day_start(day)) & (col(ts) < day_start(day + dt.timedelta(days=1)))


def until_day(ts: str | Column, day: dt.date) -> Column:
    """ts falls on `day` or earlier; a pushable range test."""
    return col(ts) < day_start(day + dt.timedelta(days=1))
