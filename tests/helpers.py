"""Small builders for hand-made test tables."""

from __future__ import annotations

import datetime as dt

from ringscope.sources.tables import SCHEMAS, ddl


def ts(text: str) -> dt.datetime:
    """A naive UTC time from ISO text (the test process runs in UTC)."""
    return dt.datetime.fromisoformat(text)


def table(spark, name: str, rows: list[dict]):
    """A source table of the given name from dicts; missing columns NULL."""
    cols = [c for c, _ in SCHEMAS[name]]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], ddl(name))


def rows_of(df, *cols) -> list[tuple]:
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
