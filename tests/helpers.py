"""Builders for small hand-made tables (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from cohortkit.sources.schemas import SCHEMAS
from cohortkit.sources.tables import Tables


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def tables_from_rows(spark, **rows) -> Tables:
    """Tables built from row lists; tables not given are empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in SCHEMAS}
    return Tables(spark, None, frames)


PRODUCT_ROWS = [
    (62, "HPV vaccine, quadrivalent", d("2006-06-08"), d("2017-05-08")),
    (165, "HPV vaccine, 9-valent", d("2014-12-10"), None),
    (118, "HPV vaccine, bivalent", d("2009-10-16"), d("2016-12-31")),
]
