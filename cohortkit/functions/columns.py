"""Small numeric and date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(num: Column, den: Column, digits: int | None = None) -> Column:
    """100 * num / den as a double; NULL when den is 0. Optionally rounded half up."""
    v = F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))
    return F.round(v, digits) if digits is not None else v


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later``."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.datediff(later, earlier)


def date_lit(d) -> Column:
    return F.lit(d).cast("date")
