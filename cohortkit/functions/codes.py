"""Code lookups as JVM-side column expressions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.study import DEFAULT_STUDY, Study


def map_codes(col: Column | str, mapping: dict) -> Column:
    """Look ``col`` up in a literal map; unknown or NULL codes give NULL."""
    col = F.col(col) if isinstance(col, str) else col
    if not mapping:
        return F.lit(None).cast("string")
    m = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.try_element_at(m, col))


def cvx_product(col: Column | str = "cvx_code", study: Study = DEFAULT_STUDY) -> Column:
    """Product name of a registry CVX code."""
    return map_codes(col, study.cvx_to_product)


def cpt_product(col: Column | str = "proc_code", study: Study = DEFAULT_STUDY) -> Column:
    """Product name of a medical-claim CPT code (exact match)."""
    return map_codes(col, study.cpt_to_product)
