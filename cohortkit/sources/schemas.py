"""Declared schemas of the eight raw tables.

Nothing is inferred: codes that look numeric (procedure codes, place of
service) stay strings, and ``cvx_code`` stays an integer.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, TS = T.StringType(), T.DateType(), T.IntegerType(), T.LongType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "member_demographics": _schema(
        ("member_id", S), ("birth_year", I), ("sex", S), ("region", S)),
    "enrollment": _schema(
        ("enroll_id", S), ("member_id", S), ("enroll_start", D), ("enroll_end", D), ("plan_type", S)),
    "provider": _schema(
        ("provider_id", S), ("specialty", S), ("region", S)),
    "medical_claims": _schema(
        ("claim_id", S), ("member_id", S), ("claim_date", D), ("dx_code", S), ("proc_code", S),
        ("place_of_service", S), ("provider_id", S), ("received_at", TS)),
    "pharmacy_claims": _schema(
        ("pharmacy_claim_id", S), ("member_id", S), ("fill_date", D), ("ndc", S),
        ("days_supply", I), ("received_at", TS)),
    "vaccine_registry": _schema(
        ("registry_id", S), ("member_id", S), ("dose_date", D), ("cvx_code", L),
        ("dose_number", I), ("source", S), ("received_at", TS)),
    "mortality": _schema(
        ("member_id", S), ("death_date", D), ("source", S)),
    "product_availability": _schema(
        ("cvx_code", L), ("product_name", S), ("available_from", D), ("available_to", D)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Primary key of each table.
PRIMARY_KEYS: dict[str, str] = {
    "member_demographics": "member_id",
    "enrollment": "enroll_id",
    "provider": "provider_id",
    "medical_claims": "claim_id",
    "pharmacy_claims": "pharmacy_claim_id",
    "vaccine_registry": "registry_id",
    "mortality": "member_id",
    "product_availability": "cvx_code",
}

# Columns the declared schema requires to be non-NULL, per table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "member_demographics": ("member_id", "birth_year", "sex", "region"),
    "enrollment": ("enroll_id", "member_id", "enroll_start", "enroll_end", "plan_type"),
    "provider": ("provider_id", "specialty", "region"),
    "medical_claims": ("claim_id", "member_id", "claim_date"),
    "pharmacy_claims": ("pharmacy_claim_id", "member_id", "fill_date", "ndc", "days_supply"),
    "vaccine_registry": ("registry_id", "member_id", "dose_date", "cvx_code", "dose_number", "source"),
    "mortality": ("member_id", "death_date", "source"),
    "product_availability": ("cvx_code", "product_name", "available_from"),
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("enrollment", "member_id", "member_demographics", "member_id"),
    ("medical_claims", "member_id", "member_demographics", "member_id"),
    ("medical_claims", "provider_id", "provider", "provider_id"),
    ("pharmacy_claims", "member_id", "member_demographics", "member_id"),
    ("vaccine_registry", "member_id", "member_demographics", "member_id"),
    ("mortality", "member_id", "member_demographics", "member_id"),
)
