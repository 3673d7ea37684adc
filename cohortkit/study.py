"""Study parameters and code sets.

A :class:`Study` is a frozen bundle of every constant a run depends on, so
operators never hard-code disease-specific values. ``DEFAULT_STUDY`` is the
HPV-vaccine / cervical-lesion study the raw feeds were collected for.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Product:
    """One vaccine product and the codes each feed uses for it."""

    name: str
    cvx: int
    cpt: str
    ndc: str


# The three HPV vaccine products: short name, CVX code (registry),
# CPT code (medical claims) and NDC (pharmacy fills).
HPV_PRODUCTS: tuple[Product, ...] = (
    Product("HPV4", 62, "90649", "00006-4045-41"),
    Product("HPV9", 165, "90651", "00006-4121-02"),
    Product("HPV2", 118, "90650", "58160-0830-11"),
)


@dataclass(frozen=True)
class Study:
    """Parameters of one cohort study."""

    study_start: dt.date = dt.date(2006, 1, 1)
    study_end: dt.date = dt.date(2023, 12, 31)
    baseline_days: int = 365
    gap_days: int = 45
    sex: str = "F"
    min_age: int = 18
    onset_lag_days: int = 14
    days_per_year: float = 365.25
    rate_per: float = 1000.0
    # Outcome diagnoses (ICD-10-CM): CIN2, carcinoma in situ of cervix, cervical cancer.
    outcome_dx: tuple[str, ...] = ("N87.1", "D06.9", "C53.9")
    # Cervical screening procedures (CPT): cytology and HPV co-test.
    screening_proc: tuple[str, ...] = ("88175", "87624")
    products: tuple[Product, ...] = field(default=HPV_PRODUCTS)
    # Year in which feasibility profiles compute attained age.
    as_of_year: int = 2023

    @property
    def vaccine_cpt(self) -> tuple[str, ...]:
        return tuple(p.cpt for p in self.products)

    @property
    def vaccine_ndc(self) -> tuple[str, ...]:
        return tuple(p.ndc for p in self.products)

    @property
    def cvx_to_product(self) -> dict[int, str]:
        return {p.cvx: p.name for p in self.products}

    @property
    def cpt_to_product(self) -> dict[str, str]:
        return {p.cpt: p.name for p in self.products}

    def with_(self, **changes) -> "Study":
        return replace(self, **changes)


DEFAULT_STUDY = Study()
