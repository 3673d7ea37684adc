"""cohortkit: observational cohort and survival analytics on Spark DataFrames.

The library turns raw insurance-claims and immunization-registry feeds into a
study cohort, time-varying exposure, outcome ascertainment, incidence rates,
Kaplan-Meier curves and Cox hazard ratios; it also reconciles the registry
against claims to find miscoded records, profiles study feasibility and checks
the declared data contracts. Every step is a DataFrame transformation that
Spark plans, partitions and shuffles; nothing member-level passes through the
Python driver.
"""

from cohortkit.study import Study, DEFAULT_STUDY

__all__ = ["Study", "DEFAULT_STUDY"]
