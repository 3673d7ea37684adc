"""Access to the raw tables of one data folder.

Each table is one Parquet file or folder named ``<table>.parquet`` under a base
path. Reads always apply the declared schema, so Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources.schemas import SCHEMAS


def table_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Typed scan of one raw table under ``base``."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(base, table))


@dataclass
class Tables:
    """Lazily read raw tables of one folder; a table may be replaced by a DataFrame.

    Replacing a table (``tables.replace(vaccine_registry=df)``) lets a job run
    on a derived input, such as a registry with flagged records removed or a
    snapshot of the rows loaded before a cut-off.
    """

    spark: SparkSession
    base: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            if name in self.overrides:
                return self.overrides[name]
            if self.base is None:
                raise KeyError(f"table {name} is not available")
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Tables":
        merged = dict(self.overrides)
        merged.update(tables)
        return Tables(self.spark, self.base, merged)


def load_tables(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)
