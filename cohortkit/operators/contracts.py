"""Checks of the declared data contracts: required columns, keys, references and value rules.

Parquet enforces none of the declared constraints, so they are measured
here. Every check is an aggregation (count_if per rule in one pass per
table); key and reference checks pre-aggregate by key value before any join,
so a hot key becomes one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# Declared value and range rules: (table, rule name, test as a SQL expression). A NULL test passes.
VALUE_RULES: tuple[tuple[str, str, str], ...] = (
    ("member_demographics", "birth_year_range", "birth_year BETWEEN 1900 AND 2025"),
    ("member_demographics", "sex_values", "sex IN ('F', 'M')"),
    ("member_demographics", "region_values", "region IN ('Northeast', 'Midwest', 'South', 'West')"),
    ("enrollment", "enroll_order", "enroll_end >= enroll_start"),
    ("enrollment", "plan_values", "plan_type IN ('Commercial', 'Medicaid', 'Medicare Advantage')"),
    ("pharmacy_claims", "days_supply_nonneg", "days_supply >= 0"),
    ("vaccine_registry", "dose_number_min", "dose_number >= 1"),
    ("mortality", "death_source_values", "source IN ('NDI', 'SSA_DMF')"),
)


def check_not_null(tables) -> DataFrame:
    """NULL count per required column (zero counts included), one row per rule."""
    parts = []
    for table, cols in REQUIRED_COLUMNS.items():
        agg = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(agg.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("bigint").alias("n_null")) for c in cols]))))
    return _union(parts)


def check_primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """NULL keys, repeated key values and the rows holding them for one table."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    k = F.col(key)
    dup = k.isNotNull() & (F.col("n") >= 2)
    return counts.agg(
        F.coalesce(F.sum(F.when(k.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null_keys"),
        F.count_if(dup).cast("bigint").alias("n_duplicate_keys"),
        F.coalesce(F.sum(F.when(dup, F.col("n"))), F.lit(0)).cast("bigint").alias("n_rows_with_duplicate_key"),
    ).select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "*")


def check_primary_keys(tables) -> DataFrame:
    return _union([check_primary_key(tables[t], t, k) for t, k in PRIMARY_KEYS.items()])


def check_foreign_key(child: DataFrame, parent: DataFrame, child_table: str, child_col: str,
                      parent_table: str, parent_col: str) -> DataFrame:
    """Child rows (and distinct values) whose non-NULL reference has no parent."""
    values = child.where(F.col(child_col).isNotNull()).groupBy(child_col).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(parent_col).alias(child_col)).distinct()
    orphans = values.join(keys, child_col, "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_orphan_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_orphan_values"),
    ).select(F.lit(child_table).alias("child_table"), F.lit(child_col).alias("child_column"),
             F.lit(parent_table).alias("parent_table"), "n_orphan_rows", "n_orphan_values")


def check_foreign_keys(tables) -> DataFrame:
    return _union([check_foreign_key(tables[c], tables[p], c, cc, p, pc) for c, cc, p, pc in FOREIGN_KEYS])


def check_value_rules(tables) -> DataFrame:
    """Rows breaking each value or range rule; a NULL test passes."""
    parts = []
    for table in dict.fromkeys(t for t, _, _ in VALUE_RULES):
        rules = [(name, F.expr(test)) for t, name, test in VALUE_RULES if t == table]
        agg = tables[table].agg(*[F.count_if(~test).alias(name) for name, test in rules])
        parts.append(agg.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("rule_name"),
                     F.col(name).cast("bigint").alias("n_violations")) for name, _ in rules]))))
    return _union(parts)


def row_rule_counts(table: str) -> list[Column]:
    """Counts of NULLs per required column and of rows that break each value rule, to be taken while ``table`` is written."""
    return ([F.count_if(F.col(c).isNull()).alias(f"null {c}") for c in REQUIRED_COLUMNS[table]]
            + [F.count_if(~F.expr(test)).alias(f"rule {name}") for t, name, test in VALUE_RULES if t == table])


def annotate_violations(tables, table: str) -> DataFrame:
    """The table with ``broken_rules``: names of the row-level rules each row breaks.

    NULL rules are named by column, references by child column, value rules
    by rule name; repeated keys are not a row-level rule.
    """
    df = tables[table]
    broken = [F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS[table]]
    broken += [F.when(~F.expr(test), F.lit(name)) for t, name, test in VALUE_RULES if t == table]
    out = df
    for i, (c, cc, p, pc) in enumerate([fk for fk in FOREIGN_KEYS if fk[0] == table]):
        flag = f"_fk{i}"
        keys = tables[p].select(F.col(pc).alias(flag + "_key")).distinct().withColumn(flag, F.lit(True))
        out = out.join(keys, out[cc] == keys[flag + "_key"], "left").drop(flag + "_key")
        broken.append(F.when(F.col(cc).isNotNull() & F.col(flag).isNull(), F.lit(cc)))
    rules = F.filter(F.array(*broken), lambda x: x.isNotNull())
    return out.select(*df.columns, rules.alias("broken_rules"))
