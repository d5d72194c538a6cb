"""Constraint check of the nine warehouse tables.

Counts violations of every declared key, NOT NULL, unique, foreign-key and length rule.
NOT NULL and length rules of one table are counted in a single pass over it; keys are a
grouped count; foreign keys are anti-joins against the owning dimension's key column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import WAREHOUSE_SPECS
from marketlens.plans.warehouse import Warehouse

RESULT_SCHEMA = "table_name string, rule string, column_name string, violations bigint"


def _row(table: str, rule: str, column: str, violations) -> DataFrame:
    return violations.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                              F.lit(column).alias("column_name"),
                              F.col("v").cast("bigint").alias("violations"))


def _key_violations(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key has a NULL or is shared with another row."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.coalesce(F.sum(F.when(any_null | (F.col("n") > 1), F.col("n"))),
                                 F.lit(0)).alias("v"))


def _unique_violations(df: DataFrame, column: str) -> DataFrame:
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("v"))


def check_constraints(wh: Warehouse, lengths: bool = True) -> DataFrame:
    """One row per (table_name, rule, column_name) with its violation count, 0 included."""
    tables = wh.tables()
    parts: list[DataFrame] = []
    for spec in WAREHOUSE_SPECS:
        df = tables[spec.name]
        if spec.key:
            parts.append(_row(spec.name, "primary_key", ",".join(spec.key),
                              _key_violations(df, spec.key)))
        counted = [(f"not_null:{c}", F.count_if(F.col(c).isNull())) for c in spec.not_null]
        if lengths:
            counted += [(f"length:{c}", F.count_if(F.char_length(F.col(c)) > n))
                        for c, n in spec.lengths.items()]
        if counted:
            # One row of counts becomes one row per rule, so the table is scanned once.
            one_pass = df.agg(F.array(*[
                F.struct(F.lit(label.split(":")[0]).alias("rule"),
                         F.lit(label.split(":")[1]).alias("column_name"),
                         count.cast("bigint").alias("violations")) for label, count in counted]).alias("counts"))
            parts.append(one_pass.select(F.lit(spec.name).alias("table_name"), F.inline("counts")))
        for column in spec.unique:
            parts.append(_row(spec.name, "unique", column, _unique_violations(df, column)))
        for column, (owner, owner_col) in spec.foreign_keys.items():
            keys = tables[owner].select(F.col(owner_col).alias(column))
            missing = df.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
            parts.append(_row(spec.name, "foreign_key", column,
                              missing.agg(F.count(F.lit(1)).alias("v"))))
    return reduce(DataFrame.unionByName, parts)


def empty_result(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RESULT_SCHEMA)
