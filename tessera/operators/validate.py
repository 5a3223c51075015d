"""Constraint checks on Parquet tables, which enforce none themselves.

Each rule yields a violation count. Check rules count rows whose condition is
false (NULL passes, as in SQL). Unique rules count rows whose non-NULL key
value occurs on more than one row. Reference rules count rows whose non-NULL
value is absent from a referenced column. All check rules of one table are
evaluated in a single aggregation pass over it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Rule:
    rule: str
    table: str
    kind: str  # "check", "unique" or "reference"
    condition: Column | None = None
    columns: list[str] = field(default_factory=list)
    ref: DataFrame | None = None
    ref_column: str | None = None
    where: Column | None = None


def duplicate_key_rows(df: DataFrame, keys: list[str], null_counts: bool = False,
                       out_col: str = "key_violations") -> DataFrame:
    """One-row DataFrame: rows whose key value also occurs on another row."""
    rows = df.select(*keys)
    if not null_counts:
        rows = rows.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
                      .cast("bigint").alias(out_col))


def _count_rule(rule: Rule, df: DataFrame) -> DataFrame:
    if rule.where is not None:
        df = df.where(rule.where)
    if rule.kind == "unique":
        out = duplicate_key_rows(df, rule.columns, null_counts=False, out_col="violations")
    elif rule.kind == "reference":
        col = rule.columns[0]
        vals = df.select(F.col(col).alias("_v")).where(F.col("_v").isNotNull())
        ref = rule.ref.select(F.col(rule.ref_column).alias("_v"))
        out = vals.join(ref, "_v", "left_anti").agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
    else:
        raise ValueError(rule.kind)
    return out.select(F.lit(rule.rule).alias("rule"), F.lit(rule.table).alias("table_name"),
                      "violations")


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def count_violations(tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """One row per rule: ``rule, table_name, violations`` (zero counts included)."""
    parts = []
    checks_by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r.kind == "check":
            checks_by_table.setdefault(r.table, []).append(r)
        else:
            parts.append(_count_rule(r, tables[r.table]))
    for table, checks in checks_by_table.items():
        df = tables[table]
        aggs = []
        for i, r in enumerate(checks):
            failed = ~r.condition
            if r.where is not None:
                failed = r.where & failed
            aggs.append(F.sum(F.when(failed, 1).otherwise(0)).cast("bigint").alias(f"_r{i}"))
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{_quote(r.rule)}', '{_quote(table)}', coalesce(_r{i}, 0L)"
                          for i, r in enumerate(checks))
        parts.append(wide.selectExpr(f"stack({len(checks)}, {stack}) AS (rule, table_name, violations)"))
    return reduce(DataFrame.unionByName, parts)
