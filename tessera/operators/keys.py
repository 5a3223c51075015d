"""Surrogate keys for dimension rows.

New natural keys are numbered 1..N in natural-key order after the current
maximum id; keys already in the dimension keep their id, so a reload never
renumbers rows. The numbering uses the distributed row number, so it never
funnels the dimension through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.rank import Order, global_row_number


def assign_surrogate_keys(df: DataFrame, natural_key: list[str], id_col: str = "id",
                          existing: DataFrame | None = None) -> DataFrame:
    """Add ``id_col``: the existing id of each natural key, else max id + rank.

    ``existing`` is the current dimension (with ``id_col`` and the natural key
    columns). The maximum is joined as a one-row frame rather than collected.
    """
    rest = [c for c in df.columns if c != id_col]
    order = [Order(c) for c in natural_key]
    if existing is None:
        ranked = global_row_number(df.select(*rest), order, "_rn")
        return ranked.select(F.col("_rn").cast("bigint").alias(id_col), *rest)
    old = existing.select(id_col, *natural_key)
    matched = df.select(*rest).join(old, natural_key, "left")
    known = matched.where(F.col(id_col).isNotNull()).select(id_col, *rest)
    fresh = matched.where(F.col(id_col).isNull()).select(*rest)
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_base"))
    numbered = (global_row_number(fresh, order, "_rn").crossJoin(F.broadcast(base))
                .select((F.col("_base") + F.col("_rn")).cast("bigint").alias(id_col), *rest))
    return known.unionByName(numbered)
