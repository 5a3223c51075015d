"""Latest (or first) row per key.

``max_by``/``min_by`` over a struct of the ordering columns runs as a hash
aggregate with map-side partial aggregation, so a hot key is reduced on every
mapper before the shuffle instead of piling whole groups into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_cols: list[str],
                   earliest: bool = False) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order_cols`` tuple.

    ``order_cols`` should make the order total; ties otherwise resolve arbitrarily.
    Rows whose ordering tuple is entirely NULL lose to any non-NULL one.
    """
    payload = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in order_cols])
    row = F.struct(*[F.col(c) for c in payload])
    pick = F.min_by if earliest else F.max_by
    return (df.groupBy(*keys).agg(pick(row, order).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload]))


def rows_at_group_max(df: DataFrame, keys: list[str], order_col: str | Column) -> DataFrame:
    """Every row whose ``order_col`` equals its key's maximum (ties are all kept).

    Computed as a per-key aggregate joined back on (key, max): both sides are
    partitioned by the key, so the join adds no second shuffle of the rows.
    """
    col = F.col(order_col) if isinstance(order_col, str) else order_col
    tmp = df.withColumn("_order", col)
    best = tmp.groupBy(*keys).agg(F.max("_order").alias("_order"))
    return tmp.join(best, [*keys, "_order"], "inner").drop("_order")
