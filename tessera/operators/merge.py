"""Set-based merges for tables without MERGE support.

* ``insert_new``  - insert-only (``ON CONFLICT DO NOTHING``): keys already in
  the table keep their row; of several new rows per key the first by an
  explicit order wins.
* ``upsert``      - insert new keys, replace existing ones with the latest
  incoming row.
* ``add_counts``  - additive counters: incoming deltas are aggregated per key
  first (map-side combine), then added to the stored counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.latest import latest_per_key


def without_keys_of(rows: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key is absent from ``other``; NULL key parts compare equal."""
    theirs = other.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)])
    return rows.join(theirs, cond, "left_anti")


def insert_new(current: DataFrame, incoming: DataFrame, keys: list[str],
               order_cols: list[str] | None = None) -> DataFrame:
    fresh = without_keys_of(incoming, current, keys)
    if order_cols:
        fresh = latest_per_key(fresh, keys, order_cols, earliest=True)
    else:
        fresh = fresh.dropDuplicates(keys)
    return current.unionByName(fresh.select(*current.columns))


def upsert(current: DataFrame, incoming: DataFrame, keys: list[str],
           order_cols: list[str]) -> DataFrame:
    latest = latest_per_key(incoming, keys, order_cols)
    kept = without_keys_of(current, latest, keys)
    return kept.unionByName(latest.select(*current.columns))


def sum_counts(rows: DataFrame, keys: list[str], count_col: str,
               label_cols: list[str] | None = None, label_order: str | None = None) -> DataFrame:
    """One row per key with the sum of its counts; labels follow the latest row by ``label_order``."""
    labels = label_cols or []
    order = [label_order] if label_order else []
    aggs = [F.sum(count_col).cast("bigint").alias(count_col)]
    if labels:
        pick = F.max_by(F.struct(*labels), F.col(label_order)) if label_order else F.max(F.struct(*labels))
        aggs.append(pick.alias("_labels"))
    if label_order:
        aggs.append(F.max(label_order).alias(label_order))
    out = rows.groupBy(*keys).agg(*aggs)
    return out.select(*keys, count_col, *[F.col(f"_labels.{c}").alias(c) for c in labels], *order)


def add_counts(current: DataFrame, deltas: DataFrame, keys: list[str], count_col: str,
               label_cols: list[str] | None = None, label_order: str | None = None) -> DataFrame:
    """Stored counts plus incoming deltas; a stored label is replaced only by a later one."""
    return sum_counts(current.unionByName(deltas.select(*current.columns)), keys, count_col, label_cols, label_order)
