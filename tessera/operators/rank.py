"""Ranking over a whole table without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition runs in one task. Two
distributed replacements:

* ``score_rank_bands`` - fixed-size bands (ranks 1-200 score 1, ...). Only the
  first ``band_size * (n_bands - 1)`` ranks need numbering, so a top-k
  (partial per partition, then merged) finds them; everyone else is in the
  last band. The top-k result has a proven size bound and is broadcast.
* ``global_row_number`` - exact 1..N numbering. The rows are range-sorted over all
  tasks and stored with their place within their part; each is then shifted by
  the row count of all earlier parts (one row per part, broadcast). Work grows in
  line with the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

# ``monotonically_increasing_id`` holds the part in the bits above these and the place in the part in these.
PLACE_BITS = 33


@dataclass(frozen=True)
class Order:
    """Ascending sort on a column with explicit NULL placement."""
    col: str
    nulls_last: bool = False

    def column(self) -> Column:
        c = F.col(self.col)
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()


def _orders(order: list[Order | str]) -> list[Order]:
    return [o if isinstance(o, Order) else Order(o) for o in order]


def score_rank_bands(df: DataFrame, key: str | list[str], order: list[Order | str],
                     score_col: str, band_size: int = 200, n_bands: int = 5) -> DataFrame:
    """Add ``score_col`` = 1 + (rank - 1) // band_size, capped at ``n_bands``.

    ``order`` must be a total order (include the key as the last tie-breaker).
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = _orders(order)
    head_size = band_size * (n_bands - 1)
    cols = [o.column() for o in order]
    head = (df.select(*keys, *[o.col for o in order if o.col not in keys]).orderBy(*cols).limit(head_size)
            .withColumn("_rank", F.row_number().over(Window.orderBy(*cols)))
            .select(*keys, ((F.col("_rank") - 1) / band_size + 1).cast("int").alias(score_col)))
    return (df.join(F.broadcast(head), keys, "left")
            .withColumn(score_col, F.coalesce(F.col(score_col), F.lit(n_bands)).cast("int")))


def global_row_number(df: DataFrame, order: list[Order | str], rank_col: str = "rank") -> DataFrame:
    """Exact row_number() over the whole table, computed in parallel.

    ``order`` must be a total order so the numbering is deterministic.
    """
    ranged = df.orderBy(*[o.column() for o in _orders(order)]).withColumn("_id", F.monotonically_increasing_id())
    # Stored before use: a part that is computed again might get other bounds.
    placed = materialize(ranged).withColumn("_part", F.shiftright("_id", PLACE_BITS))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    place = F.col("_id").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return (placed.join(F.broadcast(offsets), "_part").withColumn(rank_col, place + F.col("_offset") + 1)
            .drop("_part", "_id", "_offset"))


def ntile_from_rank(rank: Column, total: Column, n: int) -> Column:
    """``ntile(n)`` from a 1-based rank and the row count (larger buckets first)."""
    q = F.floor(total / n)
    r = total - q * n
    big = r * (q + 1)
    return F.when(rank <= big, F.ceil(rank / (q + 1))).otherwise(
        r + F.ceil((rank - big) / q)).cast("int")
