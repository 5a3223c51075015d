"""Ordered operations per key that stay balanced when one key is huge.

``row_number() OVER (PARTITION BY user ORDER BY t)`` sends every row of a key
to one task; a key holding a large share of the table then stalls the job.
``sequence_number`` computes the same numbers in balanced steps, given a
*chunk* column that never decreases along the order within a key (for event
streams, the day of the event time):

1. number rows within each (key, chunk) - a window partitioned by both, so a
   hot key is spread over as many tasks as it has chunks;
2. add the row count of the same key in earlier chunks, from a small
   per-(key, chunk) count table joined on (key, chunk).

Every step is a deterministic function of the rows, so a recomputed task
after an executor loss produces the same numbers. Previous/next-row lookups
(``lag``/``lead``) then become equi-joins on (key, sequence number +- 1),
whose composite keys spread evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_number(df: DataFrame, keys: list[str], order_cols: list[str], chunk: Column,
                    out: str = "seq") -> DataFrame:
    """``row_number() over (partition by keys order by order_cols)``, skew-safe.

    ``order_cols`` must order each key's rows totally and ``chunk`` must be
    non-decreasing along that order.
    """
    chunked = df.withColumn("_chunk", chunk)
    local = chunked.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*keys, "_chunk").orderBy(*order_cols)))
    counts = chunked.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        *keys, "_chunk",
        F.coalesce(F.sum("_cnt").over(Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (local.join(offsets, [*keys, "_chunk"])
            .withColumn(out, F.col("_local") + F.col("_offset"))
            .drop("_chunk", "_local", "_offset"))


def neighbour(df: DataFrame, keys: list[str], seq: str, columns: list[str], step: int,
              prefix: str) -> DataFrame:
    """Attach ``columns`` of the row ``step`` positions later (lead) or earlier (lag).

    ``step=-1`` is lag, ``step=1`` lead; absent neighbours give NULLs.
    """
    other = df.select(*keys, (F.col(seq) - step).alias(seq),
                      *[F.col(c).alias(f"{prefix}{c}") for c in columns])
    return df.join(other, [*keys, seq], "left")
