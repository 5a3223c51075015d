"""Customer RFM segments: recency, frequency and monetary scores 1-5.

Inputs follow the order-system model:

* ``users``          - ``id``
* ``orders``         - ``order_id, order_ts, user_id, cost, status``
* ``orderstatuses``  - ``id, key`` (status id -> key text such as ``Closed``)
* ``orderstatuslog`` - ``id, order_id, status_id, dttm``

Every user is aggregated once (one shuffle by ``user_id``); the three scores
are ranked from that shared aggregate. Ranks are cut into fixed bands of
``band_size`` (ranks 1-200 score 1 ... above 800 score 5) or, with
``band_size=None``, into five ``ntile`` buckets. Ranking ascends by
(greatest status key in text order, metric, user_id): the status key is
compared first, as the order system's scoring does, and the user id breaks ties.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.latest import rows_at_group_max
from tessera.operators.rank import Order, global_row_number, ntile_from_rank, score_rank_bands
from tessera.sinks.tables import write_full_refresh

N_BANDS = 5


def order_current_status(orders: DataFrame, status_log: DataFrame) -> DataFrame:
    """Every order with the status of its latest log entry.

    Log entries tied on the latest ``dttm`` are all kept (one row each); an
    order without log entries appears once with status NULL.
    """
    latest = rows_at_group_max(
        status_log.select("order_id", F.col("status_id").alias("status"), "dttm"),
        ["order_id"], "dttm").drop("dttm")
    return (orders.drop("status").join(latest, "order_id", "left")
            .select("order_id", "user_id", "order_ts", "cost", F.col("status").cast("int")))


def user_metrics(users: DataFrame, orders: DataFrame, statuses: DataFrame,
                 since: dt.date | dt.datetime | str, closed_only: bool = False,
                 closed_key: str = "Closed") -> DataFrame:
    """Per active user: greatest status key, latest order time, order count, cost sum.

    Active users are those in ``users`` with at least one order at or after
    ``since``. The cutoff is a plain timestamp comparison so it reaches the
    Parquet scan as a pushed filter.
    """
    cutoff = F.lit(str(since)).cast("timestamp_ntz")
    keys = statuses.select(F.col("id").alias("status"), F.col("key").alias("status_key"))
    recent = (orders.where(F.col("order_ts") >= cutoff)
              .select("order_id", "user_id", "order_ts", "cost", "status")
              .join(keys, "status", "left"))
    if closed_only:
        recent = recent.where(F.col("status_key") == closed_key)
    recent = recent.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    return recent.groupBy("user_id").agg(
        F.max("status_key").alias("status_key"),
        F.max("order_ts").alias("latest_ts"),
        F.count("order_id").alias("order_count"),
        F.sum("cost").alias("cost_sum"))


def _score(metrics: DataFrame, metric: str, score_col: str, band_size: int | None) -> DataFrame:
    order = [Order("status_key", nulls_last=True), Order(metric, nulls_last=True), Order("user_id")]
    if band_size is not None:
        return score_rank_bands(metrics, "user_id", order, score_col, band_size, N_BANDS)
    total = metrics.agg(F.count(F.lit(1)).alias("_n"))
    ranked = global_row_number(metrics, order, "_rank").crossJoin(F.broadcast(total))
    return (ranked.withColumn(score_col, ntile_from_rank(F.col("_rank"), F.col("_n"), N_BANDS))
            .drop("_rank", "_n"))


def rfm_recency(users, orders, statuses, since, band_size: int | None = 200,
                closed_only: bool = False) -> DataFrame:
    m = user_metrics(users, orders, statuses, since, closed_only)
    return _score(m, "latest_ts", "recency", band_size).select("user_id", "recency")


def rfm_frequency(users, orders, statuses, since, band_size: int | None = 200,
                  closed_only: bool = False) -> DataFrame:
    m = user_metrics(users, orders, statuses, since, closed_only)
    return _score(m, "order_count", "frequency", band_size).select("user_id", "frequency")


def rfm_monetary(users, orders, statuses, since, band_size: int | None = 200,
                 closed_only: bool = False) -> DataFrame:
    m = user_metrics(users, orders, statuses, since, closed_only)
    return _score(m, "cost_sum", "monetary_value", band_size).select("user_id", "monetary_value")


def rfm_segments(users, orders, statuses, since, band_size: int | None = 200,
                 closed_only: bool = False) -> DataFrame:
    """All three scores per user from one shared aggregate."""
    m = user_metrics(users, orders, statuses, since, closed_only)
    scored = _score(m, "latest_ts", "recency", band_size)
    scored = _score(scored, "order_count", "frequency", band_size)
    scored = _score(scored, "cost_sum", "monetary", band_size)
    return scored.select("user_id", "recency", "frequency", "monetary")


def build_rfm_mart(users, orders, statuses, since, target: str,
                   band_size: int | None = 200, closed_only: bool = False) -> DataFrame:
    """Write the segment mart to ``target``, replacing any earlier copy, and read it back."""
    mart = rfm_segments(users, orders, statuses, since, band_size, closed_only)
    write_full_refresh(mart, target)
    return mart.sparkSession.read.parquet(target)
