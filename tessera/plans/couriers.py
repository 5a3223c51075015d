"""Courier pay: courier dimension, delivery fact and the monthly courier ledger.

Both inputs are full listings pulled page by page, so each run replaces the
staged listing and its table; repeated records from paging count once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.keys import assign_surrogate_keys
from tessera.operators.latest import latest_per_key
from tessera.sinks.tables import write_full_refresh


@dataclass(frozen=True)
class PayTier:
    """Orders in a month whose mean rating is below ``below`` earn max(rate x sum, floor)."""
    below: str | None  # upper bound of the mean rating, None for the top tier
    rate: str
    floor: str


# Pay per order by the month's mean rating, as the ledger is specified in code.
DEFAULT_TIERS = (
    PayTier("4", "0.05", "100"),
    PayTier("4.5", "0.07", "150"),
    PayTier("4.9", "0.08", "175"),
    PayTier(None, "0.08", "200"),
)
FEE_RATE = "0.25"
TIPS_SHARE = "0.95"


def dim_couriers(couriers: DataFrame) -> DataFrame:
    one = latest_per_key(couriers.select(F.col("_id").alias("courier_id"), "name"),
                         ["courier_id"], ["name"])
    return assign_surrogate_keys(one, ["courier_id"], "id").select("id", "courier_id", "name")


def fct_order_rates(deliveries: DataFrame) -> DataFrame:
    cols = ["order_id", "order_ts", "courier_id", "address", "delivery_ts", "rate", "sum", "tip_sum"]
    one = latest_per_key(deliveries.select("delivery_id", *cols), ["delivery_id"], cols)
    return one.select(
        "order_id", "order_ts", "delivery_id", "courier_id", "address", "delivery_ts",
        F.col("rate").cast("double").alias("rate"),
        F.round(F.col("sum").cast("decimal(20,4)"), 2).cast("decimal(14,2)").alias("sum"),
        F.round(F.col("tip_sum").cast("decimal(20,4)"), 2).cast("decimal(14,2)").alias("tip_sum"))


def _dec(x: str):
    return F.lit(x).cast(f"decimal({max(len(x), 3)},{len(x.split('.')[1]) if '.' in x else 0})")


def tier_pay(tiers, stars: str, ratings: str):
    """A delivery's pay by the tier that the month's mean rating, ``stars / ratings``, falls in."""
    in_tier = [F.lit(True) if t.below is None else F.col(stars) < F.col(ratings) * _dec(t.below) for t in tiers]
    return F.coalesce(*[F.when(fits, F.greatest(F.col("sum") * _dec(t.rate), _dec(t.floor))) for fits, t in zip(in_tier, tiers)])


def courier_ledger(rates: DataFrame, couriers: DataFrame, tiers=DEFAULT_TIERS) -> DataFrame:
    """One row per (courier, year, month of delivery_ts).

    The month's mean rating picks each order's tier. The comparison is exact:
    sum(rate) < bound x count(rate), so a mean of exactly 4.9 is never lost to
    floating point. An order's pay is max(rate x sum, floor); NULL without ratings.
    """
    rows = rates.select("courier_id", F.year("delivery_ts").alias("settlement_year"),
                        F.month("delivery_ts").alias("settlement_month"), "rate", "sum", "tip_sum")
    grp = ["courier_id", "settlement_year", "settlement_month"]
    # Every tier's pay is summed at once and one is picked afterwards: deliveries are grouped, never joined.
    tier_pay = [F.sum(F.greatest(F.col("sum") * _dec(t.rate), _dec(t.floor))).alias(f"_pay_{i}")
                for i, t in enumerate(tiers)]
    monthly = rows.groupBy(*grp).agg(
        F.count(F.lit(1)).alias("orders_count"), F.sum("sum").alias("_total"), F.avg("rate").alias("rate_avg"),
        F.sum("rate").alias("_rate_sum"), F.count("rate").alias("_rated"), F.sum("tip_sum").alias("_tips"), *tier_pay)
    in_tier = [F.lit(True) if t.below is None else F.col("_rate_sum") < F.col("_rated") * _dec(t.below) for t in tiers]
    pay = F.coalesce(*[F.when(fits, F.col(f"_pay_{i}")) for i, fits in enumerate(in_tier)])
    ledger = monthly.withColumn("_pay_sum", F.when(F.col("_rated") > 0, pay))
    names = couriers.select("courier_id", F.col("name").alias("courier_name"))
    return (ledger.join(names, "courier_id", "left").select(
        "courier_id", "courier_name", F.col("settlement_year").cast("int"),
        F.col("settlement_month").cast("int"), F.col("orders_count").cast("bigint"),
        F.col("_total").cast("decimal(38,2)").alias("orders_total_sum"), "rate_avg",
        (F.col("_total") * _dec(FEE_RATE)).cast("decimal(38,4)").alias("order_processing_fee"),
        F.col("_pay_sum").cast("decimal(38,4)").alias("courier_order_sum"),
        F.col("_tips").cast("decimal(38,2)").alias("courier_tips_sum"),
        (F.col("_pay_sum") + F.col("_tips") * _dec(TIPS_SHARE)).cast("decimal(38,4)")
        .alias("courier_reward_sum")))


def _read(spark, source_root, name):
    from tessera.sources.readers import read_table
    return read_table(spark, source_root, name)


def _refresh(spark, root: str, name: str, df: DataFrame) -> DataFrame:
    write_full_refresh(df, f"{root}/{name}")
    return spark.read.parquet(f"{root}/{name}")


def dim_couriers_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    from tessera.session import new_run_root
    root = target_root or new_run_root(spark, "couriers")
    staged = _refresh(spark, root, "stg_deliverysystem_couriers", _read(spark, source_root, "couriers"))
    return _refresh(spark, root, "dm_couriers", dim_couriers(staged))


def fct_order_rates_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    from tessera.session import new_run_root
    root = target_root or new_run_root(spark, "couriers")
    staged = _refresh(spark, root, "stg_deliverysystem_deliveries",
                      _read(spark, source_root, "courier_deliveries"))
    return _refresh(spark, root, "fct_order_rates", fct_order_rates(staged))


def courier_ledger_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    from tessera.session import new_run_root
    root = target_root or new_run_root(spark, "couriers")
    couriers = dim_couriers_job(spark, source_root, root)
    rates = fct_order_rates_job(spark, source_root, root)
    return _refresh(spark, root, "dm_courier_ledger", courier_ledger(rates, couriers))


DIM_COURIERS_SQL = """
SELECT row_number() OVER (ORDER BY courier_id) AS id, courier_id, name
FROM (SELECT _id AS courier_id, max(name) AS name FROM couriers GROUP BY _id)
"""
FCT_ORDER_RATES_SQL = """
SELECT order_id, order_ts, delivery_id, courier_id, address, delivery_ts, CAST(rate AS DOUBLE) AS rate,
       CAST(round(CAST(sum AS DECIMAL(20,4)), 2) AS DECIMAL(14,2)) AS sum,
       CAST(round(CAST(tip_sum AS DECIMAL(20,4)), 2) AS DECIMAL(14,2)) AS tip_sum
FROM (SELECT DISTINCT * FROM courier_deliveries)
"""
COURIER_LEDGER_SQL = """
WITH f AS (""" + FCT_ORDER_RATES_SQL + """),
r AS (
  SELECT f.*, year(delivery_ts) AS y, month(delivery_ts) AS m,
         sum(rate) OVER (PARTITION BY courier_id, year(delivery_ts), month(delivery_ts)) AS rs,
         count(rate) OVER (PARTITION BY courier_id, year(delivery_ts), month(delivery_ts)) AS rn
  FROM f
), p AS (
  SELECT r.*, CASE WHEN rn = 0 THEN NULL
                   WHEN rs < rn * 4 THEN greatest(sum * 0.05, 100)
                   WHEN rs < rn * 4.5 THEN greatest(sum * 0.07, 150)
                   WHEN rs < rn * 4.9 THEN greatest(sum * 0.08, 175)
                   ELSE greatest(sum * 0.08, 200) END AS pay
  FROM r
)
SELECT p.courier_id, c.name AS courier_name, CAST(y AS INT) AS settlement_year, CAST(m AS INT) AS settlement_month,
       CAST(count(*) AS BIGINT) AS orders_count, CAST(sum(sum) AS DECIMAL(38,2)) AS orders_total_sum,
       avg(rate) AS rate_avg, CAST(sum(sum) * 0.25 AS DECIMAL(38,4)) AS order_processing_fee,
       CAST(sum(pay) AS DECIMAL(38,4)) AS courier_order_sum, CAST(sum(tip_sum) AS DECIMAL(38,2)) AS courier_tips_sum,
       CAST(sum(pay) + sum(tip_sum) * 0.95 AS DECIMAL(38,4)) AS courier_reward_sum
FROM p LEFT JOIN (SELECT _id, max(name) AS name FROM couriers GROUP BY _id) c ON c._id = p.courier_id
GROUP BY p.courier_id, c.name, y, m
"""
