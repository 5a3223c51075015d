"""What restaurants and couriers are paid, side by side per courier and day.

A settled order stands beside the delivery that carried it. Orders without delivery and
deliveries without settled order keep rows of their own, so that both sides add up to their own reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans import couriers, delivery


def delivery_rewards(rates: DataFrame) -> DataFrame:
    """Add ``reward``: a delivery's pay by the courier's mean rating of the month, and their share of the tip.

    Deliveries of a month without ratings earn nothing.
    """
    month = [F.year("delivery_ts").alias("year"), F.month("delivery_ts").alias("month")]
    rated = rates.groupBy("courier_id", *month).agg(F.sum("rate").alias("stars"), F.count("rate").alias("ratings"))
    rows = rates.select("*", *month).join(rated, ["courier_id", "year", "month"], "left")
    pay = couriers.tier_pay(couriers.DEFAULT_TIERS, "stars", "ratings")
    tip = F.coalesce("tip_sum", F.lit(0)) * F.lit(couriers.TIPS_SHARE).cast("decimal(3,2)")
    return rows.withColumn("reward", F.when(F.col("ratings") > 0, pay + tip)).drop("year", "month", "stars", "ratings")


def settlement_by_courier_day(rates: DataFrame, settled: DataFrame) -> DataFrame:
    """One row per settlement date and courier; the courier is NULL for orders without delivery.

    ``rates`` are the deliveries, ``settled`` the orders behind the restaurants' settlement. An order
    delivered more than once gives its amounts to the earliest delivery.
    """
    order = Window.partitionBy("order_id").orderBy("delivery_ts", "delivery_id")
    carried = delivery_rewards(rates).withColumn("turn", F.row_number().over(order))
    rows = (carried.join(settled.withColumn("is_settled", F.lit(True)), "order_id", "full_outer")
            .withColumn("day", F.when(F.col("is_settled"), F.col("settlement_date")).otherwise(F.col("order_ts").cast("date"))))
    counts = F.col("is_settled") & (F.coalesce("turn", F.lit(1)) == 1)

    def total(column: Column, kind: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind)

    sums = rows.groupBy(F.col("day").alias("settlement_date"), "courier_id").agg(
        F.count("delivery_id").alias("deliveries_count"), total(F.col("sum"), "decimal(38,2)").alias("delivered_total_sum"),
        F.count(F.when(counts, 1)).alias("settled_orders_count"),
        total(F.when(counts, F.col("order_total")), "decimal(38,5)").alias("settled_total_sum"),
        total(F.when(counts, F.col("restaurant_reward")), "decimal(38,5)").alias("restaurant_reward_sum"),
        total(F.col("reward"), "decimal(38,4)").alias("courier_reward_sum"))
    return sums.withColumn("total_difference", (F.col("settled_total_sum") - F.col("delivered_total_sum")).cast("decimal(38,5)"))


def settlement_by_courier_day_job(spark: SparkSession, source_root: str, target_root: str | None = None) -> DataFrame:
    """Run the warehouse load and the delivery listing, and put both sides of the payouts together."""
    settled = delivery.settled_orders_job(spark, source_root, target_root)
    return settlement_by_courier_day(couriers.fct_order_rates_job(spark, source_root, target_root), settled)


SETTLEMENT_BY_COURIER_DAY_SQL = delivery.SQL_WAREHOUSE + """,
settled AS (
  SELECT f.order_id, any_value(o.timestamp_ts)::DATE AS d, sum(total_sum) AS total,
         sum(total_sum) * 0.75 - sum(bonus_payment) AS reward
  FROM f JOIN dord o ON o.order_key = f.order_id WHERE o.order_status = 'CLOSED' GROUP BY f.order_id
), rates AS (""" + couriers.FCT_ORDER_RATES_SQL + """),
paid AS (
  SELECT *, CASE WHEN count(rate) OVER m = 0 THEN NULL
                 WHEN avg(rate) OVER m < 4 THEN greatest(sum * 0.05, 100) WHEN avg(rate) OVER m < 4.5 THEN greatest(sum * 0.07, 150)
                 WHEN sum(rate) OVER m < 4.9 * count(rate) OVER m THEN greatest(sum * 0.08, 175)
                 ELSE greatest(sum * 0.08, 200) END + 0.95 * coalesce(tip_sum, 0) AS reward,
         row_number() OVER (PARTITION BY order_id ORDER BY delivery_ts, delivery_id) AS turn
  FROM rates WINDOW m AS (PARTITION BY courier_id, year(delivery_ts), month(delivery_ts))
), both_sides AS (
  SELECT CASE WHEN s.order_id IS NULL THEN p.order_ts::DATE ELSE s.d END AS d, p.courier_id, p.delivery_id, p.sum, p.reward AS pay,
         CASE WHEN coalesce(turn, 1) = 1 THEN s.order_id END AS settled_id, s.total, s.reward
  FROM paid p FULL JOIN settled s ON s.order_id = p.order_id
)
SELECT d AS settlement_date, courier_id, count(delivery_id) AS deliveries_count,
       CAST(coalesce(sum(sum), 0) AS DECIMAL(38,2)) AS delivered_total_sum, count(settled_id) AS settled_orders_count,
       CAST(coalesce(sum(total) FILTER (settled_id IS NOT NULL), 0) AS DECIMAL(38,5)) AS settled_total_sum,
       CAST(coalesce(sum(reward) FILTER (settled_id IS NOT NULL), 0) AS DECIMAL(38,5)) AS restaurant_reward_sum,
       CAST(coalesce(sum(pay), 0) AS DECIMAL(38,4)) AS courier_reward_sum,
       CAST(settled_total_sum - delivered_total_sum AS DECIMAL(38,5)) AS total_difference
FROM both_sides GROUP BY d, courier_id
"""
