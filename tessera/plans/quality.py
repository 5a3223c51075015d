"""Data-quality report: the source systems' declared constraints, counted per rule.

Parquet enforces no constraints, so the rules the source databases declared
(keys, CHECK clauses, references) are evaluated as one report instead of
rejecting rows at load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.validate import Rule, count_violations
from tessera.sinks.tables import write_full_refresh
from tessera.sources import schemas
from tessera.sources.readers import read_table

# Allowed shipment states and group-log events of the source systems.
SHIPPING_STATES = ("booked", "fulfillment", "queued", "transition", "pending", "received", "returned")
GROUP_EVENTS = ("create", "add", "leave")

TABLES = ("shipping_log", "user_order_log", "courier_deliveries", "delivery_docs", "bonus_events",
          "group_log")


def source_rules(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], list[Rule]]:
    docs = tables["delivery_docs"]
    orders = (docs.where(F.col("collection") == "orders")
              .select(F.from_json("object_value", schemas.ORDER_DOC).alias("d")))
    order_ids = docs.where(F.col("collection") == "orders").select("object_id").distinct()
    tx = (tables["bonus_events"].where(F.col("event_type") == "bonus_transaction")
          .select(F.get_json_object("event_value", "$.order_id").alias("order_id")))
    views = {**tables, "delivery_docs orders": orders, "bonus_events bonus_transaction": tx,
             "_order_ids": order_ids}
    rules = [
        Rule("shipping_log.id unique", "shipping_log", "unique", columns=["id"]),
        Rule(f"shipping_log.state in ({', '.join(SHIPPING_STATES)})", "shipping_log", "check",
             condition=F.col("state").isin(*SHIPPING_STATES)),
        Rule("shipping_log.payment_amount >= 0", "shipping_log", "check",
             condition=F.col("payment_amount") >= 0),
        Rule("user_order_log.(increment_date, id) unique", "user_order_log", "unique",
             columns=["increment_date", "id"]),
        Rule("user_order_log.quantity > 0", "user_order_log", "check", condition=F.col("quantity") > 0),
        Rule("user_order_log.payment_amount >= 0", "user_order_log", "check",
             condition=F.col("payment_amount") >= 0),
        Rule("courier_deliveries.delivery_id unique", "courier_deliveries", "unique", columns=["delivery_id"]),
        Rule("courier_deliveries.rate between 1 and 5", "courier_deliveries", "check",
             condition=F.col("rate").between(1, 5)),
        Rule("courier_deliveries.delivery_ts >= order_ts", "courier_deliveries", "check",
             condition=F.col("delivery_ts") >= F.col("order_ts")),
        Rule("delivery_docs orders: cost = payment + bonus_payment", "delivery_docs orders", "check",
             condition=F.col("d.cost") == F.col("d.payment") + F.col("d.bonus_payment")),
        Rule("bonus_events bonus_transaction: order_id present among delivery_docs order object_ids",
             "bonus_events bonus_transaction", "reference", columns=["order_id"],
             ref=order_ids, ref_column="object_id"),
        Rule(f"group_log.event in ({', '.join(GROUP_EVENTS)})", "group_log", "check",
             condition=F.col("event").isin(*GROUP_EVENTS)),
    ]
    return views, rules


# Table named in the report for each rule's row source.
REPORT_TABLE = {"delivery_docs orders": "delivery_docs", "bonus_events bonus_transaction": "bonus_events"}


def constraint_report(tables: dict[str, DataFrame]) -> DataFrame:
    views, rules = source_rules(tables)
    report = count_violations(views, rules)
    mapping = F.create_map(*[x for k, v in REPORT_TABLE.items() for x in (F.lit(k), F.lit(v))])
    return report.withColumn("table_name", F.coalesce(mapping[F.col("table_name")], F.col("table_name")))


def constraint_violations_job(spark: SparkSession, source_root: str,
                              target_root: str | None = None) -> DataFrame:
    from tessera.session import new_run_root
    tables = {t: read_table(spark, source_root, t) for t in TABLES}
    path = f"{target_root or new_run_root(spark, 'quality')}/constraint_violations"
    write_full_refresh(constraint_report(tables), path)
    return spark.read.parquet(path)


CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'shipping_log.id unique' AS rule, 'shipping_log' AS table_name,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS violations
FROM (SELECT id, count(*) AS n FROM shipping_log WHERE id IS NOT NULL GROUP BY id)
UNION ALL SELECT 'shipping_log.state in (booked, fulfillment, queued, transition, pending, received, returned)', 'shipping_log',
       count(*) FILTER (WHERE NOT (state IN ('booked', 'fulfillment', 'queued', 'transition', 'pending', 'received', 'returned'))) FROM shipping_log
UNION ALL SELECT 'shipping_log.payment_amount >= 0', 'shipping_log', count(*) FILTER (WHERE NOT (payment_amount >= 0)) FROM shipping_log
UNION ALL SELECT 'user_order_log.(increment_date, id) unique', 'user_order_log', coalesce(sum(n) FILTER (WHERE n > 1), 0)
FROM (SELECT increment_date, id, count(*) AS n FROM user_order_log WHERE increment_date IS NOT NULL AND id IS NOT NULL GROUP BY ALL)
UNION ALL SELECT 'user_order_log.quantity > 0', 'user_order_log', count(*) FILTER (WHERE NOT (quantity > 0)) FROM user_order_log
UNION ALL SELECT 'user_order_log.payment_amount >= 0', 'user_order_log', count(*) FILTER (WHERE NOT (payment_amount >= 0)) FROM user_order_log
UNION ALL SELECT 'courier_deliveries.delivery_id unique', 'courier_deliveries', coalesce(sum(n) FILTER (WHERE n > 1), 0)
FROM (SELECT delivery_id, count(*) AS n FROM courier_deliveries WHERE delivery_id IS NOT NULL GROUP BY ALL)
UNION ALL SELECT 'courier_deliveries.rate between 1 and 5', 'courier_deliveries', count(*) FILTER (WHERE NOT (rate BETWEEN 1 AND 5)) FROM courier_deliveries
UNION ALL SELECT 'courier_deliveries.delivery_ts >= order_ts', 'courier_deliveries', count(*) FILTER (WHERE NOT (delivery_ts >= order_ts)) FROM courier_deliveries
UNION ALL SELECT 'delivery_docs orders: cost = payment + bonus_payment', 'delivery_docs',
       count(*) FILTER (WHERE NOT (CAST(object_value->>'$.cost' AS DECIMAL(19,5)) =
                                   CAST(object_value->>'$.payment' AS DECIMAL(19,5)) + CAST(object_value->>'$.bonus_payment' AS DECIMAL(19,5))))
FROM delivery_docs WHERE collection = 'orders'
UNION ALL SELECT 'bonus_events bonus_transaction: order_id present among delivery_docs order object_ids', 'bonus_events',
       count(*) FILTER (WHERE event_value->>'$.order_id' IS NOT NULL AND event_value->>'$.order_id' NOT IN
                        (SELECT object_id FROM delivery_docs WHERE collection = 'orders'))
FROM bonus_events WHERE event_type = 'bonus_transaction'
UNION ALL SELECT 'group_log.event in (create, add, leave)', 'group_log', count(*) FILTER (WHERE NOT (event IN ('create', 'add', 'leave'))) FROM group_log
"""
