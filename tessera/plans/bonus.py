"""Bonus system: staged ranks and accounts, and the rank that each account has earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.latest import latest_per_key
from tessera.session import new_run_root
from tessera.sinks.batches import BatchTable, copy_by_id, latest_batch_rows
from tessera.sources import schemas
from tessera.sources.readers import read_table

RANK_BATCH = 1_000
USER_BATCH = 100_000


def latest_documents(docs: DataFrame, collection: str) -> DataFrame:
    """``object_id, object_value``: the latest version of every document of a collection."""
    rows = docs.where(F.col("collection") == collection).select("object_id", "object_value", "update_ts", "id")
    return latest_per_key(rows, ["object_id"], ["update_ts", "id"]).select("object_id", "object_value")


def payment_totals(docs: DataFrame) -> DataFrame:
    """``order_user_id, total``: payments of a customer's closed orders."""
    orders = latest_documents(docs, "orders").select(F.from_json("object_value", schemas.ORDER_DOC).alias("d"))
    return (orders.where("d.final_status = 'CLOSED' and d.user.id is not null")
            .groupBy(F.col("d.user.id").alias("order_user_id")).agg(F.sum("d.payment").alias("total")))


def user_ranks(accounts: DataFrame, ranks: DataFrame, docs: DataFrame) -> DataFrame:
    """Every account with its customer's total payments and the highest rank they reach.

    Of equal thresholds the greatest id counts. The ranks, a handful of settings, travel as one list.
    """
    listed = ranks.agg(F.collect_list(F.struct("min_payment_threshold", "id", "name", "bonus_percent")).alias("ranks"))
    total = F.coalesce("total", F.lit(0)).cast("decimal(38,5)")
    rows = (accounts.join(payment_totals(docs), "order_user_id", "left").withColumn("payment_total", total)
            .crossJoin(F.broadcast(listed)))
    reached = F.array_max(F.filter("ranks", lambda r: r["min_payment_threshold"] <= F.col("payment_total")))
    return rows.withColumn("rank", reached).select(
        F.col("id").alias("bonus_user_id"), "order_user_id", "payment_total", F.col("rank.id").alias("rank_id"),
        F.col("rank.name").alias("rank_name"), F.col("rank.bonus_percent").alias("bonus_percent"))


def _staged(spark: SparkSession, source_root: str, target_root: str, name: str, schema: str, batch_size: int) -> DataFrame:
    table = BatchTable(spark, f"{target_root}/stg_{name}", schema, latest_batch_rows(["id"]))
    copy_by_id(read_table(spark, source_root, name), table, batch_size)
    return table.read()


def stage_bonus_ranks_job(spark: SparkSession, source_root: str, target_root: str | None = None) -> DataFrame:
    """Copy new ranks into staging."""
    return _staged(spark, source_root, target_root or new_run_root(spark, "bonus"), "bonus_ranks", schemas.BONUS_RANKS, RANK_BATCH)


def stage_bonus_users_job(spark: SparkSession, source_root: str, target_root: str | None = None) -> DataFrame:
    """Copy new accounts into staging."""
    return _staged(spark, source_root, target_root or new_run_root(spark, "bonus"), "bonus_users", schemas.BONUS_USERS, USER_BATCH)


def bonus_user_ranks_job(spark: SparkSession, source_root: str, target_root: str | None = None) -> DataFrame:
    """Stage ranks and accounts, and rank every account by its customer's payments."""
    root = target_root or new_run_root(spark, "bonus")
    return user_ranks(stage_bonus_users_job(spark, source_root, root), stage_bonus_ranks_job(spark, source_root, root),
                      read_table(spark, source_root, "delivery_docs"))


STAGE_BONUS_RANKS_SQL = "SELECT * FROM bonus_ranks"
STAGE_BONUS_USERS_SQL = "SELECT * FROM bonus_users"
BONUS_USER_RANKS_SQL = """
WITH latest AS (
  SELECT arg_max(object_value, (update_ts, id)) AS o FROM delivery_docs WHERE collection = 'orders' GROUP BY object_id
), paid AS (
  SELECT o->>'$.user.id' AS order_user_id, sum(CAST(o->>'$.payment' AS DECIMAL(19,5))) AS total
  FROM latest WHERE o->>'$.final_status' = 'CLOSED' GROUP BY 1
), accounts AS (
  SELECT u.id, u.order_user_id, CAST(coalesce(total, 0) AS DECIMAL(38,5)) AS payment_total
  FROM bonus_users u LEFT JOIN paid USING (order_user_id)
)
SELECT a.id AS bonus_user_id, a.order_user_id, a.payment_total, r.id AS rank_id, r.name AS rank_name, r.bonus_percent
FROM accounts a LEFT JOIN bonus_ranks r ON r.min_payment_threshold <= a.payment_total
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY r.min_payment_threshold DESC NULLS LAST, r.id DESC) = 1
"""
