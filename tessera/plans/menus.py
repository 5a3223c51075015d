"""Menu history: when each restaurant offered a product under one name, price and category.

All versions of the restaurant documents are staged. A load computes the history of the restaurants
with new versions anew and stores it as a batch, which stands in place of these restaurants' earlier rows:
a period that was open is closed once a later version changes or drops the product, and a version that
arrives late takes its place among the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.latest import latest_per_key
from tessera.plans.delivery import ACTIVE_TO
from tessera.session import new_run_root
from tessera.sinks.batches import BatchTable
from tessera.sources import schemas
from tessera.sources.readers import read_table

VERSIONS = "id BIGINT, restaurant_id STRING, update_ts TIMESTAMP_NTZ, object_value STRING"
HISTORY = ("restaurant_id STRING, product_id STRING, active_from TIMESTAMP_NTZ, active_to TIMESTAMP_NTZ, "
           "product_name STRING, product_price DECIMAL(14,2), category STRING")


def menu_periods(versions: DataFrame) -> DataFrame:
    """The periods (``HISTORY``) that the versions of restaurant documents make up.

    Of versions with one time the greatest id counts, and of a product listed twice its first element.
    """
    one = latest_per_key(versions, ["restaurant_id", "update_ts"], ["id"])
    in_time = Window.partitionBy("restaurant_id").orderBy("update_ts")
    times = one.select("restaurant_id", "update_ts", F.row_number().over(in_time).alias("version"),
                       F.coalesce(F.lead("update_ts").over(in_time), F.lit(ACTIVE_TO).cast("timestamp_ntz")).alias("until"))
    menus = one.select("restaurant_id", "update_ts", F.posexplode(F.from_json("object_value", schemas.RESTAURANT_DOC)["menu"]).alias("place", "item"))
    listed = (menus.where("item._id is not null").groupBy("restaurant_id", "update_ts", F.col("item._id").alias("product_id"))
              .agg(F.min_by("item", "place").alias("item")).join(times, ["restaurant_id", "update_ts"]))
    offer = F.struct("item.name", "item.price", "item.category")
    product = Window.partitionBy("restaurant_id", "product_id").orderBy("version")
    same = F.lag(offer).over(product).eqNullSafe(offer) & (F.lag("version").over(product) == F.col("version") - 1)
    runs = (listed.withColumn("starts", (~F.coalesce(same, F.lit(False))).cast("int"))
            .withColumn("run", F.sum("starts").over(product)))
    return runs.groupBy("restaurant_id", "product_id", "run").agg(
        F.min("update_ts").alias("active_from"), F.max("until").alias("active_to"), F.first("item").alias("item")).select(
        "restaurant_id", "product_id", "active_from", "active_to", F.col("item.name").alias("product_name"),
        F.col("item.price").cast("decimal(14,2)").alias("product_price"), F.col("item.category").alias("category"))


def _newest_history(rows: DataFrame) -> DataFrame:
    """The rows of each restaurant's newest batch, without those that only mark a menu without products."""
    newest = rows.groupBy("restaurant_id").agg(F.max("batch").alias("batch"))
    return rows.join(newest, ["restaurant_id", "batch"], "left_semi").where("product_id is not null")


class MenuHistory:
    """Staged restaurant versions and the history table under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.versions = BatchTable(spark, f"{root}/stg_restaurant_versions", VERSIONS)
        self.history = BatchTable(spark, f"{root}/product_price_history", HISTORY, _newest_history)

    def load(self, docs: DataFrame) -> DataFrame:
        """Add the versions that are not staged yet; returns the whole history.

        A load that stopped half-way is repeated under its own number.
        """
        batch = self.history.last_batch() + 1
        restaurants = docs.where(F.col("collection") == "restaurants").select(
            "id", F.col("object_id").alias("restaurant_id"), "update_ts", "object_value")
        self.versions.insert(restaurants, ["id"], batch)
        stored = self.versions.rows(batch + 1)
        touched = stored.where(F.col("batch") == batch).select("restaurant_id").distinct()
        periods = menu_periods(stored.join(touched, "restaurant_id", "left_semi"))
        self.history.write(periods.unionByName(touched, allowMissingColumns=True), batch)
        return self.history.read()


def product_price_history_job(spark: SparkSession, source_root: str, target_root: str | None = None) -> DataFrame:
    """The menu history of all restaurants."""
    return MenuHistory(spark, target_root or new_run_root(spark, "menus")).load(read_table(spark, source_root, "delivery_docs"))


PRODUCT_PRICE_HISTORY_SQL = """
WITH v AS (
  SELECT object_id AS r, update_ts AS t, arg_max(object_value, id) AS o
  FROM delivery_docs WHERE collection = 'restaurants' GROUP BY ALL
), n AS (
  SELECT *, row_number() OVER w AS v, lead(t, 1, TIMESTAMP '2099-12-31') OVER w AS until FROM v WINDOW w AS (PARTITION BY r ORDER BY t)
), menu AS (
  SELECT r, t, v, until, generate_subscripts(m, 1) AS place, unnest(m) AS i FROM (
    SELECT *, json_transform(o, '{"menu": [{"_id": "VARCHAR", "name": "VARCHAR", "price": "DECIMAL(19,5)", "category": "VARCHAR"}]}').menu AS m FROM n)
), one AS (
  SELECT r, t, v, until, i._id AS p, arg_min(i, place) AS i FROM menu WHERE i._id IS NOT NULL GROUP BY ALL
), runs AS (
  SELECT *, v - row_number() OVER (PARTITION BY r, p, i.name, i.price, i.category ORDER BY v) AS run FROM one
)
SELECT r AS restaurant_id, p AS product_id, min(t) AS active_from, max(until) AS active_to, i.name AS product_name,
       CAST(i.price AS DECIMAL(14,2)) AS product_price, i.category AS category
FROM runs GROUP BY r, p, run, i.name, i.price, i.category
"""
