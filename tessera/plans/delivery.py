"""Delivery warehouse: staged documents and outbox -> detail layer -> settlement mart.

Layers:

* staging - latest version of every order, user and restaurant document
  (upsert on object id per collection, update-time cursor per collection) and
  the bonus-system outbox (upsert on id, id cursor). Each run writes a partition of its own,
  and the cursors are the greatest stored values, so both change together.
* detail (DDS) - users, restaurants, timestamps, products and orders
  dimensions plus product-sales facts, loaded from what was staged since the last
  finished run. Unmatched rows are kept and tried again, so a fact whose order arrives
  later is loaded then; what a new document version no longer holds goes.
* mart - daily settlement per restaurant, upserted on (restaurant, day).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import truncate_second
from tessera.operators.keys import assign_surrogate_keys
from tessera.operators.latest import latest_per_key
from tessera.sinks.batches import BatchTable, KeyedTable, StagedTable
from tessera.sources import schemas

COLLECTIONS = ("orders", "users", "restaurants")
# Initial document cursor and outbox cursor of a fresh warehouse.
DOC_CURSOR_START = "2022-01-01 00:00:00"
OUTBOX_CURSOR_START = -1
# Open end of the validity interval of current dimension rows.
ACTIVE_TO = "2099-12-31 00:00:00"
PROCESSING_FEE_RATE = "0.25"

STAGED_DOCS = "collection STRING, object_id STRING, object_value STRING, update_ts TIMESTAMP_NTZ, id BIGINT"
STAGED_OUTBOX = "id BIGINT, event_ts TIMESTAMP_NTZ, event_type STRING, event_value STRING"
SETTLEMENT_SCHEMA = (
    "restaurant_id STRING, restaurant_name STRING, settlement_date DATE, orders_count BIGINT, "
    "orders_total_sum DECIMAL(38,5), orders_bonus_payment_sum DECIMAL(38,5), "
    "orders_bonus_granted_sum DECIMAL(38,5), order_processing_fee DECIMAL(38,5), "
    "restaurant_reward_sum DECIMAL(38,5)")


# ---------------------------------------------------------------- staging

def _bounded_batch(rows: DataFrame, order_col: str, batch_size: int | None,
                   group_col: str | None = None, groups=()) -> DataFrame:
    """Rows up to the ``batch_size``-th value of ``order_col`` (per group), ties kept whole.

    The cutoff comes from a top-k per group, which Spark runs as a partial
    top-k on every partition, so no group is sorted in one task.
    """
    if batch_size is None:
        return rows
    if group_col is None:
        cut = rows.orderBy(order_col).limit(batch_size).agg(F.max(order_col).alias("_cut"))
        return rows.crossJoin(F.broadcast(cut)).where(F.col(order_col) <= F.col("_cut")).drop("_cut")
    cuts = None
    for g in groups:
        c = (rows.where(F.col(group_col) == g).orderBy(order_col).limit(batch_size)
             .agg(F.max(order_col).alias("_cut")).select(F.lit(g).alias(group_col), "_cut"))
        cuts = c if cuts is None else cuts.unionByName(c)
    return (rows.join(F.broadcast(cuts), group_col)
            .where(F.col(order_col) <= F.col("_cut")).drop("_cut"))


def stage_documents_run(docs: DataFrame, table: StagedTable, batch_size: int | None = None,
                        collections=COLLECTIONS) -> bool:
    """One staging run over ``docs``; returns True while more input may remain.

    Takes, per collection, documents with ``update_ts`` above the stored cursor and
    stores the version with the greatest (update_ts, id) of each. ``batch_size`` bounds the
    documents of a run, but one ``update_ts`` is never split. The upper bounds of such a run are
    collected once (one value per collection) and applied as literals, so the write does not recompute the cut.
    """
    cursors = table.state()

    def above(bounds):
        cond = F.lit(False)
        for c in collections if bounds is None else bounds:
            part = (F.col("collection") == c) & (F.col("update_ts") > F.lit(str(cursors.get(c, DOC_CURSOR_START))).cast("timestamp_ntz"))
            if bounds is not None:
                part = part & (F.col("update_ts") <= F.lit(str(bounds[c])).cast("timestamp_ntz"))
            cond = cond | part
        return cond

    rows = docs.select("collection", "object_id", "object_value", "update_ts", "id")
    if batch_size is None:
        table.add(rows.where(above(None)))
        return False
    cut = _bounded_batch(rows.where(above(None)), "update_ts", batch_size, "collection", collections)
    stats = cut.groupBy("collection").agg(F.max("update_ts").alias("ts"), F.count(F.lit(1)).alias("n")).collect()
    if stats:
        table.add(rows.where(above({r["collection"]: r["ts"] for r in stats})))
    return any(r["n"] >= batch_size for r in stats)


def stage_outbox_run(events: DataFrame, table: StagedTable, batch_size: int | None = None) -> bool:
    """One outbox run: ids above the cursor in id order, at most ``batch_size``, one row per id.

    Returns True while more input may remain.
    """
    cursor = table.state().get("outbox", OUTBOX_CURSOR_START)
    new = events.select("id", "event_ts", "event_type", "event_value").where(F.col("id") > F.lit(cursor))
    if batch_size is None:
        table.add(new)
        return False
    row = _bounded_batch(new, "id", batch_size).agg(F.max("id").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if row["n"]:
        table.add(new.where(F.col("id") <= F.lit(row["hi"])))
    return row["n"] >= batch_size


def run_until_caught_up(step, rows: DataFrame, table: StagedTable, *args, **kwargs) -> int:
    """Repeat a staging run until it reports that no input remains.

    A run that reports more input has to move the table's cursor; one that does
    not would repeat forever and is an error.
    """
    runs, before = 1, table.state()
    while step(rows, table, *args, **kwargs):
        after = table.state()
        if after == before:
            raise RuntimeError(f"staging into {table.path} does not advance past {before}")
        runs, before = runs + 1, after
    return runs


def cursor_state(docs_table: StagedTable, outbox_table: StagedTable) -> DataFrame:
    """Cursors per workflow with the number of staged rows."""
    docs = docs_table.rows().groupBy(F.col("collection").alias("workflow_key")).agg(
        F.max("update_ts").alias("last_loaded_ts"), F.lit(None).cast("bigint").alias("last_loaded_id"),
        F.countDistinct("object_id").alias("staged_rows"))
    outbox = outbox_table.rows().groupBy(F.lit("outbox").alias("workflow_key")).agg(
        F.lit(None).cast("timestamp_ntz").alias("last_loaded_ts"), F.max("id").alias("last_loaded_id"),
        F.count(F.lit(1)).alias("staged_rows"))
    return docs.unionByName(outbox)


# ---------------------------------------------------------------- detail layer

def _docs(staged: DataFrame, collection: str, schema: str) -> DataFrame:
    return (staged.where(F.col("collection") == collection)
            .select("object_id", "update_ts", F.from_json("object_value", schema).alias("d")))


def user_rows(staged: DataFrame) -> DataFrame:
    return _docs(staged, "users", schemas.USER_DOC).select(
        F.col("d._id").alias("user_id"), F.col("d.name").alias("user_name"),
        F.col("d.login").alias("user_login"))


def restaurant_rows(staged: DataFrame) -> DataFrame:
    return _docs(staged, "restaurants", schemas.RESTAURANT_DOC).select(
        F.col("d._id").alias("restaurant_id"), F.col("d.name").alias("restaurant_name"),
        F.col("update_ts").alias("active_from"),
        F.lit(ACTIVE_TO).cast("timestamp_ntz").alias("active_to"))


def product_rows(staged: DataFrame) -> DataFrame:
    rest = _docs(staged, "restaurants", schemas.RESTAURANT_DOC)
    return (rest.select(F.col("d._id").alias("restaurant_id"), "update_ts", F.explode("d.menu").alias("m"))
            .select("restaurant_id", F.col("m._id").alias("product_id"),
                    F.col("m.name").alias("product_name"),
                    F.col("m.price").cast("decimal(14,2)").alias("product_price"),
                    truncate_second("update_ts").alias("active_from"),
                    F.lit(ACTIVE_TO).cast("timestamp_ntz").alias("active_to")))


def _orders(staged: DataFrame) -> DataFrame:
    return _docs(staged, "orders", schemas.ORDER_DOC).select(
        F.col("d._id").alias("order_key"), F.col("d.final_status").alias("order_status"),
        F.col("d.user.id").alias("user_id"), F.col("d.restaurant.id").alias("restaurant_id"),
        truncate_second(F.col("d.date").try_cast("timestamp_ntz")).alias("timestamp_ts"),
        truncate_second("update_ts").alias("update_second"))


def order_times(orders: DataFrame) -> DataFrame:
    """The distinct order times and update times of orders, to the second."""
    return (orders.select(F.explode(F.array("timestamp_ts", "update_second")).alias("ts"))
            .where(F.col("ts").isNotNull()).distinct())


def timestamp_rows(staged: DataFrame) -> DataFrame:
    ts = order_times(_orders(staged))
    return ts.select("ts", F.year("ts").alias("year"), F.month("ts").alias("month"),
                     F.dayofmonth("ts").alias("day"), F.date_format("ts", "HH:mm:ss").alias("time"),
                     F.col("ts").cast("date").alias("date"))


def resolve_orders(orders: DataFrame, users: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Orders with a reject reason (NULL when the user and restaurant resolve)."""
    u = users.select("user_id", F.lit(True).alias("_u"))
    r = restaurants.select("restaurant_id", F.lit(True).alias("_r"))
    j = orders.join(u, "user_id", "left").join(r, "restaurant_id", "left")
    reason = (F.when(F.col("_u").isNull(), "unknown_user")
              .when(F.col("_r").isNull(), "unknown_restaurant"))
    return j.withColumn("reason", reason).drop("_u", "_r")


def sales_elements(outbox: DataFrame) -> DataFrame:
    """One row per product_payments element of staged bonus transactions."""
    tx = (outbox.where(F.col("event_type") == "bonus_transaction")
          .select("id", F.from_json("event_value", schemas.BONUS_TRANSACTION).alias("t")))
    return tx.select("id", F.col("t.order_id").alias("order_id"),
                     F.posexplode("t.product_payments").alias("line", "p"))


def resolve_sales(elements: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales elements with a reject reason (NULL when the order and product resolve)."""
    o = orders.select(F.col("order_key").alias("order_id"), F.lit(True).alias("_o"))
    p = products.select("product_id", F.lit(True).alias("_p"))
    j = (elements.select("id", "line", "order_id", F.col("p.product_id").alias("product_id"), "p")
         .join(o, "order_id", "left").join(p, "product_id", "left"))
    reason = F.when(F.col("_o").isNull(), "unknown_order").when(F.col("_p").isNull(), "unknown_product")
    return j.withColumn("reason", reason).drop("_o", "_p")


def fct_product_sales(resolved_sales: DataFrame) -> DataFrame:
    return resolved_sales.where(F.col("reason").isNull()).select(
        F.col("id").alias("event_id"), "line", "product_id", "order_id", F.col("p.quantity").alias("count"),
        F.col("p.price").alias("price"), F.col("p.product_cost").alias("total_sum"),
        F.col("p.bonus_payment").alias("bonus_payment"), F.col("p.bonus_grant").alias("bonus_grant"))


def elements_of_facts(facts: DataFrame) -> DataFrame:
    """Facts as the sales elements they came from (without the product's name, which no fact holds)."""
    return facts.select(F.col("event_id").alias("id"), "order_id", "line", F.struct(
        "product_id", F.lit(None).cast("string").alias("product_name"), "price", F.col("count").alias("quantity"),
        F.col("total_sum").alias("product_cost"), "bonus_payment", "bonus_grant").alias("p"))


def rejects(resolved_orders: DataFrame, resolved_sales: DataFrame) -> DataFrame:
    o = resolved_orders.where(F.col("reason").isNotNull()).select(
        F.lit("dim_orders").alias("source"), F.col("order_key").alias("order_id"),
        F.lit(None).cast("string").alias("product_id"), "reason")
    s = resolved_sales.where(F.col("reason").isNotNull()).select(
        F.lit("fct_product_sales").alias("source"), "order_id", "product_id", "reason")
    return o.unionByName(s)


# ---------------------------------------------------------------- mart

def settled_orders(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """``order_id, settlement_date, order_total, restaurant_reward``: each CLOSED order's share of the settlement."""
    closed = orders.where(F.col("order_status") == "CLOSED").select(
        F.col("order_key").alias("order_id"), F.col("timestamp_ts").cast("date").alias("settlement_date"))
    sums = sales.groupBy("order_id").agg(F.sum("total_sum").alias("order_total"), F.sum("bonus_payment").alias("_bonus"))
    fee = F.col("order_total") * F.lit(PROCESSING_FEE_RATE).cast("decimal(3,2)")
    return closed.join(sums, "order_id").withColumn(
        "restaurant_reward", F.col("order_total") - fee - F.col("_bonus")).drop("_bonus")


def settlement_report(sales: DataFrame, orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Daily settlement per restaurant over CLOSED orders; all sums exact decimals."""
    closed = orders.where(F.col("order_status") == "CLOSED").select(
        F.col("order_key").alias("order_id"), "restaurant_id",
        F.col("timestamp_ts").cast("date").alias("settlement_date"))
    agg = (sales.join(closed, "order_id").groupBy("restaurant_id", "settlement_date").agg(
        F.countDistinct("order_id").alias("orders_count"),
        F.sum("total_sum").alias("_total"),
        F.sum("bonus_payment").alias("_bonus_paid"),
        F.sum("bonus_grant").alias("_bonus_granted")))
    fee = F.col("_total") * F.lit(PROCESSING_FEE_RATE).cast("decimal(3,2)")
    names = restaurants.select("restaurant_id", "restaurant_name")
    money = "decimal(38,5)"
    return (agg.join(names, "restaurant_id", "left")
            .withColumn("orders_total_sum", F.col("_total").cast(money))
            .withColumn("orders_bonus_payment_sum", F.col("_bonus_paid").cast(money))
            .withColumn("orders_bonus_granted_sum", F.col("_bonus_granted").cast(money))
            .withColumn("order_processing_fee", fee.cast(money))
            .withColumn("restaurant_reward_sum",
                        (F.col("_total") - fee - F.col("_bonus_paid")).cast(money))
            .select("restaurant_id", "restaurant_name", "settlement_date", "orders_count",
                    "orders_total_sum", "orders_bonus_payment_sum", "orders_bonus_granted_sum",
                    "order_processing_fee", "restaurant_reward_sum"))


def upsert_with_ids(table: KeyedTable, rows: DataFrame, batch: int, gone: DataFrame | None = None) -> None:
    """Store dimension ``rows`` as load number ``batch``; known keys keep their id, new ones are numbered from the largest on.

    ``gone`` holds keys to remove, unless ``rows`` has them. A key that comes back gets its old id.
    """
    ids = table.rows(before=batch).groupBy(*table.keys).agg(F.max("id").alias("id"))
    table.replace(assign_surrogate_keys(rows, table.keys, existing=ids), batch, gone)


class DeliveryWarehouse:
    """Staging, detail and mart tables of the delivery warehouse under one root.

    Each load takes the staged documents and outbox rows past the cursors of the last
    finished load, upserts the dimensions, and tries again the orders and sales elements
    that earlier loads could not resolve. Facts whose order or product is gone become such
    elements again. Any number of increments thus gives the tables of a single load.

    A load writes what it changes as one partition per table, named after its number. ``loads``
    holds the cursors and is written last: a load that stops anywhere before is repeated under the same
    number. It then starts from the partitions of earlier loads and replaces its own.
    """

    SCHEMAS = {
        "dm_users": "id BIGINT, user_id STRING, user_name STRING, user_login STRING",
        "dm_restaurants": "id BIGINT, restaurant_id STRING, restaurant_name STRING, "
                          "active_from TIMESTAMP_NTZ, active_to TIMESTAMP_NTZ",
        "dm_timestamps": "id BIGINT, ts TIMESTAMP_NTZ, year INT, month INT, day INT, time STRING, date DATE",
        "dm_products": "id BIGINT, restaurant_id STRING, product_id STRING, product_name STRING, "
                       "product_price DECIMAL(14,2), active_from TIMESTAMP_NTZ, active_to TIMESTAMP_NTZ",
        "dm_orders": "id BIGINT, order_key STRING, order_status STRING, user_id STRING, "
                     "restaurant_id STRING, timestamp_ts TIMESTAMP_NTZ",
        "fct_product_sales": "event_id BIGINT, line INT, product_id STRING, order_id STRING, count INT, "
                             "price DECIMAL(19,5), total_sum DECIMAL(19,5), bonus_payment DECIMAL(19,5), "
                             "bonus_grant DECIMAL(19,5)",
        "pending_orders": "order_key STRING, order_status STRING, user_id STRING, restaurant_id STRING, "
                          "timestamp_ts TIMESTAMP_NTZ",
        "pending_sales": "id BIGINT, order_id STRING, line INT, p STRUCT<product_id: STRING, product_name: STRING, "
                         "price: DECIMAL(19,5), quantity: INT, product_cost: DECIMAL(19,5), "
                         "bonus_payment: DECIMAL(19,5), bonus_grant: DECIMAL(19,5)>",
        "loaded_orders": "order_key STRING, restaurant_id STRING, timestamp_ts TIMESTAMP_NTZ, "
                         "update_second TIMESTAMP_NTZ",
        "dds_rejects": "source STRING, order_id STRING, product_id STRING, reason STRING",
    }
    # Tables without a key are written anew by every load.
    KEYS = {"dm_users": ["user_id"], "dm_restaurants": ["restaurant_id"], "dm_timestamps": ["ts"],
            "dm_products": ["product_id"], "dm_orders": ["order_key"], "loaded_orders": ["order_key"],
            "fct_product_sales": ["event_id", "line"]}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.docs = StagedTable(spark, f"{self.root}/stg/documents", STAGED_DOCS, ["collection", "object_id"],
                                ["update_ts", "id"], F.col("collection"))
        self.outbox = StagedTable(spark, f"{self.root}/stg/bonussystem_events", STAGED_OUTBOX, ["id"], ["event_ts"],
                                  F.lit("outbox"), cursor="id")
        self.settlement = KeyedTable(spark, f"{self.root}/cdm/dm_settlement_report", SETTLEMENT_SCHEMA,
                                     ["restaurant_id", "settlement_date"])
        self.dds = {name: KeyedTable(spark, f"{self.root}/dds/{name}", schema, self.KEYS[name]) if name in self.KEYS
                    else BatchTable(spark, f"{self.root}/dds/{name}", schema) for name, schema in self.SCHEMAS.items()}
        self.loads = BatchTable(spark, f"{self.root}/dds/loads", "workflow STRING, ts TIMESTAMP_NTZ, id BIGINT")

    @property
    def batch(self) -> int:
        """The number of the load that runs now or comes next."""
        return self.loads.last_batch() + 1

    def table(self, name: str) -> DataFrame:
        """A detail table as it stands; one without a key as the last finished load left it."""
        table = self.dds[name]
        if name not in self.KEYS:
            return table.rows().where(F.col("batch") == self.loads.last_batch()).drop("batch")
        return table.read().drop("event_id", "line") if name == "fct_product_sales" else table.read()

    def stage(self, docs: DataFrame, events: DataFrame, doc_batch: int | None = None,
              outbox_batch: int | None = None) -> None:
        run_until_caught_up(stage_documents_run, docs, self.docs, doc_batch)
        run_until_caught_up(stage_outbox_run, events, self.outbox, outbox_batch)

    def cursors(self) -> dict:
        """Up to which update time (documents) or id (outbox) finished loads have taken each workflow's rows."""
        rows = self.loads.rows(before=self.batch).groupBy("workflow").agg(F.max("ts").alias("ts"), F.max("id").alias("id"))
        return {r["workflow"]: r["id"] if r["ts"] is None else r["ts"] for r in rows.collect()}

    def new_documents(self) -> DataFrame:
        """Latest versions of the documents staged since the last finished load."""
        from tessera.session import materialize
        cursors = self.cursors()
        newer = F.lit(False)
        for c in COLLECTIONS:
            bound = F.col("update_ts") > F.lit(str(cursors[c])).cast("timestamp_ntz") if c in cursors else F.lit(True)
            newer = newer | ((F.col("collection") == c) & bound)
        return materialize(self.docs.resolve(self.docs.rows().where(newer)).drop("batch"))

    def load_users(self, changed: DataFrame) -> DataFrame:
        upsert_with_ids(self.dds["dm_users"], user_rows(changed), self.batch)
        return self.table("dm_users")

    def load_restaurants(self, changed: DataFrame) -> DataFrame:
        upsert_with_ids(self.dds["dm_restaurants"], restaurant_rows(changed), self.batch)
        return self.table("dm_restaurants")

    def load_products(self, changed: DataFrame) -> DataFrame:
        """Upsert menu items, and drop those that left their menu."""
        items, products = product_rows(changed), self.dds["dm_products"]
        gone = (products.read(before=self.batch).join(restaurant_rows(changed).select("restaurant_id"), "restaurant_id", "left_semi")
                .join(items.select("product_id"), "product_id", "left_anti").select("product_id"))
        upsert_with_ids(products, items, self.batch, gone)
        return self.table("dm_products")

    def load_timestamps(self, changed: DataFrame) -> DataFrame:
        """Upsert the orders' times, and drop those that only replaced versions held."""
        now, before = _orders(changed), self.dds["loaded_orders"].read(before=self.batch)
        old = before.join(now.select("order_key"), "order_key", "left_semi")
        others = before.join(now.select("order_key"), "order_key", "left_anti")
        gone = order_times(old).join(order_times(others), "ts", "left_anti")
        upsert_with_ids(self.dds["dm_timestamps"], timestamp_rows(changed), self.batch, gone)
        return self.table("dm_timestamps")

    def load_orders(self, changed: DataFrame) -> DataFrame:
        """Upsert the orders that resolve; returns all orders tried, with their reject reason."""
        from tessera.session import materialize
        fresh = _orders(changed).drop("update_second")
        retry = self.table("pending_orders").join(fresh.select("order_key"), "order_key", "left_anti")
        tried = materialize(resolve_orders(fresh.unionByName(retry), self.table("dm_users"),
                                           self.table("dm_restaurants")))
        resolved = F.col("reason").isNull()
        upsert_with_ids(self.dds["dm_orders"], tried.where(resolved).drop("reason"), self.batch,
                        tried.where(~resolved).select("order_key"))
        return tried

    def load_sales(self, events: DataFrame, tried: DataFrame) -> DataFrame:
        """Load the facts that resolve; returns all sales elements tried, with their reject reason."""
        from tessera.session import materialize
        facts, products = self.dds["fct_product_sales"], self.dds["dm_products"]
        dropped = tried.where(F.col("reason").isNotNull()).select(F.col("order_key").alias("order_id"))
        gone = products.removed(self.batch).select("product_id")
        stored = facts.read(before=self.batch)
        lost = (stored.join(dropped, "order_id", "left_semi").unionByName(stored.join(gone, "product_id", "left_semi")))
        elements = reduce(DataFrame.unionByName, [sales_elements(events), self.table("pending_sales"), elements_of_facts(lost)])
        sales = materialize(resolve_sales(elements.dropDuplicates(["id", "line"]), self.table("dm_orders"),
                                          self.table("dm_products")))
        facts.replace(fct_product_sales(sales), self.batch, lost.select("event_id", "line"))
        return sales

    def load_mart(self, tried: DataFrame, sales: DataFrame) -> DataFrame:
        """Recompute the (restaurant, day) groups whose orders, facts or restaurant name changed.

        A group that comes back empty is removed.
        """
        from tessera.session import materialize
        key = ["restaurant_id", "settlement_date"]
        touched = tried.select("order_key").unionByName(sales.select(F.col("order_id").alias("order_key"))).distinct()
        with_day = lambda orders: orders.withColumn("settlement_date", F.col("timestamp_ts").cast("date"))
        orders, before = with_day(self.table("dm_orders")), with_day(self.dds["loaded_orders"].read(before=self.batch))
        names = self.table("dm_restaurants").select("restaurant_id", F.col("restaurant_name").alias("_name"))
        renamed = (self.settlement.read(before=self.batch).join(names, "restaurant_id")
                   .where(~F.col("restaurant_name").eqNullSafe(F.col("_name"))))
        groups = materialize(reduce(DataFrame.unionByName, [
            orders.join(touched, "order_key", "left_semi").select(*key),
            before.join(touched, "order_key", "left_semi").select(*key), renamed.select(*key)]).distinct())
        theirs = groups.toDF("_restaurant", "_day")
        orders = orders.join(theirs, F.col("restaurant_id").eqNullSafe(F.col("_restaurant"))
                             & F.col("settlement_date").eqNullSafe(F.col("_day")), "left_semi")
        fresh = settlement_report(self.table("fct_product_sales"), orders.drop("settlement_date"),
                                  self.table("dm_restaurants"))
        self.settlement.replace(fresh, self.batch, groups)
        return self.settlement.read()

    def load(self) -> DataFrame:
        """Load all that was staged since the last finished load, up to the mart; returns the mart."""
        from tessera.session import materialize
        changed = self.new_documents()
        cursor = self.cursors().get("outbox", OUTBOX_CURSOR_START)
        events = materialize(self.outbox.read().where(F.col("id") > F.lit(cursor)))

        self.load_users(changed)
        self.load_restaurants(changed)
        self.load_timestamps(changed)
        self.load_products(changed)
        tried = self.load_orders(changed)
        sales = self.load_sales(events, tried)
        mart = self.load_mart(tried, sales)

        batch, rejected = self.batch, F.col("reason").isNotNull()
        self.dds["dds_rejects"].write(rejects(tried, sales), batch)
        self.dds["pending_orders"].write(tried.where(rejected), batch)
        self.dds["pending_sales"].write(sales.where(rejected), batch)
        self.dds["loaded_orders"].replace(_orders(changed), batch)
        taken = changed.groupBy(F.col("collection").alias("workflow")).agg(F.max("update_ts").alias("ts"))
        self.loads.write(taken.unionByName(events.groupBy(F.lit("outbox").alias("workflow")).agg(F.max("id").alias("id")),
                                           allowMissingColumns=True), batch)
        return mart

    def run(self, docs: DataFrame, events: DataFrame, doc_batch: int | None = None,
            outbox_batch: int | None = None) -> DataFrame:
        self.stage(docs, events, doc_batch, outbox_batch)
        return self.load()


# ---------------------------------------------------------------- jobs

def _inputs(spark, source_root):
    from tessera.sources.readers import read_table
    return read_table(spark, source_root, "delivery_docs"), read_table(spark, source_root, "bonus_events")


def _warehouse(spark, target_root):
    from tessera.session import new_run_root
    return DeliveryWarehouse(spark, target_root or new_run_root(spark, "delivery"))


def _staged_wh(spark, source_root, target_root=None):
    wh = _warehouse(spark, target_root)
    docs, events = _inputs(spark, source_root)
    wh.stage(docs, events)
    return wh


def _documents_wh(spark, source_root, target_root=None):
    wh = _warehouse(spark, target_root)
    docs, _ = _inputs(spark, source_root)
    run_until_caught_up(stage_documents_run, docs, wh.docs)
    return wh


def stage_documents_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    wh = _documents_wh(spark, source_root, target_root)
    return wh.docs.read().select("collection", "object_id", "object_value", "update_ts")


def stage_bonus_events_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    wh = _warehouse(spark, target_root)
    _, events = _inputs(spark, source_root)
    run_until_caught_up(stage_outbox_run, events, wh.outbox)
    return wh.outbox.read()


def stage_cursor_state_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    wh = _staged_wh(spark, source_root, target_root)
    return cursor_state(wh.docs, wh.outbox)


def dim_users_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    """Stage the documents and load the user dimension."""
    wh = _documents_wh(spark, source_root, target_root)
    return wh.load_users(wh.new_documents()).select("id", "user_id", "user_name", "user_login")


def dim_restaurants_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    """Stage the documents and load the restaurant dimension."""
    wh = _documents_wh(spark, source_root, target_root)
    return wh.load_restaurants(wh.new_documents()).select(
        "id", "restaurant_id", "restaurant_name", "active_from", "active_to")


def dim_timestamps_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    """Stage the documents and load the time dimension."""
    wh = _documents_wh(spark, source_root, target_root)
    return wh.load_timestamps(wh.new_documents()).select("id", "ts", "year", "month", "day", "time", "date")


def dim_products_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    """Stage the documents and load the product dimension."""
    wh = _documents_wh(spark, source_root, target_root)
    return wh.load_products(wh.new_documents()).select(
        "id", "restaurant_id", "product_id", "product_name", "product_price", "active_from", "active_to")


def dim_orders_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    """Stage the documents and load users, restaurants and the order dimension."""
    wh = _documents_wh(spark, source_root, target_root)
    changed = wh.new_documents()
    wh.load_users(changed)
    wh.load_restaurants(changed)
    wh.load_orders(changed)
    return wh.table("dm_orders").select("id", "order_key", "order_status", "user_id", "restaurant_id", "timestamp_ts")


def _loaded_wh(spark, source_root, target_root=None):
    wh = _staged_wh(spark, source_root, target_root)
    wh.load()
    return wh


def fct_product_sales_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    """Run the warehouse load and return the sales facts."""
    return _loaded_wh(spark, source_root, target_root).table("fct_product_sales").select(
        "product_id", "order_id", "count", "price", "total_sum", "bonus_payment", "bonus_grant")


def delivery_rejects_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    """Run the warehouse load and return what it could not resolve."""
    return _loaded_wh(spark, source_root, target_root).table("dds_rejects").select(
        "source", "order_id", "product_id", "reason")


def settlement_report_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    """Run the warehouse load and return the settlement mart."""
    return _staged_wh(spark, source_root, target_root).load()


def settled_orders_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    """Run the warehouse load and return the orders behind the settlement mart."""
    wh = _loaded_wh(spark, source_root, target_root)
    return settled_orders(wh.table("fct_product_sales"), wh.table("dm_orders"))


def delivery_dwh_load_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    """The whole chain: stage, detail layer, settlement mart."""
    docs, events = _inputs(spark, source_root)
    return _warehouse(spark, target_root).run(docs, events)


# DuckDB statements of the same results over the raw ``delivery_docs`` and
# ``bonus_events`` tables.
SQL_WAREHOUSE = """
WITH staged AS (
  SELECT collection, object_id, arg_max_null(object_value, (update_ts, id)) AS object_value,
         max(update_ts) AS update_ts
  FROM delivery_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'
  GROUP BY collection, object_id
), u AS (
  SELECT row_number() OVER (ORDER BY user_id NULLS FIRST) AS id, *
  FROM (SELECT json_extract_string(object_value, '$._id') AS user_id,
               json_extract_string(object_value, '$.name') AS user_name,
               json_extract_string(object_value, '$.login') AS user_login
        FROM staged WHERE collection = 'users')
), r AS (
  SELECT row_number() OVER (ORDER BY restaurant_id NULLS FIRST) AS id, *
  FROM (SELECT json_extract_string(object_value, '$._id') AS restaurant_id,
               json_extract_string(object_value, '$.name') AS restaurant_name,
               update_ts AS active_from, TIMESTAMP '2099-12-31 00:00:00' AS active_to
        FROM staged WHERE collection = 'restaurants')
), menu AS (
  SELECT json_extract_string(object_value, '$._id') AS restaurant_id, update_ts,
         unnest(json_transform(object_value, '{"menu": [{"_id": "VARCHAR", "name": "VARCHAR", "price": "DECIMAL(19,5)"}]}').menu) AS m
  FROM staged WHERE collection = 'restaurants'
), p AS (
  SELECT row_number() OVER (ORDER BY product_id NULLS FIRST) AS id, *
  FROM (SELECT restaurant_id, m._id AS product_id, m.name AS product_name,
               CAST(m.price AS DECIMAL(14,2)) AS product_price,
               date_trunc('second', update_ts) AS active_from, TIMESTAMP '2099-12-31 00:00:00' AS active_to
        FROM menu)
), o AS (
  SELECT json_extract_string(object_value, '$._id') AS order_key,
         json_extract_string(object_value, '$.final_status') AS order_status,
         json_extract_string(object_value, '$.user.id') AS user_id,
         json_extract_string(object_value, '$.restaurant.id') AS restaurant_id,
         date_trunc('second', TRY_CAST(json_extract_string(object_value, '$.date') AS TIMESTAMP)) AS timestamp_ts,
         date_trunc('second', update_ts) AS update_second
  FROM staged WHERE collection = 'orders'
), t AS (
  SELECT row_number() OVER (ORDER BY ts NULLS FIRST) AS id, ts, CAST(year(ts) AS INT) AS year,
         CAST(month(ts) AS INT) AS month, CAST(day(ts) AS INT) AS day, strftime(ts, '%H:%M:%S') AS time,
         CAST(ts AS DATE) AS date
  FROM (SELECT timestamp_ts AS ts FROM o UNION SELECT update_second FROM o) WHERE ts IS NOT NULL
), ro AS (
  SELECT o.*, CASE WHEN o.user_id NOT IN (SELECT user_id FROM u) OR o.user_id IS NULL THEN 'unknown_user'
                   WHEN o.restaurant_id NOT IN (SELECT restaurant_id FROM r) OR o.restaurant_id IS NULL
                   THEN 'unknown_restaurant' END AS reason
  FROM o
), dord AS (
  SELECT row_number() OVER (ORDER BY order_key NULLS FIRST) AS id, order_key, order_status, user_id,
         restaurant_id, timestamp_ts
  FROM ro WHERE reason IS NULL
), el AS (
  SELECT tx.order_id, unnest(tx.product_payments) AS pp
  FROM (SELECT json_transform(event_value, '{"order_id": "VARCHAR", "product_payments": [{"product_id": "VARCHAR", "price": "DECIMAL(19,5)", "quantity": "INTEGER", "product_cost": "DECIMAL(19,5)", "bonus_payment": "DECIMAL(19,5)", "bonus_grant": "DECIMAL(19,5)"}]}') AS tx
        FROM bonus_events WHERE event_type = 'bonus_transaction')
), rs AS (
  SELECT el.*, pp.product_id AS product_id,
         CASE WHEN order_id IS NULL OR order_id NOT IN (SELECT order_key FROM dord) THEN 'unknown_order'
              WHEN pp.product_id IS NULL OR pp.product_id NOT IN (SELECT product_id FROM p) THEN 'unknown_product' END AS reason
  FROM el
), f AS (
  SELECT product_id, order_id, pp.quantity AS count, pp.price AS price, pp.product_cost AS total_sum,
         pp.bonus_payment AS bonus_payment, pp.bonus_grant AS bonus_grant
  FROM rs WHERE reason IS NULL
), sr AS (
  SELECT d.restaurant_id, r.restaurant_name, CAST(d.timestamp_ts AS DATE) AS settlement_date,
         CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders_count,
         CAST(sum(f.total_sum) AS DECIMAL(38,5)) AS orders_total_sum,
         CAST(sum(f.bonus_payment) AS DECIMAL(38,5)) AS orders_bonus_payment_sum,
         CAST(sum(f.bonus_grant) AS DECIMAL(38,5)) AS orders_bonus_granted_sum,
         CAST(sum(f.total_sum) * 0.25 AS DECIMAL(38,5)) AS order_processing_fee,
         CAST(sum(f.total_sum) - sum(f.total_sum) * 0.25 - sum(f.bonus_payment) AS DECIMAL(38,5)) AS restaurant_reward_sum
  FROM f JOIN dord d ON d.order_key = f.order_id AND d.order_status = 'CLOSED'
  LEFT JOIN r ON r.restaurant_id = d.restaurant_id
  GROUP BY d.restaurant_id, r.restaurant_name, CAST(d.timestamp_ts AS DATE)
)
"""
STAGE_DOCUMENTS_SQL = SQL_WAREHOUSE + "SELECT collection, object_id, object_value, update_ts FROM staged"
STAGE_BONUS_EVENTS_SQL = "SELECT id, event_ts, event_type, event_value FROM bonus_events WHERE id > -1"
STAGE_CURSOR_STATE_SQL = SQL_WAREHOUSE + """
SELECT collection AS workflow_key, max(update_ts) AS last_loaded_ts, CAST(NULL AS BIGINT) AS last_loaded_id,
       CAST(count(DISTINCT object_id) AS BIGINT) AS staged_rows
FROM staged GROUP BY collection
UNION ALL
SELECT 'outbox', NULL, max(id), count(*) FROM bonus_events WHERE id > -1
"""
DIM_USERS_SQL = SQL_WAREHOUSE + "SELECT * FROM u"
DIM_RESTAURANTS_SQL = SQL_WAREHOUSE + "SELECT * FROM r"
DIM_TIMESTAMPS_SQL = SQL_WAREHOUSE + "SELECT * FROM t"
DIM_PRODUCTS_SQL = SQL_WAREHOUSE + "SELECT * FROM p"
DIM_ORDERS_SQL = SQL_WAREHOUSE + "SELECT * FROM dord"
FCT_PRODUCT_SALES_SQL = SQL_WAREHOUSE + "SELECT * FROM f"
SETTLEMENT_REPORT_SQL = SQL_WAREHOUSE + "SELECT * FROM sr"
DELIVERY_DWH_LOAD_SQL = SETTLEMENT_REPORT_SQL
DELIVERY_REJECTS_SQL = SQL_WAREHOUSE + """
SELECT 'dim_orders' AS source, order_key AS order_id, CAST(NULL AS VARCHAR) AS product_id, reason
FROM ro WHERE reason IS NOT NULL
UNION ALL
SELECT 'fct_product_sales', order_id, product_id, reason FROM rs WHERE reason IS NOT NULL
"""
