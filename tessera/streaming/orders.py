"""Order services as one checkpointed stream: stage and enrich, vault and report, counters.

Every micro-batch of the ``order_events`` topic goes through:

1. **stage** - well-formed messages upsert the latest message per order by
   (sent_dttm, partition, offset); malformed ones and orders that cannot be
   enriched go to the rejects table with the first failing check;
2. **enrich** - user and restaurant names from the document dictionaries
   (reread each batch), each item's name and category from the first menu
   element with its id; published as JSON messages;
3. **vault** - hubs, links and satellites keyed by name-based UUIDs,
   insert-only (the order hub keeps the order date of the earliest message);
4. **report** - the order with vault keys as ids, published as JSON;
5. **counters** - per user and product, user and category, restaurant and
   category, skipping cancelled orders.

Each table keeps the rows of a micro-batch in a partition named after it. A batch that is
delivered again reads only what earlier batches stored, so it finds the same new
messages, replaces its own rows and publishes the same messages in place of its own. *Messages* with
equal values are processed once: the report table holds the values already processed.

A run can be limited to some tables and topics; the stages that only serve others are skipped.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.json import sorted_payload
from tessera.functions.keys import KEY_SEPARATOR, uuid5
from tessera.operators.latest import latest_per_key
from tessera.operators.merge import sum_counts
from tessera.sinks.batches import BatchTable
from tessera.sources import schemas
from tessera.streaming.topics import publish
from tessera.streaming.promo import is_json_object

ORDER_TOPIC = "order_events"
# Namespace of the order system's name-based keys.
ORDER_NAMESPACE = "7f288a2e-0ad0-4039-8e59-6c9838d87307"
LOAD_SRC = "orders-system-kafka"
CANCELLED = "CANCELLED"
SENT_FORMAT = "yyyy-MM-dd HH:mm:ss"

ORDER_KEY = ["sent_dttm", "partition", "offset"]

SCHEMAS = {
    "order_stage": "object_id BIGINT, object_type STRING, sent_dttm TIMESTAMP_NTZ, value STRING, "
                   "partition INT, offset BIGINT",
    "order_rejects": "value STRING, object_id BIGINT, reason STRING",
    "vault_hubs": "hub STRING, business_key STRING, hk STRING, order_dt TIMESTAMP_NTZ, load_dt TIMESTAMP_NTZ, "
                  "load_src STRING, first_seen STRUCT<sent_dttm: TIMESTAMP_NTZ, partition: INT, offset: BIGINT>",
    "vault_links": "link STRING, left_key STRING, right_key STRING, hk_link STRING, h_left STRING, h_right STRING, "
                   "load_dt TIMESTAMP_NTZ, load_src STRING",
    "vault_satellites": "satellite STRING, business_key STRING, hk_sat STRING, h_parent STRING, value_1 STRING, "
                        "value_2 STRING, load_dt TIMESTAMP_NTZ, load_src STRING",
    "order_report": "value_hash STRING, object_id STRING, order_dt TIMESTAMP_NTZ, status STRING, "
                    "restaurant_id STRING, restaurant_name STRING, user_id STRING, username STRING, "
                    "products ARRAY<STRUCT<id: STRING, name: STRING, category: STRUCT<id: STRING, name: STRING>>>, "
                    "sent_dttm TIMESTAMP_NTZ, partition INT, offset BIGINT",
    "user_product_counters": "user_id STRING, product_id STRING, order_cnt BIGINT, product_name STRING, "
                             "_ord STRUCT<sent_dttm: TIMESTAMP_NTZ, partition: INT, offset: BIGINT>",
    "user_category_counters": "user_id STRING, category_id STRING, order_cnt BIGINT, category_name STRING, "
                              "_ord STRUCT<sent_dttm: TIMESTAMP_NTZ, partition: INT, offset: BIGINT>",
    "restaurant_category_counters": "restaurant_id STRING, category_id STRING, order_cnt BIGINT, "
                                    "restaurant_name STRING, category_name STRING, "
                                    "_ord STRUCT<sent_dttm: TIMESTAMP_NTZ, partition: INT, offset: BIGINT>",
}

# Keys of the tables whose rows never change once they are in.
INSERT_KEYS = {
    "order_rejects": ["value"], "vault_links": ["link", "left_key", "right_key"],
    "vault_satellites": ["satellite", "hk_sat"],
}

ENRICHED_COLUMNS = ["object_id", "sent_dttm", "order_date", "cost", "payment", "status", "restaurant_id",
                    "restaurant_name", "user_id", "user_name", "user_login", "products"]

HUBS = ("h_user", "h_product", "h_category", "h_restaurant", "h_order")
LINKS = ("l_order_product", "l_product_restaurant", "l_product_category", "l_order_user")
SATELLITES = ("s_order_cost", "s_order_status", "s_restaurant_names", "s_user_names", "s_product_names")


# ---------------------------------------------------------------- dictionaries

def dictionaries(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest user and restaurant documents: (user_id, name, login), (restaurant_id, name, menu)."""
    latest = latest_per_key(docs.where(F.col("collection").isin("users", "restaurants"))
                            .select("collection", "object_id", "object_value", "update_ts", "id"),
                            ["collection", "object_id"], ["update_ts", "id"])
    users = (latest.where(F.col("collection") == "users")
             .select(F.from_json("object_value", schemas.USER_DOC).alias("d"))
             .select(F.col("d._id").alias("user_id"), F.col("d.name").alias("user_name"),
                     F.col("d.login").alias("user_login")))
    rests = (latest.where(F.col("collection") == "restaurants")
             .select(F.from_json("object_value", schemas.RESTAURANT_DOC).alias("d"))
             .select(F.col("d._id").alias("restaurant_id"), F.col("d.name").alias("restaurant_name"),
                     F.col("d.menu").alias("menu")))
    return users, rests


# ---------------------------------------------------------------- stage and enrich

def parse_orders(messages: DataFrame) -> DataFrame:
    """Order messages with parsed fields and a ``malformed`` flag."""
    m = messages.where(F.col("topic") == ORDER_TOPIC).select("partition", "offset", "value")
    parsed = m.withColumn("p", F.from_json("value", schemas.ORDER_MESSAGE))
    sent = F.try_to_timestamp(F.col("p.sent_dttm"), F.lit(SENT_FORMAT)).cast("timestamp_ntz")
    is_object = is_json_object("value")
    return parsed.select(
        "partition", "offset", "value", F.col("p.object_id").alias("object_id"),
        F.col("p.object_type").alias("object_type"), sent.alias("sent_dttm"),
        F.col("p.payload").alias("payload"),
        (~is_object | F.col("p.object_id").isNull() | sent.isNull()).alias("malformed"))


def classify(parsed: DataFrame, users: DataFrame, rests: DataFrame) -> DataFrame:
    """Attach dictionary fields and the first failing check (NULL when enrichable)."""
    j = (parsed.join(users.withColumn("_u", F.lit(True)), F.col("payload.user.id") == F.col("user_id"), "left")
         .join(rests.withColumn("_r", F.lit(True)), F.col("payload.restaurant.id") == F.col("restaurant_id"),
               "left"))
    items = F.coalesce(F.col("payload.order_items"), F.array())
    known_items = F.coalesce(F.forall(items, lambda i: F.exists(
        F.coalesce(F.col("menu"), F.array()), lambda m: m["_id"] == i["id"])), F.lit(False))
    reason = (F.when(F.col("malformed"), "malformed")
              .when(F.col("_u").isNull(), "unknown_user")
              .when(F.col("_r").isNull(), "unknown_restaurant")
              .when(~known_items, "unknown_item"))
    return j.withColumn("reason", reason)


def enriched_rows(classified: DataFrame) -> DataFrame:
    ok = classified.where(F.col("reason").isNull())

    def line(i):
        m = F.element_at(F.filter(F.col("menu"), lambda x: x["_id"] == i["id"]), 1)
        return F.struct(i["id"].alias("id"), i["price"].alias("price"), i["quantity"].alias("quantity"),
                        m["name"].alias("name"), m["category"].alias("category"))

    return ok.select(
        "object_id", "sent_dttm",
        F.col("payload.date").try_cast("timestamp_ntz").alias("order_date"),
        F.col("payload.cost").try_cast("decimal(19,5)").alias("cost"),
        F.col("payload.payment").try_cast("decimal(19,5)").alias("payment"),
        F.col("payload.final_status").alias("status"),
        F.col("payload.restaurant.id").alias("restaurant_id"), "restaurant_name",
        F.col("payload.user.id").alias("user_id"), "user_name", "user_login",
        F.transform(F.coalesce(F.col("payload.order_items"), F.array()), line).alias("products"),
        "partition", "offset", "value")


def distinct_values(df: DataFrame) -> DataFrame:
    """One row per message value: copies keep their earliest (sent, partition, offset)."""
    return latest_per_key(df, ["value"], ORDER_KEY, earliest=True)


# ---------------------------------------------------------------- vault

def _k(col, ns):
    return uuid5(col, ns)


def _audit(df: DataFrame, load_dt) -> DataFrame:
    return df.withColumn("load_dt", load_dt).withColumn("load_src", F.lit(LOAD_SRC))


def vault_rows(enriched: DataFrame, ns: str, load_dt) -> tuple[DataFrame, DataFrame, DataFrame]:
    e = enriched.withColumn("order_key", F.col("object_id").cast("string"))
    first = F.struct(*[F.col(c) for c in ORDER_KEY])
    lines = e.select("order_key", "restaurant_id", "user_id", first.alias("first_seen"),
                     F.explode("products").alias("p"))
    null_ts = F.lit(None).cast("timestamp_ntz")
    no_first = F.lit(None).cast("struct<sent_dttm: timestamp_ntz, partition: int, offset: bigint>")

    def hub(name, key, dt=null_ts, seen=no_first, src=e):
        return src.select(F.lit(name).alias("hub"), key.alias("business_key"), dt.alias("order_dt"),
                          seen.alias("first_seen"))

    hubs = reduce(DataFrame.unionByName, [
        hub("h_user", F.col("user_id")),
        hub("h_product", F.col("p.id"), src=lines),
        hub("h_category", F.col("p.category"), src=lines),
        hub("h_restaurant", F.col("restaurant_id")),
        hub("h_order", F.col("order_key"), F.col("order_date"), first),
    ]).where(F.col("business_key").isNotNull())
    hubs = _audit(hubs.withColumn("hk", _k(F.col("business_key"), ns)), load_dt)

    def link(name, left, right, src):
        return src.select(F.lit(name).alias("link"), left.alias("left_key"), right.alias("right_key"))

    links = reduce(DataFrame.unionByName, [
        link("l_order_product", F.col("order_key"), F.col("p.id"), lines),
        link("l_product_restaurant", F.col("p.id"), F.col("restaurant_id"), lines),
        link("l_product_category", F.col("p.id"), F.col("p.category"), lines),
        link("l_order_user", F.col("order_key"), F.col("user_id"), e),
    ]).where(F.col("left_key").isNotNull() & F.col("right_key").isNotNull()).distinct()
    links = _audit(links.select(
        "link", "left_key", "right_key",
        _k(F.concat_ws(KEY_SEPARATOR, "left_key", "right_key"), ns).alias("hk_link"),
        _k(F.col("left_key"), ns).alias("h_left"), _k(F.col("right_key"), ns).alias("h_right")), load_dt)

    def sat(name, key, v1, v2=None, src=e):
        v2 = v2 if v2 is not None else F.lit(None).cast("string")
        return src.select(F.lit(name).alias("satellite"), key.alias("business_key"),
                          v1.cast("string").alias("value_1"), v2.cast("string").alias("value_2"))

    sats = reduce(DataFrame.unionByName, [
        sat("s_order_cost", F.col("order_key"), F.col("cost").cast("decimal(19,5)"),
            F.col("payment").cast("decimal(19,5)")),
        sat("s_order_status", F.col("order_key"), F.col("status")),
        sat("s_restaurant_names", F.col("restaurant_id"), F.col("restaurant_name")),
        sat("s_user_names", F.col("user_id"), F.col("user_name"),
            F.coalesce(F.col("user_login"), F.col("user_name"))),
        sat("s_product_names", F.col("p.id"), F.col("p.name"), src=lines),
    ]).where(F.col("business_key").isNotNull())
    # An empty first value keeps its place, so that (NULL, x) and (x, NULL) get different keys.
    first = F.when(F.col("value_2").isNotNull(), F.coalesce("value_1", F.lit(""))).otherwise(F.col("value_1"))
    content = F.concat_ws(KEY_SEPARATOR, F.col("business_key"), first, F.col("value_2"))
    sats = _audit(sats.select(
        "satellite", "business_key", _k(content, ns).alias("hk_sat"),
        _k(F.col("business_key"), ns).alias("h_parent"), "value_1", "value_2").distinct(), load_dt)
    return hubs, links, sats


def report_rows(enriched: DataFrame, ns: str) -> DataFrame:
    """The order with hub keys as ids; products keep line order."""
    return enriched.select(
        F.sha2("value", 256).alias("value_hash"),
        _k(F.col("object_id").cast("string"), ns).alias("object_id"),
        F.col("order_date").alias("order_dt"), "status",
        _k(F.col("restaurant_id"), ns).alias("restaurant_id"), "restaurant_name",
        _k(F.col("user_id"), ns).alias("user_id"), F.col("user_name").alias("username"),
        F.transform("products", lambda p: F.struct(
            _k(p["id"], ns).alias("id"), p["name"].alias("name"),
            F.struct(_k(p["category"], ns).alias("id"), p["category"].alias("name")).alias("category")))
        .alias("products"),
        *ORDER_KEY)


def report_messages(report: DataFrame, processed_at) -> DataFrame:
    """Report rows as emitted messages: keys as ids, processing time as ``sent_dttm``."""
    return report.select(
        "object_id", F.lit("order_report").alias("object_type"), processed_at.alias("sent_dttm"),
        F.struct(F.col("object_id").alias("id"), "order_dt", "status",
                 F.struct(F.col("restaurant_id").alias("id"), F.col("restaurant_name").alias("name"))
                 .alias("restaurant"),
                 F.struct(F.col("user_id").alias("id"), "username").alias("user"),
                 "products").alias("payload"))


# ---------------------------------------------------------------- counters

def counter_deltas(report: DataFrame) -> dict[str, DataFrame]:
    counted = report.where(~F.col("status").eqNullSafe(F.lit(CANCELLED)))
    ordv = F.struct(*[F.col(c) for c in ORDER_KEY]).alias("_ord")
    lines = counted.select("user_id", "restaurant_id", "restaurant_name", ordv, "value_hash",
                           F.explode("products").alias("p"))
    user_product = lines.groupBy("user_id", F.col("p.id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("order_cnt"),
        F.max_by(F.col("p.name"), F.col("_ord")).alias("product_name"), F.max("_ord").alias("_ord"))
    per_row_cat = lines.select("value_hash", "user_id", "restaurant_id", "restaurant_name", "_ord",
                               F.col("p.category.id").alias("category_id"),
                               F.col("p.category.name").alias("category_name")).dropDuplicates(
        ["value_hash", "category_id"])
    user_category = per_row_cat.groupBy("user_id", "category_id").agg(
        F.count(F.lit(1)).alias("order_cnt"), F.max_by("category_name", "_ord").alias("category_name"),
        F.max("_ord").alias("_ord"))
    restaurant_category = per_row_cat.groupBy("restaurant_id", "category_id").agg(
        F.count(F.lit(1)).alias("order_cnt"), F.max_by("restaurant_name", "_ord").alias("restaurant_name"),
        F.max_by("category_name", "_ord").alias("category_name"), F.max("_ord").alias("_ord"))
    return {"user_product_counters": user_product, "user_category_counters": user_category,
            "restaurant_category_counters": restaurant_category}


COUNTER_KEYS = {
    "user_product_counters": (["user_id", "product_id"], ["product_name"]),
    "user_category_counters": (["user_id", "category_id"], ["category_name"]),
    "restaurant_category_counters": (["restaurant_id", "category_id"], ["restaurant_name", "category_name"]),
}


# How the stored rows of one key become one row, for tables to which each batch only adds.
RESOLVE = {
    "order_stage": lambda rows: latest_per_key(rows, ["object_id"], ORDER_KEY),
    # An order's hub takes the date of its earliest message, another hub its first load.
    "vault_hubs": lambda rows: latest_per_key(rows, ["hub", "business_key"], ["first_seen", "load_dt"],
                                              earliest=True),
    **{name: lambda rows, k=keys, lb=labels: sum_counts(rows, k, "order_cnt", lb, "_ord")
       for name, (keys, labels) in COUNTER_KEYS.items()},
}


# ---------------------------------------------------------------- service

VAULT = ("vault_hubs", "vault_links", "vault_satellites")


class OrderServices:
    """The order-service tables and output topics under one root.

    ``outputs`` names the tables and topics to fill (``order_enriched`` and ``order_report``
    are both); None fills all.
    """

    def __init__(self, spark: SparkSession, root: str, documents, namespace: str = ORDER_NAMESPACE,
                 kafka_options: dict[str, str] | None = None, outputs: set[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.documents = documents
        self.ns = namespace
        self.kafka_options = kafka_options
        self.outputs = {*SCHEMAS, "order_enriched"} if outputs is None else outputs
        self.tables = {n: BatchTable(spark, f"{self.root}/{n}", s, RESOLVE.get(n)) for n, s in SCHEMAS.items()}

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read()

    def _add(self, name: str, batch_id: int, rows: DataFrame) -> None:
        """Store the rows of a batch in a table that is wanted."""
        if name not in self.outputs:
            return
        if name in INSERT_KEYS:
            self.tables[name].insert(rows, INSERT_KEYS[name], batch_id)
        else:
            self.tables[name].write(rows if name not in RESOLVE else RESOLVE[name](rows), batch_id)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch; applied again, it leaves everything as it is."""
        batch = batch.persist()
        try:
            parsed = parse_orders(batch)
            self._add("order_stage", batch_id, parsed.where(~F.col("malformed")).select(
                "object_id", "object_type", "sent_dttm", "value", "partition", "offset"))
            if self.outputs != {"order_stage"}:
                self._enrich(parsed, batch_id)
        finally:
            batch.unpersist()

    def _enrich(self, parsed: DataFrame, batch_id: int) -> None:
        load_dt = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
        classified = classify(parsed, *dictionaries(self.documents())).persist()
        self._add("order_rejects", batch_id, classified.where(F.col("reason").isNotNull()).select(
            "value", F.when(~F.col("malformed"), F.col("object_id")).alias("object_id"), "reason"))
        if self.outputs - {"order_stage", "order_rejects"}:
            known = self.tables["order_report"].rows(batch_id).select("value_hash")
            fresh = (distinct_values(enriched_rows(classified)).withColumn("value_hash", F.sha2("value", 256))
                     .join(known, "value_hash", "left_anti")).persist()
            self._report(fresh, batch_id, load_dt)
            fresh.unpersist()
        classified.unpersist()

    def _report(self, fresh: DataFrame, batch_id: int, load_dt) -> None:
        """Publish and store what the new messages of a batch give."""
        if "order_enriched" in self.outputs:
            publish(fresh.select(*ENRICHED_COLUMNS), f"{self.root}/topics/order_enriched", batch_id,
                    "object_id", self.kafka_options, "order_enriched")
        if self.outputs & set(VAULT):
            for name, rows in zip(VAULT, vault_rows(fresh, self.ns, load_dt)):
                self._add(name, batch_id, rows)
        report = report_rows(fresh, self.ns).persist()
        if "order_report" in self.outputs:
            publish(report_messages(report, load_dt), f"{self.root}/topics/order_report", batch_id, "object_id",
                    self.kafka_options, "order_report")
        for name, delta in counter_deltas(report).items():
            self._add(name, batch_id, delta)
        # Later batches skip the values stored here, whatever outputs are wanted.
        self.tables["order_report"].write(report, batch_id)
        report.unpersist()

    def run(self, stream: DataFrame, checkpoint: str, available_now: bool = True,
            processing_time: str | None = None):
        writer = (stream.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time or "25 seconds")
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query

    # Views in the shape of the published order-service queries.
    def stage_view(self) -> DataFrame:
        return self.read("order_stage").select("object_id", "object_type", "sent_dttm", "value")

    def report_view(self) -> DataFrame:
        return self.read("order_report").select(
            "object_id", "order_dt", "status", "restaurant_id", "restaurant_name", "user_id", "username",
            "products")

    def hubs_view(self) -> DataFrame:
        return self.read("vault_hubs").select("hub", "business_key", "hk", "order_dt", "load_dt", "load_src")

    def counters_view(self, name: str) -> DataFrame:
        cols = {"user_product_counters": ["user_id", "product_id", "product_name", "order_cnt"],
                "user_category_counters": ["user_id", "category_id", "category_name", "order_cnt"],
                "restaurant_category_counters": ["restaurant_id", "restaurant_name", "category_id",
                                                 "category_name", "order_cnt"]}[name]
        return self.read(name).select(*cols)

    def chain_report(self) -> DataFrame:
        parts = [self.read("order_stage").agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit("order_stage").alias("table_name"), "row_count"),
                 self.read("order_rejects").agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit("order_rejects").alias("table_name"), "row_count")]
        for table, col, names in (("vault_hubs", "hub", HUBS), ("vault_links", "link", LINKS),
                                  ("vault_satellites", "satellite", SATELLITES)):
            counts = self.read(table).groupBy(F.col(col).alias("table_name")).agg(
                F.count(F.lit(1)).alias("row_count"))
            names_df = self.spark.createDataFrame([(n,) for n in names], "table_name STRING")
            parts.append(names_df.join(counts, "table_name", "left").select(
                "table_name", F.coalesce("row_count", F.lit(0)).alias("row_count")))
        for name in COUNTER_KEYS:
            parts.append(self.read(name).agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("table_name"), "row_count"))
        return reduce(DataFrame.unionByName, parts).select("table_name", F.col("row_count").cast("bigint"))


def enriched_from_topic(out_root: str) -> str:
    return f"{out_root}/topics/order_enriched"


# Files of the landed topic that one micro-batch takes.
FILES_PER_BATCH = 256


def _services(spark, source_root, target_root=None, outputs: set[str] | None = None,
              max_files_per_trigger: int = FILES_PER_BATCH, topic_path: str | None = None) -> OrderServices:
    from tessera.session import new_run_root
    from tessera.sources.readers import read_table, table_path
    from tessera.streaming.topics import read_topic_stream
    root = target_root or new_run_root(spark, "orders")
    svc = OrderServices(spark, root, lambda: read_table(spark, source_root, "delivery_docs"), outputs=outputs)
    stream = read_topic_stream(spark, topic_path or table_path(source_root, "topic_messages"),
                               topics=[ORDER_TOPIC], max_files_per_trigger=max_files_per_trigger)
    svc.run(stream, f"{root}/_checkpoints/orders")
    return svc


def order_stage_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    return _services(spark, source_root, target_root, {"order_stage"}).stage_view()


def order_documents_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    """The payload of every order's latest message as a document with its keys sorted at every depth."""
    return _services(spark, source_root, target_root, {"order_stage"}).stage_view().select(
        "object_id", sorted_payload("value").alias("object_value"), F.col("sent_dttm").alias("update_ts"))


def order_rejects_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    return _services(spark, source_root, target_root, {"order_rejects"}).read("order_rejects")


def order_enrich_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    svc = _services(spark, source_root, target_root, {"order_enriched"})
    from pyspark.sql.types import StructType
    schema = StructType.fromDDL(
        "object_id BIGINT, sent_dttm TIMESTAMP_NTZ, order_date TIMESTAMP_NTZ, cost DECIMAL(19,5), "
        "payment DECIMAL(19,5), status STRING, restaurant_id STRING, restaurant_name STRING, user_id STRING, "
        "user_name STRING, user_login STRING, products ARRAY<STRUCT<id: STRING, price: DECIMAL(19,5), "
        "quantity: INT, name: STRING, category: STRING>>")
    msgs = spark.read.json(enriched_from_topic(svc.root))
    return msgs.select(F.from_json("value", schema).alias("o")).select("o.*")


def vault_hubs_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    return _services(spark, source_root, target_root, {"vault_hubs"}).hubs_view()


def vault_links_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    return _services(spark, source_root, target_root, {"vault_links"}).read("vault_links")


def vault_satellites_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    return _services(spark, source_root, target_root, {"vault_satellites"}).read("vault_satellites")


def order_report_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    return _services(spark, source_root, target_root, {"order_report"}).report_view()


def user_product_counters_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    return _services(spark, source_root, target_root, {"user_product_counters"}).counters_view("user_product_counters")


def user_category_counters_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    return _services(spark, source_root, target_root, {"user_category_counters"}).counters_view("user_category_counters")


def restaurant_category_counters_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    return _services(spark, source_root, target_root, {"restaurant_category_counters"}).counters_view("restaurant_category_counters")


def order_stream_chain_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    return _services(spark, source_root, target_root).chain_report()


# DuckDB statements of the same results over ``topic_messages`` and ``delivery_docs``.
def _uuid5_sql(text: str, namespace: str = ORDER_NAMESPACE) -> str:
    import uuid as _uuid
    h = f"sha1(unhex('{_uuid.UUID(namespace).hex}') || encode({text}))"
    return (f"lower(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-5' || substr({h}, 14, 3) || '-' || "
            f"substr('89ab', (('0x' || substr({h}, 17, 1))::INT % 4) + 1, 1) || substr({h}, 18, 3) || '-' || "
            f"substr({h}, 21, 12))")


_SQL_ORDERS = """
WITH q0 AS (
  SELECT partition, "offset", value, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
  FROM topic_messages WHERE topic = 'order_events'
), q AS (
  SELECT partition, "offset", value, is_obj,
    CASE WHEN is_obj AND json_type(value, '$.object_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.object_id') AS BIGINT) END AS object_id,
    CASE WHEN is_obj THEN value->>'$.object_type' END AS object_type,
    CASE WHEN is_obj THEN try_strptime(value->>'$.sent_dttm', '%Y-%m-%d %H:%M:%S') END AS sent_dttm,
    CASE WHEN is_obj THEN value->>'$.payload.user.id' END AS uid,
    CASE WHEN is_obj THEN value->>'$.payload.restaurant.id' END AS rid,
    CASE WHEN is_obj THEN json_transform(value, '{"payload": {"order_items": [{"id": "VARCHAR", "price": "DECIMAL(19,5)", "quantity": "INTEGER"}]}}').payload.order_items END AS items
  FROM q0
), ud AS (
  SELECT arg_max_null(object_value, (update_ts, id)) AS v FROM delivery_docs WHERE collection = 'users' GROUP BY object_id
), u AS (
  SELECT v->>'$._id' AS user_id, v->>'$.name' AS user_name, v->>'$.login' AS user_login FROM ud
), rd AS (
  SELECT arg_max_null(object_value, (update_ts, id)) AS v FROM delivery_docs WHERE collection = 'restaurants' GROUP BY object_id
), r AS (
  SELECT v->>'$._id' AS restaurant_id, v->>'$.name' AS restaurant_name,
         json_transform(v, '{"menu": [{"_id": "VARCHAR", "name": "VARCHAR", "category": "VARCHAR"}]}').menu AS menu
  FROM rd
), c AS (
  SELECT q.*, u.user_id, u.user_name, u.user_login, r.restaurant_id, r.restaurant_name, r.menu,
    CASE WHEN NOT q.is_obj OR q.object_id IS NULL OR q.sent_dttm IS NULL THEN 'malformed'
         WHEN u.user_id IS NULL THEN 'unknown_user'
         WHEN r.restaurant_id IS NULL THEN 'unknown_restaurant'
         WHEN NOT coalesce(list_bool_and(list_transform(coalesce(q.items, []),
                  lambda i: coalesce(list_contains(list_transform(coalesce(r.menu, []), lambda m: m._id), i.id), false))), true)
         THEN 'unknown_item' END AS reason
  FROM q LEFT JOIN u ON u.user_id = q.uid LEFT JOIN r ON r.restaurant_id = q.rid
), e AS (
  SELECT object_id, sent_dttm, TRY_CAST(value->>'$.payload.date' AS TIMESTAMP) AS order_date,
    TRY_CAST(value->>'$.payload.cost' AS DECIMAL(19,5)) AS cost, TRY_CAST(value->>'$.payload.payment' AS DECIMAL(19,5)) AS payment,
    value->>'$.payload.final_status' AS status, restaurant_id, restaurant_name, user_id, user_name, user_login,
    list_transform(coalesce(items, []), lambda i: {'id': i.id, 'price': i.price, 'quantity': i.quantity,
        'name': list_filter(menu, lambda m: m._id = i.id)[1].name,
        'category': list_filter(menu, lambda m: m._id = i.id)[1].category}) AS products,
    value, partition, "offset"
  FROM c WHERE reason IS NULL
), ed AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY value ORDER BY sent_dttm, partition, "offset") AS rn FROM e) WHERE rn = 1
), rep AS (
  SELECT """ + _uuid5_sql("CAST(object_id AS VARCHAR)") + """ AS object_id, order_date AS order_dt, status,
    """ + _uuid5_sql("restaurant_id") + """ AS restaurant_id, restaurant_name,
    """ + _uuid5_sql("user_id") + """ AS user_id, user_name AS username,
    list_transform(products, lambda p: {'id': """ + _uuid5_sql("p.id") + """, 'name': p.name,
        'category': {'id': CASE WHEN p.category IS NOT NULL THEN """ + _uuid5_sql("p.category") + """ END, 'name': p.category}}) AS products,
    sent_dttm, partition, "offset", value
  FROM ed
), counted AS (
  SELECT * FROM rep WHERE status IS DISTINCT FROM 'CANCELLED'
), lines AS (
  SELECT user_id, restaurant_id, restaurant_name, sent_dttm, partition, "offset", value, unnest(products) AS p FROM counted
), rowcat AS (
  SELECT DISTINCT value, user_id, restaurant_id, restaurant_name, sent_dttm, partition, "offset",
         p.category.id AS category_id, p.category.name AS category_name FROM lines
)
"""
ORDER_STAGE_SQL = _SQL_ORDERS + """
SELECT object_id, arg_max_null(object_type, (sent_dttm, partition, "offset")) AS object_type, max(sent_dttm) AS sent_dttm,
       arg_max_null(value, (sent_dttm, partition, "offset")) AS value
FROM q WHERE is_obj AND object_id IS NOT NULL AND sent_dttm IS NOT NULL GROUP BY object_id"""
ORDER_REJECTS_SQL = _SQL_ORDERS + """
SELECT DISTINCT value, CASE WHEN reason <> 'malformed' THEN object_id END AS object_id, reason FROM c WHERE reason IS NOT NULL"""
ORDER_ENRICH_SQL = _SQL_ORDERS + """
SELECT object_id, sent_dttm, order_date, cost, payment, status, restaurant_id, restaurant_name, user_id, user_name,
       user_login, products FROM ed"""
ORDER_REPORT_SQL = _SQL_ORDERS + """
SELECT object_id, order_dt, status, restaurant_id, restaurant_name, user_id, username, products FROM rep"""
USER_PRODUCT_COUNTERS_SQL = _SQL_ORDERS + """
SELECT user_id, p.id AS product_id, arg_max_null(p.name, (sent_dttm, partition, "offset")) AS product_name,
       CAST(count(*) AS BIGINT) AS order_cnt
FROM lines GROUP BY user_id, p.id"""
USER_CATEGORY_COUNTERS_SQL = _SQL_ORDERS + """
SELECT user_id, category_id, arg_max_null(category_name, (sent_dttm, partition, "offset")) AS category_name,
       CAST(count(*) AS BIGINT) AS order_cnt
FROM rowcat GROUP BY user_id, category_id"""
RESTAURANT_CATEGORY_COUNTERS_SQL = _SQL_ORDERS + """
SELECT restaurant_id, arg_max_null(restaurant_name, (sent_dttm, partition, "offset")) AS restaurant_name, category_id,
       arg_max_null(category_name, (sent_dttm, partition, "offset")) AS category_name, CAST(count(*) AS BIGINT) AS order_cnt
FROM rowcat GROUP BY restaurant_id, category_id"""

# Vault tables without their load time (the one column that depends on when a load ran).
_SQL_VAULT = _SQL_ORDERS + """
, el AS (SELECT object_id, restaurant_id, user_id, unnest(products) AS p FROM ed)
"""
_SQL_HUBS = """
, h AS (
  SELECT DISTINCT 'h_user' AS hub, user_id AS business_key, CAST(NULL AS TIMESTAMP) AS order_dt FROM ed
  UNION SELECT DISTINCT 'h_product', p.id, NULL FROM el
  UNION SELECT DISTINCT 'h_category', p.category, NULL FROM el
  UNION SELECT DISTINCT 'h_restaurant', restaurant_id, NULL FROM ed
  UNION SELECT 'h_order', CAST(object_id AS VARCHAR), arg_min_null(order_date, (sent_dttm, partition, "offset")) FROM ed GROUP BY object_id
)
"""
VAULT_HUBS_SQL_NO_LOAD_TIME = _SQL_VAULT + _SQL_HUBS + """
SELECT hub, business_key, """ + _uuid5_sql("business_key") + """ AS hk, order_dt, 'orders-system-kafka' AS load_src
FROM h WHERE business_key IS NOT NULL"""
_SQL_LINKS = """
, l AS (
  SELECT 'l_order_product' AS link, CAST(object_id AS VARCHAR) AS left_key, p.id AS right_key FROM el
  UNION SELECT 'l_product_restaurant', p.id, restaurant_id FROM el
  UNION SELECT 'l_product_category', p.id, p.category FROM el
  UNION SELECT 'l_order_user', CAST(object_id AS VARCHAR), user_id FROM ed
)
"""
VAULT_LINKS_SQL_NO_LOAD_TIME = _SQL_VAULT + _SQL_LINKS + """
SELECT link, left_key, right_key, """ + _uuid5_sql("left_key || '#$#' || right_key") + """ AS hk_link,
       """ + _uuid5_sql("left_key") + """ AS h_left, """ + _uuid5_sql("right_key") + """ AS h_right,
       'orders-system-kafka' AS load_src
FROM l WHERE left_key IS NOT NULL AND right_key IS NOT NULL"""
_SQL_SATS = """
, s AS (
  SELECT 's_order_cost' AS satellite, CAST(object_id AS VARCHAR) AS business_key, CAST(cost AS VARCHAR) AS value_1,
         CAST(payment AS VARCHAR) AS value_2 FROM ed
  UNION SELECT 's_order_status', CAST(object_id AS VARCHAR), status, NULL FROM ed
  UNION SELECT 's_restaurant_names', restaurant_id, restaurant_name, NULL FROM ed
  UNION SELECT 's_user_names', user_id, user_name, coalesce(user_login, user_name) FROM ed
  UNION SELECT 's_product_names', p.id, p.name, NULL FROM el
)
"""
VAULT_SATELLITES_SQL_NO_LOAD_TIME = _SQL_VAULT + _SQL_SATS + """
SELECT DISTINCT satellite, business_key, """ + _uuid5_sql("concat_ws('#$#', business_key, value_1, value_2)") + """ AS hk_sat,
       """ + _uuid5_sql("business_key") + """ AS h_parent, value_1, value_2, 'orders-system-kafka' AS load_src
FROM s WHERE business_key IS NOT NULL"""
ORDER_STREAM_CHAIN_SQL = _SQL_VAULT + _SQL_HUBS + _SQL_LINKS + _SQL_SATS + """
, names(table_name) AS (
  VALUES ('h_user'), ('h_product'), ('h_category'), ('h_restaurant'), ('h_order'),
         ('l_order_product'), ('l_product_restaurant'), ('l_product_category'), ('l_order_user'),
         ('s_order_cost'), ('s_order_status'), ('s_restaurant_names'), ('s_user_names'), ('s_product_names')
), vault AS (
  SELECT hub AS table_name, count(*) AS n FROM h WHERE business_key IS NOT NULL GROUP BY hub
  UNION ALL SELECT link, count(*) FROM l WHERE left_key IS NOT NULL AND right_key IS NOT NULL GROUP BY link
  UNION ALL SELECT satellite, count(DISTINCT concat_ws('#$#', business_key, value_1, value_2)) FROM s
  WHERE business_key IS NOT NULL GROUP BY satellite
)
SELECT 'order_stage' AS table_name, CAST(count(DISTINCT object_id) AS BIGINT) AS row_count
FROM q WHERE is_obj AND object_id IS NOT NULL AND sent_dttm IS NOT NULL
UNION ALL SELECT 'order_rejects', count(DISTINCT value) FROM c WHERE reason IS NOT NULL
UNION ALL SELECT names.table_name, CAST(coalesce(vault.n, 0) AS BIGINT) FROM names LEFT JOIN vault USING (table_name)
UNION ALL SELECT 'user_product_counters', count(*) FROM (SELECT DISTINCT user_id, p.id FROM lines)
UNION ALL SELECT 'user_category_counters', count(*) FROM (SELECT DISTINCT user_id, category_id FROM rowcat)
UNION ALL SELECT 'restaurant_category_counters', count(*) FROM (SELECT DISTINCT restaurant_id, category_id FROM rowcat)
"""
