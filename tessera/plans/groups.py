"""Community Data Vault: hubs of users, groups and messages, their links, and the
membership-event satellite, loaded insert-only from the staged logs; plus the
group conversion report on top of the vault.

Keys are portable 64-bit hashes of business ids (``functions.keys.hash64``),
so every run and every engine derives the same key for the same id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import hash64
from tessera.sinks.batches import BatchTable, newest_batch

LOAD_SRC = "S3"
TOP_GROUPS = 10

SCHEMAS = {
    "h_users": "hk_user_id BIGINT, user_id BIGINT, registration_dt TIMESTAMP_NTZ, "
               "load_dt TIMESTAMP_NTZ, load_src STRING",
    "h_groups": "hk_group_id BIGINT, group_id BIGINT, registration_dt TIMESTAMP_NTZ, "
                "load_dt TIMESTAMP_NTZ, load_src STRING",
    "h_dialogs": "hk_message_id BIGINT, message_id BIGINT, registration_dt TIMESTAMP_NTZ, "
                 "load_dt TIMESTAMP_NTZ, load_src STRING",
    "l_user_message": "hk_l_user_message BIGINT, hk_user_id BIGINT, hk_message_id BIGINT, "
                      "user_id BIGINT, message_id BIGINT, load_dt TIMESTAMP_NTZ, load_src STRING",
    "l_groups_dialogs": "hk_l_groups_dialogs BIGINT, hk_group_id BIGINT, hk_message_id BIGINT, "
                        "group_id BIGINT, message_id BIGINT, load_dt TIMESTAMP_NTZ, load_src STRING",
    "l_user_group_activity": "hk_l_user_group_activity BIGINT, hk_user_id BIGINT, hk_group_id BIGINT, "
                             "user_id BIGINT, group_id BIGINT, load_dt TIMESTAMP_NTZ, load_src STRING",
    "s_auth_history": "hk_l_user_group_activity BIGINT, user_id BIGINT, group_id BIGINT, "
                      "user_id_from BIGINT, event STRING, event_dt TIMESTAMP_NTZ, "
                      "load_dt TIMESTAMP_NTZ, load_src STRING",
}
KEYS = {
    "h_users": ["user_id"], "h_groups": ["group_id"], "h_dialogs": ["message_id"],
    "l_user_message": ["message_id", "user_id"], "l_groups_dialogs": ["message_id", "group_id"],
    "l_user_group_activity": ["user_id", "group_id"],
    "s_auth_history": ["user_id", "group_id", "user_id_from", "event", "event_dt"],
}


def hub_key(hub: str, business_id) -> F.Column:
    return hash64(F.lit(hub), business_id)


def _audit(df: DataFrame, load_dt) -> DataFrame:
    return df.withColumn("load_dt", load_dt).withColumn("load_src", F.lit(LOAD_SRC))


def hub_users(log: DataFrame, dialogs: DataFrame, load_dt) -> DataFrame:
    ids = reduce(DataFrame.unionByName, [
        log.select(F.col("user_id").alias("id")), log.select(F.col("user_id_from").alias("id")),
        dialogs.select(F.col("message_from").alias("id")), dialogs.select(F.col("message_to").alias("id"))])
    ids = ids.where(F.col("id").isNotNull()).distinct()
    return _audit(ids.select(hub_key("h_users", F.col("id")).alias("hk_user_id"),
                             F.col("id").alias("user_id"),
                             F.lit(None).cast("timestamp_ntz").alias("registration_dt")), load_dt)


def hub_groups(log: DataFrame, dialogs: DataFrame, load_dt) -> DataFrame:
    first = log.where(F.col("group_id").isNotNull()).groupBy("group_id").agg(
        F.min("datetime").alias("registration_dt"))
    ids = (log.select("group_id").unionByName(dialogs.select(F.col("message_group").alias("group_id")))
           .where(F.col("group_id").isNotNull()).distinct())
    return _audit(ids.join(first, "group_id", "left").select(
        hub_key("h_groups", F.col("group_id")).alias("hk_group_id"), "group_id", "registration_dt"),
        load_dt)


def hub_dialogs(dialogs: DataFrame, load_dt) -> DataFrame:
    one = dialogs.where(F.col("message_id").isNotNull()).groupBy("message_id").agg(
        F.min("message_ts").alias("registration_dt"))
    return _audit(one.select(hub_key("h_dialogs", F.col("message_id")).alias("hk_message_id"),
                             "message_id", "registration_dt"), load_dt)


def link_user_message(dialogs: DataFrame, load_dt) -> DataFrame:
    rows = dialogs.where(F.col("message_id").isNotNull() & F.col("message_from").isNotNull()).select(
        "message_id", F.col("message_from").alias("user_id")).distinct()
    return _audit(rows.select(
        hash64(F.col("message_id"), F.col("user_id")).alias("hk_l_user_message"),
        hub_key("h_users", F.col("user_id")).alias("hk_user_id"),
        hub_key("h_dialogs", F.col("message_id")).alias("hk_message_id"), "user_id", "message_id"), load_dt)


def link_groups_dialogs(dialogs: DataFrame, load_dt) -> DataFrame:
    rows = dialogs.where(F.col("message_id").isNotNull() & F.col("message_group").isNotNull()).select(
        "message_id", F.col("message_group").alias("group_id")).distinct()
    return _audit(rows.select(
        hash64(F.col("message_id"), F.col("group_id")).alias("hk_l_groups_dialogs"),
        hub_key("h_groups", F.col("group_id")).alias("hk_group_id"),
        hub_key("h_dialogs", F.col("message_id")).alias("hk_message_id"), "group_id", "message_id"), load_dt)


def link_user_group_activity(log: DataFrame, load_dt) -> DataFrame:
    rows = log.where(F.col("user_id").isNotNull() & F.col("group_id").isNotNull()).select(
        "user_id", "group_id").distinct()
    return _audit(rows.select(
        hash64(F.col("user_id"), F.col("group_id")).alias("hk_l_user_group_activity"),
        hub_key("h_users", F.col("user_id")).alias("hk_user_id"),
        hub_key("h_groups", F.col("group_id")).alias("hk_group_id"), "user_id", "group_id"), load_dt)


def satellite_auth_history(log: DataFrame, load_dt) -> DataFrame:
    rows = log.where(F.col("user_id").isNotNull() & F.col("group_id").isNotNull()).select(
        "user_id", "group_id", "user_id_from", "event", F.col("datetime").alias("event_dt")).distinct()
    return _audit(rows.select(
        hash64(F.col("user_id"), F.col("group_id")).alias("hk_l_user_group_activity"),
        "user_id", "group_id", "user_id_from", "event", "event_dt"), load_dt)


def build_vault(log: DataFrame, dialogs: DataFrame, load_dt=None) -> dict[str, DataFrame]:
    load_dt = load_dt if load_dt is not None else F.localtimestamp()
    return {
        "h_users": hub_users(log, dialogs, load_dt),
        "h_groups": hub_groups(log, dialogs, load_dt),
        "h_dialogs": hub_dialogs(dialogs, load_dt),
        "l_user_message": link_user_message(dialogs, load_dt),
        "l_groups_dialogs": link_groups_dialogs(dialogs, load_dt),
        "l_user_group_activity": link_user_group_activity(log, load_dt),
        "s_auth_history": satellite_auth_history(log, load_dt),
    }


# Hub key columns each link or satellite must find in its hubs.
REFERENCES = {
    "l_user_message": [("hk_user_id", "h_users", "hk_user_id"),
                       ("hk_message_id", "h_dialogs", "hk_message_id")],
    "l_groups_dialogs": [("hk_group_id", "h_groups", "hk_group_id"),
                         ("hk_message_id", "h_dialogs", "hk_message_id")],
    "l_user_group_activity": [("hk_user_id", "h_users", "hk_user_id"),
                              ("hk_group_id", "h_groups", "hk_group_id")],
    "s_auth_history": [("hk_l_user_group_activity", "l_user_group_activity", "hk_l_user_group_activity")],
}


def _known(df: DataFrame, refs, tables) -> DataFrame:
    for col, table, ref_col in refs:
        df = df.join(tables[table].select(F.col(ref_col).alias(col)).distinct(), col, "left_semi")
    return df


class GroupVault:
    """The vault tables under one root: insert-only, but for two that follow the log as it is now."""

    REBUILT = {"l_user_group_activity", "s_auth_history"}

    ORDER = ["h_users", "h_groups", "h_dialogs", "l_user_message", "l_groups_dialogs",
             "l_user_group_activity", "s_auth_history"]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = {n: BatchTable(spark, f"{root.rstrip('/')}/{n}", SCHEMAS[n], newest_batch if n in self.REBUILT else None)
                       for n in self.ORDER}

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read()

    def load(self, log: DataFrame, dialogs: DataFrame, load_dt=None) -> None:
        """Insert unseen hub and link rows, and rebuild the membership link and its satellite.

        Links need both hub keys present. A load that stopped half-way is repeated under its own number.
        """
        incoming = build_vault(log, dialogs, load_dt)
        batch = self.tables[self.ORDER[-1]].last_batch() + 1
        for name in self.ORDER:
            rows = incoming[name]
            if name in REFERENCES:
                rows = _known(rows, REFERENCES[name], {n: self.read(n) for n in self.tables})
            if name in self.REBUILT:
                self.tables[name].write(rows.dropDuplicates(KEYS[name]), batch)
            else:
                self.tables[name].insert(rows, KEYS[name], batch)

    def report(self) -> DataFrame:
        parts = []
        for name in self.ORDER:
            df = self.read(name)
            if name in REFERENCES:
                orphans = df
                missing = None
                for col, table, ref_col in REFERENCES[name]:
                    ref = (self.read(table).select(F.col(ref_col).alias(col)).distinct()
                           .withColumn(f"_ok_{col}", F.lit(True)))
                    orphans = orphans.join(ref, col, "left")
                    cond = F.col(f"_ok_{col}").isNull()
                    missing = cond if missing is None else (missing | cond)
                orphan_count = orphans.agg(F.count(F.when(missing, 1)).alias("orphan_keys"))
            else:
                orphan_count = self.spark.range(1).select(F.lit(0).cast("bigint").alias("orphan_keys"))
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).crossJoin(orphan_count)
                         .select(F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"),
                                 F.col("orphan_keys").cast("bigint")))
        return reduce(DataFrame.unionByName, parts)

    # Views in the shape of the published vault queries.
    def hubs_view(self) -> DataFrame:
        views = [("h_users", "user_id", "hk_user_id"), ("h_groups", "group_id", "hk_group_id"),
                 ("h_dialogs", "message_id", "hk_message_id")]
        return reduce(DataFrame.unionByName, [
            self.read(t).select(F.lit(t).alias("hub"), F.col(b).alias("business_id"), F.col(h).alias("hk"),
                                "registration_dt", "load_dt", "load_src") for t, b, h in views])

    def dialog_links_view(self) -> DataFrame:
        um = self.read("l_user_message").select(
            F.lit("l_user_message").alias("link"), "message_id", F.col("user_id").alias("other_id"),
            F.col("hk_l_user_message").alias("hk_link"), "load_src")
        gd = self.read("l_groups_dialogs").select(
            F.lit("l_groups_dialogs").alias("link"), "message_id", F.col("group_id").alias("other_id"),
            F.col("hk_l_groups_dialogs").alias("hk_link"), "load_src")
        return um.unionByName(gd)

    def activity_link_view(self) -> DataFrame:
        return self.read("l_user_group_activity").select(
            "user_id", "group_id", "hk_l_user_group_activity", "hk_user_id", "hk_group_id", "load_src")

    def auth_satellite_view(self) -> DataFrame:
        return self.read("s_auth_history").select(
            "user_id", "group_id", "hk_l_user_group_activity", "user_id_from", "event", "event_dt", "load_src")


def group_conversion(vault: GroupVault, top: int = TOP_GROUPS) -> DataFrame:
    """For the ``top`` oldest groups: distinct message authors / distinct added users.

    Authors need not be added members, so the ratio can exceed 1; it is NULL
    without messages. Groups without any 'add' event are left out.
    """
    oldest = (vault.read("h_groups")
              .orderBy(F.col("registration_dt").asc_nulls_last(), F.col("group_id").asc()).limit(top)
              .select("hk_group_id", "group_id"))
    # The few groups are picked first, so that only their own members and messages are counted.
    picked = F.broadcast(oldest.select("group_id"))
    added = (vault.read("s_auth_history").where(F.col("event") == "add").join(picked, "group_id", "left_semi")
             .groupBy("group_id").agg(F.countDistinct("user_id").alias("cnt_added_users")))
    authors = (vault.read("l_groups_dialogs").select("message_id", "group_id").join(picked, "group_id", "left_semi")
               .join(vault.read("l_user_message").select("message_id", "user_id"), "message_id")
               .groupBy("group_id").agg(F.countDistinct("user_id").alias("cnt_users_in_group_with_messages")))
    rows = (F.broadcast(oldest).join(added, "group_id").join(authors, "group_id", "left"))
    return (rows.select("group_id", "hk_group_id", F.col("cnt_added_users").cast("bigint"),
                        F.col("cnt_users_in_group_with_messages").cast("bigint"),
                        (F.col("cnt_users_in_group_with_messages") / F.col("cnt_added_users"))
                        .cast("double").alias("group_conversion"))
            .orderBy(F.col("group_conversion").desc_nulls_last(), F.col("group_id")))


def _loaded_vault(spark, source_root, target_root=None) -> GroupVault:
    from tessera.session import new_run_root
    from tessera.sources.readers import read_table
    vault = GroupVault(spark, target_root or new_run_root(spark, "groups"))
    vault.load(read_table(spark, source_root, "group_log"), read_table(spark, source_root, "group_dialogs"))
    return vault


def group_hubs_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    return _loaded_vault(spark, source_root, target_root).hubs_view()


def group_dialog_links_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    return _loaded_vault(spark, source_root, target_root).dialog_links_view()


def group_activity_link_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    return _loaded_vault(spark, source_root, target_root).activity_link_view()


def group_auth_satellite_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    return _loaded_vault(spark, source_root, target_root).auth_satellite_view()


def group_conversion_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    return group_conversion(_loaded_vault(spark, source_root, target_root))


def group_vault_load_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    return _loaded_vault(spark, source_root, target_root).report()


# DuckDB statements of the same results over ``group_log`` and ``group_dialogs``.
def _hash64_sql(text: str) -> str:
    """DuckDB form of ``hash64`` over a text expression."""
    u = f"CAST(('0x' || substr(md5({text}), 1, 16)) AS UBIGINT)"
    return (f"CAST(CAST({u} AS HUGEINT) - CASE WHEN {u} >= 9223372036854775808 "
            f"THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS BIGINT)")


GROUP_ACTIVITY_LINK_SQL = f"""
SELECT user_id, group_id, {_hash64_sql("user_id::VARCHAR || '#$#' || group_id::VARCHAR")} AS hk_l_user_group_activity,
       {_hash64_sql("'h_users#$#' || user_id::VARCHAR")} AS hk_user_id, {_hash64_sql("'h_groups#$#' || group_id::VARCHAR")} AS hk_group_id,
       'S3' AS load_src
FROM (SELECT DISTINCT user_id, group_id FROM group_log WHERE user_id IS NOT NULL AND group_id IS NOT NULL)
"""
GROUP_AUTH_SATELLITE_SQL = f"""
SELECT user_id, group_id, {_hash64_sql("user_id::VARCHAR || '#$#' || group_id::VARCHAR")} AS hk_l_user_group_activity,
       user_id_from, event, datetime AS event_dt, 'S3' AS load_src
FROM (SELECT DISTINCT * FROM group_log WHERE user_id IS NOT NULL AND group_id IS NOT NULL)
"""
GROUP_DIALOG_LINKS_SQL = f"""
SELECT 'l_user_message' AS link, message_id, message_from AS other_id,
       {_hash64_sql("message_id::VARCHAR || '#$#' || message_from::VARCHAR")} AS hk_link, 'S3' AS load_src
FROM group_dialogs
UNION ALL
SELECT 'l_groups_dialogs', message_id, message_group,
       {_hash64_sql("message_id::VARCHAR || '#$#' || message_group::VARCHAR")}, 'S3'
FROM group_dialogs WHERE message_group IS NOT NULL
"""
GROUP_CONVERSION_SQL = f"""
WITH g AS (
  SELECT group_id, min(datetime) AS registration_dt FROM group_log WHERE group_id IS NOT NULL GROUP BY group_id
), gi AS (
  SELECT x.group_id, g.registration_dt
  FROM (SELECT group_id FROM group_log WHERE group_id IS NOT NULL
        UNION SELECT message_group FROM group_dialogs WHERE message_group IS NOT NULL) x
  LEFT JOIN g USING (group_id)
), top AS (
  SELECT group_id FROM gi ORDER BY registration_dt NULLS LAST, group_id LIMIT 10
), added AS (
  SELECT group_id, count(DISTINCT user_id) AS a FROM group_log
  WHERE event = 'add' AND user_id IS NOT NULL GROUP BY group_id
), authors AS (
  SELECT message_group AS group_id, count(DISTINCT message_from) AS m FROM group_dialogs
  WHERE message_group IS NOT NULL GROUP BY message_group
)
SELECT top.group_id, {_hash64_sql("'h_groups#$#' || top.group_id::VARCHAR")} AS hk_group_id,
       CAST(added.a AS BIGINT) AS cnt_added_users, CAST(authors.m AS BIGINT) AS cnt_users_in_group_with_messages,
       CAST(authors.m AS DOUBLE) / added.a AS group_conversion
FROM top JOIN added USING (group_id) LEFT JOIN authors USING (group_id)
"""
GROUP_VAULT_LOAD_SQL = """
SELECT 'h_users' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(0 AS BIGINT) AS orphan_keys FROM (
  SELECT user_id FROM group_log WHERE user_id IS NOT NULL UNION SELECT user_id_from FROM group_log WHERE user_id_from IS NOT NULL
  UNION SELECT message_from FROM group_dialogs WHERE message_from IS NOT NULL
  UNION SELECT message_to FROM group_dialogs WHERE message_to IS NOT NULL)
UNION ALL SELECT 'h_groups', count(*), 0 FROM (
  SELECT group_id FROM group_log WHERE group_id IS NOT NULL UNION SELECT message_group FROM group_dialogs WHERE message_group IS NOT NULL)
UNION ALL SELECT 'h_dialogs', count(DISTINCT message_id), 0 FROM group_dialogs
UNION ALL SELECT 'l_user_message', count(*), 0 FROM (SELECT DISTINCT message_id, message_from FROM group_dialogs WHERE message_from IS NOT NULL)
UNION ALL SELECT 'l_groups_dialogs', count(*), 0 FROM (SELECT DISTINCT message_id, message_group FROM group_dialogs WHERE message_group IS NOT NULL)
UNION ALL SELECT 'l_user_group_activity', count(*), 0 FROM (SELECT DISTINCT user_id, group_id FROM group_log WHERE user_id IS NOT NULL AND group_id IS NOT NULL)
UNION ALL SELECT 's_auth_history', count(*), 0 FROM (SELECT DISTINCT * FROM group_log WHERE user_id IS NOT NULL AND group_id IS NOT NULL)
"""
# Hubs without their load time (the one column that depends on when a load ran).
GROUP_HUBS_SQL_NO_LOAD_TIME = f"""
WITH u AS (
  SELECT user_id AS id FROM group_log UNION SELECT user_id_from FROM group_log
  UNION SELECT message_from FROM group_dialogs UNION SELECT message_to FROM group_dialogs
), g AS (
  SELECT group_id AS id FROM group_log UNION SELECT message_group FROM group_dialogs
), reg AS (
  SELECT group_id, min(datetime) AS registration_dt FROM group_log GROUP BY group_id
)
SELECT 'h_users' AS hub, id AS business_id, {_hash64_sql("'h_users#$#' || id::VARCHAR")} AS hk,
       CAST(NULL AS TIMESTAMP) AS registration_dt, 'S3' AS load_src FROM u WHERE id IS NOT NULL
UNION ALL
SELECT 'h_groups', g.id, {_hash64_sql("'h_groups#$#' || g.id::VARCHAR")}, reg.registration_dt, 'S3'
FROM g LEFT JOIN reg ON reg.group_id = g.id WHERE g.id IS NOT NULL
UNION ALL
SELECT 'h_dialogs', message_id, {_hash64_sql("'h_dialogs#$#' || message_id::VARCHAR")}, min(message_ts), 'S3'
FROM group_dialogs WHERE message_id IS NOT NULL GROUP BY message_id
"""
