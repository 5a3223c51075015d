"""Shipping model: normalise a wide shipment log into dimensions and a fact.

The log has one row per shipment state change, with transfer, country and
vendor-agreement attributes repeated as text on every row. The jobs split
them into three dimensions with surrogate ids, a shipment fact, a per-shipment
status table, and a datamart with duration, delay, tax and profit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import whole_days_between
from tessera.functions.text import split_field
from tessera.operators.keys import assign_surrogate_keys
from tessera.operators.validate import duplicate_key_rows
from tessera.sinks.tables import write_full_refresh

# Spellings of the delivered state found in shipment logs.
RECEIVED_STATES = ("received", "recieved")


def country_rates(log: DataFrame) -> DataFrame:
    pairs = (log.select("shipping_country", "shipping_country_base_rate")
             .where(F.col("shipping_country").isNotNull()
                    & F.col("shipping_country_base_rate").isNotNull())
             .distinct())
    return assign_surrogate_keys(pairs, ["shipping_country", "shipping_country_base_rate"],
                                 "shipping_country_id")


def agreements(log: DataFrame) -> DataFrame:
    desc = F.col("vendor_agreement_description")
    return (log.where(desc.isNotNull()).select(
        split_field(desc, 1).try_cast("bigint").alias("agreementid"),
        split_field(desc, 2).alias("agreement_number"),
        split_field(desc, 3).try_cast("decimal(14,3)").alias("agreement_rate"),
        split_field(desc, 4).try_cast("decimal(14,3)").alias("agreement_comission"))
        .distinct())


def transfers(log: DataFrame) -> DataFrame:
    desc = F.col("shipping_transfer_description")
    triples = (log.where(desc.isNotNull()).select(
        split_field(desc, 1).alias("transfer_type"),
        split_field(desc, 2).alias("transfer_model"),
        "shipping_transfer_rate").distinct())
    return assign_surrogate_keys(
        triples, ["transfer_type", "transfer_model", "shipping_transfer_rate"], "transfer_type_id")


def shipping_info(log: DataFrame, countries: DataFrame, agreement_dim: DataFrame,
                  transfer_dim: DataFrame) -> DataFrame:
    """One fact row per shipment with dimension ids in place of text.

    Dimensions are joined as the model defines them: transfer by (type, model),
    country by name alone (a name with two rates yields two rows), agreement by
    its id. Rows that match no dimension are dropped.
    """
    rows = log.select(
        "shippingid", "vendorid", "payment_amount", "shipping_plan_datetime", "shipping_country",
        split_field("shipping_transfer_description", 1).alias("transfer_type"),
        split_field("shipping_transfer_description", 2).alias("transfer_model"),
        split_field("vendor_agreement_description", 1).try_cast("bigint").alias("agreementid"))
    t = transfer_dim.select("transfer_type", "transfer_model", "transfer_type_id")
    c = countries.select("shipping_country", "shipping_country_id")
    a = agreement_dim.select("agreementid").distinct()
    joined = (rows.join(t, ["transfer_type", "transfer_model"], "inner")
              .join(c, "shipping_country", "inner")
              .join(a, "agreementid", "left_semi"))
    return joined.select("shippingid", "vendorid", "payment_amount", "shipping_plan_datetime",
                         "transfer_type_id", "shipping_country_id", "agreementid").distinct()


def shipping_status(log: DataFrame) -> DataFrame:
    """Latest status per shipment plus the actual start (booked) and end (received).

    One aggregation by shipment: the latest row is chosen by (state_datetime, id)
    so late-arriving rows are placed by event time and duplicates cannot tie.
    """
    return (log.groupBy("shippingid").agg(
        F.max_by(F.struct("status", "state"), F.struct("state_datetime", "id")).alias("_last"),
        F.max(F.when(F.col("state") == "booked", F.col("state_datetime")))
        .alias("shipping_start_fact_datetime"),
        F.max(F.when(F.col("state").isin(*RECEIVED_STATES), F.col("state_datetime")))
        .alias("shipping_end_fact_datetime"))
        .select("shippingid", F.col("_last.status").alias("status"), F.col("_last.state").alias("state"),
                "shipping_start_fact_datetime", "shipping_end_fact_datetime"))


def shipping_datamart(info: DataFrame, status: DataFrame, transfer_dim: DataFrame,
                      countries: DataFrame, agreement_dim: DataFrame) -> DataFrame:
    j = (info.alias("i")
         .join(status.alias("s"), "shippingid", "left")
         .join(transfer_dim.alias("t"), "transfer_type_id", "left")
         .join(countries.alias("c"), "shipping_country_id", "left")
         .join(agreement_dim.alias("a"), "agreementid", "left"))
    end, start, plan = (F.col("shipping_end_fact_datetime"), F.col("shipping_start_fact_datetime"),
                        F.col("i.shipping_plan_datetime"))
    delayed = end > plan
    rates = (F.col("shipping_country_base_rate") + F.col("agreement_rate")
             + F.col("shipping_transfer_rate"))
    return j.select(
        "shippingid", "vendorid", "transfer_type",
        whole_days_between(start, end).alias("full_day_at_shipping"),
        F.when(delayed, 1).otherwise(0).alias("is_delay"),
        F.when(F.col("status") == "finished", 1).otherwise(0).alias("is_shipping_finish"),
        F.when(delayed, whole_days_between(plan, end)).alias("delay_day_at_shipping"),
        F.col("i.payment_amount").alias("payment_amount"),
        (F.col("i.payment_amount") * rates).cast("decimal(20,5)").alias("vat"),
        (F.col("i.payment_amount") * F.col("agreement_comission")).cast("decimal(20,5)").alias("profit"))


def build_model(log: DataFrame) -> dict[str, DataFrame]:
    countries = country_rates(log)
    agreement_dim = agreements(log)
    transfer_dim = transfers(log)
    info = shipping_info(log, countries, agreement_dim, transfer_dim)
    status = shipping_status(log)
    return {"shipping_country_rates": countries, "shipping_agreement": agreement_dim,
            "shipping_transfer": transfer_dim, "shipping_info": info, "shipping_status": status}


# Business key of each model table, checked after every load.
MODEL_KEYS = {
    "shipping_country_rates": ["shipping_country"],
    "shipping_agreement": ["agreementid"],
    "shipping_transfer": ["transfer_type", "transfer_model"],
    "shipping_info": ["shippingid"],
    "shipping_status": ["shippingid"],
}


def load_model(log: DataFrame, target_root: str) -> tuple[DataFrame, DataFrame]:
    """Write the five model tables by full replacement and publish the datamart view.

    Returns (report, datamart): the report has one row per table with its row
    count and the number of rows whose business key occurs on another row.
    The datamart is built over the written tables and registered as the
    temporary view ``shipping_datamart``.
    """
    spark = log.sparkSession
    tables = build_model(log)
    written = {}
    for name, df in tables.items():
        path = f"{target_root}/{name}"
        write_full_refresh(df, path)
        written[name] = spark.read.parquet(path)
    reports = []
    for name, df in written.items():
        dup = duplicate_key_rows(df, MODEL_KEYS[name], null_counts=True)
        reports.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                       .crossJoin(dup).select(F.lit(name).alias("table_name"), "row_count",
                                              "key_violations"))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    mart = shipping_datamart(written["shipping_info"], written["shipping_status"],
                             written["shipping_transfer"], written["shipping_country_rates"],
                             written["shipping_agreement"])
    mart.createOrReplaceTempView("shipping_datamart")
    return report, mart


def _log(spark, source_root):
    from tessera.sources.readers import read_table
    return read_table(spark, source_root, "shipping_log")


def country_rates_job(spark, source_root: str) -> DataFrame:
    return country_rates(_log(spark, source_root))


def agreements_job(spark, source_root: str) -> DataFrame:
    return agreements(_log(spark, source_root))


def transfers_job(spark, source_root: str) -> DataFrame:
    return transfers(_log(spark, source_root))


def shipping_info_job(spark, source_root: str) -> DataFrame:
    log = _log(spark, source_root)
    return shipping_info(log, country_rates(log), agreements(log), transfers(log))


def shipping_status_job(spark, source_root: str) -> DataFrame:
    return shipping_status(_log(spark, source_root))


def shipping_datamart_job(spark, source_root: str) -> DataFrame:
    log = _log(spark, source_root)
    m = build_model(log)
    return shipping_datamart(m["shipping_info"], m["shipping_status"], m["shipping_transfer"],
                             m["shipping_country_rates"], m["shipping_agreement"])


def shipping_model_load_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    from tessera.session import new_run_root
    report, _ = load_model(_log(spark, source_root), target_root or new_run_root(spark, "shipping"))
    return report


# DuckDB statements of the same results over the raw ``shipping_log`` table,
# used by the tests as an independent statement of each query.
_SQL_DIMS = """
WITH cr AS (
  SELECT row_number() OVER (ORDER BY shipping_country NULLS FIRST, shipping_country_base_rate NULLS FIRST)
           AS shipping_country_id, shipping_country, shipping_country_base_rate
  FROM (SELECT DISTINCT shipping_country, shipping_country_base_rate FROM shipping_log
        WHERE shipping_country IS NOT NULL AND shipping_country_base_rate IS NOT NULL)
), ag AS (
  SELECT DISTINCT TRY_CAST(p[1] AS BIGINT) AS agreementid, p[2] AS agreement_number,
         TRY_CAST(p[3] AS DECIMAL(14,3)) AS agreement_rate, TRY_CAST(p[4] AS DECIMAL(14,3)) AS agreement_comission
  FROM (SELECT regexp_split_to_array(vendor_agreement_description, ':+') AS p FROM shipping_log
        WHERE vendor_agreement_description IS NOT NULL)
), tr AS (
  SELECT row_number() OVER (ORDER BY transfer_type NULLS FIRST, transfer_model NULLS FIRST,
                            shipping_transfer_rate NULLS FIRST) AS transfer_type_id, *
  FROM (SELECT DISTINCT p[1] AS transfer_type, p[2] AS transfer_model, shipping_transfer_rate
        FROM (SELECT regexp_split_to_array(shipping_transfer_description, ':+') AS p, shipping_transfer_rate
              FROM shipping_log WHERE shipping_transfer_description IS NOT NULL))
), si AS (
  SELECT DISTINCT s.shippingid, s.vendorid, s.payment_amount, s.shipping_plan_datetime,
         tr.transfer_type_id, cr.shipping_country_id, TRY_CAST(regexp_split_to_array(s.vendor_agreement_description, ':+')[1] AS BIGINT) AS agreementid
  FROM shipping_log s
  JOIN tr ON regexp_split_to_array(s.shipping_transfer_description, ':+')[1] = tr.transfer_type
         AND regexp_split_to_array(s.shipping_transfer_description, ':+')[2] = tr.transfer_model
  JOIN cr ON s.shipping_country = cr.shipping_country
  WHERE TRY_CAST(regexp_split_to_array(s.vendor_agreement_description, ':+')[1] AS BIGINT)
        IN (SELECT agreementid FROM ag)
), ss AS (
  SELECT shippingid,
         arg_max_null(status, (state_datetime, id)) AS status, arg_max_null(state, (state_datetime, id)) AS state,
         max(CASE WHEN state = 'booked' THEN state_datetime END) AS shipping_start_fact_datetime,
         max(CASE WHEN state IN ('received', 'recieved') THEN state_datetime END) AS shipping_end_fact_datetime
  FROM shipping_log GROUP BY shippingid
)
"""
SHIPPING_COUNTRY_RATES_SQL = _SQL_DIMS + "SELECT * FROM cr"
SHIPPING_AGREEMENT_SQL = _SQL_DIMS + "SELECT * FROM ag"
SHIPPING_TRANSFER_SQL = _SQL_DIMS + "SELECT * FROM tr"
SHIPPING_INFO_SQL = _SQL_DIMS + "SELECT * FROM si"
SHIPPING_STATUS_SQL = _SQL_DIMS + "SELECT * FROM ss"
SHIPPING_DATAMART_SQL = _SQL_DIMS + """
SELECT si.shippingid, si.vendorid, tr.transfer_type,
  CAST(trunc((epoch_us(ss.shipping_end_fact_datetime) - epoch_us(ss.shipping_start_fact_datetime)) / 86400000000.0) AS INT) AS full_day_at_shipping,
  CASE WHEN ss.shipping_end_fact_datetime > si.shipping_plan_datetime THEN 1 ELSE 0 END AS is_delay,
  CASE WHEN ss.status = 'finished' THEN 1 ELSE 0 END AS is_shipping_finish,
  CASE WHEN ss.shipping_end_fact_datetime > si.shipping_plan_datetime THEN
    CAST(trunc((epoch_us(ss.shipping_end_fact_datetime) - epoch_us(si.shipping_plan_datetime)) / 86400000000.0) AS INT) END AS delay_day_at_shipping,
  si.payment_amount,
  CAST(si.payment_amount * (cr.shipping_country_base_rate + ag.agreement_rate + tr.shipping_transfer_rate) AS DECIMAL(20,5)) AS vat,
  CAST(si.payment_amount * ag.agreement_comission AS DECIMAL(20,5)) AS profit
FROM si
LEFT JOIN ss USING (shippingid)
LEFT JOIN tr USING (transfer_type_id)
LEFT JOIN cr USING (shipping_country_id)
LEFT JOIN ag USING (agreementid)
"""

SHIPPING_MODEL_LOAD_SQL = _SQL_DIMS + """
, k AS (
  SELECT 'shipping_country_rates' AS table_name, count(*) AS n FROM cr GROUP BY shipping_country
  UNION ALL SELECT 'shipping_agreement', count(*) FROM ag GROUP BY agreementid
  UNION ALL SELECT 'shipping_transfer', count(*) FROM tr GROUP BY transfer_type, transfer_model
  UNION ALL SELECT 'shipping_info', count(*) FROM si GROUP BY shippingid
  UNION ALL SELECT 'shipping_status', count(*) FROM ss GROUP BY shippingid
)
SELECT table_name, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS key_violations
FROM k GROUP BY table_name
"""
