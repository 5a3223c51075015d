"""Sales star schema: daily increment files -> staging -> dimensions -> fact -> retention.

Each ``increment_date`` of the raw log is one daily file. A daily run stages
its file (dropping in-file duplicates and giving old-format rows the default
status), appends unseen cities, customers and items to the dimensions, and
replaces the fact rows of its business day. Everything is set-based, so a
backfill processes all days in one run and gives the same tables as
running the days one by one in date order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import date_key, iso_week_label
from tessera.session import materialize
from tessera.sinks.tables import read_or_empty, write_full_refresh, write_partition, write_partitions

# Status given to rows of files that predate the status column.
DEFAULT_STATUS = "shipped"
REFUNDED = "refunded"

STAGED_COLUMNS = ["increment_date", "date_time", "city_id", "city_name", "customer_id",
                  "first_name", "last_name", "item_id", "item_name", "quantity",
                  "payment_amount", "status"]
FACT_COLUMNS = ["date_id", "item_id", "customer_id", "city_id", "quantity", "payment_amount",
                "status"]


def stage_increment(raw: DataFrame) -> DataFrame:
    """One row per (increment_date, id), default status applied, source id dropped.

    Duplicate ids within a file are collapsed with ``min`` over the whole row,
    a deterministic choice that does not depend on file order.
    """
    if "status" not in raw.columns:
        raw = raw.withColumn("status", F.lit(None).cast("string"))
    payload = [c for c in STAGED_COLUMNS if c != "increment_date"]
    one = (raw.groupBy("increment_date", "id").agg(F.min(F.struct(*payload)).alias("_r"))
           .select("increment_date", *[F.col(f"_r.{c}").alias(c) for c in payload]))
    return one.withColumn("status", F.coalesce(F.col("status"), F.lit(DEFAULT_STATUS)))


def calendar(raw_or_staged: DataFrame) -> DataFrame:
    """One row per day from the first to the last ``date_time`` day, no gaps."""
    bounds = raw_or_staged.agg(F.min(F.col("date_time").cast("date")).alias("lo"),
                               F.max(F.col("date_time").cast("date")).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date_actual"))
    return days.select(date_key("date_actual").alias("date_id"), "date_actual",
                       iso_week_label("date_actual").alias("week_of_year_iso"))


def _unseen_rows(staged: DataFrame, id_col: str, existing: DataFrame | None,
                 file_by_file: bool) -> DataFrame:
    """Staged rows whose id is not yet in the dimension (NULL ids never block).

    With ``file_by_file`` the rows are those of the earliest file in which each
    id appears: appending files one by one in date order adds an id from the
    first file that has it, and later files find it present. Computing that
    directly lets many files be appended in one pass with the same result.
    """
    rows = staged.where(F.col(id_col).isNotNull())
    if existing is not None:
        known = existing.select(id_col).where(F.col(id_col).isNotNull()).distinct()
        rows = rows.join(known, id_col, "left_anti")
    if file_by_file:
        first = rows.groupBy(id_col).agg(F.min("increment_date").alias("increment_date"))
        rows = rows.join(first, [id_col, "increment_date"], "left_semi")
    return rows


def new_cities(staged: DataFrame, existing: DataFrame | None = None,
               file_by_file: bool = False) -> DataFrame:
    """Cities to append: distinct (city_id, city_name) of unseen ids."""
    return (_unseen_rows(staged, "city_id", existing, file_by_file)
            .select("city_id", "city_name").distinct())


def new_customers(staged: DataFrame, existing: DataFrame | None = None,
                  file_by_file: bool = False) -> DataFrame:
    """Customers to append: distinct (id, first, last name) of unseen ids, highest city id."""
    return (_unseen_rows(staged, "customer_id", existing, file_by_file)
            .groupBy("customer_id", "first_name", "last_name")
            .agg(F.max("city_id").alias("city_id")))


def new_items(staged: DataFrame, existing: DataFrame | None = None,
              file_by_file: bool = False) -> DataFrame:
    """Items to append: distinct (item_id, item_name) of unseen ids."""
    return (_unseen_rows(staged, "item_id", existing, file_by_file)
            .select("item_id", "item_name").distinct())


def fact_rows(staged: DataFrame, cal: DataFrame, load_days: DataFrame, day_filter=None) -> DataFrame:
    """Fact rows of the given business days (``load_days.day``).

    A day's load sees the files up to that day, so a row belongs to day d when
    its ``date_time`` falls on d and its file is not later than d.
    ``day_filter`` (a predicate on a date column) restricts the days as a
    literal condition before the join. It does not restrict the files: a file may
    hold rows of a later day than its own.
    """
    day = F.col("date_time").cast("date")
    rows = staged.withColumn("load_date", day).where(F.col("increment_date") <= F.col("load_date"))
    if day_filter is not None:
        rows = rows.where(day_filter(F.col("load_date")))
    rows = rows.join(F.broadcast(load_days.select(F.col("day").alias("load_date"))), "load_date", "left_semi")
    signed = F.when(F.col("status") == REFUNDED, -F.col("payment_amount")).otherwise(F.col("payment_amount"))
    return (rows.join(cal.select("date_id", F.col("date_actual").alias("load_date")), "load_date", "left")
            .select(*[c for c in FACT_COLUMNS if c != "payment_amount" and c != "status"],
                    signed.cast("decimal(14,2)").alias("payment_amount"), "status", "load_date")
            .select(*FACT_COLUMNS, "load_date"))


class SalesWarehouse:
    """Staging, dimension and fact tables of the sales star under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: str) -> DataFrame:
        return read_or_empty(self.spark, self.path(name), schema)

    def dims(self):
        return (self._read("d_city", "city_id INT, city_name STRING"),
                self._read("d_customer", "customer_id BIGINT, first_name STRING, last_name STRING, city_id INT"),
                self._read("d_item", "item_id BIGINT, item_name STRING"))

    def staging(self) -> DataFrame:
        return self._read("staging_user_order_log",
                          "date_time TIMESTAMP_NTZ, city_id INT, city_name STRING, customer_id BIGINT, "
                          "first_name STRING, last_name STRING, item_id BIGINT, item_name STRING, "
                          "quantity DECIMAL(10,2), payment_amount DECIMAL(14,2), status STRING, "
                          "increment_date DATE")

    def fact(self) -> DataFrame:
        return self._read("f_sales",
                          "date_id INT, item_id BIGINT, customer_id BIGINT, city_id INT, "
                          "quantity DECIMAL(10,2), payment_amount DECIMAL(14,2), status STRING, "
                          "load_date DATE")

    def load(self, raw: DataFrame, cal: DataFrame, day_filter=None) -> None:
        """Stage the files selected by ``day_filter``, extend the dimensions, replace those days' facts.

        ``day_filter`` is a predicate on a date column (``None``: every file).
        It is applied as a literal condition on ``increment_date``, so it
        reaches the Parquet scan and prunes staged partitions. Several days in
        one call give the tables of loading them one by one in date order.
        Reruns of a day replace its staging and fact partitions; dimension
        appends skip ids already present, so a rerun adds nothing.
        """
        pick = day_filter or (lambda c: F.lit(True))
        files = raw.where(pick(F.col("increment_date")))
        days = files.select(F.col("increment_date").alias("day")).distinct()
        write_partitions(stage_increment(files), self.path("staging_user_order_log"), ["increment_date"])
        staged = self.staging()
        self._extend_dimensions(staged.where(pick(F.col("increment_date"))))
        write_full_refresh(cal, self.path("d_calendar"))
        cal_written = self.spark.read.parquet(self.path("d_calendar"))
        write_partitions(fact_rows(staged, cal_written, days, day_filter), self.path("f_sales"), ["load_date"])

    def load_day(self, raw: DataFrame, ds) -> None:
        """Stage the file of day ``ds``, extend the dimensions and the calendar by it, and replace the day's facts.

        The partitions of the day are replaced even by no rows: a day that lost its sales is emptied.
        """
        day = F.lit(str(ds)).cast("date")
        file = raw.where(F.col("increment_date") == day)
        write_partition(stage_increment(file), self.path("staging_user_order_log"), "increment_date", ds)
        self._extend_dimensions(self.staging().where(F.col("increment_date") == day))
        known = self._read("d_calendar", "date_id INT, date_actual DATE, week_of_year_iso STRING").select(
            F.col("date_actual").cast("timestamp_ntz").alias("date_time"))
        write_full_refresh(materialize(calendar(file.select("date_time").unionByName(known))), self.path("d_calendar"))
        cal = self.spark.read.parquet(self.path("d_calendar"))
        days = self.spark.range(1).select(day.alias("day"))
        write_partition(fact_rows(self.staging(), cal, days, lambda c: c == day), self.path("f_sales"), "load_date", ds)

    def _extend_dimensions(self, this_run: DataFrame) -> None:
        """Append the cities, customers and items of staged rows that their dimensions lack."""
        city, customer, item = self.dims()
        additions = [("d_city", new_cities(this_run, city, file_by_file=True)),
                     ("d_customer", new_customers(this_run, customer, file_by_file=True)),
                     ("d_item", new_items(this_run, item, file_by_file=True))]
        for name, rows in additions:
            rows.write.mode("append").parquet(self.path(name))


def daily_load(raw: DataFrame, ds, root: str) -> DataFrame:
    """Load business day ``ds`` into the star under ``root``; return that day's fact rows."""
    spark = raw.sparkSession
    wh = SalesWarehouse(spark, root)
    wh.load_day(raw, ds)
    return wh.fact().where(F.col("load_date") == F.lit(str(ds)).cast("date")).select(*FACT_COLUMNS)


def backfill(raw: DataFrame, root: str) -> DataFrame:
    """Load every increment day (all in one set-based pass); return the whole fact table."""
    spark = raw.sparkSession
    wh = SalesWarehouse(spark, root)
    wh.load(raw, calendar(raw))
    return wh.fact().select(*FACT_COLUMNS)


def customer_retention(fact: DataFrame, cal: DataFrame) -> DataFrame:
    """Weekly new, returning and refunding customers and their revenue per item.

    Customers are classed per ISO week across all items: one fact row that week
    is new, more than one is returning, and any refunded row marks the
    customer refunded under every item they bought that week. The rows are
    pre-aggregated to (week, item, customer) so no distinct count is needed.
    """
    rows = fact.join(cal.select("date_id", F.col("week_of_year_iso").alias("period_id")), "date_id")
    refunded = F.col("status") == REFUNDED
    per_cw = Window.partitionBy("period_id", "customer_id")
    wic = (rows.groupBy("period_id", "item_id", "customer_id").agg(
        F.count(F.lit(1)).alias("rows_n"),
        F.sum("payment_amount").alias("revenue"),
        F.sum(F.when(refunded, 1).otherwise(0)).alias("refund_rows"))
        .withColumn("week_rows", F.sum("rows_n").over(per_cw))
        .withColumn("week_refunds", F.sum("refund_rows").over(per_cw)))
    new, ret = F.col("week_rows") == 1, F.col("week_rows") > 1
    return (wic.groupBy("period_id", "item_id").agg(
        F.count(F.when(new, 1)).alias("new_customers_count"),
        F.count(F.when(ret, 1)).alias("returning_customers_count"),
        F.count(F.when(F.col("week_refunds") > 0, 1)).alias("refunded_customer_count"),
        F.round(F.sum(F.when(new, F.col("revenue"))), 0).cast("bigint").alias("new_customers_revenue"),
        F.round(F.sum(F.when(ret, F.col("revenue"))), 0).cast("bigint").alias("returning_customers_revenue"),
        F.sum("refund_rows").cast("bigint").alias("customers_refunded"))
        .select("new_customers_count", "returning_customers_count", "refunded_customer_count",
                F.lit("weekly").alias("period_name"), "period_id", "item_id",
                "new_customers_revenue", "returning_customers_revenue", "customers_refunded"))


def _raw(spark, source_root):
    from tessera.sources.readers import read_table
    return read_table(spark, source_root, "user_order_log")


def latest_business_day(raw: DataFrame):
    """The newest day whose own file carries sales of that day (the day a daily run loads)."""
    own_day = raw.where(F.col("date_time").cast("date") == F.col("increment_date"))
    return own_day.agg(F.max("increment_date")).first()[0]


def stage_increment_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    from tessera.session import new_run_root
    root = target_root or new_run_root(spark, "sales")
    wh = SalesWarehouse(spark, root)
    write_partitions(stage_increment(_raw(spark, source_root)), wh.path("staging_user_order_log"),
                     ["increment_date"])
    return wh.staging().select(*STAGED_COLUMNS)


def calendar_job(spark, source_root: str) -> DataFrame:
    return calendar(_raw(spark, source_root))


def dim_city_job(spark, source_root: str) -> DataFrame:
    return new_cities(stage_increment(_raw(spark, source_root)))


def dim_customer_job(spark, source_root: str) -> DataFrame:
    return new_customers(stage_increment(_raw(spark, source_root)))


def dim_item_job(spark, source_root: str) -> DataFrame:
    return new_items(stage_increment(_raw(spark, source_root)))


def daily_load_job(spark, source_root: str, ds=None, target_root: str | None = None) -> DataFrame:
    """Load day ``ds`` (default: the latest file) after loading the files before it."""
    from tessera.session import new_run_root
    raw = _raw(spark, source_root)
    ds = ds or latest_business_day(raw)
    root = target_root or new_run_root(spark, "sales")
    day = F.lit(str(ds)).cast("date")
    earlier = raw.where(F.col("increment_date") < day)
    SalesWarehouse(spark, root).load(earlier, calendar(earlier))
    return daily_load(raw, ds, root)


def backfill_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    from tessera.session import new_run_root
    return backfill(_raw(spark, source_root), target_root or new_run_root(spark, "sales"))


def retention_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    from tessera.session import new_run_root
    root = target_root or new_run_root(spark, "sales")
    raw = _raw(spark, source_root)
    fact = backfill(raw, root)
    wh = SalesWarehouse(spark, root)
    cal = spark.read.parquet(wh.path("d_calendar"))
    write_full_refresh(customer_retention(fact, cal), wh.path("f_customer_retention"))
    return spark.read.parquet(wh.path("f_customer_retention"))


# DuckDB statements of the same results over the raw ``user_order_log`` table.
_SQL_STAGE = """
WITH staged AS (
  SELECT increment_date, date_time, city_id, city_name, customer_id, first_name, last_name,
         item_id, item_name, quantity, payment_amount, coalesce(status, 'shipped') AS status
  FROM (SELECT *, row_number() OVER (PARTITION BY increment_date, id ORDER BY date_time) AS rn
        FROM user_order_log) WHERE rn = 1
), cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INT) AS date_id, CAST(d AS DATE) AS date_actual,
         strftime(d, '%G') || '-W' || strftime(d, '%V') AS week_of_year_iso
  FROM (SELECT unnest(generate_series(min(CAST(date_time AS DATE)), max(CAST(date_time AS DATE)), INTERVAL 1 DAY)) AS d
        FROM user_order_log)
), fact AS (
  SELECT c.date_id, s.item_id, s.customer_id, s.city_id, s.quantity,
         CAST(CASE WHEN s.status = 'refunded' THEN -s.payment_amount ELSE s.payment_amount END AS DECIMAL(14,2)) AS payment_amount,
         s.status, CAST(s.date_time AS DATE) AS load_date
  FROM staged s LEFT JOIN cal c ON c.date_actual = CAST(s.date_time AS DATE)
  WHERE s.increment_date <= CAST(s.date_time AS DATE)
    AND CAST(s.date_time AS DATE) IN (SELECT DISTINCT increment_date FROM user_order_log)
)
"""
SALES_STAGE_INCREMENT_SQL = _SQL_STAGE + "SELECT * FROM staged"
SALES_DIM_CALENDAR_SQL = _SQL_STAGE + "SELECT * FROM cal"
SALES_DIM_CITY_SQL = _SQL_STAGE + "SELECT DISTINCT city_id, city_name FROM staged WHERE city_id IS NOT NULL"
SALES_DIM_CUSTOMER_SQL = _SQL_STAGE + """
SELECT customer_id, first_name, last_name, max(city_id) AS city_id FROM staged
WHERE customer_id IS NOT NULL GROUP BY customer_id, first_name, last_name"""
SALES_DIM_ITEM_SQL = _SQL_STAGE + "SELECT DISTINCT item_id, item_name FROM staged WHERE item_id IS NOT NULL"
SALES_BACKFILL_SQL = _SQL_STAGE + """
SELECT date_id, item_id, customer_id, city_id, quantity, payment_amount, status FROM fact"""
SALES_FACT_DAILY_SQL = _SQL_STAGE + """
SELECT date_id, item_id, customer_id, city_id, quantity, payment_amount, status FROM fact
WHERE load_date = (SELECT max(increment_date) FROM user_order_log
                   WHERE CAST(date_time AS DATE) = increment_date)"""
SALES_DAILY_LOAD_SQL = SALES_FACT_DAILY_SQL
CUSTOMER_RETENTION_SQL = _SQL_STAGE + """
, rows AS (
  SELECT f.*, c.week_of_year_iso AS period_id FROM fact f JOIN cal c USING (date_id)
), cw AS (
  SELECT period_id, customer_id, count(*) AS n, bool_or(status = 'refunded') AS refunded
  FROM rows GROUP BY period_id, customer_id
)
SELECT
  CAST(count(DISTINCT CASE WHEN cw.n = 1 THEN r.customer_id END) AS BIGINT) AS new_customers_count,
  CAST(count(DISTINCT CASE WHEN cw.n > 1 THEN r.customer_id END) AS BIGINT) AS returning_customers_count,
  CAST(count(DISTINCT CASE WHEN cw.refunded THEN r.customer_id END) AS BIGINT) AS refunded_customer_count,
  'weekly' AS period_name, r.period_id, r.item_id,
  CAST(round(sum(CASE WHEN cw.n = 1 THEN r.payment_amount END)) AS BIGINT) AS new_customers_revenue,
  CAST(round(sum(CASE WHEN cw.n > 1 THEN r.payment_amount END)) AS BIGINT) AS returning_customers_revenue,
  CAST(count(CASE WHEN r.status = 'refunded' THEN 1 END) AS BIGINT) AS customers_refunded
FROM rows r JOIN cw USING (period_id, customer_id)
GROUP BY r.period_id, r.item_id
"""
