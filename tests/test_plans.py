"""Physical-plan checks: built-in expressions only, pushed filters, no row explosion."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import geo, rfm, sales, shipping
from tessera.sources.readers import read_table
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf():
    return data_dir("sf0.001")


def test_marts_run_without_python_udfs(spark, sf):
    events, cities = geo._inputs(spark, sf)
    tagged = geo.tag_nearest_city(geo.dedupe_events(events), cities)
    log = read_table(spark, sf, "shipping_log")
    frames = [geo.user_mart(geo.located_messages(tagged)), geo.friend_recs(tagged),
              geo.zone_activity(tagged), shipping.shipping_status(log),
              sales.customer_retention(sales.backfill(read_table(spark, sf, "user_order_log"),
                                                      f"{spark.conf.get('spark.tessera.warehouse')}/plan-sales"),
                                       sales.calendar(read_table(spark, sf, "user_order_log")))]
    for df in frames:
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES), text[:2000]


def test_nearest_city_is_a_projection_not_a_join_per_city(spark, sf):
    events, cities = geo._inputs(spark, sf)
    text = plan(geo.nearest_city(events, cities))
    assert "CartesianProduct" not in text and "SortMergeJoin" not in text
    assert "array_min" in text


def test_friend_pairs_come_from_a_cell_equi_join(spark, sf):
    events, cities = geo._inputs(spark, sf)
    text = plan(geo.pairs_within(geo.last_position(geo.tag_nearest_city(events, cities)), 1.0))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin BuildRight, Inner" not in text


def test_period_filter_reaches_the_parquet_scan(spark, tmp_root):
    orders = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, 1), 1, 1, 4), (2, dt.datetime(2022, 1, 1), 1, 1, 4)],
        "order_id BIGINT, order_ts TIMESTAMP_NTZ, user_id BIGINT, cost INT, status INT")
    orders.withColumn("cost", F.col("cost").cast("decimal(14,2)")).write.parquet(f"{tmp_root}/orders")
    stored = spark.read.parquet(f"{tmp_root}/orders")
    users = spark.createDataFrame([(1,)], "id BIGINT")
    statuses = spark.createDataFrame([(4, "Closed")], "id INT, key STRING")
    m = rfm.user_metrics(users, stored, statuses, "2021-01-01")
    text = m._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(order_ts), GreaterThanOrEqual(order_ts" in text
    assert m.first().order_count == 1


def test_rank_bands_never_window_the_whole_table(spark):
    users = spark.range(5000).select(F.col("id"))
    orders = spark.range(5000).select(F.col("id").alias("order_id"), F.lit(dt.datetime(2022, 1, 1)).alias("order_ts"),
                                      F.col("id").alias("user_id"), F.lit(1).cast("decimal(14,2)").alias("cost"),
                                      F.lit(4).alias("status"))
    statuses = spark.createDataFrame([(4, "Closed")], "id INT, key STRING")
    text = plan(rfm.rfm_segments(users, orders, statuses, "2021-01-01"))
    # the only unpartitioned window runs over the top-k head, below a TakeOrderedAndProject
    assert "TakeOrderedAndProject" in text
