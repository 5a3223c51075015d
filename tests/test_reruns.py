"""Reruns and odd inputs: empty results, early file rows, stray text after JSON, staging without an end."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tessera.plans.delivery import DeliveryWarehouse, run_until_caught_up
from tessera.plans.geo import events_ods, write_mart_partition
from tessera.plans.sales import fact_rows
from tessera.sources import schemas


def test_empty_result_replaces_the_partition(spark, tmp_root):
    rows = spark.createDataFrame([(1, "a")], "user_id long, city string")
    path = f"{tmp_root}/mart"
    assert write_mart_partition(rows.where("false"), path, "2026-02-01").count() == 0
    assert write_mart_partition(rows, path, "2026-02-01").count() == 1
    assert write_mart_partition(rows.where("false"), path, "2026-02-01").count() == 0


def test_event_type_gone_from_a_rewritten_date_goes(spark, tmp_root):
    columns = "event_id long, event_type string, lat double, date date"
    one, two = dt.date(2026, 2, 1), dt.date(2026, 2, 2)
    events = spark.createDataFrame([(1, "message", 1.0, one), (2, "odd: type", 1.0, one), (3, "odd: type", 1.0, two)], columns)
    assert events_ods(events, f"{tmp_root}/ods").count() == 3
    again = events_ods(events.where("event_id = 1"), f"{tmp_root}/ods")
    assert sorted((r.event_id, r.event_type) for r in again.collect()) == [(1, "message"), (3, "odd: type")]


def test_row_of_an_earlier_file_counts_on_its_own_day(spark):
    day, before = dt.date(2026, 2, 3), dt.date(2026, 2, 2)
    at = dt.datetime(2026, 2, 3, 9)
    columns = ("id long, increment_date date, date_time timestamp_ntz, city_id int, city_name string, customer_id long, "
               "first_name string, last_name string, item_id long, item_name string, quantity decimal(10,2), "
               "payment_amount decimal(14,2), status string")
    row = (at, 1, "c", 1, "f", "l", 1, "i", None, None, "shipped")
    staged = spark.createDataFrame([(1, before, *row), (2, day, *row)], columns)
    calendar = spark.createDataFrame([(20260203, day)], "date_id int, date_actual date")
    days = spark.createDataFrame([(day,)], "day date")
    assert fact_rows(staged, calendar, days, lambda c: c == F.lit(day)).count() == 2


class Cursor:
    """A table that only keeps a cursor."""

    path = "memory"

    def __init__(self):
        self.at = 0

    def state(self):
        return {"cursor": self.at}


def test_staging_runs_until_the_input_ends():
    def step(rows, table):
        table.at += 1
        return table.at < rows

    table = Cursor()
    assert run_until_caught_up(step, 250_000, table) == 250_000


def test_staging_that_does_not_advance_is_an_error():
    with pytest.raises(RuntimeError, match="does not advance"):
        run_until_caught_up(lambda rows, table: True, None, Cursor())


def delivery_versions(spark):
    """Made-up document versions in two steps: the menu, a name and three orders change in the second."""
    def restaurant(name, *items):
        return {"_id": "r1", "name": name, "menu": [{"_id": i, "name": i, "price": 5, "category": "c"} for i in items]}

    def order(key, status, day, user="u1"):
        return {"_id": key, "date": f"2026-01-0{day} 10:00:00", "final_status": status, "restaurant": {"id": "r1"},
                "user": {"id": user}}

    user = {"_id": "u1", "name": "Ann", "login": "ann"}
    versions = [
        (1, "restaurants", "r1", restaurant("Old name", "soup", "tea")), (1, "users", "u1", user),
        (1, "orders", "moved", order("moved", "CLOSED", 1)), (1, "orders", "reopened", order("reopened", "CLOSED", 2)),
        (1, "orders", "orphaned", order("orphaned", "CLOSED", 3)), (1, "orders", "same", order("same", "CLOSED", 5)),
        (2, "restaurants", "r1", restaurant("New name", "soup", "cake")),
        (2, "orders", "moved", order("moved", "CLOSED", 4)), (2, "orders", "reopened", order("reopened", "OPEN", 2)),
        (2, "orders", "orphaned", order("orphaned", "CLOSED", 3, user="nobody"))]
    docs = spark.createDataFrame([(i, c, key, json.dumps(d), dt.datetime(2026, 2, step, 0, 0, i))
                                  for i, (step, c, key, d) in enumerate(versions)], schemas.DELIVERY_DOCS)
    sales = [(i, dt.datetime(2026, 2, 1), "bonus_transaction", json.dumps({"order_id": key, "product_payments": [
        {"product_id": p, "price": 5, "quantity": 1, "product_cost": 5, "bonus_payment": 1, "bonus_grant": 0}
        for p in ("soup", "tea", "cake")]})) for i, key in enumerate(["moved", "reopened", "orphaned", "same"])]
    return docs, spark.createDataFrame(sales, schemas.BONUS_EVENTS)


def warehouse_rows(warehouse):
    frames = {name: warehouse.table(name) for name in warehouse.dds} | {"mart": warehouse.settlement.read()}
    return {name: sorted(map(str, df.select(*[c for c in df.columns if c != "id" or name == "pending_sales"])
                             .withColumns({"p": F.lit(None)} if "p" in df.columns else {}).collect()))
            for name, df in frames.items()}


@pytest.mark.parametrize("stop_at", [None, "load_orders", "load_sales", "load_mart"])
def test_changed_documents_in_steps_equal_one_run(spark, tmp_root, monkeypatch, stop_at):
    docs, events = delivery_versions(spark)
    once = DeliveryWarehouse(spark, f"{tmp_root}/once")
    assert [(r.restaurant_name, str(r.settlement_date), r.orders_count, int(r.orders_total_sum))
            for r in once.run(docs, events).orderBy("settlement_date").collect()] == [
        ("New name", "2026-01-04", 1, 10), ("New name", "2026-01-05", 1, 10)]
    steps = DeliveryWarehouse(spark, f"{tmp_root}/steps")
    assert steps.run(docs.where("update_ts < '2026-02-02'"), events).count() == 4
    if stop_at:
        with monkeypatch.context() as stopped:
            stopped.setattr(DeliveryWarehouse, stop_at, lambda *args: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                steps.run(docs, events)
    steps.run(docs, events)
    assert warehouse_rows(steps) == warehouse_rows(once)


def test_day_that_loses_its_sales_is_emptied(spark, tmp_root):
    """Made-up sales of two days; the second day's file is corrected to hold nothing of that day."""
    import datetime as dt
    from tessera.plans import sales
    from tessera.sources import schemas
    day = lambda n: dt.date(2026, 3, n)
    row = lambda i, file, at: (i, file, dt.datetime(2026, 3, at, 12), 1, "c", 1, "a", "b", 1, "i", None, None, "shipped")
    frame = lambda *rows: spark.createDataFrame(rows, schemas.USER_ORDER_LOG)
    first, second = row(1, day(1), 1), row(2, day(2), 2)
    assert sales.daily_load(frame(first), day(1), tmp_root).count() == 1
    assert sales.daily_load(frame(first, second), day(2), tmp_root).first().date_id == 20260302
    for corrected in (frame(first, row(2, day(2), 1)), frame(first)):
        assert sales.daily_load(corrected, day(2), tmp_root).count() == 0
        assert sales.SalesWarehouse(spark, tmp_root).fact().count() == 1
