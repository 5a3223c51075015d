"""Streams: bounds and replays of promotions, restarts and replays of the order services."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
from tessera.sources import schemas
from tessera.streaming import lag, orders
from tests.conftest import data_dir

NOW = 1_000_000


def _campaign(cid, start, end, rest="r1"):
    return json.dumps({"restaurant_id": rest, "adv_campaign_id": cid, "adv_campaign_content": "c",
                       "adv_campaign_owner": "o", "adv_campaign_owner_contact": "x@example.com",
                       "adv_campaign_datetime_start": start, "adv_campaign_datetime_end": end,
                       "datetime_created": start - 10})


def _topic(spark, values, topic):
    rows = [(topic, 0, i, None, v, dt.datetime(2026, 1, 5) + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.TOPIC_MESSAGES)


def test_repeated_batch_keeps_published_orders(spark, tmp_root):
    src = data_dir("sf0.001")
    docs = lambda: spark.read.schema(schemas.DELIVERY_DOCS).parquet(f"{src}/delivery_docs.parquet")
    messages = spark.read.schema(schemas.TOPIC_MESSAGES).parquet(f"{src}/topic_messages.parquet")
    svc = orders.OrderServices(spark, tmp_root, docs)
    published = lambda: {t: sorted(r.value for r in spark.read.json(f"{tmp_root}/topics/{t}").select("value").collect())
                         for t in ("order_enriched", "order_report")}
    svc.process_batch(messages.where("offset % 2 = 0"), 0)
    svc.process_batch(messages, 1)
    first, counts = published(), _counts(svc)
    svc.process_batch(messages, 1)
    again = published()
    assert first["order_enriched"] == again["order_enriched"] and len(first["order_enriched"]) > 0
    assert len(first["order_report"]) == len(again["order_report"]) > 0 and _counts(svc) == counts


def test_order_lag_of_odd_messages(spark, tmp_root):
    """Made-up messages: on the bound, early, without a send time, and cut off."""
    values = ['{"sent_dttm": "2026-01-04 23:00:00"}', '{"sent_dttm": "2026-01-04 23:00:02"}', '{"sent_dttm": "2026-01-05 00:00:03"}',
              '{"sent_dttm": "soon"}', '{"sent_dttm": "2026-01-04 2', '[]', '{}']
    monitor = lag.LagMonitor(spark, tmp_root)
    monitor.process_batch(_topic(spark, values, orders.ORDER_TOPIC), 0)
    row = monitor.report().first()
    assert (row.messages, row.late_messages, row.max_send_delay) == (7, 1, 3600.0)
    assert abs(row.avg_send_delay - (3600 + 3599 - 1) / 3) < 1e-9


def _split_topic(spark, root, parts):
    """Write the order topic of the smallest table set as several landed files."""
    table = pq.read_table(f"{data_dir('sf0.001')}/topic_messages.parquet")
    n = table.num_rows
    import os
    os.makedirs(root, exist_ok=True)
    step = (n + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{root}/part-{i:03d}.parquet")
    return n


def _counts(svc):
    return {r.table_name: r.row_count for r in svc.chain_report().collect()}


def test_order_rejects_reasons_and_status_history(spark, tmp_root):
    users = {"_id": "u1", "name": "Ann", "login": None, "update_ts": "2026-01-01 00:00:00"}
    rest = {"_id": "r1", "name": "R", "update_ts": "2026-01-01 00:00:00",
            "menu": [{"_id": "p1", "name": "Soup", "price": 1, "category": "Soups"}]}
    docs = spark.createDataFrame([(1, "users", "u1", json.dumps(users), dt.datetime(2026, 1, 1)),
                                  (2, "restaurants", "r1", json.dumps(rest), dt.datetime(2026, 1, 1))],
                                 schemas.DELIVERY_DOCS)

    def msg(oid, sent, status, user="u1", item="p1"):
        return json.dumps({"object_id": oid, "object_type": "order", "sent_dttm": sent,
                           "payload": {"date": "2026-01-05 10:00:00", "cost": "10.00000", "payment": "10.00000",
                                       "final_status": status, "user": {"id": user}, "restaurant": {"id": "r1"},
                                       "order_items": [{"id": item, "price": 10, "quantity": 2}]}})
    # Made-up messages for the test; "not a time" and "[1, 2]" are deliberately malformed.
    values = [msg(1, "2026-01-05 10:00:00", "OPEN"), msg(1, "2026-01-05 11:00:00", "CLOSED"),
              msg(1, "2026-01-05 12:00:00", "OPEN"), msg(2, "2026-01-05 10:00:00", "OPEN", user="nobody"),
              msg(3, "2026-01-05 10:00:00", "OPEN", item="p9"), msg(4, "not a time", "OPEN"), "[1, 2]",
              msg(5, "2026-01-05 10:00:00", "CANCELLED")]
    svc = orders.OrderServices(spark, tmp_root, lambda: docs)
    svc.process_batch(_topic(spark, values, orders.ORDER_TOPIC), 0)
    rej = sorted((r.object_id or 0, r.reason) for r in svc.read("order_rejects").collect())
    assert rej == [(0, "malformed"), (0, "malformed"), (2, "unknown_user"), (3, "unknown_item")]
    stage = {r.object_id: r.sent_dttm for r in svc.stage_view().collect()}
    assert stage[1] == dt.datetime(2026, 1, 5, 12, 0) and 4 not in stage
    sats = svc.read("vault_satellites").where("satellite = 's_order_status' AND business_key = '1'").count()
    assert sats == 2  # OPEN, CLOSED, OPEN keeps two rows
    names = svc.read("vault_satellites").where("satellite = 's_user_names'").first()
    assert (names.value_1, names.value_2) == ("Ann", "Ann")  # login missing: the name stands in
    counts = {r.product_id: r.order_cnt for r in svc.counters_view("user_product_counters").collect()}
    assert list(counts.values()) == [3]  # three counted messages of order 1, cancelled order 5 skipped
    hub = svc.read("vault_hubs").where("hub = 'h_order' AND business_key = '1'").first()
    assert hub.order_dt == dt.datetime(2026, 1, 5, 10, 0)


def test_order_documents_hold_the_latest_payload(spark):
    src = data_dir("sf0.001")
    stage = {r.object_id: r for r in orders.order_stage_job(spark, src).collect()}
    documents = {r.object_id: r for r in orders.order_documents_job(spark, src).collect()}
    assert documents.keys() == stage.keys() and documents
    for key, row in documents.items():
        payload = json.loads(stage[key].value).get("payload")
        assert row.object_value == json.dumps(payload, sort_keys=True, ensure_ascii=False) and row.update_ts == stage[key].sent_dttm
