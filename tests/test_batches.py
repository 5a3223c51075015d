"""Tables with one partition per load, and the jobs built on them. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from tessera.functions.json import sorted_json, sorted_object
from tessera.plans import bonus, menus
from tessera.sinks.batches import BatchTable, copy_by_id, latest_batch_rows
from tessera.sources import schemas


def test_repeated_batch_replaces_its_own_rows(spark, tmp_root):
    table = BatchTable(spark, f"{tmp_root}/t", "k BIGINT, v STRING", latest_batch_rows(["k"]))
    frame = lambda *rows: spark.createDataFrame(rows, "k BIGINT, v STRING")
    assert table.last_batch() == -1 and table.read().isEmpty()
    table.write(frame((1, "a"), (2, "a")), 0)
    for _ in range(2):
        table.write(frame((2, "b"), (3, "b")), 1)
    table.insert(frame((3, "c"), (4, "c"), (4, "c")), ["k"], 2)
    assert dict(table.read().collect()) == {1: "a", 2: "b", 3: "b", 4: "c"}
    assert dict(table.read(before=1).collect()) == {1: "a", 2: "a"}
    table.write(frame().limit(0), 3)
    assert table.last_batch() == 3 and table.rows().count() == 5


@pytest.mark.parametrize("size", [1, 2, 100])
def test_copy_by_id(spark, tmp_root, size):
    rows = spark.createDataFrame([(i, f"u{i}") for i in (1, 2, 2, 5, 9, 9)], "id BIGINT, order_user_id STRING")
    table = BatchTable(spark, f"{tmp_root}/t", schemas.BONUS_USERS)
    copy_by_id(rows.where("id < 6"), table, size)
    # A batch whose write did not finish is written again.
    table.write(rows.limit(0), table.last_batch() + 1)
    for _ in range(2):
        copy_by_id(rows, table, size)
    assert sorted(map(tuple, table.read().collect())) == [(i, f"u{i}") for i in (1, 2, 5, 9)]


def test_ranks_are_reached_at_their_threshold(spark):
    order = lambda n, user, paid, status: ("orders", f"o{n}", json.dumps(
        {"_id": f"o{n}", "payment": paid, "final_status": status, "user": {"id": user}}))
    versions = [order(1, "a", 60, "CLOSED"), order(1, "a", 100, "CLOSED"), order(2, "b", 99.99, "CLOSED"), order(3, "b", 50, "CANCELLED"),
                order(4, "c", None, "CLOSED")]
    docs = spark.createDataFrame([(i, *v, dt.datetime(2026, 1, 1, i)) for i, v in enumerate(versions)], schemas.DELIVERY_DOCS)
    ranks = spark.createDataFrame([(1, "low", Decimal(1), Decimal(50)), (2, "high", Decimal(2), Decimal(100)), (3, "top", Decimal(3), Decimal(100))],
                                  schemas.BONUS_RANKS)
    users = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, "nobody")], schemas.BONUS_USERS)
    found = {r.bonus_user_id: (float(r.payment_total), r.rank_name) for r in bonus.user_ranks(users, ranks, docs).collect()}
    assert found == {1: (100, "top"), 2: (100, "top"), 3: (99.99, "low"), 4: (0, None), 5: (0, None)}


def test_menu_history_in_increments(spark, tmp_root):
    day = lambda n: dt.datetime(2026, 1, n)
    soup, stew = {"_id": "p", "name": "Soup", "price": 1, "category": None}, {"_id": "p", "name": "Stew", "price": 1, "category": None}
    menu = [[soup, stew, {"name": "no id"}], [soup], [], [soup], [stew], None, [stew]]
    docs = [(i, "restaurants", "r", json.dumps({"_id": "r", "menu": m}), day(i + 1)) for i, m in enumerate(menu)]
    docs.append((90, "restaurants", "r", json.dumps({"menu": [stew]}), day(4)))  # Replaces the version of the same time.
    frame = lambda rows: spark.createDataFrame(rows, schemas.DELIVERY_DOCS)
    end = dt.datetime(2099, 12, 31)
    expected = [(day(1), day(3), "Soup"), (day(4), day(6), "Stew"), (day(7), end, "Stew")]
    periods = lambda df: sorted((r.active_from, r.active_to, r.product_name) for r in df.collect())
    assert periods(menus.MenuHistory(spark, f"{tmp_root}/once").load(frame(docs))) == expected
    history = menus.MenuHistory(spark, f"{tmp_root}/steps")
    assert periods(history.load(frame(docs[:2]))) == [(day(1), end, "Soup")]
    assert periods(history.load(frame(docs[:3]))) == [(day(1), day(3), "Soup")]
    history.load(frame(docs[5:]))  # Later versions first.
    for _ in range(2):
        assert periods(history.load(frame(docs))) == expected


def test_sorted_json(spark):
    text = '{"b":[{"z":1.50,"a":null}, "x, y: {"],"a":{"é":"\\u00e9\\n\\"","B":true,"0":12345678901234567890123}, "c":"\\ud800"}'
    expected = '{"a": {"0": 12345678901234567890123, "B": true, "é": "é\\n\\""}, "b": [{"a": null, "z": 1.50}, "x, y: {"], "c": "\\ud800"}'
    frame = spark.createDataFrame([(text,), (expected,), ("[1]",), ("{",), (None,), ("",)], "t string")
    assert [r[0] for r in frame.coalesce(1).select(sorted_json("t")).collect()] == [expected, expected, None, None, None, None]
    assert sorted_object('{"payload": {"b": 1, "a": 2}}', "payload") == '{"a": 2, "b": 1}'
    assert sorted_object('{"payload": 3}', "payload") is None and sorted_object("[]", "payload") is None
