"""Tables that loads change by partitions of their own: removals, repeats and stops. All rows are made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.sinks.batches import KeyedTable, StagedTable


def test_changed_and_removed_keys(spark, tmp_root):
    table = KeyedTable(spark, f"{tmp_root}/t", "k BIGINT, v STRING", ["k"])
    frame = lambda *rows: spark.createDataFrame(rows, "k BIGINT, v STRING")
    now = lambda **kwargs: dict(table.read(**kwargs).collect())
    assert now() == {}
    table.replace(frame((1, "a"), (2, "a"), (None, "a")), 0)
    for _ in range(2):
        # A removed key that has a row in the same batch stays.
        table.replace(frame((2, "b")), 1, gone=frame((1, ""), (2, ""), (9, "")))
        assert now() == {2: "b", None: "a"} and now(before=1) == {1: "a", 2: "a", None: "a"}
        assert sorted(r.k for r in table.removed(1).collect()) == [1, 9]
    table.replace(frame((1, "c")), 2)
    assert now() == {1: "c", 2: "b", None: "a"}


def test_only_changes_are_written(spark, tmp_root):
    table = KeyedTable(spark, f"{tmp_root}/t", "id BIGINT", ["id"])
    table.replace(spark.range(1000), 0)
    table.replace(spark.range(990, 1010), 1)
    assert table.read().count() == 1010 and table.rows().where("batch = 1").count() == 20


def test_cursor_moves_only_with_a_finished_batch(spark, tmp_root):
    table = StagedTable(spark, f"{tmp_root}/t", "id BIGINT, v STRING", ["id"], ["v"], F.lit("all"), cursor="id")
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a")], "id BIGINT, v STRING")
    assert table.state() == {}
    table.add(rows.where("id = 1"))
    table.add(rows.where("id = 2"))
    assert table.state() == {"all": 2}
    # What a writer that stopped while publishing its files leaves behind.
    os.remove(f"{table.path}/batch=1/_SUCCESS")
    assert table.state() == {"all": 1}
    table.add(rows.where("id = 2"))
    assert table.state() == {"all": 2} and dict(table.read().collect()) == {1: "b", 2: "a"}
