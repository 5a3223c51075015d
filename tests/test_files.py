"""Files that give back every value, and the staging tables loaded from them. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tessera.plans import landed_files
from tessera.sinks.files import write_csv, write_json_pages
from tessera.sources import schemas
from tessera.sources.readers import read_csv, read_json_pages

ODD_TEXTS = ['plain', 'a,b;c', '"quoted"', '"', '""', '\\', '\\"', 'ends with \\', '\\N', 'null', 'NULL', '', None, ' outer ', '\t',
             'line\nbreak', 'line\r\nbreak', '\rlone return\r', '\n', '# no comment', "'", 'Ünï – 東京 😀', '\u0085  ', '{"a": [1]}', '0x00 \x01']


def rows_of(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("rows_per_file", [3, 1000])
def test_csv_gives_back_every_value(spark, tmp_root, rows_per_file):
    when = dt.datetime(2026, 1, 5, 23, 59, 59, 123456)
    rows = [(i, when if i % 3 else None, -i, None, t, i if i % 2 else None) for i, t in enumerate(ODD_TEXTS)]
    dialogs = spark.createDataFrame(rows, schemas.GROUP_DIALOGS)
    log = spark.createDataFrame([(1, 2, None, "add", when)] * 3, schemas.GROUP_LOG)
    write_csv(dialogs, f"{tmp_root}/dialogs", rows_per_file)
    write_csv(log, f"{tmp_root}/log")
    for _ in range(2):
        staged_log, staged = landed_files.load_community_files(spark, f"{tmp_root}/log", f"{tmp_root}/dialogs", tmp_root)
        assert rows_of(staged) == rows_of(dialogs)
        assert rows_of(staged_log) == rows_of(log)


def test_csv_texts_as_only_column(spark, tmp_root):
    rows = spark.createDataFrame([(t,) for t in ODD_TEXTS if t is not None], "t string").coalesce(1)
    write_csv(rows, f"{tmp_root}/t")
    assert rows_of(read_csv(spark, f"{tmp_root}/t", "t string")) == rows_of(rows)


def test_json_pages(spark, tmp_root):
    when = dt.datetime(2026, 1, 5, 0, 0, 0, 1)
    rows = [("o", when, str(i), None, t, when, None if i % 2 else i, 0.1 + i, None) for i, t in enumerate(ODD_TEXTS * 5)]
    deliveries = spark.createDataFrame(rows, schemas.COURIER_DELIVERIES)
    write_json_pages(deliveries, f"{tmp_root}/pages")
    write_json_pages(spark.createDataFrame([], schemas.COURIERS), f"{tmp_root}/none")
    pages = [json.load(open(f"{tmp_root}/pages/{n}")) for n in os.listdir(f"{tmp_root}/pages") if n.startswith("part-")]
    assert max(map(len, pages)) <= 50 and sum(map(len, pages)) == len(rows) and [] in pages
    couriers, staged = landed_files.load_delivery_pages(spark, f"{tmp_root}/none", f"{tmp_root}/pages", tmp_root)
    assert rows_of(staged) == rows_of(deliveries) and couriers.isEmpty()


def test_page_layout_does_not_matter(spark, tmp_root):
    os.makedirs(f"{tmp_root}/laid")
    with open(f"{tmp_root}/laid/1.json", "w") as f:
        json.dump([{"name": "Ann\n", "_id": "1"}, {"_id": "2"}], f, indent=4)
    with open(f"{tmp_root}/laid/2.json", "w") as f:
        f.write('[{"_id":"3","name":null}]')
    found = read_json_pages(spark, f"{tmp_root}/laid", schemas.COURIERS)
    assert sorted(map(tuple, found.collect())) == [("1", "Ann\n"), ("2", None), ("3", None)]


@pytest.mark.parametrize("end", ["\r", "\n", "\r\n"])
@pytest.mark.parametrize("mark", [",", "."])
def test_city_file(spark, tmp_root, end, mark):
    lines = ["id;city;lat;lng;timezone", "1; Ål by ;52,3711;-0,5;Europe/Oslo", "2;Ōita;-33,865;151,2094;Asia/Tokyo", ""]
    os.makedirs(tmp_root)
    with open(f"{tmp_root}/geo.csv", "w", newline="") as f:
        f.write(end.join(lines).replace(",", mark))
    rows = landed_files.load_city_file(spark, f"{tmp_root}/geo.csv", tmp_root).collect()
    assert sorted(map(tuple, rows)) == [(1, " Ål by ", 52.3711, -0.5, "Europe/Oslo"), (2, "Ōita", -33.865, 151.2094, "Asia/Tokyo")]
