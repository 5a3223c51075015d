"""Column functions: keys, text splits, dates and distances."""

from __future__ import annotations

import datetime as dt
import uuid

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.dates import iso_week_label, to_local_time, week_start, whole_days_between
from tessera.functions.geo import haversine_km
from tessera.functions.keys import hash64, uuid5
from tessera.functions.text import split_field
from tessera.plans.groups import _hash64_sql

NS = "7f288a2e-0ad0-4039-8e59-6c9838d87307"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=20))
def test_uuid5_equals_python(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n STRING")
    got = [r.u for r in df.select(uuid5(F.col("n"), NS).alias("u")).collect()]
    assert got == [str(uuid.uuid5(uuid.UUID(NS), n)) for n in names]


def test_uuid5_of_null_is_null(spark):
    df = spark.createDataFrame([(None,)], "n STRING")
    assert df.select(uuid5(F.col("n"), NS).alias("u")).first().u is None


def test_hash64_matches_duckdb_form(spark):
    texts = ["1", "h_users#$#42", "Ágota", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r.h for r in df.select(hash64(F.col("t")).alias("h")).collect()]
    want = [duckdb.sql(f"SELECT {_hash64_sql(repr(t))}").fetchall()[0][0] for t in texts]
    assert got == want
    assert len(set(got)) == len(got)


def test_split_field_runs_of_colons(spark):
    df = spark.createDataFrame([("7::a:0.1:0.02",), ("3p",), (None,)], "s STRING")
    rows = df.select(*[split_field("s", i).alias(f"f{i}") for i in (1, 2, 4, 5)]).collect()
    assert tuple(rows[0]) == ("7", "a", "0.02", None)
    assert tuple(rows[1]) == ("3p", None, None, None)
    assert tuple(rows[2]) == (None, None, None, None)


def test_iso_week_label_around_new_year(spark):
    days = [dt.date(2026, 12, 31), dt.date(2027, 1, 1), dt.date(2027, 1, 4), dt.date(2026, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d DATE")
    got = [r.w for r in df.select(iso_week_label("d").alias("w")).collect()]
    assert got == ["2026-W53", "2026-W53", "2027-W01", "2026-W01"]


def test_whole_days_counts_24_hour_periods(spark):
    start = dt.datetime(2026, 1, 5, 23, 0)
    df = spark.createDataFrame([(start, start + dt.timedelta(hours=26)), (start, start + dt.timedelta(hours=23)),
                                (start, start - dt.timedelta(hours=30))],
                               "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ")
    got = [r.d for r in df.select(whole_days_between("a", "b").alias("d")).collect()]
    assert got == [1, 0, -1]


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 2, 1, 12, 0),)], "t TIMESTAMP_NTZ")
    assert df.select(week_start("t").alias("w")).first().w == dt.date(2026, 1, 26)


def test_local_time_follows_daylight_saving(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 15, 12, 0), "Europe/Berlin"),
                                (dt.datetime(2026, 7, 15, 12, 0), "Europe/Berlin")],
                               "t TIMESTAMP_NTZ, tz STRING")
    got = [r.l for r in df.select(to_local_time("t", "tz").alias("l")).collect()]
    assert got == [dt.datetime(2026, 1, 15, 13, 0), dt.datetime(2026, 7, 15, 14, 0)]


def test_haversine_known_distance_and_antipodes(spark):
    df = spark.createDataFrame([(52.52, 13.405, 48.8566, 2.3522), (0.0, 0.0, 0.0, 180.0)],
                               "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    got = [r.km for r in df.select(haversine_km("a", "b", "c", "d").alias("km")).collect()]
    assert abs(got[0] - 877.46) < 1.0
    assert abs(got[1] - 6371.0 * 3.141592653589793) < 1e-6
