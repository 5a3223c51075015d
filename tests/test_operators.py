"""Reusable operators against plain Spark or brute-force equivalents."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions.geo import haversine_km
from tessera.operators.latest import latest_per_key, rows_at_group_max
from tessera.operators.merge import add_counts, insert_new, upsert
from tessera.operators.rank import Order, global_row_number, score_rank_bands
from tessera.operators.sequence import neighbour, sequence_number
from tessera.operators.validate import Rule, count_violations, duplicate_key_rows
from tessera.plans.geo import pairs_within, tag_nearest_city


def _numbers(spark, n=3000):
    return spark.range(n).select(F.col("id").alias("k"), (F.col("id") * 7919 % 101).alias("v"),
                                 F.when(F.col("id") % 13 == 0, None).otherwise(F.col("id") % 7).alias("g"))


@pytest.mark.parametrize("join_parts", ["true", "false"])
def test_global_row_number_matches_window(spark, join_parts):
    df = _numbers(spark)
    order = [Order("g", nulls_last=True), Order("v"), Order("k")]
    want = {r.k: r.rn for r in df.withColumn("rn", F.row_number().over(
        Window.orderBy(F.col("g").asc_nulls_last(), "v", "k"))).collect()}
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, join_parts)
    try:
        ranked = global_row_number(df, order)
        assert {r.k: r.rank for r in ranked.collect()} == want
        assert set(ranked.columns) == {*df.columns, "rank"}
    finally:
        spark.conf.set(setting, "true")


def test_rank_bands_cut_fixed_sizes(spark):
    df = spark.range(1001).select(F.col("id").alias("user_id"), (F.col("id") % 10).alias("m"))
    scored = score_rank_bands(df, "user_id", [Order("m"), Order("user_id")], "score", 200, 5)
    counts = {r.score: r["count"] for r in scored.groupBy("score").count().collect()}
    assert counts == {1: 200, 2: 200, 3: 200, 4: 200, 5: 201}
    first = scored.where("m = 0").agg(F.max("score")).first()[0]
    assert first == 1


def test_sequence_number_with_a_hot_key(spark):
    rows = spark.range(20000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50).alias("user"),
        F.col("id").alias("eid"), (F.col("id") * 7919 % 100000).alias("t"))
    seq = sequence_number(rows, ["user"], ["t", "eid"], F.floor(F.col("t") / 1000), "seq")
    ref = rows.withColumn("rn", F.row_number().over(Window.partitionBy("user").orderBy("t", "eid")))
    bad = seq.join(ref, ["user", "eid", "t"]).where("seq <> rn").count()
    assert bad == 0 and seq.count() == 20000


def test_neighbour_is_lag_and_lead(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (2, 1, "x")], "u INT, s INT, v STRING")
    lag = {(r.u, r.s): r.p_v for r in neighbour(df, ["u"], "s", ["v"], -1, "p_").collect()}
    lead = {(r.u, r.s): r.n_v for r in neighbour(df, ["u"], "s", ["v"], 1, "n_").collect()}
    assert lag == {(1, 1): None, (1, 2): "a", (1, 3): "b", (2, 1): None}
    assert lead == {(1, 1): "b", (1, 2): "c", (1, 3): None, (2, 1): None}


def test_latest_per_key_and_ties(spark):
    df = spark.createDataFrame([(1, 10, 1, "a"), (1, 10, 2, "b"), (1, 5, 3, "c"), (2, 1, 1, "d")],
                               "k INT, t INT, id INT, v STRING")
    latest = {r.k: r.v for r in latest_per_key(df, ["k"], ["t", "id"]).collect()}
    first = {r.k: r.v for r in latest_per_key(df, ["k"], ["t", "id"], earliest=True).collect()}
    tied = sorted(r.v for r in rows_at_group_max(df, ["k"], "t").collect())
    assert latest == {1: "b", 2: "d"} and first == {1: "c", 2: "d"}
    assert tied == ["a", "b", "d"]


def test_merges(spark):
    cur = spark.createDataFrame([(1, "old", 1)], "k INT, v STRING, o INT")
    inc = spark.createDataFrame([(1, "new", 2), (2, "b1", 1), (2, "b2", 2)], "k INT, v STRING, o INT")
    ins = {r.k: r.v for r in insert_new(cur, inc, ["k"], ["o"]).collect()}
    ups = {r.k: r.v for r in upsert(cur, inc, ["k"], ["o"]).collect()}
    assert ins == {1: "old", 2: "b1"}
    assert ups == {1: "new", 2: "b2"}
    c = spark.createDataFrame([("a", 3, "n1", 5)], "k STRING, cnt BIGINT, name STRING, o INT")
    d = spark.createDataFrame([("a", 2, "n0", 4), ("b", 1, "m", 1)], "k STRING, cnt BIGINT, name STRING, o INT")
    got = {r.k: (r.cnt, r.name) for r in add_counts(c, d, ["k"], "cnt", ["name"], "o").collect()}
    assert got == {"a": (5, "n1"), "b": (1, "m")}


def test_violation_counts_null_passes(spark):
    t = spark.createDataFrame([(1, 5), (1, -1), (2, None), (None, 3), (None, 4)], "id INT, x INT")
    rules = [Rule("t.id unique", "t", "unique", columns=["id"]),
             Rule("t.x >= 0", "t", "check", condition=F.col("x") >= 0)]
    got = {r.rule: r.violations for r in count_violations({"t": t}, rules).collect()}
    assert got == {"t.id unique": 2, "t.x >= 0": 1}
    assert duplicate_key_rows(t, ["id"], null_counts=True).first()[0] == 4


def test_pairs_within_equals_brute_force(spark):
    rnd = random.Random(5)
    pts = []
    for i in range(400):
        base = rnd.choice([(52.0, 13.0), (0.0, 179.999), (0.0, -179.999), (89.99, 10.0), (-33.9, 151.2)])
        pts.append((i, base[0] + rnd.uniform(-0.02, 0.02), ((base[1] + rnd.uniform(-0.02, 0.02) + 180) % 360) - 180))
    pts.append((1000, 52.0, 13.0))
    pts.append((1001, 52.0 + 0.99 / 111.195, 13.0))  # just inside 1 km
    pts.append((1002, 52.0 - 1.01 / 111.195, 13.0))  # just outside 1 km
    df = spark.createDataFrame(pts, "user_id BIGINT, lat DOUBLE, lon DOUBLE")
    got = {(r.user_left, r.user_right) for r in pairs_within(df, 1.0).collect()}
    a, b = df.alias("a"), df.alias("b")
    brute = (a.join(b, F.col("a.user_id") < F.col("b.user_id"))
             .where(haversine_km("a.lat", "a.lon", "b.lat", "b.lon") <= 1.0)
             .select(F.col("a.user_id").alias("l"), F.col("b.user_id").alias("r")))
    want = {(r.l, r.r) for r in brute.collect()}
    assert got == want
    assert (1000, 1001) in got and (1000, 1002) not in got
    assert any(math.isclose(abs(p[2]), 179.999, abs_tol=0.03) for p in pts)


def test_pairs_of_channel_members_meet_only_within_their_channel(spark):
    """A crowd at one spot, made up for the test: the join itself keeps channels apart, not a filter after it."""
    points = spark.range(60).select(F.col("id").alias("user_id"), (F.col("id") * 1e-9 + 52).alias("lat"),
                                    (F.col("id") * 1e-9 + 13).alias("lon"))
    members = points.select("user_id", F.explode(F.array(F.col("user_id") % 20, F.lit(100) + F.col("user_id") % 30)).alias("channel"))
    pairs = pairs_within(points, 1.0, members)
    want = {(a, b) for a in range(60) for b in range(a + 1, 60) if (b - a) % 20 == 0 or (b - a) % 30 == 0}
    found = [tuple(r) for r in pairs.collect()]
    assert set(found) == want and len(found) == len(want)
    joins = [line for line in pairs._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line and "band" in line]
    assert len(joins) == 1 and "channel" in joins[0]


def test_nearest_of_many_cities_equals_brute_force(spark):
    draw = random.Random(5)
    # Half of the cities crowd one region; poles and the date line are among the points.
    places = [(i, f"c{i}", draw.uniform(40, 50) if i % 2 else draw.uniform(-90, 90),
               draw.uniform(0, 15) if i % 2 else draw.uniform(-180, 180), "UTC") for i in range(3000)]
    cities = spark.createDataFrame(places, "city_id INT, city STRING, c_lat DOUBLE, c_lon DOUBLE, timezone STRING")
    points = [(i, draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(300)]
    points += [(300, 90.0, 0.0), (301, -90.0, 5.0), (302, 10.0, 180.0), (303, 10.0, -180.0), (304, None, 3.0)]
    events = spark.createDataFrame(points, "event_id BIGINT, lat DOUBLE, lon DOUBLE")
    found = {r.event_id: (r.city_id, r.diff) for r in tag_nearest_city(events, cities).collect()}
    every = (events.where("lat is not null").crossJoin(cities)
             .select("event_id", F.struct(haversine_km("lat", "lon", "c_lat", "c_lon").alias("diff"), "city_id").alias("c"))
             .groupBy("event_id").agg(F.min("c").alias("c")))
    assert found == {r.event_id: (r.c.city_id, r.c.diff) for r in every.collect()} | {304: (None, None)}
