"""Geo analytics over social-app events: nearest city, user geography, zone
activity and friend suggestions.

All marts start from one tagging of each event with its nearest city centre
(``tag_nearest_city``), which compares an event only with the cities that can be
nearest somewhere in its map cell. Per-user
sequences (visits) use the skew-safe ``sequence_number`` because one account
can send a large share of all events.
"""

from __future__ import annotations

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import month_start, to_local_time, week_start
from tessera.functions.geo import (EARTH_RADIUS_KM, haversine_km, lat_band, lat_band_height_deg, lon_cell,
                                   lon_cells_in_band, unit_vector)
from tessera.operators.sequence import neighbour, sequence_number
from tessera.sources.readers import parse_decimal_comma

# The map is cut into as many cells as give each about this many cities; fewer cities need one cell.
CITIES_PER_CELL = 64
HOME_MIN_DAYS = 27
FRIEND_RADIUS_KM = 1.0
# Visit starts are numbered in chunks of this many message positions.
SEQ_CHUNK = 10_000


def cities(raw: DataFrame) -> DataFrame:
    """City centres with decimal-comma coordinates parsed to doubles."""
    return raw.select(F.col("id").cast("int").alias("city_id"), "city",
                      parse_decimal_comma("lat").alias("c_lat"),
                      parse_decimal_comma("lng").alias("c_lon"), "timezone")


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event_id (repeated landings of an event are copies)."""
    return events.dropDuplicates(["event_id"])


def event_time(col_prefix: str = "event") -> F.Column:
    return F.coalesce(F.col(f"{col_prefix}.message_ts"), F.col(f"{col_prefix}.datetime"))


def map_cell(lat, lon, depth: int) -> list[F.Column]:
    """Column and row of a point's map cell, where the map is halved ``depth`` times each way."""
    side = 2 ** depth
    x = F.floor(F.pmod(F.col(lon) + 180.0, F.lit(360.0)) / 360.0 * side)
    y = F.floor((F.col(lat) + 90.0) / 180.0 * side)
    return [F.greatest(F.lit(0), F.least(F.lit(side - 1), v)).cast("int") for v in (x, y)]


def cities_by_cell(city_table: DataFrame, depth: int) -> DataFrame:
    """``cell_x, cell_y, cities``: for each map cell the cities that can be nearest to a point in it.

    Cells are halved step by step and inherit their parent's cities. A city further from the
    cell's centre than the closest one by more than the cell's diameter is nearest nowhere in it.
    """
    from tessera.session import materialize
    cells = city_table.select(F.lit(0).alias("cell_x"), F.lit(0).alias("cell_y"), *city_table.columns)
    halves = F.array(F.lit(0), F.lit(1))
    for step in range(1, depth + 1):
        width, height = 360.0 / 2 ** step, 180.0 / 2 ** step
        split = (cells.withColumn("_x", F.explode(halves)).withColumn("_y", F.explode(halves))
                 .withColumn("cell_x", F.col("cell_x") * 2 + F.col("_x"))
                 .withColumn("cell_y", F.col("cell_y") * 2 + F.col("_y")))
        lat, lon = (F.col("cell_y") + 0.5) * height - 90, (F.col("cell_x") + 0.5) * width - 180
        # From the centre to any point of the cell: along its meridian, then along the widest parallel.
        widest = F.cos(F.radians(F.greatest(F.lit(0.0), F.abs(lat) - height / 2)))
        radius = EARTH_RADIUS_KM * (F.radians(F.lit(height / 2)) + F.radians(F.lit(width / 2)) * widest)
        far = materialize(split.select("cell_x", "cell_y", *city_table.columns, radius.alias("_radius"),
                                       haversine_km(lat, lon, "c_lat", "c_lon").alias("_km")))
        closest = far.groupBy("cell_x", "cell_y").agg(F.min("_km").alias("_closest"))
        cells = (far.join(closest, ["cell_x", "cell_y"])
                 .where(F.col("_km") <= F.col("_closest") + 2.001 * F.col("_radius"))
                 .select("cell_x", "cell_y", *city_table.columns))
    vector = [v.alias(name) for name, v in zip("xyz", unit_vector("c_lat", "c_lon"))]
    return cells.groupBy("cell_x", "cell_y").agg(F.collect_list(F.struct(*city_table.columns, *vector)).alias("_cities"))


def tag_nearest_city(events: DataFrame, city_table: DataFrame) -> DataFrame:
    """Add city_id, city, timezone and diff (km) of the nearest centre.

    Ties go to the lowest city id; events without lat or lon get NULLs.
    """
    depth = max(0, math.ceil(math.log(max(1, city_table.count()) / CITIES_PER_CELL, 4)))
    cells = cities_by_cell(city_table, depth)
    if depth == 0:
        # One row with at most CITIES_PER_CELL cities.
        cells = F.broadcast(cells)
    x, y = map_cell("lat", "lon", depth)
    place = F.array(*unit_vector("lat", "lon"))
    # The scalar product grows as the distance falls and costs a fraction of it: the distance itself is
    # computed only for cities that rounding may have put behind the closest one.
    closeness = lambda c: F.nanvl(F.col("_place")[0] * c["x"] + F.col("_place")[1] * c["y"] + F.col("_place")[2] * c["z"], F.lit(-2.0))
    closest = F.array(F.array_max(F.transform("_cities", closeness)) - 1e-12)
    nearest = F.transform(closest, lambda least: F.array_min(F.transform(
        F.filter("_cities", lambda c: F.coalesce(closeness(c) >= least, F.lit(True))), lambda c: F.struct(
            haversine_km(F.col("lat"), F.col("lon"), c["c_lat"], c["c_lon"]).alias("diff"),
            c["city_id"].alias("city_id"), c["city"].alias("city"), c["timezone"].alias("timezone")))))[0]
    tagged = (events.withColumn("cell_x", x).withColumn("cell_y", y).withColumn("_place", place)
              .join(cells, ["cell_x", "cell_y"], "left")
              .withColumn("_near", F.when(is_located(), nearest)))
    return tagged.select(*events.columns, *[F.col(f"_near.{c}").alias(c) for c in ("city_id", "city", "timezone", "diff")])


def nearest_city(events: DataFrame, city_table: DataFrame) -> DataFrame:
    return tag_nearest_city(dedupe_events(events), city_table).select(
        "event_id", "city_id", "city", "timezone", "diff")


def is_located() -> F.Column:
    """Events with both coordinates, i.e. those the tagging gives a city.

    Filtering on the coordinates rather than on the computed city lets the
    predicate reach the Parquet scan instead of re-running the tagging.
    """
    return F.col("lat").isNotNull() & F.col("lon").isNotNull()


def located_messages(tagged: DataFrame) -> DataFrame:
    """Messages with a city: sender, event time t, event id, city and zone."""
    return (tagged.where((F.col("event_type") == "message") & is_located())
            .select(F.col("event.message_from").alias("user_id"), event_time().alias("t"), "event_id",
                    "city_id", "city", "timezone", "lat", "lon"))


def current_city(msgs: DataFrame) -> DataFrame:
    last = msgs.groupBy("user_id").agg(
        F.max_by(F.struct("city", "timezone", "t"), F.struct("t", "event_id")).alias("_l"))
    return last.select("user_id", F.col("_l.city").alias("act_city"),
                       to_local_time(F.col("_l.t"), F.col("_l.timezone")).alias("local_time"))


def visits(msgs: DataFrame) -> DataFrame:
    """Maximal runs of consecutive messages from one city, per sender, in (t, event_id) order."""
    seq = sequence_number(msgs.select("user_id", "t", "event_id", "city_id", "city"),
                          ["user_id"], ["t", "event_id"], F.date_trunc("hour", "t"), "seq")
    with_prev = neighbour(seq, ["user_id"], "seq", ["city_id"], -1, "prev_")
    starts = with_prev.where(F.col("prev_city_id").isNull()
                             | (F.col("prev_city_id") != F.col("city_id")))
    numbered = sequence_number(starts.select("user_id", "seq", "city", "city_id", "t"),
                               ["user_id"], ["seq"], F.floor(F.col("seq") / SEQ_CHUNK), "visit_no")
    return numbered.select("user_id", F.col("visit_no").cast("int").alias("visit_no"), "city", "city_id",
                           F.col("t").cast("date").alias("first_date"))


def travel_path(visit_rows: DataFrame) -> DataFrame:
    agg = visit_rows.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("visit_no", "city"))).alias("_v"))
    return agg.select("user_id", F.transform("_v", lambda v: v["city"]).alias("travel_array"),
                      F.size("_v").alias("travel_count"))


def home_city(visit_rows: DataFrame, min_days: int = HOME_MIN_DAYS) -> DataFrame:
    """Latest visit lasting more than ``min_days`` days, measured to the next visit's start.

    A user's last visit counts as one day.
    """
    nxt = neighbour(visit_rows, ["user_id"], "visit_no", ["first_date"], 1, "next_")
    length = F.coalesce(F.datediff("next_first_date", "first_date"), F.lit(1))
    long_stays = nxt.where(length > min_days)
    return long_stays.groupBy("user_id").agg(F.max_by("city", "visit_no").alias("home_city"))


def user_mart(msgs: DataFrame) -> DataFrame:
    v = visits(msgs)
    return (current_city(msgs).join(home_city(v), "user_id", "left")
            .join(travel_path(v), "user_id", "left")
            .select("user_id", "act_city", "home_city", "travel_count", "travel_array", "local_time"))


# ---------------------------------------------------------------- zones

COUNTED_TYPES = ("message", "reaction", "subscription")


def _zone_periods(df: DataFrame) -> DataFrame:
    return df.withColumn("week", week_start("t")).withColumn("month", month_start("t"))


def zone_activity(tagged: DataFrame) -> DataFrame:
    """Counts per zone by week (whole week) and by month; keyed by (month, week, zone).

    Events are pre-aggregated to (month, week, zone); week and month totals
    are window sums over that small table, not over the events.
    """
    ev = _zone_periods(tagged.where(is_located()).select(
        F.col("city_id").alias("zone_id"), "event_type", event_time().alias("t")))
    counts = ev.groupBy("month", "week", "zone_id").agg(
        *[F.count(F.when(F.col("event_type") == t, 1)).alias(f"_{t}") for t in COUNTED_TYPES])
    wk = Window.partitionBy("week", "zone_id")
    mo = Window.partitionBy("month", "zone_id")
    return counts.select(
        "month", "week", "zone_id",
        *[F.sum(f"_{t}").over(wk).cast("bigint").alias(f"week_{t}") for t in COUNTED_TYPES],
        *[F.sum(f"_{t}").over(mo).cast("bigint").alias(f"month_{t}") for t in COUNTED_TYPES])


def zone_registrations(msgs: DataFrame) -> DataFrame:
    first = msgs.groupBy("user_id").agg(F.min_by(F.struct("city_id", "t"), F.struct("t", "event_id"))
                                        .alias("_f"))
    reg = _zone_periods(first.select(F.col("_f.city_id").alias("zone_id"), F.col("_f.t").alias("t")))
    counts = reg.groupBy("month", "week", "zone_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.select(
        "month", "week", "zone_id",
        F.sum("_n").over(Window.partitionBy("week", "zone_id")).cast("bigint").alias("week_user"),
        F.sum("_n").over(Window.partitionBy("month", "zone_id")).cast("bigint").alias("month_user"))


def zone_mart(activity: DataFrame, registrations: DataFrame) -> DataFrame:
    return activity.join(registrations, ["month", "week", "zone_id"], "left").select(
        "month", "week", "zone_id", "week_message", "week_reaction", "week_subscription", "week_user",
        "month_message", "month_reaction", "month_subscription", "month_user")


def channel_reach(tagged: DataFrame) -> DataFrame:
    """Distinct subscribers and messaging members per channel, zone and week.

    A user belongs to a channel if they ever subscribed to it, anywhere. Users, places and weeks are made
    distinct before they meet, so that counting the joined rows counts each user once.
    """
    subscriptions = (tagged.where("event_type = 'subscription' and event.user is not null and event.subscription_channel is not null")
                     .select(F.col("event.subscription_channel").alias("channel_id"), F.col("event.user").alias("user_id"),
                             F.col("city_id").alias("zone_id"), week_start(event_time()).alias("week")).distinct())
    place = ["channel_id", "zone_id", "week"]
    subscribers = subscriptions.groupBy(*place).agg(F.count("*").alias("subscribers")).where("zone_id is not null and week is not null")
    active = (tagged.where(is_located() & (F.col("event_type") == "message"))
              .select(F.col("event.message_from").alias("user_id"), F.col("city_id").alias("zone_id"),
                      week_start(event_time()).alias("week")).dropna().distinct())
    members = subscriptions.select("channel_id", "user_id").distinct()
    writers = members.join(active, "user_id").groupBy(*place).agg(F.count("*").alias("messaging_users"))
    return subscribers.join(writers, place, "full_outer").na.fill(0, ["subscribers", "messaging_users"])


# ---------------------------------------------------------------- friends

def last_position(tagged: DataFrame) -> DataFrame:
    msgs = (tagged.where((F.col("event_type") == "message") & is_located())
            .select(F.col("event.message_from").alias("user_id"), event_time().alias("t"), "event_id",
                    "lat", "lon", "city_id", "city", "timezone"))
    last = msgs.groupBy("user_id").agg(F.max_by(
        F.struct("lat", "lon", "city_id", "city", "t", "timezone"), F.struct("t", "event_id")).alias("_l"))
    return last.select("user_id", "_l.lat", "_l.lon", "_l.city_id", "_l.city",
                       F.col("_l.t").alias("datetime"), "_l.timezone")


def pairs_within(points: DataFrame, radius_km: float, members: DataFrame | None = None) -> DataFrame:
    """Unordered pairs (user_left < user_right) of points at most ``radius_km`` apart.

    Grid join: each point is indexed under its own cell and probes the 3 x 3
    neighbouring cells, so only nearby points are compared; exact distance is
    tested afterwards. With ``members`` (``user_id, channel``) only users who share a channel
    are paired, and the channel is part of the join key: in a crowded city, far more
    users live close to each other than meet in a channel.
    """
    band_deg = lat_band_height_deg(radius_km)
    pts = points.select("user_id", "lat", "lon").where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    shared = []
    if members is not None:
        pts, shared = pts.join(members.select("user_id", "channel"), "user_id"), ["channel"]
    pts = pts.withColumn("band", lat_band("lat", band_deg))
    home = pts.withColumn("cells", lon_cells_in_band(F.col("band"), band_deg, radius_km)).select(
        "user_id", "lat", "lon", "band", lon_cell("lon", F.col("cells")).alias("cell"), *shared)
    # Where a band has fewer than three cells, neighbours coincide and count once.
    probe = (pts.withColumn("dband", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
             .withColumn("pband", F.col("band") + F.col("dband"))
             .withColumn("pcells", lon_cells_in_band(F.col("pband"), band_deg, radius_km))
             .withColumn("pcell", F.explode(F.array_distinct(F.transform(
                 F.array(F.lit(-1), F.lit(0), F.lit(1)),
                 lambda d: F.pmod(lon_cell("lon", F.col("pcells")) + d, F.col("pcells"))))))
             .select(F.col("user_id").alias("p_user"), F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"),
                     F.col("pband").alias("band"), F.col("pcell").alias("cell"), *shared))
    cand = home.join(probe, ["band", "cell", *shared]).where(F.col("user_id") < F.col("p_user"))
    close = cand.where(haversine_km("lat", "lon", "p_lat", "p_lon") <= radius_km)
    return close.select(F.col("user_id").alias("user_left"), F.col("p_user").alias("user_right")).distinct()


def channel_members(tagged: DataFrame) -> DataFrame:
    return (tagged.where((F.col("event_type") == "subscription") & F.col("event.user").isNotNull()
                         & F.col("event.subscription_channel").isNotNull())
            .select(F.col("event.user").alias("user_id"),
                    F.col("event.subscription_channel").alias("channel")).distinct())


def contacts(tagged: DataFrame) -> DataFrame:
    """Unordered user pairs with a message in either direction."""
    m = tagged.where((F.col("event_type") == "message") & F.col("event.message_from").isNotNull()
                     & F.col("event.message_to").isNotNull())
    a, b = F.col("event.message_from"), F.col("event.message_to")
    return m.select(F.least(a, b).alias("user_left"), F.greatest(a, b).alias("user_right")).distinct()


def friend_recs(tagged: DataFrame, processed_dttm=None, radius_km: float = FRIEND_RADIUS_KM) -> DataFrame:
    """Pairs in a shared channel, within ``radius_km`` of each other, never in contact."""
    pos = last_position(tagged)
    near = pairs_within(pos, radius_km, channel_members(tagged))
    fresh = near.join(contacts(tagged), ["user_left", "user_right"], "left_anti")
    left = pos.select(F.col("user_id").alias("user_left"), "city_id", "city", "datetime", "timezone")
    now = processed_dttm if processed_dttm is not None else F.localtimestamp()
    return fresh.join(left, "user_left").select(
        "user_left", "user_right", now.cast("timestamp_ntz").alias("processed_dttm"),
        F.col("city_id").alias("zone_id"), "city",
        to_local_time(F.col("datetime"), F.col("timezone")).alias("local_time"))


# ---------------------------------------------------------------- daily run

# What a partition folder is named after where the column is NULL.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def write_mart_partition(df: DataFrame, path: str, run_date) -> DataFrame:
    """Replace the run date's partition of a mart and return that partition."""
    # Written as a folder of its own, the partition is replaced even by a result without rows.
    partition = f"{path}/date={run_date}"
    df.hint("rebalance").write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(partition)
    return df.sparkSession.read.schema(df.schema).parquet(partition)


def events_ods(events: DataFrame, path: str) -> DataFrame:
    """Rewrite landed events deduplicated, partitioned by event_type and date.

    All partitions of the dates in ``events`` are replaced: a type that a date no longer has
    is emptied. Files are sorted by event_id within partitions, so that Parquet
    statistics prune point lookups.
    """
    from tessera.sinks.tables import partition_folders, write_partitions
    spark = events.sparkSession
    stored = partition_folders(spark, path)
    write_partitions(dedupe_events(events), path, ["event_type", "date"], sort_within=["event_id"])
    if stored:
        rows = events.select(F.coalesce("event_type", F.lit(NO_VALUE)), F.coalesce(F.col("date").cast("string"), F.lit(NO_VALUE)))
        present = {(f"event_type={kind}", f"date={day}") for kind, day in rows.distinct().collect()}
        days = {day for _, day in present}
        empty = spark.createDataFrame([], events.drop("event_type", "date").schema)
        for kind, day in stored:
            if day in days and (unquote(kind), day) not in present:
                (empty.write.mode("overwrite").option("partitionOverwriteMode", "static")
                 .parquet(f"{path}/{kind}/{day}"))
    return spark.read.schema(events.schema).parquet(path).select(*events.columns)


def daily_marts(events: DataFrame, city_table: DataFrame, root: str, run_date,
                unique_events: bool = False) -> DataFrame:
    """Tag events once (cut from lineage by a checkpoint), then write the three marts.

    With ``unique_events`` (events read from the deduplicated operational
    layer) the full-history dedupe shuffle is skipped.
    """
    from tessera.session import materialize
    source = events if unique_events else dedupe_events(events)
    tagged = materialize(tag_nearest_city(source, city_table))
    msgs = materialize(located_messages(tagged))
    marts = {
        "geo_user_mart": user_mart(msgs),
        "geo_zone_mart": zone_mart(zone_activity(tagged), zone_registrations(msgs)),
        "geo_friend_recs": friend_recs(tagged),
    }
    spark = events.sparkSession
    rows = []
    for name, df in marts.items():
        written = write_mart_partition(df, f"{root}/{name}", run_date)
        rows.append(written.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                    .select(F.lit(name).alias("mart_name"), "row_count"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# ---------------------------------------------------------------- jobs

def _inputs(spark: SparkSession, source_root: str):
    from tessera.sources.readers import read_table
    return read_table(spark, source_root, "geo_events"), cities(read_table(spark, source_root, "geo_cities"))


def _tagged(spark, source_root):
    events, city_table = _inputs(spark, source_root)
    return tag_nearest_city(dedupe_events(events), city_table)


def _run_date(events: DataFrame):
    return events.agg(F.max("date")).first()[0]


def nearest_city_job(spark, source_root: str) -> DataFrame:
    events, city_table = _inputs(spark, source_root)
    return nearest_city(events, city_table)


def _messages(spark, source_root):
    from tessera.session import materialize
    return materialize(located_messages(_tagged(spark, source_root)))


def current_city_job(spark, source_root: str) -> DataFrame:
    return current_city(located_messages(_tagged(spark, source_root)))


def visits_job(spark, source_root: str) -> DataFrame:
    return visits(_messages(spark, source_root))


def travel_path_job(spark, source_root: str) -> DataFrame:
    return travel_path(visits(_messages(spark, source_root)))


def home_city_job(spark, source_root: str) -> DataFrame:
    return home_city(visits(_messages(spark, source_root)))


def user_mart_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    from tessera.session import new_run_root
    events, _ = _inputs(spark, source_root)
    mart = user_mart(_messages(spark, source_root))
    root = target_root or new_run_root(spark, "geo")
    return write_mart_partition(mart, f"{root}/geo_user_mart", _run_date(events))


def zone_activity_job(spark, source_root: str) -> DataFrame:
    return zone_activity(_tagged(spark, source_root))


def channel_reach_job(spark, source_root: str) -> DataFrame:
    """Reach of every channel by zone and week."""
    from tessera.session import materialize
    return channel_reach(materialize(_tagged(spark, source_root)))


def zone_registrations_job(spark, source_root: str) -> DataFrame:
    return zone_registrations(located_messages(_tagged(spark, source_root)))


def zone_mart_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    from tessera.session import materialize, new_run_root
    events, city_table = _inputs(spark, source_root)
    tagged = materialize(tag_nearest_city(dedupe_events(events), city_table))
    mart = zone_mart(zone_activity(tagged), zone_registrations(located_messages(tagged)))
    root = target_root or new_run_root(spark, "geo")
    return write_mart_partition(mart, f"{root}/geo_zone_mart", _run_date(events))


def last_position_job(spark, source_root: str) -> DataFrame:
    return last_position(_tagged(spark, source_root))


def friend_recs_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    from tessera.session import materialize, new_run_root
    events, city_table = _inputs(spark, source_root)
    recs = friend_recs(materialize(tag_nearest_city(dedupe_events(events), city_table)))
    root = target_root or new_run_root(spark, "geo")
    return write_mart_partition(recs, f"{root}/geo_friend_recs", _run_date(events))


def events_ods_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    from tessera.session import new_run_root
    from tessera.sources.readers import read_table
    root = target_root or new_run_root(spark, "geo")
    return events_ods(read_table(spark, source_root, "geo_events"), f"{root}/ods_events")


def daily_marts_job(spark, source_root: str, target_root: str | None = None) -> DataFrame:
    from tessera.session import new_run_root
    events, city_table = _inputs(spark, source_root)
    return daily_marts(events, city_table, target_root or new_run_root(spark, "geo"), _run_date(events))


# DuckDB statements of the same results over ``geo_events`` and ``geo_cities``
# (brute force: every event against every centre, every user pair).
_HAV = ("2 * 6371 * asin(least(1, sqrt(pow(sin(radians({la2} - {la1}) / 2), 2) + "
        "cos(radians({la1})) * cos(radians({la2})) * pow(sin(radians({lo2} - {lo1}) / 2), 2))))")
_SQL_GEO = """
WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM geo_events) WHERE rn = 1
), c AS (
  SELECT id AS city_id, city, CAST(replace(trim(lat), ',', '.') AS DOUBLE) AS c_lat,
         CAST(replace(trim(lng), ',', '.') AS DOUBLE) AS c_lon, timezone FROM geo_cities
), d AS (
  SELECT ev.event_id, c.city_id, c.city, c.timezone, """ + _HAV.format(la1="ev.lat", lo1="ev.lon", la2="c.c_lat", lo2="c.c_lon") + """ AS diff
  FROM ev CROSS JOIN c WHERE ev.lat IS NOT NULL AND ev.lon IS NOT NULL
), near AS (
  SELECT event_id, city_id, city, timezone, diff
  FROM (SELECT d.*, row_number() OVER (PARTITION BY event_id ORDER BY diff, city_id) AS rn FROM d) WHERE rn = 1
), tagged AS (
  SELECT ev.*, near.city_id, near.city, near.timezone, near.diff FROM ev LEFT JOIN near USING (event_id)
), msgs AS (
  SELECT event.message_from AS user_id, coalesce(event.message_ts, event.datetime) AS t, event_id,
         city_id, city, timezone
  FROM tagged WHERE event_type = 'message' AND city_id IS NOT NULL
), cur AS (
  SELECT user_id, arg_max_null(city, (t, event_id)) AS act_city,
         CAST(timezone(arg_max_null(timezone, (t, event_id)), timezone('UTC', max(t))) AS TIMESTAMP) AS local_time
  FROM msgs GROUP BY user_id
), seq AS (
  SELECT *, lag(city_id) OVER (PARTITION BY user_id ORDER BY t, event_id) AS prev_city FROM msgs
), vis AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY t, event_id) AS INT) AS visit_no,
         city, city_id, CAST(t AS DATE) AS first_date
  FROM seq WHERE prev_city IS NULL OR prev_city <> city_id
), trav AS (
  SELECT user_id, list(city ORDER BY visit_no) AS travel_array, CAST(count(*) AS INT) AS travel_count
  FROM vis GROUP BY user_id
), home AS (
  SELECT user_id, arg_max_null(city, visit_no) AS home_city
  FROM (SELECT *, coalesce(datediff('day', first_date, lead(first_date) OVER (PARTITION BY user_id ORDER BY visit_no)), 1) AS len
        FROM vis) WHERE len > 27 GROUP BY user_id
), zev AS (
  SELECT city_id AS zone_id, event_type, CAST(date_trunc('week', coalesce(event.message_ts, event.datetime)) AS DATE) AS week,
         CAST(date_trunc('month', coalesce(event.message_ts, event.datetime)) AS DATE) AS month
  FROM tagged WHERE city_id IS NOT NULL
), zc AS (
  SELECT month, week, zone_id, count(*) FILTER (WHERE event_type = 'message') AS m,
         count(*) FILTER (WHERE event_type = 'reaction') AS r, count(*) FILTER (WHERE event_type = 'subscription') AS s
  FROM zev GROUP BY month, week, zone_id
), za AS (
  SELECT month, week, zone_id,
    CAST(sum(m) OVER (PARTITION BY week, zone_id) AS BIGINT) AS week_message,
    CAST(sum(r) OVER (PARTITION BY week, zone_id) AS BIGINT) AS week_reaction,
    CAST(sum(s) OVER (PARTITION BY week, zone_id) AS BIGINT) AS week_subscription,
    CAST(sum(m) OVER (PARTITION BY month, zone_id) AS BIGINT) AS month_message,
    CAST(sum(r) OVER (PARTITION BY month, zone_id) AS BIGINT) AS month_reaction,
    CAST(sum(s) OVER (PARTITION BY month, zone_id) AS BIGINT) AS month_subscription
  FROM zc
), reg AS (
  SELECT arg_min_null(city_id, (t, event_id)) AS zone_id, CAST(date_trunc('week', min(t)) AS DATE) AS week,
         CAST(date_trunc('month', min(t)) AS DATE) AS month
  FROM msgs GROUP BY user_id
), zr AS (
  SELECT month, week, zone_id,
    CAST(sum(n) OVER (PARTITION BY week, zone_id) AS BIGINT) AS week_user,
    CAST(sum(n) OVER (PARTITION BY month, zone_id) AS BIGINT) AS month_user
  FROM (SELECT month, week, zone_id, count(*) AS n FROM reg GROUP BY month, week, zone_id)
), lastpos AS (
  SELECT event.message_from AS user_id,
         arg_max_null(lat, (coalesce(event.message_ts, event.datetime), event_id)) AS lat,
         arg_max_null(lon, (coalesce(event.message_ts, event.datetime), event_id)) AS lon,
         arg_max_null(city_id, (coalesce(event.message_ts, event.datetime), event_id)) AS city_id,
         arg_max_null(city, (coalesce(event.message_ts, event.datetime), event_id)) AS city,
         max(coalesce(event.message_ts, event.datetime)) AS datetime,
         arg_max_null(timezone, (coalesce(event.message_ts, event.datetime), event_id)) AS timezone
  FROM tagged WHERE event_type = 'message' AND lat IS NOT NULL AND lon IS NOT NULL
  GROUP BY event.message_from
)
"""
GEO_NEAREST_CITY_SQL = _SQL_GEO + """
SELECT event_id, city_id, city, timezone, diff FROM tagged"""
GEO_CURRENT_CITY_SQL = _SQL_GEO + "SELECT * FROM cur"
GEO_VISITS_SQL = _SQL_GEO + "SELECT * FROM vis"
GEO_TRAVEL_PATH_SQL = _SQL_GEO + "SELECT * FROM trav"
GEO_HOME_CITY_SQL = _SQL_GEO + "SELECT * FROM home"
GEO_USER_MART_SQL = _SQL_GEO + """
SELECT cur.user_id, cur.act_city, home.home_city, trav.travel_count, trav.travel_array, cur.local_time
FROM cur LEFT JOIN home USING (user_id) LEFT JOIN trav USING (user_id)"""
GEO_ZONE_ACTIVITY_SQL = _SQL_GEO + "SELECT * FROM za"
GEO_ZONE_REGISTRATIONS_SQL = _SQL_GEO + "SELECT * FROM zr"
GEO_ZONE_MART_SQL = _SQL_GEO + """
SELECT za.month, za.week, za.zone_id, week_message, week_reaction, week_subscription, week_user,
       month_message, month_reaction, month_subscription, month_user
FROM za LEFT JOIN zr USING (month, week, zone_id)"""
GEO_LAST_POSITION_SQL = _SQL_GEO + "SELECT * FROM lastpos"
GEO_EVENTS_ODS_SQL = _SQL_GEO + "SELECT event_id, event, event_type, lat, lon, date FROM ev"
_SQL_FRIENDS = """
, mem AS (
  SELECT DISTINCT event.user AS user_id, event.subscription_channel AS channel FROM tagged
  WHERE event_type = 'subscription' AND event.user IS NOT NULL AND event.subscription_channel IS NOT NULL
), contact AS (
  SELECT DISTINCT least(event.message_from, event.message_to) AS a, greatest(event.message_from, event.message_to) AS b
  FROM tagged WHERE event_type = 'message' AND event.message_from IS NOT NULL AND event.message_to IS NOT NULL
), recs AS (
  SELECT l.user_id AS user_left, r.user_id AS user_right, l.city_id AS zone_id, l.city,
         CAST(timezone(l.timezone, timezone('UTC', l.datetime)) AS TIMESTAMP) AS local_time
  FROM lastpos l JOIN lastpos r ON l.user_id < r.user_id
  WHERE """ + _HAV.format(la1="l.lat", lo1="l.lon", la2="r.lat", lo2="r.lon") + """ <= 1.0
    AND EXISTS (SELECT 1 FROM mem a JOIN mem b ON a.channel = b.channel
                WHERE a.user_id = l.user_id AND b.user_id = r.user_id)
    AND NOT EXISTS (SELECT 1 FROM contact WHERE contact.a = l.user_id AND contact.b = r.user_id)
)
"""
GEO_DAILY_MARTS_SQL = _SQL_GEO + _SQL_FRIENDS + """
SELECT 'geo_user_mart' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM cur
UNION ALL SELECT 'geo_zone_mart', count(*) FROM za
UNION ALL SELECT 'geo_friend_recs', count(*) FROM recs"""
# Friend suggestions without the run-time column.
GEO_FRIEND_RECS_SQL_NO_RUN_TIME = _SQL_GEO + _SQL_FRIENDS + "SELECT * FROM recs"
GEO_CHANNEL_REACH_SQL = _SQL_GEO + """, seen AS (
  SELECT event_type, event.user AS u, event.subscription_channel AS c, event.message_from AS f, city_id AS zone_id,
         CAST(date_trunc('week', coalesce(event.message_ts, event.datetime)) AS DATE) AS week FROM tagged
), member AS (SELECT DISTINCT c, u FROM seen WHERE event_type = 'subscription' AND c IS NOT NULL AND u IS NOT NULL),
counted AS (
  SELECT c, zone_id, week, u, 1 AS s FROM seen WHERE event_type = 'subscription' AND c IS NOT NULL AND u IS NOT NULL
  UNION ALL SELECT m.c, zone_id, week, f, 0 FROM seen JOIN member m ON m.u = f WHERE event_type = 'message'
)
SELECT c AS channel_id, zone_id, week, count(DISTINCT u) FILTER (s = 1) AS subscribers, count(DISTINCT u) FILTER (s = 0) AS messaging_users
FROM counted WHERE zone_id IS NOT NULL AND week IS NOT NULL GROUP BY c, zone_id, week"""
