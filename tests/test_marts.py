"""Hand-computed cases for the marts' semantics (ties, spellings, boundaries, reruns)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

from pyspark.sql import functions as F

from tessera.plans import couriers, delivery, geo, groups, rfm, sales, shipping
from tessera.sources import schemas

T0 = dt.datetime(2026, 1, 5, 10, 0)


def h(n):
    return T0 + dt.timedelta(hours=n)


# ---------------------------------------------------------------- RFM

def _rfm_inputs(spark, n_users):
    users = spark.range(n_users + 5).select(F.col("id"))
    orders = spark.range(n_users).select(
        F.col("id").alias("order_id"), F.lit(dt.datetime(2021, 3, 1)).cast("timestamp_ntz").alias("order_ts"),
        F.col("id").alias("user_id"), (F.col("id") % 7).cast("decimal(14,2)").alias("cost"),
        F.lit(4).alias("status"))
    old = spark.createDataFrame([(10**6, dt.datetime(2019, 1, 1), n_users + 1, D("5.00"), 4)],
                                "order_id BIGINT, order_ts TIMESTAMP_NTZ, user_id BIGINT, cost DECIMAL(14,2), status INT")
    statuses = spark.createDataFrame([(1, "Open"), (4, "Closed"), (5, "Cancelled")], "id INT, key STRING")
    return users, orders.unionByName(old), statuses


def test_rfm_bands_are_exactly_200_and_ties_go_by_user(spark):
    users, orders, statuses = _rfm_inputs(spark, 1003)
    seg = rfm.rfm_segments(users, orders, statuses, "2021-01-01")
    assert seg.count() == 1003  # the user with only an old order is absent
    for col in ("recency", "frequency", "monetary"):
        counts = {r[col]: r["count"] for r in seg.groupBy(col).count().collect()}
        assert counts == {1: 200, 2: 200, 3: 200, 4: 200, 5: 203}
    # all recency metrics tie, so ranks follow user_id
    low = {r.user_id for r in seg.where("recency = 1").collect()}
    assert low == set(range(200))


def test_rfm_ntile_mode_puts_remainder_first(spark):
    users, orders, statuses = _rfm_inputs(spark, 12)
    got = sorted(r.recency for r in rfm.rfm_recency(users, orders, statuses, "2021-01-01", band_size=None).collect())
    assert got == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4, 5, 5]


def test_order_current_status_keeps_ties_and_orders_without_log(spark):
    orders = spark.createDataFrame([(1, T0, 7, D("1.00"), 1), (2, T0, 7, D("2.00"), 1)],
                                   "order_id BIGINT, order_ts TIMESTAMP_NTZ, user_id BIGINT, cost DECIMAL(14,2), status INT")
    log = spark.createDataFrame([(1, 1, 1, h(0)), (2, 1, 4, h(5)), (3, 1, 5, h(5))],
                                "id BIGINT, order_id BIGINT, status_id INT, dttm TIMESTAMP_NTZ")
    got = sorted((r.order_id, r.status) for r in rfm.order_current_status(orders, log).collect())
    assert got == [(1, 4), (1, 5), (2, None)]


# ---------------------------------------------------------------- shipping

def _log_row(i, ship, state, ts, **kw):
    row = dict(id=i, shippingid=ship, saleid=1, orderid=1, clientid=1, payment_amount=D("6.06"),
               state_datetime=ts, productid=1, description="d", vendorid=3, namecategory="c",
               base_country="x", status="in_progress", state=state, shipping_plan_datetime=h(48),
               hours_to_plan_shipping=D("48.00"), shipping_transfer_description="1p:train",
               shipping_transfer_rate=D("0.025"), shipping_country="russia",
               shipping_country_base_rate=D("0.030"), vendor_agreement_description="0:vspn-4092:0.14:0.02")
    row.update(kw)
    return row


def _log(spark, rows):
    return spark.createDataFrame(rows, schemas.SHIPPING_LOG)


def test_shipping_status_spellings_late_rows_and_ties(spark):
    rows = [_log_row(1, 10, "booked", h(0)), _log_row(2, 10, "recieved", h(70), status="finished"),
            _log_row(3, 10, "pending", h(20)),  # arrives late: higher id, earlier time
            _log_row(4, 11, "booked", h(0)), _log_row(5, 11, "received", h(30)),
            _log_row(6, 11, "returned", h(30), status="finished")]  # tie on time: highest id wins
    st = {r.shippingid: r for r in shipping.shipping_status(_log(spark, rows)).collect()}
    assert (st[10].state, st[10].status) == ("recieved", "finished")
    assert st[10].shipping_end_fact_datetime == h(70)
    assert st[11].state == "returned" and st[11].shipping_end_fact_datetime == h(30)


def test_datamart_hand_check_and_null_days_when_on_time(spark):
    rows = [_log_row(1, 10, "booked", h(0)), _log_row(2, 10, "received", h(75), status="finished"),
            _log_row(3, 11, "booked", h(0)), _log_row(4, 11, "received", h(26))]
    m = shipping.build_model(_log(spark, rows))
    mart = {r.shippingid: r for r in shipping.shipping_datamart(
        m["shipping_info"], m["shipping_status"], m["shipping_transfer"], m["shipping_country_rates"],
        m["shipping_agreement"]).collect()}
    assert mart[10].vat == D("1.18170") and mart[10].profit == D("0.12120")
    assert (mart[10].full_day_at_shipping, mart[10].is_delay, mart[10].delay_day_at_shipping) == (3, 1, 1)
    assert mart[10].is_shipping_finish == 1
    assert (mart[11].full_day_at_shipping, mart[11].is_delay, mart[11].delay_day_at_shipping) == (1, 0, None)


def test_country_with_two_rates_gives_two_info_rows_and_a_key_violation(spark, tmp_root):
    rows = [_log_row(1, 10, "booked", h(0)), _log_row(2, 11, "booked", h(0), shipping_country_base_rate=D("0.040"))]
    report, _ = shipping.load_model(_log(spark, rows), tmp_root)
    got = {r.table_name: (r.row_count, r.key_violations) for r in report.collect()}
    assert got["shipping_country_rates"] == (2, 2)
    assert got["shipping_info"] == (4, 4)
    assert got["shipping_agreement"] == (1, 0)


# ---------------------------------------------------------------- sales

def _uol(spark, rows):
    full = [dict(id=r[0], increment_date=r[1], date_time=r[2], city_id=r[3], city_name=r[4], customer_id=r[5],
                 first_name="A", last_name="B", item_id=r[6], item_name="i", quantity=D("1.00"),
                 payment_amount=r[7], status=r[8]) for r in rows]
    return spark.createDataFrame(full, schemas.USER_ORDER_LOG)


def test_stage_dedupes_within_file_and_defaults_status(spark):
    d1, d2 = dt.date(2026, 1, 5), dt.date(2026, 1, 6)
    raw = _uol(spark, [(1, d1, h(0), 1, "X", 7, 1, D("10.00"), None), (1, d1, h(0), 1, "X", 7, 1, D("10.00"), None),
                       (1, d2, h(24), 1, "X", 7, 1, D("10.00"), "refunded")])
    staged = sales.stage_increment(raw).collect()
    assert len(staged) == 2
    assert sorted(r.status for r in staged) == ["refunded", "shipped"]


def test_dimension_null_id_never_blocks_and_spellings_stay(spark):
    d1 = dt.date(2026, 1, 5)
    staged = sales.stage_increment(_uol(spark, [(1, d1, h(0), 5, "Varn", 7, 1, D("1.00"), None),
                                                (2, d1, h(1), 5, "varn ", 7, 1, D("1.00"), None)]))
    existing = spark.createDataFrame([(None, "ghost")], "city_id INT, city_name STRING")
    got = sorted((r.city_id, r.city_name) for r in sales.new_cities(staged, existing).collect())
    assert got == [(5, "Varn"), (5, "varn ")]


def test_daily_load_rerun_and_late_rows(spark, tmp_root):
    d1, d2 = dt.date(2026, 1, 5), dt.date(2026, 1, 6)
    raw = _uol(spark, [(1, d1, h(0), 1, "X", 7, 1, D("10.00"), "shipped"),
                       (2, d2, h(1), 1, "X", 8, 2, D("4.50"), "refunded"),   # day d1 arriving in file d2
                       (3, d2, h(24), 1, "X", 8, 2, D("4.50"), "refunded")])
    first = sales.daily_load(raw, d1, tmp_root).collect()
    again = sales.daily_load(raw, d1, tmp_root).collect()
    second = sales.daily_load(raw, d2, tmp_root).collect()
    assert len(first) == len(again) == 1
    assert [r.payment_amount for r in second] == [D("-4.50")]
    whole = sales.SalesWarehouse(spark, tmp_root).fact().count()
    assert whole == 2
    backfilled = sales.backfill(raw, tmp_root + "-b").count()
    assert backfilled == 2


def test_retention_classes_customers_per_week(spark):
    cal = sales.calendar(spark.createDataFrame([(h(0),), (h(24 * 8),)], "date_time TIMESTAMP_NTZ"))
    key = int(T0.strftime("%Y%m%d"))
    fact = spark.createDataFrame(
        [(key, 1, 100, 1, D("1.00"), D("10.50"), "shipped"),      # customer 100: one row -> new
         (key, 1, 200, 1, D("1.00"), D("3.00"), "shipped"),       # customer 200: two rows -> returning
         (key, 2, 200, 1, D("1.00"), D("-2.00"), "refunded")],
        "date_id INT, item_id BIGINT, customer_id BIGINT, city_id INT, quantity DECIMAL(10,2), "
        "payment_amount DECIMAL(14,2), status STRING")
    got = {r.item_id: r for r in sales.customer_retention(fact, cal).collect()}
    assert (got[1].new_customers_count, got[1].returning_customers_count, got[1].refunded_customer_count) == (1, 1, 1)
    assert (got[1].new_customers_revenue, got[1].returning_customers_revenue) == (11, 3)
    assert got[2].customers_refunded == 1 and got[2].new_customers_revenue is None
    assert got[1].period_id == "2026-W02"


# ---------------------------------------------------------------- couriers

def test_courier_tiers_use_exact_means(spark):
    rows = []
    # (courier, ratings): means 4.0, 4.5, 4.9 (exactly), 5.0 and one unrated month
    plans = {"c4": [4, 4], "c45": [4, 5], "c49": [5] * 9 + [4], "c5": [5, 5], "cn": [None]}
    i = 0
    for c, rates in plans.items():
        for r in rates:
            i += 1
            rows.append((f"o{i}", h(0), f"d{i}", c, "addr", h(1), r, 1000.0 if i % 2 else 5000.0, 100.0))
    rates = couriers.fct_order_rates(spark.createDataFrame(rows, schemas.COURIER_DELIVERIES))
    names = spark.createDataFrame([("c4", "A")], "courier_id STRING, name STRING")
    led = {r.courier_id: r for r in couriers.courier_ledger(rates, names).collect()}
    pay = {c: led[c].courier_order_sum for c in led}
    assert led["c4"].courier_name == "A" and led["c5"].courier_name is None
    # 4.0 is not below 4: 7% tier with floor 150
    assert pay["c4"] == D("150") + D("350")
    # 4.5 is not below 4.5: 8% tier with floor 175
    assert pay["c45"] == D("175") + D("400")
    # 4.9 exactly is the top tier: max(8%, 200)
    assert pay["c49"] == D("200") * 5 + D("400") * 5
    assert pay["cn"] is None
    assert led["c5"].order_processing_fee == D("1500.0000")
    assert led["c5"].courier_reward_sum == D("200") + D("400") + D("190.0000")


# ---------------------------------------------------------------- delivery

def _doc(i, coll, oid, value, ts):
    return (i, coll, oid, json.dumps(value, sort_keys=True), ts)


def _docs(spark, rows):
    return spark.createDataFrame(rows, schemas.DELIVERY_DOCS)


def _delivery_inputs(spark):
    # Made-up documents and outbox events for the test; "ghost" names an order that never exists.
    r = {"_id": "r1", "name": "Rest", "menu": [{"_id": "p1", "name": "Soup", "price": 100, "category": "Soups"}],
         "update_ts": "2026-01-01 00:00:00"}
    u = {"_id": "u1", "name": "Ann", "login": "ann", "update_ts": "2026-01-01 00:00:00"}

    def order(oid, status, user="u1"):
        return {"_id": oid, "date": "2026-01-05 10:00:00", "cost": 100, "payment": 100, "bonus_payment": 0,
                "bonus_grant": 1, "final_status": status, "restaurant": {"id": "r1"}, "user": {"id": user},
                "order_items": [{"id": "p1", "name": "Soup", "price": 100, "quantity": 1}]}
    docs = _docs(spark, [
        _doc(1, "restaurants", "r1", r, h(-100)), _doc(2, "users", "u1", u, h(-100)),
        _doc(3, "orders", "o1", order("o1", "OPEN"), h(0)), _doc(4, "orders", "o2", order("o2", "CLOSED"), h(0)),
        _doc(5, "orders", "o3", order("o3", "CLOSED", user="nobody"), h(0)),
        _doc(6, "orders", "o1", order("o1", "CLOSED"), h(2)),
        _doc(7, "orders", "o4", order("o4", "CLOSED"), h(2.0000001))])
    tx = lambda oid: json.dumps({"user_id": 1, "order_id": oid, "order_date": "2026-01-05 10:00:00",
                                 "product_payments": [{"product_id": "p1", "product_name": "Soup", "price": 100,
                                                       "quantity": 1, "product_cost": 100, "bonus_payment": 10,
                                                       "bonus_grant": 1}]})
    events = spark.createDataFrame([(1, h(0), "bonus_transaction", tx("o1")), (2, h(0), "bonus_transaction", tx("o2")),
                                    (3, h(0), "bonus_transaction", tx("ghost")), (4, h(0), "user_rank", "{}")],
                                   schemas.BONUS_EVENTS)
    return docs, events


def test_incremental_staging_equals_one_full_load(spark, tmp_root):
    docs, events = _delivery_inputs(spark)
    full = delivery.DeliveryWarehouse(spark, tmp_root + "/full")
    full.stage(docs, events)
    small = delivery.DeliveryWarehouse(spark, tmp_root + "/small")
    small.stage(docs, events, doc_batch=1, outbox_batch=1)
    small.stage(docs, events, doc_batch=1, outbox_batch=1)  # rerun changes nothing
    cols = ["collection", "object_id", "object_value", "update_ts"]
    assert sorted(full.docs.read().select(*cols).collect()) == sorted(small.docs.read().select(*cols).collect())
    assert small.docs.read().count() == 6
    assert sorted(small.outbox.read().collect()) == sorted(events.collect())
    state = {r.workflow_key: r for r in delivery.cursor_state(small.docs, small.outbox).collect()}
    assert state["outbox"].last_loaded_id == 4 and state["orders"].staged_rows == 4


def test_detail_layer_rejects_and_settlement(spark, tmp_root):
    docs, events = _delivery_inputs(spark)
    wh = delivery.DeliveryWarehouse(spark, tmp_root)
    report = {r.restaurant_id: r for r in wh.run(docs, events).collect()}
    rej = sorted((r.source, r.order_id, r.reason) for r in wh.table("dds_rejects").collect())
    assert rej == [("dim_orders", "o3", "unknown_user"), ("fct_product_sales", "ghost", "unknown_order")]
    r1 = report["r1"]
    assert r1.orders_count == 2 and r1.orders_total_sum == D("200.00000")
    assert r1.order_processing_fee == D("50.00000") and r1.restaurant_reward_sum == D("130.00000")
    products = wh.table("dm_products").first()
    assert products.active_to == dt.datetime(2099, 12, 31) and products.product_price == D("100.00")
    ts = {r.ts for r in wh.table("dm_timestamps").collect()}
    assert dt.datetime(2026, 1, 5, 10, 0) in ts and h(2).replace(microsecond=0) in ts
    ids_before = {r.user_id: r.id for r in wh.table("dm_users").collect()}
    wh.run(docs, events)  # rerun keeps ids and rows
    assert {r.user_id: r.id for r in wh.table("dm_users").collect()} == ids_before
    assert wh.settlement.read().count() == 1


# ---------------------------------------------------------------- groups

def test_group_conversion_can_exceed_one_and_is_null_without_messages(spark, tmp_root):
    log = spark.createDataFrame([
        (1, 10, None, "create", h(0)), (1, 11, 10, "add", h(1)), (1, 11, 10, "add", h(1)),
        (2, 20, None, "create", h(2)), (2, 21, None, "add", h(3)), (3, 30, None, "create", h(4))],
        schemas.GROUP_LOG)
    dialogs = spark.createDataFrame([(1, h(5), 11, None, "hi", 1), (2, h(6), 12, None, "yo", 1),
                                     (3, h(7), 13, 11, "dm", None)], schemas.GROUP_DIALOGS)
    vault = groups.GroupVault(spark, tmp_root)
    vault.load(log, dialogs)
    vault.load(log, dialogs)  # reload adds nothing
    conv = [(r.group_id, r.cnt_added_users, r.cnt_users_in_group_with_messages, r.group_conversion)
            for r in groups.group_conversion(vault).collect()]
    assert conv == [(1, 1, 2, 2.0), (2, 1, None, None)]
    report = {r.table_name: (r.row_count, r.orphan_keys) for r in vault.report().collect()}
    assert report["h_users"] == (7, 0) and report["s_auth_history"] == (5, 0)
    assert report["l_groups_dialogs"] == (2, 0)


# ---------------------------------------------------------------- geo

CITIES = [(1, "West", "0,0", "0,0", "UTC"), (2, "East", "0,0", "0,02", "Europe/Berlin"),
          (3, "Far", "10,0", "10,0", "Asia/Tokyo")]


def _geo(spark, rows):
    full = []
    for eid, kind, sender, t, lat, lon in rows:
        ev = {"message_from": sender if kind == "message" else None, "message_to": 99 if kind == "message" else None,
              "message_ts": t if kind == "message" else None, "datetime": t,
              "subscription_channel": None, "user": sender if kind != "message" else None}
        full.append((eid, ev, kind, lat, lon, t.date()))
    return (spark.createDataFrame(full, schemas.GEO_EVENTS),
            geo.cities(spark.createDataFrame(CITIES, schemas.GEO_CITIES)))


def test_nearest_city_ties_and_missing_coordinates(spark):
    events, cities = _geo(spark, [(1, "message", 5, h(0), 0.0, 0.01), (2, "message", 5, h(1), None, 0.0),
                                  (3, "message", 5, h(2), 9.9, 9.9), (3, "message", 5, h(2), 9.9, 9.9)])
    got = {r.event_id: (r.city_id, r.city) for r in geo.nearest_city(events, cities).collect()}
    assert got == {1: (1, "West"), 2: (None, None), 3: (3, "Far")}


def test_visits_split_a_b_a_within_one_day_and_home_rules(spark):
    day = dt.timedelta(days=1)
    rows = [(1, "message", 7, T0, 0.0, 0.0), (2, "message", 7, T0 + dt.timedelta(hours=1), 0.0, 0.02),
            (3, "message", 7, T0 + dt.timedelta(hours=2), 0.0, 0.0),
            (4, "message", 7, T0 + 28 * day, 10.0, 10.0),
            (5, "message", 8, T0, 0.0, 0.0), (6, "message", 8, T0 + 40 * day, 0.0, 0.0),
            (7, "message", 9, T0, 0.0, 0.0), (8, "message", 9, T0 + 27 * day, 10.0, 10.0)]
    events, cities = _geo(spark, rows)
    msgs = geo.located_messages(geo.tag_nearest_city(geo.dedupe_events(events), cities))
    v = geo.visits(msgs)
    seven = [(r.visit_no, r.city) for r in v.where("user_id = 7").orderBy("visit_no").collect()]
    assert seven == [(1, "West"), (2, "East"), (3, "West"), (4, "Far")]
    homes = {r.user_id: r.home_city for r in geo.home_city(v).collect()}
    # user 7 stayed 28 days in West (visit 3); user 8 never moved; user 9 stayed exactly 27 days
    assert homes == {7: "West"}
    path = {r.user_id: (r.travel_count, r.travel_array) for r in geo.travel_path(v).collect()}
    assert path[7] == (4, ["West", "East", "West", "Far"]) and path[8] == (1, ["West"])


def test_zone_week_across_months_gives_two_rows_with_whole_week_counts(spark):
    rows = [(1, "message", 7, dt.datetime(2026, 1, 30, 9), 0.0, 0.0),
            (2, "reaction", 8, dt.datetime(2026, 2, 1, 9), 0.0, 0.0)]
    events, cities = _geo(spark, rows)
    tagged = geo.tag_nearest_city(geo.dedupe_events(events), cities)
    act = {(r.month, r.week): r for r in geo.zone_activity(tagged).collect()}
    wk = dt.date(2026, 1, 26)
    assert set(act) == {(dt.date(2026, 1, 1), wk), (dt.date(2026, 2, 1), wk)}
    for r in act.values():
        assert (r.week_message, r.week_reaction) == (1, 1)
    assert act[(dt.date(2026, 2, 1), wk)].month_message == 0
    regs = {(r.month, r.week): (r.week_user, r.month_user)
            for r in geo.zone_registrations(geo.located_messages(tagged)).collect()}
    assert regs == {(dt.date(2026, 1, 1), wk): (1, 1)}


def test_membership_link_and_satellite_follow_a_corrected_log(spark, tmp_root):
    log = spark.createDataFrame([(1, 10, None, "create", h(0)), (1, 11, 10, "add", h(1)), (1, 12, 10, "add", h(2))],
                                schemas.GROUP_LOG)
    dialogs = spark.createDataFrame([], schemas.GROUP_DIALOGS)
    vault = groups.GroupVault(spark, tmp_root)
    vault.load(log, dialogs)
    vault.load(log.where("user_id <> 12"), dialogs)
    assert {r.user_id for r in vault.read("l_user_group_activity").collect()} == {10, 11}
    assert {r.user_id for r in vault.read("s_auth_history").collect()} == {10, 11}
    assert {r.user_id for r in vault.read("h_users").collect()} == {10, 11, 12}


def test_detail_layer_in_increments_equals_one_run(spark, tmp_root):
    docs, events = _delivery_inputs(spark)
    late = {"_id": "o5", "date": "2026-01-06 09:00:00", "cost": 100, "payment": 100, "bonus_payment": 0,
            "bonus_grant": 1, "final_status": "CLOSED", "restaurant": {"id": "r1"}, "user": {"id": "u1"},
            "order_items": [{"id": "p1", "name": "Soup", "price": 100, "quantity": 1}]}
    docs = docs.unionByName(_docs(spark, [_doc(8, "orders", "o5", late, h(30))]))
    tx = json.dumps({"user_id": 1, "order_id": "o5", "order_date": "2026-01-06 09:00:00",
                     "product_payments": [{"product_id": "p1", "product_name": "Soup", "price": 100, "quantity": 2,
                                           "product_cost": 200, "bonus_payment": 0, "bonus_grant": 2}]})
    events = events.unionByName(spark.createDataFrame([(5, h(1), "bonus_transaction", tx)], schemas.BONUS_EVENTS))
    once = delivery.DeliveryWarehouse(spark, tmp_root + "/once")
    final_once = once.run(docs, events)
    steps = delivery.DeliveryWarehouse(spark, tmp_root + "/steps")
    first = steps.run(docs.where(F.col("update_ts") < h(1)), events.where(F.col("id") <= 2))
    assert {r.order_id for r in steps.table("dds_rejects").collect()} >= {"o3"}
    steps.run(docs.where(F.col("update_ts") < h(20)), events)  # o5's fact arrives before its order
    assert "o5" in {r.order_id for r in steps.table("dds_rejects").collect()}
    final_steps = steps.run(docs, events)
    assert first.count() >= 1
    cols = lambda df: sorted(tuple(r) for r in df.collect())
    assert cols(final_steps) == cols(final_once)
    for name in ("dm_users", "dm_restaurants", "dm_products", "dm_orders", "dm_timestamps", "fct_product_sales",
                 "dds_rejects"):
        a, b = steps.table(name), once.table(name)
        keep = [c for c in a.columns if c != "id"]
        assert cols(a.select(*keep)) == cols(b.select(*keep)), name
    ids = [r.id for r in steps.table("dm_orders").collect()]
    assert len(ids) == len(set(ids))
    assert "o5" not in {r.order_id for r in steps.table("dds_rejects").collect()}
