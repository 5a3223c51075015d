"""Declared schemas of the raw tables the loads receive.

Schemas are Spark DDL strings, accepted by readers and ``from_json``. Jobs
read with them instead of inferring them, so a file with a
missing optional column (for example old sales files without ``status``)
reads as NULL rather than changing the table's shape.
"""



GEO_EVENTS = (
    "event_id BIGINT, "
    "event STRUCT<message_from: BIGINT, message_to: BIGINT, message_ts: TIMESTAMP_NTZ, "
    "datetime: TIMESTAMP_NTZ, subscription_channel: BIGINT, user: BIGINT>, "
    "event_type STRING, lat DOUBLE, lon DOUBLE, date DATE")

# City centres keep their coordinates as text with a decimal comma.
GEO_CITIES = ("id INT, city STRING, lat STRING, lng STRING, timezone STRING")

SHIPPING_LOG = (
    "id BIGINT, shippingid BIGINT, saleid BIGINT, orderid BIGINT, clientid BIGINT, "
    "payment_amount DECIMAL(14,2), state_datetime TIMESTAMP_NTZ, productid BIGINT, "
    "description STRING, vendorid BIGINT, namecategory STRING, base_country STRING, "
    "status STRING, state STRING, shipping_plan_datetime TIMESTAMP_NTZ, "
    "hours_to_plan_shipping DECIMAL(14,2), shipping_transfer_description STRING, "
    "shipping_transfer_rate DECIMAL(14,3), shipping_country STRING, "
    "shipping_country_base_rate DECIMAL(14,3), vendor_agreement_description STRING")

USER_ORDER_LOG = (
    "id BIGINT, increment_date DATE, date_time TIMESTAMP_NTZ, city_id INT, city_name STRING, "
    "customer_id BIGINT, first_name STRING, last_name STRING, item_id BIGINT, item_name STRING, "
    "quantity DECIMAL(10,2), payment_amount DECIMAL(14,2), status STRING")

DELIVERY_DOCS = (
    "id BIGINT, collection STRING, object_id STRING, object_value STRING, update_ts TIMESTAMP_NTZ")

BONUS_EVENTS = (
    "id BIGINT, event_ts TIMESTAMP_NTZ, event_type STRING, event_value STRING")

COURIERS = ("_id STRING, name STRING")

COURIER_DELIVERIES = (
    "order_id STRING, order_ts TIMESTAMP_NTZ, delivery_id STRING, courier_id STRING, "
    "address STRING, delivery_ts TIMESTAMP_NTZ, rate INT, sum DOUBLE, tip_sum DOUBLE")

GROUP_LOG = (
    "group_id BIGINT, user_id BIGINT, user_id_from BIGINT, event STRING, datetime TIMESTAMP_NTZ")

GROUP_DIALOGS = (
    "message_id BIGINT, message_ts TIMESTAMP_NTZ, message_from BIGINT, message_to BIGINT, "
    "message STRING, message_group BIGINT")

PROMO_SUBSCRIBERS = ("id BIGINT, client_id STRING, restaurant_id STRING")

TOPIC_MESSAGES = (
    "topic STRING, partition INT, offset BIGINT, key STRING, value STRING, timestamp TIMESTAMP_NTZ")

BONUS_RANKS = (
    "id BIGINT, name STRING, bonus_percent DECIMAL(19,5), min_payment_threshold DECIMAL(19,5)")

BONUS_USERS = ("id BIGINT, order_user_id STRING")

CUSTOMER = (
    "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING")

ORDERS = (
    "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
    "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING")

TABLES = {
    "geo_events": GEO_EVENTS,
    "geo_cities": GEO_CITIES,
    "shipping_log": SHIPPING_LOG,
    "user_order_log": USER_ORDER_LOG,
    "delivery_docs": DELIVERY_DOCS,
    "bonus_events": BONUS_EVENTS,
    "couriers": COURIERS,
    "courier_deliveries": COURIER_DELIVERIES,
    "group_log": GROUP_LOG,
    "group_dialogs": GROUP_DIALOGS,
    "promo_subscribers": PROMO_SUBSCRIBERS,
    "topic_messages": TOPIC_MESSAGES,
    "bonus_ranks": BONUS_RANKS,
    "bonus_users": BONUS_USERS,
    "customer": CUSTOMER,
    "orders": ORDERS,
}

# JSON documents carried as text inside the raw tables.
USER_DOC = ("_id STRING, name STRING, login STRING, update_ts STRING")

RESTAURANT_DOC = (
    "_id STRING, name STRING, update_ts STRING, "
    "menu ARRAY<STRUCT<_id: STRING, name: STRING, price: DECIMAL(19,5), category: STRING>>")

ORDER_DOC = (
    "_id STRING, date STRING, cost DECIMAL(19,5), payment DECIMAL(19,5), "
    "bonus_payment DECIMAL(19,5), bonus_grant DECIMAL(19,5), final_status STRING, "
    "restaurant STRUCT<id: STRING>, user STRUCT<id: STRING>, update_ts STRING")

BONUS_TRANSACTION = (
    "user_id BIGINT, order_id STRING, order_date STRING, "
    "product_payments ARRAY<STRUCT<product_id: STRING, product_name: STRING, "
    "price: DECIMAL(19,5), quantity: INT, product_cost: DECIMAL(19,5), "
    "bonus_payment: DECIMAL(19,5), bonus_grant: DECIMAL(19,5)>>")

PROMO_CAMPAIGN = (
    "restaurant_id STRING, adv_campaign_id STRING, adv_campaign_content STRING, "
    "adv_campaign_owner STRING, adv_campaign_owner_contact STRING, "
    "adv_campaign_datetime_start BIGINT, adv_campaign_datetime_end BIGINT, datetime_created BIGINT")

ORDER_MESSAGE = (
    "object_id BIGINT, object_type STRING, sent_dttm STRING, "
    "payload STRUCT<date: STRING, cost: STRING, payment: STRING, final_status: STRING, "
    "user: STRUCT<id: STRING>, restaurant: STRUCT<id: STRING>, "
    "order_items: ARRAY<STRUCT<id: STRING, price: DECIMAL(19,5), quantity: INT>>>")
