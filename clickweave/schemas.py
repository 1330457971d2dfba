"""Schemas and column lists shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of the JSON event payload, in payload order. All are text on the wire.
EVENT_TEXT_FIELDS = [
    "event_id",
    "user_id",
    "session_id",
    "event_type",
    "page_url",
    "referrer",
    "user_agent",
    "ip_address",
    "timestamp",
]

ATTRIBUTES_SCHEMA = T.StructType(
    [
        T.StructField("item_category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("search_query", T.StringType()),
    ]
)

EVENT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in EVENT_TEXT_FIELDS]
    + [T.StructField("attributes", ATTRIBUTES_SCHEMA)]
)

# Parsed event fields after the attributes object is flattened.
PARSED_FIELDS = EVENT_TEXT_FIELDS + ["item_category", "price", "search_query"]

# Schema of a topic record as a Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Compression of the stored event tables: ids are random text, which Spark's default hardly shrinks.
STORED_COMPRESSION = "zstd"

USER_COLUMNS = [
    "user_id",
    "username",
    "email",
    "country",
    "city",
    "device_type",
    "signup_timestamp",
    "is_premium",
]

USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("signup_timestamp", T.TimestampType()),
        T.StructField("is_premium", T.BooleanType()),
    ]
)

# User attributes an event gains from the dimension.
USER_ATTRIBUTES = ["username", "email", "country", "city", "device_type", "is_premium"]

# The 18 columns of an enriched event, in storage order.
ENRICHED_COLUMNS = [
    "event_id",
    "user_id",
    "username",
    "email",
    "country",
    "city",
    "device_type",
    "is_premium",
    "session_id",
    "event_type",
    "page_url",
    "referrer",
    "ip_address",
    "event_time",
    "item_category",
    "price",
    "search_query",
    "processed_at",
]

# Columns the serving table declares NOT NULL, in the order a reject reason is chosen.
SERVING_REQUIRED = [
    "event_id",
    "user_id",
    "session_id",
    "event_type",
    "page_url",
    "ip_address",
    "event_time",
    "processed_at",
]

# Serving sort key: time ranges read few files.
SERVING_SORT_KEY = ["event_time", "event_type", "user_id"]

# Lakehouse partition columns.
LAKEHOUSE_PARTITIONS = ["event_date", "event_type"]

LAKEHOUSE_COLUMNS = ENRICHED_COLUMNS + ["event_date"]

# Event types the shop emits, in funnel-friendly order.
KNOWN_EVENT_TYPES = ["page_view", "click", "search", "add_to_cart", "checkout"]

DEFAULT_FUNNEL = ["page_view", "add_to_cart", "checkout"]

METRIC_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)
