"""Declared schemas of the event tables, topic records and result tables.

Schemas are fixed and never inferred; every column is nullable because the
event sources promise nothing.
"""

from pyspark.sql import types as T

IMPRESSIONS = T.StructType([
    T.StructField("impression_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("campaign_id", T.StringType()),
    T.StructField("ad_id", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("browser", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("cost", T.DoubleType()),
])

CLICKS = T.StructType([
    T.StructField("click_id", T.StringType()),
    T.StructField("impression_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
])

# Records as a topic reader returns them.
MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

CTR_BY_CAMPAIGN = T.StructType([
    T.StructField("campaign_id", T.StringType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("ctr", T.DoubleType()),
])

ENGAGEMENT_BY_DEVICE = T.StructType([
    T.StructField("device_type", T.StringType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
])

# Stored result tables, by name, with the dimension column of each.
RESULT_TABLES = {
    "stored_ctr_by_campaign": (CTR_BY_CAMPAIGN, "campaign_id"),
    "stored_engagement_by_device": (ENGAGEMENT_BY_DEVICE, "device_type"),
}

TABLES = {
    "ad_impressions": IMPRESSIONS,
    "ad_clicks": CLICKS,
    "impression_messages": MESSAGES,
    "click_messages": MESSAGES,
    "stored_ctr_by_campaign": CTR_BY_CAMPAIGN,
    "stored_engagement_by_device": ENGAGEMENT_BY_DEVICE,
}

# Known JSON fields of each topic and their declared JSON type:
# "string", "integer" (fits 64 bits) or "number".
IMPRESSION_FIELDS = {
    "impression_id": "string",
    "user_id": "string",
    "campaign_id": "string",
    "ad_id": "string",
    "device_type": "string",
    "browser": "string",
    "event_timestamp": "integer",
    "cost": "number",
}

CLICK_FIELDS = {
    "click_id": "string",
    "impression_id": "string",
    "user_id": "string",
    "event_timestamp": "integer",
}
