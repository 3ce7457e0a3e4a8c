"""Canonical schemas shared by the jobs."""

from pyspark.sql import types as T

POSITION = ["stream", "partition", "offset"]

ENVELOPE = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])

POINT_COLUMNS = ["measurement", "time", "tags", "fields", "flags"]

POINT = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("measurement", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    T.StructField("fields", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("flags", T.MapType(T.StringType(), T.BooleanType())),
])

REJECT = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("payload", T.BinaryType()),
])

# Fixed nine-field record of a device-tag event.
TAG_RECORD_FIELDS = [
    ("tagName", "text"), ("deviceName", "text"), ("deviceID", "text"), ("registerId", "text"),
    ("value", "long"), ("success", "bool"), ("timestamp", "long"),
    ("datatype", "text"), ("description", "text"),
]

TAG_ROW_COLUMNS = ["time", "tagname", "devicename", "deviceid", "value", "success"]

TIME_SERIES_ROW_COLUMNS = ["time", "remote_addr", "value", "metric_id", "rack_label", "context_id", "id"]

TAG_ROW = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("tagname", T.StringType()),
    T.StructField("devicename", T.StringType()),
    T.StructField("deviceid", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("success", T.BooleanType()),
])
