"""Schemas of the records roadpulse reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The six fields of a raw sensor reading, as published by the cars.
READING = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("car_id", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("speed", T.IntegerType()),
    T.StructField("rpm", T.IntegerType()),
    T.StructField("gear", T.IntegerType()),
])

# The enrichment fields appended to a reading, in published order.
ENRICHMENT = T.StructType([
    T.StructField("driver_id", T.StringType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("color_name", T.StringType()),
    T.StructField("expected_gear", T.IntegerType()),
])

# An enriched reading (and an alert, which has the same shape).
ENRICHED = T.StructType(READING.fields + ENRICHMENT.fields)

READING_FIELDS = READING.fieldNames()
ENRICHED_FIELDS = ENRICHED.fieldNames()

# Fleet and lookup tables.
CARS = T.StructType([
    T.StructField("car_id", T.StringType()),
    T.StructField("driver_id", T.StringType()),
    T.StructField("model_id", T.IntegerType()),
    T.StructField("color_id", T.IntegerType()),
])
CAR_MODELS = T.StructType([
    T.StructField("model_id", T.IntegerType()),
    T.StructField("car_brand", T.StringType()),
    T.StructField("car_model", T.StringType()),
])
CAR_COLORS = T.StructType([
    T.StructField("color_id", T.IntegerType()),
    T.StructField("color_name", T.StringType()),
])

# Topic records as landed by a stream source (Kafka's envelope).
TOPIC_MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Records roadpulse publishes to a folder-backed topic: the source message's
# partition, offset and broker time, and the JSON payload.
PUBLISHED = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Per-window alert measures, in output order.
SUMMARY_MEASURES = T.StructType([
    T.StructField("num_of_rows", T.LongType()),
    T.StructField("num_of_black", T.LongType()),
    T.StructField("num_of_white", T.LongType()),
    T.StructField("num_of_silver", T.LongType()),
    T.StructField("maximum_speed", T.IntegerType()),
    T.StructField("maximum_gear", T.IntegerType()),
    T.StructField("maximum_rpm", T.IntegerType()),
])
MEASURES = SUMMARY_MEASURES.fieldNames()

SUMMARY = T.StructType([T.StructField("window_start", T.TimestampType())] + SUMMARY_MEASURES.fields)

# One changelog row: a window's running totals after a micro-batch.
CHANGELOG = T.StructType([T.StructField("batch_id", T.LongType()),
                          T.StructField("window_start", T.TimestampType())] + SUMMARY_MEASURES.fields)
