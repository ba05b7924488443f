"""Record layouts shared by every job.

A ride is declared once here; its wire form (JSON with epoch-millisecond
times), its Avro form and its table form are all derived from this list.
"""

from __future__ import annotations

import json

from pyspark.sql import types as T

# The ten ride fields, in the order producers write them.
RIDE_FIELDS: list[tuple[str, T.DataType]] = [
    ("ride_id", T.StringType()),
    ("city", T.StringType()),
    ("ride_type", T.StringType()),
    ("start_time", T.TimestampType()),
    ("end_time", T.TimestampType()),
    ("duration_minutes", T.IntegerType()),
    ("distance_miles", T.FloatType()),
    ("fare_usd", T.FloatType()),
    ("driver_id", T.StringType()),
    ("rider_id", T.StringType()),
]
RIDE_COLUMNS: list[str] = [name for name, _ in RIDE_FIELDS]
TIME_FIELDS = ("start_time", "end_time")
TEXT_FIELDS = ("ride_id", "city", "ride_type", "driver_id", "rider_id")

RIDE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RIDE_FIELDS])

# Payload layout on the topic: times travel as epoch milliseconds.
RIDE_WIRE_SCHEMA = T.StructType(
    [T.StructField(n, T.LongType() if n in TIME_FIELDS else t, True) for n, t in RIDE_FIELDS]
)

# Columns the raw rides table carries besides the ride itself.
BRONZE_EXTRA_FIELDS: list[tuple[str, T.DataType]] = [
    ("tip_usd", T.FloatType()),
    ("batch_id", T.LongType()),
    ("ingestion_time", T.TimestampType()),
]
BRONZE_COLUMNS: list[str] = RIDE_COLUMNS + [n for n, _ in BRONZE_EXTRA_FIELDS]

HEADER_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)

# The message envelope a topic source hands out, in Kafka's column order.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("headers", HEADER_TYPE),
    ]
)
ENVELOPE_COLUMNS: list[str] = [f.name for f in ENVELOPE_SCHEMA.fields]

DEAD_LETTER_SCHEMA = T.StructType(ENVELOPE_SCHEMA.fields + [T.StructField("error", T.StringType())])
MALFORMED_ERROR = "Malformed record"

# Lifecycle event payload: {"event_id", "event_datetime", "event_type"}.
LIFECYCLE_WIRE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.IntegerType()),
        T.StructField("event_datetime", T.StringType()),
        T.StructField("event_type", T.StringType()),
    ]
)
LIFECYCLE_DATETIME_LAYOUT = "yyyy-MM-dd-HH-mm-ss"


def avro_ride_schema(times_as_timestamp: bool = True) -> dict:
    """The ride as an Avro record; every field is required.

    With ``times_as_timestamp`` the two times carry the ``timestamp-millis``
    logical type, otherwise they are plain longs. Both encode identically.
    """
    avro_types = {
        T.StringType(): "string",
        T.IntegerType(): "int",
        T.LongType(): "long",
        T.FloatType(): "float",
    }
    fields = []
    for name, dtype in RIDE_FIELDS:
        if name in TIME_FIELDS:
            ftype = {"type": "long", "logicalType": "timestamp-millis"} if times_as_timestamp else "long"
        else:
            ftype = avro_types[dtype]
        fields.append({"name": name, "type": ftype})
    return {"type": "record", "name": "Ride", "fields": fields}


def avro_ride_schema_json(times_as_timestamp: bool = True) -> str:
    return json.dumps(avro_ride_schema(times_as_timestamp))
