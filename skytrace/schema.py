"""Schemas of every table and record the library reads or writes.

The state vector layout is declared once here; message, history, snapshot and
display schemas are all derived from it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 positional fields of an aircraft state vector, in feed order.
STATE_FIELDS: list[tuple[str, T.DataType]] = [
    ("icao24", T.StringType()),
    ("callsign", T.StringType()),
    ("origin_country", T.StringType()),
    ("time_position", T.LongType()),
    ("last_contact", T.LongType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("baro_altitude", T.DoubleType()),
    ("on_ground", T.BooleanType()),
    ("velocity", T.DoubleType()),
    ("true_track", T.DoubleType()),
    ("vertical_rate", T.DoubleType()),
    ("sensors", T.StringType()),
    ("geo_altitude", T.DoubleType()),
    ("squawk", T.StringType()),
    ("spi", T.BooleanType()),
    ("position_source", T.IntegerType()),
    ("category", T.IntegerType()),
]
STATE_NAMES: list[str] = [n for n, _ in STATE_FIELDS]

STATE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STATE_FIELDS])

# History table: the state fields plus the UTC ingestion wall clock.
HISTORY_SCHEMA = T.StructType(
    STATE_SCHEMA.fields + [T.StructField("ingest_ts", T.TimestampNTZType(), True)]
)
HISTORY_NAMES: list[str] = [f.name for f in HISTORY_SCHEMA.fields]
PARTITION_COLUMN = "origin_country"

# Stream message: the state fields plus the snapshot's request time.
MESSAGE_SCHEMA = T.StructType(
    STATE_SCHEMA.fields + [T.StructField("request_time", T.LongType(), True)]
)

# Decoded snapshot vector: its position in the response, the response time,
# then the state fields.
DECODED_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType(), True),
        T.StructField("pos", T.IntegerType(), True),
        T.StructField("request_time", T.LongType(), True),
    ]
    + STATE_SCHEMA.fields
)
DECODED_NAMES: list[str] = [f.name for f in DECODED_SCHEMA.fields]

# Display record of one aircraft in the live view.
FLIGHT_FIELDS: list[tuple[str, T.DataType]] = [
    ("icao24", T.StringType()),
    ("callsign", T.StringType()),
    ("origin_country", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("altitude", T.DoubleType()),
    ("geo_altitude", T.DoubleType()),
    ("velocity", T.DoubleType()),
    ("heading", T.DoubleType()),
    ("vertical_rate", T.DoubleType()),
    ("on_ground", T.BooleanType()),
    ("time_position", T.LongType()),
]
FLIGHT_NAMES: list[str] = [n for n, _ in FLIGHT_FIELDS]
FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_FIELDS])

# Status record published with every live-view snapshot.
STATUS_SCHEMA = T.StructType(
    [
        T.StructField("updated_at", T.StringType(), True),
        T.StructField("count", T.LongType(), True),
        T.StructField("pull_interval", T.IntegerType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

# Landed snapshot envelope as one JSON document per response.  Values are
# kept as VARIANT so each one's JSON type can be checked before it is typed,
# and a missing ``time`` (null) stays distinct from ``"time": null``.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("time", T.VariantType(), True),
        T.StructField("states", T.ArrayType(T.VariantType()), True),
    ]
)


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL text."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
