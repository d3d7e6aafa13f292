"""Landed snapshot responses: read, validate and decode into state vectors.

A response is ``{"time": epoch, "states": [vector, ...]}`` where every vector
is a positional JSON array in state-field order.  Decoding keeps each
response's vectors together in one array column (with their 0-based
positions) for as long as possible: the box filter and the per-response cap
are array operations on that one row, so they need no shuffle and no window,
and only then is the array exploded into one row per vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.functions.jsonvalues import as_array, json_double, json_long, json_parts, parse_with_schema, typed_value
from skytrace.operators.view import within_box
from skytrace.schema import DECODED_NAMES, ENVELOPE_SCHEMA, STATE_FIELDS, STATE_NAMES
from skytrace.settings import DEFAULT_NOW

# Schema of the landed-response table: one row per landed file.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)


def read_landed_files(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Landed response files, one row per file with its whole text as ``body``.

    ``snapshot_id`` is a stable 64-bit hash of the file path, ``landed_at`` the
    file's modification time.
    """
    reader = spark.readStream if streaming else spark.read
    raw = reader.format("text").option("wholetext", "true").load(path)
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("snapshot_id"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("value").alias("body"),
    )


def is_vector(v: Column) -> Column:
    """A states element is a vector when it is a non-empty JSON array."""
    return F.coalesce(F.size(as_array(v)) > 0, F.lit(False))


def envelopes(landed: DataFrame, now: int = DEFAULT_NOW, keep: list[str] | None = None) -> DataFrame:
    """Validate each response and collect its accepted vectors in an array.

    ``keep`` carries further columns of the landed rows along (such as the
    body, for quarantining unparsable responses without a second read).

    Columns: ``snapshot_id``, ``parsed``, ``has_time``, ``request_time``,
    ``elements`` (raw array of the ``states`` elements, null when ``states``
    is missing or not an array) and ``vectors`` (accepted vectors in feed
    order, each as ``pos`` and its JSON ``items``).
    """
    env, ok = parse_with_schema(F.col("body"), ENVELOPE_SCHEMA)
    time_v = env["time"]
    request_time = (
        F.when(~ok, F.lit(None).cast("bigint"))
        .when(time_v.isNull(), F.lit(now).cast("bigint"))
        .otherwise(json_long(time_v))
    )
    elements = F.when(ok, env["states"])
    indexed = F.transform(elements, lambda x, i: F.struct(i.cast("int").alias("pos"), as_array(x).alias("items")))
    vectors = F.filter(indexed, lambda e: F.coalesce(F.size(e["items"]) > 0, F.lit(False)))
    return landed.select(
        "snapshot_id",
        *(keep or []),
        ok.alias("parsed"),
        (ok & time_v.isNotNull()).alias("has_time"),
        request_time.alias("request_time"),
        elements.alias("elements"),
        vectors.alias("vectors"),
    )


def boxed(vectors: Column, box: tuple | None) -> Column:
    """Keep vectors inside the box; no box (or any null bound) keeps all."""
    if box is None or any(b is None for b in box):
        return vectors
    lamin, lomin, lamax, lomax = box
    lat = STATE_NAMES.index("latitude")
    lon = STATE_NAMES.index("longitude")
    return F.filter(
        vectors,
        lambda e: within_box(
            json_double(F.get(e["items"], lat)), json_double(F.get(e["items"], lon)), lamin, lomin, lamax, lomax
        ),
    )


def capped(vectors: Column, n: int | None) -> Column:
    """The first ``n`` vectors in feed order (all when ``n`` is None)."""
    if n is None:
        return vectors
    return F.slice(vectors, 1, n)


def explode_vectors(env: DataFrame, vectors: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """One typed row per vector: snapshot_id, pos, request_time, 18 fields.

    ``keep`` adds further per-vector columns computed from ``_v`` (the
    vector struct) or ``_k`` (its index among the kept vectors).  Each
    position's value and JSON text are computed once, then typed.
    """
    vec = F.col("vectors") if vectors is None else vectors
    rows = env.select("snapshot_id", "request_time", F.posexplode(vec).alias("_k", "_v"))
    parts = []
    for i, (name, _) in enumerate(STATE_FIELDS):
        parts += json_parts(F.get(F.col("_v.items"), i), name)
    extra = keep or []
    staged = rows.select("snapshot_id", F.col("_v.pos").alias("pos"), "request_time", "_k", *parts)
    typed = [
        typed_value(name, dtype, containers_as_text=False, arrays_only=name == "sensors").cast(dtype).alias(name)
        for name, dtype in STATE_FIELDS
    ]
    return staged.select(*DECODED_NAMES[:3], "_k", *typed).select(*DECODED_NAMES, *extra)


def decode_snapshots(
    landed: DataFrame, now: int = DEFAULT_NOW, box: tuple | None = None, cap: int | None = None
) -> DataFrame:
    """Typed state rows of every accepted vector, optionally boxed and capped.

    The box comes before the cap, so the cap counts only vectors inside it.
    """
    env = envelopes(landed, now)
    return explode_vectors(env, capped(boxed(F.col("vectors"), box), cap))
