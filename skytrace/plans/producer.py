"""Producer jobs over landed snapshot responses.

Decode responses into typed vectors, keep those inside the watch box, cap
each response at its first 50 boxed vectors, and turn them into keyed JSON
messages; deliver them in batches; check each response's shape; tally the
producer's batch receipts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.operators import latest as L
from skytrace.functions.jsonvalues import as_array
from skytrace.functions.records import message_key
from skytrace.operators import producer as PR
from skytrace.settings import DEFAULT_BATCH, DEFAULT_BOX, DEFAULT_CAP, DEFAULT_NOW, fresh_dir, qualified
from skytrace.sources import snapshots as SN
from skytrace.sources.sinks import read_messages, write_messages
from skytrace.sources.tables import read_table, spread
from skytrace.plans import sqltext as S
from skytrace.schema import FLIGHT_NAMES, STATE_FIELDS


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "landed_snapshots"))


def decode_snapshots(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """One typed state row per accepted vector of every parsable response."""
    return SN.decode_snapshots(landed(spark, data_dir), now)


_SQL_TYPES = {"string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "boolean": "BOOLEAN"}


def _decode_sql(now: int = DEFAULT_NOW) -> str:
    cols = []
    for i, (name, dtype) in enumerate(STATE_FIELDS):
        sql_type = _SQL_TYPES[dtype.simpleString()]
        e = f"json_extract(vec, '$[{i}]')"
        cols.append(f"{S.json_value(e, sql_type, containers=False, arrays_only=name == 'sensors')} AS {name}")
    time_e = "json_extract(j, '$.time')"
    return (
        "WITH b AS (SELECT snapshot_id, CAST(body AS JSON) AS j FROM landed_snapshots "
        "WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'), "
        f"e AS (SELECT snapshot_id, CASE WHEN json_type(j, '$.time') IS NULL THEN {now} "
        f"ELSE {S.json_value(time_e, 'BIGINT')} END AS request_time, "
        "json_extract(j, '$.states') AS states FROM b), "
        "v AS (SELECT snapshot_id, request_time, i AS pos, json_extract(states, '$[' || i || ']') AS vec "
        "FROM e, range(CASE WHEN json_type(states) = 'ARRAY' THEN CAST(json_array_length(states) AS BIGINT) ELSE 0 END) t(i)) "
        "SELECT snapshot_id, CAST(pos AS INTEGER) AS pos, request_time, " + ", ".join(cols) + " FROM v "
        "WHERE json_type(vec) = 'ARRAY' AND json_array_length(vec) > 0"
    )


DECODE_SNAPSHOTS_SQL = _decode_sql()
_IN_BOX = (
    f"latitude >= {DEFAULT_BOX[0]} AND latitude <= {DEFAULT_BOX[2]} "
    f"AND longitude >= {DEFAULT_BOX[1]} AND longitude <= {DEFAULT_BOX[3]} "
    "AND NOT isnan(latitude) AND NOT isnan(longitude)"
)
BBOX_STATES_SQL = f"SELECT * FROM ({DECODE_SNAPSHOTS_SQL}) WHERE {_IN_BOX}"
CAPPED_STATES_SQL = (
    f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY pos) AS rn "
    f"FROM ({BBOX_STATES_SQL})) WHERE rn <= {DEFAULT_CAP}"
)
LIVE_FLIGHTS_FROM_SNAPSHOTS_SQL = S.flights(f"({DECODE_SNAPSHOTS_SQL})", ties="")


def bbox_states(
    spark: SparkSession, data_dir: str, box: tuple = DEFAULT_BOX, now: int = DEFAULT_NOW
) -> DataFrame:
    """Decoded vectors inside a bounding box (all four bounds must be set)."""
    return SN.decode_snapshots(landed(spark, data_dir), now, box=box)


def capped_states(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_CAP, box: tuple = DEFAULT_BOX, now: int = DEFAULT_NOW
) -> DataFrame:
    """The first ``n`` boxed vectors of each response, in feed order."""
    return SN.decode_snapshots(landed(spark, data_dir), now, box=box, cap=n)


def publish_snapshot_messages(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_CAP, box: tuple = DEFAULT_BOX, now: int = DEFAULT_NOW,
    target: str | None = None,
) -> DataFrame:
    """Keyed JSON messages of the capped, boxed vectors (missing key: ``None``).

    The messages are written to ``target`` (a fresh folder by default) and
    the written messages are returned.
    """
    decoded = SN.decode_snapshots(landed(spark, data_dir), now, box=box, cap=n)
    folder = target or fresh_dir(spark, "messages")
    write_messages(PR.to_messages(decoded, none_key=True), folder)
    return read_messages(spark, folder).select("snapshot_id", "pos", "key", "value")


def publish_all_states(
    spark: SparkSession, data_dir: str, box: tuple = (None, None, None, None), now: int = DEFAULT_NOW,
    target: str | None = None,
) -> DataFrame:
    """Older producer: every vector becomes a message; optional box, no cap."""
    decoded = SN.decode_snapshots(landed(spark, data_dir), now, box=box)
    folder = target or fresh_dir(spark, "messages-all")
    write_messages(PR.to_messages(decoded, none_key=False), folder)
    return read_messages(spark, folder).select("snapshot_id", "pos", "key", "value")


def live_flights_from_snapshots(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """The live view computed straight from every decoded vector."""
    return L.live_flights(SN.decode_snapshots(landed(spark, data_dir), now)).select(*FLIGHT_NAMES)


def quality(env: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Shape checks of each response, and the earliest identical body."""
    elements = F.col("elements")

    def vec_len(e):
        return F.size(as_array(e))

    def is_vec(e):
        return SN.is_vector(e)

    counts = env.select(
        "snapshot_id",
        "parsed",
        "has_time",
        "request_time",
        F.coalesce(F.size(elements), F.lit(0)).cast("int").alias("vectors"),
        F.coalesce(F.size(F.filter(elements, lambda e: ~is_vec(e))), F.lit(0)).cast("int").alias("rejected"),
        F.coalesce(F.size(F.filter(elements, lambda e: is_vec(e) & (vec_len(e) < 18))), F.lit(0))
        .cast("int")
        .alias("short_vectors"),
        F.coalesce(F.size(F.filter(elements, lambda e: is_vec(e) & (vec_len(e) > 18))), F.lit(0))
        .cast("int")
        .alias("long_vectors"),
    )
    # Identical bodies are found by a SHA-256 digest, so only digests and ids
    # are shuffled; the partial aggregate copes with a body landed many times.
    digests = landed_df.select("snapshot_id", F.sha2("body", 256).alias("_digest"))
    first = digests.groupBy("_digest").agg(F.min("snapshot_id").alias("_first"))
    repeats = digests.join(first, "_digest").select(
        "snapshot_id",
        F.when(F.col("_first") < F.col("snapshot_id"), F.col("_first")).alias("repeat_of"),
    )
    return counts.join(repeats, "snapshot_id")


_TIME_SQL = "json_extract(j, '$.time')"
SNAPSHOT_QUALITY_SQL = (
    "WITH b AS (SELECT snapshot_id, body, CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT' ELSE false END AS ok "
    "FROM landed_snapshots), "
    "p AS (SELECT snapshot_id, CAST(body AS JSON) AS j FROM b WHERE ok), "
    "e AS (SELECT snapshot_id, json_extract(j, '$.states[' || i || ']') AS vec FROM p, "
    "range(CASE WHEN json_type(j, '$.states') = 'ARRAY' THEN CAST(json_array_length(j, '$.states') AS BIGINT) ELSE 0 END) t(i)), "
    "c AS (SELECT snapshot_id, count(*) AS vectors, "
    "count(*) FILTER (WHERE NOT coalesce(json_type(vec) = 'ARRAY' AND json_array_length(vec) > 0, false)) AS rejected, "
    "count(*) FILTER (WHERE json_type(vec) = 'ARRAY' AND json_array_length(vec) BETWEEN 1 AND 17) AS short_vectors, "
    "count(*) FILTER (WHERE json_type(vec) = 'ARRAY' AND json_array_length(vec) > 18) AS long_vectors "
    "FROM e GROUP BY snapshot_id), "
    "t AS (SELECT snapshot_id, json_type(j, '$.time') IS NOT NULL AS has_time, "
    f"CASE WHEN json_type(j, '$.time') IS NULL THEN {DEFAULT_NOW} "
    f"ELSE {S.json_value(_TIME_SQL, 'BIGINT')} END AS request_time FROM p) "
    "SELECT b.snapshot_id, b.ok AS parsed, coalesce(t.has_time, false) AS has_time, t.request_time, "
    "CAST(coalesce(c.vectors, 0) AS INTEGER) AS vectors, CAST(coalesce(c.rejected, 0) AS INTEGER) AS rejected, "
    "CAST(coalesce(c.short_vectors, 0) AS INTEGER) AS short_vectors, CAST(coalesce(c.long_vectors, 0) AS INTEGER) AS long_vectors, "
    "(SELECT min(x.snapshot_id) FROM landed_snapshots x WHERE x.body = b.body AND x.snapshot_id < b.snapshot_id) AS repeat_of "
    "FROM b LEFT JOIN t USING (snapshot_id) LEFT JOIN c USING (snapshot_id)"
)


def snapshot_quality(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW, quarantine: str | None = None
) -> DataFrame:
    """Validate each landed response; unparsable bodies go to a quarantine folder."""
    raw = landed(spark, data_dir)
    env = SN.envelopes(raw, now, keep=["landed_at", "source_file", "body"])
    result = quality(env.drop("landed_at", "source_file", "body"), raw)
    target = quarantine or fresh_dir(spark, "quarantine-snapshots")
    env.where(~F.col("parsed")).select("snapshot_id", "landed_at", "source_file", "body").write.mode(
        "append"
    ).parquet(target)
    return result


def snapshot_batches(
    landed_df: DataFrame, batch_size: int = DEFAULT_BATCH, n: int | None = DEFAULT_CAP,
    box: tuple | None = DEFAULT_BOX, now: int = DEFAULT_NOW,
) -> DataFrame:
    """``snapshot_id, batch_no, pos, key, value``: messages with their batch.

    A response's kept vectors are numbered in feed order as they are
    exploded, so the batch number is that index divided by the batch size;
    rows of one batch come out next to each other, in order, within one
    partition, and need no regrouping shuffle.
    """
    env = SN.envelopes(landed_df, now)
    kept = SN.capped(SN.boxed(F.col("vectors"), box), n)
    batch_no = F.floor(F.col("_k") / F.lit(batch_size)).cast("int").alias("batch_no")
    rows = SN.explode_vectors(env, kept, keep=[batch_no])
    return rows.select(
        "snapshot_id", "batch_no", "pos", message_key("icao24").alias("key"), PR.message_value().alias("value")
    )


def delivered(receipts: DataFrame) -> DataFrame:
    """Run the sends once and return the stored receipts.

    The receipts are written to the shared checkpoint folder, so reading the
    result again (or losing an executor afterwards) never sends again.
    """
    return receipts.checkpoint(eager=True)


def deliver_message_batches(
    spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH, sink: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Send each response's messages in fixed-size batches; one receipt per batch."""
    folder = sink or fresh_dir(spark, "delivered")
    batches = snapshot_batches(landed(spark, data_dir), batch_size, now=now)
    sender = PR.FolderSender(qualified(spark, folder))
    return delivered(PR.deliver(batches, lambda: sender))


DELIVER_MESSAGE_BATCHES_SQL = (
    "SELECT snapshot_id, batch_no, CAST(count(*) AS INTEGER) AS attempted, CAST(NULL AS INTEGER) AS failed "
    "FROM (SELECT snapshot_id, CAST((row_number() OVER (PARTITION BY snapshot_id ORDER BY pos) - 1) "
    f"// {DEFAULT_BATCH} AS INTEGER) AS batch_no FROM ({CAPPED_STATES_SQL})) GROUP BY snapshot_id, batch_no"
)


def delivery_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer run: batches, attempted, delivered and reported counts."""
    return PR.delivery_tally(read_table(spark, data_dir, "send_receipts"))


DELIVERY_TALLY_SQL = (
    "WITH r AS (SELECT DISTINCT * FROM send_receipts) "
    "SELECT run_id, max(producer) AS producer, max(request_time) AS request_time, "
    "count(DISTINCT batch_no) AS batches, coalesce(sum(attempted), 0) AS attempted, "
    "coalesce(sum(attempted - coalesce(failed, 0)), 0) AS delivered, "
    "CASE WHEN max(producer) = 'bulk' THEN coalesce(sum(attempted), 0) "
    "ELSE coalesce(sum(attempted - coalesce(failed, 0)), 0) END AS reported "
    "FROM r GROUP BY run_id"
)
