"""Jobs that maintain tables and streams: history set-up, ingest, the live
view as a stream, refreshes, the streaming producer and incremental upserts.

Each registered run works in its own folder under the shared work folder
(``spark.checkpoint.dir``): table files, checkpoints and published snapshots
all live there, and the result returned is a batch read of what the job wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.functions.times import wall_clock
from skytrace.operators.latest import latest_per_aircraft
from skytrace.operators.upsert import merge_latest
from skytrace.plans import sqltext as SQ
from skytrace.plans.messages import parsed_sql
from skytrace.schema import HISTORY_NAMES, STATE_NAMES
from skytrace.settings import DEFAULT_BOX, DEFAULT_CAP, DEFAULT_NOW, Settings, fresh_dir
from skytrace.sources import history as H
from skytrace.sources import published as P
from skytrace.sources.messages import parse_messages
from skytrace.sources.snapshots import LANDED_SCHEMA, decode_snapshots
from skytrace.sources.tables import history, spread, spread_setting
from skytrace.streaming import alerts as AL
from skytrace.streaming import ingest as I
from skytrace.streaming import live as LV
from skytrace.streaming import publish as PB
from skytrace.streaming.refresh import refresh_snapshot
from skytrace.streaming.sources import MESSAGE_TABLE_SCHEMA, message_stream, stream_table, table_options

DEFAULT_START = dt.datetime(2026, 3, 5, 0, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_CUT = dt.datetime(2026, 3, 5, 0, 0, 0)


def run_settings(spark: SparkSession, name: str, data_dir: str | None = None) -> Settings:
    """Settings of one run, rooted in a fresh folder under the work folder.

    With ``data_dir``, the message stream is the landed ``state_messages``
    table there.  Each run has a history table of its own.
    """
    root = fresh_dir(spark, name)
    return Settings(
        root=root,
        table=f"flight_states_{root.rsplit('-', 1)[-1]}",
        stream_options=table_options(spark, data_dir, "state_messages") if data_dir else {},
        source_partitions=spread_setting(spark),
    )


def _messages(
    spark: SparkSession, settings: Settings, data_dir: str, chosen: Callable[[DataFrame], DataFrame] = lambda s: s
) -> DataFrame:
    """The settings' message stream, or the landed table when they name none.

    ``chosen`` filters the stream next to its source.
    """
    if settings.stream_format == "kafka" or settings.stream_options.get("path"):
        stream = message_stream(spark, settings)
    else:
        stream = stream_table(spark, data_dir, "state_messages", MESSAGE_TABLE_SCHEMA)
    stream = chosen(stream)
    return spread(stream, settings.source_partitions) if settings.source_partitions else stream


def _source(spark: SparkSession, data_dir: str, name: str, schema, settings: Settings) -> DataFrame:
    stream = stream_table(spark, data_dir, name, schema)
    return spread(stream, settings.source_partitions) if settings.source_partitions else stream


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- history table ------------------------------------------------------------

def ensure_history_table(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Create the history database and table if missing; describe its columns.

    The table's columns follow the history rows in ``data_dir``.
    """
    settings = settings or Settings(root=spark.conf.get("spark.sql.warehouse.dir"))
    found = dict((f.name, f.dataType) for f in history(spark, data_dir).schema.fields)
    expected = dict((f.name, f.dataType) for f in H.HISTORY_SCHEMA.fields)
    if {k: found.get(k) for k in expected} != expected:
        raise ValueError("history rows do not have the history table's columns")
    H.ensure_history(spark, settings, location=settings.history_path)
    return H.history_columns(spark, settings)


ENSURE_HISTORY_TABLE_SQL = (
    "SELECT column_name, CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' "
    "WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' "
    "WHEN 'TIMESTAMP' THEN 'timestamp_ntz' END AS data_type, column_name = 'origin_country' AS is_partition "
    "FROM (DESCRIBE flight_states)"
)


# -- ingest -------------------------------------------------------------------

def run_ingest(spark: SparkSession, messages: DataFrame, settings: Settings, available_now: bool = True) -> DataFrame:
    """Set up the table if missing, then append the message stream to it; returns the table.

    An existing table is appended to where it lies.
    """
    H.ensure_history(spark, settings, location=settings.history_path)
    query = I.start_ingest(
        messages, H.table_location(spark, settings), settings.checkpoint("ingest"),
        interval=settings.checkpoint_interval, available_now=available_now,
    )
    if available_now:
        _await(query)
    return H.table_rows(spark, settings)


def ingest_state_stream(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """The landed message stream appended, exactly once, to the history table."""
    settings = settings or run_settings(spark, "ingest", data_dir)
    return run_ingest(spark, _messages(spark, settings, data_dir), settings)


def ingest_from_latest(
    spark: SparkSession, data_dir: str, start: dt.datetime = DEFAULT_START, settings: Settings | None = None
) -> DataFrame:
    """A new ingest that skips every message that arrived before it started.

    The start is saved with the job's checkpoint on its first run; a restart
    keeps it.
    """
    settings = settings or run_settings(spark, "from-latest", data_dir)
    begin = I.start_position(spark, settings.checkpoint("from-latest") + "-start", start)
    messages = _messages(spark, settings, data_dir, lambda stream: I.from_position(stream, begin))
    sink = settings.sink("from-latest")
    query = (
        parse_messages(messages, keep=["msg_seq"])
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", settings.checkpoint("from-latest"))
        .trigger(availableNow=True)
        .start()
    )
    _await(query)
    return spark.read.parquet(sink).select("msg_seq", *STATE_NAMES)


INGEST_FROM_LATEST_SQL = parsed_sql("msg_seq", "arrived_at > TIMESTAMPTZ '2026-03-05 00:00:00+00'")


def ingest_snapshots_to_history(
    spark: SparkSession, data_dir: str, settings: Settings | None = None,
    box=DEFAULT_BOX, cap: int = DEFAULT_CAP, now: int = DEFAULT_NOW,
) -> DataFrame:
    """Landed responses decoded, boxed, capped and appended to the history table.

    Each landed file is processed once across runs and restarts.
    """
    settings = settings or run_settings(spark, "snapshots-ingest")
    H.ensure_history(spark, settings, location=settings.history_path)
    landed = _source(spark, data_dir, "landed_snapshots", LANDED_SCHEMA, settings)
    rows = H.to_history(decode_snapshots(landed, now, box=box, cap=cap)).select(*HISTORY_NAMES)
    location, checkpoint = H.table_location(spark, settings), settings.checkpoint("snapshots-ingest")
    query = I.start_append(rows, location, checkpoint, available_now=True)
    _await(query)
    return H.table_rows(spark, settings)


# -- live view ----------------------------------------------------------------

def refresh_live_snapshot(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """One refresh of the published live view; returns the published rows."""
    settings = settings or run_settings(spark, "refresh")
    refresh_snapshot(spark, lambda: history(spark, data_dir), settings.live_root, settings.pull_interval)
    return P.read_current(spark, settings.live_root)


REFRESH_LIVE_SNAPSHOT_SQL = SQ.LIVE


def run_live_stream(spark: SparkSession, data_dir: str, settings: Settings) -> None:
    messages = _messages(spark, settings, data_dir)
    query = LV.start_live_view(
        messages, settings.live_root, settings.checkpoint("live"),
        interval=settings.live_interval, pull_interval=settings.pull_interval, available_now=True,
    )
    _await(query)


def stream_live_flights(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """The live view kept by a stateful stream; returns the published rows."""
    settings = settings or run_settings(spark, "live-stream", data_dir)
    run_live_stream(spark, data_dir, settings)
    return P.read_current(spark, settings.live_root)


STREAM_LIVE_FLIGHTS_SQL = SQ.flights(f"({parsed_sql('msg_seq')})", ties="")


def stream_map_updates(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Aircraft added, removed or moved at each refresh of the streamed view."""
    settings = settings or run_settings(spark, "map-updates", data_dir)
    run_live_stream(spark, data_dir, settings)
    return LV.read_updates(spark, settings.live_root)


# The registered run reads one landed file, so it runs one micro-batch (0),
# in which every aircraft of the streamed view is new.
STREAM_MAP_UPDATES_SQL = (
    f"SELECT CAST(0 AS BIGINT) AS batch_id, icao24, 'added' AS change, lat, lon FROM ({STREAM_LIVE_FLIGHTS_SQL})"
)


def stream_refresh_status(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """The status record after each trigger of the streamed view."""
    settings = settings or run_settings(spark, "status-stream", data_dir)
    run_live_stream(spark, data_dir, settings)
    return P.status_records(spark, settings.live_root).select("seq", "updated_at", "count", "pull_interval", "error")


def stream_emergency_alerts(
    spark: SparkSession, data_dir: str, quiet_seconds: int = AL.QUIET_SECONDS, settings: Settings | None = None
) -> DataFrame:
    """The history read as a stream; one row per alert of an aircraft that signals an emergency."""
    settings = settings or run_settings(spark, "alerts")
    states = stream_table(spark, data_dir, "flight_states", H.HISTORY_SCHEMA)
    root = settings.sink("alerts")
    _await(AL.start_alerts(states, root, settings.checkpoint("alerts"), quiet_seconds, available_now=True))
    return AL.read_alerts(spark, root)


_SIGNAL = "PARTITION BY icao24, squawk"
_BEST = f"row_number() OVER ({_SIGNAL}, alert ORDER BY ({SQ.POSITIONED}) DESC, {SQ.LATEST_ORDER})"

STREAM_EMERGENCY_ALERTS_SQL = (
    "WITH r AS (SELECT *, coalesce(last_contact, CAST(floor(epoch(ingest_ts)) AS BIGINT)) AS t FROM flight_states "
    "WHERE squawk IN ('7500', '7600', '7700')), "
    f"g AS (SELECT *, coalesce(t - lag(t) OVER ({_SIGNAL} ORDER BY t) <= 1800, false) AS near FROM r), "
    f"a AS (SELECT *, sum(CASE WHEN near THEN 0 ELSE 1 END) OVER ({_SIGNAL} ORDER BY t) AS alert FROM g), "
    f"b AS (SELECT *, {_BEST} AS place, min(t) OVER ({_SIGNAL}, alert) AS first_time, "
    f"max(t) OVER ({_SIGNAL}, alert) AS last_time FROM a) "
    f"SELECT icao24, squawk, first_time, last_time, CASE WHEN {SQ.POSITIONED} THEN "
    f"regexp_replace(coalesce(callsign, ''), '^{SQ.EDGE_SPACE}+|{SQ.EDGE_SPACE}+$', '', 'g') END AS callsign, "
    f"CASE WHEN {SQ.POSITIONED} THEN latitude END AS lat, CASE WHEN {SQ.POSITIONED} THEN longitude END AS lon "
    "FROM b WHERE place = 1"
)


# -- producer -----------------------------------------------------------------

def stream_publish_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings | None = None, now: int = DEFAULT_NOW
) -> DataFrame:
    """Landed responses read as a stream become keyed messages, once per file."""
    settings = settings or run_settings(spark, "publish")
    landed = _source(spark, data_dir, "landed_snapshots", LANDED_SCHEMA, settings)
    sink = settings.sink("messages")
    _await(PB.start_publish(landed, sink, settings.checkpoint("publish"), now=now, available_now=True))
    return spark.read.parquet(sink).select("snapshot_id", "pos", "key", "value")


# -- incremental latest positions -----------------------------------------------

def upsert_live_positions(
    spark: SparkSession, data_dir: str, cut: dt.datetime = DEFAULT_CUT, batch_span: dt.timedelta = dt.timedelta(days=1),
    settings: Settings | None = None,
) -> DataFrame:
    """Latest rows kept by merging newly ingested rows batch by batch.

    The table starts as the latest rows ingested before ``cut``; the rows
    from ``cut`` on are merged in consecutive ``batch_span`` slices, each
    merge written as a new version of the table.
    """
    settings = settings or run_settings(spark, "upsert")
    states = history(spark, data_dir)
    ts = F.col("ingest_ts")
    target_root = settings.sink("latest")
    version = 0
    path = f"{target_root}/version={version:06d}"
    latest_per_aircraft(states.where(ts < wall_clock(cut))).write.parquet(path)
    last = states.agg(F.max("ingest_ts")).first()[0]
    lo = cut
    while last is not None and lo <= last:
        hi = lo + batch_span
        batch = states.where((ts >= wall_clock(lo)) & (ts < wall_clock(hi)))
        merged = merge_latest(spark.read.parquet(path).select(*HISTORY_NAMES), batch)
        version += 1
        path = f"{target_root}/version={version:06d}"
        merged.write.parquet(path)
        lo = hi
    return spark.read.parquet(path).select(*HISTORY_NAMES)



UPSERT_LIVE_POSITIONS_SQL = SQ.latest("flight_states")
