"""Published live-view snapshots with their status records.

Each refresh writes its rows to a new version folder, then appends one status
record pointing at that version, then replaces a small ``current.json``
pointer holding that record.  Readers follow the pointer, so they always see
rows and status of one and the same refresh, and a read costs one small file
however long the service has run; a version that was written but never
recorded (a crash in between) is simply never read.  A failed refresh
appends a record that keeps the previous version, time and count and carries
the error.  The appended records stay as the status history.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skytrace.schema import FLIGHT_SCHEMA

STATUS_RECORD = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("version", T.StringType(), True),
        T.StructField("updated_at", T.StringType(), True),
        T.StructField("count", T.LongType(), True),
        T.StructField("pull_interval", T.IntegerType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("base", T.StringType(), True),
    ]
)


def iso_now() -> str:
    """The current UTC time as ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00``."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")


def _status_path(root: str) -> str:
    return f"{root}/status"


def version_path(root: str, version: str) -> str:
    return f"{root}/snapshots/version={version}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _has_files(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath)


def _pointer(root: str) -> str:
    return f"{root}/current.json"


def _write_pointer(spark: SparkSession, root: str, record: dict) -> None:
    """Replace the pointer in one rename, so readers never see half of it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    tmp, fs = _fs(spark, f"{root}/_current-{uuid.uuid4().hex}.json")
    out = fs.create(tmp, True)
    out.write(bytearray(json.dumps(record).encode("utf-8")))
    out.close()
    target = jvm.org.apache.hadoop.fs.Path(_pointer(root))
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context.rename(tmp, target, options)


def _read_pointer(spark: SparkSession, root: str) -> dict | None:
    path, fs = _fs(spark, _pointer(root))
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return json.loads(reader.readLine())
    finally:
        stream.close()


def status_records(spark: SparkSession, root: str) -> DataFrame:
    """Every status record appended so far (empty before the first refresh)."""
    path = _status_path(root)
    if not _has_files(spark, path):
        return spark.createDataFrame([], STATUS_RECORD)
    return spark.read.schema(STATUS_RECORD).parquet(path)


def current_status(spark: SparkSession, root: str) -> dict | None:
    """The current status record, or None before any refresh."""
    return _read_pointer(spark, root)


def append_status(spark: SparkSession, root: str, record: dict) -> None:
    """Record a refresh: add it to the history, then move the pointer.

    A refresh that is repeated under its number replaces its own record.
    """
    record = {"base": None, **record}
    path = f"{_status_path(root)}/refresh={record['seq']:020d}"
    spark.createDataFrame([record], STATUS_RECORD).coalesce(1).write.mode("overwrite").parquet(path)
    _write_pointer(spark, root, record)


def read_served(spark: SparkSession, root: str) -> tuple[DataFrame, dict]:
    """Rows and status of one and the same refresh, from one look at the pointer."""
    status = current_status(spark, root) or {"seq": 0, "version": None, "updated_at": None, "count": 0, "error": None}
    return _rows_of(spark, root, status), status


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the snapshot the newest status record points to."""
    return _rows_of(spark, root, current_status(spark, root))


def _rows_of(spark: SparkSession, root: str, status: dict | None) -> DataFrame:
    if status is None or status["version"] is None:
        return spark.createDataFrame([], FLIGHT_SCHEMA)
    return spark.read.schema(FLIGHT_SCHEMA).parquet(version_path(root, status["version"]))


def status_view(spark: SparkSession, root: str, pull_interval: int = 30) -> DataFrame:
    """The current status: updated_at, count, pull_interval, error.

    Before any refresh: no time, count 0, no error.
    """
    status = current_status(spark, root) or {
        "seq": 0, "version": None, "updated_at": None, "count": 0, "pull_interval": pull_interval, "error": None,
        "base": None,
    }
    return spark.createDataFrame([status], STATUS_RECORD).select("updated_at", "count", "pull_interval", "error")
