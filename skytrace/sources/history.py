"""The append-only history table: set-up, appends, reads and compaction.

New tables find their partitions in their folder, not in the catalog.  So a new
country shows up by itself, and compaction switches a table by one change.

The table holds the 18 state fields and ``ingest_ts``, partitioned by
``origin_country``.  Its files live at a path (Parquet); the catalog entry is
what jobs and SQL users read.  Streams append to the same folders as batch jobs
and compaction, batch by batch.  Spark's own file sink would hide all files but
its own from every reader.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.functions.times import ingest_time
from skytrace.schema import HISTORY_NAMES, HISTORY_SCHEMA, PARTITION_COLUMN, STATE_NAMES, ddl
from skytrace.settings import Settings


#: session setting that says whether the catalog holds the partitions of new tables
TRACKED = "spark.sql.hive.manageFilesourcePartitions"


def ensure_history(spark: SparkSession, settings: Settings, location: str | None = None) -> bool:
    """Create the database and the partitioned table when missing.

    An existing table is left exactly as it is.  A new one reads its partitions
    from its folder.  Returns whether the table was created by this call.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{settings.database}`")
    exists = spark.catalog.tableExists(f"{settings.database}.{settings.table}")
    if not exists:
        if location:
            _mkdirs(spark, location)
        where = f" LOCATION {_literal(location)}" if location else ""
        before = spark.conf.get(TRACKED)
        spark.conf.set(TRACKED, "false")
        try:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {settings.qualified_table} ({ddl(HISTORY_SCHEMA)}) "
                f"USING parquet PARTITIONED BY (`{PARTITION_COLUMN}`){where}"
            )
        finally:
            spark.conf.set(TRACKED, before)
    return not exists


def _literal(text: str) -> str:
    """The text as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _mkdirs(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def history_columns(spark: SparkSession, settings: Settings) -> DataFrame:
    """``column_name, data_type, is_partition`` of the history table."""
    described = spark.sql(f"DESCRIBE TABLE {settings.qualified_table}")
    columns = spark.catalog.listColumns(f"{settings.database}.{settings.table}")
    partitions = [c.name for c in columns if c.isPartition]
    return (
        described.where(~F.col("col_name").startswith("#") & (F.col("col_name") != ""))
        .select(
            F.col("col_name").alias("column_name"),
            F.col("data_type"),
            F.col("col_name").isin(partitions).alias("is_partition"),
        )
        .dropDuplicates(["column_name"])
    )


def lists_partitions(spark: SparkSession, settings: Settings) -> bool:
    """Whether the catalog holds the table's partitions, as for tables made elsewhere."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {settings.qualified_table}")
    return not described.where("col_name = 'Partition Provider' AND data_type = 'Catalog'").isEmpty()


def table_location(spark: SparkSession, settings: Settings) -> str:
    """Storage folder of the history table."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {settings.qualified_table}").where(
        F.col("col_name") == "Location"
    ).first()["data_type"]


# Columns the live view reads from the history table: the key and the
# twelve columns that rank an aircraft's rows.
LIVE_COLUMNS = [
    "icao24", "callsign", "origin_country", "time_position", "last_contact", "longitude", "latitude",
    "baro_altitude", "on_ground", "velocity", "true_track", "vertical_rate", "geo_altitude",
]


def scan_history(spark: SparkSession, settings: Settings) -> DataFrame:
    """The catalog table's current rows, only the columns the live view needs.

    The table's file listing is refreshed first, so a re-read sees countries and
    files added since the last one.
    An empty table gives an empty result.  Readers that must honour a
    streaming sink's commit log read the folder with :func:`read_history`.
    """
    return table_rows(spark, settings).select(*LIVE_COLUMNS)


def table_rows(spark: SparkSession, settings: Settings) -> DataFrame:
    """All rows of the catalog table, streamed, appended and compacted ones alike."""
    if lists_partitions(spark, settings):
        spark.sql(f"MSCK REPAIR TABLE {settings.qualified_table}")
    spark.catalog.refreshTable(f"{settings.database}.{settings.table}")
    return spark.table(f"{settings.database}.{settings.table}").select(*HISTORY_NAMES)


def to_history(states: DataFrame, now: Column | None = None) -> DataFrame:
    """The 18 state fields unchanged, then the ingestion time (no filtering)."""
    return states.select(*STATE_NAMES, ingest_time(now).alias("ingest_ts"))


def append_history(rows: DataFrame, path: str, max_records_per_file: int | None = None) -> None:
    """Append history rows to the Parquet folder, partitioned by country.

    Columns are written by name; the partition column is stored as folder
    names, so readers get it back last (see :func:`read_history`).
    """
    writer = rows.select(*HISTORY_NAMES).write.mode("append").partitionBy(PARTITION_COLUMN)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history rows at ``path`` in table column order.

    An empty country partition reads back as null.
    """
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*HISTORY_NAMES)


def _folder_bytes(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def compact_table(spark: SparkSession, settings: Settings, new_location: str) -> str:
    """Rewrite the history table's files into large files per country.

    The rows are read from the table's current location and written to
    ``new_location``: range-partitioned by ``(origin_country, ingest_ts)`` so a
    large country is spread over several tasks and a small one shares a task,
    with about ``target_file_bytes`` of input per task and a row cap per file.
    Then the table is pointed at the new folder by one change of the catalog, so
    readers see either all old files or all new ones.  The old files are left in
    place.  Rows are neither added, dropped nor de-duplicated.  If the catalog holds
    the partitions, as of tables made elsewhere, they are moved country by country.

    Stop a streaming ingest before and start it again after: it goes on from
    its checkpoint and appends to the table's new location.
    """
    old = table_location(spark, settings)
    rows = table_rows(spark, settings)
    total = _folder_bytes(spark, old)
    count = rows.count()
    parts = max(1, -(-total // settings.target_file_bytes))
    per_file = max(1, (settings.target_file_bytes * count) // max(total, 1))
    (
        rows.repartitionByRange(parts, PARTITION_COLUMN, "ingest_ts")
        .sortWithinPartitions(PARTITION_COLUMN, "ingest_ts")
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", per_file)
        .partitionBy(PARTITION_COLUMN)
        .parquet(new_location)
    )
    spark.sql(f"ALTER TABLE {settings.qualified_table} SET LOCATION {_literal(new_location)}")
    tracked = lists_partitions(spark, settings)
    for row in spark.sql(f"SHOW PARTITIONS {settings.qualified_table}").collect() if tracked else ():
        name = unquote(row.partition.partition("=")[2])
        spark.sql(
            f"ALTER TABLE {settings.qualified_table} PARTITION (`{PARTITION_COLUMN}` = {_literal(name)}) "
            f"SET LOCATION {_literal(f'{new_location}/{row.partition}')}"
        )
    spark.sql(f"REFRESH TABLE {settings.qualified_table}")
    return new_location
