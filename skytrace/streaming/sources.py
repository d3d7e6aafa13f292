"""Streaming reads of landed tables and keyed message streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.sources.tables import table_path

# The keyed message stream as landed: sequence, shard, key, arrival, text.
MESSAGE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("msg_seq", T.LongType(), True),
        T.StructField("shard_id", T.StringType(), True),
        T.StructField("partition_key", T.StringType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("data", T.StringType(), True),
    ]
)


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    name_glob: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """A folder of Parquet files read as a stream, each file exactly once.

    ``name_glob`` limits the stream to matching file names in the folder.
    """
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def table_options(spark: SparkSession, data_dir: str, name: str) -> dict[str, str]:
    """Source options that stream one table of ``data_dir``, a file or a folder of files.

    A stream reads folders only, so a table that is one file is picked by its
    name.  A missing table is an error, not an empty stream.
    """
    path = table_path(data_dir, name)
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(found):
        raise FileNotFoundError(path)
    if files.getFileStatus(found).isDirectory():
        return {"path": path}
    return {"path": data_dir, "pathGlobFilter": f"{name}.parquet"}


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """One landed table of ``data_dir`` (``<name>.parquet``) read as a stream."""
    options = table_options(spark, data_dir, name)
    return stream_parquet(spark, options["path"], schema, options.get("pathGlobFilter"))


def kafka_messages(spark: SparkSession, options: dict, starting: str = "latest") -> DataFrame:
    """Keyed messages from a Kafka topic in the landed-message layout.

    Needs the Kafka connector on the classpath; ``startingOffsets=latest``
    makes a new job skip what is already in the topic.
    """
    raw = spark.readStream.format("kafka").options(**options).option("startingOffsets", starting).load()
    return raw.select(
        F.col("offset").alias("msg_seq"),
        F.col("partition").cast("string").alias("shard_id"),
        F.col("key").cast("string").alias("partition_key"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("data"),
    )


def message_stream(spark: SparkSession, settings) -> DataFrame:
    """The keyed message stream named by the settings.

    ``settings.stream_format`` is ``kafka`` (options passed to the Kafka
    source, starting at the latest offsets unless ``startingOffsets`` says
    otherwise) or a file format read from ``stream_options["path"]``
    (optionally limited by ``pathGlobFilter``).
    """
    options = dict(settings.stream_options)
    if settings.stream_format == "kafka":
        return kafka_messages(spark, options, starting=options.pop("startingOffsets", "latest"))
    path = options.pop("path")
    reader = spark.readStream.schema(MESSAGE_TABLE_SCHEMA).options(**options)
    return reader.format(settings.stream_format).load(path)
