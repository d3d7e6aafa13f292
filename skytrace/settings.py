"""One settings object for every job, plus session helpers.

Every stage (producer, ingest, live view) takes its stream, table and
checkpoint names from the same :class:`Settings`, so the stages connect.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# Default watch box of the producer: latitude 36-38, longitude 126-128.5.
DEFAULT_BOX = (36.0, 126.0, 38.0, 128.5)
# Vectors the producer keeps from each snapshot response.
DEFAULT_CAP = 50
# Records per send call of the producer, and of the older bulk producer.
DEFAULT_BATCH = 3
BULK_BATCH = 500
# Clock used for a snapshot whose response carries no time key (epoch seconds).
DEFAULT_NOW = 1773014400


@dataclass(frozen=True)
class Settings:
    """Names and intervals shared by the producer, ingest and live-view jobs."""

    database: str = "flight_db"
    table: str = "flight_states"
    stream_format: str = "parquet"
    stream_options: dict = field(default_factory=dict)
    checkpoint_interval: str = "60 seconds"
    live_interval: str = "30 seconds"
    pull_interval: int = 30
    target_file_bytes: int = 128 * 1024 * 1024
    root: str | None = None
    # Spread each micro-batch over this many tasks before parsing, for
    # sources with fewer partitions than cores (None: keep the source's).
    source_partitions: int | None = None

    @property
    def qualified_table(self) -> str:
        return f"`{self.database}`.`{self.table}`"

    def _under_root(self, name: str) -> str:
        if not self.root:
            raise ValueError("Settings.root must name the deployment's shared folder")
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def history_path(self) -> str:
        """Folder of the history table's files."""
        return self._under_root(f"tables/{self.database}/{self.table}")

    @property
    def live_root(self) -> str:
        """Folder of published live-view snapshots and status records."""
        return self._under_root("live")

    def checkpoint(self, job: str) -> str:
        """Checkpoint folder of one streaming job."""
        return self._under_root(f"checkpoints/{job}")

    def sink(self, name: str) -> str:
        """Output folder of a named stream."""
        return self._under_root(f"streams/{name}")


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, streaming state and written tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local-mode session without that setting gets a fresh private folder, which
    is then registered as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster"
        )
    root = tempfile.mkdtemp(prefix="skytrace-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def qualified(spark: SparkSession, path: str) -> str:
    """The path with the scheme that Spark would give it, for code outside of Spark."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(found).toString()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared work folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Operators that run Python on executors (``mapInPandas`` senders) call this
    first.  The package is zipped once per Spark context and added with
    ``addPyFile``; when it is already importable there (installed, or sent
    with ``--py-files``) this only costs one small file.
    """
    import shutil

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="skytrace-code-")
    archive = shutil.make_archive(
        os.path.join(staging, "skytrace"), "zip", os.path.dirname(package_dir), "skytrace"
    )
    sc.addPyFile(archive)
    _SHIPPED.add(key)
