"""Session helpers: recommended settings and the shared work folder.

Jobs that write (appends, refreshes, compaction, streaming checkpoints) need a
folder every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; the library reads it from the session and never
falls back to a machine-local folder there. Only a ``local[...]`` session with
no such setting gets a fresh temporary folder, which is then also registered
as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from pluvio.sources import storage

# Keeps the state of streams on disk rather than on the heap of the executors.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Counting the keys would read each one again before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    **STATE_ON_DISK,
}


@contextmanager
def settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Session settings that hold only for what is started within the block."""
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def open_writers(spark: SparkSession):
    """Partitioned writes within the block keep a file open per partition, so that tasks need not sort their rows first."""
    return settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "256"})


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` with its rows computed now and kept on the disks of two executors, so that losing one does no harm.

    For the steps of iterative jobs. ``checkpoint()`` would create a file in shared storage for each
    task of each step, and on a local file system start a process for each of these files.
    """
    return df.localCheckpoint(storageLevel=StorageLevel.DISK_ONLY_2)


def build_session(app_name: str = "pluvio", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Returns ``spark.checkpoint.dir`` when the session has one. A local-mode
    session without it gets a new temporary folder, registered as the
    checkpoint directory so ``DataFrame.checkpoint()`` works too. Any other
    session without the setting is an error: a machine-local folder would not
    be visible to other executors.
    """
    found = _configured_checkpoint_dir(spark)
    if found:
        # DataFrame.checkpoint() uses the context's folder; align it with the
        # session's setting when only the latter is present.
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="pluvio-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    path = f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    storage.mkdirs(spark, path)
    return path
