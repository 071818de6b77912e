"""Session construction and shared-folder helpers.

Jobs that must write intermediate or result tables (compaction, merges,
streaming sinks and their checkpoints) place them under the session's
checkpoint folder, ``spark.checkpoint.dir``. On a cluster that folder is the
shared location the cluster names; it is read from the session and never
replaced by a machine-local path.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the library relies on: adaptive execution for runtime re-planning
# (coalescing, skew splitting, broadcast conversion after a measured shuffle),
# a fixed session zone so no date arithmetic depends on the machine, and the
# RocksDB state store so streaming state can grow beyond executor heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "isobar", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings in ``RECOMMENDED_CONF``.

    ``master`` is left to ``spark-submit`` when not given. Size
    ``shuffle_partitions`` so one shuffle partition stays well inside
    executor memory at the data size at hand (AQE coalesces small ones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Raises when the session names none: a job that writes intermediate data
    must not invent a machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(or call sparkContext.setCheckpointDir) before running jobs "
            "that write intermediate tables")
    return root.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Folder for tables a job writes: the checkpoint folder when the session
    names one, else the session's warehouse folder (where managed tables live).

    On a cluster, a warehouse on a machine's own disk is refused: other machines
    would not find what is written there.
    """
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if warehouse.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise
        return warehouse


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under ``work_root`` for one run."""
    return f"{work_root(spark)}/isobar-{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder path like ``new_work_dir``'s; what the block wrote there is deleted after it."""
    folder = new_work_dir(spark, name)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
