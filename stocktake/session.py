"""Session settings and shared working folders.

All jobs assume a UTC session: timestamps are rendered and bucketed in UTC.
Jobs that write intermediate or output tables put them under the folder named
by ``spark.checkpoint.dir``; on a cluster this must be shared storage, so it is
never invented there. Only a local session (tests, notebooks) gets a private
folder when the setting is missing.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "stocktake", **conf: str) -> SparkSession:
    """Create or reuse a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


JOB_CONF = {
    # Reports are defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # JSON documents with a repeated key are valid JSON; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming state that grows with the history belongs on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


_PACKAGE_PARENT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def use_utc(spark: SparkSession) -> SparkSession:
    """Apply the session settings every job relies on (UTC time zone,
    lenient JSON keys, streaming state on disk) and make the library importable by local Python
    workers."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    _share_package_path(spark)
    return spark


def _share_package_path(spark: SparkSession) -> None:
    """Python steps inside tasks unpickle functions of this package. Workers
    of a local session run on this machine, so they get the folder holding
    the package on their path, whatever their working directory. On a
    cluster the package is shipped with the application instead (an
    installed wheel or ``--py-files``)."""
    if not _is_local(spark):
        return
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if _PACKAGE_PARENT not in paths:
        env["PYTHONPATH"] = os.pathsep.join([_PACKAGE_PARENT, *paths])


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir``. When it is unset and the session is local,
    a private folder is created and registered; a cluster session without the
    setting is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    path = tempfile.mkdtemp(prefix="stocktake-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the working folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
