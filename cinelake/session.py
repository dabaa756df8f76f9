"""Spark session defaults and the shared working folder.

Jobs that cut lineage (``DataFrame.checkpoint``) or keep state (streams, merged
tables) need a folder every executor can reach. That folder is the one the cluster
names in ``spark.checkpoint.dir``; this module only reads it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (dates of instants are UTC),
# adaptive execution (coalescing small shuffles, splitting skewed ones), RocksDB state
# for streams, removal of checkpoint files once their data is no longer referenced,
# JSON objects that repeat a key stay readable,
# and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cinelake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without the setting gets a fresh folder of its own under the
    system temporary folder; on a cluster the setting is required, because a
    machine-local folder would be lost with its executor.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        value = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def job_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/cinelake/{job_name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/cinelake/checkpoints")
