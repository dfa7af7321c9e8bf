"""Session settings and shared storage locations.

Jobs that write intermediate or published tables put them under the folder
named by ``spark.checkpoint.dir``, which on a cluster must be shared storage.
Only a local session without that setting gets a fresh scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "quotelake") -> SparkSession:
    """Create a session with the settings the library is tuned for.

    Without ``shuffle_partitions`` the cluster's own setting holds.
    """
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    A local session without one gets its own scratch folder; a cluster session
    without one is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running write jobs")
    folder = tempfile.mkdtemp(prefix="quotelake-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
