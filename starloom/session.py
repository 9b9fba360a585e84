"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: adaptive execution (runtime broadcast and
# skew splitting), a fixed session time zone for TIMESTAMP_NTZ arithmetic,
# and dynamic partition overwrite for fact merges.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",  # a checkpoint goes when no DataFrame needs it
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "starloom", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only when none is set.

    On a cluster ``spark.checkpoint.dir`` must name shared storage (HDFS, S3,
    ...); the library reads it from the session.  Only a local-mode session
    without that setting gets a fresh folder under the system temp dir.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running starloom jobs")
        configured = tempfile.mkdtemp(prefix="starloom-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder.

    Jobs that must write tables (stage, warehouse, exports, stream state) use
    it when the caller gives no target of their own.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/starloom-{purpose}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """``df`` materialised in the shared checkpoint folder, its lineage cut.

    Reliable checkpoints survive the loss of the executors that computed
    them, unlike cached or locally checkpointed data.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
