"""Session settings and the shared working folder of a job.

Jobs that cut lineage, keep stream checkpoints or land intermediate tables do
so under the folder the cluster names in ``spark.checkpoint.dir``: it is on
shared storage, so it survives the loss of any executor.  Only a local-mode
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "linkpulse", shuffle_partitions: int = 8,
                  driver_memory: str = "8g", **conf) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for k, v in conf.items():
        builder = builder.config(k.replace("__", "."), v)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Timestamps in results are rendered in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local-mode session without one gets a new private folder, which is then
    registered so every later job of the session uses it too.  A cluster
    session without the setting is an error: a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)  # so that DataFrame.checkpoint() writes there too
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this cluster session")
    root = tempfile.mkdtemp(prefix="linkpulse-")
    spark.conf.set(CHECKPOINT_CONF, root)
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
