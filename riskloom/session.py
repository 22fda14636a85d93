"""Session settings and the shared work folder.

Jobs that write (loads, layouts, exports, streams) place their output under
the cluster's shared checkpoint folder, ``spark.checkpoint.dir``, which every
executor can reach.  A machine-local temporary folder would not survive the
loss of an executor, so the library never falls back to one: callers set the
folder where the cluster has not (tests do this).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins from
# measured sizes (broadcasting small sides, splitting skewed partitions) and
# instants are rendered in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "riskloom", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for scripts and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` where none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(fallback)
        spark.conf.set("spark.checkpoint.dir", fallback)
        root = fallback
    return root.rstrip("/")


def work_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/riskloom/{job}/{uuid.uuid4().hex}"
