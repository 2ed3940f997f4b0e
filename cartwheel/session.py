"""Session and working-folder helpers.

Jobs that write (score tables, models, reloaded tables, stream state) put
their files under the shared folder the cluster names in
``spark.checkpoint.dir``. When a session has no such folder (a local test
session), one is created under the system temporary folder; on a cluster the
setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "cartwheel", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is unset.

    An unset folder is only filled in for local sessions; a cluster session
    without ``spark.checkpoint.dir`` is refused, since a machine-local folder
    would not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="cartwheel-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "cartwheel", f"{job}-{uuid.uuid4().hex[:12]}")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used for small results that several branches of a plan must see
    identically, such as approximate quantile cut points, which could come
    out differently if recomputed after an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
