"""Where jobs keep the tables and checkpoints they write.

Jobs write into the shared folder that the cluster names in
``spark.checkpoint.dir``.  Each run takes a fresh sub-folder, so reruns never
overwrite each other and nothing has to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    ``spark.checkpoint.dir`` wins; a checkpoint folder set on the
    SparkContext is used when the setting is absent.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs need a shared folder for the "
            "tables and checkpoints they write"
        )
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder and return it."""
    root = shared_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/ledgerloom/{job}/run-{uuid.uuid4().hex[:12]}"
