"""Where jobs write their intermediate and output folders.

Jobs that write (exports, logs, saved models, streaming progress) place their
folders under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``,
so every executor and a restarted driver can reach them. The folder is read
from the session and never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write need a folder shared by the cluster"
        )
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path (not yet created) under the shared root for one job run."""
    return f"{shared_root(spark)}/immolens/{label}-{uuid.uuid4().hex}"
