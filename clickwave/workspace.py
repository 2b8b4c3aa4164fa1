"""The shared work folder: checkpoints, result tables and materialised dimensions.

Everything a job writes for itself lives under the session's
``spark.checkpoint.dir``, which on a cluster is a distributed file system
every executor can reach; a folder that only one machine sees would lose
state when an executor is replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and tables (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; streaming state and result tables need a shared folder"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{work_root(spark)}/clickwave/{job}/{uuid.uuid4().hex}"
