"""Shared storage for checkpoints, stream state and intermediate tables.

Long jobs cut their lineage with reliable checkpoints, and streaming jobs keep
their offsets and state, in the folder the session names in
``spark.checkpoint.dir``, which on a cluster is shared storage.  There is no
fallback: a folder of one machine would lose data that other machines need.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set from ``spark.checkpoint.dir`` if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"
