"""Where jobs keep the tables they write.

Jobs that write and read back a table need a folder that every executor can reach. They use
the cluster's shared checkpoint folder, ``spark.checkpoint.dir``. Only a local session with no
such setting gets a fresh temporary folder, which is then also set as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints of this session."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not jdir.isDefined():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if jdir.isDefined():
        return jdir.get().rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="storeprep-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/storeprep/{name}/{uuid.uuid4().hex}"
