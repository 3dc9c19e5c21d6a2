"""Session settings and the shared working folder.

Jobs that write (landing store, daily folders, raw tables, stream checkpoints)
put their files under the shared folder the cluster names in
``spark.checkpoint.dir``; every run takes a fresh sub-folder so runs never
collide and nothing machine-local is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return root.rstrip("/")


def workspace(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/freightmart/{job}/{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and the store that holds it, as Spark's own file system classes."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether something has been written at ``path``, in whatever store it names."""
    place, store = hadoop_path(spark, path)
    return store.exists(place)
