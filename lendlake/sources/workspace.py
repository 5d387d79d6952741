"""Where jobs store what they write.

Jobs that store tables write below the shared folder the cluster names in
``spark.checkpoint.dir``.  Without one, a session on a single machine gets a
private folder; on a cluster, where machines don't see each other's folders,
the job stops with an error instead.
"""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, or a new local one on a single machine."""
    conf = spark.sparkContext.getConf()
    path = conf.get(_CONF, None) or spark.conf.get(_CONF, None)
    if path:
        return path.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise RuntimeError(f"set {_CONF} to a folder that all machines of the cluster share")
    path = tempfile.mkdtemp(prefix="lendlake-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, source_dir: str, job: str) -> str:
    """A stable output folder for ``job`` over ``source_dir``, so reruns overwrite."""
    tag = re.sub(r"[^A-Za-z0-9_.-]+", "_", os.path.normpath(source_dir).strip("/")) or "root"
    return f"{shared_dir(spark)}/lendlake/{tag}/{job}"
