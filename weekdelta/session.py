"""Where jobs keep the tables and reports they write.

Written outputs live under the cluster's shared checkpoint folder, read
from the session (``spark.checkpoint.dir``). Without that setting a local
session uses its warehouse folder, and a cluster session is refused, since
its machines might not see each other's files. Each input folder has
outputs of its own.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir())
    if not root and spark.sparkContext.master.startswith("local"):
        root = spark.conf.get("spark.sql.warehouse.dir")
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    return root.rstrip("/")


def output_path(spark: SparkSession, root: str, *parts: str) -> str:
    """``<checkpoint root>/weekdelta/<input folder's mark>/<parts...>`` for a job that reads ``root``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    full = folder.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(folder).toString()
    mark = hashlib.sha256(full.encode()).hexdigest()[:16]
    return "/".join([checkpoint_root(spark), "weekdelta", mark, *parts])


def cut_lineage(df):
    """Materialize ``df`` in the shared checkpoint folder and return it without its lineage.

    Used where one expensive intermediate feeds several outputs, so that it
    is computed once and a lost executor does not recompute it from the
    raw input.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession) + "/weekdelta/checkpoints")
    return df.checkpoint(eager=True)
