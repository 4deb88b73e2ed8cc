"""Session helpers: where jobs may write, and how tables are addressed.

Jobs that materialise data (checkpoints, stored models, report folders,
streaming state) write below the shared folder named by the session's
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage,
so it is never invented there; only a local-mode session without the setting
gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting it only when it is unset.

    Order: the context's checkpoint directory, then ``spark.checkpoint.dir``.
    A local-mode session with neither gets a fresh folder; any other session
    must be configured, because a machine-local folder is invisible to the
    executors of a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(HDFS, S3, ...) that every executor can read"
            )
        configured = tempfile.mkdtemp(prefix="latentrec-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one job run.

    The folder is left in place: results returned as lazy DataFrames read
    from it after the job function has returned.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/latentrec/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` (a Parquet file or folder) inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` by name."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_source_path(path: str) -> str:
    """A path a file stream source accepts for ``path``.

    File stream sources list a folder or a glob.  A single file is addressed
    by a glob that matches exactly that file.
    """
    if os.path.isfile(path):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table below the shared checkpoint folder and read it back.

    The lineage is cut and the plan runs exactly once.  (``checkpoint()``
    would run it twice, once for its eager count and once for the write.)
    """
    path = work_dir(df.sparkSession, "materialized")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread a CPU-heavy input over the cluster's cores when its scan yields fewer tasks.

    A small table stored as one row group scans as a single task; a
    round-robin repartition then lets every core parse.  Large inputs
    already scan into many more splits than cores and are left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
