"""Incremental, restart-safe loading of line tables into typed tables.

A target folder holds three tables, each partitioned by ``run``:

* ``accepted/`` the typed rows of valid lines,
* ``rejected/`` invalid lines verbatim with their position,
* ``manifest/`` one row per source file a run loaded.

A run loads only files absent from the manifest, writes their accepted and
rejected rows under a fresh run id, and last its manifest rows, all at once.
Readers keep only runs present in the manifest, so a run that stopped
midway is invisible and its files are loaded again by the next run: every
file lands exactly once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.sources.model_store import path_exists, write_once


def _committed(spark, target: str, table: str) -> DataFrame | None:
    if not path_exists(spark, f"{target}/manifest"):
        return None
    runs = spark.read.parquet(f"{target}/manifest").select("run").distinct()
    if not path_exists(spark, f"{target}/{table}"):
        return None
    return spark.read.parquet(f"{target}/{table}").join(runs, "run", "left_semi")


def loaded_files(spark, target: str) -> DataFrame | None:
    """File names already committed to ``target`` (None before the first run)."""
    if not path_exists(spark, f"{target}/manifest"):
        return None
    return spark.read.parquet(f"{target}/manifest").select("file_name").distinct()


def load_new_files(
    lines: DataFrame,
    target: str,
    split: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
) -> str:
    """Load the files of ``lines`` not yet in ``target``; returns the run id.

    ``split`` turns lines into ``(accepted, rejected)`` DataFrames, both with
    ``file_name``.
    """
    spark = lines.sparkSession
    done = loaded_files(spark, target)
    todo = lines if done is None else lines.join(done, "file_name", "left_anti")
    run = f"r{uuid.uuid4().hex[:16]}"
    accepted, rejected = split(todo)
    accepted.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{target}/accepted")
    rejected.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{target}/rejected")
    write_once(todo.select("file_name").distinct(), f"{target}/manifest/run={run}")
    return run


def read_accepted(spark, target: str) -> DataFrame:
    """Committed accepted rows of ``target`` (without the ``run`` column)."""
    df = _committed(spark, target, "accepted")
    if df is None:
        raise FileNotFoundError(f"nothing has been loaded into {target}")
    return df.drop("run")


def read_rejected(spark, target: str) -> DataFrame:
    """Committed rejected lines of ``target`` (without the ``run`` column)."""
    df = _committed(spark, target, "rejected")
    if df is None:
        raise FileNotFoundError(f"nothing has been loaded into {target}")
    return df.drop("run")
