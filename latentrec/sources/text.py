"""Text files as line tables ``(file_name, line_no, line)``.

``spark.read.text`` yields one row per line but no line number.  Numbering
is done without funnelling a file through one task: each input split (a
file block) numbers its own rows from ``monotonically_increasing_id``
(contiguous within a split), a small per-split table of line counts gives
each split its offset within its file, and a join adds the two.  The lines are
written as a table with these numbers first: Spark may split the files
differently each time it reads them, and the numbers must belong to one split.
The text itself is not shuffled.

``encoding`` recovers single-byte encodings: the text source keeps a
line's raw bytes, so ``decode(cast(value AS BINARY), encoding)`` reads them
as, e.g., ISO-8859-1 instead of showing U+FFFD for every non-UTF-8 byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latentrec.session import materialize


def read_lines(
    spark: SparkSession,
    path: str | list[str],
    encoding: str = "UTF-8",
    line_sep: str = "\n",
    relative_to: str | None = None,
) -> DataFrame:
    """Read text files as ``(file_name, line_no, line)``; ``line_no`` counts from 1 in each file.

    Lines end at ``line_sep`` only, so a carriage return before it stays part
    of the line.  ``file_name`` is the file's path, relative to
    ``relative_to`` when given.
    """
    raw = spark.read.option("lineSep", line_sep).text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value"),
    )
    raw = materialize(raw)
    splits = raw.groupBy("file_path", "block_start").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n")
    )
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_path", "block_start", "first_id",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
    )
    numbered = raw.join(offsets, ["file_path", "block_start"])
    line = F.col("value") if encoding.upper().replace("_", "-") == "UTF-8" else F.decode(F.col("value").cast("binary"), encoding)
    name = F.col("file_path")
    if relative_to is not None:
        prefix = relative_to.rstrip("/") + "/"
        name = F.when(name.startswith(prefix), F.expr(f"substring(file_path, {len(prefix) + 1})")).otherwise(name)
    return numbered.select(
        name.alias("file_name"),
        (F.col("offset") + F.col("row_id") - F.col("first_id") + 1).cast("bigint").alias("line_no"),
        line.alias("line"),
    )
