"""Titled recommendation reports: typed rows plus one printable line each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.functions.text import item_report_line, user_report_line
from latentrec.operators.catalogue import attach_titles


def user_report(ranked: DataFrame, titles: DataFrame) -> DataFrame:
    """Per-user report rows from ``(user_id, rank, item_id, score)`` and one title per item."""
    t = attach_titles(ranked, titles)
    return t.select(
        "user_id", "rank", "item_id", "title", "score",
        user_report_line(F.col("user_id"), F.col("title"), F.col("score")).alias("line"),
    )


def item_report(ranked: DataFrame, titles: DataFrame) -> DataFrame:
    """Per-film report rows from ``(item_id, rank, user_id, score)`` and one title per item."""
    t = attach_titles(ranked, titles)
    return t.select(
        "item_id", "rank", "user_id", "title", "score",
        item_report_line(F.col("title"), F.col("user_id"), F.col("score")).alias("line"),
    )


def write_report_text(report: DataFrame, heading: str, path: str) -> None:
    """Write one id's report as a text folder: the heading, then lines by rank.

    Meant for a single id's list (its length is the ``k`` asked), so the
    lines go to one ordered file.
    """
    spark = report.sparkSession
    head = spark.createDataFrame([(0, heading)], "rank int, line string")
    body = report.select(F.col("rank").cast("int"), F.col("line"))
    head.unionByName(body).coalesce(1).sortWithinPartitions("rank").select("line").write.text(path)
