"""Report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def four_decimals(score: Column) -> Column:
    """A score printed with exactly four decimals, halves rounded away from zero."""
    return F.round(score, 4).cast("decimal(38,4)").cast("string")


def user_report_line(user_id: Column, title: Column, score: Column) -> Column:
    """One line of the per-user report."""
    return F.concat(
        F.lit("user: "), user_id.cast("string"),
        F.lit(", recommended movie: "), title,
        F.lit(", rating: "), four_decimals(score),
    )


def item_report_line(title: Column, user_id: Column, score: Column) -> Column:
    """One line of the per-film report."""
    return F.concat(
        F.lit("movie: "), title,
        F.lit(", recommended user: "), user_id.cast("string"),
        F.lit(", rating: "), four_decimals(score),
    )


def rating_line(user_id: Column, item_id: Column, rating: Column, epoch_seconds: Column) -> Column:
    """A tab-separated export line: ids in decimal, rating with one decimal place."""
    return F.concat_ws(
        "\t",
        user_id.cast("string"),
        item_id.cast("string"),
        F.format_string("%.1f", rating),
        epoch_seconds.cast("string"),
    )
