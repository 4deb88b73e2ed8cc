"""Generic operators on line tables: counts and previews in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named line table: ``source, n_lines`` (every physical line)."""
    counted = [df.agg(F.count(F.lit(1)).alias("n_lines")).select(F.lit(name).alias("source"), "n_lines")
               for name, df in tables.items()]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out


def preview(lines: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` lines in file order, numbered ``pos`` from 1.

    A global top-n: each partition keeps its own first ``n`` before one small
    merge (``TakeOrderedAndProject``), so the cost does not grow with ``n``
    times the partition count.
    """
    order_by = order_by or ["file_name", "line_no"]
    first = lines.orderBy(*order_by).limit(n)
    return first.select(
        F.row_number().over(Window.orderBy(*order_by)).cast("int").alias("pos"),
        "file_name", "line_no", "line",
    )
