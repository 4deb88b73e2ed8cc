"""Keeping a table's own columns apart from those an operator works with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(table: DataFrame, **columns: Column) -> DataFrame:
    """``table`` as one struct column ``row`` beside working columns, so that no name can clash."""
    return table.select(F.struct("*").alias("row"), *(c.alias(name) for name, c in columns.items()))


def unpacked(table: DataFrame, **columns: Column) -> DataFrame:
    """The columns of ``row`` and the given ones; a given column replaces one of the same name in its place."""
    own = table.schema["row"].dataType.names
    given = {name.lower(): c.alias(name) for name, c in columns.items()}
    kept = [given.pop(name.lower(), F.col("row").getField(name).alias(name)) for name in own]
    return table.select(*kept, *given.values())


def order_of(identifier: Column) -> Column:
    """An integer id as a position in the order of rows; rows without an id come last, as one."""
    return F.coalesce(identifier.cast("long"), F.lit(2**63 - 1))


def power_of_two(least: float) -> int:
    """The smallest power of two that is at least ``least``."""
    return 1 << max(0, int(-(-least // 1)) - 1).bit_length()
