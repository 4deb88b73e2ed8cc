"""Connected components of a graph of any size, by joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked id: ``id`` and ``component``, the smallest id that it can reach.

    ``links`` has two integer columns, the ends of each link in either order.
    Links to oneself and links with a null end are ignored; ids without another
    link are not in the result.

    Each step hangs the neighbours of every id below the smallest of them,
    first the larger neighbours, then the smaller ones.  The links end as
    stars around the smallest ids.  Each step is written to the shared
    checkpoint folder, so a lost executor costs one step at most.
    """
    first, second = (F.col(c).cast("long") for c in links.columns[:2])
    stars = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    stars = materialize(stars.where((first != second) & first.isNotNull() & second.isNotNull()).distinct())
    state = _state(stars)
    while state[0]:
        stars = materialize(_hang_smaller(_hang_larger(stars)))
        before, state = state, _state(stars)
        if state == before:
            break
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _state(stars: DataFrame) -> tuple:
    """A fingerprint of the set of links; equal before and after a step when nothing is left to do."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()
