"""Mixing sources to target weights by systematic sampling, in DataFrame operations only.

Each source gets a share of the mix, so each of its documents is expected in it
a certain number of times, the same for all documents of the source.  These
expected copies are summed up along the source, one random offset is added, and
a document is taken once for each whole number that the sum crosses at it.  The
documents stand in order of size, so that the words taken differ from the target
by little more than one document.

A running sum over a source that holds a third of all rows would be one task.
Documents are therefore counted in small groups, and only these counts are
summed along the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from latentrec.llm.rows import packed, unpacked
from latentrec.session import materialize

#: Documents in a group that is numbered in one go: at least so many, and the root of all of them if that is more.
LEAST_GROUP = 250


def n_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, by code point and null last, the given weights in turn."""
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def source_targets(weighted: DataFrame, most_copies: float = 3.0) -> DataFrame:
    """Share out the sum of all sizes by weight, no source above ``most_copies`` times its size.

    ``weighted`` has ``source``, ``source_size`` and ``weight``, one row per
    source.  What is above a limit goes to the other sources by weight, until
    none is above its own.  Adds ``target``.
    """
    limit = most_copies * F.col("source_size")
    ranked = weighted.withColumn("limit", limit).withColumn("level", F.col("limit") / F.col("weight"))
    order = W.orderBy("level", F.col("source").asc_nulls_last())
    everything = W.partitionBy()
    below = F.coalesce(F.sum("limit").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    from_here = F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    # A source meets its limit if sharing at that level, with all lower limits met, doesn't use up the whole.
    full = (below + F.col("level") * from_here) <= F.sum("source_size").over(everything)
    ranked = ranked.withColumn("full", full)
    rest = F.sum("source_size").over(everything) - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    shared_by = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(rest * F.col("weight") / shared_by)
    return ranked.withColumn("target", target).select("source", "source_size", "weight", "target")


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    most_copies: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    carried: list[str] | None = None,
) -> DataFrame:
    """Say how many copies of each document the mix takes.

    The mix has as many words as ``docs``.  Sources, by code point and null last,
    weigh ``weights`` in turn, and no document is taken more than ``most_copies``
    times.  The result has every row of ``docs`` with its columns (or those in
    ``carried``), and ``size`` (words), ``source_size``, ``target`` (words that
    the mix should take from the source) and ``copies``.

    Null and empty texts have size 0 and may be taken like others.  Rows that
    agree in id and text may change places with each other; beyond that, a rerun
    takes the same documents.  An empty table gives an empty mix.
    """
    text, source = F.col(text_col), F.col(source_col)
    # A null source is an origin of its own; joins on null would lose it.
    origin = F.coalesce(F.concat(F.lit("="), source), F.lit(""))
    size = n_words(text)
    key = F.xxhash64(F.lit(seed), F.col(id_col), text)
    magnitude = F.floor(8 * F.log2(F.col("size") + 1)).cast("int")
    kept = docs if carried is None else docs.select(*carried, text_col, source_col, id_col)
    parts = {"origin": origin, "source": source, "size": size, "key": key}
    if carried is None:
        rows = packed(kept, **parts)
        keys = materialize(rows.select("origin", "source", "size", "key").withColumn("magnitude", magnitude))
    else:
        rows = kept.select(F.struct(*carried).alias("row"), *(c.alias(name) for name, c in parts.items()))
        rows = keys = materialize(rows.withColumn("magnitude", magnitude))
    rows = rows.withColumn("magnitude", magnitude)

    sizes = keys.groupBy("origin", "source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cyclic_weights(sizes, weights), most_copies)
    expected = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most_copies)))).otherwise(0.0)
    origins = targets.select(origin_of("source"), "source_size", "target", expected.alias("expected"))

    group = max(LEAST_GROUP, int(keys.count() ** 0.5))
    alike = keys.groupBy("origin", "magnitude").agg(F.ceil(F.count("*") / group).alias("groups"))
    alike = materialize(alike.join(origins, "origin"))
    number = F.pmod("key", "groups").alias("number")
    place = ["origin", "magnitude", "number"]
    counts = keys.join(alike, ["origin", "magnitude"]).select("origin", "magnitude", number).groupBy(place).count()
    ahead = W.partitionBy("origin").orderBy("magnitude", "number").rowsBetween(W.unboundedPreceding, -1)
    starts = materialize(counts.select(*place, F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("start")))

    placed = rows.join(alike, ["origin", "magnitude"]).withColumn("number", number).join(starts, place)
    before = F.col("start") + F.row_number().over(W.partitionBy(*place).orderBy("key")) - 1
    # The offset is a multiple of 2**-16, so that adding it to a whole number is exact.
    offset = F.pmod(F.xxhash64(F.lit(seed), "origin"), F.lit(1 << 16)) / (1 << 16)
    crossed = F.floor((before + 1) * F.col("expected") + offset) - F.floor(before * F.col("expected") + offset)
    taken = placed.withColumn("copies", crossed)
    return unpacked(taken, **{name: F.col(name) for name in ("size", "source_size", "target", "copies")})


def origin_of(source: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("origin")
