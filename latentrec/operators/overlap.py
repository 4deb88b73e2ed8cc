"""Sets that overlap: for each film, the films whose likers are most nearly its own.

The number of users that two films share is counted by pairing the films of each
user.  A user who likes very many films would make almost all pairs, so there are
two ways around it:

* The few users who like most films are not paired at all.  Each is a bit in a
  number that every film carries, and the bits two films share are counted when
  they meet.  Films that only such users join are ranked by their numbers of
  likers, so the first few films of each combination of bits are enough.
* The films of any other user are dealt to blocks, and each two blocks are paired
  in a task of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from latentrec.session import materialize

#: Users with a bit of their own, and the number of films from which a user may get one.
MOST_ACTIVE, ACTIVE_FROM = 6, 500
#: Films of one user that are paired with as many others at a time.
BLOCK = 1000


def most_overlapping(
    members: DataFrame, k: int = 10, set_col: str = "item_id", member_col: str = "user_id", active_from: int = ACTIVE_FROM, block: int = BLOCK
) -> DataFrame:
    """For every set, the ``k`` others that share the largest part of their members with it.

    ``members`` has a row for each set and member.  ``overlap`` is the number of
    common members divided by the number of members of either; sets without a
    common member are no pair.  Ties go to the smaller id.  Returns the set,
    ``rank`` from 1, ``other_<set_col>``, ``n_common`` and ``overlap``.  Rows with a
    null id are left out, and repeated rows count once.
    """
    rows = members.select(F.col(set_col).alias("a"), F.col(member_col).alias("m")).where("a is not null and m is not null")
    rows = materialize(rows.distinct())
    sizes = materialize(rows.groupBy("m").agg(F.count("*").alias("sets")).where("sets > 1"))
    active = [r.m for r in sizes.where(F.col("sets") >= active_from).orderBy(F.desc("sets"), "m").limit(MOST_ACTIVE).collect()]
    bit = F.lit(0)
    for i, member in enumerate(active):
        bit = F.when(F.col("m") == member, 1 << i).otherwise(bit)
    films = materialize(rows.groupBy("a").agg(F.count("*").alias("n"), F.bit_or(bit).alias("bits")))

    pairs = _paired(rows.join(sizes, "m").where(~F.col("m").isin(active)), block)
    other = films.select(F.col("a").alias("b"), F.col("n").alias("other_n"), F.col("bits").alias("other_bits"))
    both = F.bit_count(F.col("bits").bitwiseAND(F.col("other_bits")))
    met = pairs.join(films, "a").join(other, "b").withColumn("n_common", F.col("common") + both)
    turned = F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col("other_n").alias("n"), F.col("n").alias("other_n"), "n_common")
    met = met.select(F.inline(F.array(F.struct("a", "b", "n", "other_n", "n_common"), turned)))

    # One more than asked, since a set may be among them itself.  There are fewer combinations of bits than
    # 2 ** MOST_ACTIVE, so these are some hundred rows at most.
    first = W.partitionBy("other_bits").orderBy("other_n", "b")
    smallest = other.where("other_bits > 0").withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1).drop("place")
    joined = films.where("bits > 0").join(F.broadcast(smallest), (F.col("bits").bitwiseAND(F.col("other_bits")) > 0) & (F.col("a") != F.col("b")))
    joined = joined.select("a", "b", "n", "other_n", both.cast("long").alias("n_common"))

    # A pair found both ways has its true count in the first, which is never the smaller one.
    # Dealt by set alone, rows stay where they are for the ranking.
    every = met.union(joined).repartition("a").groupBy("a", "b").agg(F.max("n_common").alias("n_common"), F.first("n").alias("n"), F.first("other_n").alias("other_n"))
    overlap = F.col("n_common") / (F.col("n") + F.col("other_n") - F.col("n_common"))
    ranked = every.withColumn("overlap", overlap)
    ranked = ranked.withColumn("rank", F.row_number().over(W.partitionBy("a").orderBy(F.desc("overlap"), "b"))).where(F.col("rank") <= k)
    return ranked.select(F.col("a").alias(set_col), "rank", F.col("b").alias(f"other_{set_col}"), "n_common", "overlap")


def _paired(rows: DataFrame, block: int) -> DataFrame:
    """Each two sets with a common member, the smaller id first, and how many members they share."""
    blocks = F.ceil(F.col("sets") / block)
    dealt = rows.select("m", "a", F.pmod(F.xxhash64("a"), blocks).alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("to"))
    left = dealt.select("m", "a", F.col("own").alias("x"), F.col("to").alias("y"))
    right = dealt.select("m", F.col("a").alias("b"), F.col("to").alias("x"), F.col("own").alias("y"))
    return left.join(right, ["m", "x", "y"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("common"))
