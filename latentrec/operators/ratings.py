"""Rating export lines: classification, strict and lenient parsing, profiles.

Input is a line table ``(file_name, line_no, line)``; file order is
``(file_name, line_no)``.  Lines are classified once by JVM expressions.
A parse that must fail on a bad line does so inside the plan, through a
``raise_error`` placed in a filter, so the check cannot be pruned away and
runs in parallel on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.functions.parsing import lenient_rating_fields, strict_rating_fields

RATING_COLUMNS = ["file_name", "line_no", "user_id", "item_id", "rating"]


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Every line classified under both rules.

    Columns: file_name, line_no, strict_ok, lenient_ok, user_id, item_id,
    rating.  Values come from the strict rule when it accepts the line, else
    from the lenient rule when that accepts it, else they are null.
    """
    strict = strict_rating_fields(F.col("line"))
    lenient = lenient_rating_fields(F.col("line"))
    return (
        lines.select("file_name", "line_no", strict.alias("s"), lenient.alias("l"))
        .select(
            "file_name",
            "line_no",
            F.col("s.ok").alias("strict_ok"),
            F.col("l.ok").alias("lenient_ok"),
            F.coalesce("s.user_id", "l.user_id").alias("user_id"),
            F.coalesce("s.item_id", "l.item_id").alias("item_id"),
            F.coalesce("s.rating", "l.rating").alias("rating"),
        )
    )


def _parse(lines: DataFrame, fields, rule: str, on_error: str) -> DataFrame:
    parsed = lines.select("file_name", "line_no", "line", fields(F.col("line")).alias("p"))
    if on_error == "fail":
        message = F.concat(
            F.lit(f"malformed rating line ({rule} rule) at "),
            F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"),
        )
        parsed = parsed.where(F.when(F.col("p.ok"), F.lit(True)).otherwise(F.raise_error(message)))
    elif on_error == "skip":
        parsed = parsed.where(F.col("p.ok"))
    else:
        raise ValueError(f"on_error must be 'fail' or 'skip', not {on_error!r}")
    return parsed.select(
        "file_name", "line_no",
        F.col("p.user_id").alias("user_id"),
        F.col("p.item_id").alias("item_id"),
        F.col("p.rating").alias("rating"),
    )


def parse_ratings(lines: DataFrame, strict: bool = True, on_error: str = "fail") -> DataFrame:
    """Typed ratings ``(file_name, line_no, user_id INT, item_id INT, rating DOUBLE)``.

    ``strict`` picks the training job's rule, otherwise the notebook's.
    ``on_error='fail'`` makes the first malformed line fail the job with its
    position; ``'skip'`` drops malformed lines.  Repeated lines are kept.
    """
    fields = strict_rating_fields if strict else lenient_rating_fields
    return _parse(lines, fields, "strict" if strict else "lenient", on_error)


def rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """The lines the strict rule rejects, verbatim with their position."""
    return lines.where(~strict_rating_fields(F.col("line"))["ok"]).select("file_name", "line_no", "line")


def training_ratings(parsed: DataFrame) -> DataFrame:
    """Only the columns ALS needs: ``user_id, item_id, rating``."""
    return parsed.select("user_id", "item_id", "rating")


def count_distinct_users(ratings: DataFrame) -> DataFrame:
    """Exact number of distinct integer user ids, as one row ``n_users``."""
    return ratings.agg(F.count_distinct("user_id").alias("n_users"))


def repeated_pairs(ratings: DataFrame) -> DataFrame:
    """(user, item) pairs on two or more lines, with the spread of their ratings."""
    return (
        ratings.groupBy("user_id", "item_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("rating").alias("n_ratings"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .where(F.col("n_lines") >= 2)
    )


def profile_exports(lines: DataFrame) -> DataFrame:
    """Per export file: lines, strictly valid lines, distinct ids and rating range."""
    p = strict_rating_fields(F.col("line"))
    return (
        lines.select("file_name", p.alias("p"))
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("p.ok")).alias("n_valid"),
            F.count_distinct("p.user_id").alias("n_users"),
            F.count_distinct("p.item_id").alias("n_items"),
            F.min("p.rating").alias("min_rating"),
            F.max("p.rating").alias("max_rating"),
        )
    )
