"""Jobs over the rating export lines: parsing, profiling, loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.operators import lines as line_ops
from latentrec.operators import ratings as rating_ops
from latentrec.session import materialize, read_table, spread, work_dir
from latentrec.sources import ingest

PREVIEW_LINES = 3


def rating_lines(spark: SparkSession, data_dir: str, spread_out: bool = True) -> DataFrame:
    """The export lines, spread over the cores for parsing unless ``spread_out`` is false.

    Training reads them unspread: ALS re-partitions its input into blocks
    itself, and an extra round-robin shuffle in front of it costs more than
    the parse it spreads.
    """
    lines = read_table(spark, data_dir, "rating_lines")
    return spread(lines) if spread_out else lines


def item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue lines, spread over the cores for parsing."""
    return spread(read_table(spark, data_dir, "item_lines"))


def parse_ratings_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rating lines under the training job's rule; a malformed line fails the job."""
    return rating_ops.parse_ratings(rating_lines(spark, data_dir), strict=True, on_error="fail")


def parse_ratings_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rating lines under the notebook's rule; a malformed line fails the job."""
    return rating_ops.parse_ratings(rating_lines(spark, data_dir), strict=False, on_error="fail")


def strict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines valid under the strict rule, malformed ones skipped, with their position."""
    return rating_ops.parse_ratings(rating_lines(spark, data_dir), strict=True, on_error="skip")


def quarantine_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating line classified under both rules; never fails."""
    return rating_ops.classify_rating_lines(rating_lines(spark, data_dir))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical line counts of the rating exports and of the catalogue."""
    return line_ops.count_lines({"ratings": read_table(spark, data_dir, "rating_lines"), "items": read_table(spark, data_dir, "item_lines")})


def count_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct integer user ids over leniently valid lines (others skipped)."""
    parsed = rating_ops.parse_ratings(rating_lines(spark, data_dir), strict=False, on_error="skip")
    return rating_ops.count_distinct_users(parsed)


def preview_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three export lines in file order."""
    return line_ops.preview(read_table(spark, data_dir, "rating_lines"), PREVIEW_LINES)


def preview_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three catalogue lines in file order."""
    return line_ops.preview(read_table(spark, data_dir, "item_lines"), PREVIEW_LINES)


def profile_rating_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, valid lines, distinct ids and rating range."""
    return rating_ops.profile_exports(rating_lines(spark, data_dir))


def repeated_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, item) pairs rated on two or more valid lines."""
    return rating_ops.repeated_pairs(strict_ratings(spark, data_dir))


def approx_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct (user, item) pairs and the exact valid line count."""
    from latentrec.operators.feed import pair_key, sketch_distinct

    r = strict_ratings(spark, data_dir)
    return r.agg(
        sketch_distinct(pair_key(F.col("user_id"), F.col("item_id"))).alias("n_pairs_approx"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def checkpoint_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly valid ratings with position, materialised in the checkpoint folder.

    The rows are written to the shared checkpoint folder before returning;
    later reads use the files, not the parse.
    """
    classified = rating_ops.classify_rating_lines(rating_lines(spark, data_dir))
    valid = classified.where(F.col("strict_ok")).select(*rating_ops.RATING_COLUMNS)
    return materialize(valid)


def _split_ratings(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted = rating_ops.parse_ratings(lines, strict=True, on_error="skip")
    return accepted, rating_ops.rejected_rating_lines(lines)


def ingest_rating_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export lines into a typed table with a reject table, file by file.

    The load runs twice into the same target to show that a rerun adds
    nothing: files already committed are skipped.
    """
    target = work_dir(spark, "rating-exports")
    lines = rating_lines(spark, data_dir)
    ingest.load_new_files(lines, target, _split_ratings)
    ingest.load_new_files(lines, target, _split_ratings)
    return ingest.read_accepted(spark, target).select(*rating_ops.RATING_COLUMNS)
