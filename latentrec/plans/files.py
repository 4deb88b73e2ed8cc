"""Both jobs driven by files alone: rating exports to a stored model, and the model with a catalogue to everyone's lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latentrec.operators import catalogue as cat
from latentrec.operators import reports, topk
from latentrec.operators.training import JOB_PRESET, Preset
from latentrec.plans.training import train_lines
from latentrec.sources.model_store import load_model
from latentrec.sources.text import read_lines


def train_from_files(
    spark: SparkSession, ratings: str | list[str], model_path: str, preset: Preset = JOB_PRESET, encoding: str = "UTF-8", blocks: int | None = None
) -> DataFrame:
    """Train on the rating lines of text files and store the model; returns its ``(side, id, features)`` rows.

    A malformed line fails the job with its file and line number, and nothing is
    stored.  A model that already lies at ``model_path`` is left untouched.
    """
    return train_lines(read_lines(spark, ratings, encoding), model_path, preset, blocks)


def serve_from_files(
    spark: SparkSession, model_path: str, catalogue: str | list[str], out_dir: str, k: int = 10, encoding: str = "UTF-8"
) -> DataFrame:
    """Rank the ``k`` best films for every user of a stored model, titled from the lines of catalogue files.

    Writes ``lists/`` (Parquet) and ``report/`` below ``out_dir``, the latter as
    text with one line for each film of a list, the lists one after the other.
    Catalogue lines that the rule rejects go to ``rejected_catalogue/``.
    """
    model = load_model(spark, model_path)
    lines = read_lines(spark, catalogue, encoding)
    cat.rejected_item_lines(lines).write.parquet(f"{out_dir}/rejected_catalogue")
    topk.top_items_all_users(model, k).write.parquet(f"{out_dir}/ranked")
    ranked = spark.read.parquet(f"{out_dir}/ranked")
    titles = cat.titles_for(ranked, cat.parse_items(lines, on_error="skip"))
    reports.user_report(ranked, titles).write.parquet(f"{out_dir}/lists")
    lists = spark.read.parquet(f"{out_dir}/lists")
    lists.repartitionByRange("user_id").sortWithinPartitions("user_id", "rank").select("line").write.text(f"{out_dir}/report")
    return lists
