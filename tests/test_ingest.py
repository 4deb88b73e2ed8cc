"""File-by-file loading survives reruns and stopped runs."""

from __future__ import annotations

from pyspark.sql import functions as F

from latentrec.operators import ratings as rating_ops
from latentrec.sources import ingest

T = "\t"


def split(lines):
    return rating_ops.parse_ratings(lines, strict=True, on_error="skip"), rating_ops.rejected_rating_lines(lines)


def test_files_land_once(spark, tmp_path):
    rows = [("a.tsv", 1, f"1{T}2{T}3{T}0"), ("a.tsv", 2, "junk"), ("a.tsv", 3, f"1{T}2{T}3{T}0"),
            ("b.tsv", 1, f"4{T}5{T}1{T}0"), ("c.tsv", 1, "")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    target = str(tmp_path / "t")

    ingest.load_new_files(lines.where("file_name = 'a.tsv'"), target, split)
    # A run that stopped after writing its rows but before its manifest is invisible.
    accepted, _ = split(lines.where("file_name = 'b.tsv'"))
    accepted.withColumn("run", F.lit("stopped")).write.mode("append").partitionBy("run").parquet(f"{target}/accepted")
    assert ingest.read_accepted(spark, target).count() == 2

    ingest.load_new_files(lines, target, split)
    ingest.load_new_files(lines, target, split)
    got = sorted((r["file_name"], r["line_no"]) for r in ingest.read_accepted(spark, target).collect())
    assert got == [("a.tsv", 1), ("a.tsv", 3), ("b.tsv", 1)]
    rejected = sorted((r["file_name"], r["line_no"], r["line"]) for r in ingest.read_rejected(spark, target).collect())
    assert rejected == [("a.tsv", 2, "junk"), ("c.tsv", 1, "")]
