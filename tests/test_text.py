"""Reading text files as numbered lines."""

from __future__ import annotations

from latentrec.operators.catalogue import classify_item_lines
from latentrec.sources.text import read_lines


def test_numbering_across_splits(spark, tmp_path):
    lines = [f"{i}\tline {i}" + ("\r" if i % 7 == 0 else "") for i in range(1, 5001)]
    lines[10] = ""
    (tmp_path / "a.tsv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (tmp_path / "b.tsv").write_text("x\ny\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = read_lines(spark, str(tmp_path), relative_to=f"file:{tmp_path}")
        assert df.rdd.getNumPartitions() > 3
        got = {(r["file_name"], r["line_no"]): r["line"] for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = {("a.tsv", i + 1): line for i, line in enumerate(lines)}
    expected.update({("b.tsv", 1): "x", ("b.tsv", 2): "y"})
    assert got == expected


def test_lines_stay_when_files_are_split_otherwise_later(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("".join(f"line {i}\n" for i in range(1, 20_001)), encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        df = read_lines(spark, str(tmp_path))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
        assert df.where("line = concat('line ', line_no)").count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_latin1_catalogue(spark, tmp_path):
    (tmp_path / "films.psv").write_bytes(b"5|Caf\xe9|x\n6|Plain|x\n")
    df = read_lines(spark, str(tmp_path / "films.psv"), encoding="ISO-8859-1")
    got = {r["item_id"]: r["title"] for r in classify_item_lines(df).collect()}
    assert got == {5: "Café", 6: "Plain"}
    utf8 = {r["item_id"]: r["title"] for r in classify_item_lines(read_lines(spark, str(tmp_path / "films.psv"))).collect()}
    assert utf8[5] == "Caf�"


def test_four_decimals_round_half_away_from_zero(spark):
    from pyspark.sql import functions as F

    from latentrec.functions.text import four_decimals

    values = [0.03125, -0.03125, 5.0, 0.0, 1.23444, 2.00005, -2.00005]
    df = spark.createDataFrame([(v,) for v in values], "s double")
    got = [r[0] for r in df.select(four_decimals(F.col("s"))).collect()]
    assert got == ["0.0313", "-0.0313", "5.0000", "0.0000", "1.2344", "2.0001", "-2.0001"]
