"""The film catalogue: parsing, title lookups and the two titling rules.

Catalogue lines arrive as ``(file_name, line_no, line)``.  File order is the
order the files are read (by default ``file_name`` ascending, so
``films.psv`` before ``films_corrections.psv``), then ``line_no``.

Two titling rules exist side by side:

* concatenated titles: every valid line of an id contributes its title, in
  file order, with no separator; a missing id gets ''.
* last wins: the last valid line of an id in file order gives its title; a
  missing id is an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latentrec.functions.parsing import item_fields


def file_position(order_by: list[str] | None = None) -> Column:
    """A struct that sorts catalogue lines in file order."""
    return F.struct(*(order_by or ["file_name", "line_no"]))


def classify_item_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``ok`` and, when ok, its ``item_id`` and ``title``."""
    p = item_fields(F.col("line"))
    return lines.select(
        "file_name", "line_no",
        p["ok"].alias("ok"), p["item_id"].alias("item_id"), p["title"].alias("title"),
    )


def parse_items(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Valid catalogue lines as ``(file_name, line_no, item_id INT, title)``.

    ``on_error='fail'`` fails the job on the first malformed line, naming its
    position; ``'skip'`` drops malformed lines.
    """
    classified = classify_item_lines(lines)
    if on_error == "fail":
        message = F.concat(
            F.lit("malformed catalogue line at "),
            F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"),
        )
        classified = classified.where(F.when(F.col("ok"), F.lit(True)).otherwise(F.raise_error(message)))
    elif on_error == "skip":
        classified = classified.where(F.col("ok"))
    else:
        raise ValueError(f"on_error must be 'fail' or 'skip', not {on_error!r}")
    return classified.select("file_name", "line_no", "item_id", "title")


def rejected_item_lines(lines: DataFrame) -> DataFrame:
    """Catalogue lines the rule rejects, verbatim with their position."""
    return lines.where(~item_fields(F.col("line"))["ok"]).select("file_name", "line_no", "line")


def lookup_titles(items: DataFrame, ids: DataFrame, id_col: str = "item_id") -> DataFrame:
    """Every catalogue line stored under each asked id: none, one or several rows.

    ``items`` are parsed lines; ``ids`` holds the asked ids in ``id_col``.
    Repeated asked ids count once.
    """
    asked = ids.select(F.col(id_col).cast("bigint").alias("item_id")).where(F.col("item_id").isNotNull()).distinct()
    return items.join(asked, items["item_id"].cast("bigint") == asked["item_id"], "inner").select(
        asked["item_id"], items["file_name"], items["line_no"], items["title"],
    )


def concatenated_titles(items: DataFrame, order_by: list[str] | None = None) -> DataFrame:
    """One row per id: the titles of all its lines in file order, joined with ''.

    A repeated line contributes its title twice.  The per-id list holds only
    that id's lines, which the catalogue keeps few.
    """
    pos = file_position(order_by)
    return (
        items.groupBy("item_id")
        .agg(F.array_sort(F.collect_list(F.struct(pos.alias("pos"), F.col("title").alias("title")))).alias("t"))
        .select("item_id", F.array_join(F.transform("t", lambda x: x["title"]), "").alias("title"))
    )


def titles_for(rows: DataFrame, items: DataFrame, id_col: str = "item_id", order_by: list[str] | None = None) -> DataFrame:
    """Concatenated titles of only the ids present in ``rows``.

    The catalogue is semi-joined to those ids before it is grouped, so a
    short result (one user's top 10) never shuffles the whole catalogue.
    """
    ids = rows.select(F.col(id_col).cast("int").alias("item_id")).where(F.col("item_id").isNotNull()).distinct()
    return concatenated_titles(items.join(ids, "item_id", "left_semi"), order_by)


def last_title(items: DataFrame, order_by: list[str] | None = None) -> DataFrame:
    """One row per id: the title of its last line in file order (``max_by``, map-side combined)."""
    return items.groupBy("item_id").agg(F.max_by("title", file_position(order_by)).alias("title"))


def title_conflicts(items: DataFrame, order_by: list[str] | None = None) -> DataFrame:
    """Ids given by two or more lines, with their distinct title count and all titles in file order."""
    pos = file_position(order_by)
    return (
        items.groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("title").alias("n_titles"),
            F.array_sort(F.collect_list(F.struct(pos.alias("pos"), F.col("title").alias("title")))).alias("t"),
        )
        .where(F.col("n_lines") >= 2)
        .select("item_id", "n_lines", "n_titles", F.transform("t", lambda x: x["title"]).alias("titles"))
    )


def attach_titles(rows: DataFrame, titles: DataFrame, id_col: str = "item_id") -> DataFrame:
    """Add ``title`` to every row by id, keeping the row count.

    ``titles`` has one row per id (see ``concatenated_titles``).  A row whose
    id is null or missing from ``titles`` gets ''.
    """
    t = titles.select(F.col("item_id").cast("bigint").alias("__tid"), F.col("title").alias("__title"))
    joined = rows.join(t, rows[id_col].cast("bigint") == t["__tid"], "left")
    return joined.drop("__tid").withColumn("title", F.coalesce(F.col("__title"), F.lit(""))).drop("__title")


def attach_titles_strict(rows: DataFrame, titles: DataFrame, id_col: str = "item_id") -> DataFrame:
    """Add ``title`` by id from a one-title-per-id table; a null or unknown id fails the job."""
    t = titles.select(F.col("item_id").cast("bigint").alias("__tid"), F.col("title").alias("__title"))
    joined = rows.join(t, rows[id_col].cast("bigint") == t["__tid"], "left")
    message = F.concat(F.lit("no catalogue title for film id "), F.coalesce(rows[id_col].cast("string"), F.lit("NULL")))
    checked = joined.where(F.when(F.col("__tid").isNotNull(), F.lit(True)).otherwise(F.raise_error(message)))
    return checked.drop("__tid").withColumnRenamed("__title", "title")
