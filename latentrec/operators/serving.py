"""Routing serving requests: ``--U <user>`` asks for items, ``--M <item>`` for users.

A request table ``(request_id, mode, target, k, ...)`` is validated in the
JVM: the mode must be exactly ``--U`` or ``--M``, the target a signed
integer of 32 bits with no spaces, and the id must have a vector.  Valid
requests are answered by ranking each distinct asked id once for the largest
``k`` asked of it, then cutting per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.functions.parsing import request_target
from latentrec.operators.catalogue import attach_titles
from latentrec.operators.topk import top_k

USER_MODE = "--U"
ITEM_MODE = "--M"


def checked_requests(requests: DataFrame, model) -> DataFrame:
    """Requests, once per ``request_id``, with the typed ``id`` and a ``reason`` (null when servable).

    Reasons, first failing check wins: ``bad_mode``, ``bad_target``, ``unknown_id``.
    """
    reqs = requests.dropDuplicates(["request_id"]).withColumn("id", request_target(F.col("target")))
    users = model.users.select(F.col("id").alias("__uid"))
    items = model.items.select(F.col("id").alias("__iid"))
    joined = (
        reqs.join(users, (reqs["mode"] == F.lit(USER_MODE)) & (reqs["id"] == users["__uid"]), "left")
        .join(items, (reqs["mode"] == F.lit(ITEM_MODE)) & (reqs["id"] == items["__iid"]), "left")
    )
    reason = (
        F.when(F.col("mode").isNull() | ~F.col("mode").isin(USER_MODE, ITEM_MODE), F.lit("bad_mode"))
        .when(F.col("id").isNull(), F.lit("bad_target"))
        .when(F.col("__uid").isNull() & F.col("__iid").isNull(), F.lit("unknown_id"))
    )
    return joined.withColumn("reason", reason).drop("__uid", "__iid")


def unknown_requests(requests: DataFrame, model) -> DataFrame:
    """Requests that cannot be served, with the first failing check."""
    return checked_requests(requests, model).where(F.col("reason").isNotNull()).select("request_id", "reason")


def route(requests: DataFrame, model, titles: DataFrame | None = None) -> DataFrame:
    """Answer every servable request: its ``k`` best items (``--U``) or users (``--M``).

    ``titles`` has one title per item id (concatenated rule); a film without
    one is titled ''.  Columns: request_id, mode, rank, user_id, item_id,
    title, score; without ``titles`` the ``title`` column is left out.
    """
    ok = checked_requests(requests, model).where(F.col("reason").isNull() & (F.col("k") > 0)).select(
        "request_id", "mode", "id", "k"
    )
    bounds = ok.groupBy("mode").agg(F.max("k").alias("k")).collect()
    max_k = {r["mode"]: int(r["k"]) for r in bounds}
    parts = []
    for mode, asked_side, ranked_side, asked_col, ranked_col in (
        (USER_MODE, model.users, model.items, "user_id", "item_id"),
        (ITEM_MODE, model.items, model.users, "item_id", "user_id"),
    ):
        if mode in max_k:
            reqs = ok.where(F.col("mode") == mode)
            asked = asked_side.join(reqs.groupBy("id").agg(F.max("k").alias("k")), "id")
            ranked = top_k(asked, ranked_side, max_k[mode], asked_col, ranked_col, own_k="k")
            parts.append(
                reqs.join(ranked, reqs["id"] == ranked[asked_col]).where(F.col("rank") <= F.col("k"))
                .select("request_id", "mode", "rank", "user_id", "item_id", "score")
            )
    if not parts:
        spark = requests.sparkSession
        title = " title string," if titles is not None else ""
        return spark.createDataFrame(
            [], f"request_id bigint, mode string, rank int, user_id int, item_id int,{title} score double"
        )
    answers = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if titles is None:
        return answers
    return attach_titles(answers, titles).select("request_id", "mode", "rank", "user_id", "item_id", "title", "score")
