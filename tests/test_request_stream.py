"""The request stream answers each request once, like the batch router."""

from __future__ import annotations

import datetime as dt
import tempfile

from latentrec.operators import serving
from latentrec.operators.factors import FactorModel
from latentrec.streaming import requests as request_stream

SCHEMA = request_stream.REQUEST_SCHEMA
AT = dt.datetime(2021, 12, 1)


def test_stream_matches_router_and_answers_once(spark):
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "id int, features array<double>")
    items = spark.createDataFrame([(10, [4.0, 1.0]), (20, [2.0, 3.0]), (30, [-1.0, 5.0])], "id int, features array<double>")
    model = FactorModel(users, items, 2)
    titles = spark.createDataFrame([(10, "Ten"), (30, "Thirty")], "item_id int, title string")
    first = [(1, "--U", "1", 2, AT), (2, "--M", "030", 1, AT), (3, "--u", "1", 2, AT), (4, "--U", " 1", 2, AT)]
    second = [(1, "--U", "1", 2, AT + dt.timedelta(days=31)), (3, "--u", "1", 2, AT + dt.timedelta(days=400)), (5, "--U", "9", 3, AT), (6, "--U", "2", 0, AT), (7, "--M", "20", 5, AT)]
    base = tempfile.mkdtemp(prefix="requests-", dir="/tmp")
    src = f"{base}/src"
    args = (model, titles, f"{base}/answers", f"{base}/rejected", f"{base}/ckpt")
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(src)
    request_stream.serve_stream(spark, src, *args).awaitTermination()
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.mode("append").parquet(src)
    request_stream.serve_stream(spark, src, *args).awaitTermination()
    request_stream.serve_stream(spark, src, *args).awaitTermination()

    got = request_stream.read_answers(spark, f"{base}/answers")
    expected = serving.route(spark.createDataFrame(first + second[2:], SCHEMA), model, titles)
    assert got.count() == expected.count() == 2 + 1 + 2
    assert got.exceptAll(expected).count() == 0
    rejected = {r["request_id"]: r["reason"] for r in spark.read.parquet(f"{base}/rejected").collect()}
    assert spark.read.parquet(f"{base}/answers").where("request_id = 1").select("batch").distinct().count() == 1
    assert spark.read.parquet(f"{base}/rejected").count() == 3
    assert rejected == {3: "bad_mode", 4: "bad_target", 5: "unknown_id"}
