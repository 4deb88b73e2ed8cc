"""Physical plans: filters reach the scan, no pair-producing joins, map-side aggregation."""

from __future__ import annotations

import os

from latentrec.operators import feed as feed_ops
from latentrec.plans import models, serving


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_filter_reaches_the_scan(spark, data_root):
    m = serving.stored_model(spark, os.path.join(data_root, "sf0.01"))
    text = plan(m.users)
    assert "PushedFilters: [IsNotNull(model), EqualTo(model,als_r5_v1)]" in text


def test_no_pair_producing_joins(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    for df in (serving.top_items_for_user(spark, sf), serving.user_report(spark, sf),
               models.user_gradient_check(spark, sf), models.stored_model_rmse(spark, sf)):
        text = plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_feed_dedup_combines_map_side(spark, data_root):
    feed = spark.read.parquet(os.path.join(data_root, "sf0.01", "rating_feed.parquet"))
    text = plan(feed_ops.first_deliveries(feed))
    assert "partial_min" in text
    scan = [line for line in text.splitlines() if "FileScan" in line or "Scan parquet" in line]
    assert scan and all("channel" in line for line in scan)
