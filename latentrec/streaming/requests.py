"""Serving requests answered as they arrive on a stream.

The stream keeps the ids of all requests in Spark's keyed state, so a repeat is
dropped however late it comes, and no batch reads earlier answers.  What is left
of a micro-batch is routed exactly as the batch router routes a table.  Answers
and rejected requests go to two tables with one folder per batch, each written
once; a batch re-run after a crash finds its committed folders and skips them,
so no request is answered twice.

State grows by one id for each request.  For very many requests, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider, which
keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latentrec.operators import serving
from latentrec.session import stream_source_path
from latentrec.sources.model_store import path_exists, write_once

REQUEST_SCHEMA = "request_id bigint, mode string, target string, k int, requested_at timestamp"


def read_answers(spark: SparkSession, answers: str) -> DataFrame:
    """The answers of all batches."""
    return spark.read.parquet(answers).drop("batch")


def serve_stream(spark: SparkSession, source: str, model, titles: DataFrame, answers: str, rejected: str,
                 checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the request-serving stream; returns the running query.

    ``titles`` (one title per film) is joined in every micro-batch, so pass
    a stored table rather than a plan that groups the whole catalogue.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        reqs = batch.persist()
        checked = serving.checked_requests(reqs, model)
        write_once(checked.where(F.col("reason").isNotNull()).select("request_id", "reason"), f"{rejected}/batch={batch_id}")
        write_once(serving.route(reqs, model, titles), f"{answers}/batch={batch_id}")
        reqs.unpersist()

    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    new = reader.parquet(stream_source_path(source)).dropDuplicates(["request_id"])
    writer = new.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
