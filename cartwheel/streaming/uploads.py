"""Continuous ingestion of uploads as their lines arrive.

Each micro-batch appends its raw lines to a line store, which is split by a hash
of the upload and by batch id, then reads the parts that it touched, re-validates every upload it touched over all of that upload's
lines so far, and records for that batch the validation result and, for an
accepted transactions upload, its typed rows. The current state of an
upload is what its latest touching batch recorded, so an upload whose
later lines make it invalid drops out, a line delivered twice counts once,
and out-of-order arrival times change nothing. Every write is keyed by the
batch id, so a replayed batch rewrites its own records.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel import schemas
from cartwheel.sources import store
from cartwheel.sources.uploads import Uploads

PARTS = 64  # of the line store; a batch reads those that hold its uploads

TX_COLS = [f.name for f in schemas.TRANSACTIONS.fields]


class UploadIngestSink:
    def __init__(self, state_dir: str):
        self.lines_dir = os.path.join(state_dir, "lines")
        self.validation_dir = os.path.join(state_dir, "validation")
        self.rows_dir = os.path.join(state_dir, "rows")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        placed = batch.withColumns({"part": F.pmod(F.xxhash64("upload_id"), F.lit(PARTS)), "batch": F.lit(batch_id)})
        store.append_partitions(placed, self.lines_dir, "part", "batch")
        parts = [os.path.join(self.lines_dir, f"part={r.part}") for r in placed.select("part").distinct().collect()]
        if not parts:
            return
        lines = spark.read.option("basePath", self.lines_dir).parquet(*parts).filter(F.col("batch") <= F.lit(batch_id))
        touched = batch.select("upload_id").distinct()
        uploads = Uploads(lines.join(touched, "upload_id", "left_semi").drop("part", "batch"))
        uploads.validation = uploads.validation.persist()
        try:
            store.append_partitions(uploads.validation.withColumn("batch", F.lit(batch_id)), self.validation_dir, "batch")
            rows = uploads.accepted_rows("transactions").select("upload_id", "line_no", *TX_COLS)
            store.append_partitions(rows.withColumn("batch", F.lit(batch_id)), self.rows_dir, "batch")
        finally:
            uploads.validation.unpersist()


def start_upload_ingest(upload_lines: DataFrame, state_dir: str, available_now: bool = True) -> StreamingQuery:
    writer = upload_lines.writeStream.foreachBatch(UploadIngestSink(state_dir)).option(
        "checkpointLocation", os.path.join(state_dir, "checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _latest(df: DataFrame) -> DataFrame:
    """Each upload's record from the latest batch that touched it."""
    last = df.groupBy("upload_id").agg(F.max("batch").alias("batch"))
    return df.join(last, ["upload_id", "batch"], "left_semi")


def read_upload_validation(spark: SparkSession, state_dir: str) -> DataFrame:
    path = os.path.join(state_dir, "validation")
    df = store.read_partitioned(spark, path)
    if df is None:
        return spark.createDataFrame([], "upload_id bigint, table string, accepted boolean, reason string, data_rows bigint")
    return _latest(df).select("upload_id", "table", "accepted", "reason", "data_rows")


def read_ingested(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rows of every currently accepted transactions upload, once each."""
    validation = store.read_partitioned(spark, os.path.join(state_dir, "validation"))
    rows = store.read_partitioned(spark, os.path.join(state_dir, "rows"))
    if validation is None or rows is None:
        return spark.createDataFrame([], ", ".join(
            ["upload_id bigint", "line_no int"] + [f"{f.name} {f.dataType.simpleString()}" for f in schemas.TRANSACTIONS.fields]
        ))
    current = _latest(validation).filter(F.col("accepted") & (F.col("table") == "transactions")).select(
        "upload_id", "batch"
    )
    return rows.join(current, ["upload_id", "batch"], "left_semi").select("upload_id", "line_no", *TX_COLS)

