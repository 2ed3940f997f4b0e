"""Streaming sources and the result sink shared by the streaming jobs.

A stream reads a Parquet table as its files arrive. Results are written by
``foreachBatch`` as table versions numbered by the micro-batch id, so a batch
replayed after a failure rewrites its own version instead of adding to it,
and the query's checkpoint records which batches are done. Together they
give exactly-once results across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartwheel.sources import store

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream: a folder of files, or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not _is_dir(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk)
    unless the session already names a state store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def write_versions(agg: DataFrame, result_dir: str, checkpoint_dir: str, output_mode: str = "complete",
                   available_now: bool = True) -> StreamingQuery:
    """Start a query that writes each micro-batch's result as version ``batch_id``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.replace_table(batch, result_dir, version=batch_id)

    writer = agg.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class LatestRowSink:
    """``foreachBatch`` handler for an ``update``-mode aggregation: each batch
    stores only the keys whose aggregates changed, as its own partition of an
    update log, and every ``compact_every`` batches the newest row per key is
    written as a snapshot. The current table is the newest row per key over
    the latest snapshot and the updates after it, so a batch writes in
    proportion to the keys it changed. Writes are keyed by batch id, so a
    replayed batch rewrites its own partition and snapshot."""

    def __init__(self, state_dir: str, keys: list[str], compact_every: int = 10):
        self.updates_dir = os.path.join(state_dir, "updates")
        self.snapshot_dir = os.path.join(state_dir, "snapshots")
        self.keys = keys
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store.append_partitions(batch.withColumn("batch", F.lit(batch_id)), self.updates_dir, "batch")
        if (batch_id + 1) % self.compact_every == 0:
            spark = batch.sparkSession
            snapshot = latest_rows(spark, self.snapshot_dir, self.updates_dir, self.keys, upto=batch_id,
                                   snapshots_before=batch_id)
            if snapshot is not None:
                store.replace_table(snapshot, self.snapshot_dir, version=batch_id)


def latest_rows(
    spark: SparkSession,
    snapshot_dir: str,
    updates_dir: str,
    keys: list[str],
    upto: int | None = None,
    snapshots_before: int | None = None,
) -> DataFrame | None:
    """Newest row per key through batch ``upto``, from the newest usable
    snapshot and the updates after it; None when nothing was written."""
    versions = [
        v
        for v in store.committed_versions(spark, snapshot_dir)
        if (upto is None or v <= upto) and (snapshots_before is None or v < snapshots_before)
    ]
    parts = []
    since = -1
    if versions:
        since = versions[-1]
        parts.append(spark.read.parquet(store.version_path(snapshot_dir, since)).withColumn("batch", F.lit(since)))
    updates = store.read_partitioned(spark, updates_dir)
    if updates is not None:
        recent = updates.filter(F.col("batch") > F.lit(since))
        if upto is not None:
            recent = recent.filter(F.col("batch") <= F.lit(upto))
        parts.append(recent)
    if not parts:
        return None
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def write_latest_rows(agg: DataFrame, state_dir: str, keys: list[str], available_now: bool = True,
                      compact_every: int = 10) -> StreamingQuery:
    """Start an ``update``-mode query whose changed rows go to a ``LatestRowSink``."""
    sink = LatestRowSink(state_dir, keys, compact_every)
    writer = agg.writeStream.outputMode("update").foreachBatch(sink).option(
        "checkpointLocation", os.path.join(state_dir, "checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
