"""Exact deduplication of documents as they arrive, with state on disk.

A stream reads the digests of arriving documents. Its state, kept in RocksDB
and never expired, holds for each digest how many copies came, the id of the
copy that stays and where its content lies. Documents whose digest others have
are then compared byte by byte with that copy, read from where it lies.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import read_corpus_table
from cartwheel.session import job_folder
from cartwheel.streaming.sources import run_until_caught_up, use_rocksdb_state

HASH_VALUES = 1 << 22

_ARRIVALS = "doc_id long, digest string, locator string"


def content_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def follow_arrivals(spark: SparkSession, arrivals_dir: str, state_dir: str) -> None:
    """Take all digests that came since the last call into the state.

    Each batch writes the digests it changed, so a batch repeated after a
    failure replaces its own files.
    """
    use_rocksdb_state(spark)
    # Small stores would otherwise take several megabytes each before they hold anything.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    # A store for each partition would otherwise stay in the executors' memory after its batch.
    spark.conf.set("spark.sql.streaming.stateStore.unloadOnCommit", "true")
    arrivals = spark.readStream.schema(_ARRIVALS).parquet(arrivals_dir)
    groups = arrivals.groupBy("digest").agg(
        F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "locator")).alias("kept_copy")
    )

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(os.path.join(state_dir, "groups", f"batch={batch}"))

    stream = groups.writeStream.outputMode("update").foreachBatch(write).trigger(availableNow=True)
    run_until_caught_up(stream.option("checkpointLocation", os.path.join(state_dir, "checkpoint")).start())


def read_groups(spark: SparkSession, state_dir: str) -> DataFrame:
    """(digest, group_size, keep_id, locator) as of the last batch."""
    changes = spark.read.schema("digest string, group_size long, kept_copy struct<doc_id: long, locator: string>, batch long")
    latest = F.max_by(F.struct("group_size", "kept_copy"), "batch").alias("now")
    return (
        changes.parquet(os.path.join(state_dir, "groups"))
        .groupBy("digest")
        .agg(latest)
        .select("digest", "now.group_size", F.col("now.kept_copy.doc_id").alias("keep_id"), "now.kept_copy.locator")
    )


def possibly_among(rows: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """``rows`` without most of those whose ``columns`` are not in ``keys``; none that is in ``keys`` goes missing.

    Rows meet the keys by a hash of few values, so what is broadcast has at
    most ``HASH_VALUES`` rows, however many keys there are.
    """
    short = F.pmod(F.xxhash64(*columns), F.lit(HASH_VALUES))
    listed = keys.select(short.alias("_short")).distinct()
    return rows.withColumn("_short", short).join(F.broadcast(listed), "_short", "left_semi").drop("_short")


def clashing_digests(texts: DataFrame, hits: DataFrame, hits_dir: str) -> DataFrame:
    """(digest,) of the ``hits`` that stand for different texts.

    ``texts`` has doc_id, digest, text and file; ``hits`` has digest, keep_id
    and locator. The copy that stays is looked up by its locator, and every
    text with its digest is compared with it. Texts without copies are left
    out before anything is shuffled. ``hits_dir`` is a new folder for the hits.
    """
    hits.select("digest", F.col("keep_id").alias("doc_id"), F.col("locator").alias("file")).write.parquet(hits_dir)
    hits = texts.sparkSession.read.parquet(hits_dir)
    place = ["digest", "doc_id", "file"]
    same_place = [F.col(f"hit.{c}").eqNullSafe(F.col(f"own.{c}")) for c in place]
    own = possibly_among(texts, hits, *place).alias("own")
    stored = hits.alias("hit").join(own, same_place, "left").groupBy("hit.digest").agg(F.min("own.text").alias("stored"))
    # Copies collapse before the shuffle, so a large group costs no more than a small one.
    copies = possibly_among(texts.select("digest", "text"), hits, "digest").distinct()
    return copies.join(stored, "digest").filter(~F.col("text").eqNullSafe(F.col("stored"))).select("digest").distinct()


def mark_copies(docs: DataFrame, digest=content_digest) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) for every row of ``docs``.

    Texts are equal when all their bytes are; a null text counts as empty. Of
    equal texts the largest doc_id stays. A row that repeats an id and its
    text counts as one more copy, and both rows are marked as the kept one. A
    row without an id is kept only where no copy has one.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "exact-copies")
    arrivals_dir = os.path.join(folder, "arrivals")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("digest", digest(F.col("text")))
    texts = texts.withColumn("file", F.input_file_name())
    texts.select("doc_id", "digest", F.col("file").alias("locator")).write.parquet(arrivals_dir)
    follow_arrivals(spark, arrivals_dir, folder)
    arrivals = spark.read.schema(_ARRIVALS).parquet(arrivals_dir).select("doc_id", "digest")
    groups = read_groups(spark, folder)
    marked = arrivals.join(groups.drop("locator"), "digest")
    different = clashing_digests(texts, groups.filter("group_size > 1"), os.path.join(folder, "hits"))
    if not different.isEmpty():
        # Different texts share these digests: group their rows by the text itself.
        clashing = texts.drop("file").join(different, "digest")
        by_text = clashing.groupBy("digest", "text").agg(
            F.count(F.lit(1)).alias("group_size"), F.max("doc_id").alias("keep_id")
        )
        apart = clashing.join(by_text, ["digest", "text"]).select("digest", "doc_id", "group_size", "keep_id")
        marked = marked.join(different, "digest", "left_anti").unionByName(apart)
    return marked.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def without_rows(docs: DataFrame, rows: DataFrame, how: str = "left_anti") -> DataFrame:
    """``docs`` without the rows whose id and text are those of ``rows`` (doc_id, digest); a null text counts as empty."""
    rows = rows.select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
    same = (content_digest(F.coalesce("text", F.lit(""))) == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    return docs.join(rows, same, how)


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, all columns kept."""
    marked = mark_copies(docs)
    rest = without_rows(docs, marked.filter("not kept"))
    # Rows that repeat both id and text are all marked as kept.
    repeated = marked.filter("kept").groupBy("doc_id", "digest").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    if repeated.isEmpty():
        return rest
    once = without_rows(rest, repeated, "left_semi").withColumn("_text", F.coalesce("text", F.lit("")))
    return without_rows(rest, repeated).unionByName(once.dropDuplicates(["doc_id", "_text"]).drop("_text"))


def mark_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    marked = mark_copies(read_corpus_table(spark, tables_dir, "documents", "doc_id", "text"))
    return marked.withColumnRenamed("digest", "text_sha256")
