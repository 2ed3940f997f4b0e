"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint is a bottom-k sketch: the ``SKETCH_SIZE`` smallest distinct
64-bit hashes of the text's runs of five words, ascending. Sketches of parts
merge into the sketch of the whole, and from two sketches follow estimates of
resemblance, containment and the number of distinct shingles. Everything here
is a column expression, so it runs inside any query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import read_corpus_table
from cartwheel.session import reliable_checkpoint

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
_HASHES = 2.0**64


def with_sketch(df: DataFrame, text: str, name: str, size: int = SKETCH_SIZE) -> DataFrame:
    """Add column ``name``: the sketch of column ``text``, an ascending array<long>.

    Words are split at white space and kept as they are. A text of fewer than
    five words has one shingle of all its words; a null, empty or blank text
    has an empty sketch.
    """
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"[ \t-\r]+"), lambda w: w != "")
    hashed = df.withColumn(name, F.transform(words, lambda w: F.xxhash64(w)))
    h = F.col(name)
    # The start positions; their values are looked up in the array of word hashes.
    starts = F.when(F.size(h) >= SHINGLE_WORDS, F.sequence(F.lit(1), F.size(h) - (SHINGLE_WORDS - 1)))
    shingles = F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + (j - 1)) for j in range(SHINGLE_WORDS)]))
    short = F.when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>"))
    return hashed.withColumn(name, smallest(F.coalesce(shingles, short), size))


def smallest(hashes: Column, size: int = SKETCH_SIZE) -> Column:
    """The ``size`` smallest distinct values."""
    return F.slice(F.array_distinct(F.sort_array(hashes)), 1, size)


def merge(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of both texts' shingles together."""
    return smallest(F.concat(a, b), size)


def merge_groups(df: DataFrame, key: str, sketch: str, size: int = SKETCH_SIZE) -> DataFrame:
    """One merged sketch per ``key``: (key, sketch).

    Each task keeps only the smallest hashes of its part of a group before the
    shuffle, so a group of any size merges from short lists.
    """
    hashes = df.select(key, F.explode(sketch).alias("_hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(key).orderBy("_hash"))
    kept = hashes.withColumn("_rank", rank).filter(F.col("_rank") <= size)
    return kept.groupBy(key).agg(F.sort_array(F.collect_list("_hash")).alias(sketch))


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity, 0 to 1; two empty sketches are alike (1)."""
    union = merge(a, b, size)
    shared = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(shared / F.size(union))


def distinct_shingles(sketch: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    span = (F.element_at(sketch, -1).cast("double") + _HASHES / 2) / _HASHES
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / span)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too; 1 for an empty ``a``."""
    both = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, size)))


def as_text(sketch: Column) -> Column:
    """The sketch as one string of 16 hexadecimal digits per hash."""
    return F.concat_ws("", F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")))


def following_ids(ids: DataFrame) -> DataFrame:
    """(doc_id, next_id): the next smaller id of each id; after the smallest comes the largest.

    Ids are ranged over tasks once and written, so every later step sees the
    same ranges; only one row per range meets in a single task.
    """
    ranged = ids.select("doc_id").distinct().repartitionByRange("doc_id")
    ranged = reliable_checkpoint(ranged.withColumn("range", F.spark_partition_id()))
    tops = ranged.groupBy("range").agg(F.max("doc_id").alias("top"))
    below = Window.orderBy("range")
    everywhere = below.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tops = tops.select("range", F.coalesce(F.lag("top").over(below), F.last("top").over(everywhere)).alias("wrap"))
    in_range = Window.partitionBy("range").orderBy(F.desc("doc_id"))
    return (
        ranged.withColumn("next_id", F.lead("doc_id").over(in_range))
        .join(tops, "range")
        .select("doc_id", F.coalesce("next_id", "wrap").alias("next_id"))
    )


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, held against an edited copy and against an unrelated neighbour.

    The edited copy has its last third replaced by the start of the next
    document in descending order of doc_id. The likeness to it shows how a
    fingerprint follows an edit; the likeness to the neighbour shows how
    unrelated texts keep apart.
    """
    docs = read_corpus_table(spark, tables_dir, "documents", "doc_id", "text")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    third = F.floor(F.length("text") / 3).cast("int")
    wanted = (
        docs.select("doc_id", third.alias("wanted"))
        .join(following_ids(docs), "doc_id")
        .select(F.col("doc_id").alias("before_id"), "wanted", F.col("next_id").alias("doc_id"))
    )
    # Each document hands the start of its text and its sketch to the one before it. Both
    # joins take the same shuffled texts, so sketches are made after them.
    handed = with_sketch(docs.join(wanted.hint("merge"), "doc_id"), "text", "next_sketch").select(
        F.col("before_id").alias("doc_id"), F.expr("left(text, wanted)").alias("start"), "next_sketch"
    )
    edited = (
        docs.join(handed.hint("merge"), "doc_id")
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.col("start")))
    )
    edited = with_sketch(edited, "text", "sketch")
    return with_sketch(edited, "edited", "edited_sketch").select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
