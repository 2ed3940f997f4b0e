"""Near-duplicate documents by weighted MinHash over word shingles.

A document is the multiset of its runs of five words. BagMinHash gives it a
signature whose places agree between two documents as often as their
multisets overlap (weighted Jaccard). Documents that agree on a band of places
share a bucket. All documents of a bucket are compared with each other by exact
multiset overlap, and linked documents form one class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.components import components
from cartwheel.llm.exact_copies import without_rows
from cartwheel.llm.tables import read_corpus_table
from cartwheel.llm.words import find_words, mix, shingle_hashes, slices
from cartwheel.session import reliable_checkpoint

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
BAND_PLACES = 5
BLOCK_TEXTS = 1024  # a larger bucket is compared block by block
BLOCK_BYTES = 4 << 20
CELLS = 1 << 22  # of a matrix of texts and what they have, filled at a time

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from the upper 53 bits."""
    return ((bits >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53


def count_shingles(text: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, shingle) pairs in order, with their counts."""
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    at = np.flatnonzero(new)
    return text[at], shingle[at], np.diff(np.append(at, len(text)))


def bag_signatures(n_texts: int, text: np.ndarray, shingle: np.ndarray, count: np.ndarray, places: int) -> np.ndarray:
    """BagMinHash signatures, one row per text; infinite where a text has no shingle.

    A weight is covered by the levels [0, 1), [1, 2), [2, 4), [4, 8) and so
    on. Every level of every shingle is a Poisson process of its own, at the
    rate of the level's width, whose points carry a time, a place and a weight
    in the level. A point counts if the shingle's weight exceeds it, so two
    documents share exactly the points below both weights. Points come in
    order of time and a process ends once it is later than all places of its
    text.
    """
    signature = np.full(n_texts * places, np.inf)
    levels = np.where(count > 1, np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64) + 1, 1)
    element = np.repeat(np.arange(len(text)), levels)
    level = np.arange(len(element)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    width = np.maximum(low, 1)
    text, weight = text[element], count[element]
    state = mix(shingle[element] + level.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    time = np.zeros(len(state))
    latest = np.full(n_texts, np.inf)
    while len(state):
        state = state + _STEP
        bits = mix(state)
        time = time - np.log(_uniform(bits)) / width
        more = mix(bits + np.uint64(1))
        place = ((more & np.uint64(0xFFFFFFFF)) % np.uint64(places)).astype(np.int64)
        at = low + ((more >> np.uint64(32)).astype(np.float64) / 2.0**32 * width).astype(np.int64)
        counts = at < weight
        np.minimum.at(signature, text[counts] * places + place[counts], time[counts])
        touched = np.unique(text)
        latest[touched] = signature.reshape(n_texts, places)[touched].max(axis=1)
        live = time < latest[text]
        state, time, text, low, width, weight = (x[live] for x in (state, time, text, low, width, weight))
    return signature.reshape(n_texts, places)


def band_keys(texts: pa.Array) -> list[np.ndarray | None]:
    """The hash of each band of each text's signature; None for a text without words."""
    words = find_words(texts)
    text, shingle, count = count_shingles(*shingle_hashes(words, SHINGLE_WORDS))
    signature = bag_signatures(len(texts), text, shingle, count, BANDS * BAND_PLACES).view(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(texts), BANDS))
    for place in range(BAND_PLACES):
        keys = mix(keys + signature[:, place::BAND_PLACES] * _STEP)
    some = np.diff(words.first) > 0
    return [k if has else None for k, has in zip(keys.view(np.int64), some, strict=True)]


def shared_counts(n: int, owner: np.ndarray, item: np.ndarray) -> np.ndarray:
    """How many items two of ``n`` owners have in common, given distinct (owner, item) pairs."""
    _, item, holders = np.unique(item, return_inverse=True, return_counts=True)
    several = holders > 1
    column = (np.cumsum(several) - 1)[item]
    owner, column = owner[several[item]], column[several[item]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((n, n), dtype=np.float64)
    width = max(1, CELLS // max(n, 1))
    for low in range(0, int(several.sum()), width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        has = np.zeros((n, min(width, int(several.sum()) - low)), dtype=np.float32)
        has[owner[part], column[part] - low] = 1
        shared += has @ has.T
    return shared


def shingles_by_slice(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``count_shingles`` of all texts; hashing letters takes many times their size, so few are hashed at a time."""
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for low, high in slices(texts):
        text, shingle = shingle_hashes(find_words(texts.slice(low, high - low)), SHINGLE_WORDS)
        parts.append(count_shingles(text + low, shingle))
    text, shingle, count = map(np.concatenate, zip(*parts, strict=True))
    return text, shingle, count


def multiset_overlaps(texts: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each two texts; 1 if neither has any."""
    text, shingle, count = shingles_by_slice(texts)
    # The first, second and further occurrences of a shingle are items of their own, which makes the multiset a set.
    turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    item = mix(np.repeat(shingle, count) + turn.astype(np.uint64) * _STEP)
    shared = shared_counts(len(texts), np.repeat(text, count), item)
    sizes = np.bincount(text, weights=count, minlength=len(texts))
    np.fill_diagonal(shared, sizes)
    either = sizes[:, None] + sizes
    either -= shared
    np.divide(shared, np.maximum(either, 1, out=either), out=shared)
    empty = np.flatnonzero(sizes == 0)
    shared[np.ix_(empty, empty)] = 1
    return shared


def smallest_connected(linked: np.ndarray) -> np.ndarray:
    """The smallest row that links connect each row to, for a symmetric matrix of links."""
    root = np.arange(len(linked))
    while True:
        near = np.minimum(root, np.where(linked, root, len(root)).min(axis=1, initial=len(root)))
        lower = root.copy()
        np.minimum.at(lower, root, near)
        lower = np.minimum(lower, near)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def buckets_to_compare(signed: DataFrame) -> DataFrame:
    """(doc_id, digest, buckets): where each text meets others, as an ordered array of (key, blocks).

    ``signed`` has doc_id, digest, keys and size, the bytes of the text. Of
    buckets with the same texts one is enough. ``blocks`` tells into how many
    parts a bucket is dealt.
    """
    members = signed.select("doc_id", "digest", "size", F.explode("keys").alias("key"))
    held = [F.bit_xor(F.xxhash64(F.lit(i), "digest")).alias(f"held_{i}") for i in range(2)]
    buckets = members.groupBy("key").agg(F.count(F.lit(1)).alias("texts"), F.sum("size").alias("bytes"), *held)
    buckets = buckets.filter("texts > 1").groupBy("texts", "bytes", "held_0", "held_1").agg(F.min("key").alias("key"))
    blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("bytes") / BLOCK_BYTES)).cast("int").alias("blocks")
    met = members.join(buckets.select("key", blocks), "key")
    return met.groupBy("doc_id", "digest").agg(F.array_sort(F.collect_list(F.struct("key", "blocks"))).alias("buckets"))


def bucket_links(texts: DataFrame, similarity: float) -> DataFrame:
    """(a, b, links): documents with links in a bucket, and the smallest one that these connect them to.

    ``texts`` has doc_id, text and buckets. Every two blocks of a bucket meet
    in a group of their own, so all its documents are compared. ``links``
    counts a link only in the first bucket that its two documents share.
    """

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("doc_id")
        doc, block = (group[name].to_numpy() for name in ("doc_id", "block"))
        linked = multiset_overlaps(group["text"].combine_chunks()) >= similarity
        np.fill_diagonal(linked, False)
        if group["low"][0] != group["high"][0]:
            linked &= block[:, None] != block
        root = smallest_connected(linked)
        earlier = group["earlier"].combine_chunks()
        owner = np.repeat(np.arange(len(doc)), np.diff(earlier.offsets.to_numpy()))
        counted = linked & (shared_counts(len(doc), owner, earlier.flatten().to_numpy()) == 0)
        some = linked.any(axis=1)
        return pa.table({"a": doc[some], "b": doc[root[some]], "links": counted.sum(axis=1)[some]})

    met = texts.select("doc_id", "text", "buckets", F.explode("buckets").alias("bucket"))
    met = met.select(
        "doc_id",
        "text",
        "bucket.key",
        F.expr("transform(filter(buckets, x -> x.key < bucket.key), x -> x.key)").alias("earlier"),
        F.expr("cast(pmod(xxhash64(doc_id), bucket.blocks) as int)").alias("block"),
        F.explode(F.expr("sequence(0, bucket.blocks - 1)")).alias("other"),
    )
    met = met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    return met.groupBy("key", "low", "high").applyInArrow(compare, "a long, b long, links long")


def near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id, links, digest) for every document.

    Two documents are linked if their multisets of five-word runs overlap by
    ``similarity`` or more; a class is what links connect, named by its
    smallest doc_id; ``links`` counts the document's confirmed links to other
    texts. Equal texts share a class. A text of fewer than five words is one
    run; texts without words are in one class only if they are equal, null
    counting as empty. Rows that repeat a doc_id and its text are one document;
    rows without a doc_id are left out. ``digest`` is the SHA-256 of the text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.filter("doc_id is not null")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(1)):
                part = batch.slice(low, high - low)
                keys = pa.array(band_keys(part.column(1)), pa.list_(pa.int64()))
                sizes = pc.binary_length(part.column(1)).cast(pa.int64())
                arrays = [part.column(0), part.column(2), sizes, keys]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "digest", "size", "keys"])

    digested = texts.withColumn("digest", F.sha2("text", 256))
    signed = reliable_checkpoint(digested.mapInArrow(sign, "doc_id long, digest string, size long, keys array<long>"))
    # One document stands for all with its text.
    firsts = signed.groupBy("digest").agg(
        F.min_by(F.struct("size", "keys"), "doc_id").alias("signed"), F.min("doc_id").alias("doc_id")
    )
    met = buckets_to_compare(firsts.select("doc_id", "digest", "signed.*"))
    compared = digested.join(met, ["doc_id", "digest"]).dropDuplicates(["doc_id", "digest"])
    links = reliable_checkpoint(bucket_links(compared, similarity))
    classes = components(links).withColumnRenamed("node", "doc_id")
    linked = links.groupBy(F.col("a").alias("doc_id")).agg(F.sum("links").alias("links"))
    named = firsts.select("doc_id", "digest").join(classes, "doc_id", "left").join(linked, "doc_id", "left")
    named = named.select("digest", F.coalesce("root", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    return signed.select("doc_id", "digest").distinct().join(named, "digest").select("doc_id", "class_id", "links", "digest")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest doc_id, all columns kept."""
    return without_rows(docs, near_copies(docs.select("doc_id", "text")).filter("doc_id != class_id"))


def find_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_copies(read_corpus_table(spark, tables_dir, "documents", "doc_id", "text"))
