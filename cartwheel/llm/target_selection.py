"""Selection of documents that resemble a target, by importance resampling.

Words and runs of two and three words are counted in hashed buckets, once over
all documents and once over the target texts. The log ratio of a bucket's two
shares says how typical of the target its runs are; a document's weight adds
these up, and random noise turns the highest weights into a weighted draw.

The bucket of a run is the CRC-32 of its text. It is never spelled out: an
Aho-Corasick automaton over the distinct words of a stretch of text yields, for
each word met, that word's CRC and length, and neighbours' CRCs are joined.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import read_corpus_table
from cartwheel.llm.words import slices
from cartwheel.operators.ordering import prefix_totals, quantile_bucket
from cartwheel.session import reliable_checkpoint

BUCKETS = 10_000
LONGEST_RUN = 3
SLICE_BYTES = 8 << 20  # text that shares one automaton
_END_OF_TEXT = "\0"


def _word_bytes() -> bytes:
    """Lower-case letters, digits and all but ASCII as they are; A-Z lowered; the rest a space."""
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for kept in b"0123456789abcdefghijklmnopqrstuvwxyz":
        table[kept] = kept
    for upper in range(ord("A"), ord("Z") + 1):
        table[upper] = upper + 32
    return bytes(table)


_CLEAN = _word_bytes()


@cache
def _zeros_appended(power: int) -> np.ndarray:
    """What ``2**power`` zero bytes after a text do to its CRC-32, for each byte of it."""
    values = np.arange(256, dtype=np.uint32)
    if power:
        half = _zeros_appended(power - 1)
        return np.stack([_shift(half, _shift(half, values << np.uint32(8 * k))) for k in range(4)])
    table = values
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ (table & np.uint32(1)) * np.uint32(0xEDB88320)
    return np.stack([table, *(values << np.uint32(8 * k) for k in range(3))])


def _shift(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    parts = [table[k][crc >> np.uint32(8 * k) & np.uint32(255)] for k in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


def join_crc(head: np.ndarray, tail: np.ndarray, tail_length: np.ndarray) -> np.ndarray:
    """CRC-32 of texts followed by others, from the CRCs of both and the latter's lengths."""
    crc = head.copy()
    for power in range(int(tail_length.max(initial=0)).bit_length()):
        rows = np.flatnonzero(tail_length >> power & 1)
        crc[rows] = _shift(_zeros_appended(power), crc[rows])
    return crc ^ tail


class WordScanner:
    """An automaton that finds whole words in cleaned text and knows their CRCs."""

    def __init__(self, words: list[str]):
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for place, word in enumerate(words):
            self.automaton.add_word(f" {word} ", place)
        self.automaton.make_automaton()
        raw = [word.encode() for word in words]
        self.crc = np.array([zlib.crc32(word) for word in raw], dtype=np.uint32)
        self.crc_after_space = np.array([zlib.crc32(b" " + word) for word in raw], dtype=np.uint32)
        self.length_after_space = np.array([len(word) + 1 for word in raw], dtype=np.int64)

    def scan(self, text: str) -> np.ndarray:
        """Places of the words of ``text`` in the list, in their order."""
        return np.fromiter(map(itemgetter(1), self.automaton.iter(text)), dtype=np.int64)


def hashed_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of every run of words, and each text's number of words."""
    cleaned = [text.translate(_CLEAN).decode() for text in pc.fill_null(texts, "").cast(pa.binary()).to_pylist()]
    joined = f" {f' {_END_OF_TEXT} '.join(cleaned)} "
    words = sorted({*joined.split(" "), _END_OF_TEXT} - {""})
    scanner = WordScanner(words)
    found = scanner.scan(joined)
    ends = found == words.index(_END_OF_TEXT)
    text, found = np.cumsum(ends)[~ends], found[~ends]
    run, owners, runs = scanner.crc[found], [text], [scanner.crc[found]]
    for more in range(1, LONGEST_RUN):
        last = found[more:]
        run = join_crc(run[: len(last)], scanner.crc_after_space[last], scanner.length_after_space[last])
        whole = text[: len(last)] == text[more:]
        owners.append(text[more:][whole])
        runs.append(run[whole])
    return np.concatenate(owners), np.concatenate(runs) % BUCKETS, np.bincount(text, minlength=len(texts))


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Runs of all of ``texts`` (text) per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for low, high in slices(batch.column(0), SLICE_BYTES):
                total += np.bincount(hashed_runs(batch.column(0).slice(low, high - low))[1], minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "runs"])

    counted = texts.select("text").mapInArrow(count, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs"))
    total = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, runs in counted.collect():  # at most one row a bucket
        total[bucket] = runs
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's share of the target and of the source, rounded down."""
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    pairs = zip(source.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in pairs])


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, n_words, n_features and weight: the sum of the gains of all its runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(1), SLICE_BYTES):
                part = batch.slice(low, high - low)
                text, bucket, words = hashed_runs(part.column(1))
                features = np.bincount(text, minlength=len(part))
                weight = np.bincount(text, weights=gains[bucket], minlength=len(part)).astype(np.int64)
                arrays = [part.column(0), pa.array(words), pa.array(features), pa.array(weight)]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_words", "n_features", "weight"])

    columns = "doc_id long, n_words long, n_features long, weight long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, columns)


def select_like(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` or more, the likelier the more they resemble ``target``.

    ``docs`` has doc_id and text, ``target`` text. Every document comes back
    with n_words, n_features, weight, score (weight plus noise that depends on
    the seed and the id alone) and rank, which counts the drawn ones from the
    highest score on, ties by id, and is null for the others. A null text has no
    words. A document without an id has no score and is not drawn; rows that
    repeat an id are ranked one by one.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))
    eligible = ((F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()).cast("long")
    weighed = weigh(docs, gains).withColumn("score", score)
    scored = reliable_checkpoint(weighed.withColumns({"_from_top": -F.col("score"), "_eligible": eligible}))
    drawn = (scored.agg(F.sum("_eligible")).first()[0] or 0) * percent // 100
    placed = quantile_bucket(scored, [], "_from_top", name="_place")
    ranked = prefix_totals(placed, [], "_place", ["_from_top", "doc_id"], "_eligible", "_ahead")
    rank = F.when((F.col("_eligible") == 1) & (F.col("_ahead") < drawn), F.col("_ahead") + 1)
    return ranked.select("doc_id", "n_features", "weight", "score", rank.cast("long").alias("rank"), "n_words")


def select_benchmark_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn to resemble the benchmark texts."""
    docs = read_corpus_table(spark, tables_dir, "documents", "doc_id", "text")
    return select_like(docs, read_corpus_table(spark, tables_dir, "benchmark", "text"))
