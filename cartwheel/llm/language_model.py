"""Log probabilities of texts under an n-gram model with deleted interpolation.

The chance of a token is a mixture of its shares among what followed the last
words, the last word and anything at all. How much each share counts depends
on how often the context was seen; these weights are learned by
expectation-maximisation on documents whose own counts are taken out first.

No table of n-grams ever meets every document. Documents are dealt into slices
of bounded size. A slice sends each of its n-grams once, as a 64-bit hash with
a count, to the bucket that adds them up over all slices, and gets the totals
back in the same order. A corpus of n slices sends about n * n rows, so
``slice_bytes`` should grow with the memory of an executor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import read_corpus_table
from cartwheel.llm.words import find_words, mix
from cartwheel.session import reliable_checkpoint

ORDER = 2
SLICE_BYTES = 8 << 20
ASIDE = 8  # every eighth slice teaches the mixture weights
STEPS_PER_OCTAVE = 4  # how finely shares are rounded when the weights are learned
_BEGIN, _END = np.uint64(0x2545F4914F6CDD1D), np.uint64(0x9E6C63D0676A9A99)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_SPACES = np.array([0x20, *range(0x09, 0x0E)], dtype=np.uint8)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers in few bytes: first bytes together, second bytes together and so on, compressed."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers given to ``pack``."""
    planes = np.frombuffer(pa.decompress(packed, n * 8, codec="zstd"), dtype=np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<u8").reshape(n)


def hashed_tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, an end token after each, and where each text starts."""
    words = find_words(pa.concat_arrays(texts.chunks))
    letters = words.data + np.uint8(32) * ((words.data >= ord("A")) & (words.data <= ord("Z")))
    letters = letters[~np.isin(letters, _SPACES)]
    offsets = np.concatenate(([0], np.cumsum(words.end - words.start)))
    spelled = pa.LargeStringArray.from_buffers(len(words.start), pa.py_buffer(offsets), pa.py_buffer(letters))
    coded = spelled.dictionary_encode()
    kinds = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    tokens = np.insert(kinds[coded.indices.to_numpy()], words.first[1:], _END)
    return tokens, words.first[:-1] + np.arange(len(words.first) - 1)


class Slice:
    """Documents of one slice with the hashed n-grams that end at each token."""

    def __init__(self, blocks: pa.Table, order: int):
        parts = [pa.ipc.open_stream(block).read_all() for block in blocks["block"].to_pylist()]
        self.docs = pa.concat_tables(parts).combine_chunks()
        tokens, self.starts = hashed_tokens(self.docs["text"])
        self.lengths = np.diff(np.append(self.starts, len(tokens)))
        grams = []
        for level in range(order):
            before = self.shifted(grams[-1], _BEGIN) * _BASE if grams else np.uint64(0)
            grams.append(mix(tokens + before) & ~np.uint64(3) | np.uint64(level))  # two bits tell its length
        self.kinds, places = np.unique(np.concatenate(grams), return_inverse=True)
        self.places = places.reshape(order, len(tokens))
        self.learned = np.repeat(self.docs["learn"].to_numpy(), self.lengths)

    def shifted(self, values: np.ndarray, first: np.ndarray | int) -> np.ndarray:
        """Each token's predecessor's value; ``first`` at the start of a text."""
        before = np.roll(values, 1)
        before[self.starts] = first
        return before

    def counts(self) -> np.ndarray:
        """How often each of ``kinds`` occurs in the documents to learn from."""
        return np.bincount(self.places[:, self.learned].ravel(), minlength=len(self.kinds))

    def shares(self, totals: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray]:
        """Per n-gram length, each token's share among what followed its context; and how often the longest was seen."""
        found, seen = totals[self.places], np.full(len(self.learned), tokens)
        texts = found[0, -1]  # every text has one end, and the last token is one
        shares = []
        for level in range(len(found)):
            if level:
                seen = self.shifted(found[level - 1], texts)
            shares.append(found[level] / np.maximum(seen, 1))
        return np.array(shares), seen


def deal(docs: DataFrame, slice_bytes: int) -> tuple[DataFrame, int]:
    """``docs`` in compressed blocks, each with the number of its slice, and how many slices there are."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(math.ceil(size / slice_bytes), ASIDE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column(0)))
            numbers, starts = np.unique(batch.column(0).to_numpy(), return_index=True)
            blocks = []
            for low, high in zip(starts, np.append(starts[1:], len(batch)), strict=True):
                part = batch.slice(low, high - low).select(["doc_id", "text", "learn"])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=options) as stream:
                    stream.write_batch(part)
                blocks.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(blocks, pa.binary())], names=["slice", "block"])

    number = F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int")
    return docs.select(number.alias("slice"), "doc_id", "text", "learn").mapInArrow(run, "slice int, block binary"), n


def count_grams(sliced: DataFrame, slices: int, order: int) -> DataFrame:
    """Corpus totals of every slice's n-grams: rows of slice and bucket, in the order of the slice's ``kinds``.

    ``aside`` counts in the slices kept aside alone, and only they get it. One
    row of each bucket also carries its number of different words and of tokens.
    """
    bits = (slices - 1).bit_length()

    def ask(blocks: pa.Table) -> pa.Table:
        part = Slice(blocks, order)
        counts = part.counts()
        bucket = part.kinds >> np.uint64(64 - bits)
        edges = np.flatnonzero(np.diff(bucket, prepend=bucket[:1] + np.uint64(1), append=bucket[-1:] + np.uint64(1)))
        spans = list(zip(edges[:-1], edges[1:], strict=True))
        columns = {
            "slice": pa.array([blocks["slice"][0].as_py()] * len(spans), pa.int32()),
            "bucket": pa.array(bucket[edges[:-1]].astype(np.int32)),
            "n": pa.array([int(high - low) for low, high in spans], pa.int32()),
            "grams": pa.array([pack(np.diff(part.kinds[low:high], prepend=np.uint64(0))) for low, high in spans], pa.binary()),
            "counts": pa.array([pack(counts[low:high]) for low, high in spans], pa.binary()),
        }
        return pa.table(columns)

    def add_up(asked: pa.Table) -> pa.Table:
        sizes = asked["n"].to_pylist()
        grams = [np.cumsum(unpack(g, n), dtype=np.uint64) for g, n in zip(asked["grams"].to_pylist(), sizes, strict=True)]
        kinds, places = np.unique(np.concatenate(grams), return_inverse=True)
        counts = np.concatenate([unpack(c, n) for c, n in zip(asked["counts"].to_pylist(), sizes, strict=True)])
        aside = asked["slice"].to_numpy() % ASIDE == 0
        kept = np.repeat(aside, sizes)
        totals = np.bincount(places, weights=counts, minlength=len(kinds)).astype(np.int64)
        held = np.bincount(places[kept], weights=counts[kept], minlength=len(kinds)).astype(np.int64)
        words = kinds & np.uint64(3) == 0
        spans = np.split(places, np.cumsum(sizes)[:-1])
        once = [0] * (len(sizes) - 1)
        columns = {
            "slice": asked["slice"],
            "bucket": asked["bucket"],
            "n": asked["n"],
            "totals": pa.array([pack(totals[s]) for s in spans], pa.binary()),
            "aside": pa.array([pack(held[s]) if a else None for s, a in zip(spans, aside, strict=True)], pa.binary()),
            "words": pa.array([int(np.count_nonzero(totals[words])), *once], pa.int64()),
            "tokens": pa.array([int(totals[words].sum()), *once], pa.int64()),
            "tokens_aside": pa.array([int(held[words].sum()), *once], pa.int64()),
        }
        return pa.table(columns)

    asked = sliced.groupBy("slice").applyInArrow(ask, "slice int, bucket int, n int, grams binary, counts binary")
    answer = "slice int, bucket int, n int, totals binary, aside binary, words long, tokens long, tokens_aside long"
    return reliable_checkpoint(asked.groupBy("bucket").applyInArrow(add_up, answer))


def read_totals(answers: pa.Table, column: str = "totals") -> np.ndarray:
    answers = answers.sort_by("bucket")
    pairs = zip(answers[column].to_pylist(), answers["n"].to_pylist(), strict=True)
    return np.concatenate([unpack(packed, n) for packed, n in pairs]).astype(np.int64)


def context_class(seen: np.ndarray) -> np.ndarray:
    """Contexts seen about equally often: 0 for none, then one class for each doubling."""
    return np.frexp(seen)[1]


class Mixture:
    """Weights of a uniform share and of the share of each n-gram length, by context class."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    @staticmethod
    def learn(classes: np.ndarray, shares: np.ndarray, counts: np.ndarray, rounds: int = 50) -> Mixture:
        """Expectation-maximisation over ``counts`` tokens with the given class and shares, the uniform one first.

        A class that no token has takes the weights of the class below it. One
        more token with only the uniform and the shortest share keeps every
        text possible.
        """
        lengths = len(shares)
        weights = np.full((65, lengths), 1 / lengths)
        for known in range(65):
            rows = classes == known
            if not rows.any():
                weights[known] = weights[max(known - 1, 0)]
                continue
            for _ in range(rounds):
                parts = weights[known][:, None] * shares[:, rows]
                parts = (parts / parts.sum(axis=0) * counts[rows]).sum(axis=1)
                parts[:2] += 0.5
                weights[known] = parts / parts.sum()
        return Mixture(weights)

    def chances(self, shares: np.ndarray, seen: np.ndarray, uniform: float) -> np.ndarray:
        weights = self.weights[context_class(seen)].T
        return weights[0] * uniform + (weights[1:] * shares).sum(axis=0)


def learn_mixture(sliced: DataFrame, answers: DataFrame, order: int, tokens: int, uniform: float) -> Mixture:
    """Mixture weights from the slices kept aside, with their own counts taken out.

    Tokens are summed up by context class and rounded shares, so what comes to
    the driver is bounded however many tokens there are.
    """
    names = [f"share_{k}" for k in range(order)]

    def run(blocks: pa.Table, found: pa.Table) -> pa.Table:
        part = Slice(blocks, order)
        shares, seen = part.shares(read_totals(found) - read_totals(found, "aside"), tokens)
        steps = np.where(shares > 0, np.rint(-STEPS_PER_OCTAVE * np.log2(np.maximum(shares, 1e-300))), -1)
        cells = pd.DataFrame(dict(zip(names, steps, strict=True)) | {"seen": context_class(seen)})[part.learned]
        return pa.Table.from_pandas(cells.value_counts().reset_index(name="n").astype("int64"), preserve_index=False)

    chosen = f"slice % {ASIDE} = 0"
    pairs = sliced.filter(chosen).groupBy("slice").cogroup(answers.filter(chosen).groupBy("slice"))
    columns = [*names, "seen"]
    cells = pairs.applyInArrow(run, ", ".join(f"{c} long" for c in [*columns, "n"])).groupBy(*columns).agg(F.sum("n").alias("n"))
    cells = cells.orderBy(*columns).toPandas()
    steps = cells[names].to_numpy(dtype=np.float64).T
    shares = np.where(steps >= 0, 2 ** (-steps / STEPS_PER_OCTAVE), 0.0)
    everywhere = np.full((1, len(cells)), uniform)
    return Mixture.learn(cells["seen"].to_numpy(), np.concatenate([everywhere, shares]), cells["n"].to_numpy(dtype=np.float64))


def score_texts(docs: DataFrame, order: int = ORDER, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Log probability (base 10) of every whole text, learned from the rows where ``learn`` is true.

    ``docs`` has doc_id, text and learn. Tokens are words, lower-cased from A to
    Z, and one end after each text; a null text has only its end. ``score`` is
    the model's, ``base_score`` that of word counts plus one. n_tokens and
    n_known count the text's tokens and those seen in learning; train_tokens
    counts the latter's tokens. Repeated rows are counted and scored one by one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("learn", F.lit(False)).alias("learn"))
    sliced, slices = deal(docs, slice_bytes)
    answers = count_grams(sliced, slices, order)
    words, tokens, aside = (int(x or 0) for x in answers.agg(F.sum("words"), F.sum("tokens"), F.sum("tokens_aside")).first())
    mixture = learn_mixture(sliced, answers, order, tokens - aside, 1 / (words + 1))

    def run(blocks: pa.Table, found: pa.Table) -> pa.Table:
        part, totals = Slice(blocks, order), read_totals(found)
        seen = totals[part.places[0]]
        chances = mixture.chances(*part.shares(totals, tokens), 1 / (words + 1))
        columns = {
            "doc_id": part.docs["doc_id"],
            "n_tokens": part.lengths,
            "n_known": np.add.reduceat((seen > 0).astype(np.int64), part.starts),
            "base_score": np.add.reduceat(np.log10((seen + 1) / (tokens + words + 1)), part.starts),
            "score": np.add.reduceat(np.log10(chances), part.starts),
        }
        return pa.table(columns)

    scored = sliced.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = read_corpus_table(spark, tables_dir, "documents", "doc_id", "text").withColumn("learn", ~held_out)
    scored = score_texts(docs).withColumn("held_out", held_out)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
