"""Packing documents into fixed-length training sequences with a controlled mixture.

Every source is a queue of token ids. Rounds of deficit round-robin serve the
queues: a round credits each source with its share of one window, serves the
whole tokens of that credit and carries the rest to the next round. A source
whose share is below ``run`` tokens saves its credit until it covers ``run``.
What is served forms one stream that is cut every ``window`` tokens, so only
the very last sequence of the corpus needs padding.

After ``r`` rounds a source has been served ``unit * floor((r * credit + phase)
/ unit)`` tokens, or all it has; ``unit`` is 1 or ``run``. Because that is a formula and not a running
state, every task places its own documents in the stream by itself: deficits
carry over between windows and partitions without anything passing from one
task to the next.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import read_corpus_table
from cartwheel.llm.words import slices
from cartwheel.session import job_folder

WINDOW = 2048
RUN = 32  # tokens that a source with a smaller share of a window is served at once
END_OF_DOCUMENT = 1
_SCALE = 1 << 16  # credits are whole 65,536ths of a token

# Split pattern of the byte-level vocabulary.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string"
)


def load_encoder(tokenizer_dir: str):
    """The 50k byte-level vocabulary; it gives the ids of ``byte_bpe_50k.json`` from its rank file."""
    import tiktoken

    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {"<|endoftext|>": len(ranks)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode(encoder, text: str, tokenizer_dir: str) -> list[int]:
    """Token ids of a text. The fast encoder gives up on very long runs of white space; the slower one takes them."""
    try:
        return encoder.encode(text, allowed_special="all")
    except ValueError:
        from tokenizers import Tokenizer

        whole = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
        return whole.encode(text, add_special_tokens=False).ids


def tokenize(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Token ids of each text with the end mark, and the document's place in its source within the task.

    Returns doc_id, source, n (ids), block (the task), before (ids of the same
    source earlier in the block) and ids (little-endian 16-bit).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_dir)
        block = TaskContext.get().partitionId()
        served: dict[str, int] = {}
        for batch in batches:
            texts, sources = batch.column(1), batch.column(2).to_pylist()
            for low, high in slices(texts):
                ids, before = [], []
                for text, source in zip(texts.slice(low, high - low).to_pylist(), sources[low:high], strict=True):
                    tokens = encode(encoder, text or "", tokenizer_dir)
                    tokens.append(END_OF_DOCUMENT)
                    before.append(served.get(source, 0))
                    served[source] = before[-1] + len(tokens)
                    ids.append(np.array(tokens, dtype="<u2").tobytes())
                n = [len(x) // 2 for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(low, high - low),
                        pa.array(sources[low:high], pa.string()),
                        pa.array(n, pa.int64()),
                        pa.array([block] * len(n), pa.int64()),
                        pa.array(before, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["doc_id", "source", "n", "block", "before", "ids"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text"), F.coalesce("source", F.lit("")).alias("source"))
    return rows.mapInArrow(run, "doc_id long, source string, n long, block long, before long, ids binary")


class Schedule:
    """Where deficit round-robin puts each token of each source in the packed stream."""

    def __init__(self, totals: dict[str, int], weights: dict[str, float] | None, window: int, run: int):
        self.sources = {source: k for k, source in enumerate(sorted(totals))}
        self.total = np.array([totals[s] for s in self.sources], dtype=np.int64)
        share = np.array([(weights or totals).get(s, 0) for s in self.sources], dtype=float)
        self.credit = np.maximum(1, np.round(share / max(share.sum(), 1e-300) * window * _SCALE)).astype(np.int64)
        self.unit = np.where(self.credit < run * _SCALE, run, 1)
        # Sources of equal share would all reach a full unit in the same round; phases spread them.
        self.phase = (np.arange(len(self.sources)) * self.unit * _SCALE) // max(1, len(self.sources))
        self.last = (self.total + self.unit) * _SCALE // self.credit + 1  # by this round all is served
        self.window = window

    def served(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens each source (columns) has been served after ``rounds`` (rows)."""
        due = np.minimum(rounds[:, None], self.last) * self.credit + self.phase
        return np.minimum(self.total, due // (self.unit * _SCALE) * self.unit)

    def rounds(self, source: int, tokens: np.ndarray) -> np.ndarray:
        """The round that serves each of a source's tokens."""
        unit = self.unit[source]
        return -((self.phase[source] - (tokens // unit + 1) * unit * _SCALE) // self.credit[source])  # rounded up

    def place(self, source: int, start: int, end: int) -> list[tuple[int, int, int]]:
        """(place in the queue, place in the stream, length) of each piece of a source's tokens ``start`` to ``end``."""
        unit = self.unit[source]
        if unit == 1:
            first, last = self.rounds(source, np.array([start, end - 1]))
            rounds = np.arange(first, last + 1)
        else:
            rounds = self.rounds(source, np.arange(start // unit, (end - 1) // unit + 1) * unit)
        earlier, served = self.served(rounds - 1), self.served(rounds)
        at, until = np.maximum(start, earlier[:, source]), np.minimum(end, served[:, source])
        before = served[:, :source].sum(axis=1) + earlier[:, source + 1 :].sum(axis=1)
        pieces: list[tuple[int, int, int]] = []
        for a, b, shift in zip(at.tolist(), until.tolist(), before.tolist(), strict=True):
            while a < b:
                position = a + shift
                length = min(b - a, self.window - position % self.window)
                if pieces and position % self.window and sum(pieces[-1][1:]) == position:
                    pieces[-1] = (pieces[-1][0], pieces[-1][1], pieces[-1][2] + length)
                else:
                    pieces.append((a, position, length))
                a += length
        return pieces


def pack(
    docs: DataFrame,
    tokenizer_dir: str,
    mixture: dict[str, float] | None = None,
    window: int = WINDOW,
    run: int = RUN,
    with_ids: bool = False,
) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    ``mixture`` weighs the sources (default: by their tokens, so all queues
    end together); a source that it leaves out is served last. The number of
    sources must be small, as for any mixture that is set by hand. A smaller
    ``run`` keeps each window closer to the mixture and cuts documents into
    more pieces. Returns one row per piece: doc_id, start (ids of the document
    before it), length, ids_crc32, doc_tokens, sequence_id, offset in the
    sequence, source, and with ``with_ids`` the piece's ids. A null text
    counts as empty and has its end mark only; a null source is the source "";
    a repeated row is packed each time; an empty table gives no pieces.
    """
    spark = docs.sparkSession
    path = f"{job_folder(spark, 'token-ids')}"
    tokenize(docs, tokenizer_dir).write.parquet(path)
    tokens = spark.read.parquet(path)
    blocks = tokens.groupBy("source", "block").agg(F.sum("n").alias("block_n"))
    totals = {r["source"]: r["n"] for r in blocks.groupBy("source").agg(F.sum("block_n").alias("n")).collect()}
    schedule = Schedule(totals, mixture, window, run)
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.select("source", "block", F.coalesce(F.sum("block_n").over(earlier), F.lit(0)).alias("base"))
    placed = tokens.join(bases, ["source", "block"]).select(
        "doc_id", "source", (F.col("base") + F.col("before")).alias("start"), "ids"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            parts: list[np.ndarray] = []
            for doc, source, start, raw in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = np.frombuffer(raw, dtype="<u2").astype("<u4")
                for at, position, length in schedule.place(schedule.sources[source], start, start + len(ids)):
                    part = ids[at - start : at - start + length]
                    sequence, offset = divmod(position, window)
                    rows.append((doc, at - start, length, zlib.crc32(part), len(ids), sequence, offset, source))
                    if with_ids:
                        parts.append(part.astype(np.int32))
            columns = list(zip(*rows, strict=True)) if rows else [()] * 8
            arrays = [pa.array(c, pa.int64()) for c in columns[:7]] + [pa.array(columns[7], pa.string())]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"]
            if with_ids:
                arrays.append(pa.array(parts, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return placed.mapInArrow(cut, _PIECES + (", ids array<int>" if with_ids else ""))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens that mix the sources evenly."""
    docs = read_corpus_table(spark, tables_dir, "documents", "doc_id", "text", "source")
    return pack(docs, os.environ["TOKENIZER_DIR"])
