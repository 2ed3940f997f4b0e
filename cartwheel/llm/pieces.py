"""SentencePiece ids that know where in the original text they came from.

Texts are normalised by the model's compiled character map, longest source
first, while every normalised character records the bytes it came from. The
normalised text is encoded stretch by stretch with the sentencepiece library,
and each piece is projected through that record to a span of original bytes.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import read_corpus_table
from cartwheel.llm.words import slices

SPACE = "▁"  # stands for a space in the vocabulary
CACHED_STRETCHES = 500_000


def character_map(compiled: bytes) -> dict[str, str]:
    """Sources and replacements of a compiled character map.

    The map is the size of a double-array trie, the trie in 32-bit units, and
    the replacements, each ended by a zero byte. A unit holds the label of the
    edge that leads to it, the offset to its children and whether it has a
    value.
    """
    if not compiled:
        return {}
    (size,) = struct.unpack_from("<I", compiled)
    units = np.frombuffer(compiled, dtype="<u4", count=size // 4, offset=4).tolist()
    replacements = compiled[4 + size :]
    found: dict[str, str] = {}

    def offset(unit: int) -> int:
        return (unit >> 10) << ((unit & (1 << 9)) >> 6)

    open_nodes = [(0, b"")]
    while open_nodes:
        at, source = open_nodes.pop()
        children = at ^ offset(units[at])
        if units[at] >> 8 & 1:
            value = units[children] & 0x7FFFFFFF
            found[source.decode()] = replacements[value : replacements.index(b"\0", value)].decode()
        for label in range(1, 256):
            child = children ^ label
            if child < len(units) and units[child] & 0x800000FF == label:
                open_nodes.append((child, source + bytes([label])))
    return found


class Normaliser:
    """A model's text normalisation, with the source of every normalised character."""

    def __init__(self, mapping: dict[str, str], add_prefix: bool = True, trim: bool = False):
        self.mapping = {SPACE: " "} | mapping
        sources = sorted(self.mapping, key=len, reverse=True)
        self.sources = regex.compile("|".join(map(regex.escape, sources)))
        self.add_prefix, self.trim = add_prefix, trim

    def __call__(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normalised text, spaces as spaces, and for each of its
        characters and its end the original byte offset; None for the offsets
        if only a space was put in front."""
        prefix = " " if self.add_prefix and text else ""
        if not self.trim and not self.sources.search(text):
            return prefix + text, None
        out: list[str] = []
        low: list[int] = []
        at = place = 0
        for match in chain(self.sources.finditer(text), [None]):
            for char in text[at : match.start() if match else len(text)]:
                out.append(char)
                low.append(place)
                place += len(char.encode())
            if match:
                new = self.mapping[match[0]]
                out.extend(new)
                low.extend([place] * len(new))
                place += len(match[0].encode())
                at = match.end()
        if self.trim:
            keep = [i for i, c in enumerate(out) if c != " " or (i + 1 < len(out) and out[i + 1] != " ")]
            while keep and out[keep[0]] == " ":
                del keep[0]
            out, low, place = [out[i] for i in keep], [low[i] for i in keep], low[keep[-1]] + 1 if keep else 0
            prefix = prefix if out else ""
        return prefix + "".join(out), np.array([0] * len(prefix) + low + [place])


class PieceEncoder:
    """Encodes texts with a SentencePiece model that falls back to bytes."""

    def __init__(self, model_file: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(self.model.serialized_model_proto())
        spec = proto.normalizer_spec
        if not (proto.trainer_spec.byte_fallback and spec.add_dummy_prefix and spec.escape_whitespaces):
            raise ValueError("the model must fall back to bytes and mark spaces, one in front included")
        self.normalise = Normaliser(character_map(spec.precompiled_charsmap), trim=spec.remove_extra_whitespaces)
        pieces = [(p.piece, p.type) for p in proto.pieces]
        # Where no piece goes on from a letter to a space, stretches that begin with spaces encode by themselves.
        whole = any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces)
        self.stretches = re.compile(r"(?s).+" if whole else r" +[^ ]*")
        self.by_space = not whole
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        # Bytes of each piece in the normalised text.
        self.widths = np.array([1 if t == kinds.BYTE else len(p.replace(SPACE, " ").encode()) for p, t in pieces])
        self._forget()

    def _forget(self) -> None:
        self.known = {"": 0}
        self.ids = np.array([self.model.piece_to_id(SPACE)], dtype=np.int32)
        self.bounds = np.array([0, 1])

    def _split(self, text: str) -> list[str]:
        """Stretches of normalised text, each without its first space, which the library puts back."""
        if self.by_space and text and "  " not in text:
            return text[1:].split(" ")
        return [part[1:] for part in self.stretches.findall(text)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Bounds of each text's pieces, and every piece's id, first byte and end in its text."""
        normal = [self.normalise(text) for text in texts]
        parts = [self._split(text) for text, _ in normal]
        if len(self.known) > CACHED_STRETCHES:
            self._forget()
        new = list({part for row in parts for part in row if part not in self.known})
        encoded = self.model.encode(new, num_threads=1)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        sizes = np.fromiter(map(len, encoded), np.int64, len(new))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.int32, sizes.sum())])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])

        slots = np.fromiter(map(self.known.__getitem__, chain.from_iterable(parts)), np.int64)
        sizes = self.bounds[slots + 1] - self.bounds[slots]
        after = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.arange(after[-1]) + np.repeat(self.bounds[slots] - after[:-1], sizes)]
        bounds = after[np.concatenate(([0], np.cumsum([len(row) for row in parts], dtype=np.int64)))]
        sums = np.concatenate(([0], np.cumsum(self.widths[ids])))
        base = np.repeat(sums[bounds[:-1]], np.diff(bounds))
        starts, ends = sums[:-1] - base, sums[1:] - base
        for i, (text, offsets) in enumerate(normal):
            span = slice(bounds[i], bounds[i + 1])
            starts[span], ends[span] = project(text, offsets, starts[span], ends[span])
        return bounds, ids, starts, ends


def project(text: str, offsets: np.ndarray | None, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans of the normalised text as byte spans of the original."""
    if offsets is None:
        return np.maximum(starts - 1, 0), ends - 1
    sizes = [len(c.encode()) for c in text]
    char = np.append(np.repeat(np.arange(len(text)), sizes), len(text))
    return offsets[char[starts]], offsets[char[ends - 1] + 1]


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, starts, ends, decoded) for every document.

    ``ids`` are those of the sentencepiece library without begin and end
    marks; piece ``i`` covers the original bytes ``starts[i]`` to ``ends[i]``;
    the space that the model puts in front covers none. ``decoded`` is the
    library's decoding of the ids. A null text counts as empty and has no ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_file)
        for batch in batches:
            for low, high in slices(batch.column(1)):
                part = batch.slice(low, high - low)
                bounds, *pieces = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x, pa.int32())) for x in pieces]
                decoded = pa.array(encoder.model.decode(lists[0].to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *lists, decoded], names=["doc_id", "ids", "starts", "ends", "decoded"]
                )

    schema = "doc_id long, ids array<int>, starts array<int>, ends array<int>, decoded string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    docs = read_corpus_table(spark, tables_dir, "documents", "doc_id", "text")
    encoded = encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).cast("long").alias("n_bytes"),
    )
