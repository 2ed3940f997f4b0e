"""Removing passages that an earlier document has already.

A window is ``WINDOW`` consecutive words. Windows are counted like k-mers: the
minimiser of a window is the smallest hash of its runs of ``SEED`` words, and
consecutive windows with the same minimiser travel together, as one packed
string, to the bucket of that minimiser. Equal windows have equal minimisers,
so each bucket can tell by itself which of its windows came before. A first
pass over the minimisers alone finds those that several documents have; only
their windows travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import read_corpus_table
from cartwheel.llm.words import Rolling, find_words, mix, slices, word_hashes
from cartwheel.session import reliable_checkpoint

WINDOW = 50
SEED = 16
CROWDED = 2000  # stretches from which a bucket's windows are dealt out one by one

_SEEDS = Rolling(0xA0761D6478BD642F)
_DIGESTS = Rolling(0xE7037ED1A0B428DB), Rolling(0x8EBC6AF09C88C6E3)


def _stretches(words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first window (a word number over all texts), windows and minimiser of each run of windows."""
    hashes = word_hashes(words)
    n = len(hashes) - WINDOW + 1
    empty = np.zeros(0, dtype=np.int64)
    if n <= 0:
        return empty, empty, empty, empty
    start = np.arange(len(hashes) - SEED + 1)
    least = mix(_SEEDS.stretches(hashes, start, start + SEED))
    reach, places = 1, WINDOW - SEED + 1
    while reach < places:  # each pass doubles the runs that a minimum covers
        step = min(reach, places - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    whole = np.flatnonzero(text[:n] == text[WINDOW - 1 :])
    text, least = text[whole], least[whole]
    new = np.ones(len(whole), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (least[1:] != least[:-1])
    at = np.flatnonzero(new)
    return text[at], whole[at], np.diff(np.append(at, len(whole))), least[at].view(np.int64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in slices(batch.column("text")):
            yield batch.slice(low, high - low)


def find_minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, minimiser) of every run of windows."""
    for part in _parts(batches):
        text, _, _, minimiser = _stretches(find_words(part.column("text")))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(text)), pa.array(minimiser)], names=["doc_id", "minimiser"]
        )


def pack_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(minimiser, doc_id, first, crowded, words) of the runs whose minimiser is in the row's ``shared`` list."""
    for part in _parts(batches):
        words = find_words(part.column("text"))
        text, first, windows, minimiser = _stretches(words)
        shared = part.column("shared")
        owner = pc.list_parent_indices(shared).to_numpy(zero_copy_only=False)
        listed = shared.flatten()
        known = {
            key: crowded
            for *key, crowded in zip(owner.tolist(), listed.field("minimiser").to_pylist(), listed.field("crowded").to_pylist())
            for key in [tuple(key)]
        }
        found = [known.get(key) for key in zip(text.tolist(), minimiser.tolist(), strict=True)]
        keep = np.array([i for i, x in enumerate(found) if x is not None], dtype=np.int64)
        low, high = words.start[first[keep]], words.end[first[keep] + windows[keep] + WINDOW - 2]
        data = words.data.tobytes()
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(minimiser[keep]),
                part.column("doc_id").take(pa.array(text[keep])),
                pa.array(first[keep] - words.first[text[keep]]),
                pa.array([found[i] for i in keep], pa.bool_()),
                pa.array([data[a:b].decode() for a, b in zip(low.tolist(), high.tolist(), strict=True)], pa.string()),
            ],
            names=["minimiser", "doc_id", "first", "crowded", "words"],
        )


def unpack_windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """doc_id, place and two digests, from independent hashes of the words, of every window of packed runs."""
    words = find_words(batch.column("words"))
    windows = np.diff(words.first) - WINDOW + 1
    row = np.repeat(np.arange(len(windows)), windows)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = words.first[row] + inside
    a, b = (mix(r.stretches(word_hashes(words, i), start, start + WINDOW)) for i, r in enumerate(_DIGESTS))
    doc, first = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "first"))
    return doc[row], first[row] + inside, a, b


def _spans(doc: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Windows to remove, consecutive ones as one span of words: (doc_id, low, high)."""
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (place[1:] > place[:-1] + 1)
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(doc)) - 1 if len(doc) else at
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[at], pa.int64()), pa.array(place[at], pa.int64()), pa.array(place[last] + WINDOW, pa.int64())],
        names=["doc_id", "low", "high"],
    )


def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that an earlier document has, from packed runs that are sorted by minimiser."""
    rest: pa.RecordBatch | None = None

    def settle(rows: pa.RecordBatch) -> pa.RecordBatch:
        doc, place, a, b = unpack_windows(rows)
        order = np.lexsort((doc, b, a))
        doc, place, a, b = doc[order], place[order], a[order], b[order]
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        at = np.flatnonzero(new)
        first = np.repeat(doc[at], np.diff(np.append(at, len(doc))))
        return _spans(doc[doc > first], place[doc > first])

    for batch in batches:
        if rest is not None:
            batch = pa.concat_batches([rest, batch])
        if not len(batch):
            continue
        keys = batch.column("minimiser").to_numpy()
        whole = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on in the next batch
        rest = batch.slice(whole)
        for low, high in _bucket_slices(batch.slice(0, whole)):
            yield settle(batch.slice(low, high - low))
    if rest is not None:
        yield settle(rest)


def _bucket_slices(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``rows`` that end where a bucket does."""
    keys = batch.column("minimiser").to_numpy()
    low = 0
    while low < len(keys):
        high = int(np.searchsorted(keys, keys[min(low + rows, len(keys)) - 1], side="right"))
        yield low, high
        low = high


def deal_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, doc_id, place): the windows of packed runs one by one."""
    for batch in batches:
        for low, high in slices(batch.column("words")):
            doc, place, a, b = unpack_windows(batch.slice(low, high - low))
            arrays = [pa.array(x, pa.int64()) for x in (a.view(np.int64), b.view(np.int64), doc, place)]
            yield pa.RecordBatch.from_arrays(arrays, names=["a", "b", "doc_id", "place"])


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, n_words, n_removed): texts without the words of the row's ``spans``."""
    for part in _parts(batches):
        words = find_words(part.column("text"))
        counts = np.diff(words.first)
        removed = np.zeros(len(counts), dtype=np.int64)
        texts = part.column("text").to_pylist()
        for i, spans in enumerate(part.column("spans").to_pylist()):
            if not spans:
                continue
            gone = np.zeros(counts[i], dtype=bool)
            for span in spans:
                gone[span["low"] : span["high"]] = True
            removed[i] = gone.sum()
            start = words.start[words.first[i] : words.first[i + 1]] - words.texts[i]
            edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False]))))
            data = words.data[words.texts[i] : words.texts[i + 1]].tobytes()
            kept, at = [], 0
            for low, high in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
                kept.append(data[at : start[low]])
                at = int(start[high]) if high < len(start) else len(data)
            texts[i] = b"".join([*kept, data[at:]]).decode()
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed)],
            names=["doc_id", "text", "n_words", "n_removed"],
        )


def remove_repeats(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """(doc_id, text, n_words, n_removed) for every document.

    A word goes if it lies in a window of 50 words that also starts in a
    document with a smaller doc_id; windows are judged on the texts as given.
    What stays keeps its white space; a text without repeats is unchanged. A
    null text has no words and stays null. Repeats within one document stay.
    Rows without a doc_id are left out; rows that repeat one are treated
    alike. Buckets of ``crowded`` runs or more, such as those of a passage
    that very many documents share, are spread over tasks window by window.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    met = texts.mapInArrow(find_minimisers, "doc_id long, minimiser long")
    shared = met.groupBy("minimiser").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), (F.count(F.lit(1)) >= crowded).alias("crowded")
    )
    lists = (
        met.join(shared.filter("low < high"), "minimiser")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("minimiser", "crowded")).alias("shared"))
    )
    packed = (
        texts.join(lists, "doc_id", "left")
        .filter("shared is not null")
        .mapInArrow(pack_stretches, "minimiser long, doc_id long, first long, crowded boolean, words string")
    )
    spans = "doc_id long, low long, high long"
    bucketed = packed.filter("not crowded").repartition("minimiser").sortWithinPartitions("minimiser")
    repeats = bucketed.mapInArrow(count_windows, spans)
    dealt = packed.filter("crowded").mapInArrow(deal_windows, "a long, b long, doc_id long, place long")
    firsts = dealt.groupBy("a", "b").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    later = dealt.join(firsts.filter("first_doc < last_doc"), ["a", "b"]).filter("doc_id > first_doc")
    repeats = repeats.union(later.select("doc_id", F.col("place").alias("low"), (F.col("place") + WINDOW).alias("high")))
    per_doc = reliable_checkpoint(repeats.groupBy("doc_id").agg(F.collect_set(F.struct("low", "high")).alias("spans")))
    return texts.join(per_doc, "doc_id", "left").mapInArrow(
        cut_spans, "doc_id long, text string, n_words long, n_removed long"
    )


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from their texts, all other columns kept."""
    cut = remove_repeats(docs.select("doc_id", "text"))
    changed = cut.filter("n_removed > 0").select("doc_id", F.struct("text").alias("cut"))
    text = F.when(F.col("cut").isNotNull(), F.col("cut.text")).otherwise(F.col("text"))
    return docs.join(changed, "doc_id", "left").withColumn("text", text).select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of earlier documents, and the digest of the kept words."""
    cut = remove_repeats(read_corpus_table(spark, tables_dir, "documents", "doc_id", "text"))
    kept = F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(kept), 256).alias("kept_sha256"))
