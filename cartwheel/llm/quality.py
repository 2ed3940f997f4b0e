"""Document quality by co-training a content and a metadata classifier.

Two logistic regressions look at different sides of a document: one at its
text, one at its source, language and length. Starting from the labelled
documents, each round lets either view label those of all unlabelled documents
that it is surest of, for the other one to learn from. Both views are then
calibrated on labelled documents kept aside and added up as evidence. Good
quality and toxic content are learned separately, and either can reject a
document.

What the views see of each document is computed once and stored, so a round
reads numbers instead of texts, and only the surest few rows leave the cluster.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import read_corpus_table
from cartwheel.llm.words import find_words, mix, slices, word_hashes
from cartwheel.session import job_folder

LABELLED_ROWS = 6000  # labelled documents to learn from, at most
ROUNDS = 4
SURE_ROWS = 200  # per view, class and round
PART_ROWS = 512
KEEP_FROM = 0.5
TOXIC_ABOVE = 0.5

HASHED_WORDS = 256
METADATA = 128
TELLING_WORDS = 32  # per label, words whose presence alone tells much
_KINDS = np.zeros(256, dtype=np.uint8)  # of bytes: 1 upper case, 2 lower case, 3 digit, 4 sign, 5 beyond ASCII
for _kind, _bytes in enumerate((range(65, 91), range(97, 123), range(48, 58)), start=1):
    _KINDS[list(_bytes)] = _kind
_KINDS[[b for b in range(33, 127) if not chr(b).isalnum()]] = 4
_KINDS[128:] = 5


def content_features(texts: pa.Array, telling: np.ndarray) -> np.ndarray:
    """One row per text: what its words look like, how often they repeat, hashed words, and which ``telling`` ones it has."""
    words = find_words(texts)
    hashes = word_hashes(words)
    n = len(texts)
    counts = np.diff(words.first)
    text = np.repeat(np.arange(n), counts)
    some = np.maximum(counts, 1)
    size = np.maximum(np.diff(words.texts), 1)
    of_byte = np.repeat(np.arange(n), np.diff(words.texts))
    kinds = np.bincount(of_byte * 6 + _KINDS[words.data], minlength=n * 6).reshape(n, 6) / size[:, None]
    last = _KINDS[words.data[words.end - 1]] if len(words.end) else np.zeros(0)
    signs = np.bincount(text, weights=last == 4, minlength=n) / some
    length = np.bincount(text, weights=words.end - words.start, minlength=n) / some
    distinct = np.unique(np.stack([text.astype(np.uint64), hashes]), axis=1)[0].astype(np.int64)
    varied = np.bincount(distinct, minlength=n) / some
    hashed = np.bincount(text * HASHED_WORDS + (hashes % np.uint64(HASHED_WORDS)).astype(np.int64), minlength=n * HASHED_WORDS)
    hashed = np.sqrt(hashed.reshape(n, HASHED_WORDS) / some[:, None])
    shape = [signs, np.log1p(length), varied, np.log1p(counts) / 10, counts == 0]
    has = np.zeros((n, len(telling)))
    if len(telling):
        place = np.minimum(np.searchsorted(telling, hashes), len(telling) - 1)
        found = telling[place] == hashes
        has[text[found], place[found]] = 1
    return np.column_stack([kinds * 4, *shape, hashed, has]).astype(np.float32)


def telling_words(words: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """Hashes of the words whose presence differs most between the classes, given each text's distinct words.

    A few words can decide about a long text, where shares of all words hardly change.
    """
    if len(set(y.tolist())) < 2:
        return np.zeros(0, dtype=np.uint64)
    word, at = np.unique(np.concatenate(words), return_inverse=True)
    of = np.repeat(y, [len(x) for x in words])
    share = [np.bincount(at, weights=of == label, minlength=len(word)) / (y == label).sum() for label in (0, 1)]
    both = np.bincount(at, minlength=len(word)) / len(y)
    apart = np.abs(share[1] - share[0]) / np.sqrt(both * (1 - both) + 1 / len(y))
    return word[np.argsort(-apart, kind="stable")[:TELLING_WORDS]]


def metadata_features(metadata: pd.DataFrame) -> np.ndarray:
    """One row per document: hashed source and language, and its length in steps of powers of two."""
    out = np.zeros((len(metadata), METADATA), dtype=np.float32)
    rows = np.arange(len(metadata))
    sizes = np.log2(metadata["n_chars"].fillna(0).clip(lower=0).astype(float) + 1).astype(int).astype(str)
    for name, column in (("source", metadata["source"]), ("lang", metadata["lang"]), ("size", sizes)):
        seen = pd.util.hash_array((name + "=" + column.fillna("").astype(str)).to_numpy(dtype=object))
        out[rows, (mix(seen) % np.uint64(METADATA)).astype(np.int64)] = 1
    return out


class LogisticView:
    """Logistic regression on one view, with Platt calibration."""

    def __init__(self, penalty: float = 1e-3):
        self.penalty, self.slope, self.shift = penalty, 1.0, 0.0

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 15) -> None:
        """Newton's method; both classes weigh the same."""
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        x = np.column_stack([(x - self.mean) / self.scale, np.ones(len(x))]).astype(float)
        share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
        weight = np.where(y == 1, 0.5 / share, 0.5 / (1 - share)) / len(y)
        self.w = np.zeros(x.shape[1])
        ridge = self.penalty * np.eye(len(self.w))
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ self.w, -30, 30)))
            slope = (weight * np.maximum(p * (1 - p), 1e-6))[:, None] * x
            step = np.linalg.solve(x.T @ slope + ridge, x.T @ (weight * (p - y)) + self.penalty * self.w)
            self.w -= step
            if np.abs(step).max() < 1e-4:
                break

    def margin(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale @ self.w[:-1] + self.w[-1], -30, 30)

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Fit probability = sigmoid(slope * margin + shift) on rows not learned from."""
        m = self.margin(x)
        design = np.column_stack([m, np.ones(len(m))])
        goal = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
        fitted = np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(design @ fitted, -30, 30)))
            slope = np.maximum(p * (1 - p), 1e-6)[:, None] * design
            fitted -= np.clip(np.linalg.solve(design.T @ slope + 1e-2 * np.eye(2), design.T @ (p - goal)), -1, 1)
        self.slope, self.shift = fitted

    def evidence(self, x: np.ndarray) -> np.ndarray:
        """Calibrated log odds."""
        return self.slope * self.margin(x) + self.shift


class CoTrained:
    """Both views of one label, and its log odds among labelled documents."""

    def __init__(self, views: tuple[LogisticView, LogisticView] | None, prior: float):
        self.views, self.prior = views, prior

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Probability of the label; views agree on the prior, which counts once."""
        if self.views is None:
            return np.full(len(content), 1 / (1 + np.exp(-self.prior)))
        odds = self.views[0].evidence(content) + self.views[1].evidence(metadata) - self.prior
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


class QualityModel(NamedTuple):
    """What tells good quality, what tells toxic content, and the ordered hashes of words that both look for."""

    quality: CoTrained
    toxic: CoTrained
    telling: np.ndarray


def co_train(x: np.ndarray, y: np.ndarray, surest: Callable | None = None, rounds: int = ROUNDS) -> CoTrained:
    """Train both views; every fourth labelled row is kept aside for calibration.

    ``surest(views, least, taken)`` finds unlabelled documents that a view is
    sure of beyond ``least`` (for label 0 and 1) and that are not yet ``taken``.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    prior = float(np.log(share / (1 - share)))
    aside = np.arange(len(y)) % 4 == 3
    if any(len(set(part.tolist())) < 2 for part in (y[aside], y[~aside])):
        return CoTrained(None, prior)
    views = LogisticView(), LogisticView()
    # Nine to one, and as much beyond what the label's share says of any document.
    least = [np.log(9) + max(0.0, -prior), np.log(9) + max(0.0, prior)]
    rows, labels, taken = [[x[~aside]], [x[~aside]]], [[y[~aside]], [y[~aside]]], []
    for turn in range(rounds + 1):
        for number, view in enumerate(views):
            view.fit(side(np.concatenate(rows[number]), number), np.concatenate(labels[number]))
            view.calibrate(side(x[aside], number), y[aside])
        if turn == rounds or surest is None:
            break
        found = surest(views, least, taken)
        if not len(found):
            break
        taken += found["doc_id"].tolist()
        for teacher in (0, 1):
            mine = found[found["teacher"] == teacher]
            if len(mine):
                rows[1 - teacher].append(unpack_features(mine["features"].tolist()))
                labels[1 - teacher].append(mine["label"].to_numpy(dtype=float))
    return CoTrained(views, prior)


_COLUMNS = ["doc_id", "text", "source", "lang", "n_chars"]


def features(part: pa.RecordBatch, telling: np.ndarray) -> np.ndarray:
    """What both views see of each document: the content's columns, then those of its metadata."""
    metadata = metadata_features(part.select(["source", "lang", "n_chars"]).to_pandas())
    return np.column_stack([content_features(part.column("text"), telling), metadata]).astype(np.float16)


def side(x: np.ndarray, view: int) -> np.ndarray:
    """The columns of ``features`` that belong to the content (0) or the metadata (1)."""
    return (x[:, :-METADATA] if view == 0 else x[:, -METADATA:]).astype(np.float32)


def unpack_features(rows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows), dtype=np.float16).reshape(len(rows), -1)


def _first_docs(docs: DataFrame, ids: DataFrame, rows: int) -> DataFrame:
    """The ``rows`` documents of ``ids`` that come first in a fixed random order."""
    chosen = ids.withColumn("order", F.xxhash64("doc_id")).orderBy("order", "doc_id").limit(rows).drop("order")
    return docs.join(chosen, "doc_id").select(*_COLUMNS, "good")


def _label_words(found: DataFrame) -> np.ndarray:
    """Telling words of labelled documents, without the ones that ``co_train`` keeps aside."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column("text")):
                part = batch.slice(low, high - low)
                words = find_words(part.column("text"))
                each = [np.unique(x).view(np.int64) for x in np.split(word_hashes(words), words.first[1:-1])]
                arrays = [part.column("doc_id"), part.column("good"), pa.array(each, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "good", "words"])

    rows = found.mapInArrow(distinct, "doc_id long, good int, words array<long>").toArrow().to_pandas()
    rows = rows.sort_values("doc_id", kind="stable")[np.arange(len(rows)) % 4 != 3]
    return telling_words([x.view(np.uint64) for x in rows["words"]], rows["good"].to_numpy())


def store_features(docs: DataFrame, labels: DataFrame, telling: np.ndarray) -> DataFrame:
    """(doc_id, features, quality, toxic, listed) of every row, written to the shared folder.

    ``listed`` tells whether the labels name the document at all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column("text")):
                part = batch.slice(low, high - low)
                packed = pa.array([row.tobytes() for row in features(part, telling)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), packed], names=["doc_id", "features"])

    known = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"), F.lit(True).alias("listed"))
    path = os.path.join(job_folder(docs.sparkSession, "quality"), "features")
    seen = docs.mapInArrow(run, "doc_id long, features binary").join(known, "doc_id", "left")
    seen.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def labelled_features(stored: DataFrame, label: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of at most ``LABELLED_ROWS`` documents, the first in a fixed random order of ids."""
    chosen = stored.filter(F.col(label).isNotNull()).withColumn("order", F.xxhash64("doc_id")).orderBy("order", "doc_id")
    rows = chosen.limit(LABELLED_ROWS).select("doc_id", "features", label).toArrow().to_pandas().sort_values("doc_id", kind="stable")
    x = unpack_features(rows["features"].tolist()) if len(rows) else np.zeros((0, METADATA + 1), dtype=np.float16)
    return x, rows[label].to_numpy(dtype=float)


def feature_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and features of stored rows, few at a time, since the views widen each number."""
    for batch in batches:
        for low in range(0, len(batch), PART_ROWS):
            part = batch.slice(low, PART_ROWS)
            yield part.column("doc_id"), unpack_features(part.column("features").to_pylist())


def surest_documents(stored: DataFrame) -> Callable:
    """The search that ``co_train`` needs, over all stored documents without a label."""
    pool = stored.filter("listed is null and doc_id is not null").select("doc_id", "features")

    def search(views: tuple[LogisticView, LogisticView], least: list[float], taken: list[int]) -> pd.DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, x in feature_parts(batches):
                ids = ids.to_numpy()
                free = ~np.isin(ids, taken)
                for teacher, view in enumerate(views):
                    evidence = view.evidence(side(x, teacher))
                    for label, sure in ((0, -evidence), (1, evidence)):
                        rows = np.flatnonzero(free & (sure > least[label]))
                        rows = rows[np.lexsort((ids[rows], -sure[rows]))[:SURE_ROWS]]
                        names = ["teacher", "label", "doc_id", "sure"]
                        columns = [np.full(len(rows), teacher), np.full(len(rows), label), ids[rows], sure[rows]]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

        found = pool.mapInArrow(run, "teacher long, label long, doc_id long, sure double")
        order = Window.partitionBy("teacher", "label").orderBy(F.desc("sure"), "doc_id")
        found = found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= SURE_ROWS)
        # A document that both views are sure of teaches the metadata view, as the first teacher is the content.
        found = found.groupBy("doc_id").agg(F.min(F.struct("teacher", "label")).alias("best")).select("doc_id", "best.*")
        rows = pool.join(F.broadcast(found), "doc_id").dropDuplicates(["doc_id"])  # at most SURE_ROWS per view and class
        return rows.toArrow().to_pandas().sort_values("doc_id", kind="stable")

    return search


def _known(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, good): the stricter one where a document has several labels."""
    stricter = F.max if label == "toxic" else F.min
    return labels.filter(F.col(label).isNotNull()).groupBy("doc_id").agg(stricter(label).cast("int").alias("good"))


def train(docs: DataFrame, labels: DataFrame) -> tuple[QualityModel, DataFrame]:
    """Learn from ``labels`` (doc_id, quality and toxic, each 0 or 1), joined to ``docs``.

    Returns the model and the stored features of all documents. Without the
    column toxic no document counts as toxic. Each label learns from at most
    ``LABELLED_ROWS`` labelled documents, chosen by a hash of their ids, and
    from the surest of all others.
    """
    docs = _typed(docs)
    if "toxic" not in labels.columns:
        labels = labels.withColumn("toxic", F.lit(None).cast("int"))
    ids = docs.select("doc_id").filter("doc_id is not null").distinct()
    found = [_first_docs(docs, ids.join(_known(labels, x), "doc_id"), LABELLED_ROWS) for x in ("quality", "toxic")]
    telling = np.unique(np.concatenate([_label_words(rows) for rows in found]))
    stored = store_features(docs, labels, telling)
    surest = surest_documents(stored)
    return QualityModel(*(co_train(*labelled_features(stored, x), surest) for x in ("quality", "toxic")), telling), stored


def judge(x: np.ndarray, model: QualityModel, keep_from: float = KEEP_FROM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability of good quality, that of toxic content, and whether the document stays.

    It stays if the first reaches ``keep_from`` and it is not more likely toxic than not.
    """
    score, toxic = (label.score(side(x, 0), side(x, 1)) for label in (model.quality, model.toxic))
    return score, toxic, (score >= keep_from) & (toxic <= TOXIC_ABOVE)


def score_quality(stored: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score, kept, toxic) for every row of the features that ``train`` stored.

    Nulls in any column count as their own value; a null text has no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in feature_parts(batches):
            score, toxic, kept = judge(x, model)
            arrays = [ids, pa.array(score), pa.array(kept), pa.array(toxic)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "score", "kept", "toxic"])

    return stored.select("doc_id", "features").mapInArrow(run, "doc_id long, score double, kept boolean, toxic double")


def _typed(docs: DataFrame) -> DataFrame:
    kinds = dict.fromkeys(("doc_id", "n_chars"), "long")
    return docs.select(*[F.col(c).cast(kinds.get(c, "string")) for c in _COLUMNS])


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the classifier rejects, all columns kept.

    Whole rows pass through the tasks that judge them, so nothing is shuffled.
    """
    model, _ = train(docs, labels)
    kinds = {"n_chars": pa.int64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column("text")):
                part = batch.slice(low, high - low)
                seen = [part.column(c).cast(kinds.get(c, pa.string())) for c in _COLUMNS[1:]]
                yield part.filter(pa.array(judge(features(pa.RecordBatch.from_arrays(seen, names=_COLUMNS[1:]), model.telling), model)[2]))

    return docs.mapInArrow(run, docs.schema)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones."""
    docs = read_corpus_table(spark, tables_dir, "documents", *_COLUMNS)
    model, stored = train(docs, read_corpus_table(spark, tables_dir, "labels", "doc_id", "quality", "toxic"))
    return score_quality(stored, model)
