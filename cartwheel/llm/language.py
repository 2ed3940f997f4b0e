"""Language identification by sparse logistic regression on character n-grams.

A text becomes TF-IDF weights of its hashed runs of one to three letters. One
weight vector per language is learned with the follow-the-regularised-leader
rule, whose L1 and L2 penalties leave most weights at zero, and a temperature
fitted on rows kept aside makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import read_corpus_table
from cartwheel.llm.words import slices

UNDETERMINED = "und"
GRAMS = (1, 2, 3)
FEATURES = 1 << 15
TRAINING_ROWS = 6000  # labelled texts that the weights are learned from
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


@cache
def _letters() -> np.ndarray:
    """Lower-case code of every letter of the basic plane; a space for all else."""
    codes = np.full(1 << 16, 0x20, dtype=np.uint64)
    for code in range(1 << 16):
        if chr(code).isalpha():
            lower = chr(code).lower()
            codes[code] = ord(lower) if len(lower) == 1 else code
    return codes


def letter_codes(text: str) -> np.ndarray:
    """Lower-case letters of a text with other characters as spaces; empty if it has no letter."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    letters = _letters()[np.minimum(codes, 0xFFFF)]
    for code in np.unique(codes[codes > 0xFFFF]).tolist():
        letters[codes == code] = code if chr(code).isalpha() else 0x20
    return letters if (letters != 0x20).any() else letters[:0]


def gram_counts(text: str) -> np.ndarray | None:
    """Counts of the hashed n-grams of a whole text; None if it has no letter."""
    codes = letter_codes(text)
    if not len(codes):
        return None
    codes = np.concatenate(([0x20], codes, [0x20])).astype(np.uint64)
    counts = np.zeros(FEATURES, dtype=np.int64)
    for n in GRAMS:
        packed = np.full(len(codes) - n + 1, n, dtype=np.uint64)
        for k in range(n):
            packed = (packed << np.uint64(20)) + codes[k : len(codes) - n + 1 + k]
        place = (packed * _GOLDEN) >> np.uint64(64 - (FEATURES.bit_length() - 1))
        counts += np.bincount(place.astype(np.int64), minlength=FEATURES)
    return counts


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's features, as a vector of length 1."""
    places = np.flatnonzero(counts)
    values = np.log1p(counts[places]) * idf[places]
    return places, values / max(np.sqrt((values**2).sum()), 1e-12)


class FtrlClassifier:
    """Multinomial logistic regression trained by follow-the-regularised-leader."""

    def __init__(self, classes: int, rate: float = 0.5, l1: float = 0.02, l2: float = 0.1):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z = np.zeros((FEATURES, classes))
        self.n = np.zeros((FEATURES, classes))

    def weights(self, places: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[places], self.n[places]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) > self.l1, shrunk / ((1 + np.sqrt(n)) / self.rate + self.l2), 0.0)

    def learn(self, places: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(places)
        error = softmax(values @ w)
        error[label] -= 1
        gradient = values[:, None] * error
        before = self.n[places]
        after = before + gradient**2
        self.z[places] += gradient - (np.sqrt(after) - np.sqrt(before)) / self.rate * w
        self.n[places] = after


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which their labels are likeliest."""
    choices = np.geomspace(0.02, 20, 200)
    rows = np.arange(len(labels))
    loss = [-np.log(softmax(scores / t)[rows, labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


class LanguageModel:
    """Learned weights with what they need to score a text."""

    def __init__(self, languages: list[str], idf: np.ndarray, weights: np.ndarray, temperature: float):
        self.languages, self.idf, self.weights, self.temperature = languages, idf, weights, temperature

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without a letter."""
        counts = gram_counts(text or "")
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0
        places, values = tf_idf(counts, self.idf)
        chances = softmax(values @ self.weights[places] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """How many of all texts have each feature, and how many have any."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES + 1, dtype=np.int64)
        for batch in batches:
            for low, high in slices(batch.column(0)):
                for text in batch.column(0).slice(low, high - low).to_pylist():
                    counts = gram_counts(text or "")
                    if counts is not None:
                        total[:-1] += counts > 0
                        total[-1] += 1
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["place", "texts"])

    rows = texts.select("text").mapInArrow(count, "place long, texts long").groupBy("place").agg(F.sum("texts"))
    total = np.zeros(FEATURES + 1, dtype=np.int64)
    for place, n in rows.collect():  # as many rows as features
        total[place] = n
    return total[:-1], int(total[-1])


def train(labelled: DataFrame, rows: int = TRAINING_ROWS, passes: int = 2) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang).

    Feature weights count all its texts; the classifier learns from the
    ``rows`` of them that come first in a fixed random order of their ids,
    and a fifth of those is kept aside for the temperature. Rows without a
    language are left out. Without any row the model answers ``und``.
    """
    labelled = labelled.filter("lang is not null")
    frequencies, n = document_frequencies(labelled)
    idf = np.log((1 + n) / (1 + frequencies)) + 1

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts = gram_counts(text or "")
                if counts is not None:
                    places, values = tf_idf(counts, idf)
                    found.append((places.astype(np.int32), values.astype(np.float32), lang))
            columns = list(zip(*found, strict=True)) or [(), (), ()]
            kinds = pa.list_(pa.int32()), pa.list_(pa.float32()), pa.string()
            arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["places", "values", "lang"])

    order = F.xxhash64("doc_id")
    chosen = labelled.select("doc_id", order.alias("order")).orderBy("order", "doc_id").limit(rows).select("doc_id")
    sample = labelled.join(chosen, "doc_id", "left_semi").select("text", "lang")
    sample = sample.mapInArrow(features, "places array<int>, values array<float>, lang string").toArrow().to_pandas()
    languages = sorted(set(sample["lang"]))
    if not languages:
        return LanguageModel([], idf, np.zeros((FEATURES, 0)), 1.0)
    sample = sample.sort_values("lang", kind="stable").sample(frac=1, random_state=7)
    examples = list(zip(sample["places"], sample["values"], map(languages.index, sample["lang"]), strict=True))
    aside, learned = examples[: len(examples) // 5], examples[len(examples) // 5 :]
    model = FtrlClassifier(len(languages))
    for _ in range(passes):
        for places, values, label in learned:
            model.learn(places, values, label)
    weights = model.weights()
    scores = np.array([values @ weights[places] for places, values, _ in aside]).reshape(-1, len(languages))
    labels = np.array([label for *_, label in aside], dtype=np.int64)
    return LanguageModel(languages, idf, weights, fit_temperature(scores, labels) if len(aside) else 1.0)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (with text) as doc_id, lang_pred and score, from the whole text of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(1)):
                part = batch.slice(low, high - low)
                names, scores = zip(*map(model.predict, part.column(1).to_pylist()), strict=True)
                arrays = [part.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed third of the ids, which training never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_corpus_table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    predicted = identify(docs, model)
    return predicted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
