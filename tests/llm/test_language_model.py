import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import language_model


def tokens_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


@pytest.mark.parametrize(("order", "slice_bytes"), [(2, 1 << 24), (3, 2000)])
def test_scores_match_plain_counts(corpus, order, slice_bytes, monkeypatch):
    docs, texts = corpus
    kept = {}
    learn_mixture = language_model.learn_mixture

    def keep(*args):
        kept["mixture"] = learn_mixture(*args)
        return kept["mixture"]

    monkeypatch.setattr(language_model, "learn_mixture", keep)
    learned = {d for d in texts if d % 4}
    rows = language_model.score_texts(docs.withColumn("learn", F.col("doc_id") % 4 != 0), order, slice_bytes).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    streams = {d: tokens_of(t) for d, t in texts.items()}
    grams = Counter()
    for d in learned:
        padded = ["<s>"] * (order - 1) + streams[d]
        grams[()] += len(streams[d])
        for n in range(1, order):
            grams[("<s>",) * n] += 1
        for i in range(order - 1, len(padded)):
            for n in range(1, order + 1):
                grams[tuple(padded[i - n + 1 : i + 1])] += 1
    total = grams[()]
    kinds = sum(1 for g in grams if len(g) == 1 and g != ("<s>",))
    for r in rows:
        stream = streams[r.doc_id]
        assert (r.n_tokens, r.train_tokens) == (len(stream), total)
        assert r.n_known == sum(grams[(t,)] > 0 for t in stream)
        assert r.base_score == pytest.approx(sum(math.log10((grams[(t,)] + 1) / (total + kinds + 1)) for t in stream))
        padded, score = ["<s>"] * (order - 1) + stream, 0.0
        for i in range(order - 1, len(padded)):
            shares = [1 / (kinds + 1)]
            for n in range(1, order + 1):
                shares.append(grams[tuple(padded[i - n + 1 : i + 1])] / max(grams[tuple(padded[i - n + 1 : i])], 1))
            seen = grams[tuple(padded[i - order + 1 : i])]
            score += math.log10(np.dot(kept["mixture"].weights[seen.bit_length()], shares))
        assert r.score == pytest.approx(score)


def test_contexts_help_on_unseen_text(spark):
    rng = np.random.default_rng(5)
    follows = {f"w{k}": [f"w{j}" for j in rng.integers(0, 300, 3)] for k in range(300)}

    def walk():
        words = [f"w{rng.integers(300)}"]
        while len(words) < 80:
            words.append(follows[words[-1]][rng.integers(3)])
        return " ".join(words)

    docs = spark.createDataFrame([(k, walk(), k % 5 != 0) for k in range(400)], "doc_id long, text string, learn boolean")
    rows = language_model.score_texts(docs).filter("doc_id % 5 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert rows[1] < rows[0] * 2 < 0


def test_mixture_weights_prefer_what_explains_the_tokens():
    shares = np.array([[0.01, 0.01], [0.05, 0.1], [0.9, 0.0]])
    mixture = language_model.Mixture.learn(np.array([3, 0]), shares, np.array([1000.0, 1000.0]))
    assert mixture.weights[3, 2] > 0.95 and mixture.weights[0, 1] > 0.9
    assert np.allclose(mixture.weights.sum(axis=1), 1)


def test_empty_tables(no_documents):
    assert language_model.score_texts(no_documents.withColumn("learn", F.lit(True))).collect() == []
