import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwheel.llm import target_selection


def runs_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_selection_matches_spelled_out_runs(spark, corpus):
    docs, texts = corpus
    odd = {9001: "Ünï code\0x-y  Z9", 9002: "w" * 70_000 + " b c", 9003: "\0", 9004: "a \0 b"}
    texts = texts | odd
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(list(odd.items()), "doc_id long, text string"))
    targets = [texts[1], texts[10], None, "", "b c"]
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    rows = target_selection.select_like(docs.withColumn("rank", F.lit("clash")), target, percent=30).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)

    def bucket(run):
        return zlib.crc32(run.encode()) % 10_000

    source, wanted = Counter(), Counter()
    for counts, group in ((source, texts.values()), (wanted, targets)):
        for text in group:
            counts.update(map(bucket, runs_of(text)[1]))
    all_source, all_wanted = source.total() + 10_000, wanted.total() + 10_000
    expected, eligible = {}, []
    for d, text in texts.items():
        words, runs = runs_of(text)
        weight = sum(
            math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_wanted))) for b in map(bucket, runs)
        )
        h = int(hashlib.sha256(f"42:{d}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[d] = [len(runs), weight, score, None]
        if len(words) >= 20:
            eligible.append((-score, d))
    for rank, (_, d) in enumerate(sorted(eligible)[: 30 * len(eligible) // 100], 1):
        expected[d][3] = rank
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in rows} == expected


def test_joined_checksums():
    import numpy as np

    parts = [(b"", b"x"), (b"ab", b" cd"), (b"left", b" " + b"r" * 300)]
    heads, tails = zip(*parts)
    crc = lambda texts: np.array([zlib.crc32(t) for t in texts], dtype=np.uint32)
    joined = target_selection.join_crc(crc(heads), crc(tails), np.array([len(t) for t in tails]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in parts]


@pytest.mark.parametrize("with_target", [True, False])
def test_empty_tables(spark, corpus, no_documents, with_target):
    docs, target = (no_documents, corpus[0]) if with_target else (corpus[0], no_documents)
    rows = target_selection.select_like(docs, target).collect()
    assert len(rows) == (0 if with_target else len(corpus[1]))
