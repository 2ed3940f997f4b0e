import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import exact_copies, near_copies, substrings
from cartwheel.llm.components import components


def test_exact_copies_keep_the_largest_id(corpus):
    docs, texts = corpus
    groups = {}
    for doc, text in texts.items():
        groups.setdefault(text or "", []).append(doc)
    expected = {(d, max(g), len(g), d == max(g)) for t, g in groups.items() for d in g}
    marked = exact_copies.mark_copies(docs.withColumn("digest", F.lit(1)).withColumn("keep_id", F.lit(1)))
    assert {tuple(r)[:4] for r in marked.collect()} == expected


def test_texts_that_share_a_digest_stay_apart(corpus):
    docs, texts = corpus
    marked = exact_copies.mark_copies(docs, digest=lambda text: (F.length(text) % 5).cast("string"))
    sizes = Counter(t or "" for t in texts.values())
    assert {(r.doc_id, r.group_size) for r in marked.collect()} == {(d, sizes[t or ""]) for d, t in texts.items()}
    assert marked.count() == len(texts)


def test_copies_are_compared_with_the_stored_text(spark, scratch):
    rows = [(1, "a", "x"), (2, "a", "x"), (3, "b", "y"), (4, "b", "other"), (None, "c", "z"), (None, "c", "w"), (7, "d", "v")]
    spark.createDataFrame(rows, "doc_id long, digest string, text string").repartition(3).write.parquet(f"{scratch}/docs")
    texts = spark.read.parquet(f"{scratch}/docs").withColumn("file", F.input_file_name())
    kept = F.max(F.struct("doc_id", F.col("file").alias("locator"))).alias("kept")
    hits = texts.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), kept).filter("n > 1")
    hits = hits.select("digest", F.col("kept.doc_id").alias("keep_id"), "kept.locator")
    found = exact_copies.clashing_digests(texts, hits, f"{scratch}/hits").collect()
    assert sorted(r.digest for r in found) == ["b", "c"]


def test_state_goes_on_over_restarts(spark, scratch):
    arrivals, state = f"{scratch}/arrivals", f"{scratch}/state"
    for ids in ([1, 5], [3, 9]):
        rows = [(i, "same" if i != 5 else "other", "here") for i in ids]
        spark.createDataFrame(rows, exact_copies._ARRIVALS).write.mode("append").parquet(arrivals)
        exact_copies.follow_arrivals(spark, arrivals, state)
    got = {(r.digest, r.group_size, r.keep_id) for r in exact_copies.read_groups(spark, state).collect()}
    assert got == {("same", 3, 9), ("other", 1, 5)}
    assert spark.conf.get("spark.sql.streaming.stateStore.unloadOnCommit") == "true"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def overlap(a, b):
    a, b = shingles(a), shingles(b)
    return sum((a & b).values()) / max(1, sum((a | b).values())) if a or b else 1.0


def test_overlap_of_multisets(corpus):
    texts = list(corpus[1].values())
    got = near_copies.multiset_overlaps(pa.array(texts))
    assert got == pytest.approx(np.array([[overlap(x, y) for y in texts] for x in texts]))


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    weights = rng.integers(0, 12, size=(2, 400))
    shingle = rng.integers(0, 2**63, size=400).astype(np.uint64)
    text, which = np.nonzero(weights)
    got = near_copies.bag_signatures(2, text, shingle[which], weights[text, which], 4000)
    expected = np.minimum(*weights).sum() / np.maximum(*weights).sum()
    assert (got[0] == got[1]).mean() == pytest.approx(expected, abs=0.035)


def test_a_chain_of_near_copies_is_one_class(spark):
    """Each text resembles only the ones beside it, so no single document could tie the class together."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]
    texts = [" ".join(words[i * 20 : i * 20 + 200]) for i in range(11)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_copies.near_copies(docs).collect()
    assert {(r.doc_id, r.class_id, r.links) for r in got} == {(i, 0, 1 if i in (0, 10) else 2) for i in range(11)}


@pytest.mark.parametrize("block", [1024, 150])
def test_a_pair_is_found_among_many_texts_that_nearly_resemble_it(spark, monkeypatch, block):
    """Made-up pages of one template: only every hundredth has a near copy, and all links are counted."""
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block)
    rng = random.Random(8)
    template = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(200)]
    texts = [" ".join(template + ["".join(rng.choices("klmnop", k=8)) for _ in range(32)]) for _ in range(600)]
    pairs = {i: i + 1 for i in range(0, 600, 100)}
    for a, b in pairs.items():
        texts[b] = texts[a] + " more"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.class_id, r.links) for r in near_copies.near_copies(docs).collect()}
    first = {b: a for a, b in pairs.items()}
    assert got == {(i, first.get(i, i), int(i in pairs or i in first)) for i in range(600)}


def test_every_link_of_a_class_is_counted(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    docs = spark.createDataFrame([(i, " ".join([*words, f"end{i}"])) for i in range(60)], "doc_id long, text string")
    assert {(r.class_id, r.links) for r in near_copies.near_copies(docs).collect()} == {(0, 59)}


def test_near_copies_are_what_links_connect(corpus):
    docs, texts = corpus
    ids = list(texts)
    root = {d: d for d in ids}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            blank = not shingles(texts[a]) or not shingles(texts[b])
            if (texts[a] or "") == (texts[b] or "") or (not blank and overlap(texts[a], texts[b]) >= 0.8):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    got = {r.doc_id: r.class_id for r in near_copies.near_copies(docs).collect()}
    assert got == {d: find(d) for d in ids}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(201, 200)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100), 200: 200, 201: 200}


@pytest.mark.parametrize("crowded", [2000, 3])
def test_repeated_passages_match_brute_force(corpus, crowded):
    docs, texts = corpus
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in texts.items()}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - 49):
            first.setdefault(tuple(words[d][i : i + 50]), d)
    expected = {}
    for d, w in words.items():
        gone = set()
        for i in range(len(w) - 49):
            if first[tuple(w[i : i + 50])] < d:
                gone.update(range(i, i + 50))
        expected[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    rows = substrings.remove_repeats(docs, crowded=crowded).collect()
    got = {r.doc_id: (r.n_words, r.n_removed, " ".join(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in rows}
    assert got == expected
    assert sum(n for _, n, _ in got.values()) > 500
    assert all(r.text == texts[r.doc_id] for r in rows if not r.n_removed)


def test_patterned_long_words_stay_apart(spark):
    """Made-up words whose letters alternate so that sums of powers cancel out."""
    pattern = [bin(i).count("1") % 2 for i in range(2048)]
    words = ["".join("ab"[x ^ flip] for x in pattern) for flip in (0, 1)]
    rest = " ".join(f"w{i}" for i in range(49))
    docs = spark.createDataFrame([(i, f"{word} {rest}") for i, word in enumerate([*words, words[0]])], "doc_id long, text string")
    assert {(r.doc_id, r.n_removed) for r in substrings.remove_repeats(docs).collect()} == {(0, 0), (1, 0), (2, 50)}


def test_steps_keep_columns_and_clean_rows(corpus):
    docs, texts = corpus
    for step in (exact_copies.drop_copies, near_copies.drop_near_copies, substrings.drop_repeats):
        out = step(docs)
        assert out.columns == docs.columns
        assert 70 <= out.count() <= len(texts)


def test_empty_tables(no_documents):
    assert exact_copies.mark_copies(no_documents).count() == 0
    assert near_copies.near_copies(no_documents).count() == 0
    assert substrings.remove_repeats(no_documents).count() == 0


def test_kept_words_digest(spark, data_root):
    row = substrings.remove_repeated_passages(spark, f"{data_root}/sf0.001").filter("n_removed = 0 and n_words > 3").first()
    text = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").filter(F.col("doc_id") == row.doc_id).first().text
    assert row.kept_sha256 == hashlib.sha256(" ".join(re.findall(r"[^\x20\x09-\x0D]+", text)).encode()).hexdigest()


def test_rows_that_repeat_ids_keep_every_text(spark):
    rows = [(1, "x"), (1, "only here"), (2, "x"), (3, "y"), (3, "y"), (None, "x"), (None, "no id"), (None, "no id"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("clash"))
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    expected = [("None", "no id"), ("1", "only here"), ("2", "x"), ("3", "y"), ("5", "")]
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == sorted(expected)
    near = near_copies.drop_near_copies(docs.filter("doc_id is not null")).distinct().collect()
    assert sorted((r.doc_id, r.text) for r in near) == [(1, "only here"), (1, "x"), (3, "y"), (4, None)]
