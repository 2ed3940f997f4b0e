import hashlib
import os
import re
import struct
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import chat, fingerprints, language, packing, pieces, quality, url_rules
from cartwheel.llm.tables import read_corpus_table


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize(("mixture", "run"), [(None, 256), ({"s1": 3, "s2": 1}, 16)])
def test_every_token_is_packed_once(corpus, tokenizer_dir, mixture, run):
    from tokenizers import Tokenizer

    docs, texts = corpus
    window = 512
    rows = packing.pack(docs.withColumn("start", F.lit(1)), tokenizer_dir, mixture, window, run, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    ids = {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for d, t in texts.items()}
    found = {d: [] for d in texts}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(found[r.doc_id]) and r.length == len(r.ids) and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{r.length}I", *r.ids))
        found[r.doc_id] += r.ids
    assert found == ids
    places = sorted((r.sequence_id * window + r.offset, r.length) for r in rows)
    assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    assert all(r.offset + r.length <= window for r in rows)


def test_windows_hold_the_mixture():
    schedule = packing.Schedule({"a": 600_000, "b": 300_000, "c": 100_000}, None, 2048, 64)
    mix = np.zeros((489, 3))
    for source, k in schedule.sources.items():
        for start in range(0, schedule.total[k], 50_000):
            for _, position, length in schedule.place(k, start, start + 50_000):
                mix[position // 2048, k] += length
    assert mix.sum(axis=1)[:-1].tolist() == [2048] * 488
    assert np.abs(mix[:-1] / 2048 - [0.6, 0.3, 0.1]).max() < 0.1
    assert np.abs(mix[:400].mean(axis=0) / 2048 - [0.6, 0.3, 0.1]).max() < 0.001


def test_every_window_holds_every_source():
    schedule = packing.Schedule({f"s{k:02}": 10_007 for k in range(20)} | {"small": 300}, None, 2048, packing.RUN)
    mix = np.zeros((99, 21), dtype=int)
    taken = np.zeros(schedule.total.sum(), dtype=int)
    for k in range(21):
        for start in range(0, schedule.total[k], 777):
            for _, position, length in schedule.place(k, start, min(start + 777, schedule.total[k])):
                mix[position // 2048, k] += length
                taken[position : position + length] += 1
    assert (taken == 1).all()
    equal = mix[:97, [k for source, k in schedule.sources.items() if source != "small"]]
    # Where the small source is served a run of its own, the window is that much shorter for the others.
    assert np.abs(equal - 2048 * 10_007 / schedule.total.sum()).max() <= packing.RUN


def test_sources_outside_the_mixture_come_last():
    schedule = packing.Schedule({"a": 40_000_000, "b": 50_000}, {"a": 1}, 2048, packing.RUN)
    assert min(position for _, position, _ in schedule.place(1, 0, 50_000)) >= 39_000_000


def test_a_very_long_run_of_white_space_is_encoded(tokenizer_dir):
    from tokenizers import Tokenizer

    text = "a" + " " * 1_500_000 + "b"
    expected = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert packing.encode(packing.load_encoder(tokenizer_dir), text, tokenizer_dir) == expected


def test_special_token_text_matches_the_tokenizer(tokenizer_dir):
    from tokenizers import Tokenizer

    text = "a <|endoftext|> b<|endoftext|>"
    expected = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert packing.load_encoder(tokenizer_dir).encode(text, allowed_special="all") == expected


def test_sketches_estimate_set_measures(spark):
    words = [f"w{i}" for i in range(3000)]
    rows = [(1, " ".join(words[:2000]), " ".join(words[1000:])), (2, "a b", "a b"), (3, None, " "), (4, "a b", "c")]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    df = fingerprints.with_sketch(fingerprints.with_sketch(df, "a", "x", 1024), "b", "y", 1024)
    x, y = F.col("x"), F.col("y")
    got = df.orderBy("id").select(
        fingerprints.resemblance(x, y, 1024), fingerprints.containment(x, y, 1024), fingerprints.distinct_shingles(x, 1024)
    ).collect()
    assert got[0][0] == pytest.approx(996 / 2996, abs=0.05)
    assert got[0][1] == pytest.approx(0.5, abs=0.08)
    assert got[0][2] == pytest.approx(1996, rel=0.12)
    assert [tuple(r) for r in got[1:]] == [(1, 1, 1), (1, 1, 0), (0, 0, 1)]


def test_sketches_of_parts_merge(corpus):
    docs, _ = corpus
    sketched = fingerprints.with_sketch(docs.select("doc_id", "text", F.lit(1).alias("key")), "text", "sketch")
    every = sorted({h for r in sketched.collect() for h in r.sketch})[:128]
    assert fingerprints.merge_groups(sketched, "key", "sketch").first().sketch == every


def test_following_ids_go_round(corpus):
    docs, texts = corpus
    ids = sorted(texts, reverse=True)
    got = {r.doc_id: r.next_id for r in fingerprints.following_ids(docs).collect()}
    assert got == dict(zip(ids, ids[1:] + ids[:1], strict=True))


def test_edited_texts(spark, data_root):
    rows = read_corpus_table(spark, f"{data_root}/sf0.001", "documents").orderBy(F.desc("doc_id")).collect()
    got = {r.doc_id: r for r in fingerprints.fingerprint_documents(spark, f"{data_root}/sf0.001").collect()}
    for row, after in zip(rows, rows[1:] + rows[:1], strict=True):
        text, third = row.text or "", len(row.text or "") // 3
        edited = text[: len(text) - third] + (after.text or "")[:third]
        assert got[row.doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[row.doc_id].n_chars == len(text)
    assert np.median([r.near_edited for r in got.values()]) == pytest.approx(0.5, abs=0.15)


def test_verdicts_match_sql(spark, data_root):
    pages = f"{data_root}/sf0.01/pages.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{pages}'")
    expected = con.execute(url_rules.JUDGED_PAGES_SQL).fetchall()
    assert {tuple(r) for r in url_rules.judge_pages(spark, f"{data_root}/sf0.01").collect()} == set(expected)


def test_rules_with_one_prefix_are_told_apart(spark, monkeypatch):
    urls = ["x://a.com/", "x://b.example.com/en/", "x://www.example.com/en/1", "x://a.net/fr/", "x://a.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    monkeypatch.setattr(url_rules, "PREFIX_DIGITS", 0)  # every rule has the empty prefix
    got = {r.page_id: r.rule for r in url_rules.judge(pages, rules).collect()}
    assert got == {0: "com/", 1: "example.com/en/", 2: "www.example.com/en/", 3: "net/fr/", 4: None}


def test_odd_urls(spark):
    urls = [None, "no scheme", "http://", "HTTP://WWW.Example.COM", "x://a.com/?q", "x://com/", "x://notcom/", "x://É.net/es/a#b", "x://net/es"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("x"))
    rules = spark.createDataFrame([*url_rules.RULES, (None, "/", "block"), ("com", "/", "block")], "host string, path string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge(pages, rules).collect()}
    assert got == {
        0: ("", "", None, "allow"),
        1: ("", "", None, "allow"),
        2: ("", "", None, "allow"),
        3: ("www.example.com", "", None, "allow"),
        4: ("a.com", "/", "com/", "block"),
        5: ("com", "/", "com/", "block"),
        6: ("notcom", "/", None, "allow"),
        7: ("É.net", "/es/a", "net/es/", "block"),
        8: ("net", "/es", None, "allow"),
    }


def test_maximal_conversations_match_sql(spark, data_root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW conversations AS SELECT * FROM '{data_root}/sf0.01/conversations.parquet'")
    expected = con.execute(chat.MAXIMAL_CONVERSATIONS_SQL).fetchall()
    got = chat.format_conversations(spark, f"{data_root}/sf0.01").select("conv_id", "n_turns").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_snapshots_collapse(spark):
    # Invented chat turns.
    said = {
        1: [("user", "hi")],
        2: [("user", "hi"), ("assistant", "hello")],
        3: [("user", "hi"), ("assistant", "hello"), ("user", None)],
        4: [("user", "hi"), ("assistant", "hello"), ("user", "")],
        5: [("assistant", "hello"), ("user", "hi")],
        6: [("user", "hi"), ("assistant", "hello"), ("user", None)],
        None: [("user", "lost")],
    }
    rows = [(c, i, role, text) for c, turns in said.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + rows[:2], "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r.text for r in chat.render(chat.collapse_snapshots(turns)).collect()}
    assert sorted(got) == [3, 4, 5]
    assert got[5] == "<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\nhi<|im_end|>\n"


def test_pieces_equal_the_library(corpus, tokenizer_dir):
    import sentencepiece

    docs, texts = corpus
    model_file = f"{tokenizer_dir}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    for r in pieces.encode_pieces(docs, model_file).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode(text)
        assert r.decoded == library.decode(r.ids)
        data = text.encode()
        assert b"".join(data[a:b] for a, b in zip(r.starts, r.ends, strict=True)) == data


@pytest.mark.parametrize("text", ["", " ", "  ", " a", "a  b ", "▁", "a▁b", "\n x", "a\0b", "😀", "<s> </s>", "   "])
def test_odd_texts_encode_as_in_the_library(tokenizer_dir, text):
    encoder = pieces.PieceEncoder(f"{tokenizer_dir}/piece_bpe_32k.model")
    _, ids, _, _ = encoder.encode([text])
    assert ids.tolist() == encoder.model.encode(text)


def test_compiled_character_map():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    library = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc", add_dummy_prefix=False, escape_whitespaces=False, remove_extra_whitespaces=False
    )
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(library.serialized_model_proto())
    normalise = pieces.Normaliser(pieces.character_map(proto.normalizer_spec.precompiled_charsmap), add_prefix=False)
    for text in ["ﬁ ½ ｶﾞ Ａ　x é", "plain", "㍿ⅷ.", "e\u0301\u0323"]:
        assert normalise(text)[0] == library.normalize(text)
    normal, offsets = normalise("aﬁ½b")
    assert (normal, offsets.tolist()) == ("afi1⁄2b", [0, 1, 1, 4, 4, 4, 6, 7])


def test_language_of_held_out_texts(spark, data_root):
    tables = f"{data_root}/sf0.01"
    known = read_corpus_table(spark, tables, "documents", "doc_id", "text", "lang").withColumnRenamed("text", "body")
    got = language.identify_documents(spark, tables).join(known, "doc_id").filter("held_out and lang is not null").collect()
    scored = [r for r in got if re.search(r"[^\W\d_]", r.body or "")]
    right = np.mean([r.lang_pred == r.lang for r in scored])
    assert right > 0.95
    assert abs(np.mean([r.score for r in scored]) - right) < 0.06
    assert all(0 <= r.score <= 1 for r in got)


def test_language_without_letters_or_rows(spark, corpus, no_documents):
    rows = [(1, None), (2, ""), (3, "12 !? 3"), (4, "the letters")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    model = language.train(corpus[0].withColumn("lang", F.lit("xx")))
    assert [r.lang_pred for r in language.identify(texts, model).orderBy("doc_id").collect()] == ["und", "und", "und", "xx"]
    assert {r.lang_pred for r in language.identify(texts, language.train(no_documents)).collect()} == {"und"}


def test_quality_of_documents_not_learned_from(spark, data_root):
    docs = read_corpus_table(spark, f"{data_root}/sf0.1", "documents")
    labels = read_corpus_table(spark, f"{data_root}/sf0.1", "labels")
    aside = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0
    model, stored = quality.train(docs, labels.filter(~aside))
    rows = quality.score_quality(stored, model).join(labels.filter(aside).withColumnRenamed("toxic", "toxic_label"), "doc_id").collect()
    good, bad = [r.kept for r in rows if r.quality == 1 and not r.toxic_label], [r.kept for r in rows if r.quality == 0]
    toxic = [r.kept for r in rows if r.toxic_label]
    assert np.mean(good) > 0.97
    assert np.mean(bad) < 0.2
    assert np.mean(toxic) < 0.2


def test_quality_of_odd_rows(corpus, no_documents, spark):
    docs, texts = corpus
    labels = spark.createDataFrame([(d, d % 2) for d in texts] + [(None, 1), (5, None)], "doc_id long, quality int")
    out = quality.drop_low_quality(docs.withColumn("score", F.lit(1)), labels)
    assert out.columns == [*docs.columns, "score"]
    kept = sorted(r.doc_id for r in out.collect())
    model, stored = quality.train(docs, labels)
    rows = quality.score_quality(stored, model).collect()
    assert kept == sorted(r.doc_id for r in rows if r.kept) and len(rows) == len(texts)
    for some, known in ((docs, labels.limit(0)), (no_documents, labels)):
        model, stored = quality.train(some, known)
        assert quality.score_quality(stored, model).count() == some.count()


def test_surest_documents_come_from_all_unlabelled_ones(corpus, spark, monkeypatch):
    monkeypatch.setattr(quality, "SURE_ROWS", 5)
    docs, texts = corpus
    labels = spark.createDataFrame([(d, d % 2) for d in list(texts)[:30]], "doc_id long, quality int").withColumn("toxic", F.lit(0))
    stored = quality.store_features(quality._typed(docs), labels, np.zeros(0, dtype=np.uint64))
    rows = stored.toPandas()
    x, rng = quality.unpack_features(rows["features"].tolist()), np.random.default_rng(0)
    views = quality.LogisticView(), quality.LogisticView()
    for number, view in enumerate(views):
        view.fit(quality.side(x, number), rng.integers(0, 2, len(x)).astype(float))
    taken = rows["doc_id"][rows["listed"].isna()].tolist()[:7]
    free = rows["listed"].isna() & ~rows["doc_id"].isin(taken)
    expected = {}
    for teacher in (1, 0):
        evidence = views[teacher].evidence(quality.side(x, teacher))
        for label, sure in ((1, evidence), (0, -evidence)):
            best = sorted((-s, d) for s, d in zip(sure[free], rows["doc_id"][free]) if s > -1)[:5]
            expected |= {d: teacher for _, d in best}
    found = quality.surest_documents(stored)(views, [-1, -1], taken)
    assert dict(zip(found["doc_id"], found["teacher"])) == expected


def test_empty_tables(no_documents, tokenizer_dir):
    assert packing.pack(no_documents, tokenizer_dir).count() == 0
    assert fingerprints.following_ids(no_documents).count() == 0
    assert pieces.encode_pieces(no_documents, f"{tokenizer_dir}/piece_bpe_32k.model").count() == 0
