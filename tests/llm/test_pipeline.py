import os
import random

from pyspark.sql import functions as F

import corpus_pipeline

from .conftest import DOCUMENTS, sentence


def test_planted_cases_reach_the_right_stage(spark, scratch):
    """Made-up corpus: clean texts stay whole, while copies, shared passages and junk go."""
    rng = random.Random(11)
    clean = {i: sentence(rng, 120) for i in range(400)}
    junk = {1000 + i: " ".join("$%#" * rng.randint(1, 9) for _ in range(60)) for i in range(150)}
    exact = {2000 + i: clean[i] for i in range(5)}
    near = {}
    for i in range(10, 15):
        words = clean[i].split()
        words[3] = "edited"
        near[2000 + i] = " ".join(words)
    passage = sentence(rng, 70)
    shared = {3000 + i: f"{sentence(rng, 150)} {passage} {sentence(rng, 150)}" for i in range(4)}
    rows = [(d, t, "en", f"s{d % 3}", len(t)) for d, t in (clean | junk | exact | near | shared).items()]
    spark.createDataFrame(rows, DOCUMENTS).repartition(4).write.parquet(os.path.join(scratch, "documents.parquet"))
    labels = [(d, int(d < 1000), 0) for d in [*range(0, 400, 2), *range(1000, 1150, 2)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))

    pieces = corpus_pipeline.run(spark, scratch)
    tokens = {r.doc_id: r.n for r in pieces.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    assert not tokens.keys() & junk.keys()
    for one, other in [(i, 2000 + i) for i in [*range(5), *range(10, 15)]]:
        assert (one in tokens) != (other in tokens)
    assert set(range(20, 400)) <= tokens.keys()
    assert tokens[3000] > max(tokens[d] for d in list(shared)[1:]) + 60
    sums = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("all")).filter("n != all")
    assert sums.isEmpty()
