import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int, rank string"


def mine_plainly(rows, every, positives=5, negatives=3):
    """The contract spelled out over made-up rows, pair by pair."""
    usable = {}
    for i, vector, label, _ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = label, [math.floor(256 * float(np.float32(x))) for x in vector]

    def score(a, b):
        return sum(x * y for x, y in zip(usable[a][1], usable[b][1]))

    found = set()
    for a in (i for i in usable if i % every == 0):
        ranked = sorted((-score(a, b), b) for b in usable if b != a)
        own = [(-s, b) for s, b in ranked if usable[b][0] == usable[a][0]][:positives]
        for best, positive in own:
            others = [(-s, b) for s, b in ranked if usable[b][0] != usable[a][0] and 50 * best <= -100 * s <= 95 * best]
            found |= {(a, positive, k, b, best, s) for k, (s, b) in enumerate(others[:negatives], 1)}
    return found


@pytest.mark.parametrize(("block", "width"), [(8192, 24), (40, 13)])
def test_negatives_match_all_pairs(spark, monkeypatch, block, width):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 7)
    rng = random.Random(block)
    centre = [rng.gauss(0, 0.2) for _ in range(width)]
    rows = [(i, [c + rng.gauss(0, 0.15) for c in centre], rng.randrange(4), "x") for i in range(220)]
    same = rows[3][1]
    rows += [(300 + i, same, i % 4, "x") for i in range(12)]
    rows += [(400, None, 1, "x"), (401, same, None, "x"), (402, [], 1, "x"), (403, [0.1, None], 1, "x"), (405, [3.5, -7.25], 2, "x")]
    rows += [(404, [float("nan")] * width, 1, "x"), (410, [float("inf")] + same[1:], 0, "x"), (None, same, 1, "x"), rows[20], rows[21]]
    vectors = spark.createDataFrame(rows, VECTORS).repartition(3)
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == mine_plainly(rows, 10)


def test_table_scores_are_inner_products():
    rng = np.random.default_rng(1)
    anchors, rows = rng.integers(-300, 300, (9, 16)), rng.integers(-5000, 5000, (50, 16))
    scores = hard_negatives.table_scores(hard_negatives.subset_sums(anchors), hard_negatives.bit_planes(rows))
    assert (scores == rows @ anchors.T).all()


def test_empty_table(spark):
    vectors = spark.createDataFrame([], VECTORS)
    assert hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect() == []
