"""Basket rules and recommendations against plain Python over made-up baskets."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from cartwheel import schemas
from cartwheel.operators import basket_rules, recommendations


def purchase_lines(spark, rows):
    full = [(h, b, day, p, Decimal("1.00"), 1, "EAST", 1, 2019) for h, b, day, p in rows]
    return spark.createDataFrame(full, schemas.TRANSACTIONS)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    start = dt.date(2019, 7, 1)
    found = []
    for basket in range(300):
        household = rng.choice([1, 1, 1, rng.randrange(2, 40)])
        size = 45 if basket == 7 else rng.randint(1, 6)
        day = start + dt.timedelta(days=rng.randrange(100))
        products = [min(int(rng.expovariate(0.15)), 49) + 100 for _ in range(size)]
        found += [(household, basket, day, p) for p in products + products[:1]]
    return found


@pytest.mark.parametrize("support", [0.02, 0.06, 0.9])
def test_rules_of_every_size(spark, rows, support):
    baskets = defaultdict(set)
    for _, basket, _, product in rows:
        baskets[basket].add(product)
    least = support * len(baskets)
    frequent, level = {}, [()]
    products = sorted({p for b in baskets.values() for p in b})
    while level:
        grown = {tuple(sorted({*s, p})) for s in level for p in products if p not in s}
        level = []
        for items in grown:
            n = sum(set(items) <= b for b in baskets.values())
            if n >= least:
                frequent[items] = n
                level.append(items)
    want = {}
    for items, n in frequent.items():
        for t in items if len(items) > 1 else ():
            others = tuple(i for i in items if i != t)
            prob = n / frequent[others]
            want[others, t] = (n, pytest.approx(prob), pytest.approx(prob / (frequent[(t,)] / len(baskets))))
    got = basket_rules.basket_rules(purchase_lines(spark, rows), support).collect()
    assert len(got) == len(want)
    assert {(tuple(r.basket_prods), r.target_prod): (r.baskets, r.prob_attach, r.lift) for r in got} == want
    assert support > 0.05 or max(len(s) for s in frequent) > 2


def test_baskets_are_gathered_once(spark, rows):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    lines = purchase_lines(spark, rows)
    basket_rules.frequent_sets(lines.mapInPandas(counted, lines.schema), 5).collect()
    assert seen.value <= 3 * len(rows)


def test_support_limit_is_exact():
    assert basket_rules.least_baskets(0.07, 100) == 7  # 0.07 * 100 is above 7 in floating point
    assert basket_rules.least_baskets(0.005, 0) == 1


def offers(rows, n_seeds, k):
    lines = Counter(p for *_, p in rows)
    seeds = sorted(lines, key=lambda p: (-lines[p], p))[:n_seeds]
    baskets, owned = defaultdict(set), defaultdict(set)
    for household, basket, _, product in rows:
        baskets[basket].add(product)
        owned[household].add(product)
    scores = {}
    for s in seeds:
        with_seed = [b for b in baskets.values() if s in b]
        for t, n in Counter(t for b in with_seed for t in b if t != s).items():
            scores[s, t] = n / len(with_seed)
    personal, sellers = {}, {}
    for household, own in owned.items():
        best = {}
        for (s, t), p in scores.items():
            if s in own and t not in own:
                best[t] = max(best.get(t, (0, 0)), (p, -s))
        ranked = sorted(best, key=lambda t: (-best[t][0], t))[:k]
        personal[household] = [(t, -best[t][1], pytest.approx(best[t][0])) for t in ranked]
        sellers[household] = sorted(set(lines) - own, key=lambda p: (-lines[p], p))[:k]
    return personal, sellers


@pytest.mark.parametrize(("n_seeds", "k", "limit"), [(5, 3, 1_000_000), (30, 10, 0)])
def test_recommendations(spark, rows, monkeypatch, n_seeds, k, limit):
    monkeypatch.setattr(recommendations, "BROADCAST_ROWS", limit)
    got = defaultdict(list)
    for r in recommendations.household_recommendations(purchase_lines(spark, rows), n_seeds, k).collect():
        got[r.hshd_num].append((r.rank, r.target_prod, r.seed_prod, r.prob_attach))
    want = {h: [(i, *o) for i, o in enumerate(best, 1)] for h, best in offers(rows, n_seeds, k)[0].items() if best}
    assert {h: sorted(best) for h, best in got.items()} == want


def test_backtest(spark, rows):
    cutoff, k = dt.date(2019, 8, 20), 4
    personal, sellers = offers([r for r in rows if r[2] < cutoff], 6, k)
    later = defaultdict(set)
    for household, _, day, product in rows:
        if day >= cutoff:
            later[household].add(product)
    want = {}
    for method, lists in (("recommendations", {h: [t for t, *_ in o] for h, o in personal.items()}), ("top_sellers", sellers)):
        lists = {h: o for h, o in lists.items() if personal[h] and later[h]}
        for rank in range(k):
            hits = [o[rank] in later[h] for h, o in lists.items() if len(o) > rank]
            want[method, rank + 1] = (len(hits), sum(hits), pytest.approx(sum(hits) / len(hits)) if hits else None)
    got = recommendations.recommendation_backtest(purchase_lines(spark, rows), cutoff, 6, k).collect()
    assert {(r.method, r["rank"]): (r.households, r.hits, r.hit_rate) for r in got} == want


def test_no_lines(spark):
    nothing = purchase_lines(spark, [])
    assert basket_rules.basket_rules(nothing).collect() == []
    assert recommendations.household_recommendations(nothing).collect() == []
    assert [r.households for r in recommendations.recommendation_backtest(nothing, k=2).collect()] == [0] * 4


def test_long_lists_and_histories_yield_few_rows(spark):
    # Made-up lists: 20 with 300 targets each, and one household that has bought 150 products.
    scores = spark.range(20 * 300).selectExpr("id div 300 list", "id % 300 target", "CAST(id % 7 AS DOUBLE) score")
    owned = spark.sql("SELECT 1L hshd_num, sequence(0L, 149L) products, CAST(array() AS array<bigint>) follows")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        best = recommendations.best_unbought(owned, recommendations.ranked_lists(scores), 5)
        assert len(best.collect()) == 5
        nodes, made = [best._jdf.queryExecution().executedPlan()], []
        while nodes:
            node = nodes.pop()
            if node.nodeName() == "Generate":
                made.append(node.metrics().apply("numOutputRows").value())
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted(made) == [20, 20 * 5]
