from decimal import Decimal

from cartwheel.operators import baskets, households, reports
from cartwheel.sources.tables import read_products, read_transactions


def test_search_orders_newest_first_and_keeps_repeats(tx, products):
    rows = reports.household_search(tx, products, hshd=10, limit=100).collect()
    assert [r.basket_num for r in rows] == [3, 2, 2, 1, 1, 1]
    assert [r.product_num for r in rows[-3:]] == [100, 100, 200]


def test_search_drops_unknown_products(tx, products):
    rows = reports.household_search(tx, products, hshd=30).collect()
    assert [(r.product_num, r.department) for r in rows] == [(100, "FOOD")]


def test_search_limit_and_unknown_household(tx, products):
    assert reports.household_search(tx, products, hshd=10, limit=2).count() == 2
    assert reports.household_search(tx, products, hshd=12345).count() == 0


def test_recent_lines_ranks_every_household(tx, products):
    rows = reports.household_recent_lines(tx, products, limit=2).collect()
    by_house = {}
    for r in rows:
        by_house.setdefault(r.hshd_num, []).append((r.line_rank, r.basket_num))
    assert sorted(by_house[10]) == [(1, 3), (2, 2)]
    assert sorted(by_house) == [10, 20, 30, 40, 50]


def test_detail_inner_joins(tx, products, households):
    assert reports.household_detail(tx, products, households, 10).count() == 6
    assert reports.household_detail(tx, products, households, 30).count() == 0
    assert reports.household_detail(tx, products, households, 60).count() == 0
    first = reports.household_detail(tx, products, households, 10).first()
    assert first.asDict()["date"].isoformat() == "2019-08-16"
    assert first.l == "Y" and first.children == "2"


def test_weekly_spend_labels_and_null_sums(tx):
    got = {r.period: r.total for r in reports.weekly_spend(tx).collect()}
    assert got == {
        "2019-01": Decimal("17.00"),
        "2019-33": Decimal("19.00"),
        "2020-02": None,
        "2020-25": Decimal("12.00"),
        "2020-33": Decimal("-2.00"),
    }


def test_weekly_spend_null_parts(spark):
    df = spark.createDataFrame(
        [(None, 7, Decimal("1.00")), (2019, None, Decimal("2.00")), (None, None, Decimal("3.00")), (2019, 53, None)],
        "year int, week_num int, spend decimal(18,2)",
    )
    got = [(r.period, r.total) for r in reports.weekly_spend(df).collect()]
    assert got == [("-", Decimal("3.00")), ("-07", Decimal("1.00")), ("2019-", Decimal("2.00")), ("2019-53", None)]


def test_top_departments_null_group_and_order(tx, products):
    got = [(r.department, r.total) for r in reports.top_departments(tx, products).collect()]
    assert got == [("FOOD", Decimal("26.00")), ("NON-FOOD", Decimal("13.00")), (None, Decimal("-2.00"))]


def test_top_departments_repeated_product_counts_twice(spark, tx):
    catalogue = spark.createDataFrame([(100, "A", "x"), (100, "A", "y")], "product_num bigint, department string, commodity string")
    got = reports.top_departments(tx, catalogue).collect()
    assert [(r.department, r.total) for r in got] == [("A", Decimal("34.00"))]


def test_top_products_counts_lines_without_catalogue(tx):
    got = [(r.product_num, r.line_count) for r in reports.top_products(tx, 5).collect()]
    assert got == [(100, 5), (200, 3), (300, 2), (400, 1), (999, 1)]


def test_pair_counts_count_line_pairs(tx, products):
    got = {(r.product_a, r.product_b): (r.pair, r.cnt) for r in baskets.product_pair_counts(tx, products).collect()}
    assert got == {
        (100, 200): ("FOOD & FOOD", 2),
        (100, 300): ("FOOD & NON-FOOD", 1),
        (200, 300): ("FOOD & NON-FOOD", 1),
    }


def test_top_pairs_tie_break(tx, products):
    got = [(r.product_a, r.product_b) for r in baskets.top_product_pairs(tx, products, 2).collect()]
    assert got == [(100, 200), (100, 300)]


def test_seed_basket_features(spark, tx):
    seeds = spark.createDataFrame([(100,)], "seed_prod bigint")
    got = {r.basket_num: (r.target_prod, r.basket_spend, r.basket_items, r.dow)
           for r in baskets.seed_basket_features(tx, seeds).collect()}
    assert got == {
        1: (200, 9.0, 3, "Friday"),
        2: (300, 10.0, 2, "Saturday"),
        3: (None, 1.0, 1, "Saturday"),
        5: (999, 17.0, 2, "Saturday"),
    }


def test_training_set_doubles_rows(spark, tx):
    seeds = spark.createDataFrame([(100,)], "seed_prod bigint")
    rows = baskets.basket_training_set(baskets.seed_basket_features(tx, seeds)).collect()
    assert len(rows) == 8
    neg = [r for r in rows if r.label == 0]
    assert {r.target_prod for r in neg} == {-1}
    pos3 = [r for r in rows if r.label == 1 and r.basket_num == 3]
    assert pos3[0].target_prod is None


def test_attach_probability_counts_baskets(spark, tx):
    seeds = spark.createDataFrame([(100,)], "seed_prod bigint")
    got = {r.target_prod: r.prob_attach for r in baskets.attach_probability(tx, seeds).collect()}
    assert got == {200: 0.25, 300: 0.25, 999: 0.25}


def test_cross_sell_candidates(spark):
    seeds = spark.createDataFrame([(1,), (2,), (3,)], "seed_prod bigint")
    got = sorted(tuple(r) for r in baskets.cross_sell_candidates(seeds).collect())
    assert got == [(1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2)]


def test_top_targets_per_seed(spark):
    scores = spark.createDataFrame(
        [(1, 10, 0.5), (1, 11, 0.5), (1, 12, 0.9), (2, 10, 0.1)], "seed_prod bigint, target_prod bigint, prob_attach double"
    )
    got = sorted(tuple(r) for r in baskets.top_targets_per_seed(scores, 2).collect())
    assert got == [(1, 10, 0.5, 2), (1, 12, 0.9, 1), (2, 10, 0.1, 1)]


def test_churn_features_boundary(tx):
    got = {r.hshd_num: (r.recency_days, r.churn) for r in households.churn_features(tx, "2020-08-15", 56).collect()}
    assert got == {10: (56, 0), 20: (57, 1), 30: (588, 1), 40: (0, 0), 50: (218, 1)}


def test_churn_features_spend_and_baskets(tx):
    got = {r.hshd_num: (r.tot_spend, r.tot_baskets) for r in households.churn_features(tx).collect()}
    assert got[10] == (20.0, 3) and got[50] == (None, 1)


def test_clv_features_cutoff_day_is_future(tx):
    got = {r.hshd_num: (r.hist_spend, r.hist_baskets, r.last_purchase and r.last_purchase.isoformat(),
                        r.future_spend, r.recency_days)
           for r in households.clv_features(tx, "2019-08-17").collect()}
    assert got == {
        10: (9.0, 1, "2019-08-16", 11.0, 1),
        20: (None, 0, None, 11.0, None),
        40: (None, 0, None, -2.0, None),
    }


def test_churn_forward_window(tx):
    got = {r.hshd_num: (r.tot_baskets, r.recency_days, r.churn)
           for r in households.churn_features_forward(tx, "2020-08-15", 56).collect()}
    # anchor 2020-06-20: household 10 buys on the anchor day itself, so it is
    # active; 20 last bought the day before the anchor; 40 only on as_of.
    assert got == {10: (2, 308, 0), 20: (1, 1, 1), 30: (1, 532, 1), 50: (1, 162, 1)}


def test_transactions_summary(tx):
    r = reports.transactions_summary(tx).first()
    assert (r.lines, r.baskets, r.households, r.products, r.null_spend) == (12, 7, 5, 5, 1)
    assert r.total_spend == Decimal("46.00")


def test_basket_summary(tx):
    got = {r.basket_num: (r.basket_spend, r.basket_items, r.dow) for r in baskets.basket_summary(tx).collect()}
    assert got[1] == (Decimal("9.00"), 3, "Friday") and got[7] == (None, 1, "Friday")


def test_refunds_and_coupons(spark, tx):
    coupon = spark.createDataFrame([(10, 9, None, 100, Decimal("-0.50"), 0, "EAST", 33, 2019)], tx.schema)
    got = [tuple(r) for r in reports.refunds_and_coupons(tx.unionByName(coupon)).collect()]
    assert sorted(got) == [(10, "2019-33", 0, None, 1, Decimal("-0.50")), (40, "2020-33", 1, Decimal("-2.00"), 0, None)]


def test_forward_rhythm_uses_only_lines_before_the_anchor(tx):
    got = {r.hshd_num: (r.active_days, r.max_gap_days) for r in households.churn_features_forward_rhythm(tx).collect()}
    # household 10's 2020-06-20 basket is on the anchor day, so it is not a feature
    assert got[10] == (2, 1)
    assert set(got) == {10, 20, 30, 50}


def test_spend_totals_keep_the_line_sum_type(tx, products):
    for df in (reports.top_departments(tx, products), reports.department_weekly_spend(tx, products),
               reports.weekly_spend(tx)):
        assert df.schema["total"].dataType.simpleString() == "decimal(28,2)"


def test_top_pairs_are_the_head_of_all_pairs(spark, data_root):
    tx, products = (read(spark, f"{data_root}/sf0.001") for read in (read_transactions, read_products))
    counts = {(r.product_a, r.product_b): r.cnt for r in baskets.product_pair_counts(tx, products).collect()}
    ranked = sorted(((pair, n) for pair, n in counts.items()), key=lambda x: (-x[1], x[0]))
    for k in (0, 1, 15, len(ranked) + 1):
        got = [((r.product_a, r.product_b), r.cnt) for r in baskets.top_product_pairs(tx, products, k).collect()]
        assert got == ranked[:k]
    most = {r.product_num: r.most for r in baskets.pair_limits(tx, products).collect()}
    assert all(n <= min(most[a], most[b]) for (a, b), n in counts.items())
