import math

from pyspark.sql import functions as F

from cartwheel.operators import prep


def test_holdout_exact_size_and_stable_under_repartitioning(spark):
    df = spark.range(1003).withColumnRenamed("id", "hshd_num")
    a = prep.split_holdout(df, ["hshd_num"], 0.2, 117)
    b = prep.split_holdout(df.repartition(7).orderBy(F.rand(3)), ["hshd_num"], 0.2, 117)
    sa = {r.hshd_num: r.split for r in a.collect()}
    sb = {r.hshd_num: r.split for r in b.collect()}
    assert sa == sb
    assert sum(1 for v in sa.values() if v == "test") == math.ceil(0.2 * 1003)
    other = {r.hshd_num: r.split for r in prep.split_holdout(df, ["hshd_num"], 0.2, 118).collect()}
    assert other != sa


def test_ceil_is_exact_for_round_products(spark):
    df = spark.range(15).withColumnRenamed("id", "k")
    n_test = prep.split_holdout(df, ["k"], 0.2, 1).filter("split = 'test'").count()
    assert n_test == 3


def test_stratified_split_sizes(spark):
    rows = [(s, b, lab) for s in (1, 2) for b in range(23 if s == 1 else 4) for lab in (0, 1)]
    df = spark.createDataFrame(rows, "seed_prod bigint, basket_num bigint, label int")
    out = prep.split_holdout(df, ["seed_prod", "basket_num", "label"], 0.2, 42, strata=["seed_prod", "label"])
    counts = {(r.seed_prod, r.label): r.n for r in out.filter("split = 'test'").groupBy("seed_prod", "label").agg(F.count("*").alias("n")).collect()}
    assert counts == {(1, 0): 5, (1, 1): 5, (2, 0): 1, (2, 1): 1}
    assert out.count() == len(rows)


def test_three_way_sizes(spark):
    rows = [(i, 1 if i % 3 == 0 else 0) for i in range(301)]
    df = spark.createDataFrame(rows, "hshd_num bigint, churn int")
    out = prep.split_three_way(df, ["hshd_num"], ["churn"], 0.4, 0.5, 42)
    got = {(r.churn, r.split): r.n for r in out.groupBy("churn", "split").agg(F.count("*").alias("n")).collect()}
    for label, n in ((1, 101), (0, 200)):
        held = math.ceil(0.4 * n)
        test = math.ceil(0.5 * held)
        assert got[(label, "test")] == test
        assert got[(label, "calibration")] == held - test
        assert got[(label, "train")] == n - held


def test_one_hot_weekday(spark):
    df = spark.createDataFrame([(1, "Tuesday"), (2, "Monday"), (3, None), (4, "Tuesday")], "basket_num bigint, dow string")
    got = {r.basket_num: r.dow_vec for r in prep.one_hot_weekday(df).collect()}
    assert got == {1: [0.0, 1.0], 2: [1.0, 0.0], 3: [0.0, 0.0], 4: [0.0, 1.0]}


def test_impute_median_fills_only_nulls(spark):
    df = spark.createDataFrame([(1, None, 3), (2, 4.0, None), (3, 6.0, 5)], "hshd_num bigint, a double, b int")
    filled, medians = prep.impute_median(df, ["a", "b"])
    assert medians == {"a": 5.0, "b": 4.0}
    assert {r.hshd_num: (r.a, r.b) for r in filled.collect()} == {1: (5.0, 3.0), 2: (4.0, 4.0), 3: (6.0, 5.0)}


def test_impute_median_approx_within_rank_bound(spark):
    df = spark.range(10001).select(F.col("id").alias("k"), F.when(F.col("id") % 10 == 0, None).otherwise(F.col("id")).alias("v"))
    _, medians = prep.impute_median_approx(df, ["v"])
    values = sorted(i for i in range(10001) if i % 10)
    n = len(values)
    rank = values.index(int(medians["v"])) + 1
    assert abs(rank - (n + 1) / 2) <= 0.001 * n


def test_one_hot_weekday_single_and_no_category(spark):
    one = spark.createDataFrame([(1, "Friday"), (2, None)], "basket_num bigint, dow string")
    assert {r.basket_num: r.dow_vec for r in prep.one_hot_weekday(one).collect()} == {1: [1.0], 2: [0.0]}
    none = spark.createDataFrame([(1, None)], "basket_num bigint, dow string")
    assert [r.dow_vec for r in prep.one_hot_weekday(none).collect()] == [[]]


def test_weekday_stage_encodes_unseen_as_zeros(spark):
    stage = prep.weekday_columns(["Monday", "Saturday"])
    df = spark.createDataFrame([("Saturday",), ("Sunday",), (None,)], "dow string")
    got = [(r.dow_is_0, r.dow_is_1) for r in stage.transform(df).collect()]
    assert got == [(0.0, 1.0), (0.0, 0.0), (0.0, 0.0)]
