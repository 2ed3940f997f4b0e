import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from cartwheel.sources import store


def test_replace_is_whole_and_versioned(spark, scratch):
    table = os.path.join(scratch, "scores")
    assert store.read_current(spark, table) is None
    assert store.replace_table(spark.createDataFrame([(1, 0.5), (2, 0.1)], "hshd_num bigint, p double"), table) == 2
    assert store.replace_table(spark.createDataFrame([(3, 0.9)], "hshd_num bigint, p double"), table) == 1
    assert [tuple(r) for r in store.read_current(spark, table).collect()] == [(3, 0.9)]
    assert store.committed_versions(spark, table) == [0, 1]


def test_uncommitted_version_is_invisible(spark, scratch):
    table = os.path.join(scratch, "t")
    store.replace_table(spark.createDataFrame([(1,)], "k int"), table)
    # a version folder without a commit marker, as a failed write leaves it
    os.makedirs(store.version_path(table, 5))
    assert store.committed_versions(spark, table) == [0]
    assert store.read_current(spark, table).count() == 1


def test_publish_refuses_bad_keys_and_keeps_old_table(spark, scratch):
    table = os.path.join(scratch, "clv")
    good = spark.createDataFrame([(1, 1.0), (2, 2.0)], "hshd_num bigint, clv double")
    assert store.publish_scores(good, table, ["hshd_num"]) == 2
    for bad_rows in ([(1, 1.0), (1, 2.0)], [(None, 1.0), (3, 2.0)]):
        with pytest.raises(store.KeyViolation):
            store.publish_scores(spark.createDataFrame(bad_rows, "hshd_num bigint, clv double"), table, ["hshd_num"])
    assert sorted(tuple(r) for r in store.read_current(spark, table).collect()) == [(1, 1.0), (2, 2.0)]


def test_publish_computes_the_scores_once(spark, scratch):
    runs = spark.sparkContext.accumulator(0)

    def score(k):
        runs.add(1)
        return k / 2

    rows = spark.createDataFrame([(1,), (2,)], "hshd_num bigint")
    scored = rows.withColumn("clv", F.udf(score, "double").asNondeterministic()("hshd_num"))
    assert store.publish_scores(scored, os.path.join(scratch, "once"), ["hshd_num"]) == 2
    assert runs.value == 2


def test_append_partitions_lands_each_batch_once(spark, scratch):
    table = os.path.join(scratch, "appended")
    batch = spark.createDataFrame([(7, 1), (7, 2)], "upload_id bigint, v int")
    store.append_partitions(batch, table, "upload_id")
    store.append_partitions(batch, table, "upload_id")
    store.append_partitions(spark.createDataFrame([(8, 3)], "upload_id bigint, v int"), table, "upload_id")
    assert sorted(r.v for r in store.read_partitioned(spark, table).collect()) == [1, 2, 3]


def test_append_new_never_rewrites(spark, scratch):
    table = os.path.join(scratch, "log")
    batch = spark.createDataFrame([(7, 1), (7, 2)], "upload_id bigint, v int")
    assert store.append_new(batch, table, "upload_id") == 1
    reader = store.read_appended(spark, table)
    more = batch.unionByName(spark.createDataFrame([(8, 3)], "upload_id bigint, v int"))
    assert store.append_new(more, table, "upload_id") == 1
    # a reader opened before the second append still reads its files
    assert sorted(r.v for r in reader.collect()) == [1, 2]
    assert sorted(r.v for r in store.read_appended(spark, table).collect()) == [1, 2, 3]


def test_half_finished_append_loses_and_repeats_nothing(spark, scratch):
    table = os.path.join(scratch, "log")
    batch = spark.createDataFrame([(7, 1), (7, 2), (8, 3)], "upload_id bigint, v int")
    # some files of an append that died before its commit marker was written
    half = store.version_path(table, store.claim_version(spark, table))
    batch.filter("v = 1").write.parquet(half)
    os.remove(os.path.join(half, "_SUCCESS"))
    assert store.append_new(batch, table, "upload_id") == 2
    assert store.append_new(batch, table, "upload_id") == 0
    assert sorted(r.v for r in store.read_appended(spark, table).collect()) == [1, 2, 3]


def test_writers_at_the_same_time_get_different_versions(spark, scratch):
    table = os.path.join(scratch, "scores")
    with ThreadPoolExecutor(8) as pool:
        versions = list(pool.map(lambda _: store.claim_version(spark, table), range(24)))
    assert sorted(versions) == list(range(24))
