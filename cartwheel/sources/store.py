"""Whole-table replacement with atomic visibility.

A stored table is a folder of numbered versions, each a complete Parquet
dataset written by one Spark job. Spark's file committer writes the
``_SUCCESS`` marker only after every task has committed, so a reader takes
the highest version that has the marker: it sees the old table or the new
one, never a mix, and a failed write leaves the previous version current.
Replacing never deletes earlier versions.
"""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import reliable_checkpoint

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers of ``table_dir`` whose write completed, ascending."""
    fs, hpath, jvm = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def _all_versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, hpath, _ = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    return sorted(
        int(s.getPath().getName()[len(VERSION_PREFIX):])
        for s in fs.listStatus(hpath)
        if s.isDirectory() and s.getPath().getName().startswith(VERSION_PREFIX)
    )


def version_path(table_dir: str, version: int) -> str:
    return os.path.join(table_dir, f"{VERSION_PREFIX}{version:012d}")


def claim_version(spark: SparkSession, table_dir: str) -> int:
    """A version number that no other writer has or gets.

    A small file claims it. Creating a file that must not exist yet is atomic on
    HDFS, and on local disks if Java does it: Hadoop looks first and creates then.
    So of two writers one takes the next number.
    """
    version = max(_all_versions(spark, table_dir), default=-1) + 1
    while True:
        fs, claim, jvm = _fs(spark, os.path.join(table_dir, "_claims", str(version)))
        try:
            if fs.getUri().getScheme() == "file":
                fs.mkdirs(claim.getParent())
                created = jvm.java.io.File(fs.makeQualified(claim).toUri().getPath()).createNewFile()
            else:
                created = fs.createNewFile(claim)
            if created:
                return version
        except Py4JJavaError:  # another writer created it since the look that createNewFile takes first
            if not fs.exists(claim):
                raise
        version += 1


def replace_table(df: DataFrame, table_dir: str, version: int | None = None) -> int:
    """Write ``df`` as the new current version of ``table_dir``; return its row count.

    With ``version`` given (a stream's batch id, say), rewriting the same
    version is idempotent; otherwise the next free number is taken, and a
    concurrent writer that picked the same number fails instead of mixing.
    """
    spark = df.sparkSession
    if version is None:
        version = claim_version(spark, table_dir)
        mode = "errorifexists"
    else:
        mode = "overwrite"
    path = version_path(table_dir, version)
    df.write.mode(mode).parquet(path)
    # The count comes from the written files' footers, not a second run of df.
    return spark.read.parquet(path).count()


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current version of a stored table, or None if none was committed."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        return None
    return spark.read.parquet(version_path(table_dir, versions[-1]))


def read_version_before(spark: SparkSession, table_dir: str, version: int) -> DataFrame | None:
    """The newest committed version lower than ``version``, or None."""
    versions = [v for v in committed_versions(spark, table_dir) if v < version]
    if not versions:
        return None
    return spark.read.parquet(version_path(table_dir, versions[-1]))


class KeyViolation(ValueError):
    """A score table with a NULL or repeated key was refused."""


def check_key(df: DataFrame, key: list[str]) -> None:
    """Raise ``KeyViolation`` if any key column is NULL or a key repeats."""
    counts = df.groupBy(*key).count()
    bad = counts.filter((counts["count"] > 1) | _any_null(counts, key)).limit(1).collect()
    if bad:
        raise KeyViolation(f"key {key} is NULL or repeated, e.g. {bad[0].asDict()}")


def _any_null(df: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        cond = df[c].isNull() if cond is None else (cond | df[c].isNull())
    return cond


def publish_scores(df: DataFrame, table_dir: str, key: list[str]) -> int:
    """Check that ``key`` is non-NULL and unique, then replace the stored
    table as a whole; return the number of rows written. A refused table
    leaves the previous version current. The scores are computed once, so the
    rows checked are the rows published."""
    scores = reliable_checkpoint(df)
    check_key(scores, key)
    return replace_table(scores, table_dir)


def append_partitions(df: DataFrame, table_dir: str, *partition_cols: str) -> None:
    """Add ``df`` to a table partitioned by ``partition_cols``, replacing only
    the partitions present in ``df``.

    Appending the same batch (an upload, say) again rewrites its partition
    instead of duplicating it, so every batch lands at most once.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(
        table_dir
    )


def read_partitioned(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """A partitioned table, or None if it has no data yet (a write of zero
    rows leaves only its commit marker)."""
    fs, hpath, _ = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return None
    has_data = any(
        (s.isDirectory() and "=" in s.getPath().getName()) or s.getPath().getName().endswith(".parquet")
        for s in fs.listStatus(hpath)
    )
    return spark.read.parquet(table_dir) if has_data else None


def read_appended(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """All complete appends of a table kept by ``append_new``, or None if there is none."""
    paths = [version_path(table_dir, v) for v in committed_versions(spark, table_dir)]
    return spark.read.parquet(*paths) if paths else None


def append_new(df: DataFrame, table_dir: str, key: str) -> int:
    """Append the rows of ``df`` whose ``key`` (an upload, say) the table does not hold yet.

    Each append is a version folder of its own that counts once Spark has marked
    it as complete. An append that died halfway is ignored and its rows come
    with the next one, so every key lands whole and once. Files are never
    rewritten. Returns the number of new keys.
    """
    stored = read_appended(df.sparkSession, table_dir)
    fresh = df if stored is None else df.join(stored.select(key).distinct(), key, "left_anti")
    keys = fresh.select(key).distinct().count()
    if keys:
        replace_table(fresh, table_dir)
    return keys
