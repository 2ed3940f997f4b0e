"""Reading the source tables.

Tables are Parquet datasets (a file or a folder of files). Reading selects the
schema's columns by name and casts them to the declared types, so a job only
ever sees the columns it declares and Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name (case-insensitively) and cast them.

    A column the input lacks becomes a typed NULL column, which is how a file
    with a missing non-key column loads.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(src).alias(field.name))
        else:
            cols.append(F.col(src).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table and conform it to ``schema``."""
    return conform(spark.read.parquet(path), schema)


def read_catalog_table(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """Read a table registered in the session's catalog and conform it."""
    return conform(spark.table(name), schema)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "transactions"), schemas.TRANSACTIONS)


def read_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "products"), schemas.PRODUCTS)


def read_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "households"), schemas.HOUSEHOLDS)


def read_upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "upload_lines"), schemas.UPLOAD_LINES)


def read_jdbc(spark: SparkSession, url: str, table: str, schema: T.StructType, **options) -> DataFrame:
    """Read a source table from a database over JDBC and conform it.

    ``options`` are passed to the JDBC reader as they are (driver, user,
    password, partitionColumn and bounds for parallel reads, and so on); no
    connection details are built in.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in options.items():
        reader = reader.option(key, value)
    return conform(reader.load(), schema)


def write_clustered(df: DataFrame, path: str, key: str, partitions: int, order: list[str] | None = None) -> None:
    """Write a table range-partitioned and sorted by ``key``.

    Each output file then covers a narrow range of ``key``, so an equality
    filter on it (a household lookup, say) skips the other files and row
    groups by their min/max statistics instead of reading the whole table.
    Range boundaries come from Spark's sampling, which also splits a key
    range holding very many rows over several files.
    """
    (
        df.repartitionByRange(partitions, key)
        .sortWithinPartitions(key, *(order or []))
        .write.mode("errorifexists")
        .parquet(path)
    )
