"""Readers of the corpus tables: only the columns a job names are read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.sources.tables import table_path


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """``columns`` of the Parquet table ``name`` in ``tables_dir``; all of them if none is named."""
    table = spark.read.parquet(table_path(tables_dir, name))
    return table.select(*columns) if columns else table
