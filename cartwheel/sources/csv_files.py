"""CSV files on storage: reading them into a table's schema.

A file must be named ``*.csv``. Its header names map to the table's columns
by name, ignoring case and surrounding spaces; absent columns are NULL, and
a name the table does not know, a repeated name or a value that does not
parse fails the read (``FAILFAST``), so a bad file never half-loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartwheel.sources.tables import conform


class CsvRejected(ValueError):
    """A CSV file that does not fit its table."""


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV file; with ``schema``, conform it by column name.

    Without a schema, column types are inferred from the data.
    """
    if not path.endswith(".csv"):
        raise CsvRejected(f"only .csv files are accepted: {path}")
    reader = spark.read.option("header", "true").option("mode", "FAILFAST")
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    header = spark.read.option("header", "true").csv(path).columns
    names = [h.strip().lower() for h in header]
    known = {f.name for f in schema.fields}
    unknown = [n for n in names if n not in known]
    if unknown:
        raise CsvRejected(f"unknown columns {unknown} in {path}")
    if len(set(names)) < len(names):
        raise CsvRejected(f"repeated columns in {path}")
    by_name = {f.name: f for f in schema.fields}
    file_schema = T.StructType([T.StructField(raw, by_name[n].dataType) for n, raw in zip(names, header)])
    df = reader.schema(file_schema).option("enforceSchema", "true").option("dateFormat", "yyyy-MM-dd").csv(path)
    return conform(df.toDF(*names), schema)
