"""Uploaded CSV files: parsing, validation and typed rows.

An upload is the raw text of one CSV file, one row per line, addressed to the
table it should replace. Every step runs as Spark expressions over all
uploads at once: lines are cleaned and split into fields, each data line is
joined to its upload's header, checks are aggregated per upload, and
accepted uploads are parsed into typed rows. An upload of any size is spread
over many tasks; only per-upload results are grouped.

Rules, in the order they are checked (the first failing one is the reason):

- ``bad_file_name``: the file name does not end in ``.csv`` (case-sensitive).
- ``unknown_table``: the trimmed, lower-cased target is not a reloadable table.
- ``unknown_column``: a header name (trimmed, case-insensitive) is not a column.
- ``repeated_column``: a header name appears twice.
- ``missing_key_column``: the table's first column is absent.
- ``bad_field_count``: a data line has more or fewer fields than the header.
- ``bad_value``: a non-empty field does not parse as its column's type.
- ``repeated_key``: a products or households file repeats a non-NULL key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel import schemas

# A comma and the field after it: quoted, with quotes doubled inside, or bare. Possessive
# repetition keeps fields of any length off the stack.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'
INTEGER_TEXT = r"^-?[0-9]+$"
MONEY_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

REASONS = [
    "bad_file_name",
    "unknown_table",
    "unknown_column",
    "repeated_column",
    "missing_key_column",
    "bad_field_count",
    "bad_value",
    "repeated_key",
]


def _type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def _column_types() -> dict[str, str]:
    """``table.column`` -> Spark type name, for every reloadable table."""
    return {
        f"{table}.{field.name}": _type_name(field.dataType)
        for table, schema in schemas.RELOADABLE.items()
        for field in schema.fields
    }


def unquote(field: Column) -> Column:
    """Strip enclosing double quotes and turn doubled quotes into one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_fields(text: Column) -> Column:
    """The fields of one CSV line, unquoted; trailing empty fields are kept."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), F.lit(1)), unquote)


def clean_lines(upload_lines: DataFrame) -> DataFrame:
    """One row per (upload_id, line_no), with ``text``: the line without its
    trailing carriage return and, on line 1, without a byte-order mark."""
    lines = upload_lines.dropDuplicates(["upload_id", "line_no"])
    text = F.regexp_replace(F.col("line"), "\r$", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\\x{FEFF}", "")).otherwise(text)
    return lines.withColumn("text", text)


def recognised_table(target: Column) -> Column:
    """The reloadable table a target names (trimmed, lower-cased), else NULL."""
    name = F.lower(F.trim(target))
    return F.when(name.isin(*schemas.RELOADABLE), name)


def upload_headers(clean: DataFrame) -> DataFrame:
    """One row per upload: arrival time, target, file name, table and header names."""
    first_line = F.max(F.when(F.col("line_no") == 1, F.col("text")))
    meta = clean.groupBy("upload_id").agg(
        F.min("uploaded_at").alias("uploaded_at"),
        F.min("target").alias("target"),
        F.min("file_name").alias("file_name"),
        first_line.alias("header"),
    )
    names = F.transform(split_fields(F.col("header")), lambda n: F.lower(F.trim(n)))
    return meta.select(
        "upload_id",
        "uploaded_at",
        "target",
        "file_name",
        recognised_table(F.col("target")).alias("table"),
        F.when(F.col("header") != "", names).otherwise(F.array().cast("array<string>")).alias("names"),
    )


def data_lines(clean: DataFrame, headers: DataFrame) -> DataFrame:
    """Non-empty lines after the header, with their upload's table and header.

    Text compresses well, so Spark takes the lines for far smaller than they are
    and would send all of them to every task. The merge hint keeps them spread.
    """
    body = clean.filter((F.col("line_no") > 1) & (F.col("text") != "")).select(
        "upload_id", "line_no", split_fields(F.col("text")).alias("fields")
    )
    return body.join(headers.select("upload_id", "uploaded_at", "table", "names").hint("merge"), "upload_id")


def _table_columns(table: Column) -> Column:
    expr = None
    for name, schema in schemas.RELOADABLE.items():
        cols = F.array(*[F.lit(f.name) for f in schema.fields])
        expr = F.when(table == name, cols) if expr is None else expr.when(table == name, cols)
    return expr


def _table_key(table: Column) -> Column:
    expr = None
    for name, schema in schemas.RELOADABLE.items():
        key = F.lit(schema.fields[0].name)
        expr = F.when(table == name, key) if expr is None else expr.when(table == name, key)
    return expr


def valid_text(type_name: Column, value: Column) -> Column:
    """Whether non-empty text parses as the named type (strings always do)."""
    return (
        F.when(type_name == "bigint", value.rlike(INTEGER_TEXT) & value.try_cast("bigint").isNotNull())
        .when(type_name == "int", value.rlike(INTEGER_TEXT) & value.try_cast("int").isNotNull())
        .when(
            type_name.startswith("decimal"),
            value.rlike(MONEY_TEXT) & value.try_cast("decimal(18,2)").isNotNull(),
        )
        .when(type_name == "date", value.rlike(DATE_TEXT) & F.try_to_date(value, "yyyy-MM-dd").isNotNull())
        .otherwise(F.lit(True))
    )


def field_of(names: Column, fields: Column, column: str) -> Column:
    """The text of ``column`` in a line, by header name; NULL if absent or empty."""
    pos = F.array_position(names, F.lit(column))
    raw = F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))
    return F.when(raw != "", raw)


def typed_value(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.try_to_date(text, "yyyy-MM-dd")
    if isinstance(dtype, T.StringType):
        return text
    return text.try_cast(dtype)


def validate_uploads(upload_lines: DataFrame) -> DataFrame:
    """Per upload: ``upload_id, table, accepted, reason, data_rows``."""
    clean = clean_lines(upload_lines)
    headers = upload_headers(clean)
    return _validate(headers, data_lines(clean, headers))


def _validate(headers: DataFrame, lines: DataFrame) -> DataFrame:
    types = F.create_map(*[x for k, v in _column_types().items() for x in (F.lit(k), F.lit(v))])
    pairs = F.arrays_zip(F.col("names").alias("n"), F.col("fields").alias("f"))
    bad_value = F.exists(
        pairs,
        lambda p: (p["f"].isNotNull() & (p["f"] != ""))
        & ~F.coalesce(
            valid_text(F.element_at(types, F.concat(F.col("table"), F.lit("."), p["n"])), p["f"]), F.lit(False)
        ),
    )
    per_line = lines.select(
        "upload_id",
        (F.size("fields") != F.size("names")).alias("bad_count"),
        bad_value.alias("bad_value"),
    )
    line_stats = per_line.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.max("bad_count").alias("any_bad_count"),
        F.max("bad_value").alias("any_bad_value"),
    )
    keyed = lines.filter(F.col("table").isin("products", "households")).select(
        "upload_id",
        field_of(F.col("names"), F.col("fields"), "product_num").alias("_p"),
        field_of(F.col("names"), F.col("fields"), "hshd_num").alias("_h"),
        "table",
    )
    key_value = F.when(F.col("table") == "products", F.col("_p")).otherwise(F.col("_h")).try_cast("bigint")
    repeated = (
        keyed.select("upload_id", key_value.alias("key"))
        .filter(F.col("key").isNotNull())
        .groupBy("upload_id", "key")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select("upload_id")
        .distinct()
        .withColumn("repeated_key", F.lit(True))
    )
    allowed = _table_columns(F.col("table"))
    names = F.col("names")
    checks = [
        ~F.col("file_name").endswith(".csv"),
        F.col("table").isNull(),
        F.exists(names, lambda n: ~F.array_contains(allowed, n)),
        F.size(F.array_distinct(names)) < F.size(names),
        ~F.array_contains(names, _table_key(F.col("table"))),
        F.coalesce(F.col("any_bad_count"), F.lit(False)),
        F.coalesce(F.col("any_bad_value"), F.lit(False)),
        F.coalesce(F.col("repeated_key"), F.lit(False)),
    ]
    reason = None
    for check, name in zip(checks, REASONS):
        reason = F.when(check, F.lit(name)) if reason is None else reason.when(check, F.lit(name))
    reason = reason.otherwise(F.lit("ok"))
    joined = headers.join(line_stats, "upload_id", "left").join(repeated, "upload_id", "left")
    return joined.select(
        "upload_id",
        "table",
        (reason == "ok").alias("accepted"),
        reason.alias("reason"),
        F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint").alias("data_rows"),
    )


def parse_rows(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed rows of data lines: columns by header name, empty or absent as NULL."""
    cols = [
        typed_value(field_of(F.col("names"), F.col("fields"), f.name), f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return lines.select("upload_id", "line_no", "uploaded_at", *cols)


class Uploads:
    """All uploads of an ``upload_lines`` table, cleaned once and shared by the
    validation and parsing steps."""

    def __init__(self, upload_lines: DataFrame):
        clean = clean_lines(upload_lines)
        self.headers = upload_headers(clean)
        self.lines = data_lines(clean, self.headers)
        self.validation = _validate(self.headers, self.lines)

    def accepted_rows(self, table: str) -> DataFrame:
        """Typed data rows of every accepted upload for ``table``, with
        ``upload_id``, ``line_no`` and ``uploaded_at``."""
        ok = self.validation.filter(F.col("accepted") & (F.col("table") == table)).select("upload_id")
        lines = self.lines.filter(F.col("table") == table).join(ok, "upload_id", "left_semi")
        return parse_rows(lines, schemas.RELOADABLE[table])

    def rows_of(self, upload_id: int, table: str) -> DataFrame:
        """Typed data rows of one upload for ``table`` that is known to be accepted."""
        return parse_rows(self.lines.filter(F.col("upload_id") == F.lit(upload_id)), schemas.RELOADABLE[table])

    def last_accepted(self, table: str) -> int | None:
        """The upload that wins for ``table``: the latest accepted one by
        arrival time, then upload id. One value is gathered to the driver."""
        ok = self.validation.filter(F.col("accepted") & (F.col("table") == table)).select("upload_id")
        row = (
            self.headers.join(ok, "upload_id", "left_semi")
            .orderBy(F.desc("uploaded_at"), F.desc("upload_id"))
            .select("upload_id")
            .first()
        )
        return None if row is None else int(row["upload_id"])

    def table_after_reloads(self, table: str, current: DataFrame) -> DataFrame:
        """Content of ``table`` after applying every accepted upload in arrival
        order: each replaces the whole table, so the last one wins; with none,
        ``current`` is unchanged."""
        winner = self.last_accepted(table)
        schema = schemas.RELOADABLE[table]
        if winner is None:
            return current.select(*[f.name for f in schema.fields])
        return self.rows_of(winner, table).select(*[f.name for f in schema.fields])


def csv_ingest(upload_lines: DataFrame) -> DataFrame:
    """Typed rows of every accepted transactions upload, keyed by (upload_id, line_no)."""
    rows = Uploads(upload_lines).accepted_rows("transactions")
    return rows.select("upload_id", "line_no", *[f.name for f in schemas.TRANSACTIONS.fields])
