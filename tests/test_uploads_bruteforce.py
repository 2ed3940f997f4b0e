"""Upload validation and parsing against a plain-Python version of the rules
(Python's csv module for the fields), over the given upload tables."""

import csv
import datetime as dt
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from cartwheel import jobs
from cartwheel import schemas

TABLES = {name: [(f.name, f.dataType.simpleString()) for f in s.fields] for name, s in schemas.RELOADABLE.items()}


def _valid(kind, text):
    if kind in ("bigint", "int"):
        if not re.fullmatch(r"-?[0-9]+", text):
            return False
        bits = 63 if kind == "bigint" else 31
        return -(2 ** bits) <= int(text) < 2 ** bits
    if kind.startswith("decimal"):
        return bool(re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", text)) and len(text.lstrip("-").split(".")[0]) <= 16
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return False
        try:
            dt.date.fromisoformat(text)
            return True
        except ValueError:
            return False
    return True


def _fields(text):
    return next(csv.reader([text]))


def brute_force(path):
    lines = {}
    meta = {}
    for r in pq.read_table(path).to_pylist():
        lines[(r["upload_id"], r["line_no"])] = r["line"]
        meta.setdefault(r["upload_id"], (r["target"], r["file_name"]))
    uploads = {}
    for (uid, no), line in lines.items():
        text = line[:-1] if line.endswith("\r") else line
        if no == 1 and text.startswith("\ufeff"):
            text = text[1:]
        if text:
            uploads.setdefault(uid, {})[no] = text
    results, rows = {}, {}
    for uid, (target, file_name) in meta.items():
        body = uploads.get(uid, {})
        header = [h.strip().lower() for h in _fields(body[1])] if 1 in body else []
        data = [(no, _fields(t)) for no, t in sorted(body.items()) if no > 1]
        table = target.strip().lower() if target.strip().lower() in TABLES else None
        cols = dict(TABLES.get(table, []))
        key = TABLES[table][0][0] if table else None
        reason = "ok"
        if not file_name.endswith(".csv"):
            reason = "bad_file_name"
        elif table is None:
            reason = "unknown_table"
        elif any(h not in cols for h in header):
            reason = "unknown_column"
        elif len(set(header)) < len(header):
            reason = "repeated_column"
        elif key not in header:
            reason = "missing_key_column"
        elif any(len(f) != len(header) for _, f in data):
            reason = "bad_field_count"
        elif any(v != "" and not _valid(cols[h], v) for _, f in data for h, v in zip(header, f)):
            reason = "bad_value"
        elif table in ("products", "households"):
            keys = [int(f[header.index(key)]) for _, f in data if f[header.index(key)] != ""]
            if len(keys) != len(set(keys)):
                reason = "repeated_key"
        results[uid] = (table, reason == "ok", reason, len(data))
        if reason == "ok" and table == "transactions":
            for no, f in data:
                rec = dict(zip(header, f))
                out = []
                for name, kind in TABLES["transactions"]:
                    v = rec.get(name, "")
                    if v == "":
                        out.append(None)
                    elif kind in ("bigint", "int"):
                        out.append(int(v))
                    elif kind.startswith("decimal"):
                        out.append(Decimal(v).quantize(Decimal("0.01")))
                    elif kind == "date":
                        out.append(dt.date.fromisoformat(v))
                    else:
                        out.append(v)
                rows[(uid, no)] = tuple(out)
    return results, rows


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_validation_and_ingest_match_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    want_results, want_rows = brute_force(os.path.join(folder, "upload_lines.parquet"))
    got = {r.upload_id: (r.table, r.accepted, r.reason, r.data_rows) for r in jobs.upload_validation(spark, folder).collect()}
    assert got == want_results
    ingested = {(r.upload_id, r.line_no): tuple(r)[2:] for r in jobs.csv_ingest(spark, folder).collect()}
    assert ingested == want_rows
