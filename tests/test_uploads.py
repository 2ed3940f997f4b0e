import datetime as dt
from decimal import Decimal

import pytest

from cartwheel import schemas
from cartwheel.sources.uploads import Uploads, csv_ingest, split_fields, validate_uploads

T0 = dt.datetime(2020, 1, 1, 12, 0, 0)


def _upload(upload_id, target, file_name, lines, at=T0):
    return [(upload_id, at, target, file_name, i + 1, text) for i, text in enumerate(lines)]


# Every file below is made up for the tests: well-formed ones in several
# header spellings, and deliberately broken ones, one per rejection reason.
GOOD_TX = _upload(1, " Transactions ", "tx.csv", [
    "\ufeff Hshd_Num , BASKET_NUM,purchase,product_num,spend,units,store_r,week_num,year\r",
    "10,1,2019-08-16,100,2.50,1,EAST ,33,2019\r",
    "10,1,2019-08-16,100,2.50,1,EAST ,33,2019\r",
    "11,2,2019-08-17,200,,1,,33,2019",
    "",
])
REORDERED_TX = _upload(2, "transactions", "tx2.csv", [
    "year,spend,hshd_num,basket_num,purchase,product_num",
    "2020,-1.5,12,3,2020-02-29,300",
], at=T0 + dt.timedelta(days=1))
PRODUCTS_QUOTED = _upload(3, "products", "p.csv", [
    "product_num,department,commodity",
    '100,FOOD,"CHEESE, SLICED"',
    '200,FOOD,"12"" ROUND"',
    "300,,null",
])
BAD = (
    _upload(10, "transactions", "tx.xlsx", ["hshd_num,basket_num", "1,2"])
    + _upload(11, "cross_sell; DROP TABLE x", "x.csv", ["hshd_num", "1"])
    + _upload(12, "products", "p.csv", ["product_num,department,colour", "1,A,red"])
    + _upload(13, "products", "p.csv", ["product_num,department,Department", "1,A,B"])
    + _upload(14, "products", "p.csv", ["department,commodity", "A,B"])
    + _upload(15, "transactions", "t.csv", ["hshd_num,basket_num", "1,2,EXTRA"])
    + _upload(16, "transactions", "t.csv", ["hshd_num,purchase", "1,2019-02-30"])
    + _upload(17, "transactions", "t.csv", ["hshd_num,spend", "1,2.505"])
    + _upload(18, "households", "h.csv", ["hshd_num,l", "1,Y", "1,N"])
    + _upload(19, "households", "h.csv", ["hshd_num,l"])
    + _upload(20, "transactions", "t.csv", ["hshd_num,basket_num", "7x,2"])
)


@pytest.fixture(scope="module")
def lines(spark):
    rows = GOOD_TX + REORDERED_TX + PRODUCTS_QUOTED + BAD
    # one line delivered twice, as an exact copy
    rows = rows + [GOOD_TX[1]]
    return spark.createDataFrame(rows, schemas.UPLOAD_LINES)


def test_validation_reasons(lines):
    got = {r.upload_id: (r.table, r.accepted, r.reason, r.data_rows) for r in validate_uploads(lines).collect()}
    assert got[1] == ("transactions", True, "ok", 3)
    assert got[2] == ("transactions", True, "ok", 1)
    assert got[3] == ("products", True, "ok", 3)
    assert got[10][2] == "bad_file_name"
    assert got[11] == (None, False, "unknown_table", 1)
    assert got[12][2] == "unknown_column"
    assert got[13][2] == "repeated_column"
    assert got[14][2] == "missing_key_column"
    assert got[15][2] == "bad_field_count"
    assert got[16][2] == "bad_value"
    assert got[17][2] == "bad_value"
    assert got[18][2] == "repeated_key"
    assert got[19] == ("households", True, "ok", 0)
    assert got[20][2] == "bad_value"


def test_ingest_parses_by_header_name(lines):
    rows = sorted(csv_ingest(lines).collect(), key=lambda r: (r.upload_id, r.line_no))
    assert [(r.upload_id, r.line_no) for r in rows] == [(1, 2), (1, 3), (1, 4), (2, 2)]
    first = rows[0]
    assert (first.hshd_num, first.basket_num, first.product_num, first.spend, first.store_r) == (
        10, 1, 100, Decimal("2.50"), "EAST ")
    assert rows[2].spend is None and rows[2].store_r is None
    last = rows[3]
    assert (last.spend, last.units, last.week_num, last.purchase) == (Decimal("-1.50"), None, None, dt.date(2020, 2, 29))


def test_quoted_fields_unquote(lines):
    rows = {r.product_num: (r.department, r.commodity) for r in Uploads(lines).accepted_rows("products").collect()}
    assert rows == {100: ("FOOD", "CHEESE, SLICED"), 200: ("FOOD", '12" ROUND'), 300: (None, "null")}


def test_reload_takes_last_accepted_upload(spark, lines, tx):
    uploads = Uploads(lines)
    assert uploads.last_accepted("transactions") == 2
    assert uploads.table_after_reloads("transactions", tx).count() == 1
    # the header-only households upload is accepted and empties the table
    assert uploads.table_after_reloads("households", spark.createDataFrame([], schemas.HOUSEHOLDS)).count() == 0


def test_reload_without_uploads_keeps_table(spark, tx):
    empty = spark.createDataFrame([], schemas.UPLOAD_LINES)
    assert Uploads(empty).table_after_reloads("transactions", tx).count() == tx.count()


def test_short_lines_of_keyed_tables_are_rejected_not_fatal(spark):
    # made-up files: a products line shorter than its header, and a
    # households line whose key column lies past the line's end
    rows = _upload(30, "products", "p.csv", ["department,commodity,product_num", "A,B"]) + _upload(
        31, "households", "h.csv", ["l,age_range,hshd_num", "Y"])
    got = {r.upload_id: r.reason for r in validate_uploads(spark.createDataFrame(rows, schemas.UPLOAD_LINES)).collect()}
    assert got == {30: "bad_field_count", 31: "bad_field_count"}


def test_odd_fields_split(spark):
    # Made-up lines.
    lines = {
        '100,FOOD,12" ROUND': ["100", "FOOD", '12" ROUND'],
        '1,"A, ""B""",': ["1", 'A, "B"', ""],
        ",,": ["", "", ""],
        "": [""],
        '"' + '""' * 50_000 + '",x': ['"' * 50_000, "x"],
    }
    rows = spark.createDataFrame([(k,) for k in lines], "line string")
    got = [r[0] for r in rows.select(split_fields(rows.line)).collect()]
    assert [[f or "" for f in fields] for fields in got] == list(lines.values())


def test_data_lines_are_not_sent_to_every_task(spark, lines, tmp_path):
    lines.write.parquet(str(tmp_path / "lines"))
    stored = Uploads(spark.read.parquet(str(tmp_path / "lines")))
    plan = stored.lines._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
