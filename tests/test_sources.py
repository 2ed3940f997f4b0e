import os
from decimal import Decimal

import pytest

from cartwheel import schemas
from cartwheel.sources.csv_files import CsvRejected, read_csv


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


# The files below are made up for the tests.
def test_reads_by_header_name_with_missing_columns(spark, scratch):
    path = _write(scratch, "tx.csv", " SPEND ,hshd_num,Purchase\n2.50,10,2019-08-16\n,11,2020-02-29\n")
    rows = read_csv(spark, path, schemas.TRANSACTIONS).collect()
    assert [(r.hshd_num, r.spend, r.purchase.isoformat(), r.units) for r in rows] == [
        (10, Decimal("2.50"), "2019-08-16", None), (11, None, "2020-02-29", None)]


def test_rejects_other_names_unknown_columns_and_bad_values(spark, scratch):
    with pytest.raises(CsvRejected):
        read_csv(spark, _write(scratch, "tx.xlsx", "hshd_num\n1\n"), schemas.TRANSACTIONS)
    with pytest.raises(CsvRejected):
        read_csv(spark, _write(scratch, "a.csv", "hshd_num,colour\n1,red\n"), schemas.TRANSACTIONS)
    with pytest.raises(Exception):
        read_csv(spark, _write(scratch, "b.csv", "hshd_num\n7x\n"), schemas.TRANSACTIONS).collect()


def test_infers_types_without_schema(spark, scratch):
    df = read_csv(spark, _write(scratch, "p.csv", "product_num,department\n100,FOOD\n"))
    assert dict(df.dtypes)["product_num"] == "int"


def test_clustered_layout_lets_lookups_skip_files(spark, scratch, tx):
    from cartwheel.operators import reports
    from cartwheel.sources.tables import read_table, write_clustered

    path = os.path.join(scratch, "tx_by_household")
    write_clustered(tx, path, "hshd_num", 4, ["purchase"])
    clustered = read_table(spark, path, schemas.TRANSACTIONS)
    assert clustered.count() == tx.count()
    got = [tuple(r) for r in reports.household_search(clustered, spark.createDataFrame([(100, "FOOD", "DAIRY")], schemas.PRODUCTS), 30).collect()]
    assert len(got) == 1
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    assert len(files) > 1
