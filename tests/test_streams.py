import os

from cartwheel import schemas
from cartwheel.operators import baskets, households, reports
from cartwheel.sources.uploads import csv_ingest
from cartwheel.streaming import aggregates, uploads
from cartwheel.streaming.sources import run_until_caught_up, stream_table

from .conftest import TX_ROWS
from .test_uploads import BAD, GOOD_TX, PRODUCTS_QUOTED, REORDERED_TX

# Arrival batches that split basket 1 and basket 4 across files and deliver
# an old basket (5) last, after later weeks.
ARRIVALS = [TX_ROWS[0:2] + TX_ROWS[6:7], TX_ROWS[2:6] + TX_ROWS[7:8] + TX_ROWS[10:12], TX_ROWS[8:10]]


def _arrive(spark, folder, i, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


def _run_in_arrivals(spark, scratch, start, read, arrivals, schema):
    """Deliver each batch of files, then run the stream to completion and
    stop it, so every arrival is processed by a restarted query."""
    src = os.path.join(scratch, "incoming")
    state = os.path.join(scratch, "state")
    for i, rows in enumerate(arrivals):
        _arrive(spark, src, i, rows, schema)
        lines = stream_table(spark, src + "/*", schema)
        run_until_caught_up(start(lines, state))
    return read(state)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_weekly_spend_stream_equals_batch(spark, scratch, tx):
    got = _run_in_arrivals(spark, scratch, aggregates.start_weekly_spend,
                           lambda s: aggregates.read_weekly_spend(spark, s), ARRIVALS, schemas.TRANSACTIONS)
    assert _rows(got) == _rows(reports.weekly_spend(tx))


def test_household_stream_counts_split_baskets_once(spark, scratch, tx):
    got = _run_in_arrivals(spark, scratch, aggregates.start_household_state,
                           lambda s: aggregates.read_household_state(spark, s), ARRIVALS, schemas.TRANSACTIONS)
    want = households.churn_features(tx).select("hshd_num", "tot_spend", "tot_baskets", "last_date")
    assert _rows(got) == _rows(want)


def test_upload_stream_equals_batch_ingest(spark, scratch):
    rows = GOOD_TX + REORDERED_TX + PRODUCTS_QUOTED + BAD + [GOOD_TX[1]]
    # uploads arrive line by line out of order; upload 1's last lines come last
    arrivals = [rows[3:], rows[:2], rows[2:3]]
    got = _run_in_arrivals(spark, scratch, uploads.start_upload_ingest,
                           lambda s: uploads.read_ingested(spark, s), arrivals, schemas.UPLOAD_LINES)
    want = csv_ingest(spark.createDataFrame(rows, schemas.UPLOAD_LINES))
    assert _rows(got) == _rows(want)


def test_household_stream_compaction_and_replay(spark, scratch, tx):
    from cartwheel.streaming.sources import LatestRowSink

    state = os.path.join(scratch, "state")
    sink = LatestRowSink(state, ["hshd_num"], compact_every=2)
    rows = [(10, 1.0, 1), (20, 2.0, 1)], [(10, 5.0, 2)], [(30, 1.0, 1), (10, 7.0, 3)]
    for i, part in enumerate(rows):
        sink(spark.createDataFrame(part, "hshd_num bigint, tot double, n int"), i)
    sink(spark.createDataFrame(rows[1], "hshd_num bigint, tot double, n int"), 1)
    got = sorted(tuple(r) for r in aggregates.latest_rows(spark, os.path.join(state, "snapshots"),
                                                           os.path.join(state, "updates"), ["hshd_num"]).collect())
    assert got == [(10, 7.0, 3), (20, 2.0, 1), (30, 1.0, 1)]


def test_upload_stream_reads_only_touched_parts(spark, scratch):
    state = os.path.join(scratch, "state")
    sink = uploads.UploadIngestSink(state)
    sink(spark.createDataFrame(GOOD_TX, schemas.UPLOAD_LINES), 0)
    (part,) = [p for p in os.listdir(sink.lines_dir) if p.startswith("part=")]
    # the first upload's part becomes unreadable; a batch of another upload must not notice
    for folder, _, files in os.walk(os.path.join(sink.lines_dir, part)):
        for name in files:
            if name.endswith(".parquet"):
                with open(os.path.join(folder, name), "w") as spoiled:
                    spoiled.write("not a table")
    sink(spark.createDataFrame(REORDERED_TX, schemas.UPLOAD_LINES), 1)
    assert {r.upload_id for r in uploads.read_upload_validation(spark, state).collect()} == {1, 2}
