import json
import os

import pytest

from cartwheel import jobs, schemas
from cartwheel.plans import churn, clv, cross_sell
from cartwheel.plans.refresh import RefreshError, append_transactions, nightly_refresh, reload_table
from cartwheel.sources import store
from cartwheel.sources.uploads import Uploads, csv_ingest

from .test_uploads import GOOD_TX, REORDERED_TX


def test_recommendation_documents_hold_ranked_targets(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = {r.seed_prod: json.loads(r.recommendations) for r in jobs.cross_sell_json(spark, folder).collect()}
    ranked = {}
    for r in jobs.attach_top_targets(spark, folder).collect():
        ranked.setdefault(r.seed_prod, []).append((r.rank, r.target_prod, r.prob_attach))
    assert docs.keys() == ranked.keys()
    for seed, items in ranked.items():
        want = [{"TARGET_PROD": t, "PROB_ATTACH": p} for _, t, p in sorted(items)]
        got = docs[seed]
        assert [set(d) for d in got] == [{"TARGET_PROD", "PROB_ATTACH"}] * len(want)
        assert [d["TARGET_PROD"] for d in got] == [d["TARGET_PROD"] for d in want]
        assert all(abs(a["PROB_ATTACH"] - b["PROB_ATTACH"]) <= 1e-12 * b["PROB_ATTACH"] for a, b in zip(got, want))


def test_append_lands_each_upload_once(spark, scratch, tx):
    staging = csv_ingest(spark.createDataFrame(GOOD_TX + REORDERED_TX, schemas.UPLOAD_LINES))
    target = os.path.join(scratch, "appended")
    first = append_transactions(tx, staging, target)
    again = append_transactions(tx, staging, target)
    assert first.count() == again.count() == tx.count() + 4
    assert sorted(first.columns) == sorted(f.name for f in schemas.TRANSACTIONS.fields)


def test_reload_writes_one_new_version(spark, scratch, tx):
    uploads = Uploads(spark.createDataFrame(GOOD_TX + REORDERED_TX, schemas.UPLOAD_LINES))
    result = reload_table(uploads, "transactions", tx, scratch)
    assert (result.upload_id, result.rows_loaded) == (2, 1)
    assert store.committed_versions(spark, os.path.join(scratch, "transactions")) == [0]
    assert result.table.count() == 1


def test_refresh_tries_every_step_and_then_fails(spark, scratch, tx, products, households, monkeypatch):
    ran = []

    def step(name, error=None):
        def run(*args):
            ran.append(name)
            if error:
                raise error
            return None, {"rows": 1}

        return run

    uploads = spark.createDataFrame(GOOD_TX, schemas.UPLOAD_LINES)
    monkeypatch.setattr(clv, "score_clv", step("clv", ValueError("no rows to learn from")))
    monkeypatch.setattr(churn, "score_churn", step("churn"))
    monkeypatch.setattr(cross_sell, "score_cross_sell", step("cross-sell"))
    with pytest.raises(RefreshError, match="clv_scores: no rows to learn from") as caught:
        nightly_refresh(spark, uploads, tx, products, households, os.path.join(scratch, "a"))
    assert ran == ["clv", "churn", "cross-sell"] and set(caught.value.failed) == {"clv_scores"}
    monkeypatch.setattr(clv, "score_clv", step("clv"))
    report = nightly_refresh(spark, uploads, tx, products, households, os.path.join(scratch, "b")).collect()
    assert [r.table for r in report] == ["transactions", "products", "households", "clv_scores", "churn_scores", "cross_sell"]
    assert {r.status for r in report} == {"ok"}
