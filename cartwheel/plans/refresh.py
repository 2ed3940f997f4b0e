"""Reloading source tables from uploads, appending uploads, and the nightly
refresh that rebuilds every score table after a reload.

A reload validates all uploads first and only then writes; the winning
upload for a table (the last accepted one by arrival time, then upload id)
becomes a new table version in one write, so readers see the old or the new
content and rejected uploads change nothing.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from cartwheel import schemas
from cartwheel.operators.households import churn_features, clv_features
from cartwheel.sources import store
from cartwheel.sources.uploads import Uploads


class RefreshError(RuntimeError):
    """Score tables that a refresh could not rebuild; ``failed`` has the error of each."""

    def __init__(self, failed: dict[str, Exception]):
        super().__init__("; ".join(f"{table}: {err}" for table, err in failed.items()))
        self.failed = failed


@dataclass
class ReloadResult:
    table: DataFrame
    upload_id: int | None
    rows_loaded: int | None


def reload_table(uploads: Uploads, table: str, current: DataFrame, folder: str) -> ReloadResult:
    """Apply every accepted upload for ``table`` in arrival order.

    Each replaces the whole table, so only the last one is written, as one
    new version under ``folder``; with no accepted upload ``current`` is
    returned unchanged.
    """
    cols = [f.name for f in schemas.RELOADABLE[table].fields]
    winner = uploads.last_accepted(table)
    if winner is None:
        return ReloadResult(current.select(*cols), None, None)
    rows = uploads.rows_of(winner, table).select(*cols)
    table_dir = os.path.join(folder, table)
    count = store.replace_table(rows, table_dir)
    return ReloadResult(store.read_current(current.sparkSession, table_dir), winner, count)


def append_transactions(base: DataFrame, staging: DataFrame, appended_dir: str) -> DataFrame:
    """Append staged upload rows to the stored table, one folder for each append.

    Uploads already in the table are skipped, so each lands once and the
    files readers see are never rewritten. The result is the base table plus
    every appended row, columns by name.
    """
    cols = [f.name for f in schemas.TRANSACTIONS.fields]
    store.append_new(staging.select("upload_id", *cols), appended_dir, "upload_id")
    appended = store.read_appended(base.sparkSession, appended_dir)
    if appended is None:
        return base.select(*cols)
    return base.select(*cols).unionByName(appended.select(*cols))


def nightly_refresh(
    spark: SparkSession,
    upload_lines: DataFrame,
    transactions: DataFrame,
    products: DataFrame,
    households: DataFrame,
    folder: str,
    cross_sell_seeds: int = 40,
) -> DataFrame:
    """Reload the source tables from accepted uploads, then rebuild the
    lifetime value, churn and cross-sell scores and models in turn.

    Returns one report row per step: ``step, table, rows, metric, status``;
    for a reload the metric is the winning upload id. A score table that
    cannot be rebuilt (too few rows after a reload, say) keeps its last
    version; the others are still rebuilt, then ``RefreshError`` names all
    that failed.
    """
    from cartwheel.plans.churn import score_churn
    from cartwheel.plans.clv import score_clv
    from cartwheel.plans.cross_sell import score_cross_sell

    uploads = Uploads(upload_lines)
    store.replace_table(uploads.validation, os.path.join(folder, "upload_validation"))
    report = []
    current = {"transactions": transactions, "products": products, "households": households}
    for table in ("transactions", "products", "households"):
        result = reload_table(uploads, table, current[table], os.path.join(folder, "tables"))
        current[table] = result.table
        report.append(("reload", table, result.rows_loaded,
                       None if result.upload_id is None else float(result.upload_id), "ok"))
    tx = current["transactions"]
    steps = [
        ("clv_scores", lambda: score_clv(clv_features(tx), folder), "mae"),
        ("churn_scores", lambda: score_churn(churn_features(tx), folder), "test_auc"),
        ("cross_sell", lambda: score_cross_sell(tx, folder, cross_sell_seeds), None),
    ]
    failed = {}
    for table, run, metric in steps:
        try:
            _, step_report = run()
            report.append(("score", table, step_report["rows"], step_report.get(metric) if metric else None, "ok"))
        except (ValueError, RuntimeError, PySparkException) as err:
            failed[table] = err
    if failed:
        raise RefreshError(failed) from next(iter(failed.values()))
    return spark.createDataFrame(report, "step string, table string, rows bigint, metric double, status string")
