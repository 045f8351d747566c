"""End-to-end jobs that write tables: stores, sinks, backfills, bridges."""

import pytest
from pyspark.sql import functions as F

from paystream.operators import alerts as A
from paystream.plans import merchant as P
from paystream.plans import regional as RP
from paystream.plans.tables import read_table
from tests.conftest import assert_same_rows, duckdb_rows

CASES = [
    (P.alert_sink, P.ALERT_SINK_SQL),
    (P.merchant_alert_backfill, P.MERCHANT_ALERT_BACKFILL_SQL),
    (P.geo_velocity_alerts, P.GEO_VELOCITY_ALERTS_SQL),
    (P.staged_to_alerts, P.STAGED_TO_ALERTS_SQL),
    (RP.landing_regional_events, RP.TO_REGIONAL_EVENTS_SQL),
    (RP.landing_regional_windows, RP.REGIONAL_WINDOWS_FROM_LANDING_SQL),
    (RP.regional_backfill, RP.REGIONAL_ALERT_BACKFILL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_jobs_match_reference_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), sql, tables)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_materialize_keeps_old_rows_and_adds_each_new_pair_once(spark, request, which):
    tables = request.getfixturevalue(which)
    store = read_table(spark, tables, "alert_store")
    after = P.materialize_explanations(spark, tables)
    old = [tuple(r) for r in store.select(*A.STORE_COLUMNS).collect()]
    rows = [tuple(r) for r in after.select(*A.STORE_COLUMNS).collect()]
    # every stored row survives, duplicates included
    remaining = list(rows)
    for r in old:
        remaining.remove(r)
    fresh = {(r[0], r[1]) for r in duckdb_rows(P.UNEXPLAINED_ANOMALIES_SQL, tables)}
    assert len(remaining) == len(fresh)
    assert {(r[0], r[1]) for r in remaining} == fresh
    assert all(r[7] is not None and r[8] is not None for r in remaining)


def test_regional_backfill_rerun_replaces_tables(spark, sf01, tmp_path):
    root = str(tmp_path / "regional")
    first = sorted(map(tuple, RP.regional_backfill(spark, sf01, root).collect()), key=str)
    second = sorted(map(tuple, RP.regional_backfill(spark, sf01, root).collect()), key=str)
    assert first == second
    quarantined = spark.read.parquet(f"{root}/quarantine").count()
    assert quarantined > 0
    assert spark.read.parquet(f"{root}/actions").where(F.col("action_json").isNull()).count() == 0


def test_caller_explainer_replaces_only_the_summary(spark, sf01):
    alerts = P.merchant_alerts_explained(spark, sf01)

    def explainer(rec):
        if rec["primary_signal"] == "geo_velocity":
            raise ValueError("made-up failure for the test")
        return f"{rec['merchant_id']} flagged for {rec['primary_signal']}"

    out = A.with_explainer(alerts, explainer)
    got = {(r.window_start, r.merchant_id): r for r in out.collect()}
    want = {(r.window_start, r.merchant_id): r for r in alerts.collect()}
    assert got.keys() == want.keys()
    for k, r in got.items():
        w = want[k]
        assert r.txn_count == w.txn_count and r.primary_signal == w.primary_signal
        if w.primary_signal == "geo_velocity":
            assert r.summary == w.summary
        else:
            assert r.summary == f"{w.merchant_id} flagged for {w.primary_signal}"
