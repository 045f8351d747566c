import pytest
from pyspark.sql import functions as F

from paystream.plans import merchant as P
from tests.conftest import assert_same_rows

CASES = [
    (P.merchant_minute_windows, P.MERCHANT_WINDOWS_SQL),
    (P.merchant_baseline, P.TRAILING_BASELINE_SQL),
    (P.merchant_zscores, P.ZSCORE_SIGNALS_SQL),
    (P.merchant_decline_storms, P.DECLINE_SIGNALS_SQL),
    (P.merchant_amount_thresholds, P.AMOUNT_THRESHOLDS_SQL),
    (P.merchant_amount_outliers, P.PERCENTILE_OUTLIERS_SQL),
    (P.impossible_travel, P.GEO_VELOCITY_SQL),
    (P.merchant_signal_vector, P.SIGNAL_VECTOR_SQL),
    (P.merchant_classified, P.CLASSIFY_SIGNALS_SQL),
    (P.merchant_alerts_explained, P.ANOMALY_EXPLAINED_SQL),
    (P.merchant_unexplained, P.UNEXPLAINED_ANOMALIES_SQL),
    (P.dashboard_latest_alerts, P.LATEST_ALERTS_SQL),
    (P.dashboard_latest_geo_alerts, P.LATEST_GEO_ALERTS_SQL),
    (P.dashboard_recent_alert_count, P.RECENT_ALERT_COUNT_SQL),
    (P.explanation_store_first_wins, P.STORED_ALERT_FIRST_WINS_SQL),
    (P.merchant_explanation_budget, P.EXPLANATION_BUDGET_SQL),
    (P.decline_reason_codes, P.NORMALIZE_DECLINE_REASON_SQL),
    (P.merchant_decline_reason_counts, P.MERCHANT_DECLINE_REASONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_merchant_matches_reference_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), sql, tables)


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("bucket", ["second", "day"])
def test_geo_velocity_is_the_same_with_any_bucket(spark, request, which, bucket):
    from paystream.operators import merchant as M
    from paystream.plans.tables import read_table

    tables = request.getfixturevalue(which)
    hops = M.geo_velocity(read_table(spark, tables, "payments"), bucket=bucket)
    assert_same_rows(hops, P.GEO_VELOCITY_SQL, tables)


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("bucket", ["second", "minute", "day"])
def test_geo_velocity_is_the_same_for_busy_users(spark, request, monkeypatch, which, bucket):
    from paystream.operators import merchant as M
    from paystream.plans.tables import read_table

    monkeypatch.setattr(M, "BUSY_USER_ROWS", 3)
    tables = request.getfixturevalue(which)
    assert_same_rows(M.geo_velocity(read_table(spark, tables, "payments"), bucket=bucket), P.GEO_VELOCITY_SQL, tables)


def test_hops_of_busy_users_with_missing_and_repeated_values(spark, monkeypatch):
    from paystream.operators import merchant as M

    # made-up payments: a user without an id, a time that is missing, a row that comes twice
    rows = [(user, f"e{k}", None if k == 3 else f"2026-03-02 10:0{k // 3}:{k:02d}", "M", None, 10.0 * k, 20.0)
            for user in ("a", "b", None) for k in (0, 1, 1, 2, 3, 5, 8)]
    rows += [("b", "once more", "2026-03-03 00:00:00", "M", "Rome", 1.0, 2.0), ("c", "alone", "2026-03-02 10:00:00", "M", "Rome", 1.0, 2.0)]
    payments = spark.createDataFrame(rows, "user_id string, event_id string, event_ts string, merchant_id string, city string, lat double, lon double")
    payments = payments.withColumn("event_ts", payments.event_ts.cast("timestamp_ntz"))
    quiet = sorted(map(str, M.consecutive_hops(payments).collect()))
    # six payments with a time for each of three users, without the first, as it follows one without a time; and one more
    assert len(quiet) == 3 * 5 + 1
    for busy in (0, 7):
        monkeypatch.setattr(M, "BUSY_USER_ROWS", busy)
        assert sorted(map(str, M.consecutive_hops(payments).collect())) == quiet


def test_travel_shuffles_payments_once_without_busy_users(spark, sf01):
    hops = P.impossible_travel(spark, sf01)
    hops.collect()
    plan = hops._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning(user_id") == 1


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("busiest", [0, 3])
def test_thresholds_are_the_same_however_many_groups_are_busy(spark, request, monkeypatch, which, busiest):
    from paystream.operators import merchant as M

    monkeypatch.setattr(M, "BUSIEST_GROUPS", busiest)
    tables = request.getfixturevalue(which)
    assert_same_rows(P.merchant_amount_thresholds(spark, tables), P.AMOUNT_THRESHOLDS_SQL, tables)


def test_thresholds_with_missing_and_repeated_amounts(spark):
    from paystream.operators import merchant as M

    # made-up amounts: the position of the percentile is among missing ones, between them and others, and above them
    rows = [("none", "EUR", None)] * 30 + [("most", "EUR", None)] * 29 + [("most", "EUR", 5.0)] + [("few", "EUR", None)] + [("few", "EUR", 7.5)] * 29
    rows += [("none", None, 1.0), (None, "EUR", 1.0), ("below zero", "USD", -12.34), ("below zero", "USD", -1000.0)]
    history = spark.createDataFrame(rows, "merchant_id string, currency string, amount double").withColumn("amount", F.col("amount").cast("decimal(12,2)"))
    found = {tuple(r) for r in M.amount_thresholds(history).collect()}
    assert found == {("most", "EUR", 30, None, "merchant"), ("few", "EUR", 30, 7.5, "merchant"), ("below zero", "USD", 2, -22.2166, "currency")}


def test_only_likely_amounts_of_busy_groups_are_shuffled(spark, sf01):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = P.merchant_amount_thresholds(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin [merchant_id" in plan


@pytest.mark.parametrize("busiest", [0, 1, 10])
def test_outliers_are_the_same_however_many_groups_are_busy(spark, monkeypatch, busiest):
    from paystream.operators import merchant as M

    monkeypatch.setattr(M, "BUSIEST_GROUPS", busiest)
    # made-up payments: one comes twice, one has no amount, others have no merchant, no currency or no threshold
    rows = [("e1", "a", "EUR", 5.0), ("e2", "a", "EUR", 5.01), ("e2", "a", "EUR", 5.01), ("e3", "a", "EUR", None), ("e4", None, "EUR", 9.0),
            ("e5", "a", None, 9.0), ("e6", "b", "EUR", 2.0), ("e7", "b", "EUR", 1.0), ("e8", "c", "EUR", 9.0), ("e9", "d", "EUR", 9.0)]
    payments = spark.createDataFrame(rows, "event_id string, merchant_id string, currency string, amount double").select(
        "*", F.lit(None).cast("timestamp_ntz").alias("event_ts"), F.lit("u").alias("user_id"))
    limits = spark.createDataFrame([("a", "EUR", 30, 5.0), ("b", "EUR", 20, 1.5), ("c", "EUR", 40, None), (None, "EUR", 50, 1.0), ("a", None, 60, 1.0)],
                                   "merchant_id string, currency string, rows bigint, threshold double")
    assert sorted(r.event_id for r in M.percentile_outliers(payments, limits).collect()) == ["e2", "e2", "e6"]


def test_usual_payments_of_busy_groups_are_not_shuffled(spark, sf01):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = P.merchant_amount_outliers(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.index("SortMergeJoin [merchant_id") < plan.index("BroadcastHashJoin [merchant_id") < plan.index("payments.parquet")
