"""Jobs over hours of payments: reference SQL, plain versions and small made-up cases."""

from datetime import datetime, timedelta
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from paystream.operators import health as H
from paystream.operators import merchant as M
from paystream.operators import prompts as P
from paystream.operators import seasonal
from paystream.plans import monitoring as J
from paystream.plans.merchant import UNEXPLAINED_ANOMALIES_SQL
from paystream.sources import bucketed_store as B
from paystream.sources import lookup as K
from tests.conftest import assert_same_rows, normalized

NOON = datetime(2026, 3, 2, 12)
CASES = [
    (J.merchant_outages, J.MERCHANT_OUTAGES_SQL),
    (J.compromised_merchants, J.COMPROMISED_MERCHANTS_SQL),
    (J.alert_latency, J.ALERT_LATENCY_SQL),
    (J.merchant_time_lookup, J.MERCHANT_TIME_LOOKUP_SQL),
    (J.unexplained_in_place, UNEXPLAINED_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_jobs_match_reference_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), sql, tables)


def minutes(spark, *rows):
    """Made-up merchant minutes: merchant, minutes after noon, payments, declines."""
    given = [(m, NOON + timedelta(minutes=at), n, d) for m, at, n, d in rows]
    return spark.createDataFrame(given, "merchant_id string, window_start timestamp_ntz, txn_count long, declined_count long")


def test_slow_rise_of_declines_alarms_and_steady_merchants_do_not(spark):
    """A rate of 10% never makes a one-minute decline storm, but adds up."""
    rows = [("rising", i, 10, int(i >= 100)) for i in range(200)] + [("steady", i, 25, 1) for i in range(200)]
    step = log(2) + 9 * log(0.92 / 0.96)
    needed = int(log(1000) // step) + 1
    found = H.decline_drift(minutes(spark, *rows)).orderBy("window_start").collect()
    assert [r.merchant_id for r in found] == ["rising"] * (100 // needed) and needed < 100
    assert tuple(found[0])[1:5] == (NOON + timedelta(minutes=99 + needed), NOON + timedelta(minutes=100), 10 * needed, needed)
    assert abs(found[0].score - needed * step) < 1e-9
    assert M.decline_signals(minutes(spark, *rows).withColumn("decline_rate", F.col("declined_count") / F.col("txn_count"))).count() == 0


def test_open_and_closed_silences(spark):
    found = H.merchant_outages(minutes(spark, ("a", 0, 60, 0), ("a", 30, 1, 0), ("a", 35, 1, 0), ("b", 0, 5, 0), ("c", 50, 1, 0))).orderBy("silent_from").collect()
    at = lambda m: NOON + timedelta(minutes=m)
    assert [tuple(r) for r in found] == [("a", at(1), at(30), 29, 60, 29.0), ("a", at(36), None, 15, 62, 15.5)]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_rolling_thresholds_lie_at_the_wanted_ranks(spark, request, which):
    tables = request.getfixturevalue(which)
    payments = spark.read.parquet(f"{tables}/payments.parquet").select("merchant_id", "currency", "event_ts", "amount").toPandas()
    payments["amount"], payments["hour"] = payments["amount"].astype(float), payments["event_ts"].dt.floor("h")
    amounts = {c: g for c, g in payments.groupby("currency")}
    found = J.rolling_amount_thresholds(spark, tables).toPandas()
    assert len(found) == len(payments[["merchant_id", "currency", "hour"]].drop_duplicates())
    for r in found.sample(400, random_state=1).itertuples():
        history = amounts[r.currency]
        history = history[(history["event_ts"] >= r.hour_start - timedelta(hours=12)) & (history["event_ts"] < r.hour_start)]
        own = history[history["merchant_id"] == r.merchant_id]
        used = own if len(own) >= 20 else history
        assert r.rows == len(own) and r.basis == (None if not len(used) else "merchant" if len(own) >= 20 else "currency")
        if len(used):
            below, through = (used["amount"] < r.threshold).sum() + 1, (used["amount"] <= r.threshold).sum()
            assert (used["amount"] == r.threshold).any() and through >= 0.98 * len(used) and below <= len(used)


def test_lookups_read_few_files(spark, sf01, tmp_path):
    payments, path = spark.read.parquet(f"{sf01}/payments.parquet"), str(tmp_path / "copy")
    K.write_lookup_copy(payments, path)
    at = {"merchant_id": "M-4417", "from_ts": datetime(2026, 3, 2, 14), "to_ts": datetime(2026, 3, 2, 15)}
    in_range = (F.col("event_ts") >= at["from_ts"]) & (F.col("event_ts") < at["to_ts"])
    for names, most, rows in ((("merchant_id",), 0.35, F.col("merchant_id") == "M-4417"), (("from_ts", "to_ts"), 0.6, in_range), (tuple(at), 0.15, in_range & (F.col("merchant_id") == "M-4417")), ((), 1, F.lit(True))):
        found, read, files = K.lookup(spark, path, **{n: at[n] for n in names})
        assert read <= most * files and files >= 32
        assert normalized(map(tuple, found.collect())) == normalized(map(tuple, payments.where(rows).collect()))
    assert K.lookup(spark, path, "no such merchant")[0].count() == 0


def test_prompt_in_force_at_the_moment_of_a_change(spark):
    at = lambda m: NOON + timedelta(minutes=m)
    snapshots = spark.createDataFrame([("a", at(0)), ("b", at(200)), ("c", at(200)), ("d", at(201))], "prompt_name string, prompt_since timestamp_ntz")
    told = [at(-1), at(0), at(199), at(200), at(201), at(9000), None, at(200)]
    found = P.with_prompts(spark.createDataFrame([(i, t) for i, t in enumerate(told)], "id int, explained_at timestamp_ntz"), P.prompt_register(snapshots))
    assert [r.prompt_name for r in found.orderBy("id").collect()] == [None, "a", "a", "c", "d", "d", None, "c"]
    none = P.with_prompts(spark.createDataFrame([(1, at(0))], "id int, explained_at timestamp_ntz"), P.prompt_register(snapshots.where("false")))
    assert [tuple(r)[2:] for r in none.collect()] == [(None, None)]


def plain_line(values, q, at):
    """The local regression at one place, from its definition: weighted least squares over the q nearest points."""
    places = np.arange(len(values))
    near = sorted(places, key=lambda j: (abs(j - at), j))[:q]
    reach = max(abs(j - at) for j in near) + max(q - len(values), 0) // 2
    weight = np.array([(1 - (abs(j - at) / reach) ** 3) ** 3 if abs(j - at) < reach else 0 for j in near]) ** 0.5
    line = np.linalg.lstsq(np.stack([weight, weight * near], 1), weight * values[near], rcond=None)[0]
    return line[0] + line[1] * at


def test_decomposition_equals_plain_regressions():
    values = np.random.default_rng(2).normal(size=12 * 7) + np.tile(np.arange(12), 7)
    level = np.zeros(84)
    for _ in range(2):
        rest = (values - level).reshape(7, 12)
        cycles = np.array([[plain_line(rest[:, k], 7, at) for k in range(12)] for at in range(-1, 8)]).ravel()
        low = cycles
        for n in (12, 12, 3):
            low = np.convolve(low, np.ones(n) / n, "valid")
        season = cycles[12:-12] - [plain_line(low, 13, at) for at in range(84)]
        level = np.array([plain_line(values - season, 23, at) for at in range(84)])
    got = seasonal.trend_and_season(values, 12, trend=23)
    assert np.allclose(got[0], level, atol=1e-3) and np.allclose(got[1], season, atol=1e-3)


def test_surge_within_a_daily_cycle_is_found(spark):
    """A made-up week with a daily cycle; 40 events are usual by day, but not at night."""
    usual = [round(30 - 25 * np.cos(2 * np.pi * (i % 288) / 288)) for i in range(2016)]
    surge = 288 * 4 + 6
    counts = [(r, datetime(2026, 2, 24) + timedelta(minutes=5 * i), 40 if i == surge and r else n) for r in ("CA", None) for i, n in enumerate(usual) if i != 100]
    found = seasonal.seasonal_anomalies(spark.createDataFrame(counts, "region string, window_start timestamp_ntz, total_events long"), datetime(2026, 2, 24), 7)
    rows = found.where("region = 'CA'").orderBy("window_start").collect()
    assert len(rows) == 2016 and found.count() == 4032 and rows[100].total_events == 0
    assert rows[surge].is_anomaly and sum(r.is_anomaly for r in rows) < 30


def test_lookups_leave_the_bucketed_store_in_place(spark, tmp_path):
    """Made-up alerts; a second append adds to the same buckets."""
    keys = "window_start timestamp_ntz, merchant_id string"
    rows = [(NOON + timedelta(minutes=i), f"m{i % 7}") for i in range(300)]
    for part in (rows[:100], rows[100:200]):
        B.append_bucketed(spark.createDataFrame(part, keys), "explained_for_test", f"{tmp_path}/rows", buckets=16)
    alerts = spark.createDataFrame([*rows[150:], (None, "m1"), (NOON, None)], keys)
    found = B.not_stored(alerts, "explained_for_test")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index("Scan ExistingRDD") < plan.index("FileScan"), plan
    assert {tuple(r) for r in found.collect()} == {*rows[200:], (None, "m1"), (NOON, None)}
    spark.sql("DROP TABLE explained_for_test")
