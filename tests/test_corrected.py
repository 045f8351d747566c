"""The corrected feature table against one pass over the whole landing table."""

from datetime import datetime, timedelta

import pytest

from paystream.plans import streams as S
from paystream.sources.landing import LANDING_SCHEMA
from paystream.streaming.corrected import CorrectedWindows
from tests.conftest import assert_same_rows

NOON = datetime(2026, 3, 2, 12)


@pytest.mark.parametrize("which, slices", [("odd", 1), ("sf01", 4)])
def test_late_payments_correct_their_minute_in_any_split(spark, request, which, slices):
    tables = request.getfixturevalue(which)
    assert_same_rows(S.stream_corrected_windows(spark, tables, slices), S.CORRECTED_WINDOWS_SQL, tables)


def payment(spark, *rows):
    """Made-up payments: merchant, seconds after noon of the payment and of its landing, amount, status."""
    known = [{"merchant_id": m, "event_ts": NOON + timedelta(seconds=at), "ingested_at": None if landed is None else NOON + timedelta(seconds=landed),
              "amount": amount, "status": status} for m, at, landed, amount, status in rows]
    columns = ["merchant_id", "event_ts", "ingested_at", "amount", "status"]
    frame = spark.createDataFrame([[r[c] for c in columns] for r in known], "merchant_id string, event_ts timestamp_ntz, ingested_at timestamp_ntz, amount double, status string")
    return frame.withColumn("amount", frame.amount.cast(LANDING_SCHEMA["amount"].dataType))


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    table = CorrectedWindows(spark, str(tmp_path))
    first = payment(spark, ("m", 5, 6, 1.5, "APPROVED"), ("m", 59, 70, 2.0, "DECLINED"), ("n", 3600, 3601, 4.0, None))
    late = payment(spark, ("m", 0, 90_000, 8.0, "DECLINED"), ("m", 1, None, 16.0, "PENDING"), ("m", 2, 71, 32.0, "APPROVED"))
    want = [("m", NOON, 5, 2, 0.4, 59.5, 3), ("n", NOON + timedelta(hours=1), 1, 0, 0.0, 4.0, 0)]
    for batch_id, batch in ((0, first), (0, first), (1, late), (1, late)):
        table.fold(batch, batch_id)
    table.fold(first.where("false"), 2)
    got = [(*r[:5], float(r.total_amount), r.late_count) for r in table.read().orderBy("merchant_id").collect()]
    assert got == want
