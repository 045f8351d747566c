"""Reviews of alerts against their reference SQL, and small made-up cases."""

import pytest

from paystream.operators import alerts as A
from paystream.plans import review as P
from tests.conftest import assert_same_rows

CASES = [
    (P.alert_evidence, P.ALERT_EVIDENCE_SQL),
    (P.alert_incidents, P.ALERT_INCIDENTS_SQL),
    (P.alert_audit, P.ALERT_AUDIT_SQL),
    (P.signal_backtest, P.SIGNAL_BACKTEST_SQL),
    (P.user_spend_anomalies, P.USER_SPEND_ANOMALIES_SQL),
    (P.regional_anomaly_drivers, P.REGIONAL_ANOMALY_DRIVERS_SQL),
    (P.budgeted_explanations, P.BUDGETED_EXPLANATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_reviews_match_reference_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), sql, tables)


def test_evidence_reads_the_payments_once_more_after_the_alerts(spark, sf01):
    plan = P.alert_evidence(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("payments.parquet") == 1


def test_explainer_is_called_only_within_the_budget(spark, sf01, tmp_path):
    calls = str(tmp_path)

    def explainer(alert):
        import uuid

        # one file per call, as the calls run in other processes
        open(f"{calls}/{uuid.uuid4().hex}", "w").close()
        return "made-up text"

    rows = P.budgeted_explanations(spark, sf01, explainer, max_per_hour=2)
    told = rows.where("explainer_version = 'explainer-v1'").count()
    assert 0 < told == len(list(tmp_path.iterdir())) < rows.count()
    assert rows.where(f"explainer_version = '{A.TEMPLATE_VERSION}' AND summary = 'made-up text'").count() == 0
