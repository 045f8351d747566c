import pytest

from paystream.plans import regional as P
from tests.conftest import assert_same_rows

CASES = [
    (P.decoded_topic_events, P.DECODED_TOPIC_EVENTS_SQL),
    (P.regional_windows, P.PAYMENT_WINDOW_SQL),
    (P.region_history_stats, P.EXPANDING_STATS_SQL),
    (P.regional_anomalies, P.PAYMENT_ANOMALIES_SQL),
    (P.regional_explanations, P.ANOMALY_EXPLANATIONS_SQL),
    (P.regional_multi_metric, P.MULTI_METRIC_ANOMALIES_SQL),
    (P.regional_actions, P.RECOVERY_ACTIONS_SQL),
    (P.deduplicated_topic, P.TOPIC_REPLAY_DEDUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_regional_matches_reference_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), sql, tables)


def test_sql_views_equal_dataframe_chain(spark, sf01):
    views = P.regional_sql_views(spark, sf01)
    assert_same_rows(views, P.ANOMALY_EXPLANATIONS_SQL, sf01)
    names = {t.name for t in spark.catalog.listTables()}
    assert {"payment_window", "payment_anomalies", "anomaly_explanations"} <= names
