import pytest
from pyspark.sql import functions as F

from paystream.plans import ingest as P
from tests.conftest import assert_same_rows

CASES = [
    (P.ingest_delays, P.INGEST_DELAY_PROFILE_SQL),
    (P.staged_array_records, P.READ_JSON_ARRAY_SQL),
    (P.staged_line_records, P.READ_JSON_LINES_SQL),
    (P.staged_typed_records, P.TYPED_PROJECTION_SQL),
    (P.staged_refusals, P.VALIDATE_PAYMENTS_SQL),
    (P.staged_file_report, P.FILE_LOAD_REPORT_SQL),
    (P.deduplicated_payments, P.DEDUP_PAYMENTS_SQL),
    (P.clustered_range_scan, P.CLUSTERED_RANGE_SCAN_SQL),
    (P.landing_table, P.LANDING_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_ingest_matches_reference_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), sql, tables)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_copy_into_loads_accepted_rows_once(spark, request, which):
    tables = request.getfixturevalue(which)
    landed = P.staged_copy_into(spark, tables)
    stamps = landed.select("ingested_at").distinct().collect()
    assert len(stamps) <= 1 and all(r[0] is not None for r in stamps)
    assert_same_rows(landed.drop("ingested_at"), P.COPY_INTO_SQL, tables)


def test_staged_parser_edge_files(spark):
    """Hand-made staged files: an empty array yields no record, an
    unparsable array file one corrupt row without a position, a broken
    JSON line one corrupt record while its file's other lines still count,
    and blank lines are skipped. The payment values are made up for the
    test."""
    from datetime import datetime

    from paystream.sources import staged as S

    good = '{"event_id": "e1", "amount": "1.50"}'
    files = spark.createDataFrame(
        [
            ("empty.json", "json_array", datetime(2026, 1, 1), "[]"),
            ("broken.json", "json_array", datetime(2026, 1, 1), "[{not json"),
            ("two.json", "json_array", datetime(2026, 1, 1), f"[{good}, {good}]"),
            ("lines.jsonl", "json_lines", datetime(2026, 1, 1), f"{good}\n\n  \nnot json\r\n{good}\n"),
        ],
        "file_name string, file_format string, staged_at timestamp, content string",
    )
    got = sorted(
        (r.file_name, r.record_index, r.corrupt, r.event_id)
        for r in S.raw_records(files).select("file_name", "record_index", "corrupt", "event_id").collect()
    )
    assert got == sorted([
        ("broken.json", None, True, None),
        ("two.json", 0, False, "e1"),
        ("two.json", 1, False, "e1"),
        ("lines.jsonl", 0, False, "e1"),
        ("lines.jsonl", 1, True, None),
        ("lines.jsonl", 2, False, "e1"),
    ], key=lambda r: (r[0], -1 if r[1] is None else r[1]))


def test_only_whole_json_values_are_read(spark):
    """Text after a value, a second value on a line and a bare object in an
    array file are refused; a leading tab is not. The values are made up for
    the test."""
    from datetime import datetime

    from paystream.sources import staged as S

    good = '{"event_id": "e1", "event_ts": "T12:30:00"}'
    rows = [
        ("bare", "json_array", good), ("tail", "json_array", f"[{good}] junk"), ("ok", "json_array", f" [{good}]\n"),
        ("lines", "json_lines", f"\t{good}\n{good} junk\n{good}{good}\n{good},{good}\n5"),
    ]
    files = spark.createDataFrame([(n, f, datetime(2026, 1, 1), c) for n, f, c in rows],
                                  "file_name string, file_format string, staged_at timestamp, content string")
    raw = S.raw_records(files)
    got = {(r.file_name, r.record_index, r.corrupt) for r in raw.collect()}
    assert got == {("bare", None, True), ("tail", None, True), ("ok", 0, False), ("lines", 0, False), *(("lines", i, True) for i in (1, 2, 3, 4))}
    # a time without a date is no time
    assert {r.event_ts for r in S.typed_records(raw).collect()} == {None}


def test_bad_topic_records_go_to_quarantine(spark):
    """An impossible or quoted event time and text after the object are kept
    apart; the other records are decoded. The values are made up for the test."""
    from datetime import datetime

    from paystream.sources import topic

    values = ['{"event_time": 1772452800000, "amount": "1.5"}', '{"event_time": 999999999999999999}', '{"event_time": "1772452800000"}',
              '{"event_time": 1772452800000} junk', '{"event_time": 1.5}', "[]", None]
    records = spark.createDataFrame([("t", 0, i, "u", v, datetime(2026, 3, 2)) for i, v in enumerate(values)],
                                    "topic string, partition int, offset long, record_key string, record_value string, record_ts timestamp")
    events, quarantine = topic.decode_topic_records(records)
    assert [r.offset for r in events.collect()] == [0]
    assert sorted(r.offset for r in quarantine.collect()) == [1, 2, 3, 4, 5, 6]


def test_load_that_broke_off_is_replaced(spark, tmp_path, monkeypatch):
    """A load stopped before its log entry leaves nothing twice. The payment is
    made up for the test."""
    from datetime import datetime

    from paystream.sources import landing as L

    line = '{"event_id": "e%d", "event_ts": "2026-03-02T10:00:00Z", "user_id": "u", "merchant_id": "m", "amount": 1, "currency": "EUR"}'
    stage = lambda *ids: spark.createDataFrame([(f"f{i}", "json_lines", datetime(2026, 1, 1), line % i) for i in ids],
                                               "file_name string, file_format string, staged_at timestamp, content string")
    paths = [str(tmp_path / p) for p in ("landing", "rejects", "log")]
    assert L.copy_into(spark, stage(1), *paths, str(tmp_path / "work0")) == 1
    real = type(spark.range(1).write).parquet

    def broken(self, path, *a, **b):
        if "/log/" in path:
            raise OSError("stopped for the test")
        return real(self, path, *a, **b)

    stamp = datetime(2026, 3, 3)
    with monkeypatch.context() as m:
        m.setattr(type(spark.range(1).write), "parquet", broken)
        with pytest.raises(OSError):
            L.copy_into(spark, stage(1, 2), *paths, str(tmp_path / "work1"), stamp)
    assert L.copy_into(spark, stage(1, 2), *paths, str(tmp_path / "work2"), stamp) == 1
    assert L.copy_into(spark, stage(1, 2), *paths, str(tmp_path / "work3"), stamp) == 0
    assert sorted(r.event_id for r in L.read_landing(spark, paths[0]).collect()) == ["e1", "e2"]
