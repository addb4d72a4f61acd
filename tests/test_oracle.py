"""Queries against their reference SQL, run by DuckDB over the same tables."""

import duckdb
import pytest

from flowlens.plans import feature_store, messages, model, monitoring, raw_log, sessions

TABLES = ["flow_messages", "flow_log", "window_features", "traffic_sessions"]

CASES = [
    (raw_log.raw_log_features_job, raw_log.RAW_LOG_FEATURES_SQL),
    (raw_log.raw_log_features_by_end_time_job, raw_log.RAW_LOG_FEATURES_BY_END_TIME_SQL),
    (raw_log.subscriber_features_job, raw_log.SUBSCRIBER_FEATURES_SQL),
    (raw_log.late_arrival_report_job, raw_log.LATE_ARRIVAL_REPORT_SQL),
    (raw_log.raw_log_dedup_job, raw_log.RAW_LOG_DEDUP_SQL),
    (raw_log.raw_log_quarantine_job, raw_log.RAW_LOG_QUARANTINE_SQL),
    (raw_log.day_partitioned_raw_log_job, raw_log.DAY_PARTITIONED_RAW_LOG_SQL),
    (raw_log.inject_anomalies_job, raw_log.INJECT_ANOMALIES_SQL),
    (raw_log.destination_hotspots_job, raw_log.DESTINATION_HOTSPOTS_SQL),
    (raw_log.subscriber_egress_addresses_job, raw_log.SUBSCRIBER_EGRESS_ADDRESSES_SQL),
    (feature_store.feature_quarantine_job, feature_store.FEATURE_QUARANTINE_SQL),
    (feature_store.day_partitioned_features_job, feature_store.DAY_PARTITIONED_FEATURES_SQL),
    (feature_store.feature_dedup_job, feature_store.FEATURE_DEDUP_SQL),
    (model.model_inputs_job, model.MODEL_INPUTS_SQL),
    (messages.message_dedup_job, messages.MESSAGE_DEDUP_SQL),
    (monitoring.late_drops_job, monitoring.LATE_DROPS_SQL),
    (monitoring.protocol_flag_usage_job, monitoring.PROTOCOL_FLAG_USAGE_SQL),
    (sessions.time_between_requests_job, sessions.TIME_BETWEEN_REQUESTS_SQL),
    (sessions.session_rebuild_job, sessions.SESSION_REBUILD_SQL),
    (sessions.traffic_overlap_job, sessions.TRAFFIC_OVERLAP_SQL),
]


def _norm(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            if isinstance(v, (bytes, bytearray, memoryview)):
                v = bytes(v)
            vals.append(v)
        out.append(tuple(vals))
    # Sort on the exact columns first, then on floats rounded coarsely.
    return sorted(out, key=lambda t: repr(tuple(round(v, 3) if isinstance(v, float) else v for v in t)))


def _same(got, expected):
    assert len(got) == len(expected)
    for g, e in zip(_norm(got), _norm(expected)):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-9, abs=1e-9), (g, e)
            else:
                assert a == b, (g, e)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, job, sql, scale):
    root = f"{data_dir}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in job(spark, root).collect()]
    _same(got, expected)
