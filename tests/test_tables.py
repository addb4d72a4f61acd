"""Raw log and feature store jobs: checks, dedup, layout, merge, upsert and backfill."""

import os
import tempfile
from datetime import date, datetime

from pyspark.sql import functions as F

from flowlens.plans import feature_store as fs
from flowlens.plans import messages, raw_log
from flowlens.plans.layout import insert_day_partitioned
from flowlens.schemas import RAW_LOG_COLUMNS, STORED_FEATURE_COLUMNS
from flowlens.sources.tables import read_table


def _name(prefix):
    return prefix + "_" + os.path.basename(tempfile.mkdtemp()).replace("-", "_").replace("tmp", "t")


def test_raw_log_dedup_keeps_first_write(spark, small):
    raw = read_table(spark, small, "flow_log")
    out = raw_log.raw_log_dedup_job(spark, small)
    ident = [c for c in RAW_LOG_COLUMNS if c != "ProcessingTime"]
    assert out.count() == raw.select(*ident).distinct().count()
    firsts = raw.groupBy(*ident).agg(F.min("ProcessingTime").alias("p"))
    joined = out.join(firsts, [out[c].eqNullSafe(firsts[c]) for c in ident])
    assert joined.where(F.col("ProcessingTime") != F.col("p")).count() == 0


def test_quarantine_rules_in_order(spark):
    # Raw rows made up for the test, each breaking one rule.
    t = datetime(2025, 6, 2, 0, 0, 0)
    t2 = datetime(2025, 6, 2, 0, 0, 2)
    base = ("s", "1.1.1.1", "10.0.0.1", 1, 2, 10, 10, t, t2, 2.0, t2, t2, "SYN", "TCP", 6)
    rows = [
        base,
        (" ",) + base[1:],
        base[:5] + (-1,) + base[6:],
        base[:9] + (3.0,) + base[10:],
        base[:13] + ("tcp", 6),
        base[:13] + ("UDP", 6),
        (" ",) + base[1:5] + (None,) + base[6:],
    ]
    df = spark.createDataFrame(rows, raw_log.RAW_LOG)
    got = [r.reason for r in raw_log.raw_log_quarantine(df).collect()]
    assert got == [None, "required", "bytes", "duration", "protocol", "protocol", "required"]


def test_feature_quarantine_reasons(spark, small):
    wf = read_table(spark, small, "window_features")
    tagged = wf.withColumn("reason", fs.feature_reason())
    assert set(r.reason for r in tagged.select("reason").distinct().collect()) <= {None, "window", "counts", "missing", "order", "negative"}
    broken = wf.limit(1).withColumn("windowEnd", F.col("windowEnd") + F.expr("INTERVAL 1 SECOND"))
    assert broken.withColumn("reason", fs.feature_reason()).first().reason == "window"


def test_day_layout_round_trip(spark, small):
    out = raw_log.day_partitioned_raw_log_job(spark, small)
    raw = read_table(spark, small, "flow_log")
    assert out.drop("day").exceptAll(raw).count() == 0 and raw.exceptAll(out.drop("day")).count() == 0
    assert out.where(F.col("day") != F.to_date("publishTime")).count() == 0


def test_raw_log_merge_is_idempotent(spark, small):
    base = tempfile.mkdtemp(prefix="merge-")
    table = _name("raw")
    raw_log.create_raw_log_table(spark, table, f"{base}/t")
    landed = read_table(spark, small, "flow_log")
    insert_day_partitioned(landed.withColumn("day", F.to_date("publishTime")), table)
    stamp = datetime(2025, 6, 5, 0, 0, 0)
    first = raw_log.raw_log_merge_job(spark, small, table, stamp).count()
    second = raw_log.raw_log_merge_job(spark, small, table, stamp).count()
    assert first == second
    assert first >= landed.count()


def test_raw_log_load_requires_table(spark, small):
    try:
        messages.raw_log_load_job(spark, small, "no_such_table_here")
    except ValueError:
        pass
    else:
        raise AssertionError("append to a missing table must fail")


def _store(spark, small):
    base = tempfile.mkdtemp(prefix="store-")
    table = _name("feat")
    fs.create_feature_table(spark, table, f"{base}/t")
    fs.load_store(read_table(spark, small, "window_features"), table)
    return table


def test_upsert_replaces_keys_and_repeats(spark, small):
    table = _store(spark, small)
    run = datetime(2025, 6, 5, 1, 2, 3)
    once = fs.feature_table_upsert_job(spark, small, table, run)
    rows1 = sorted(map(tuple, once.select(*STORED_FEATURE_COLUMNS).collect()), key=str)
    twice = fs.feature_table_upsert_job(spark, small, table, run)
    rows2 = sorted(map(tuple, twice.select(*STORED_FEATURE_COLUMNS).collect()), key=str)
    assert rows1 == rows2
    new = fs.new_store_rows(spark, small, run)
    assert once.where(F.col("ProcessingTime") == "2025-06-05T01:02:03").count() == new.count()


def test_day_backfill_touches_only_its_days(spark, small):
    table = _store(spark, small)
    before = spark.table(table).where(F.col("day") != F.lit(date(2025, 6, 3))).select(*STORED_FEATURE_COLUMNS).collect()
    after = fs.features_day_backfill_job(spark, small, table, date(2025, 6, 3), date(2025, 6, 3), datetime(2025, 6, 5))
    other = after.where(F.to_date("windowStart") != F.lit(date(2025, 6, 3))).collect()
    assert sorted(map(tuple, other), key=str) == sorted(map(tuple, before), key=str)
    day = after.where(F.to_date("windowStart") == F.lit(date(2025, 6, 3)))
    assert day.where(F.col("injected").isNotNull()).count() == 0
