"""Audit of the raw log, landed files of any size, and destinations in sliding windows."""

from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from flowlens.plans import audit, lines, messages, monitoring, raw_log
from flowlens.sources.tables import read_lines


def test_audit_lists_only_events_that_differ(spark, small):
    rows = messages.raw_log_rows(messages.read_messages_table(spark, small)).cache()
    assert audit.differing_events(rows, rows.repartition(3).withColumn("ProcessingTime", F.lit(None))).isEmpty()
    repeated, missing = F.col("srcPort") % 50 == 1, F.col("srcPort") % 50 == 2
    found = rows.where(~missing).union(rows.where(repeated))
    got = audit.differing_events(rows, found)
    want = rows.where(repeated | missing).groupBy(*raw_log.IDENTITY_COLUMNS).agg(F.count("*").alias("expected"))
    want = want.withColumn("found", F.when(repeated, F.col("expected") * 2).otherwise(0))
    assert want.count() > 0
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_audit_tells_events_without_times_apart(spark, small):
    rows = raw_log.read_raw_log(spark, small).limit(5).withColumn("publishTime", F.lit(None).cast("timestamp"))
    got = audit.differing_events(rows.limit(0), rows)
    assert got.agg(F.sum("found")).first()[0] == 5 and got.where("expected <> 0").isEmpty()


def test_line_numbers_do_not_depend_on_how_a_file_is_read(spark, tmp_path):
    # Lines made up for the test: blank ones, carriage returns within and at the end, and other separators.
    texts = ["", "a\rb", "end\r", "two\r\r", " ", " ", "x" * 300, "é" * 50] * 400
    (tmp_path / "a.txt").write_bytes("".join(t + "\n" for t in texts).encode())
    (tmp_path / "b.txt").write_bytes(b"only\n\n")
    (tmp_path / "c.txt").write_bytes(b"")
    want = [("a.txt", n, t.removesuffix("\r")) for n, t in enumerate(texts, 1)] + [("b.txt", 1, "only"), ("b.txt", 2, "")]
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        for size in (before, "5000", "997"):
            spark.conf.set(key, size)
            got = read_lines(spark, f"{tmp_path}/*.txt").collect()
            assert sorted((r.path.rsplit("/", 1)[1], r.line_no, r.line) for r in got) == sorted(want)
    finally:
        spark.conf.set(key, before)


def test_backfill_from_files_gives_what_the_table_gives(spark, small, tmp_path):
    rows = lines.read_lines_table(spark, small).orderBy("path", "line_no").collect()
    (tmp_path / "in.json").write_bytes("".join(r.line + "\n" for r in rows).encode())
    got = lines.landed_files_job(spark, f"{tmp_path}/in.json", f"{tmp_path}/files")
    want = lines.line_dead_letters(lines.read_lines_table(spark, small)).select("line_no", "line", "stage")
    assert got.count() == len(rows) == got.agg(F.max("line_no")).first()[0]
    dead = got.where("stage IS NOT NULL").select("line_no", "line", "stage")
    assert dead.exceptAll(want).isEmpty() and want.exceptAll(dead).isEmpty()
    lines.text_backfill_job(spark, small, f"{tmp_path}/table")
    for part in ("aggregate", "badletters/json", "badletters/row"):
        a, b = (_rounded(spark.read.json(f"{tmp_path}/{run}/{part}")) for run in ("files", "table"))
        assert a.count() == b.count() > 0 and a.exceptAll(b).isEmpty()


def _rounded(df):
    """Means depend on the order of addition in their last digits."""
    kept = [(c, t) for c, t in df.dtypes if c not in ("ProcessingTime", "path")]
    return df.select(*(F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in kept))


def test_destinations_in_sliding_windows_are_close_to_exact(spark, small, tmp_path):
    flows, dests, ends = defaultdict(int), defaultdict(set), defaultdict(set)
    for r in raw_log.read_raw_log(spark, small).where("publishTime IS NOT NULL").collect():
        minute = r.publishTime.replace(second=0, microsecond=0)
        for back in range(10):
            key = (minute - timedelta(minutes=back), r.subscriberId)
            flows[key] += 1
            dests[key] |= {r.dstIP} - {None}
            if r.dstIP is not None and r.dstPort is not None:
                ends[key].add((r.dstIP, r.dstPort))
    got = monitoring.destination_scan_watch_job(spark, small, str(tmp_path / "minutes")).collect()
    assert {(r.windowStart, r.subscriberId): r.flows for r in got} == flows
    for r in got:
        key = (r.windowStart, r.subscriberId)
        assert abs(r.destinations - len(dests[key])) <= round(0.05 * len(dests[key]))
        assert abs(r.endpoints - len(ends[key])) <= round(0.05 * len(ends[key]))


def test_many_destinations_are_estimated_within_bounds(spark):
    minutes = F.timestamp_seconds(F.lit(1_750_000_020) + F.col("id") % 10 * 60)
    raw = spark.range(60_000).select(
        minutes.alias("publishTime"), F.lit("s").alias("subscriberId"),
        (F.col("id") % 20_000).cast("string").alias("dstIP"), (F.col("id") % 3).alias("dstPort"),
    )
    whole = monitoring.sliding_spread(monitoring.minute_summaries(raw)).orderBy(F.desc("flows")).first()
    assert whole.flows == 60_000
    assert abs(whole.destinations / 20_000 - 1) < 0.05 and abs(whole.endpoints / 60_000 - 1) < 0.05
    empty = raw.withColumn("dstIP", F.lit(None).cast("string"))
    assert monitoring.sliding_spread(monitoring.minute_summaries(empty)).where("destinations + endpoints <> 0").isEmpty()
