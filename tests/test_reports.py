"""Laws of the report queries."""

from pyspark.sql import functions as F

from flowlens.plans import messages, model


def test_dead_letter_summary_laws(spark, small):
    summary = messages.dead_letter_summary_job(spark, small)
    assert summary.where(F.col("rejected") > F.col("total")).count() == 0
    total_rejected = summary.agg(F.sum("rejected")).first()[0]
    assert total_rejected == messages.message_dead_letters_job(spark, small).count()
    per_hour = summary.groupBy("hourStart").agg(F.max("total").alias("t"), F.min("total").alias("u"))
    assert per_hour.where(F.col("t") != F.col("u")).count() == 0


def test_detector_summaries_agree(spark, small):
    flagged = model.flag_rows_job(spark, small)
    n_flagged = flagged.where(F.col("flag") == 1).count()
    counts = model.window_anomaly_counts_job(spark, small)
    assert counts.where((F.col("flagged") > F.col("rows")) | (F.col("flagged_subscribers") > F.col("subscribers"))).count() == 0
    assert counts.agg(F.sum("flagged")).first()[0] == n_flagged
    subs = model.subscriber_anomaly_summary_job(spark, small)
    assert subs.where(F.col("flagged") > F.col("windows")).count() == 0
    assert subs.agg(F.sum("flagged")).first()[0] == n_flagged
    v2 = {r.model_version: r for r in model.model_version_compare_job(spark, small).collect()}[2]
    t = model.fit_threshold_job(spark, small).first()
    assert v2.flagged == n_flagged and abs(v2.threshold - t.threshold) <= 1e-9 * abs(t.threshold)
    assert v2.scored == t.n


def test_window_loss_matches_its_definition(spark, small):
    scored = model.vae_score_job(spark, small).where(F.col("score").isNotNull())
    expected = {
        r.windowStart: (r.n, r.m + r.k)
        for r in scored.groupBy("windowStart").agg(F.count("*").alias("n"), F.avg("mse").alias("m"), F.sum("kl").alias("k")).collect()
    }
    got = {r.windowStart: (r.rows, r.loss) for r in model.window_loss_job(spark, small).collect()}
    assert set(got) == set(expected)
    for k, (n, loss) in expected.items():
        assert got[k][0] == n and abs(got[k][1] - loss) <= 1e-9 * max(1.0, abs(loss))


def test_command_line_runner_writes_the_result(spark, small, tmp_path):
    from flowlens.__main__ import main

    out = str(tmp_path / "late")
    main(["raw_log.late_arrival_report_job", small, out])
    written = spark.read.parquet(out)
    assert written.count() == raw_late(spark, small).count()


def raw_late(spark, small):
    from flowlens.plans import raw_log

    return raw_log.late_arrival_report_job(spark, small)


def test_model_drift_report_adds_up(spark, small):
    report = model.model_drift_report_job(spark, small)
    rows = report.agg(F.sum("rows"), F.min("flagged_share"), F.max("flagged_share")).first()
    assert rows[0] == spark.read.parquet(f"{small}/window_features.parquet").count()
    assert 0.0 <= rows[1] <= rows[2] <= 1.0
    flagged = model.flag_rows_job(spark, small).where(F.col("flag") == 1).count()
    got = report.select(F.sum(F.col("flagged_share") * F.col("rows"))).first()[0]
    assert abs(got - flagged) < 1e-6
