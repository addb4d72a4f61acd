"""The Avro message archive and the backfills that read landed files."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from flowlens.plans import lines, messages
from flowlens.sources.tables import AVRO_FORMAT, read_table


def test_archive_round_trip_and_hour_folders(spark, small):
    out = tempfile.mkdtemp(prefix="archive-")
    back = messages.message_archive_write_job(spark, small, out)
    src = read_table(spark, small, "flow_messages").select("message_id", "data", "publish_time").distinct()
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    folder = sorted(glob.glob(f"{out}/publish_hour=*"))[0]
    hour = os.path.basename(folder).split("=", 1)[1]
    one = spark.read.format(AVRO_FORMAT).load(f"{folder}/*.avro")
    expected = src.where(F.date_format("publish_time", "yyyy-MM-dd'T'HH") == hour)
    assert one.select("message_id").exceptAll(expected.select("message_id")).count() == 0
    assert expected.count() == one.count()


def _rounded(df):
    """Means summed in another order may differ in the last bits; compare to 1e-9."""
    return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def test_avro_backfill_equals_batch_features(spark, small):
    out = tempfile.mkdtemp(prefix="avro-")
    got = _rounded(messages.avro_backfill_job(spark, small, out).drop("ProcessingTime"))
    want = _rounded(messages.features_60s_job(spark, small))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    dead = spark.read.parquet(f"{out}/badletters")
    assert dead.count() == messages.message_dead_letters_job(spark, small).count()


def test_text_backfill_accounts_for_every_line(spark, small):
    out = tempfile.mkdtemp(prefix="text-")
    feats = lines.text_backfill_job(spark, small, out)
    n_lines = read_table(spark, small, "flow_lines").count()
    valid = lines.parse_lines_job(spark, small).count()
    bad = sum(spark.read.text(f"{out}/badletters/{s}").count() for s in ("json", "row"))
    assert valid + bad == n_lines
    assert feats.agg(F.sum("NumRecords")).first()[0] == valid


def test_read_lines_numbers_lines_per_file(spark):
    from flowlens.sources.tables import read_lines

    folder = tempfile.mkdtemp(prefix="lines-")
    # Two small landed files made up for the test.
    with open(f"{folder}/a.json", "w") as f:
        f.write('{"x":1}\n\n{"x":3}\n')
    with open(f"{folder}/b.json", "w") as f:
        f.write("only\n")
    got = sorted((os.path.basename(r.path), r.line_no, r.line) for r in read_lines(spark, f"{folder}/*.json").collect())
    assert got == [("a.json", 1, '{"x":1}'), ("a.json", 2, ""), ("a.json", 3, '{"x":3}'), ("b.json", 1, "only")]


def test_feature_files_round_trip(spark, small):
    from flowlens.plans.lines import write_features_json
    from flowlens.sources.tables import read_features

    out = tempfile.mkdtemp(prefix="features-") + "/f"
    feats = messages.features_60s_job(spark, small)
    write_features_json(feats, out)
    back = read_features(spark, out)
    assert back.exceptAll(feats).count() == 0 and feats.exceptAll(back).count() == 0


def test_rejected_lines_are_written_and_come_back_unchanged(spark, small, tmp_path):
    got = lines.line_dead_letters_job(spark, small, str(tmp_path))
    want = lines.line_dead_letters(lines.read_lines_table(spark, small))
    assert got.columns == want.columns and want.count() > 0
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert {p.name for p in (tmp_path / "badletters").iterdir()} == {"json", "row"}
