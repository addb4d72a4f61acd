"""The strict payload parser against a plain-Python reading of the same rules."""

import json

import pandas as pd
from flowlens.operators.flows import parse_lines, parse_messages, to_flows
from flowlens.plans import messages
from plain_rules import classify
from pyspark.sql import functions as F

# A flow event made up for the test.
VALID = {
    "subscriberId": "s1", "srcIP": "192.0.2.1", "srcPort": 1000, "dstIP": "10.0.0.1", "dstPort": 4000,
    "txBytes": 100, "rxBytes": 50, "startTime": "2024-01-01T10:24:58", "endTime": "2024-01-01T10:25:00",
    "tcpFlag": "SYN", "protocolName": "TCP", "protocolNumber": 6,
}


def _payload(**changes):
    d = dict(VALID)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d, separators=(",", ":"))


def _cases():
    # Payloads made up for the test, most of them deliberately broken.
    good = _payload()
    return [
        good.encode(),
        good[:-5].encode(),                                  # truncated
        b"", b"null", ("[" + good + "]").encode(),
        good.replace('"', "'").encode(),                      # single quotes
        (good + " {}").encode(), (good + "\nEOF").encode(), (good + "] {}").encode(),
        _payload(srcPort=...).encode(),                       # missing key
        _payload(extra=1).encode(),                           # extra key
        _payload().replace('"srcPort"', '"SrcPort"').encode(),  # wrong case
        _payload(publishTime="2024-01-01T00:00:00").encode(),
        good[:-1].encode() + b',"txBytes":7}',                 # duplicate key, last wins
        b'{"subscriberId":"s\xff\xfe1"' + good[17:].encode(),  # invalid UTF-8
        _payload(txBytes="100").encode(),
        _payload(txBytes=1.5).encode(),
        _payload(srcIP=5).encode(),
        _payload(subscriberId=None).encode(),
        _payload(rxBytes=None).encode(),
        _payload(srcIP=None, srcPort=None, dstIP=None).encode(),
        _payload(startTime="2024-02-30T10:00:00").encode(),
        _payload(endTime="2024-01-01T10:25:00Z").encode(),
        _payload(endTime="2024-01-01T10:25:00.123456").encode(),
        _payload(endTime="2024-01-01T10:25:00.5").encode(),
        _payload(endTime="2024-01-01T10:25:00.1234567").encode(),
        _payload(endTime="2024-01-01T10:20:00").encode(),      # end before start is valid
        _payload(subscriberId=" S1 ").encode(),
        ("  " + good + "\n").encode(),
        _payload(startTime=None).encode(),
        _payload(tcpFlag=True).encode(),
        b'{"a":NaN}',
    ]


def test_cases_match_plain_rules(spark):
    cases = _cases()
    df = spark.createDataFrame(
        [(str(i), c, None) for i, c in enumerate(cases)], "message_id string, data binary, publish_time timestamp"
    )
    got = {r.message_id: r.stage for r in parse_messages(df).select("message_id", "stage").collect()}
    for i, c in enumerate(cases):
        assert got[str(i)] == classify(c)[0], (i, c)


def test_duplicate_key_keeps_last_value(spark):
    good = _payload()
    dup = good[:-1].encode() + b',"txBytes":7}'
    df = spark.createDataFrame([("1", dup, None)], "message_id string, data binary, publish_time timestamp")
    row = parse_messages(df).first()
    assert row.stage is None and row.txBytes == 7


def test_lines_reject_publish_time_and_blank(spark):
    rows = [("p", 1, _payload()), ("p", 2, _payload(publishTime="x")), ("p", 3, "   "), ("p", 4, "")]
    df = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    got = {r.line_no: r.stage for r in parse_lines(df).collect()}
    assert got == {1: None, 2: "json", 3: "json", 4: "json"}


def test_table_matches_plain_rules(spark, small):
    pdf = pd.read_parquet(f"{small}/flow_messages.parquet").drop_duplicates("message_id")
    expected = {m: classify(bytes(d))[0] for m, d in zip(pdf.message_id, pdf.data)}
    valid = {r.message_id for r in messages.parse_messages_job(spark, small).collect()}
    dead = {r.message_id: r.stage for r in messages.message_dead_letters_job(spark, small).collect()}
    assert not valid & set(dead)
    got = {m: None for m in valid} | dead
    assert got == expected


def test_values_exactly_as_sent(spark):
    raw = _payload(subscriberId=" Ab-é ", srcIP="  x ")
    df = spark.createDataFrame([("1", raw.encode(), None)], "message_id string, data binary, publish_time timestamp")
    row = parse_messages(df).first()
    assert row.subscriberId == " Ab-é " and row.srcIP == "  x "
    assert row.startTime == VALID["startTime"]


def test_valid_plus_rejected_is_input(spark, small):
    report = {r.source: r for r in messages.validation_report_job(spark, small).collect()}
    for r in report.values():
        assert r.valid_rows + r.json_rows + r.row_rows == r.distinct_rows
    m = spark.read.parquet(f"{small}/flow_messages.parquet")
    assert report["messages"].input_rows == m.count()
    assert report["messages"].distinct_rows == m.select("message_id").distinct().count()
    assert report["lines"].input_rows == spark.read.parquet(f"{small}/flow_lines.parquet").count()


def test_each_time_is_parsed_once(spark):
    """A filter on valid events repeats no expression that reads a time."""
    batch = spark.createDataFrame([("1", _payload().encode(), None)], "message_id string, data binary, publish_time timestamp")
    flows = to_flows(parse_messages(batch).where(F.col("stage").isNull()))
    plan = flows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[0-9]{2}:[0-9]{2}:[0-9]{2}") == 2


def test_end_of_an_object_and_of_a_time(spark):
    # Payloads made up for the test: braces inside text, white space around, and a line feed after a time.
    good = _payload()
    cases = [good, f" {good}\n", _payload(dstIP="a}b"), good + "}", good + good, _payload(dstIP="}") + "{}", _payload(endTime=VALID["endTime"] + "\n")]
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "n int, line string")
    assert [r.stage for r in parse_lines(rows).orderBy("n").collect()] == [None, None, None, "json", "json", "json", "row"]


def test_nearly_usual_payloads_match_plain_rules(spark):
    # Payloads made up for the test: flat objects that differ from a usual event in one place.
    good, swapped = _payload(), json.dumps(dict(reversed(VALID.items())), separators=(",", ":"))
    number = '"txBytes":100'
    cases = [
        good, swapped, good.replace(number, '"srcPort":1'), good.replace(number, '"txBytes":-0'),
        *(good.replace(number, f'"txBytes":{n}') for n in ("0100", "9" * 18, 2**63 - 1, 2**63, "+1", "1e2", "NaN")),
        *(good.replace('"SYN"', text) for text in ('"a\\u0041"', '"a\tb"', '"a\x7f}"', '"\U0001f600"', "'SYN'", '"SYN",', "7")),
        good.replace(":100", ": 100"), good + "\n", good + ",", good[:-1] + ",}", good.replace("dstIP", "dstip"),
    ]
    rows = [(str(i), c.encode(), None) for i, c in enumerate(cases)]
    df = spark.createDataFrame(rows, "message_id string, data binary, publish_time timestamp")
    got = {int(r.message_id): r for r in parse_messages(df).collect()}
    for i, c in enumerate(cases):
        assert got[i].stage == classify(c.encode())[0], (i, c)
        if got[i].stage is None:
            assert {k: got[i][k] for k in VALID} == json.loads(c), (i, c)
