"""A plain-Python statement of the payload rules, used as the tests' oracle.

It is written without Spark, row by row, so that the JVM
expressions of ``flowlens.functions.parsing`` are checked against an
independent reading of the same rules.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

EVENT_KEYS = [
    "subscriberId", "srcIP", "srcPort", "dstIP", "dstPort", "txBytes", "rxBytes",
    "startTime", "endTime", "tcpFlag", "protocolName", "protocolNumber",
]
INTEGER_KEYS = {"srcPort", "dstPort", "txBytes", "rxBytes", "protocolNumber"}
TIME_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")


def parse_time(text):
    if not isinstance(text, str) or not TIME_RE.match(text):
        return None
    fmt = "%Y-%m-%dT%H:%M:%S.%f" if "." in text else "%Y-%m-%dT%H:%M:%S"
    try:
        return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)
    except ValueError:
        return None


def _reject_constant(name):
    raise ValueError(name)


def classify(payload, *, binary=True, allow_publish_time=True):
    """Return (stage, fields): stage is None, 'json' or 'row'."""
    if binary:
        try:
            text = payload.decode("utf-8")
        except UnicodeDecodeError:
            return "json", None
    else:
        text = payload
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "json", None
    if not isinstance(obj, dict):
        return "json", None
    keys = set(obj)
    expected = set(EVENT_KEYS)
    if not (keys == expected or (allow_publish_time and keys == expected | {"publishTime"})):
        return "json", None
    for key in EVENT_KEYS:
        value = obj[key]
        if value is None:
            continue
        if key in INTEGER_KEYS:
            if isinstance(value, bool) or not isinstance(value, int) or not (-(2**63) <= value < 2**63):
                return "json", None
        elif not isinstance(value, str):
            return "json", None
    fields = {k: obj[k] for k in EVENT_KEYS}
    if fields["subscriberId"] is None or fields["txBytes"] is None or fields["rxBytes"] is None:
        return "row", fields
    if parse_time(fields["startTime"]) is None or parse_time(fields["endTime"]) is None:
        return "row", fields
    return None, fields
