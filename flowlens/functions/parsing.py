"""Strict validation of flow event payloads, entirely in JVM expressions.

A payload is valid when it is UTF-8, is exactly one JSON object with only white
space around it, has exactly the 12 event keys (case-sensitive; an envelope may
add ``publishTime``, which is ignored), and every value has the declared JSON
type: strings or null for the text fields, integers or null for the numeric
ones. A repeated key keeps its last value. Such payloads can still be unusable
as rows: a null subscriber or byte count, or a start or end time that is not a
real calendar time in ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` form.

Rejects carry a ``stage``: ``json`` for the first group of failures and ``row``
for the second, with a free-text ``error``. Valid rows have both NULL.

How it is checked without Python:

* ``try_parse_json`` builds a VARIANT; ``schema_of_variant`` then names every
  key (sorted, back-quoted when unusual) with its JSON type, so one regular
  expression checks the key set and all value types at once. Integers show as
  BIGINT, any fraction or exponent as DECIMAL or DOUBLE, null as VOID.
* ``try_parse_json`` ignores text after the first value, so two
  ``json_array_length`` probes check that the payload is exactly one value:
  wrapped as ``[p]`` it must have one element and as ``[p,0]`` two.
* Nearly all payloads are flat objects of the 12 keys, in any order, with
  neither nulls nor escapes. One regular expression checks that, and
  ``from_json`` then reads all fields in one pass. Only other payloads go
  through the costlier steps above, which decide alike.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.times import parse_event_time
from flowlens.schemas import EVENT_KEYS, INTEGER_KEYS, PUBLISH_TIME_KEY, STRING_KEYS

_STRING = "(STRING|VOID)"
_INTEGER = "(BIGINT|VOID)"


def _schema_regex(allow_publish_time: bool) -> str:
    keys = sorted(EVENT_KEYS + [PUBLISH_TIME_KEY])
    parts = []
    for key in keys:
        if key == PUBLISH_TIME_KEY:
            if allow_publish_time:
                parts.append(f"(, {key}: .*)?")
            continue
        kind = _INTEGER if key in INTEGER_KEYS else _STRING
        parts.append((", " if parts else "") + f"{key}: {kind}")
    return "^OBJECT<" + "".join(parts) + ">$"


def _key_regex(allow_publish_time: bool) -> str:
    keys = sorted(EVENT_KEYS + [PUBLISH_TIME_KEY])
    parts = []
    for key in keys:
        if key == PUBLISH_TIME_KEY:
            if allow_publish_time:
                parts.append(f"(, {key}: .*)?")
            continue
        parts.append((", " if parts else "") + f"{key}: .*")
    return "^OBJECT<" + "".join(parts) + ">$"


def _usual_schema() -> str:
    """The schema of a payload in which no value is null, which needs no regular expression."""
    keys = (f"{key}: {'BIGINT' if key in INTEGER_KEYS else 'STRING'}" for key in sorted(EVENT_KEYS))
    return "OBJECT<" + ", ".join(keys) + ">"


def _usual_payload() -> str:
    """Twelve event fields, each with a value of its type that is neither null nor escaped.

    A key may still repeat in place of another one, which then reads as null.
    """
    text = f'(?:{"|".join(STRING_KEYS)})":"[^"\\\\]*+"'
    number = f'(?:{"|".join(INTEGER_KEYS)})":-?(?:0|[1-9][0-9]{{0,17}}+)'
    field = f'"(?:{text}|{number})'
    return rf"^\{{{field}(?:,{field}){{{len(EVENT_KEYS) - 1}}}\}}\z"


def parse_payloads(
    df: DataFrame,
    payload: str = "data",
    *,
    binary: bool = True,
    allow_publish_time: bool = True,
) -> DataFrame:
    """Add the 12 parsed event fields, the parsed times, ``stage`` and ``error``.

    ``payload`` is a BINARY column (message bytes, checked for UTF-8) when
    ``binary`` is true, else a STRING column (landed text lines). Added columns:
    the event keys with text values exactly as sent (times stay text),
    ``startTs`` and ``endTs`` as timestamps, ``stage`` and ``error``.
    Existing columns are kept, so callers can carry ids and the raw payload.

    The parse runs inside single-row ``inline`` generators. Catalyst pushes
    filters on derived columns (``stage IS NULL``) through projections by
    inlining their expressions, which would parse each payload once per
    reference; it does not push them below a generator, so each payload is
    parsed once, its variant read once per field and each time parsed once.
    """
    text = F.col(payload).cast("string")
    utf8 = F.is_valid_utf8(text) if binary else F.lit(True)
    types = {key: "bigint" if key in INTEGER_KEYS else "string" for key in EVENT_KEYS}
    ddl = ", ".join(f"{key} {kind}" for key, kind in types.items())
    read = df.select(
        "*",
        F.inline(F.array(F.struct(
            utf8.alias("_utf8"),
            F.when(utf8 & text.rlike(_usual_payload()), F.from_json(text, ddl)).alias("_flat"),
        ))),
    )
    # Twelve fields of which none reads as null are the twelve keys, once each.
    usual = reduce(and_, (F.col(f"_flat.{key}").isNotNull() for key in EVENT_KEYS))
    # Nothing can follow an object whose end is the only closing brace: most payloads need no probe.
    flat = text.rlike(r"^\{[^}]*\}\z")
    one_value = flat | (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & (
        F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    )
    first = read.select(
        "*",
        F.inline(F.array(F.struct(
            usual.alias("_usual"),
            (usual | F.coalesce(one_value, F.lit(False))).alias("_one"),
            F.when(~usual & F.col("_utf8"), F.try_parse_json(text)).alias("_v"),
        ))),
    )
    fields = [
        F.when(F.col("_usual"), F.col(f"_flat.{key}"))
        .otherwise(F.try_variant_get(F.col("_v"), f"$.{key}", kind)).alias(key)
        for key, kind in types.items()
    ]
    found = F.when(F.col("_usual"), F.lit(_usual_schema())).otherwise(F.schema_of_variant(F.col("_v")))
    second = first.select(
        *[c for c in first.columns if c not in ("_flat", "_usual", "_v")],
        F.inline(F.array(F.struct(found.alias("_schema"), *fields))),
    )
    schema = F.col("_schema")
    types_ok = F.coalesce(schema.rlike(_schema_regex(allow_publish_time)), F.lit(False))
    keys_ok = F.coalesce(schema.rlike(_key_regex(allow_publish_time)), F.lit(False))
    if allow_publish_time:
        # publishTime may hold any value, whose type can hide a further key: compare the key list itself.
        allowed = F.array(*(F.lit(k) for k in [*EVENT_KEYS, PUBLISH_TIME_KEY]))
        extra = F.size(F.array_except(F.json_object_keys(text), allowed)) > 0
        only_known = ~F.when(schema.contains(f", {PUBLISH_TIME_KEY}: "), F.coalesce(extra, F.lit(True))).otherwise(False)
        types_ok, keys_ok = types_ok & only_known, keys_ok & only_known
    types_ok = F.coalesce(schema == _usual_schema(), F.lit(False)) | types_ok
    third = second.select(
        "*",
        F.inline(F.array(F.struct(
            types_ok.alias("_types"),
            parse_event_time(F.col("startTime")).alias("startTs"),
            parse_event_time(F.col("endTime")).alias("endTs"),
        ))),
    )
    types_ok, start, end = F.col("_types"), F.col("startTs"), F.col("endTs")
    json_failure = ~F.col("_utf8") | schema.isNull() | ~F.col("_one") | ~types_ok
    row_failure = (
        F.col("subscriberId").isNull()
        | F.col("txBytes").isNull()
        | F.col("rxBytes").isNull()
        | start.isNull()
        | end.isNull()
    )
    error = (
        F.when(~F.col("_utf8"), F.lit("payload is not UTF-8"))
        .when(schema.isNull() | ~F.col("_one"), F.lit("payload is not exactly one JSON value"))
        .when(~schema.startswith("OBJECT<"), F.concat(F.lit("payload is not a JSON object: "), schema))
        # Right types imply right keys, whose costly expression is then left out.
        .when(~types_ok & ~keys_ok, F.concat(F.lit("wrong key set: "), schema))
        .when(~types_ok, F.concat(F.lit("wrong value type: "), schema))
        .when(F.col("subscriberId").isNull(), F.lit("subscriberId is null"))
        .when(F.col("txBytes").isNull(), F.lit("txBytes is null"))
        .when(F.col("rxBytes").isNull(), F.lit("rxBytes is null"))
        .when(F.col("startTime").isNull(), F.lit("startTime is null"))
        .when(F.col("endTime").isNull(), F.lit("endTime is null"))
        .when(start.isNull(), F.concat(F.lit("startTime is not a valid time: "), F.col("startTime")))
        .when(end.isNull(), F.concat(F.lit("endTime is not a valid time: "), F.col("endTime")))
    )
    stage = F.when(json_failure, F.lit("json")).when(row_failure, F.lit("row"))
    out = third.select(
        *[c for c in third.columns if c not in ("_utf8", "_one", "_schema", "_types")],
        stage.alias("stage"),
        error.alias("error"),
    )
    return out
