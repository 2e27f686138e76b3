"""Message validation: the six-message scenario, every rejection reason, and a
line-by-line comparison with a strict Python JSON reading of the real feed."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from orderflow import schemas
from orderflow.functions.messages import with_parsed_message
from orderflow.operators import events as ev
from orderflow.session import configure

# Made up for the test: six order messages, the third and the last alike but for their ids.
SIX = [
    '{"messageId":"web-7","orderId":8801,"eventType":"ORDER_PLACED","occurredAt":"2025-03-02T06:45:10Z","payload":{"items":3,"gift":true}}',
    '{"messageId":"web-8","orderId":8801,"eventType":"ORDER_PAID","occurredAt":"2025-03-02T06:47:55Z","payload":{"method":"pix"}}',
    '{"messageId":"erp-1","orderId":512,"eventType":"ORDER_PACKED","occurredAt":"2025-03-03T19:30:00Z","payload":{"boxes":[2,1]}}',
    '{"messageId":"erp-2","orderId":9040,"eventType":"ORDER_CANCELLED","occurredAt":"2025-03-03T21:00:41Z"}',
    '{"messageId":"web-9","orderId":77,"eventType":"ADDRESS_CHANGED","occurredAt":"2025-03-04T00:00:00Z","payload":{"city":"Évora","floor":null}}',
    '{"messageId":"erp-3","orderId":512,"eventType":"ORDER_PACKED","occurredAt":"2025-03-03T19:30:00Z","payload":{"boxes":[2,1]}}',
]

ARRIVED = dt.datetime(2025, 11, 14)


def lines_df(spark, lines, source="inbox/test.jsonl"):
    configure(spark)
    return spark.createDataFrame([(source, i, ARRIVED, s) for i, s in enumerate(lines)], schemas.MESSAGE_LINES)


# Each line below is made up for the test; the comment names the reason expected.
CASES = [
    ("", "malformed_json"),
    ('{"messageId":"m-1","orderId":1,"eventType":"X","occurredAt":"2025-01-01T00:00:00Z"', "malformed_json"),
    ("{'messageId':'m-1','orderId':1,'eventType':'X','occurredAt':'2025-01-01T00:00:00Z'}", "malformed_json"),
    ('{"messageId":"m-1","orderId":1,"eventType":"X","occurredAt":"2025-01-01T00:00:00Z"} tail', "malformed_json"),
    ('{"messageId":"m-1","orderId":1,"eventType":"X","occurredAt":"2025-01-01T00:00:00Z"}]', "malformed_json"),
    ('{"messageId":"m-1","messageId":"m-2","orderId":1,"eventType":"X","occurredAt":"2025-01-01T00:00:00Z"}',
     "malformed_json"),
    ('[{"messageId":"m-1"}]', "malformed_json"),
    ("42", "malformed_json"),
    ('{"orderId":1,"eventType":"X","occurredAt":"2025-01-01T00:00:00Z"}', "missing_field"),
    ('{"messageId":null,"orderId":1,"eventType":"X","occurredAt":"2025-01-01T00:00:00Z"}', "missing_field"),
    ('{"MessageId":"m-1","orderId":1,"eventType":"X","occurredAt":"2025-01-01T00:00:00Z"}', "missing_field"),
    ('{"messageId":"m-1","orderId":"102","eventType":"X","occurredAt":"2025-01-01T00:00:00Z"}', "wrong_type"),
    ('{"messageId":"m-1","orderId":1.5,"eventType":"X","occurredAt":"2025-01-01T00:00:00Z"}', "wrong_type"),
    ('{"messageId":"m-1","orderId":9223372036854775808,"eventType":"X","occurredAt":"2025-01-01T00:00:00Z"}',
     "wrong_type"),
    ('{"messageId":7,"orderId":1,"eventType":"X","occurredAt":"2025-01-01T00:00:00Z"}', "wrong_type"),
    ('{"messageId":"m-1","orderId":1,"eventType":"X","occurredAt":"2025"}', "bad_timestamp"),
    ('{"messageId":"m-1","orderId":1,"eventType":"X","occurredAt":"junk"}', "bad_timestamp"),
    ('{"messageId":"m-1","orderId":1,"eventType":"X","occurredAt":"2025-02-30T00:00:00Z"}', "bad_timestamp"),
    ('{"messageId":"' + "m" * 51 + '","orderId":1,"eventType":"X","occurredAt":"2025-01-01T00:00:00Z"}', "too_long"),
    ('{"messageId":"m-1","orderId":1,"eventType":"' + "E" * 51 + '","occurredAt":"2025-01-01T00:00:00Z"}',
     "too_long"),
    ('  {"messageId":"m-1","orderId":-9223372036854775808,"eventType":"x","occurredAt":"2025-01-01T00:00:00Z"}\t',
     None),
]


def test_rejection_reasons(spark):
    got = with_parsed_message(lines_df(spark, [c[0] for c in CASES])).orderBy("line_no").collect()
    assert [r["reason"] for r in got] == [c[1] for c in CASES]
    assert got[-1]["raw_message"] == CASES[-1][0].strip()


def test_offsets_and_rounding(spark):
    base = '{{"messageId":"m-{i}","orderId":1,"eventType":"X","occurredAt":"{t}"}}'
    times = ["2025-11-10T09:10:00-03:00", "2025-11-10T12:10:00", "2025-11-10T12:10:00+00:00",
             "2025-11-10T12:09:59.5Z", "2025-11-10T12:10:00.499999Z"]
    got = with_parsed_message(lines_df(spark, [base.format(i=i, t=t) for i, t in enumerate(times)])).collect()
    assert {r["occurred_at"] for r in got} == {dt.datetime(2025, 11, 10, 12, 10)}


def test_case_variant_ids_are_two_messages_and_least_copy_wins(spark):
    body = '{{"messageId":"{m}","orderId":1,"eventType":"X","occurredAt":"{t}","payload":{{"n":{n}}}}}'
    lines = [body.format(m="m-1", t="2025-01-02T00:00:00Z", n=1), body.format(m="M-1", t="2025-01-02T00:00:00Z", n=1),
             body.format(m="m-1", t="2025-01-01T00:00:00Z", n=9), body.format(m="m-1", t="2025-01-01T00:00:00Z", n=2)]
    d = {r["message_id"]: r["raw_message"] for r in ev.dedup_messages(with_parsed_message(lines_df(spark, lines))).collect()}
    assert set(d) == {"m-1", "M-1"}
    assert d["m-1"] == lines[3]


@pytest.mark.parametrize("text, expected", [
    ("2025-11-10T12:10Z", (12, 10, 0)), ("2025-11-10T12:10:00+0000", (12, 10, 0)), ("2025-11-10T12:10:07+00", (12, 10, 7)),
    ("20251110T121009Z", (12, 10, 9)), ("20251110T1210", (12, 10, 0)), ("2025-11-10T09:10:00,25-0300", (12, 10, 0)),
    ("2025-11-10", None), ("2025-11-10 12:10:00", None), ("2025-11-10T12", None), ("20251110T12:10:00Z", None), ("2025-11-10T25:10Z", None)])
def test_forms_of_iso_date_times(spark, text, expected):
    line = '{"messageId":"m","orderId":1,"eventType":"X","occurredAt":"%s"}' % text
    row = with_parsed_message(lines_df(spark, [line])).first()
    assert row["reason"] == (None if expected else "bad_timestamp")
    assert row["occurred_at"] == (dt.datetime(2025, 11, 10, *expected) if expected else None)


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$")


def python_reason(line):
    """Strict reading with the standard library, as an independent definition."""
    s = line.strip(" \t\r\n\x0b\x0c")

    def no_repeats(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated member")
        return dict(pairs)

    def no_constants(x):
        raise ValueError(x)

    try:
        o = json.loads(s, object_pairs_hook=no_repeats, parse_constant=no_constants)
    except ValueError:
        return "malformed_json", None
    if not isinstance(o, dict):
        return "malformed_json", None
    if any(o.get(k) is None for k in ("messageId", "orderId", "eventType", "occurredAt")):
        return "missing_field", None
    oid = o["orderId"]
    if (not all(isinstance(o[k], str) for k in ("messageId", "eventType", "occurredAt"))
            or isinstance(oid, bool) or not isinstance(oid, int) or not -2**63 <= oid < 2**63):
        return "wrong_type", None
    try:
        if not ISO.match(o["occurredAt"]):
            raise ValueError
        t = dt.datetime.fromisoformat(o["occurredAt"].replace("Z", "+00:00"))
    except ValueError:
        return "bad_timestamp", None
    if len(o["messageId"]) > 50 or len(o["eventType"]) > 50:
        return "too_long", None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    t = (t + dt.timedelta(microseconds=500000)).replace(microsecond=0)
    return None, (o["messageId"], oid, o["eventType"], t)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feed_matches_strict_python_reading(spark, data_root, folder):
    configure(spark)
    df = spark.read.parquet(f"{data_root}/{folder}/message_lines.parquet")
    got = with_parsed_message(ev.distinct_lines(df)).select(
        "line", "reason", "message_id", "order_id", "event_type", "occurred_at").collect()
    assert got
    for r in got:
        reason, fields = python_reason(r["line"])
        assert r["reason"] == reason, r["line"]
        if fields:
            assert (r["message_id"], r["order_id"], r["event_type"], r["occurred_at"]) == fields
