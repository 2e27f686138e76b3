"""Status history, shipment reconciliation, error codes and late or unknown events, against plain Python."""

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from orderflow.operators import history
from orderflow.operators.logs import error_codes
from orderflow.plans import event_queries as eq
from orderflow.plans import log_queries as lq
from orderflow.session import configure
from orderflow.sources.tables import read_named


def test_status_history_matches_a_sorted_walk(spark, data_root):
    root = f"{data_root}/sf0.001"
    events = eq._all_events(spark, root)
    orders = defaultdict(list)
    for event in events.where("raw_message is not null").collect():
        try:
            payload = json.loads(event["raw_message"]).get("payload")
        except ValueError:
            continue
        if isinstance(payload, dict) and payload.get("field") == "status" and isinstance(payload.get("to"), str):
            orders[event["order_id"]].append((event["occurred_at"], event["message_id"], payload.get("from"), payload["to"]))
    want = set()
    for order, changes in orders.items():
        changes.sort(key=lambda c: c[:2])
        for k, (at, message, old, new) in enumerate(changes):
            until = changes[k + 1][0] if k + 1 < len(changes) else None
            want.add((order, message, old, new, at, until, k > 0 and changes[k - 1][3] != old))
    got = [tuple(r) for r in eq.order_status_history(spark, root).collect()]
    assert len(got) == len(want) > 0 and set(got) == want


def test_status_history_of_made_up_changes(spark):
    configure(spark)
    day = datetime(2025, 5, 1, 23)
    # Made-up changes: two at one time, one after midnight, one whose predecessor is missing.
    rows = [(1, "b", day, "x", "y"), (1, "a", day, None, "x"), (1, "c", day + timedelta(hours=2), "y", "z"), (1, "d", day + timedelta(days=9), None, "w"), (2, "e", day, "q", "r")]
    changes = spark.createDataFrame(rows, "order_id long, message_id string, valid_from timestamp_ntz, from_status string, status string")
    got = {r["message_id"]: (r["valid_to"], r["broken"]) for r in history.status_history(changes).collect()}
    assert got == {"a": (day, False), "b": (day + timedelta(hours=2), False), "c": (day + timedelta(days=9), False), "d": (None, True), "e": (None, False)}


def test_reconciliation_matches_plain_counts(spark, data_root):
    root = f"{data_root}/sf0.001"
    told, sent = defaultdict(list), defaultdict(set)
    for event in eq._all_events(spark, root).collect():
        if event["event_type"].lower() == "order_shipped":
            told[event["order_id"]].append(event["occurred_at"])
    for row in read_named(spark, root, "shipments").collect():
        sent[row["order_id"]].add((row["shipped_at"], row["carrier_code"]))
    want = {order: ("both" if told[order] and sent[order] else "event_only" if told[order] else "shipment_only", len(told[order]), len(sent[order]),
                    min(told[order], default=None), min((at for at, _ in sent[order]), default=None)) for order in {*told, *sent}}
    assert {r[0]: tuple(r)[1:] for r in eq.shipping_event_reconciliation(spark, root).collect()} == want


def test_error_codes(spark, data_root):
    # Made-up texts with the codes that they name.
    texts = {"erro SQL -2": ["-2"], "Error 503, sql\t1205; erro 503": ["503", "1205"], "terror 5 erro_5 erro 5a SQL9": [], "": []}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", error_codes(F.col("t"))).collect()
    assert {r[0]: r[1] for r in got} == texts

    root = f"{data_root}/sf0.01"
    names = lambda text: set(re.findall(r"(?<!\w)(?:erro|error|sql)\s+(-?[0-9]+)(?!\w)", text or "", re.I))
    seen, docs = defaultdict(list), defaultdict(set)
    for row in read_named(spark, root, "service_logs").where("upper(trim(level)) = 'ERROR'").collect():
        for code in names(row["message"]):
            seen[code].append((row["service"], row["logged_at"]))
    for doc in lq.runbook_latest_revisions(spark, root).collect():
        for code in names(doc["body"]):
            docs[code].add(doc["doc_id"])
    want = {code: (len(rows), len({s for s, _ in rows}), max(at for _, at in rows), sorted(docs[code])) for code, rows in seen.items()}
    assert want and {r[0]: tuple(r)[1:] for r in lq.error_code_coverage(spark, root).collect()} == want


def test_monitoring_counts_match_plain_python(spark, data_root):
    root = f"{data_root}/sf0.001"
    reasons = defaultdict(int)
    for row in eq.message_rejects(spark, root).collect():
        reasons[row["reason"]] += 1
    assert {r[0]: r[1] for r in eq.dead_letter_reasons(spark, root).collect()} == reasons

    arrived = {(r["source_file"], r["line_no"]): r["arrived_at"] for r in read_named(spark, root, "message_lines").collect()}
    late = {}
    for row in eq.parse_messages(spark, root).collect():
        delay = arrived[row["source_file"], row["line_no"]] - row["occurred_at"]
        if delay > timedelta(hours=24):
            late[row["source_file"], row["line_no"]] = round(delay / timedelta(hours=1), 6)
    assert late and {(r["source_file"], r["line_no"]): round(r["delay_hours"], 6) for r in eq.late_messages(spark, root).collect()} == late

    orders = {r["order_id"] for r in read_named(spark, root, "shop_orders").collect()}
    unknown = {r["message_id"] for r in eq.dedup_messages(spark, root).collect() if r["order_id"] not in orders}
    assert unknown == {r["message_id"] for r in eq.events_for_unknown_orders(spark, root).collect()}

    stored, everything = defaultdict(int), defaultdict(int)
    for row in read_named(spark, root, "order_events").collect():
        stored[row["event_type"]] += 1
    for row in eq._all_events(spark, root).collect():
        everything[row["event_type"]] += 1
    assert {r[0]: (r[1], r[2]) for r in eq.stored_event_counts_by_type(spark, root).collect()} == {t: (n, n - stored[t]) for t, n in everything.items()}
