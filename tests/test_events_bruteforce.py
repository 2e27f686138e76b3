"""Event queries without reference SQL, checked against brute-force Python
over the parsed feed rows."""

import collections

import pytest

from orderflow.plans import event_queries as eq


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, spark, data_root):
    root = f"{data_root}/{request.param}"
    parsed = [r.asDict() for r in eq.parse_messages(spark, root).collect()]
    stored = {r["message_id"]: r["event_id"] for r in spark.read.parquet(f"{root}/order_events.parquet").collect()}
    return root, parsed, stored


def winners(parsed):
    best = {}
    for r in parsed:
        k = (r["occurred_at"], r["raw_message"])
        if r["message_id"] not in best or k < best[r["message_id"]][0]:
            best[r["message_id"]] = (k, r)
    return {m: v[1] for m, v in best.items()}


def test_dedup_messages(spark, feed):
    root, parsed, _ = feed
    got = {r["message_id"]: r["raw_message"] for r in eq.dedup_messages(spark, root).collect()}
    assert got == {m: r["raw_message"] for m, r in winners(parsed).items()}


def test_insert_if_absent_and_outcomes(spark, feed):
    root, parsed, stored = feed
    new = {m for m in winners(parsed) if m not in stored}
    assert {r["message_id"] for r in eq.insert_if_absent(spark, root).collect()} == new
    rejected = eq.message_rejects(spark, root).count()
    got = {r["outcome"]: r["messages"] for r in eq.ingest_outcomes(spark, root).collect()}
    assert got == {"stored": len(new), "duplicate": len(parsed) - len(new), "rejected": rejected}


def test_assign_event_ids(spark, feed):
    root, parsed, stored = feed
    ids = [r["event_id"] for r in eq.assign_event_ids(spark, root).collect()]
    top = max(stored.values(), default=0)
    assert len(ids) == len(set(ids)) and all(i > top for i in ids)
    assert sorted(ids) == list(range(top + 1, top + 1 + len(ids)))


def test_event_ingest_table(spark, feed):
    root, parsed, stored = feed
    table = eq.event_ingest(spark, root).collect()
    ids = [r["message_id"] for r in table]
    assert len(ids) == len(set(ids))
    assert set(ids) == set(stored) | set(winners(parsed))
    assert len({r["event_id"] for r in table}) == len(table)


def test_grouped_reports(spark, feed):
    root, parsed, _ = feed
    w = winners(parsed)
    per_order = collections.Counter(r["order_id"] for r in w.values())
    top = sorted(per_order.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r["rank"], r["order_id"], r["messages"]) for r in eq.hot_orders_top10(spark, root).orderBy("rank").collect()]
    assert got == [(i + 1, o, n) for i, (o, n) in enumerate(top)]
    lines = collections.Counter(r["message_id"] for r in parsed)
    bodies = collections.defaultdict(set)
    for r in parsed:
        bodies[r["message_id"]].add(r["raw_message"])
    dup = {r["message_id"]: (r["lines"], r["bodies"]) for r in eq.duplicate_message_ids(spark, root).collect()}
    assert dup == {m: (n, len(bodies[m])) for m, n in lines.items() if n > 1}
    conf = {r["message_id"]: (r["versions"], r["kept_raw"]) for r in eq.conflicting_resends(spark, root).collect()}
    assert conf == {m: (len(b), w[m]["raw_message"]) for m, b in bodies.items() if len(b) > 1}
    approx = {r["event_type"]: (r["lines"], r["distinct_ids"]) for r in eq.approx_distinct_message_ids(spark, root).collect()}
    by_type = collections.defaultdict(list)
    for r in parsed:
        by_type[r["event_type"]].append(r["message_id"])
    for t, ms in by_type.items():
        exact = len(set(ms))
        assert approx[t][0] == len(ms) and abs(approx[t][1] - exact) <= 0.05 * exact


def test_case_variants(spark, feed):
    root, parsed, _ = feed
    folded = collections.defaultdict(set)
    for m in winners(parsed):
        folded[m.lower()].add(m)
    got = {r["folded_id"]: list(r["variants"]) for r in eq.message_id_case_variants(spark, root).collect()}
    assert got == {k: sorted(v) for k, v in folded.items() if len(v) > 1}


def test_backlog(spark, data_root):
    root = f"{data_root}/sf0.01"
    rejects = {r["failed_id"] for r in eq.reprocess_rejects(spark, root).collect()}
    stored = {r["failed_id"] for r in eq.backlog_already_stored(spark, root).collect()}
    failed = spark.read.parquet(f"{root}/failed_lines.parquet").count()
    assert not rejects & stored and len(rejects) + len(stored) <= failed
    new = {r["message_id"] for r in eq.dead_letter_reprocess(spark, root).collect()}
    held = {r["message_id"] for r in spark.read.parquet(f"{root}/order_events.parquet").collect()}
    assert new and not new & held
    final = eq.event_ingest_with_backlog(spark, root)
    assert final.count() == final.select("message_id").distinct().count()


def test_lookup_paths_agree(spark, feed):
    """The broadcast lookups used for counted, small batches and the shuffled
    ones used beyond the size limit give the same rows."""
    from pyspark.sql import functions as F

    from orderflow.operators import events as ev

    root, parsed, stored = feed
    cands = eq.dedup_messages(spark, root)
    fixed = spark.read.parquet(f"{root}/order_events.parquet")
    n = cands.count()
    small = {r["message_id"] for r in ev.insert_if_absent(cands, fixed, candidate_rows=n).collect()}
    large = {r["message_id"] for r in ev.insert_if_absent(cands, fixed).collect()}
    assert small == large == {m for m in winners(parsed) if m not in stored}
    # Earlier appended copies of every third new id: those shifted a day
    # later lose to the candidate, those shifted a day earlier win.
    shift = F.when(F.xxhash64("message_id") % 2 == 0, F.lit(1)).otherwise(F.lit(-1))
    new_ids = ev.insert_if_absent(cands, fixed).where(F.xxhash64("message_id") % 3 == 0)
    appended = new_ids.withColumn("occurred_at", F.col("occurred_at") + F.make_dt_interval(shift))
    a = {r["message_id"] for r in ev.new_or_better(cands, fixed, appended, candidate_rows=n).collect()}
    b = {r["message_id"] for r in ev.new_or_better(cands, fixed, appended).collect()}
    later = {r["message_id"] for r in appended.collect()
             if r["occurred_at"] > winners(parsed)[r["message_id"]]["occurred_at"]}
    held = {r["message_id"] for r in appended.collect()}
    assert a == b == (small - held) | later


@pytest.mark.parametrize("small", [True, False])
def test_new_or_better_compares_with_the_best_appended_copy(spark, small):
    """An id appended twice already (the later copy better) is replaced only by
    a candidate better than both, and then once."""
    from datetime import datetime

    from orderflow import schemas
    from orderflow.operators import events as ev

    # Made-up events of one message id, as three deliveries would bring them.
    def ev_row(day, raw, event_id=None):
        return (event_id, "m-1", 7, "PAID", datetime(2025, 1, day), raw, datetime(2025, 2, 1))

    appended = spark.createDataFrame([ev_row(5, "a", 1), ev_row(3, "b", 2)], schemas.ORDER_EVENTS)
    fixed = spark.createDataFrame([], schemas.ORDER_EVENTS)
    fields = ["message_id", "order_id", "event_type", "occurred_at", "raw_message"]

    def run(day):
        cands = spark.createDataFrame([ev_row(day, "c")], schemas.ORDER_EVENTS).select(*fields)
        got = ev.new_or_better(cands, fixed, appended, candidate_rows=1 if small else None)
        return [r["occurred_at"].day for r in got.collect()]

    assert run(4) == []
    assert run(6) == []
    assert run(2) == [2]
