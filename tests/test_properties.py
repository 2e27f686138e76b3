"""Properties: the upsert is idempotent and keeps every key; ingestion outcomes
account for every line; the stored id set does not depend on batch cuts."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderflow import schemas
from orderflow.functions.messages import with_parsed_message
from orderflow.operators import events as ev
from orderflow.operators.merge import upsert
from orderflow.session import configure

T0 = datetime(2025, 11, 1)
STAMP1, STAMP2 = datetime(2025, 12, 1), datetime(2025, 12, 2)
COMPARED = ["ordered_at", "first_shipped_at", "lead_days"]

fact_rows = st.dictionaries(
    st.integers(1, 30),
    st.tuples(st.integers(0, 3), st.integers(0, 3), st.integers(-2, 2)),
    max_size=12)

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def to_fact(spark, rows, stamp):
    data = [(k, T0 + timedelta(days=a), T0 + timedelta(days=b), c, stamp) for k, (a, b, c) in rows.items()]
    return spark.createDataFrame(data, schemas.LEAD_TIME_FACT)


@SLOW
@given(target=fact_rows, source=fact_rows, broadcast=st.booleans())
def test_upsert_is_idempotent_and_keeps_every_key(spark, target, source, broadcast):
    configure(spark)
    t = to_fact(spark, target, datetime(2025, 1, 1))
    s = to_fact(spark, source, datetime(2025, 1, 1)).drop("loaded_at")
    n = len(source) if broadcast else None
    once = upsert(t, s, ["order_id"], COMPARED, "loaded_at", STAMP1, n)
    got = {r["order_id"]: r for r in once.collect()}
    assert set(got) == set(target) | set(source)
    for k, r in got.items():
        expect = source.get(k, target.get(k))
        assert (r["lead_days"], r["loaded_at"] == STAMP1) == (expect[2], k in source and source[k] != target.get(k))
    twice = upsert(once, s, ["order_id"], COMPARED, "loaded_at", STAMP2, n)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


# Made-up message lines: valid ones over a few ids plus broken ones.
line = st.one_of(
    st.builds(lambda m, d: '{"messageId":"m-%d","orderId":1,"eventType":"X","occurredAt":"2025-01-%02dT00:00:00Z"}'
              % (m, d), st.integers(1, 5), st.integers(1, 9)),
    st.sampled_from(["", "{", "[]", '{"messageId":"m-1"}', "not json"]))


@SLOW
@given(lines=st.lists(line, min_size=1, max_size=25), stored_ids=st.sets(st.integers(1, 5), max_size=3),
       cut=st.integers(0, 25))
def test_outcomes_account_for_lines_and_cuts_do_not_matter(spark, lines, stored_ids, cut):
    configure(spark)
    df = spark.createDataFrame([("f", i, T0, s) for i, s in enumerate(lines)], schemas.MESSAGE_LINES)
    stored = spark.createDataFrame([(i, f"m-{i}", 1, "X", T0, None, T0) for i in stored_ids], schemas.ORDER_EVENTS)
    parsed = with_parsed_message(df)
    out = {r["outcome"]: r["messages"] for r in ev.ingest_outcomes(parsed, stored).collect()}
    assert sum(out.values()) == len(lines)

    def stored_after(parts):
        held = {f"m-{i}" for i in stored_ids}
        for p in parts:
            if p:
                pdf = spark.createDataFrame([("f", i, T0, s) for i, s in p], schemas.MESSAGE_LINES)
                held |= {r["message_id"] for r in ev.dedup_messages(
                    with_parsed_message(pdf).where("reason IS NULL")).collect()}
        return held

    numbered = list(enumerate(lines))
    assert stored_after([numbered]) == stored_after([numbered[:cut], numbered[cut:]])
