"""Retry policy, and plan properties: pushed filters, no Python UDFs, no cartesian products."""

import pytest

from orderflow.plans import ingest
from orderflow.plans import event_queries as eq
from orderflow.plans import fact_queries as fq
from orderflow.plans import log_queries as lq
from orderflow.plans.ingest import TransientWriteError, with_retries


def test_transient_errors_retry_with_backoff():
    waits, calls = [], []

    def action():
        calls.append(1)
        if len(calls) < 4:
            raise TransientWriteError(1205)

    assert with_retries(action, sleep=waits.append) == 3
    assert waits == [0.2, 0.4, 0.8]


def test_fourth_failure_and_other_errors_raise():
    waits = []
    with pytest.raises(TransientWriteError):
        with_retries(lambda: (_ for _ in ()).throw(TransientWriteError(-2)), sleep=waits.append)
    assert waits == [0.2, 0.4, 0.8]
    waits.clear()
    with pytest.raises(ValueError):
        with_retries(lambda: (_ for _ in ()).throw(ValueError("constraint")), sleep=waits.append)
    assert waits == []


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_reaches_the_scan(spark, sf001):
    p = plan(fq.lead_times(spark, sf001))
    assert "PushedFilters: [IsNotNull(shipped_at), GreaterThanOrEqual(shipped_at" in p
    assert "ReadSchema: struct<order_id:bigint,shipped_at:timestamp_ntz>" in p


@pytest.mark.parametrize("query", [fq.lead_times, fq.fact_changes, fq.input_quarantine, fq.mark_shipped,
                                   eq.parse_messages, eq.dedup_messages, eq.ingest_outcomes, eq.assign_event_ids,
                                   eq.hot_orders_top10, lq.mask_pii_logs, lq.runbook_passages])
def test_no_python_udf_or_cartesian_product(spark, sf001, query):
    p = plan(query(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p


def test_database_errors_are_recognised_by_their_number(spark):
    java = spark.sparkContext._jvm

    class FromJava(Exception):
        def __init__(self, code):
            cause = java.java.sql.SQLException("made up for the test", "40001", code)
            self.java_exception = java.java.lang.RuntimeException("write failed", cause)

    assert ingest.is_transient(FromJava(1205)) and not ingest.is_transient(FromJava(2627))
    assert not ingest.is_transient(ValueError("1205"))
