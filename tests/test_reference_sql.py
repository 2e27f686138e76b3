"""Every query with reference SQL returns the same rows as DuckDB does."""

import pytest

from compare import assert_same_rows, duck
from orderflow.plans import event_queries as eq
from orderflow.plans import fact_queries as fq
from orderflow.plans import log_queries as lq

CASES = [
    ("lead_times", fq.lead_times, fq.LEAD_TIMES_SQL, None),
    ("lead_times_first_ever", fq.lead_times_first_ever, fq.LEAD_TIMES_FIRST_EVER_SQL, None),
    ("shipments_in_window", fq.shipments_in_window, fq.SHIPMENTS_IN_WINDOW_SQL, None),
    ("first_shipment", fq.first_shipment, fq.FIRST_SHIPMENT_SQL, None),
    ("negative_lead_times", fq.negative_lead_times, fq.NEGATIVE_LEAD_TIMES_SQL, None),
    ("lead_days_histogram", fq.lead_days_histogram, fq.LEAD_DAYS_HISTOGRAM_SQL, None),
    ("lead_time_by_carrier", fq.lead_time_by_carrier, fq.LEAD_TIME_BY_CARRIER_SQL, None),
    ("unshipped_orders", fq.unshipped_orders, fq.UNSHIPPED_ORDERS_SQL, None),
    ("fact_changes", fq.fact_changes, fq.FACT_CHANGES_SQL, None),
    ("lead_time_fact_load", fq.lead_time_fact_load, fq.LEAD_TIME_FACT_LOAD_SQL, None),
    ("lead_time_fact_load_first_ever", fq.lead_time_fact_load_first_ever,
     fq.LEAD_TIME_FACT_LOAD_FIRST_EVER_SQL, None),
    ("fact_snapshot_listing", fq.fact_snapshot_listing, fq.FACT_SNAPSHOT_LISTING_SQL, [1]),
    ("fact_lead_day_mismatch", fq.fact_lead_day_mismatch, fq.FACT_LEAD_DAY_MISMATCH_SQL, None),
    ("apply_order_corrections", fq.apply_order_corrections, fq.APPLY_ORDER_CORRECTIONS_SQL, None),
    ("correction_ties", fq.correction_ties, fq.CORRECTION_TIES_SQL, None),
    ("lead_times_after_corrections", fq.lead_times_after_corrections, fq.LEAD_TIMES_AFTER_CORRECTIONS_SQL, None),
    ("fact_load_after_corrections", fq.fact_load_after_corrections, fq.FACT_LOAD_AFTER_CORRECTIONS_SQL, None),
    ("correction_impact", fq.correction_impact, fq.CORRECTION_IMPACT_SQL, None),
    ("input_quarantine", fq.input_quarantine, fq.INPUT_QUARANTINE_SQL, None),
    ("order_null_violations", fq.order_null_violations, fq.ORDER_NULL_VIOLATIONS_SQL, None),
    ("width_violations", fq.width_violations, fq.WIDTH_VIOLATIONS_SQL, None),
    ("orphan_shipments", fq.orphan_shipments, fq.ORPHAN_SHIPMENTS_SQL, None),
    ("repeated_shipments", fq.repeated_shipments, fq.REPEATED_SHIPMENTS_SQL, None),
    ("shipment_report", fq.shipment_report, fq.SHIPMENT_REPORT_SQL, [0, 2]),
    ("mark_shipped", fq.mark_shipped, fq.MARK_SHIPPED_SQL, None),
    ("redelivered_files", eq.redelivered_files, eq.REDELIVERED_FILES_SQL, None),
    ("events_of_order", eq.events_of_order, eq.EVENTS_OF_ORDER_SQL, [1]),
    ("dead_letter_backlog_by_day", eq.dead_letter_backlog_by_day, eq.DEAD_LETTER_BACKLOG_BY_DAY_SQL, None),
    ("recent_logs", lq.recent_logs, lq.RECENT_LOGS_SQL, None),
    ("log_error_counts", lq.log_error_counts, lq.LOG_ERROR_COUNTS_SQL, None),
    ("recurring_errors", lq.recurring_errors, lq.RECURRING_ERRORS_SQL, None),
    ("pii_exposure_by_service", lq.pii_exposure_by_service, lq.PII_EXPOSURE_BY_SERVICE_SQL, None),
    ("runbook_latest_revisions", lq.runbook_latest_revisions, lq.RUNBOOK_LATEST_REVISIONS_SQL, None),
    ("search_runbooks", lq.search_runbooks, lq.SEARCH_RUNBOOKS_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, query, sql, ordered):
    root = f"{data_root}/{folder}"
    assert_same_rows(query(spark, root), duck(root), sql, ordered)
