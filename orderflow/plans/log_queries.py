"""On-call lookups over service logs and runbooks, with their standing parameters.

Each function takes ``(spark, root)`` where ``root`` holds the tables as
``{name}.parquet``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import answers as an
from orderflow.operators import logs as lg
from orderflow.operators import runbooks as rb
from orderflow.operators import triage as tr
from orderflow.session import checkpoint_root, configure
from orderflow.sources.tables import read_named

LOG_SERVICE = "order-worker"
LOG_MINUTES = 10
LOG_AS_OF = datetime(2025, 2, 15, 5, 0)
KEYWORD = "impressora"
ACCENTED_KEYWORD = "IMPRESSÃO"


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    return read_named(spark, root, name)


def recent_logs(spark: SparkSession, root: str) -> DataFrame:
    return lg.recent_logs(_read(spark, root, "service_logs"), LOG_SERVICE, LOG_MINUTES, LOG_AS_OF)


def recent_logs_masked(spark: SparkSession, root: str) -> DataFrame:
    return lg.mask_pii(recent_logs(spark, root))


def mask_pii_logs(spark: SparkSession, root: str) -> DataFrame:
    return lg.mask_pii(_read(spark, root, "service_logs")).select(*lg.LOG_COLUMNS)


def masked_log_export(spark: SparkSession, root: str) -> DataFrame:
    """Replace the shared table of masked logs and read it back."""
    return lg.export_masked(_read(spark, root, "service_logs"), f"{checkpoint_root(spark)}/masked_logs")


def pii_exposure_by_service(spark: SparkSession, root: str) -> DataFrame:
    return lg.pii_exposure(_read(spark, root, "service_logs"))


def log_error_counts(spark: SparkSession, root: str) -> DataFrame:
    return lg.error_counts(_read(spark, root, "service_logs"))


def recurring_errors(spark: SparkSession, root: str) -> DataFrame:
    """Errors that keep coming back, by service and wording: what to fix for good."""
    return lg.recurring_errors(_read(spark, root, "service_logs"))


def error_code_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Error codes in the logs with the current runbooks that name them: where a procedure is missing."""
    return lg.error_code_coverage(_read(spark, root, "service_logs"), runbook_latest_revisions(spark, root))


def search_runbooks(spark: SparkSession, root: str) -> DataFrame:
    return rb.search(_read(spark, root, "runbooks"), KEYWORD)


def search_runbooks_accented(spark: SparkSession, root: str) -> DataFrame:
    return rb.search(_read(spark, root, "runbooks"), ACCENTED_KEYWORD)


def runbook_latest_revisions(spark: SparkSession, root: str) -> DataFrame:
    return rb.latest_revisions(_read(spark, root, "runbooks"))


def runbook_passages(spark: SparkSession, root: str) -> DataFrame:
    return rb.passages(_read(spark, root, "runbooks"))


def alert_triage(spark: SparkSession, root: str) -> DataFrame:
    """Error bursts per service and 10-minute window, graded, matched to a runbook, ticket or escalation."""
    return tr.triage(_read(spark, root, "service_logs"), _read(spark, root, "runbooks"))


def runbook_grounded_answers(spark: SparkSession, root: str) -> DataFrame:
    """Each triaged alert asked as a question, answered with cited runbook steps.

    The question is the alert's service and its most frequent (masked)
    error text; the answer quotes the best runbook's most relevant lines.
    """
    alerts = tr.triage(_read(spark, root, "service_logs"), _read(spark, root, "runbooks"))
    questions = alerts.select("service", "window_start",
                              F.concat_ws(" ", "service", "signature").alias("question"))
    return an.grounded_answers(questions, _read(spark, root, "runbooks"), ["service", "window_start"])


# Reference SQL (DuckDB dialect) stating what the log and runbook queries
# return, used by the tests as an independent check.
RECENT_LOGS_SQL = """
SELECT logged_at, service, host, level, message, customer_address FROM service_logs
WHERE service = 'order-worker'
  AND logged_at BETWEEN TIMESTAMP '2025-02-15 04:50:00' AND TIMESTAMP '2025-02-15 05:00:00'
"""

LOG_ERROR_COUNTS_SQL = """
SELECT service, date_trunc('hour', logged_at) AS hour, count(*) AS errors, count(DISTINCT host) AS hosts
FROM service_logs WHERE upper(trim(level, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = 'ERROR'
GROUP BY 1, 2
"""

RECURRING_ERRORS_SQL = r"""
SELECT service, trim(regexp_replace(regexp_extract(message, '^[^\n\r]*'), '[0-9]+', '#', 'g'), chr(32) || chr(9) || chr(11) || chr(12)) AS signature,
  count(*) AS errors, count(DISTINCT CAST(logged_at AS DATE)) AS days, count(DISTINCT host) AS hosts,
  min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM service_logs
WHERE upper(trim(level, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = 'ERROR' AND message IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT CAST(logged_at AS DATE)) >= 2
"""

PII_EXPOSURE_BY_SERVICE_SQL = r"""
SELECT service,
  count(*) FILTER (WHERE regexp_matches(message,
    '(^|[^\p{L}\p{N}_])([0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}|[0-9]{11})($|[^\p{L}\p{N}_])')) AS cpf_rows,
  count(customer_address) AS address_rows, count(*) AS total_rows
FROM service_logs GROUP BY service
"""

RUNBOOK_LATEST_REVISIONS_SQL = """
SELECT doc_id, title, lang, updated_at, body, tags FROM (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY updated_at DESC, doc_id DESC) AS rn FROM runbooks)
WHERE rn = 1
"""

SEARCH_RUNBOOKS_SQL = """
SELECT doc_id, title, CAST(strpos(lower(body), 'impressora') AS INTEGER) AS position
FROM runbooks WHERE strpos(lower(body), 'impressora') > 0
"""
