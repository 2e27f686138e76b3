"""Alert triage for the on-call assistant: error bursts to tickets or escalations.

The assistant's plan is: look at a service's recent logs, decide how bad a
burst of errors is, find the runbook that covers it, then either open a
ticket with a summary and a severity or hand the alert to a human.  Here
that plan is a fixed rule set over the whole log table, so every step is a
grouped Spark query and the outcome is reproducible:

* An alert is a (service, 10-minute window) whose error rows reach both
  ``min_errors`` and ``burst_factor`` times the service's usual errors: the
  mean of its other windows with errors, or one where there are none.
* Severity grades the ratio of the window's errors to that usual rate.
* The runbook is the current revision whose terms (tags and title words)
  have most in common with the service name and the window's most frequent
  error text; rare terms weigh more.
* A critical alert, or one without a matching runbook, is escalated to a
  human; any other alert becomes a ticket.

Messages are masked before any text leaves the logs, so summaries never
carry personal data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderflow.functions.pii import mask_cpf
from orderflow.functions.text import terms
from orderflow.operators.runbooks import latest_revisions

WINDOW = "10 minutes"
MIN_ERRORS = 3
BURST_FACTOR = 3.0
# Severity by the ratio of a window's errors to the service's usual rate,
# checked from the top: at least 10x is critical, at least 5x is high.
SEVERITY_STEPS = [(10.0, "critical"), (5.0, "high")]
DEFAULT_SEVERITY = "medium"

TRIAGE_COLUMNS = ["service", "window_start", "window_end", "errors", "hosts", "usual_errors",
                  "ratio", "severity", "signature", "signature_rows", "runbook_doc_id",
                  "runbook_title", "matched_terms", "action", "escalation_reason", "summary"]

_WS = " \t\n\r\x0b\x0c"


def signature(message: Column) -> Column:
    """The error text with personal data masked, numbers as ``#``, lower case, spaces collapsed.

    Numbers of three to five digits that stand alone stay: they are error codes.
    """
    words = F.split(F.btrim(F.regexp_replace(F.lower(mask_cpf(message)), r"\s+", " "), F.lit(_WS)), " ")
    return F.array_join(F.transform(words, lambda w: F.when(w.rlike("^[0-9]{3,5}$"), w).otherwise(F.regexp_replace(w, "[0-9]+", "#"))), " ")


def window_stats(logs: DataFrame, window: str = WINDOW) -> DataFrame:
    """Per (service, window): error rows, error hosts and the top error text with its count.

    One shuffle of the log rows, keyed (service, window, host, signature)
    with map-side partial counts; non-error rows keep a NULL signature so
    that windows with only normal traffic still count as active.  Every
    later step works on that reduced table.
    """
    is_error = F.upper(F.btrim(F.col("level"), F.lit(_WS))) == F.lit("ERROR")
    w = F.window("logged_at", window)
    reduced = (logs.where(F.col("logged_at").isNotNull())
                   .select("service", w.start.alias("window_start"), w.end.alias("window_end"), "host",
                           F.when(is_error, signature(F.col("message"))).alias("_sig"),
                           is_error.alias("_err"))
                   .groupBy("service", "window_start", "window_end", "host", "_sig")
                   .agg(F.count(F.when(F.col("_err"), 1)).alias("_n")))
    keys = ["service", "window_start", "window_end"]
    counts = reduced.groupBy(*keys).agg(
        F.sum("_n").alias("errors"),
        F.count_distinct(F.when(F.col("_n") > 0, F.col("host"))).alias("hosts"))
    # The NULL signature of normal rows counts 0 errors, so any error text
    # outranks it; both branches share the shuffle of ``reduced``.
    by_sig = (reduced.groupBy(*keys, "_sig").agg(F.sum("_n").alias("_sn"))
                     .groupBy(*keys)
                     .agg(F.max_by(F.struct("_sig", "_sn"), F.struct("_sn", F.col("_sig"))).alias("_top")))
    top = F.col("_top._sig").isNotNull()
    # NULL-safe keys: rows without a service form a service of their own.
    return (counts.join(by_sig.withColumnsRenamed({k: f"_b_{k}" for k in keys}),
                        [counts[k].eqNullSafe(F.col(f"_b_{k}")) for k in keys])
                  .select(*keys, "errors", "hosts",
                          F.col("_top._sig").alias("signature"),
                          F.when(top, F.col("_top._sn")).alias("signature_rows")))


def bursts(stats: DataFrame, min_errors: int = MIN_ERRORS, burst_factor: float = BURST_FACTOR) -> DataFrame:
    """Windows whose errors reach ``min_errors`` and ``burst_factor`` x the service's usual rate.

    The usual rate is the mean of the service's other windows with errors, at
    least one: quiet windows say nothing about how large a burst is.  It's a
    window aggregate over the per-window table (one row per service and
    window, so no service group is large).  A missing service name is a
    service of its own.
    """
    per_service = Window.partitionBy("service")
    others = F.count(F.when(F.col("errors") > 0, 1)).over(per_service) - 1
    usual = F.greatest(F.lit(1.0), F.coalesce(F.try_divide(F.sum("errors").over(per_service) - F.col("errors"), others), F.lit(1.0)))
    s = (stats.withColumn("usual_errors", usual)
              .withColumn("ratio", F.try_divide(F.col("errors"), F.col("usual_errors"))))
    grade = F.lit(DEFAULT_SEVERITY)
    for bound, name in reversed(SEVERITY_STEPS):
        grade = F.when(F.col("ratio") >= F.lit(bound), F.lit(name)).otherwise(grade)
    return (s.where((F.col("errors") >= F.lit(min_errors))
                    & (F.col("errors") >= F.lit(burst_factor) * F.col("usual_errors")))
             .withColumn("severity", grade))


def match_runbooks(alerts: DataFrame, runbooks: DataFrame) -> DataFrame:
    """``alerts`` with the best runbook: greatest weight of shared terms, then newest, then greatest doc_id.

    Alert terms are the service name's words and the top error text's words;
    runbook terms are the tags and title words of each title's current
    revision.  A term weighs ``ln(1 + N / df)`` for ``N`` runbooks, ``df`` of which
    have it.  Both sides are exploded to (term, id) rows and equi-joined on
    the term, so no alert is paired with every document.  Each alert rides
    along as a struct, so the alerts are computed once and never joined back;
    an alert without any shared term keeps a NULL runbook.
    """
    keys = ["service", "window_start"]
    current = latest_revisions(runbooks)
    doc_terms = (current
                 .select("doc_id", "title", "updated_at",
                         F.explode(F.array_distinct(F.concat(
                             terms(F.col("title")),
                             terms(F.array_join(F.coalesce(F.col("tags"), F.array().cast("array<string>")),
                                                " "))))).alias("term")))
    total = float(current.count())
    weights = doc_terms.groupBy("term").agg(F.log(F.lit(1.0) + F.lit(total) / F.count(F.lit(1))).alias("weight"))
    doc_terms = doc_terms.join(weights, "term")
    alert_terms = alerts.select(*keys, F.struct(*alerts.columns).alias("_a"), F.explode_outer(F.array_distinct(
        F.concat(terms(F.coalesce(F.col("service"), F.lit(""))),
                 terms(F.coalesce(F.col("signature"), F.lit("")))))).alias("term"))
    hits = (alert_terms.join(doc_terms, "term", "left")
                       .groupBy(*keys, "doc_id")
                       .agg(F.first("_a").alias("_a"), F.max("title").alias("title"),
                            F.max("updated_at").alias("updated_at"), F.round(F.sum("weight"), 6).alias("score"),
                            F.sort_array(F.collect_set(F.when(F.col("doc_id").isNotNull(), F.col("term"))))
                             .alias("terms")))
    best = hits.groupBy(*keys).agg(F.max_by(
        F.struct("_a", "doc_id", "title", "terms"),
        F.struct("score", "updated_at", "doc_id")).alias("_rb"))
    return best.select(*[F.col(f"_rb._a.{c}").alias(c) for c in alerts.columns],
                       F.col("_rb.doc_id").alias("runbook_doc_id"),
                       F.col("_rb.title").alias("runbook_title"),
                       F.when(F.col("_rb.doc_id").isNotNull(), F.col("_rb.terms")).alias("matched_terms"))


def decide(alerts: DataFrame) -> DataFrame:
    """Action, escalation reason and ticket summary for matched alerts."""
    critical = F.col("severity") == F.lit("critical")
    no_runbook = F.col("runbook_doc_id").isNull()
    reason = (F.when(critical & no_runbook, F.lit("critical burst with no matching runbook"))
               .when(critical, F.lit("critical burst"))
               .when(no_runbook, F.lit("no matching runbook")))
    summary = F.format_string(
        "[%s] %s: %d errors on %d hosts between %s and %s (%.1fx usual); top error (%d rows): %s; runbook: %s",
        F.col("severity"), F.coalesce(F.col("service"), F.lit("unknown service")),
        F.col("errors"), F.col("hosts"),
        F.date_format("window_start", "yyyy-MM-dd HH:mm"), F.date_format("window_end", "HH:mm"),
        F.col("ratio"), F.coalesce(F.col("signature_rows"), F.lit(0)),
        F.coalesce(F.col("signature"), F.lit("-")),
        F.coalesce(F.concat(F.col("runbook_doc_id").cast("string"), F.lit(" "), F.col("runbook_title")),
                   F.lit("none")))
    return (alerts.withColumn("escalation_reason", reason)
                  .withColumn("action", F.when(reason.isNull(), F.lit("ticket")).otherwise(F.lit("escalate")))
                  .withColumn("summary", summary)
                  .select(*TRIAGE_COLUMNS))


def triage(logs: DataFrame, runbooks: DataFrame, window: str = WINDOW, min_errors: int = MIN_ERRORS,
           burst_factor: float = BURST_FACTOR) -> DataFrame:
    """One row per alert (service, window): severity, runbook, ticket or escalation, summary."""
    return decide(match_runbooks(bursts(window_stats(logs, window), min_errors, burst_factor), runbooks))
