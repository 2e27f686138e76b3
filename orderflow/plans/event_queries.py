"""Order-event jobs over a folder of tables, with their standing parameters.

Each function takes ``(spark, root)`` where ``root`` holds the input tables
as ``{name}.parquet``.  Ingestion jobs write the event table and dead letters
in a fresh folder under the session's checkpoint root and return what they
wrote, read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.text import simple_lower
from orderflow.functions.messages import valid_messages, with_parsed_message
from orderflow.operators import events as ev
from orderflow.operators import history
from orderflow.operators.quality import flag_repeated_keys
from orderflow.plans import ingest
from orderflow.session import configure, new_work_dir
from orderflow.sources.event_store import BATCH_COL, EventStore
from orderflow.sources.tables import read_named

BATCH_STAMP = datetime(2026, 3, 1)
BACKLOG_STAMP = datetime(2026, 3, 1, 1)
SUPPORT_ORDER_ID = 100000
LATE_AFTER_HOURS = 24
TOP_ORDERS = 10


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    return read_named(spark, root, name)


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_lines(_read(spark, root, "message_lines"))


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return valid_messages(_parsed(spark, root))


def _deduped(spark: SparkSession, root: str) -> DataFrame:
    return ev.dedup_messages(_valid(spark, root))


def parse_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of every valid distinct feed line, whole message kept."""
    return _valid(spark, root).select("source_file", "line_no", "message_id", "order_id", "event_type",
                                      "occurred_at", "raw_message")


def message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every invalid distinct feed line with the first reason it fails."""
    return ingest.feed_rejects(_parsed(spark, root))


def dead_letter_reasons(spark: SparkSession, root: str) -> DataFrame:
    return message_rejects(spark, root).groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def dedup_messages(spark: SparkSession, root: str) -> DataFrame:
    return _deduped(spark, root)


def dedup_by_content(spark: SparkSession, root: str) -> DataFrame:
    return ev.dedup_by_content(_valid(spark, root))


def insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    return ev.insert_if_absent(_deduped(spark, root), _read(spark, root, "order_events"))


def ingest_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return ev.ingest_outcomes(_parsed(spark, root), _read(spark, root, "order_events"))


def assign_event_ids(spark: SparkSession, root: str) -> DataFrame:
    stored = _read(spark, root, "order_events")
    new = ev.insert_if_absent(_deduped(spark, root), stored)
    return ev.assign_ids(new, "message_id", ev.next_id_start(stored)).select("message_id", "event_id")


def _ingested_store(spark: SparkSession, root: str) -> tuple[EventStore, str]:
    configure(spark)
    store = EventStore(spark, new_work_dir(spark, "order_events"), base=f"{root}/order_events.parquet")
    label = "b" + BATCH_STAMP.strftime("%Y%m%dT%H%M%S")
    ingest.ingest_batch(_read(spark, root, "message_lines"), store, label, BATCH_STAMP)
    return store, label


def event_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Whole batch ingestion; returns the event table after it."""
    store, _ = _ingested_store(spark, root)
    return store.events()


def stored_event_counts_by_type(spark: SparkSession, root: str) -> DataFrame:
    store, label = _ingested_store(spark, root)
    return (store.events(with_batch=True).groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum(F.when(F.col(BATCH_COL) == label, 1).otherwise(0)).cast("bigint").alias("new_events")))


def message_id_case_variants(spark: SparkSession, root: str) -> DataFrame:
    ids = _deduped(spark, root).select("message_id")
    return (ids.groupBy(simple_lower(F.col("message_id")).alias("folded_id"))
               .agg(F.sort_array(F.collect_set("message_id")).alias("variants"))
               .where(F.size("variants") > 1))


def hot_orders_top10(spark: SparkSession, root: str) -> DataFrame:
    """Top orders by distinct messages; per-partition top-k, then a 10-row rank."""
    counts = _deduped(spark, root).groupBy("order_id").agg(F.count(F.lit(1)).alias("messages"))
    top = counts.orderBy(F.desc("messages"), F.asc("order_id")).limit(TOP_ORDERS)
    rank = F.row_number().over(Window.orderBy(F.desc("messages"), F.asc("order_id")))
    return top.select(rank.alias("rank"), "order_id", "messages")


def approx_distinct_message_ids(spark: SparkSession, root: str) -> DataFrame:
    """Exact lines and estimated distinct ids per event type (HyperLogLog++, 1% rsd)."""
    return (_valid(spark, root).groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("message_id", 0.01).alias("distinct_ids")))


def conflicting_resends(spark: SparkSession, root: str) -> DataFrame:
    return (_valid(spark, root).groupBy("message_id")
            .agg(F.count_distinct("raw_message").alias("versions"),
                 F.min(F.struct("occurred_at", "raw_message")).alias("_w"))
            .where(F.col("versions") > 1)
            .select("message_id", "versions", F.col("_w.raw_message").alias("kept_raw")))


def duplicate_message_ids(spark: SparkSession, root: str) -> DataFrame:
    return (_valid(spark, root).groupBy("message_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("raw_message").alias("bodies"),
                 F.min("arrived_at").alias("first_arrived_at"), F.max("arrived_at").alias("last_arrived_at"))
            .where(F.col("lines") > 1))


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    per_line = (_read(spark, root, "message_lines").groupBy("source_file", "line_no")
                .agg(F.count(F.lit(1)).alias("_n")))
    return (per_line.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_lines"),
                 F.sum(F.col("_n") - 1).alias("extra_rows"))
            .where(F.col("repeated_lines") > 0))


def _micros(c) -> F.Column:
    return F.unix_micros(c.cast("timestamp"))


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    delay = _micros(F.col("arrived_at")) - _micros(F.col("occurred_at"))
    return (_valid(spark, root).where(delay > F.lit(LATE_AFTER_HOURS * 3600 * 1_000_000))
            .select("source_file", "line_no", "message_id", "occurred_at", "arrived_at",
                    (delay / F.lit(3_600_000_000.0)).alias("delay_hours")))


def events_of_order(spark: SparkSession, root: str) -> DataFrame:
    return (_read(spark, root, "order_events").where(F.col("order_id") == SUPPORT_ORDER_ID)
            .orderBy("occurred_at", "message_id"))


def event_table_violations(spark: SparkSession, root: str) -> DataFrame:
    """Stored events breaking width or key rules or disagreeing with their raw text."""
    stored = flag_repeated_keys(_read(spark, root, "order_events"), ["message_id"], "repeated_id")
    s = stored.select("event_id", "raw_message", "repeated_id",
                      *[F.col(c).alias(f"s_{c}") for c in ("message_id", "order_id", "event_type")])
    p = with_parsed_message(s, line_col="raw_message")
    mismatch = (F.col("raw_message").isNotNull()
                & (F.col("reason").isNotNull()
                   | ~F.col("message_id").eqNullSafe(F.col("s_message_id"))
                   | ~F.col("order_id").eqNullSafe(F.col("s_order_id"))
                   | ~F.col("event_type").eqNullSafe(F.col("s_event_type"))))
    rules = F.array_compact(F.array(
        F.when((F.length("s_message_id") > 50) | (F.length("s_event_type") > 50), F.lit("too_long")),
        F.when(F.col("repeated_id"), F.lit("duplicate_id")),
        F.when(mismatch, F.lit("raw_mismatch"))))
    return p.select("event_id", F.explode(rules).alias("rule"))


def events_for_unknown_orders(spark: SparkSession, root: str) -> DataFrame:
    orders = _read(spark, root, "shop_orders").select("order_id")
    return _deduped(spark, root).join(orders, "order_id", "left_anti").select("message_id", "order_id", "event_type")


def _backlog(spark: SparkSession, root: str) -> DataFrame:
    return ingest.repaired_backlog(_read(spark, root, "failed_lines"))


def dead_letter_reprocess(spark: SparkSession, root: str) -> DataFrame:
    """Reprocess the repaired backlog into a copy of the event table; the new events."""
    configure(spark)
    store = EventStore(spark, new_work_dir(spark, "order_events"), base=f"{root}/order_events.parquet")
    ingest.reprocess_backlog(_read(spark, root, "failed_lines"), store, "backlog", BACKLOG_STAMP)
    return store.events(with_batch=True).where(F.col(BATCH_COL) == "backlog").select(*ev.EVENT_FIELDS)


def reprocess_rejects(spark: SparkSession, root: str) -> DataFrame:
    return (_backlog(spark, root).where(F.col("reason").isNotNull())
            .select("failed_id", F.col("line").alias("raw_message"), "reason"))


def backlog_already_stored(spark: SparkSession, root: str) -> DataFrame:
    stored = _read(spark, root, "order_events").select("message_id", "event_id")
    return (valid_messages(_backlog(spark, root)).select("failed_id", "message_id")
            .join(stored, "message_id", "inner").select("failed_id", "message_id", "event_id"))


def event_ingest_with_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Feed ingestion, then backlog reprocessing into the same table."""
    store, _ = _ingested_store(spark, root)
    ingest.reprocess_backlog(_read(spark, root, "failed_lines"), store, "backlog", BACKLOG_STAMP)
    return store.events().select(*ev.EVENT_FIELDS)


def _all_events(spark: SparkSession, root: str) -> DataFrame:
    """Stored events and those that the feed adds, without writing them."""
    return _read(spark, root, "order_events").select(*ev.EVENT_FIELDS).unionByName(insert_if_absent(spark, root).select(*ev.EVENT_FIELDS))


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Status history of every order from the changes that its events report."""
    return history.status_history(history.status_changes(_all_events(spark, root)))


def shipping_event_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders that the events and the shipment extract report as shipped, and those that only one of them does."""
    return history.reconcile_shipments(_all_events(spark, root), _read(spark, root, "shipments"))


def backlog_guard(spark: SparkSession, root: str) -> DataFrame:
    """The backlog day by day, reprocessed whenever it grows unusually fast."""
    configure(spark)
    store = EventStore(spark, new_work_dir(spark, "order_events"), base=f"{root}/order_events.parquet")
    return ingest.guard_backlog(_read(spark, root, "failed_lines"), store, "guard", BACKLOG_STAMP)


def dead_letter_backlog_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Failures per day with a running total (one row per day, so the window is small)."""
    daily = (_read(spark, root, "failed_lines").groupBy(F.to_date("failed_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("failed"), F.count_distinct("line").alias("distinct_lines")))
    running = F.sum("failed").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return daily.withColumn("backlog", running)


# Reference SQL (DuckDB dialect) for the event queries that need no JSON
# validation, used by the tests as an independent check.
REDELIVERED_FILES_SQL = """
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE n > 1) AS repeated_lines,
       sum(n - 1) AS extra_rows
FROM (SELECT source_file, line_no, count(*) AS n FROM message_lines GROUP BY source_file, line_no)
GROUP BY source_file HAVING count(*) FILTER (WHERE n > 1) > 0
"""

EVENTS_OF_ORDER_SQL = "SELECT * FROM order_events WHERE order_id = 100000 ORDER BY occurred_at, message_id"

DEAD_LETTER_BACKLOG_BY_DAY_SQL = """
SELECT day, failed, distinct_lines, sum(failed) OVER (ORDER BY day) AS backlog FROM (
  SELECT CAST(failed_at AS DATE) AS day, count(*) AS failed, count(DISTINCT line) AS distinct_lines
  FROM failed_lines GROUP BY 1)
"""
