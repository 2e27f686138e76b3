"""Lead-time fact jobs over a folder of tables, with their standing parameters.

Each function takes ``(spark, root)`` where ``root`` holds the input tables
as ``{name}.parquet``, and returns a DataFrame.  Jobs that write tables do so
in a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow import schemas
from orderflow.operators import corrections as corr
from orderflow.operators import lead_time as lt
from orderflow.operators import quality as q
from orderflow.operators import reports
from orderflow.operators.differences import changed_rows
from orderflow.operators.merge import classify_changes
from orderflow.plans import fact_load
from orderflow.session import configure, new_work_dir
from orderflow.sources import snapshots
from orderflow.sources.tables import read_named

AS_OF = datetime(2025, 12, 1)
LOAD_STAMP = datetime(2025, 12, 1, 6)
REPLAY_FIRST = datetime(2025, 11, 1)
REPLAY_LAST = datetime(2025, 11, 30)
LISTING_LABEL = "Carga 1"


def _inputs(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_named(spark, root, n) for n in names]


def lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Lead time of each order shipped in the 30 days up to the month end."""
    orders, ships = _inputs(spark, root, "shop_orders", "shipments")
    return lt.lead_times(orders, ships, AS_OF)


def lead_times_first_ever(spark: SparkSession, root: str) -> DataFrame:
    """The same orders, measured to their earliest shipment up to as_of."""
    orders, ships = _inputs(spark, root, "shop_orders", "shipments")
    return lt.lead_times(orders, ships, AS_OF, first="ever")


def shipments_in_window(spark: SparkSession, root: str) -> DataFrame:
    (ships,) = _inputs(spark, root, "shipments")
    return lt.shipments_in_window(ships, AS_OF)


def first_shipment(spark: SparkSession, root: str) -> DataFrame:
    (ships,) = _inputs(spark, root, "shipments")
    return lt.first_shipment(ships)


def negative_lead_times(spark: SparkSession, root: str) -> DataFrame:
    return lead_times(spark, root).where(F.col("lead_days") < 0)


def lead_days_histogram(spark: SparkSession, root: str) -> DataFrame:
    return lt.lead_days_histogram(lead_times(spark, root))


def approx_lead_day_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return lt.lead_day_percentiles(lead_times(spark, root))


def lead_time_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier of the first shipment: orders, average and worst lead days, negatives."""
    orders, ships = _inputs(spark, root, "shop_orders", "shipments")
    return lt.lead_times_by_carrier(orders, ships, AS_OF)


def unshipped_orders(spark: SparkSession, root: str) -> DataFrame:
    orders, ships = _inputs(spark, root, "shop_orders", "shipments")
    return lt.unshipped_orders(orders, ships, AS_OF)


def fact_changes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every fact and source order for a load at as_of."""
    orders, ships, fact = _inputs(spark, root, "shop_orders", "shipments", "lead_time_fact")
    source = lt.lead_times(orders, ships, AS_OF)
    return classify_changes(fact, source, ["order_id"], fact_load.COMPARED).select("order_id", "outcome")


def _load(spark: SparkSession, root: str, first: str) -> DataFrame:
    orders, ships = _inputs(spark, root, "shop_orders", "shipments")
    return fact_load.load_lead_time_fact(orders, ships, new_work_dir(spark, "lead_time_fact"),
                                         initial_fact=f"{root}/lead_time_fact.parquet",
                                         as_of=AS_OF, now=LOAD_STAMP, first=first)


def lead_time_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """The fact after one change-aware load at as_of, published as a snapshot."""
    return _load(spark, root, "in_window")


def lead_time_fact_load_first_ever(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "ever")


def lead_time_fact_replay(spark: SparkSession, root: str) -> DataFrame:
    """Daily loads across November, each applied to the previous day's fact."""
    orders, ships = _inputs(spark, root, "shop_orders", "shipments")
    return fact_load.replay_daily(orders, ships, new_work_dir(spark, "lead_time_fact_replay"),
                                  f"{root}/lead_time_fact.parquet", REPLAY_FIRST, REPLAY_LAST)


def backfill_daily_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per day of the November backfill: orders inserted, updated, unchanged and retained.

    The change log of the daily chain of loads from the stored fact, the
    counts a run prints after each load, computed without running the loads.
    """
    orders, ships, fact = _inputs(spark, root, "shop_orders", "shipments", "lead_time_fact")
    return fact_load.daily_changes(orders, ships, fact, REPLAY_FIRST, REPLAY_LAST)


def read_latest_fact(spark: SparkSession, root: str) -> DataFrame:
    """Run a load into a fresh fact folder, then read the newest complete snapshot."""
    orders, ships = _inputs(spark, root, "shop_orders", "shipments")
    fact_root = new_work_dir(spark, "lead_time_fact")
    fact_load.load_lead_time_fact(orders, ships, fact_root, f"{root}/lead_time_fact.parquet",
                                  as_of=AS_OF, now=LOAD_STAMP)
    return snapshots.read_latest(spark, fact_root, schemas.LEAD_TIME_FACT)


def fact_snapshot_listing(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact labelled and listed by order id."""
    (fact,) = _inputs(spark, root, "lead_time_fact")
    return fact.select(F.lit(LISTING_LABEL).alias("label"), "*").orderBy("order_id")


def fact_lead_day_mismatch(spark: SparkSession, root: str) -> DataFrame:
    (fact,) = _inputs(spark, root, "lead_time_fact")
    return lt.lead_day_mismatches(fact)


def apply_order_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Orders with the correction log applied, published as a new snapshot."""
    orders, cors = _inputs(spark, root, "shop_orders", "order_corrections")
    return _published(corr.apply_corrections(orders, cors), new_work_dir(spark, "shop_orders"))


def correction_ties(spark: SparkSession, root: str) -> DataFrame:
    (cors,) = _inputs(spark, root, "order_corrections")
    return corr.correction_ties(cors)


def lead_times_after_corrections(spark: SparkSession, root: str) -> DataFrame:
    orders, ships, cors = _inputs(spark, root, "shop_orders", "shipments", "order_corrections")
    return lt.lead_times(corr.apply_corrections(orders, cors), ships, AS_OF)


def fact_load_after_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Publish the corrected orders, then load the fact from that snapshot."""
    orders, ships, cors = _inputs(spark, root, "shop_orders", "shipments", "order_corrections")
    corrected = _published(corr.apply_corrections(orders, cors), new_work_dir(spark, "shop_orders"))
    return fact_load.load_lead_time_fact(corrected, ships, new_work_dir(spark, "lead_time_fact"),
                                         f"{root}/lead_time_fact.parquet", as_of=AS_OF, now=LOAD_STAMP)


def correction_impact(spark: SparkSession, root: str) -> DataFrame:
    """Published lead times that the order corrections move, with both versions of each."""
    fields = ["ordered_at", "first_shipped_at", "lead_days"]
    changed = changed_rows(lead_time_fact_load(spark, root), fact_load_after_corrections(spark, root), "order_id", fields)
    return changed.withColumn("shift_days", F.col("new_lead_days") - F.col("old_lead_days"))


def input_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking declared rules; they and the clean rows of both inputs are published as tables."""
    orders, ships = _inputs(spark, root, "shop_orders", "shipments")
    return gate_inputs(orders, ships, new_work_dir(spark, "checked_inputs"))["quarantine"]


def gate_inputs(orders: DataFrame, shipments: DataFrame, root: str) -> dict[str, DataFrame]:
    """Publish ``quarantine``, ``shop_orders`` and ``shipments`` below ``root``; returns them as read back."""
    tables = dict(zip(("quarantine", "shop_orders", "shipments"),
                      q.input_quarantine(orders, shipments, schemas.STATUS_WIDTH, schemas.CARRIER_WIDTH)))
    return {name: _published(table, f"{root}/{name}") for name, table in tables.items()}


def _published(table: DataFrame, root: str) -> DataFrame:
    """``table`` as the newest version at ``root``, read back with its own schema."""
    version = snapshots.publish(table, root)
    return table.sparkSession.read.schema(table.schema).parquet(snapshots.version_path(root, version))


def order_null_violations(spark: SparkSession, root: str) -> DataFrame:
    (orders,) = _inputs(spark, root, "shop_orders")
    return q.null_violations(orders, "order_id", ["customer_id", "ordered_at", "status"])


def width_violations(spark: SparkSession, root: str) -> DataFrame:
    orders, ships = _inputs(spark, root, "shop_orders", "shipments")
    return (q.width_violations(orders, "shop_orders", "order_id", {"status": schemas.STATUS_WIDTH})
            .unionByName(q.width_violations(ships, "shipments", "shipment_id",
                                            {"carrier_code": schemas.CARRIER_WIDTH})))


def orphan_shipments(spark: SparkSession, root: str) -> DataFrame:
    orders, ships = _inputs(spark, root, "shop_orders", "shipments")
    return q.orphans(ships, orders, ["order_id"]).select("shipment_id", "order_id")


def repeated_shipments(spark: SparkSession, root: str) -> DataFrame:
    (ships,) = _inputs(spark, root, "shipments")
    return q.repeated_rows(ships, ["order_id", "shipped_at", "carrier_code"], "shipment_id")


def shipment_report(spark: SparkSession, root: str) -> DataFrame:
    orders, ships = _inputs(spark, root, "shop_orders", "shipments")
    return reports.shipment_report(orders, ships, AS_OF)


def mark_shipped(spark: SparkSession, root: str) -> DataFrame:
    """Paid orders shipped by as_of become shipped; published as a new snapshot."""
    orders, ships = _inputs(spark, root, "shop_orders", "shipments")
    return _published(reports.mark_shipped(orders, ships, AS_OF), new_work_dir(spark, "shop_orders"))


# Reference SQL (DuckDB dialect) stating what the fact queries return, used
# by the tests as an independent check.  Tables are views named as the inputs.
_AS_OF_SQL = "TIMESTAMP '2025-12-01 00:00:00'"
_WINDOW_START_SQL = "TIMESTAMP '2025-11-01 00:00:00'"
_ROUND_SQL = "date_trunc('second', {c} + INTERVAL 500 MILLISECOND)"
_DAYS_SQL = "CAST(date_diff('day', CAST({a} AS DATE), CAST({b} AS DATE)) AS INTEGER)"

_LEAD_TIMES_TEMPLATE = f"""
WITH firsts AS (
  SELECT order_id, min(shipped_at) AS first_shipped_at FROM shipments
  WHERE shipped_at BETWEEN {_WINDOW_START_SQL} AND {_AS_OF_SQL}
  GROUP BY order_id),
o AS (SELECT order_id, {_ROUND_SQL.format(c='ordered_at')} AS ordered_at FROM {{orders}}
      WHERE ordered_at IS NOT NULL)
SELECT f.order_id, o.ordered_at, f.first_shipped_at,
       {_DAYS_SQL.format(a='o.ordered_at', b='f.first_shipped_at')} AS lead_days
FROM firsts f JOIN o ON f.order_id = o.order_id
"""

LEAD_TIMES_SQL = _LEAD_TIMES_TEMPLATE.format(orders="shop_orders")

LEAD_TIMES_FIRST_EVER_SQL = f"""
WITH firsts AS (
  SELECT order_id, min(shipped_at) AS first_shipped_at FROM shipments
  WHERE shipped_at <= {_AS_OF_SQL} GROUP BY order_id
  HAVING max(shipped_at) >= {_WINDOW_START_SQL}),
o AS (SELECT order_id, {_ROUND_SQL.format(c='ordered_at')} AS ordered_at FROM shop_orders
      WHERE ordered_at IS NOT NULL)
SELECT f.order_id, o.ordered_at, f.first_shipped_at,
       {_DAYS_SQL.format(a='o.ordered_at', b='f.first_shipped_at')} AS lead_days
FROM firsts f JOIN o ON f.order_id = o.order_id
"""

SHIPMENTS_IN_WINDOW_SQL = f"""
SELECT shipment_id, order_id, shipped_at, carrier_code FROM shipments
WHERE shipped_at BETWEEN {_WINDOW_START_SQL} AND {_AS_OF_SQL}
"""

FIRST_SHIPMENT_SQL = "SELECT order_id, min(shipped_at) AS first_shipped_at FROM shipments GROUP BY order_id"

NEGATIVE_LEAD_TIMES_SQL = f"SELECT * FROM ({LEAD_TIMES_SQL}) WHERE lead_days < 0"

LEAD_DAYS_HISTOGRAM_SQL = f"SELECT lead_days, count(*) AS orders FROM ({LEAD_TIMES_SQL}) GROUP BY lead_days"

UNSHIPPED_ORDERS_SQL = f"""
SELECT order_id, ordered_at, status FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM shipments s WHERE s.order_id = o.order_id AND s.shipped_at <= {_AS_OF_SQL})
"""

_SAME_SQL = """f.ordered_at IS NOT DISTINCT FROM s.ordered_at
      AND f.first_shipped_at IS NOT DISTINCT FROM s.first_shipped_at
      AND f.lead_days IS NOT DISTINCT FROM s.lead_days"""

FACT_CHANGES_SQL = f"""
WITH s AS ({LEAD_TIMES_SQL})
SELECT coalesce(f.order_id, s.order_id) AS order_id,
  CASE WHEN f.order_id IS NULL THEN 'insert' WHEN s.order_id IS NULL THEN 'retained'
       WHEN {_SAME_SQL} THEN 'unchanged' ELSE 'update' END AS outcome
FROM lead_time_fact f FULL OUTER JOIN s ON f.order_id = s.order_id
"""

_LOAD_TEMPLATE = f"""
WITH s AS ({{source}})
SELECT coalesce(f.order_id, s.order_id) AS order_id,
  CASE WHEN s.order_id IS NULL THEN f.ordered_at ELSE s.ordered_at END AS ordered_at,
  CASE WHEN s.order_id IS NULL THEN f.first_shipped_at ELSE s.first_shipped_at END AS first_shipped_at,
  CASE WHEN s.order_id IS NULL THEN f.lead_days ELSE s.lead_days END AS lead_days,
  CASE WHEN s.order_id IS NULL THEN f.loaded_at
       WHEN f.order_id IS NOT NULL AND {_SAME_SQL} THEN f.loaded_at
       ELSE TIMESTAMP '2025-12-01 06:00:00' END AS loaded_at
FROM lead_time_fact f FULL OUTER JOIN s ON f.order_id = s.order_id
"""

LEAD_TIME_FACT_LOAD_SQL = _LOAD_TEMPLATE.format(source=LEAD_TIMES_SQL)

LEAD_TIME_FACT_LOAD_FIRST_EVER_SQL = _LOAD_TEMPLATE.format(source=LEAD_TIMES_FIRST_EVER_SQL)

FACT_SNAPSHOT_LISTING_SQL = "SELECT 'Carga 1' AS label, * FROM lead_time_fact ORDER BY order_id"

FACT_LEAD_DAY_MISMATCH_SQL = f"""
SELECT order_id, lead_days, {_DAYS_SQL.format(a='ordered_at', b='first_shipped_at')} AS expected_days
FROM lead_time_fact
WHERE lead_days IS DISTINCT FROM {_DAYS_SQL.format(a='ordered_at', b='first_shipped_at')}
"""

_CORRECTED_ORDERS_SQL = """
SELECT o.order_id, o.customer_id,
  CASE WHEN lo.order_id IS NOT NULL THEN lo.ordered_at ELSE o.ordered_at END AS ordered_at,
  CASE WHEN ls.order_id IS NOT NULL THEN ls.status ELSE o.status END AS status,
  o.ordered_at AS old_ordered_at, o.status AS old_status
FROM shop_orders o
LEFT JOIN (SELECT order_id, ordered_at FROM (
    SELECT order_id, ordered_at, row_number() OVER (
      PARTITION BY order_id ORDER BY corrected_at DESC, correction_id DESC) AS rn
    FROM order_corrections WHERE ordered_at IS NOT NULL) WHERE rn = 1) lo ON lo.order_id = o.order_id
LEFT JOIN (SELECT order_id, status FROM (
    SELECT order_id, status, row_number() OVER (
      PARTITION BY order_id ORDER BY corrected_at DESC, correction_id DESC) AS rn
    FROM order_corrections WHERE status IS NOT NULL) WHERE rn = 1) ls ON ls.order_id = o.order_id
"""

APPLY_ORDER_CORRECTIONS_SQL = f"""
SELECT order_id, customer_id, ordered_at, status,
  (ordered_at IS DISTINCT FROM old_ordered_at OR status IS DISTINCT FROM old_status) AS changed
FROM ({_CORRECTED_ORDERS_SQL})
"""

CORRECTION_TIES_SQL = """
SELECT order_id, corrected_at, field, count(DISTINCT v) AS "values" FROM (
  SELECT order_id, corrected_at, 'ordered_at' AS field, CAST(ordered_at AS VARCHAR) AS v
  FROM order_corrections WHERE ordered_at IS NOT NULL
  UNION ALL
  SELECT order_id, corrected_at, 'status' AS field, status AS v
  FROM order_corrections WHERE status IS NOT NULL)
GROUP BY order_id, corrected_at, field HAVING count(DISTINCT v) > 1
"""

LEAD_TIMES_AFTER_CORRECTIONS_SQL = _LEAD_TIMES_TEMPLATE.format(orders=f"({_CORRECTED_ORDERS_SQL})")

FACT_LOAD_AFTER_CORRECTIONS_SQL = _LOAD_TEMPLATE.format(source=LEAD_TIMES_AFTER_CORRECTIONS_SQL)

CORRECTION_IMPACT_SQL = f"""
SELECT coalesce(a.order_id, b.order_id) AS order_id, a.ordered_at AS old_ordered_at, b.ordered_at AS new_ordered_at,
  a.first_shipped_at AS old_first_shipped_at, b.first_shipped_at AS new_first_shipped_at,
  a.lead_days AS old_lead_days, b.lead_days AS new_lead_days, b.lead_days - a.lead_days AS shift_days
FROM ({LEAD_TIME_FACT_LOAD_SQL}) a FULL JOIN ({FACT_LOAD_AFTER_CORRECTIONS_SQL}) b ON a.order_id = b.order_id
WHERE a.order_id IS NULL OR b.order_id IS NULL OR a.ordered_at IS DISTINCT FROM b.ordered_at
  OR a.first_shipped_at IS DISTINCT FROM b.first_shipped_at OR a.lead_days IS DISTINCT FROM b.lead_days
"""

INPUT_QUARANTINE_SQL = """
WITH r AS (
  SELECT 'shop_orders' AS t, order_id AS id, 'null_field' AS reason FROM shop_orders
    WHERE customer_id IS NULL OR ordered_at IS NULL OR status IS NULL
  UNION ALL SELECT 'shop_orders', order_id, 'too_long' FROM shop_orders WHERE length(status) > 20
  UNION ALL SELECT 'shop_orders', order_id, 'duplicate_key' FROM shop_orders GROUP BY order_id HAVING count(*) > 1
  UNION ALL SELECT 'shipments', shipment_id, 'orphan' FROM shipments s
    WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = s.order_id)
  UNION ALL SELECT 'shipments', shipment_id, 'too_long' FROM shipments WHERE length(carrier_code) > 20
  UNION ALL SELECT 'shipments', shipment_id, 'duplicate_key' FROM shipments GROUP BY shipment_id HAVING count(*) > 1)
SELECT t AS table_name, id AS row_id, list_sort(list_distinct(list(reason))) AS reasons FROM r GROUP BY t, id
"""

ORDER_NULL_VIOLATIONS_SQL = """
SELECT order_id, 'customer_id' AS column_name FROM shop_orders WHERE customer_id IS NULL
UNION ALL SELECT order_id, 'ordered_at' FROM shop_orders WHERE ordered_at IS NULL
UNION ALL SELECT order_id, 'status' FROM shop_orders WHERE status IS NULL
"""

WIDTH_VIOLATIONS_SQL = """
SELECT 'shop_orders' AS table_name, order_id AS row_id, 'status' AS column_name,
       CAST(length(status) AS INTEGER) AS length FROM shop_orders WHERE length(status) > 20
UNION ALL
SELECT 'shipments', shipment_id, 'carrier_code', CAST(length(carrier_code) AS INTEGER)
FROM shipments WHERE length(carrier_code) > 20
"""

ORPHAN_SHIPMENTS_SQL = """
SELECT shipment_id, order_id FROM shipments s
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = s.order_id)
"""

REPEATED_SHIPMENTS_SQL = """
SELECT order_id, shipped_at, carrier_code, count(*) AS copies, list_sort(list(shipment_id)) AS shipment_ids
FROM shipments GROUP BY order_id, shipped_at, carrier_code HAVING count(*) > 1
"""

SHIPMENT_REPORT_SQL = f"""
SELECT o.customer_id, o.order_id, o.ordered_at, o.status, s.shipment_id, s.shipped_at, s.carrier_code
FROM shop_orders o JOIN shipments s ON s.order_id = o.order_id
WHERE o.ordered_at BETWEEN TIMESTAMP '2025-11-24 00:00:00' AND {_AS_OF_SQL}
ORDER BY o.customer_id ASC NULLS FIRST, o.ordered_at DESC
"""

MARK_SHIPPED_SQL = f"""
WITH f AS (SELECT order_id, min(shipped_at) AS m FROM shipments WHERE shipped_at <= {_AS_OF_SQL} GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.ordered_at,
  CASE WHEN o.status = 'Pago' AND f.m IS NOT NULL THEN 'Expedido' ELSE o.status END AS status,
  CASE WHEN o.status = 'Pago' AND f.m IS NOT NULL THEN f.m END AS shipped_at
FROM shop_orders o LEFT JOIN f ON f.order_id = o.order_id
"""

LEAD_TIME_BY_CARRIER_SQL = f"""
WITH w AS (
  SELECT order_id, shipped_at,
         coalesce(nullif(upper(trim(carrier_code, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), ''),
                  'UNKNOWN') AS carrier
  FROM shipments WHERE shipped_at BETWEEN {_WINDOW_START_SQL} AND {_AS_OF_SQL}),
f AS (SELECT order_id, min(shipped_at) AS first_shipped_at FROM w GROUP BY order_id),
fc AS (SELECT f.order_id, f.first_shipped_at, min(w.carrier) AS carrier
       FROM f JOIN w ON w.order_id = f.order_id AND w.shipped_at = f.first_shipped_at GROUP BY 1, 2),
o AS (SELECT order_id, {_ROUND_SQL.format(c='ordered_at')} AS ordered_at FROM shop_orders WHERE ordered_at IS NOT NULL),
lt AS (SELECT fc.carrier, {_DAYS_SQL.format(a='o.ordered_at', b='fc.first_shipped_at')} AS lead_days
       FROM fc JOIN o ON o.order_id = fc.order_id)
SELECT carrier, count(*) AS orders, avg(lead_days) AS avg_lead_days, max(lead_days) AS max_lead_days,
       count(*) FILTER (WHERE lead_days < 0) AS negative_orders
FROM lt GROUP BY carrier
"""
