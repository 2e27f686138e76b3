"""Declared schemas of every table the jobs read or write.

Nothing is inferred: readers pass these to ``spark.read.schema``.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

_TYPES = {"BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(),
          "TIMESTAMP_NTZ": TimestampNTZType(), "ARRAY<STRING>": ArrayType(StringType())}


def _schema(columns: str) -> StructType:
    """Build a StructType from ``"name TYPE, ..."`` without needing a session."""
    fields = []
    for col in columns.split(", "):
        name, type_name = col.split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

SHOP_ORDERS = _schema(
    "order_id BIGINT, customer_id BIGINT, ordered_at TIMESTAMP_NTZ, status STRING")
SHIPMENTS = _schema(
    "shipment_id BIGINT, order_id BIGINT, shipped_at TIMESTAMP_NTZ, carrier_code STRING")
ORDER_CORRECTIONS = _schema(
    "correction_id BIGINT, order_id BIGINT, ordered_at TIMESTAMP_NTZ, status STRING, "
    "corrected_at TIMESTAMP_NTZ")
LEAD_TIME_FACT = _schema(
    "order_id BIGINT, ordered_at TIMESTAMP_NTZ, first_shipped_at TIMESTAMP_NTZ, lead_days INT, "
    "loaded_at TIMESTAMP_NTZ")
MESSAGE_LINES = _schema(
    "source_file STRING, line_no INT, arrived_at TIMESTAMP_NTZ, line STRING")
ORDER_EVENTS = _schema(
    "event_id BIGINT, message_id STRING, order_id BIGINT, event_type STRING, "
    "occurred_at TIMESTAMP_NTZ, raw_message STRING, received_at TIMESTAMP_NTZ")
FAILED_LINES = _schema("failed_id BIGINT, failed_at TIMESTAMP_NTZ, line STRING")
SERVICE_LOGS = _schema(
    "logged_at TIMESTAMP_NTZ, service STRING, host STRING, level STRING, message STRING, "
    "customer_address STRING")
RUNBOOKS = _schema(
    "doc_id BIGINT, title STRING, lang STRING, updated_at TIMESTAMP_NTZ, body STRING, "
    "tags ARRAY<STRING>")
DEAD_LETTERS = _schema(
    "source_file STRING, line_no INT, raw_message STRING, reason STRING")

TABLES = {
    "shop_orders": SHOP_ORDERS,
    "shipments": SHIPMENTS,
    "order_corrections": ORDER_CORRECTIONS,
    "lead_time_fact": LEAD_TIME_FACT,
    "message_lines": MESSAGE_LINES,
    "order_events": ORDER_EVENTS,
    "failed_lines": FAILED_LINES,
    "service_logs": SERVICE_LOGS,
    "runbooks": RUNBOOKS,
}

# Declared widths of bounded text columns (characters).
STATUS_WIDTH = 20
CARRIER_WIDTH = 20
EVENT_TEXT_WIDTH = 50
