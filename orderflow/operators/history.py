"""What events say about orders: their status history and their shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.messages import valid_messages, with_parsed_message


def status_changes(events: DataFrame) -> DataFrame:
    """Events whose payload reports a new status: order_id, message_id, valid_from, from_status, status.

    Such a payload has ``field`` "status" and a text ``to``; ``from`` may be missing.
    """
    own = events.select("raw_message", *[F.col(c).alias(f"own_{c}") for c in ("order_id", "message_id", "occurred_at")])
    valid = valid_messages(with_parsed_message(own, line_col="raw_message"))
    member = lambda name: F.try_variant_get(F.try_parse_json("raw_message"), f"$.payload.{name}", "variant")
    text = lambda name: F.when(F.schema_of_variant(member(name)) == "STRING", F.try_variant_get(member(name), "$", "string"))
    changes = valid.select(F.col("own_order_id").alias("order_id"), F.col("own_message_id").alias("message_id"), F.col("own_occurred_at").alias("valid_from"),
                           text("field").alias("field"), text("from").alias("from_status"), text("to").alias("status"))
    return changes.where("field = 'status' and status is not null").drop("field")


def status_history(changes: DataFrame) -> DataFrame:
    """Each status with the time it held, and whether a change before it went missing.

    Neighbours are found within an order's day.  The ends of each day are then
    linked by one row per order and day, so an order with very many changes
    never has to fit into one task.
    """
    days = changes.withColumn("day", F.to_date("valid_from"))
    in_day = Window.partitionBy("order_id", "day").orderBy("valid_from", "message_id")
    near = days.select("*", F.lag("status").over(in_day).alias("before"), F.lead("valid_from").over(in_day).alias("after"))
    ends = days.groupBy("order_id", "day").agg(F.max_by("status", F.struct("valid_from", "message_id")).alias("last_status"), F.min("valid_from").alias("first_time"))
    by_day = Window.partitionBy("order_id").orderBy("day")
    links = ends.select("order_id", "day", F.lag("last_status").over(by_day).alias("day_before"), F.lead("first_time").over(by_day).alias("day_after"))
    previous = F.coalesce("before", "day_before")
    return near.join(links, ["order_id", "day"]).select(
        "order_id", "message_id", "from_status", "status", "valid_from", F.coalesce("after", "day_after").alias("valid_to"),
        (previous.isNotNull() & ~previous.eqNullSafe(F.col("from_status"))).alias("broken"))


def reconcile_shipments(events: DataFrame, shipments: DataFrame) -> DataFrame:
    """Shipped events against shipments, order by order; ``outcome`` tells which side knows the order.

    Extract lines that repeat an order's time and carrier count once.
    """
    told = (events.where((F.lower("event_type") == "order_shipped") & F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("shipped_events"), F.min("occurred_at").alias("first_event_at")))
    sent = (shipments.where("order_id is not null").select("order_id", "shipped_at", "carrier_code").distinct().groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("shipments"), F.min("shipped_at").alias("first_shipped_at")))
    outcome = F.when(F.col("shipments").isNull(), "event_only").when(F.col("shipped_events").isNull(), "shipment_only").otherwise("both")
    return told.join(sent, "order_id", "full_outer").select(
        "order_id", outcome.alias("outcome"), F.coalesce("shipped_events", F.lit(0)).alias("shipped_events"), F.coalesce("shipments", F.lit(0)).alias("shipments"),
        "first_event_at", "first_shipped_at")
