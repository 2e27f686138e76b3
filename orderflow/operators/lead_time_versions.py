"""Lead times for every reference time at once.

As the reference time moves on, an order's first shipment within the window
changes: a shipment becomes the first when the one before it leaves the window,
and stays it until it leaves the window itself.  So each ship time of an order
gives one period, which depends on the ship time before it alone.  Ship times
are kept in slots as long as the window: the time before lies in the same slot,
or is the last of the slot before, so an order with very many shipments is
split over tasks, too.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.temporal import calendar_days, round_to_second
from orderflow.operators.lead_time import WINDOW_DAYS, lead_times


def slot_of(shipped_at: Column, days: int = WINDOW_DAYS) -> Column:
    """Number of the slot of ``days`` days that holds a ship time."""
    return F.floor(F.datediff(F.to_date(shipped_at), F.lit("1970-01-01")) / days).cast("int")


def ship_times(shipments: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """The distinct ship times of each order with their slot."""
    return shipments.where("order_id is not null and shipped_at is not null").select("order_id", "shipped_at", slot_of(F.col("shipped_at"), days).alias("slot")).distinct()


def lead_time_versions(orders: DataFrame, times: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Every lead time with the first and last reference time for which it holds.

    ``times`` is the result of :func:`ship_times`, repeated rows allowed.  For any
    reference time, the rows whose period holds it are the lead times of that time.
    """
    times = times.distinct()
    before = F.lag("shipped_at").over(Window.partitionBy("order_id", "slot").orderBy("shipped_at"))
    last = times.groupBy("order_id", (F.col("slot") + 1).alias("slot")).agg(F.max("shipped_at").alias("_last"))
    length = F.make_dt_interval(F.lit(days))
    periods = (times.withColumn("_before", before).join(last, ["order_id", "slot"], "left")
               .withColumn("valid_from", F.greatest("shipped_at", F.coalesce("_before", "_last") + length + F.expr("INTERVAL '0.000001' SECOND")))
               .select("order_id", F.col("shipped_at").alias("first_shipped_at"), "valid_from", (F.col("shipped_at") + length).alias("valid_to")))
    ordered = orders.where("ordered_at is not null").select("order_id", round_to_second(F.col("ordered_at")).alias("ordered_at"))
    return periods.join(ordered, "order_id").select("order_id", "ordered_at", "first_shipped_at", calendar_days(F.col("ordered_at"), F.col("first_shipped_at")).alias("lead_days"), "valid_from", "valid_to")


def lead_times_at(orders: DataFrame, times: DataFrame, as_of: datetime, days: int = WINDOW_DAYS) -> DataFrame:
    """The lead times of one reference time; reads only the slots that its window touches."""
    low, high = ((day - datetime(1970, 1, 1)).days // days for day in (as_of - timedelta(days=days), as_of))
    return lead_times(orders, times.where(F.col("slot").between(low, high)), as_of, days)
