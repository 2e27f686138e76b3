"""Operations reports and bulk updates over orders and shipments."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.temporal import ntz
from orderflow.operators.merge import update_where


def shipment_report(orders: DataFrame, shipments: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Orders placed in the ``days`` up to ``as_of`` with every shipment of theirs.

    Sorted by customer (NULLs first), newest order first.  The order-time
    filter is pushed into the orders scan; the join shuffles on order_id.
    """
    o = orders.where(F.col("ordered_at").between(ntz(as_of - timedelta(days=days)), ntz(as_of)))
    return (o.join(shipments, "order_id", "inner")
             .select("customer_id", "order_id", "ordered_at", "status", "shipment_id", "shipped_at", "carrier_code")
             .orderBy(F.col("customer_id").asc_nulls_first(), F.col("ordered_at").desc()))


def mark_shipped(orders: DataFrame, shipments: DataFrame, as_of: datetime,
                 from_status: str = "Pago", to_status: str = "Expedido") -> DataFrame:
    """Orders in ``from_status`` that shipped by ``as_of`` move to ``to_status``.

    They also get ``shipped_at``, the earliest shipment up to ``as_of``;
    every other order keeps its values with a NULL ``shipped_at``.
    """
    firsts = (shipments.where(F.col("shipped_at") <= ntz(as_of))
                       .groupBy("order_id").agg(F.min("shipped_at").alias("_first")))
    j = orders.join(firsts, "order_id", "left")
    hit = (F.col("status") == F.lit(from_status)) & F.col("_first").isNotNull()
    return (update_where(j, hit, {"status": F.lit(to_status), "shipped_at": F.col("_first")})
            .select("order_id", "customer_id", "ordered_at", "status", "shipped_at"))
