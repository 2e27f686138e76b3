"""A fact stream that is started anew goes on from the fact that earlier runs published."""

from datetime import datetime

from orderflow import schemas
from orderflow.streaming.fact_stream import run_fact_stream


def test_second_fact_run_keeps_the_first_ones_orders(spark, tmp_path):
    day = datetime(2025, 3, 1)
    orders = spark.createDataFrame([(k, 5, day, "Pago") for k in (1, 2)], schemas.SHOP_ORDERS)
    for run in (1, 2):
        spark.createDataFrame([(run, run, datetime(2025, 3, 1 + run), None)], schemas.SHIPMENTS).write.parquet(f"{tmp_path}/landing-{run}")
        for _ in range(2):  # a restart from the same checkpoint adds nothing
            fact = run_fact_stream(spark, f"{tmp_path}/landing-{run}", orders, f"{tmp_path}/fact", None if run > 1 else _empty_fact(spark, tmp_path),
                                   f"{tmp_path}/shipments", f"{tmp_path}/checkpoint-{run}", datetime(2025, 3, 20))
            assert sorted((r["order_id"], r["lead_days"]) for r in fact.collect()) == [(k, k) for k in range(1, run + 1)]


def _empty_fact(spark, folder):
    spark.createDataFrame([], schemas.LEAD_TIME_FACT).write.mode("ignore").parquet(f"{folder}/initial")
    return f"{folder}/initial"
