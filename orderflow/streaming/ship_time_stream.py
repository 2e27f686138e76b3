"""Keep the ship times of all orders as shipment files arrive as a stream.

Each micro-batch only appends the distinct ship times that it brings, in folders
by slot (see :mod:`orderflow.operators.lead_time_versions`).  It reads nothing
that arrived earlier, and a replayed batch writes the same folder again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow import schemas
from orderflow.operators.lead_time import WINDOW_DAYS
from orderflow.operators.lead_time_versions import ship_times
from orderflow.streaming.runs import stream_run


def run_ship_time_stream(spark: SparkSession, shipments_dir: str, times_root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, days: int = WINDOW_DAYS) -> DataFrame:
    """Take in all shipment files that have arrived; returns the table of ship times."""
    run = stream_run(spark, checkpoint)
    reader = spark.readStream.schema(schemas.SHIPMENTS).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        ship_times(batch, days).write.mode("overwrite").partitionBy("slot").parquet(f"{times_root}/batch={run.label(batch_id)}")

    (reader.parquet(shipments_dir).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return read_ship_times(spark, times_root)


def read_ship_times(spark: SparkSession, times_root: str) -> DataFrame:
    return spark.read.schema("order_id long, shipped_at timestamp_ntz, slot int, batch string").parquet(times_root).drop("batch")
