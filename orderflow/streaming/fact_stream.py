"""Keep the lead-time fact current as shipment files arrive as a stream.

Each micro-batch appends its shipments to a shipment table (a folder per run
and batch, so a replay rewrites the same rows), recomputes the lead times of
only the orders the batch touched, over every shipment received so far, and
upserts them into the fact as a new complete snapshot.  A run's first batch
recomputes all orders: shipments that an earlier run received may only lie in
this run's window.  A run's snapshots follow the newest one from before it, one slot per batch, so
a replayed batch whose snapshot completed is skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderflow import schemas
from orderflow.functions.temporal import utc_now
from orderflow.operators.lead_time import lead_times
from orderflow.plans.fact_load import ATTEMPTS_PER_SLOT, check_unique, fact_after_load, next_attempt
from orderflow.session import scratch_dir, written
from orderflow.sources import snapshots
from orderflow.streaming.runs import stream_run


def start_fact_stream(spark: SparkSession, shipments_dir: str, orders: DataFrame, fact_root: str,
                      initial_fact: str | None, shipments_root: str, checkpoint: str, as_of: datetime,
                      max_files_per_trigger: int | None = None,
                      clock: Callable[[], datetime] = utc_now) -> StreamingQuery:
    reader = spark.readStream.schema(schemas.SHIPMENTS).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(shipments_dir)

    run = stream_run(spark, checkpoint, lambda: max(snapshots.all_versions(spark, fact_root), default=0) // ATTEMPTS_PER_SLOT + 1)
    caught_up = False

    def process(batch: DataFrame, batch_id: int) -> None:
        nonlocal caught_up
        s = batch.sparkSession
        attempt = next_attempt(s, fact_root, run.offset + batch_id)
        if attempt is None:
            return
        received_now = f"{shipments_root}/batch={run.label(batch_id)}"
        batch.write.mode("overwrite").parquet(received_now)
        received = s.read.schema(schemas.SHIPMENTS).option("recursiveFileLookup", "true").parquet(shipments_root)
        touched = s.read.schema(schemas.SHIPMENTS).parquet(received_now).select("order_id").distinct()
        some = (lambda df: df.join(touched, "order_id", "left_semi")) if caught_up else (lambda df: df)
        with scratch_dir(s, "lead_times") as scratch:
            source = written(lead_times(some(orders), some(received), as_of), scratch)
            check_unique(source, ["order_id"])
            current = snapshots.read_latest(s, fact_root, schemas.LEAD_TIME_FACT, initial_fact)
            snapshots.publish(fact_after_load(current, source, clock(), source.count()), fact_root, attempt)
        caught_up = True

    return (stream.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def run_fact_stream(spark: SparkSession, *args, **kwargs) -> DataFrame:
    """Run the fact stream until drained and return the newest fact snapshot."""
    q = start_fact_stream(spark, *args, **kwargs)
    q.awaitTermination()
    fact_root, initial = args[2], args[3]
    return snapshots.read_latest(spark, fact_root, schemas.LEAD_TIME_FACT, initial)
