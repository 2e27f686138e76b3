"""Small batches are cheap: few Spark jobs each, and few tasks to list a table of many folders."""

import datetime as dt
import json

from orderflow import schemas
from orderflow.plans.ingest import ingest_batch
from orderflow.session import configure

DAY = dt.datetime(2025, 3, 1)


def feed_lines(spark, ids):
    """Messages made up for the test, and one line that is no message."""
    texts = [json.dumps({"messageId": i, "orderId": 1, "eventType": "paid", "occurredAt": "2025-03-01T00:00:00Z"}) for i in ids]
    return spark.createDataFrame([("f", n, DAY, text) for n, text in enumerate([*texts, "{"])], schemas.MESSAGE_LINES)


def jobs_of(spark, group, action):
    spark.sparkContext.setJobGroup(group, group)
    try:
        result = action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return result, spark.sparkContext.statusTracker().getJobIdsForGroup(group)


def test_many_folders_are_listed_in_few_tasks(spark, tmp_path):
    configure(spark).range(150).selectExpr("id", "id as part").coalesce(1).write.partitionBy("part").parquet(f"{tmp_path}/t")
    _, jobs = jobs_of(spark, "listing", lambda: spark.read.schema("id long").option("recursiveFileLookup", "true").parquet(f"{tmp_path}/t").inputFiles())
    tracker = spark.sparkContext.statusTracker()
    tasks = [tracker.getStageInfo(stage).numTasks for job in jobs for stage in tracker.getJobInfo(job).stageIds]
    assert tasks and max(tasks) <= 4 * spark.sparkContext.defaultParallelism
