"""Reading JSON Lines files, creating tables and filling defaults."""


from datetime import datetime

from pyspark.sql import functions as F

from orderflow import schemas
from orderflow.operators.merge import with_defaults
from orderflow.sources import snapshots


def write_files(folder):
    folder.mkdir()
    # Made-up feed files: a normal file, one with CRLF and a blank line, one without a final newline.
    (folder / "a.jsonl").write_text('{"messageId":"m-1"}\n{"messageId":"m-2"}\n')
    (folder / "b.jsonl").write_text('{"x":1}\r\n\r\n  {"y":2}\t\r\n')
    (folder / "c.jsonl").write_text('{"z":3}')
    (folder / "d.jsonl").write_text("")


def test_init_table_and_defaults(spark, tmp_path):
    root = str(tmp_path / "t")
    assert snapshots.init_table(spark, root, schemas.LEAD_TIME_FACT) == 1
    assert snapshots.init_table(spark, root, schemas.LEAD_TIME_FACT) is None
    assert snapshots.init_table(spark, root, schemas.LEAD_TIME_FACT, replace=True) == 2
    assert snapshots.read_latest(spark, root, schemas.LEAD_TIME_FACT).count() == 0
    df = spark.createDataFrame([(1, None)], "event_id BIGINT, occurred_at TIMESTAMP_NTZ")
    now = F.lit(datetime(2026, 1, 1)).cast("timestamp_ntz")
    row = with_defaults(df, {"occurred_at": now, "received_at": now}).first()
    assert row["occurred_at"] is None and row["received_at"] == datetime(2026, 1, 1)


def test_publish_many_writes_each_version_complete(spark, tmp_path):
    root = str(tmp_path / "table")
    snapshots.publish(spark.createDataFrame([(1, "a")], "k long, x string"), root, 5)
    rows = spark.createDataFrame([(1, "b", 10), (2, "c", 10), (1, "d", 12)], "k long, x string, ver int")
    snapshots.publish_many(rows, root, "ver", [10, 11, 12])
    assert snapshots.complete_versions(spark, root) == [5, 10, 11, 12]
    schema = "k long, x string"

    def version(v):
        return sorted(tuple(r) for r in spark.read.schema(schema).parquet(snapshots.version_path(root, v)).collect())

    assert version(5) == [(1, "a")]
    assert version(10) == [(1, "b"), (2, "c")]
    assert version(11) == []
    assert version(12) == [(1, "d")]
    assert sorted(tuple(r) for r in snapshots.read_latest(spark, root, rows.drop("ver").schema).collect()) == [(1, "d")]


def test_intermediate_tables_are_compressed_with_zstd(spark, tmp_path):
    from orderflow.session import written

    rows = written(spark.range(5), str(tmp_path / "t"))
    assert rows.count() == 5 and all(name.endswith(".zstd.parquet") for name in rows.inputFiles())
