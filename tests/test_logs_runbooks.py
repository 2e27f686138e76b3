"""Masking, log lookups and runbook passages on small made-up rows."""

from datetime import datetime

from orderflow import schemas
from orderflow.functions.pii import CPF_PATTERN
from orderflow.operators import logs as lg
from orderflow.operators import runbooks as rb
from orderflow.plans import fact_queries as fq
from orderflow.session import configure
from orderflow.sources import snapshots
from orderflow.sources.tables import read_named
from orderflow.streaming.fact_stream import run_fact_stream

# Made-up log messages; the digit strings are invented, not real taxpayer numbers.
MESSAGES = [
    ("cpf 12345678901 ok", "cpf [CPF] ok"),
    ("dotted 123.456.789-01.", "dotted [CPF]."),
    ("two 12345678901,98765432100", "two [CPF],[CPF]"),
    ("long 1234567890123 stays", "long 1234567890123 stays"),
    ("glued x12345678901 and 12345678901_", "glued x12345678901 and 12345678901_"),
    ("twelve 123456789012", "twelve 123456789012"),
    ("ação 12345678901ç", "ação 12345678901ç"),
]


def test_mask_pii(spark):
    configure(spark)
    t = datetime(2025, 2, 15, 4, 55)
    rows = [(t, "order-worker", "h1", "INFO", m, "Rua A, 1" if i % 2 else None) for i, (m, _) in enumerate(MESSAGES)]
    df = spark.createDataFrame(rows, schemas.SERVICE_LOGS)
    got = lg.mask_pii(df).collect()
    assert [r["message"] for r in got] == [m for _, m in MESSAGES]
    assert [r["customer_address"] for r in got] == [("[REDACTED]" if i % 2 else None) for i in range(len(MESSAGES))]
    assert lg.mask_pii(df).where(lg.F.col("message").rlike(CPF_PATTERN)).count() == 0
    assert lg.recent_logs(df, "order-worker", 10, datetime(2025, 2, 15, 5)).count() == len(MESSAGES)
    assert lg.recent_logs(df, "order-worker", 4, datetime(2025, 2, 15, 5)).count() == 0


def test_passages_and_search(spark):
    body = "Linha um\r\n\n  IMPRESSÃO travada  \nimpressão\n\t\n"
    df = spark.createDataFrame([(1, "t", "pt", datetime(2025, 1, 1), body, [])], schemas.RUNBOOKS)
    got = [(r["line_no"], r["text"]) for r in rb.passages(df).orderBy("line_no").collect()]
    assert got == [(1, "Linha um"), (3, "IMPRESSÃO travada"), (4, "impressão")]
    hit = rb.search(df, "IMPRESSÃO").collect()
    assert [(r["doc_id"], r["position"]) for r in hit] == [(1, body.lower().index("impressão") + 1)]
    assert rb.search(df, "impressao").count() == 0


def test_latest_revision_tie_breaks_on_doc_id(spark):
    t = datetime(2025, 1, 1)
    df = spark.createDataFrame([(1, "A", "pt", t, "x", []), (2, "A", "pt", t, "y", ["k"]),
                                (3, "a", "pt", t, "z", None)], schemas.RUNBOOKS)
    got = {r["title"]: r["doc_id"] for r in rb.latest_revisions(df).collect()}
    assert got == {"A": 2, "a": 3}


def test_search_lowers_character_by_character(spark):
    rows = [(1, "a", "İİ ΟΔΟΣ aberta"), (2, "b", "οδοσ"), (3, "c", "fila")]
    df = spark.createDataFrame(rows, "doc_id long, title string, body string")
    assert {r["doc_id"]: r["position"] for r in rb.search(df, "Οδος".replace("ς", "Σ")).collect()} == {1: 4, 2: 1}
    assert rb.search(df, "ABERTA").first()["position"] == 9


def test_masked_export_replaces_the_earlier_one_when_complete(spark, sf001, tmp_path):
    logs, root = read_named(spark, sf001, "service_logs"), str(tmp_path / "masked")
    first = sorted(map(repr, lg.export_masked(logs, root).collect()))
    again = lg.export_masked(logs, root)
    assert sorted(map(repr, again.collect())) == first == sorted(map(repr, lg.mask_pii(logs).select(*lg.LOG_COLUMNS).collect()))
    assert snapshots.complete_versions(spark, root) == [1, 2]


def test_clean_inputs_are_passed_on_unchanged(spark, sf001, tmp_path):
    orders, ships = read_named(spark, sf001, "shop_orders"), read_named(spark, sf001, "shipments")
    tables = fq.gate_inputs(orders, ships, str(tmp_path / "checked"))
    bad = {(r["table_name"], r["row_id"]) for r in tables["quarantine"].collect()}
    assert bad
    for name, table, key in (("shop_orders", orders, "order_id"), ("shipments", ships, "shipment_id")):
        want = sorted(repr(r) for r in table.collect() if (name, r[key]) not in bad)
        assert sorted(map(repr, tables[name].collect())) == want


def test_fact_stream_finds_shipments_that_an_earlier_run_received(spark, tmp_path):
    orders = spark.createDataFrame([(n, 1, datetime(2025, 5, n), "Pago") for n in (1, 2, 3)], schemas.SHOP_ORDERS)
    feed, paths = str(tmp_path / "feed"), [str(tmp_path / name) for name in ("fact", "none", "received", "checkpoint")]
    spark.createDataFrame([], schemas.LEAD_TIME_FACT).write.parquet(paths[1])

    def run(shipments, as_of):
        spark.createDataFrame(shipments, schemas.SHIPMENTS).coalesce(1).write.mode("append").parquet(feed)
        fact = run_fact_stream(spark, feed, orders, *paths, as_of)
        return {r["order_id"] for r in fact.collect()}

    assert run([(1, 1, datetime(2025, 5, 20), "A"), (2, 2, datetime(2025, 5, 9), "A")], datetime(2025, 5, 10)) == {2}
    assert run([(3, 3, datetime(2025, 5, 21), "A")], datetime(2025, 5, 25)) == {1, 2, 3}
