"""Grounded answers against a plain-Python version of the same scoring on made-up runbooks."""

import math
from collections import defaultdict
from datetime import datetime, timedelta

import regex
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from orderflow import schemas
from orderflow.operators import answers as an
from orderflow.session import configure

WS = " \t\n\r\x0b\x0c"
D = datetime(2025, 1, 1)

# Made-up runbooks: a revised title, blank and repeated lines, CRLF line ends.
RUNBOOKS = [
    (1, "Impressora travada", "pt", D, "Desligar a impressora\nLimpar o cabeçote", ["impressora"]),
    (2, "Impressora travada", "pt", D + timedelta(days=1),
     "Desligar a impressora\r\n\r\nLimpar o cabeçote\nReiniciar a fila de impressão\nLimpar o cabeçote", []),
    (3, "Worker parado", "pt", D, "Verificar o worker\nReiniciar o worker\n  \nAbrir chamado", None),
    (4, "Deadlock no banco", "pt", D, "Erro SQL 1205: repetir o lote\nVerificar bloqueios no banco", ["sql"]),
]

# Made-up questions, one with a NULL key part and one no runbook covers.
QUESTIONS = [
    ("print-queue", D, "impressora travada cabeçote"),
    ("order-worker", D, "worker parado reiniciar"),
    (None, D, "deadlock erro banco"),
    ("notify", D, "xyz"),
]


def _terms(text):
    return set(regex.findall(r"[\p{L}\p{N}]+", text.lower()))


def _expected():
    latest = {}
    for doc in RUNBOOKS:
        if doc[1] not in latest or (doc[3], doc[0]) > (latest[doc[1]][3], latest[doc[1]][0]):
            latest[doc[1]] = doc
    steps = []
    for doc in latest.values():
        for i, line in enumerate(doc[4].split("\n")):
            text = line.removesuffix("\r").strip(WS)
            if text:
                steps.append((doc, i + 1, text, _terms(text)))
    df = defaultdict(int)
    for *_, t in steps:
        for w in t:
            df[w] += 1
    weight = {w: math.log(1 + len(steps) / n) for w, n in df.items()}
    out = {}
    for service, ts, question in QUESTIONS:
        qt = _terms(question)
        scored = [(sum(weight[w] for w in qt & t), doc, line_no, text) for doc, line_no, text, t in steps if qt & t]
        if not scored:
            out[(service, ts)] = (None, None, an.NO_ANSWER)
            continue
        per_doc = defaultdict(float)
        docs = {}
        for s, doc, *_ in scored:
            per_doc[doc[0]] += s
            docs[doc[0]] = doc
        best = max(per_doc, key=lambda d: (per_doc[d], docs[d][3], d))
        mine = sorted([x for x in scored if x[1][0] == best], key=lambda x: (-x[0], x[2]))[:an.STEPS]
        mine.sort(key=lambda x: x[2])
        out[(service, ts)] = (best, [x[2] for x in mine], "\n".join(f"[{x[2]}] {x[3]}" for x in mine))
    return out


def test_answers_match_brute_force(spark):
    configure(spark)
    schema = StructType([StructField("service", StringType()), StructField("window_start", TimestampNTZType()),
                         StructField("question", StringType())])
    got = an.grounded_answers(spark.createDataFrame(QUESTIONS, schema),
                              spark.createDataFrame(RUNBOOKS, schemas.RUNBOOKS), ["service", "window_start"])
    assert got.columns == ["service", "window_start", "question", "doc_id", "title", "score", "cited_lines", "answer"]
    rows = {(r["service"], r["window_start"]): (r["doc_id"], r["cited_lines"], r["answer"]) for r in got.collect()}
    want = _expected()
    assert rows == want
    assert rows[("print-queue", D)][0] == 2
    assert rows[("notify", D)] == (None, None, an.NO_ANSWER)
