"""Alert triage against a plain-Python version of the same rules on made-up logs."""

import math
from collections import defaultdict
from datetime import datetime, timedelta

import regex

from orderflow import schemas
from orderflow.functions.pii import CPF_PATTERN
from orderflow.operators import triage as tr
from orderflow.session import configure

WS = " \t\n\r\x0b\x0c"
BASE = datetime(2025, 3, 1, 0, 0)


def _logs():
    """Made-up log rows: quiet windows, bursts of several sizes and odd rows."""
    rows = []

    def add(minutes, service, host, level, message):
        rows.append((BASE + timedelta(minutes=minutes), service, host, level, message, None))

    # print-queue: twenty quiet windows, then a large burst on three hosts.
    for i in range(20):
        add(10 * i + 1, "print-queue", "p1", "INFO", f"fila com {i} fotos")
    for i in range(12):
        add(300 + i // 2, "print-queue", f"p{i % 3}", "ERROR" if i % 2 else " error ",
            f"Impressora {i} travada: erro 503 no cabeçote")
    # label-printer: one error per window, then a small burst (medium).
    for i in range(10):
        add(10 * i + 2, "label-printer", "l1", "ERROR", "etiqueta rasgada")
    for i in range(4):
        add(400 + i, "label-printer", None if i == 0 else "l2", "Error", "label jam at 12:30")
    # stock-sync: twenty windows with one error, then a burst of eight (high).
    for i in range(20):
        add(10 * i + 3, "stock-sync", "s1", "ERROR", "estoque negativo item 7")
    for i in range(8):
        add(500 + i, "stock-sync", "s1", "ERROR", "deadlock erro SQL 1205")
    # payment-gw: a burst whose words match no runbook; the CPF is made up.
    for i in range(2):
        add(10 * i + 4, "payment-gw", "g1", "INFO", "ok")
    for i in range(5):
        add(600 + i, "payment-gw", "g1", "ERROR", "recusado cliente 123.456.789-01")
    # A service-less burst after quiet windows, a row without a time and an exact repeat.
    for i in range(10):
        add(10 * i + 5, None, "x", "DEBUG", "tick")
    for i in range(4):
        add(700 + i, None, "x", "ERROR", "sem serviço erro 1")
    for i in range(3):
        add(800 + i, "gateway", "g2", "ERROR", "SQL 1205")
    rows.append((None, "print-queue", "p1", "ERROR", "no time", None))
    rows.append(rows[0])
    return rows


def _runbooks():
    d = datetime(2025, 1, 1)
    return [
        (1, "Impressora travada", "pt", d, "Passo 1", ["impressora", "fila"]),
        (2, "Impressora travada", "pt", d + timedelta(days=3), "Passo 1\nPasso 2", ["impressora", "fila"]),
        (3, "Stock sync deadlock", "en", d, "Step 1", ["stock", "deadlock"]),
        (4, "Label printer jams", "en", d, "Step 1", None),
        (5, "Servidor lento", "pt", d, "Passo", []),
        (6, "SQL 1205", "pt", d, "Passo", None),
    ]


def _terms(text):
    return set(regex.findall(r"[\p{L}\p{N}]+", text.lower()))


def _signature(message):
    s = regex.sub(CPF_PATTERN, "[CPF]", message).lower()
    s = regex.sub(r"[ \t\n\x0b\f\r]+", " ", s).strip(WS)
    return " ".join(w if regex.fullmatch(r"[0-9]{3,5}", w) else regex.sub(r"[0-9]+", "#", w) for w in s.split(" "))


def _expected(logs, docs):
    stats = defaultdict(lambda: {"errors": 0, "hosts": set(), "sigs": defaultdict(int)})
    for ts, service, host, level, message, _ in logs:
        if ts is None:
            continue
        start = ts.replace(minute=ts.minute - ts.minute % 10, second=0, microsecond=0)
        st = stats[(service, start)]
        if level.strip(WS).upper() == "ERROR":
            st["errors"] += 1
            st["sigs"][_signature(message)] += 1
            if host is not None:
                st["hosts"].add(host)
    usual = defaultdict(lambda: [0, 0])
    for (service, _), st in stats.items():
        usual[service][0] += st["errors"]
        usual[service][1] += st["errors"] > 0
    latest = {}
    for doc in docs:
        if doc[1] not in latest or (doc[3], doc[0]) > (latest[doc[1]][3], latest[doc[1]][0]):
            latest[doc[1]] = doc
    doc_terms = {d[0]: (_terms(d[1]) | _terms(" ".join(d[5] or [])), d) for d in latest.values()}
    out = {}
    for (service, start), st in stats.items():
        others = usual[service][1] - (st["errors"] > 0)
        u = max(1.0, (usual[service][0] - st["errors"]) / others) if others else 1.0
        if st["errors"] < tr.MIN_ERRORS or st["errors"] < tr.BURST_FACTOR * u:
            continue
        ratio = st["errors"] / u
        severity = "critical" if ratio >= 10 else "high" if ratio >= 5 else "medium"
        sig, sig_rows = max(st["sigs"].items(), key=lambda kv: (kv[1], kv[0]))
        mine = _terms(service or "") | _terms(sig)
        weight = {w: math.log(1 + len(doc_terms) / sum(w in t for t, _ in doc_terms.values())) for t, _ in doc_terms.values() for w in t}
        scored = [(round(sum(weight[w] for w in mine & t), 6), d[3], d[0]) for t, d in doc_terms.values() if mine & t]
        doc_id = max(scored)[2] if scored else None
        reason = None
        if severity == "critical":
            reason = "critical burst" if doc_id else "critical burst with no matching runbook"
        elif doc_id is None:
            reason = "no matching runbook"
        out[(service, start)] = (st["errors"], len(st["hosts"]), round(ratio, 9), severity, sig, sig_rows,
                                 doc_id, "ticket" if reason is None else "escalate", reason)
    return out


def test_triage_matches_brute_force(spark):
    configure(spark)
    logs, docs = _logs(), _runbooks()
    got_df = tr.triage(spark.createDataFrame(logs, schemas.SERVICE_LOGS),
                       spark.createDataFrame(docs, schemas.RUNBOOKS))
    assert got_df.columns == tr.TRIAGE_COLUMNS
    got = {(r["service"], r["window_start"]): r for r in got_df.collect()}
    want = _expected(logs, docs)
    assert set(got) == set(want)
    for k, r in got.items():
        assert (r["errors"], r["hosts"], round(r["ratio"], 9), r["severity"], r["signature"], r["signature_rows"],
                r["runbook_doc_id"], r["action"], r["escalation_reason"]) == want[k]
        assert r["window_end"] - r["window_start"] == timedelta(minutes=10)
        assert not regex.search(CPF_PATTERN, r["summary"])
    assert {w[3] for w in want.values()} == {"critical", "high", "medium"}
    assert {w[7] for w in want.values()} == {"ticket", "escalate"}
    # The newer revision of a repeated title is the one cited.
    assert got[("print-queue", BASE + timedelta(minutes=300))]["runbook_doc_id"] == 2
    assert None in {k[0] for k in got}
    # A short word and an error code are enough to find a runbook.
    assert got[("gateway", BASE + timedelta(minutes=800))]["matched_terms"] == ["1205", "sql"]
