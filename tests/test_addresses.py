import random
import re

from orderflow.operators.addresses import known_addresses, mask_addresses


def expected(message, addresses):
    """Try every address at every place."""
    if message is None:
        return None
    low, out, at = message.lower(), "", 0
    word = lambda k: 0 <= k < len(low) and low[k].isalnum()
    while at < len(low):
        fits = [a for a in addresses if low.startswith(a, at) and not word(at - 1) and not word(at + len(a))]
        if fits:
            out, at = out + "[REDACTED]", at + len(max(fits, key=len))
        else:
            out, at = out + message[at], at + 1
    return out


def test_addresses_in_messages_equal_brute_force(spark):
    rng = random.Random(4)
    # Made-up addresses; some are parts of others, repeat words or have outer punctuation.
    known = ["Rua A, 1", "Rua A, 12", "rua a", "(Av. São João 5)", "Av. São João 5", "Rua A, 1 - Rua A", "ÁGUA FRIA 7, apto. 3.", " Rua B,  9 ", "x x", "#7"]
    pieces = known + ["rua", "a", ",", "1", "12", "erro", "RUA A,", "ãB", "(", ")", "-", "_", "Av. SÃO joão 5", "x", ".", "\n"]
    messages = ["".join(rng.choice(pieces) + rng.choice(["", " ", " ", ", "]) for _ in range(rng.randint(1, 9))) for _ in range(400)] + [None, "", *known]
    rows = [(k, m, known[k] if k < len(known) else rng.choice(["", "  ", None])) for k, m in enumerate(messages + messages[:50])]
    logs = spark.createDataFrame(rows, "host int, message string, customer_address string")
    addresses = {re.sub(r"^\s+|\s+$", "", a).lower() for a in known}
    found = mask_addresses(logs, known_addresses(logs)).collect()
    assert {row["host"]: row["message"] for row in found} == {k: expected(m, addresses) for k, m, _ in rows}
    assert len(found) == len(rows)


def test_no_addresses_leave_messages_alone(spark):
    logs = spark.createDataFrame([("a b", None), (None, "--")], "message string, customer_address string")
    assert sorted(map(str, mask_addresses(logs, known_addresses(logs)).collect())) == sorted(map(str, logs.collect()))
