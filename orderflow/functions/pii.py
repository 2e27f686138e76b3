"""Personal-data patterns in log text.

A CPF (Brazilian taxpayer number) is 11 ASCII digits, bare or written
``ddd.ddd.ddd-dd``, not touching a letter, digit or underscore on either
side.  Java regular expressions run inside ``regexp_replace`` /
``rlike``, so masking stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CPF shapes: dotted form or 11 bare digits, with no word character
# (letter, digit or underscore, in any script) adjacent on either side.
CPF_PATTERN = r"(?<![\p{L}\p{N}_])(?:[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}|[0-9]{11})(?![\p{L}\p{N}_])"
CPF_MASK = "[CPF]"
REDACTED = "[REDACTED]"


def mask_cpf(c: Column) -> Column:
    """Replace every CPF, left to right without overlap, by ``[CPF]``."""
    return F.regexp_replace(c, CPF_PATTERN, CPF_MASK)


def has_cpf(c: Column) -> Column:
    return c.rlike(CPF_PATTERN)


def redact(c: Column) -> Column:
    """``[REDACTED]`` for a present value; NULL stays NULL."""
    return F.when(c.isNotNull(), F.lit(REDACTED))
