"""Words and lower case of free text, shared by searches and runbook matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Letters whose full lower case depends on their place or takes two characters, with their simple lower case.
_SIMPLE = ("\u0130\u03a3", "i\u03c3")


def simple_lower(text: Column) -> Column:
    """Lower case character by character, so that places in the text stay the same."""
    return F.lower(F.translate(text, *_SIMPLE))


def terms(text: Column) -> Column:
    """Distinct lower-case words and numbers in ``text``, however short.

    Accents are kept, so ``impressão`` and ``impressao`` differ.  Callers
    weigh terms by how rare they are.
    """
    return F.array_distinct(F.filter(F.split(simple_lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""))
