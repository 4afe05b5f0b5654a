"""Field-name normalisation to snake_case as a pure Catalyst expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def snake_case(name: Column) -> Column:
    """snake_case a name column.

    Steps, each a left-to-right scan without overlap:
      1. before an ASCII capital followed by ASCII small letters, insert '_' when any
         character other than a line feed precedes it (``[^\\n]``, not Java's ``.``, which
         also refuses carriage returns and Unicode line separators);
      2. between an ASCII small letter or digit and an ASCII capital insert '_';
      3. lower-case; collapse runs of '_'; strip leading and trailing '_'.
    Non-ASCII letters never split, so ``userÉtat`` stays one word. Idempotent.
    """
    s = F.regexp_replace(name, r"([^\n])([A-Z][a-z]+)", "$1_$2")
    s = F.regexp_replace(s, r"([a-z0-9])([A-Z])", "$1_$2")
    s = F.lower(s)
    s = F.regexp_replace(s, r"_{2,}", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")
