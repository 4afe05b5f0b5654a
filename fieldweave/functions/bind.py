"""Evaluate an expensive expression once per row.

Catalyst's CollapseProject inlines a column's expression into every later expression that
uses it; for cheap expressions that is free, but a whole-document JSON parse or an array
fold inlined into a dozen consumers is evaluated a dozen times. Producing the value from a
one-element ``inline`` (a Generate node) makes it an attribute that later projections
read instead of recomputing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` to ``df``, each computed exactly once per row."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
