"""Text helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space in the Unicode sense, the set stripped from
# generated text: tab, line feed, vertical tab, form feed, carriage return,
# U+001C-U+001F (information separators), space, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def unicode_strip(text: Column) -> Column:
    """Strip leading and trailing Unicode white space (Spark's ``trim`` only strips U+0020)."""
    return F.btrim(text, F.lit(UNICODE_WHITESPACE))


def text_or_json(value: Column) -> Column:
    """Text of a VARIANT value: strings unquoted, other values as compact JSON, JSON null as NULL."""
    kind = F.schema_of_variant(value)
    return (F.when(value.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
            .when(kind == "STRING", F.variant_get(value, "$", "string"))
            .otherwise(F.to_json(value)))
