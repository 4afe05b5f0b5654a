"""Column expressions: every function takes and returns pyspark Columns (JVM-side, codegen)."""

from fieldweave.functions.names import snake_case
from fieldweave.functions.text import unicode_strip, text_or_json
from fieldweave.functions.descriptions import (
    DESCRIPTION_STARTS,
    fallback_description,
    field_prompt,
    guard_description,
    is_enhanced,
)

__all__ = [
    "snake_case", "unicode_strip", "text_or_json", "DESCRIPTION_STARTS",
    "fallback_description", "field_prompt", "guard_description", "is_enhanced",
]
