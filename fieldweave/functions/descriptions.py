"""Description templates, the response guard and the enhancement score as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldweave.functions.text import unicode_strip

# Accepted openings of a generated description (case-sensitive).
DESCRIPTION_STARTS = ("This field", "This column", "This property", "This attribute")

# Longest accepted description; longer ones are cut to MAX_DESCRIPTION - 3 characters + '...'.
MAX_DESCRIPTION = 250


def _starts_ok(text: Column) -> Column:
    cond = None
    for prefix in DESCRIPTION_STARTS:
        c = text.startswith(prefix)
        cond = c if cond is None else (cond | c)
    return cond


def fallback_description(name: Column, field_type: Column, label: Column, table: Column) -> Column:
    """Template description from the field's name and type; the first matching rule wins.

    Rules in order: the lower-cased name contains 'id'; the type is 'boolean'; the type
    contains 'int' (case-sensitive, so 'array[integer]' lands here); the type is 'string';
    the type contains 'array'; the type is 'object'; anything else. '_' in the name reads
    as a space.
    """
    n = F.regexp_replace(name, "_", " ")
    src = F.concat(label, F.lit(" "), table, F.lit(" endpoint"))
    return (
        F.when(F.lower(name).contains("id"),
               F.concat(F.lit("This field represents the unique "), n, F.lit(" identifier from the "),
                        src, F.lit(", returned as "), field_type, F.lit(".")))
        .when(field_type == "boolean",
              F.concat(F.lit("This field indicates the "), n,
                       F.lit(" status, returned as a boolean (true/false) from the "), src, F.lit(".")))
        .when(field_type.contains("int"),
              F.concat(F.lit("This field contains the "), n,
                       F.lit(" value, returned as an integer from the "), src, F.lit(".")))
        .when(field_type == "string",
              F.concat(F.lit("This field stores the "), n,
                       F.lit(" information as a string value from the "), src, F.lit(".")))
        .when(field_type.contains("array"),
              F.concat(F.lit("This field contains an array of "), n, F.lit(" objects from the "),
                       src, F.lit(".")))
        .when(field_type == "object",
              F.concat(F.lit("This field represents a "), n, F.lit(" object structure from the "),
                       src, F.lit(".")))
        .otherwise(F.concat(F.lit("This field contains "), n, F.lit(" data from the "), src,
                            F.lit(", returned as "), field_type, F.lit(".")))
    )


def field_prompt(name: Column, field_type: Column, label: Column, table: Column) -> Column:
    """Request text for the description generator (the field's own description is not sent)."""
    return F.concat(
        F.lit("Write a short API field description:\n\nField: "), name, F.lit(" ("), field_type,
        F.lit(")\nAPI: "), label, F.lit(" "), table,
        F.lit('\n\nStart with "This field" and mention "'), label, F.lit(" "), table,
        F.lit(' endpoint". Max 100 chars.\n\nDescription:'),
    )


def guard_description(response: Column, original: Column, fallback: Column,
                      name: Column, label: Column, table: Column) -> Column:
    """Validate a generated description; struct<enhanced_description, source>.

    source is 'template' (no response), 'original' / 'empty' (blank response: the original
    text, or a short stock sentence when that is empty too; no further checks), 'copy'
    (equal to the original), 'bad_start' (not an accepted opening) or 'response'.
    Responses longer than 250 characters are cut to 247 + '...' before the last two checks.
    """
    stripped = unicode_strip(response)
    cut = F.when(F.char_length(stripped) > MAX_DESCRIPTION,
                 F.concat(F.substring(stripped, 1, MAX_DESCRIPTION - 3), F.lit("..."))
                 ).otherwise(stripped)
    empty_text = F.concat(F.lit("Field "), name, F.lit(" from "), label, F.lit(" "), table,
                          F.lit(" endpoint."))

    def pick(text: Column, source: str) -> Column:
        return F.struct(text.alias("enhanced_description"), F.lit(source).alias("source"))

    return (
        F.when(response.isNull(), pick(fallback, "template"))
        .when(stripped == "", F.when(original != "", pick(original, "original"))
              .otherwise(pick(empty_text, "empty")))
        .when(cut == original, pick(fallback, "copy"))
        .when(~_starts_ok(cut), pick(fallback, "bad_start"))
        .otherwise(pick(cut, "response"))
    )


def is_enhanced(description: Column, original: Column, label: Column) -> Column:
    """A final description counts as enhanced when it is new, well-formed, names the API
    label and is longer than 50 characters (all tests case-sensitive)."""
    return F.coalesce(
        (description != original) & _starts_ok(description) & description.contains(label)
        & (F.char_length(description) > 50),
        F.lit(False),
    )
