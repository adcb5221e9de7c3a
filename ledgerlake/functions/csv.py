"""Splitting a CSV line into its fields with built-in expressions.

Commas separate fields; a field may be enclosed in double quotes, inside which a
doubled quote stands for one quote and commas do not split. An opening quote that is
never closed runs to the end of the line. An empty field becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match, over the line with a comma put in front: the separator, then a
# quoted run (possibly unclosed, possibly followed by stray text) or a plain run of
# non-commas. Every match consumes its comma, so an empty first field is never skipped.
# Possessive repeats keep long quoted fields from recursing in the regex engine.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+(?:"|$)[^,]*|[^,]*)'


def csv_fields(line: Column) -> Column:
    """The raw (still quoted) fields of a CSV line, as an array of strings.

    A line without any quote is split on commas directly; only lines holding a quote
    go through the quote-aware pattern.
    """
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    )


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and undouble inner quotes; empty text becomes null."""
    inner = F.regexp_replace(F.regexp_replace(field, r'^"|"$', ""), '""', '"')
    value = F.when(field.startswith('"'), inner).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def field_at(fields: Column, position: int) -> Column:
    """Unquoted field number ``position`` (1-based); null when the line is shorter."""
    return unquote(F.get(fields, position - 1))


def field_count(line: Column) -> Column:
    """Number of CSV fields of a line; quoted commas do not split."""
    return F.size(csv_fields(line))
