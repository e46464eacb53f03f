"""Tokenizers and path helpers for text lines.

Two token rules are supported:

* whitespace tokens: maximal runs of characters other than space, tab, line
  feed, carriage return and form feed.  Vertical tab and no-break space are
  part of tokens, so ``\\s`` is deliberately not used.
* normalised tokens: a line is first cut into units at CR LF, CR or LF (a
  final terminator does not open another unit); every character outside the
  kept ASCII classes is deleted, case is folded, and the unit is split at runs
  of spaces with the splitting rules of ``java.lang.String.split``: an empty
  unit gives one empty token, an all-space unit gives none, a leading space
  gives a leading empty token and trailing spaces give nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate whitespace tokens: space, tab, LF, CR, form feed.
WHITESPACE_DELIMITERS = "[ \\t\\n\\r\\f]+"
# Line terminators that cut a value into units, and a final one to ignore.
LINE_BREAK = "\\r\\n|\\r|\\n"
FINAL_LINE_BREAK = "(\\r\\n|\\r|\\n)\\z"


def whitespace_tokens(line: Column) -> Column:
    """Array of whitespace tokens of ``line``; never holds an empty token."""
    parts = F.split(line, WHITESPACE_DELIMITERS)
    return F.array_remove(parts, F.lit(""))


def line_units(value: Column) -> Column:
    """Cut a value into line units at CR LF, CR or LF.

    A final terminator does not start another unit, so ``"a\\n"`` is one unit
    and ``"\\n"`` is one empty unit.
    """
    trimmed = F.regexp_replace(value, FINAL_LINE_BREAK, "")
    return F.split(trimmed, LINE_BREAK, -1)


def _kept_class(digits: bool) -> str:
    return "[^a-zA-Z0-9 ]" if digits else "[^a-zA-Z ]"


def clean_unit(unit: Column, case: str = "lower", digits: bool = True) -> Column:
    """Delete characters outside ASCII letters (digits) and space, fold case."""
    cleaned = F.regexp_replace(unit, _kept_class(digits), "")
    if case == "lower":
        return F.lower(cleaned)
    if case == "upper":
        return F.upper(cleaned)
    if case == "keep":
        return cleaned
    raise ValueError(f"case must be lower, upper or keep, not {case!r}")


def split_spaces(cleaned: Column) -> Column:
    """Split a cleaned unit at runs of spaces as ``String.split(" +")`` does."""
    stripped = F.rtrim(cleaned)
    return (F.when(cleaned == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " +")))


def normalized_tokens(line: Column, case: str = "lower", digits: bool = True,
                      drop_empty: bool = False) -> Column:
    """Array of normalised tokens of a whole (possibly multi-line) value."""
    units = line_units(line)
    per_unit = F.transform(units, lambda u: split_spaces(clean_unit(u, case, digits)))
    tokens = F.flatten(per_unit)
    if drop_empty:
        tokens = F.array_remove(tokens, F.lit(""))
    return tokens


def unit_tokens(unit: Column, case: str = "lower", digits: bool = True,
                drop_empty: bool = False) -> Column:
    """Normalised tokens of one unit that is already cut at line breaks."""
    tokens = split_spaces(clean_unit(unit, case, digits))
    if drop_empty:
        tokens = F.array_remove(tokens, F.lit(""))
    return tokens


def base_name(path: Column) -> Column:
    """The text after the last ``/`` of a path (the whole path if none)."""
    return F.regexp_extract(path, "([^/]*)$", 1)


def decoded_file_name(file_name: Column) -> Column:
    """Percent-decode a file name as Spark's ``_metadata.file_name`` gives it.

    ``+`` is protected first so it is not read as an encoded space.
    """
    return F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B")))
