"""Number parsing with the grammar of ``java.lang.Double.parseDouble``.

Spark's cast to double accepts a superset of that grammar (``inf``, ``nan``
and friends), so a value is valid only when it matches the grammar below and
the cast succeeds.  The grammar: after trimming characters up to U+0020, an
optional sign and then ``NaN``, ``Infinity``, a decimal number with optional
exponent and optional ``f``/``F``/``d``/``D`` suffix, or a hexadecimal float
with its mandatory binary exponent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's String.trim removes every character up to and including U+0020.
_PAD = "[\\x00-\\x20]*"
_DECIMAL = "(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?[fFdD]?"
_HEX = "0[xX]([0-9a-fA-F]+\\.?[0-9a-fA-F]*|\\.[0-9a-fA-F]+)[pP][+-]?\\d+[fFdD]?"
JAVA_DOUBLE_PATTERN = f"^{_PAD}[+-]?(NaN|Infinity|{_DECIMAL}|{_HEX}){_PAD}$"


def java_double_is_valid(text: Column) -> Column:
    """True where ``text`` is a number ``Double.parseDouble`` accepts."""
    return F.coalesce(text.rlike(JAVA_DOUBLE_PATTERN), F.lit(False))


def java_double(text: Column) -> Column:
    """The parsed double, or null where the text is not a valid number."""
    trimmed = F.regexp_replace(text, f"^{_PAD}|{_PAD}$", "")
    return F.when(java_double_is_valid(text), trimmed.try_cast("double"))


def decimal_comma_amount(text: Column) -> Column:
    """An amount where every comma is a decimal point (``1,234`` is 1.234)."""
    return java_double(F.translate(text, ",", "."))


def strict_long(text: Column) -> Column:
    """A 64-bit integer from an optional sign and ASCII digits, else null.

    Spark's integer cast trims spaces; this one does not, so ``" 1"`` is null.
    """
    return F.when(text.rlike("^[+-]?[0-9]+\\z"), text.try_cast("bigint"))
