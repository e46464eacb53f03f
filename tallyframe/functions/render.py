"""Text forms of keyed maps and output lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def render_sorted_map(m: Column) -> Column:
    """``{{k1:v1},{k2:v2}}`` with entries in key byte order; ``{}`` if empty.

    Entries are sorted as (key, value) structs, not as rendered strings, so
    ``src1`` precedes ``src10``.  Values use Spark's string cast, which for
    doubles follows Java's format (``5.0``, ``1.0E7``).
    """
    entries = F.array_sort(F.map_entries(m))
    parts = F.transform(entries, lambda e: F.concat(
        F.lit("{"), e["key"], F.lit(":"), e["value"].cast("string"), F.lit("}")))
    return F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}"))


def null_marked(c: Column) -> Column:
    """The value as text, or ``null`` for a missing value."""
    return F.coalesce(c.cast("string"), F.lit("null"))
