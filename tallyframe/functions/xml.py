"""Framing of tagged records and extraction of element text.

Records are literal byte spans: a record runs from a start tag to the first end
tag after it, both included.  A start tag inside an open record is part of that
record.  A start with no end tag after it in the same value is a truncated
record and is not returned.  Element text is the raw, untrimmed text between the first opening
tag of the element (bare or with attributes) and the next closing tag, with
entities left as they are.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_pattern(text: str) -> str:
    # Java regex quoting of a literal.
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def framed_records(body: Column, start: str, end: str) -> Column:
    """Array of the complete records in ``body``, in order."""
    return F.regexp_extract_all(body, F.lit(f"(?s){literal_pattern(start)}.*?{literal_pattern(end)}"), 0)


def truncated_records(body: Column, start: str, end: str) -> Column:
    """Number of start tags in ``body`` that no end tag follows."""
    return tag_count(F.substring_index(body, end, -1), start)


def tag_count(body: Column, tag: str) -> Column:
    """Number of occurrences of a literal tag in ``body``."""
    return F.size(F.split(body, literal_pattern(tag), -1)) - 1


def element_pattern(name: str) -> str:
    """Regex whose group 1 is the text of the first ``<name>`` element."""
    quoted = re.escape(name)
    return f"(?s)<{quoted}(?:\\s[^>]*)?(?<!/)>(.*?)</{quoted}>"


def _first_match(record: Column, pattern: str, group: int) -> Column:
    """A group of the first match, or null without a match.

    The whole match is cut out first, so the record itself is searched once.
    """
    return F.regexp_extract(F.regexp_substr(record, F.lit(pattern)), pattern, group)


def element_text(record: Column, name: str) -> Column:
    """Raw text of the first ``name`` element, or null when it is missing."""
    return _first_match(record, element_pattern(name), 1)


def attribute_value(record: Column, element: str, attribute: str) -> Column:
    """Value of ``attribute`` on the first ``element`` tag, or null."""
    pattern = (f"(?s)<{re.escape(element)}\\s[^>]*?\\b{re.escape(attribute)}"
               "\\s*=\\s*(['\"])(.*?)\\1")
    return _first_match(record, pattern, 2)


def tag_attribute(record: Column, element: str, attribute: str) -> Column:
    """Raw value of ``attribute`` on the first ``element`` start tag, or null.

    Reads the tag attribute by attribute: a ``>`` or another attribute's name
    inside quotes does not count.
    """
    quoted = "\"[^\"]*+\"|'[^']*+'"
    tag = F.regexp_extract(record, f"(?s)<{re.escape(element)}(?=[\\s/>])((?:[^>\"']++|{quoted})*+)>", 1)
    pattern = f"(?s)^(?:\\s*[^\\s=]+\\s*=\\s*(?:{quoted}))*?\\s*{re.escape(attribute)}\\s*=\\s*([\"'])(.*?)\\1"
    return F.when(tag.rlike(pattern), F.regexp_extract(tag, pattern, 2))


def named_data_text(record: Column, data_name: str) -> Column:
    """Text of the first ``<Data Name='data_name'>`` element, or null."""
    pattern = (f"(?s)<Data\\s+Name\\s*=\\s*(['\"]){re.escape(data_name)}\\1"
               "[^>]*(?<!/)>(.*?)</Data>")
    return _first_match(record, pattern, 2)


def decode_entities(text: Column) -> Column:
    """Decode the five predefined XML entities; ``&amp;`` goes last."""
    out = text
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'),
                         ("&apos;", "'"), ("&amp;", "&")):
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out
