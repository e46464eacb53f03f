"""Records of logs that rotation has cut into files at any character.

Each file is cut at its own end tags.  Only what lies before the first and
after the last of them can belong to a record of several files; these ends meet
in a small grouping.  A log of very many files is so read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.xml import literal_pattern
from tallyframe.operators.rows import materialize


def _whole_tags(files: DataFrame, end: str) -> DataFrame:
    """``files`` with every end tag that a cut divides moved whole into the earlier file.

    ``borrowed`` is the number of characters that a file took from the next.
    """
    size = F.lit(len(end) - 1)
    head, tail = F.left("text", size), F.right("text", size)

    def beyond(before: Column, after: Column) -> Column:
        """How many characters of a tag between two files lie in the second."""
        at = F.locate(end, F.concat(before, after))
        return F.when(at > 0, at - 1 + len(end) - F.length(before)).otherwise(0)

    ends = files.select("log", "file", head.alias("head"), tail.alias("tail"))
    following = ends.select("log", (F.col("file") - 1).alias("file"), F.col("head").alias("after"))
    previous = ends.select("log", (F.col("file") + 1).alias("file"), F.col("tail").alias("before"))
    joined = files.join(following, ["log", "file"], "left").join(previous, ["log", "file"], "left")
    lent, borrowed = F.coalesce(beyond(F.col("before"), head), F.lit(0)), F.coalesce(beyond(tail, F.col("after")), F.lit(0))
    text = F.concat(F.substring("text", lent + 1, F.length("text")), F.coalesce(F.left("after", borrowed), F.lit("")))
    return joined.select("log", "file", text.alias("text"), borrowed.alias("borrowed"))


def rotated_records(files: DataFrame, start: str, end: str) -> DataFrame:
    """``(log, record_no, first_file, last_file, record)`` over the joined text of each log.

    ``files`` has ``log``, ``file`` and ``text``.  Files of a log are numbered
    without gaps, and all but the last are longer than a tag.  A record runs
    from a start tag to the first end tag after it, and even its tags may
    continue in the next file.  Text before a log's first start tag, such as the
    rest of a record whose beginning was rotated away, and a record without an
    end are left out.  ``first_file`` and ``last_file`` hold the record's first
    and last character.
    """
    cut = _whole_tags(files, end).withColumn("parts", F.split("text", literal_pattern(end), -1))
    cut = materialize(cut.select("log", "file", "parts", (F.size("parts") - 1).alias("ends"), (F.col("borrowed") > 0).alias("over")))
    last_file = lambda is_last: F.col("file") + (is_last & F.col("over")).cast("int")
    whole = lambda text: F.concat(F.substring(text, F.locate(start, text), F.length(text)), F.lit(end))

    inner = cut.where("ends > 1").select("log", "file", "over", "ends", F.posexplode(F.expr("slice(parts, 2, ends - 1)")).alias("at", "text"))
    inner = inner.where(F.locate(start, F.col("text")) > 0).select(
        "log", "file", (F.col("at") + 1).alias("at"), F.col("file").alias("first_file"),
        last_file(F.col("at") + 2 == F.col("ends")).alias("last_file"), whole(F.col("text")).alias("record"))

    # Files are numbered by the end tags before them: what shares a number is one stretch of text.
    earlier = Window.partitionBy("log").orderBy("file")
    stretch = F.sum((F.col("ends") > 0).cast("int")).over(earlier)
    stretches = cut.select("log", "file", "ends").withColumn("stretch", stretch)
    piece = lambda number, text, closes: F.struct(number.alias("stretch"), text.alias("text"), F.lit(closes).alias("closes"))
    number, parts = F.col("stretch"), F.col("parts")
    pieces = F.when(F.col("ends") > 0, F.array(piece(number - 1, parts[0], True), piece(number, F.element_at(parts, -1), False))
                    ).otherwise(F.array(piece(number, parts[0], False)))
    pieces = (cut.join(stretches.drop("ends"), ["log", "file"])
              .select("log", "file", last_file(F.col("ends") == 1).alias("last_file"), F.inline(pieces)))
    joined = pieces.groupBy("log", "stretch").agg(
        F.array_sort(F.collect_list(F.struct("file", "text"))).alias("pieces"),
        F.max(F.when(F.col("closes"), F.struct("file", "last_file"))).alias("closing")).where("closing is not null")
    joined = joined.withColumn("text", F.array_join("pieces.text", "")).withColumn("from", F.locate(start, F.col("text")))
    passed = F.expr("filter(sequence(1, size(pieces)), i -> length(array_join(slice(pieces.text, 1, i), '')) < from)")
    outer = joined.where("from > 0").select(
        "log", "closing.file", F.lit(0).alias("at"), F.get("pieces.file", F.size(passed)).alias("first_file"),
        "closing.last_file", whole(F.col("text")).alias("record"))

    records = materialize(inner.unionByName(outer))
    counts = records.groupBy("log", "file").count()
    counts = counts.select("log", "file", (F.sum("count").over(earlier) - F.col("count")).alias("before"))
    place = F.row_number().over(Window.partitionBy("log", "file").orderBy("at"))
    return records.withColumn("place", place).join(counts, ["log", "file"]).select(
        "log", (F.col("before") + F.col("place")).alias("record_no"), "first_file", "last_file", "record")
