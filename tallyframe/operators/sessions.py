"""Gap-based activity sessions that stay parallel for very active keys.

A session is a maximal run of a key's events in which each event follows the
previous one by at most ``gap``.  Ordering all events of one key in a single
task does not scale when one key (or one key's busy day) holds a large share
of the data, so the work is done in two steps:

1. time is cut into chunks no longer than ``gap``.  Any two events of a key
   in the same chunk are at most ``gap`` apart, so each (key, chunk) is part
   of a single session and reduces to ``(start, end, events)`` with an
   ordinary aggregation that combines partial results before its shuffle,
   however many events a chunk holds;
2. the chunk summaries -- at most one per key and chunk, bounded by the time
   span rather than by the number of events -- are ordered per key, and a new
   session starts where a chunk begins more than ``gap`` after everything
   before it ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import wall_micros

def gap_sessions(df: DataFrame, key: str, ts: str, gap_minutes: int = 30) -> DataFrame:
    """``(key, session_start, session_end, events)`` per session of each key."""
    gap_us = int(gap_minutes) * 60 * 1_000_000
    chunks = (df.select(key, F.col(ts).alias("_t"),
                        F.floor(wall_micros(F.col(ts)) / F.lit(gap_us)).alias("_chunk"))
              .groupBy(key, "_chunk")
              .agg(F.min("_t").alias("_s"), F.max("_t").alias("_e"),
                   F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(key).orderBy("_s")
    prev_end = F.max("_e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    new = F.when(prev_end.isNull() | ((F.col("_s") - prev_end) > gap), 1).otherwise(0)
    marked = chunks.withColumn("_new", new)
    numbered = marked.withColumn(
        "_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy(key, "_sid")
            .agg(F.min("_s").alias("session_start"), F.max("_e").alias("session_end"),
                 F.sum("_n").cast("bigint").alias("events"))
            .drop("_sid"))
