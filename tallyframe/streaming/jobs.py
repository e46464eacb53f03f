"""Streaming jobs: running word, sales and event counts, and windowed counts.

The running-count jobs keep their aggregates in Spark's checkpointed state
store and append every micro-batch's updated keys, with their new values, to
a change log read back as one row per key.  The
windowed jobs use event time with a watermark: records older than the
watermark when they arrive are dropped.  Their windows are written either once,
when the watermark passes their end, or at every change, which shows windows
that are still open too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.dates import mdy_date, wall_instant, wall_time
from tallyframe.plans.events import element_values, extract_event_fields, frame_event_records
from tallyframe.plans.sales import OK, parse_sales
from tallyframe.plans.text import whitespace_token_rows
from tallyframe.session import fresh_dir
from tallyframe.sources.tables import read_table
from tallyframe.streaming.sinks import append_epochs, latest_by_key, record_updates
from tallyframe.streaming.sources import arrival_slices, table_stream


def _run(stream: DataFrame, sink, checkpoint: str, mode: str = "update",
         available_now: bool = True, name: str | None = None):
    writer = (stream.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- running counts


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Streaming ``(word, count)`` over whitespace tokens."""
    return whitespace_token_rows(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def streaming_word_count(lines: DataFrame, table_path: str, available_now: bool = True):
    """Keep running word counts of a line stream; each micro-batch appends the counts it changed."""
    return _run(running_word_counts(lines), record_updates(f"{table_path}/counts"),
                f"{table_path}/_checkpoint", available_now=available_now)


def running_sales_totals(ledger: DataFrame) -> DataFrame:
    """Streaming totals per (status, shop, category); rejects keep null keys."""
    parsed = parse_sales(ledger)
    ok = F.col("status") == OK
    keyed = parsed.select("status", F.when(ok, F.col("shop")).alias("shop"),
                          F.when(ok, F.col("category")).alias("category"), "amount")
    return (keyed.groupBy("status", "shop", "category")
            .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("lines")))


def streaming_sales_totals(ledger: DataFrame, table_path: str, available_now: bool = True):
    """Keep running shop and category totals and reject counts; each micro-batch appends the totals it changed."""
    return _run(running_sales_totals(ledger), record_updates(f"{table_path}/totals"),
                f"{table_path}/_checkpoint", available_now=available_now)


def running_event_counts(pages: DataFrame, element: str = "EventID") -> DataFrame:
    """Streaming ``(value, count)`` of framed records by raw element text."""
    records = frame_event_records(pages, keep=())
    values = element_values(records, element).where(F.col("value").isNotNull())
    return values.groupBy("value").agg(F.count(F.lit(1)).alias("count"))


def streaming_event_counts(pages: DataFrame, table_path: str, available_now: bool = True):
    return _run(running_event_counts(pages), record_updates(f"{table_path}/counts"),
                f"{table_path}/_checkpoint", available_now=available_now)


def running_word_table(spark: SparkSession, table_path: str) -> DataFrame:
    return latest_by_key(spark, f"{table_path}/counts", ["word"], "word string, count bigint")


def running_sales_table(spark: SparkSession, table_path: str) -> DataFrame:
    return latest_by_key(spark, f"{table_path}/totals", ["status", "shop", "category"],
                         "status string, shop string, category string, total double, lines bigint")


def running_event_table(spark: SparkSession, table_path: str) -> DataFrame:
    return latest_by_key(spark, f"{table_path}/counts", ["value"], "value string, count bigint")


# ---------------------------------------------------------------- windowed counts


def event_window_counts(pages: DataFrame, delay: str = "1 hour",
                        window: str = "10 minutes") -> DataFrame:
    """Streaming counts per host and ``window`` of creation time.

    The watermark trails the latest creation time seen by ``delay``.  A
    record that arrives when its creation time is already behind the
    watermark of the previous micro-batch is dropped as too late.
    """
    events = extract_event_fields(frame_event_records(pages, keep=()), ("host", "created_at"))
    hosts = events.where(F.col("host").isNotNull()).select("host", "created_at")
    timed = hosts.withColumn("ts", wall_instant(F.col("created_at")))
    return (timed.withWatermark("ts", delay)
            .groupBy("host", F.window("ts", window).alias("w"))
            .agg(F.count(F.lit(1)).alias("events"))
            .select("host", wall_time(F.col("w.start")).alias("window_start"),
                    wall_time(F.col("w.end")).alias("window_end"), "events"))


def sales_day_windows(ledger: DataFrame, delay: str = "2 days") -> DataFrame:
    """Streaming daily sales per shop with a lateness limit on the sale date.

    The watermark trails the latest sale date seen by ``delay``; a line whose
    sale date is already behind the previous micro-batch's watermark when it
    arrives is dropped as too late.
    """
    parsed = parse_sales(ledger)
    sales = parsed.where(F.col("status") == OK).select(
        "shop", "amount", mdy_date(F.col("date_text")).alias("sale_date"))
    dated = sales.where(F.col("sale_date").isNotNull())
    # The day's own instant is the event time; grouping on it (one per date)
    # lets each day's row be emitted once the watermark has passed it.
    timed = dated.withColumn("ts", wall_instant(F.col("sale_date").cast("timestamp_ntz")))
    return (timed.withWatermark("ts", delay)
            .groupBy("shop", "sale_date", "ts")
            .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("lines"))
            .select("sale_date", "shop", "total", "lines"))


def run_windowed(stream: DataFrame, out: str, checkpoint: str, mode: str = "append",
                 available_now: bool = True):
    """Write closed windows, or with ``mode="update"`` every change of a window."""
    return _run(stream, append_epochs(out), checkpoint, mode=mode, available_now=available_now)


# ---------------------------------------------------------------- table jobs


def run_streaming_word_count(spark: SparkSession, root: str) -> DataFrame:
    table = fresh_dir(spark, "streaming_word_count")
    streaming_word_count(table_stream(spark, root, "corpus_lines"), table)
    return running_word_table(spark, table)


def run_streaming_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    table = fresh_dir(spark, "streaming_sales_totals")
    streaming_sales_totals(table_stream(spark, root, "shop_ledger"), table)
    rows = running_sales_table(spark, table)
    return rows.where(F.col("status") == OK).select("shop", "category", "total", "lines")


def run_streaming_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running counts of records by raw ``EventID`` text over the page stream."""
    table = fresh_dir(spark, "streaming_event_counts")
    streaming_event_counts(table_stream(spark, root, "event_log_pages"), table)
    return running_event_table(spark, table)


def replay_windows(spark: SparkSession, history: DataFrame, time_col: str, windows: Callable[[DataFrame], DataFrame],
                   work: str, slices: int = 4) -> None:
    """Run a windowed job over ``history`` as it arrived, in ``slices`` runs of the stream.

    Each run finds the next slice in its source and goes on from the
    checkpoint of the one before, watermark included.
    """
    for arrived in arrival_slices(history, time_col, slices):
        arrived.write.mode("append").parquet(f"{work}/arrivals.parquet")
        run_windowed(windows(table_stream(spark, work, "arrivals")), f"{work}/out", f"{work}/_checkpoint", "update")


def run_streaming_event_windows(spark: SparkSession, root: str) -> DataFrame:
    """Replay the pages in arrival order through the windowed host counts."""
    work = fresh_dir(spark, "streaming_event_windows")
    replay_windows(spark, read_table(spark, root, "event_log_pages"), "received_at", event_window_counts, work)
    return latest_by_key(spark, f"{work}/out", ["host", "window_start"],
                         "host string, window_start timestamp_ntz, window_end timestamp_ntz, events bigint")


def run_sales_windowed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Replay the ledger in arrival order through the daily shop windows."""
    work = fresh_dir(spark, "sales_windowed_stream")
    replay_windows(spark, read_table(spark, root, "shop_ledger"), "received_at", sales_day_windows, work)
    return latest_by_key(spark, f"{work}/out", ["sale_date", "shop"],
                         "sale_date date, shop string, total double, lines bigint")
