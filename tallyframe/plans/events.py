"""Event log jobs: XML records framed from raw pages, counted and typed.

A page body holds records that run from each start tag (by default
``<Event xmlns=``) to the first end tag after it (``</Event>``), both
included, with any start tags in between.  A start tag with no end tag later
in the same body is a truncated record; prologs, root tags and comments between records are ignored.  The
classic count groups records by the raw, untrimmed text of one element; the
typed table reads the usual event fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import utc_instant, wall_hour, wall_micros
from tallyframe.functions.xml import (attribute_value, decode_entities, element_text,
                                      framed_records, named_data_text, tag_attribute, truncated_records)
from tallyframe.operators.aggregate import count_by_key, top_k_per_group
from tallyframe.operators.joins import remove_stop_words
from tallyframe.operators.rows import evaluate_once, materialize
from tallyframe.operators.sessions import gap_sessions
from tallyframe.plans.text import normalized_token_rows
from tallyframe.sinks.text import write_kv_text
from tallyframe.sources.tables import read_table

START_TAG = "<Event xmlns="
END_TAG = "</Event>"
PAGE_KEYS = ("log_path", "page_no", "received_at")


def _strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, "^\\s+|\\s+$", "")


def frame_event_records(pages: DataFrame, start: str = START_TAG, end: str = END_TAG,
                        body: str = "body", keep=PAGE_KEYS) -> DataFrame:
    """One row per complete record with its page columns and ``record_no``."""
    framed = pages.select(*keep, F.posexplode(framed_records(F.col(body), start, end))
                          .alias("_pos", "record"))
    return framed.select(*keep, (F.col("_pos") + 1).cast("int").alias("record_no"), "record")


def write_event_records(records: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store framed records as a parquet table (one row per record)."""
    records.write.mode(mode).parquet(path)


def element_values(records: DataFrame, element: str = "EventID") -> DataFrame:
    """Records with ``value``: the raw element text, null when it is missing."""
    return records.withColumn("value", element_text(F.col("record"), element))


def event_counts(records: DataFrame, element: str = "EventID",
                 on_missing: str = "drop") -> DataFrame:
    """``(value, count)`` of records by the raw text of ``element``.

    Records without the element are left out and counted by
    :func:`event_stats`; with ``on_missing="raise"`` such a record fails the
    job instead.
    """
    values = element_values(records.select("record"), element).select("value")
    if on_missing == "raise":
        failure = F.raise_error(F.lit(f"record without a {element} element"))
        return count_by_key(values.select(F.coalesce("value", failure.cast("string"))
                                          .alias("value")), "value")
    if on_missing != "drop":
        raise ValueError("on_missing must be drop or raise")
    return count_by_key(values.where(F.col("value").isNotNull()), "value")


def event_stats(records: DataFrame, element: str = "EventID") -> DataFrame:
    """One row: ``num_events``, ``num_event_ids`` (exact) and ``missing``."""
    values = element_values(records.select("record"), element)
    return values.agg(F.count("value").alias("num_events"),
                      F.count_distinct("value").alias("num_event_ids"),
                      F.count_if(F.col("value").isNull()).alias("missing"))


def write_event_counts(counts: DataFrame, path: str, single_file: bool = False) -> None:
    """``value<TAB>count`` lines ordered by value bytes."""
    write_kv_text(counts, "value", "count", path, single_file=single_file)


def _digits_int(text: Column, kind: str) -> Column:
    trimmed = _strip_ws(text)
    return F.when(trimmed.rlike("^[0-9]+$"), trimmed.try_cast(kind))


EVENT_COLUMNS = ("log_path", "page_no", "record_no", "event_id", "created_at", "host",
                 "level", "record_id", "provider", "user", "message")
QUARANTINE_COLUMNS = ("log_path", "page_no", "record_no", "record")


def typed_event_fields(records: DataFrame, fields: Sequence[str] = ("record", *EVENT_COLUMNS)) -> DataFrame:
    """Every record with the typed event ``fields`` and a quarantine ``reason``.

    ``reason`` is null for usable records, else ``missing_id``, ``bad_id`` or
    ``bad_time``.  Only what ``fields`` names is parsed and carried along,
    besides the event id and time that decide the reason.
    """
    rec = F.col("record")
    id_text = element_text(rec, "EventID")
    parsed = {
        "event_id": _digits_int(id_text, "int"),
        "created_at": utc_instant(attribute_value(rec, "TimeCreated", "SystemTime")),
        "host": element_text(rec, "Computer"),
        "level": _digits_int(element_text(rec, "Level"), "int"),
        "record_id": _digits_int(element_text(rec, "EventRecordID"), "bigint"),
        "provider": attribute_value(rec, "Provider", "Name"),
        "user": named_data_text(rec, "SubjectUserName"),
        "message": decode_entities(named_data_text(rec, "Message")),
    }
    needed = dict.fromkeys([*fields, "event_id", "created_at"])
    out = evaluate_once(records, id_text.isNull().alias("_no_id"),
                        *[parsed.get(f, F.col(f)).alias(f) for f in needed])
    reason = (F.when(F.col("_no_id"), F.lit("missing_id"))
              .when(F.col("event_id").isNull(), F.lit("bad_id"))
              .when(F.col("created_at").isNull(), F.lit("bad_time")))
    return out.select(*fields, reason.alias("reason"))


def extract_event_fields(records: DataFrame, fields: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """The typed events table: ``fields`` of records with a usable event id and time."""
    return typed_event_fields(records, fields).where(F.col("reason").isNull()).drop("reason")


def event_quarantine(records: DataFrame) -> DataFrame:
    """Records that cannot be typed, with their text and reason."""
    return typed_event_fields(records, QUARANTINE_COLUMNS).where(F.col("reason").isNotNull())


def write_events_and_quarantine(records: DataFrame, events_path: str,
                                quarantine_path: str, mode: str = "overwrite") -> None:
    extract_event_fields(records).write.mode(mode).parquet(events_path)
    event_quarantine(records).write.mode(mode).parquet(quarantine_path)


def event_hourly_counts(events: DataFrame) -> DataFrame:
    """``(hour, event_id, count)`` by the creation hour of each event."""
    hours = events.select(wall_hour(F.col("created_at")).alias("hour"), "event_id")
    return count_by_key(hours, ["hour", "event_id"])


def event_host_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per host separated by gaps over ``gap_minutes``."""
    hosts = events.where(F.col("host").isNotNull()).select("host", "created_at")
    return gap_sessions(hosts, "host", "created_at", gap_minutes)


def event_first_last_seen(events: DataFrame) -> DataFrame:
    """Per host and event id: first and last creation time and record count."""
    return (events.where(F.col("host").isNotNull())
            .groupBy("host", "event_id")
            .agg(F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"),
                 F.count(F.lit(1)).alias("events")))


def event_top_ids_per_host(events: DataFrame, k: int = 3) -> DataFrame:
    """Each host's ``k`` most frequent event ids (ties: smaller id first)."""
    counts = count_by_key(events.where(F.col("host").isNotNull()), ["host", "event_id"])
    ranked = top_k_per_group(counts, "host", [F.col("count").desc(), F.col("event_id").asc()], k)
    return ranked.select("host", F.col("rank").cast("int"), "event_id", "count")


def event_record_quality(pages: DataFrame, start: str = START_TAG, end: str = END_TAG) -> DataFrame:
    """Per export: pages, complete and truncated records, missing and bad ids."""
    body = F.col("body")
    per_page = pages.select(
        "log_path",
        framed_records(body, start, end).alias("_recs"),
        truncated_records(body, start, end).alias("_truncated"))
    ids = F.transform("_recs", lambda r: element_text(r, "EventID"))
    per_page = per_page.select(
        "log_path", F.size("_recs").alias("_complete"), "_truncated", ids.alias("_ids"))
    missing = F.size(F.filter("_ids", lambda v: v.isNull()))
    bad = F.size(F.filter("_ids", lambda v: v.isNotNull() & ~_strip_ws(v).rlike("^[0-9]+$")))
    return (per_page.groupBy("log_path")
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.sum("_complete").cast("bigint").alias("records"),
                 F.sum("_truncated").cast("bigint").alias("truncated"),
                 F.sum(missing).cast("bigint").alias("missing_id"),
                 F.sum(bad).cast("bigint").alias("bad_id")))


def approx_distinct_hosts_per_event(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per event id, a HyperLogLog sketch estimate of its distinct hosts."""
    return (events.where(F.col("host").isNotNull()).groupBy("event_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("host", lg_k))
                 .cast("bigint").alias("hosts")))


def event_message_index(events: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(word, host, count)`` over non-stop message words per host."""
    msgs = events.where(F.col("host").isNotNull() & F.col("message").isNotNull()) \
                 .select("host", "message")
    tokens = normalized_token_rows(msgs, "message", "lower", True, drop_empty=True,
                                   keep=["host"])
    return count_by_key(remove_stop_words(tokens, stop_words), ["word", "host"])


def event_duplicate_records(events: DataFrame) -> DataFrame:
    """Host and record id pairs seen in more than one row, with page counts."""
    keyed = events.where(F.col("host").isNotNull() & F.col("record_id").isNotNull())
    return (keyed.groupBy("host", "record_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("log_path", "page_no").alias("pages"))
            .where(F.col("copies") > 1))


def event_attribute_counts(records: DataFrame, element: str = "Provider", attribute: str = "Name") -> DataFrame:
    """``(value, count)`` of records by an attribute of their first ``element`` tag.

    Records without the attribute are left out; :func:`event_attribute_stats`
    counts them.
    """
    values = records.select(tag_attribute(F.col("record"), element, attribute).alias("value"))
    return count_by_key(values.where(F.col("value").isNotNull()), "value")


def event_attribute_stats(records: DataFrame, element: str = "Provider", attribute: str = "Name") -> DataFrame:
    """One row: records ``counted`` by the attribute, and those ``missing`` it."""
    values = records.select(tag_attribute(F.col("record"), element, attribute).alias("value"))
    return values.agg(F.count("value").alias("counted"), F.count_if(F.col("value").isNull()).alias("missing"))


def logon_sessions(events: DataFrame, logon: int = 4624, logoff: int = 4634) -> DataFrame:
    """Each logon with the time of the logoff that directly follows it, if one does.

    Records of one host and user are ordered by time, then record id, then
    logons first.  They are ordered day by day, and each day's last record
    looks at the first of the next day, so a busy account spreads over tasks.
    Pages stored repeatedly count once.
    """
    used = events.where(F.col("event_id").isin(logon, logoff) & F.col("host").isNotNull() & F.col("user").isNotNull())
    used = used.dropDuplicates(["log_path", "page_no", "record_no"]).select(
        "host", "user", F.to_date("created_at").alias("day"),
        F.struct("created_at", "record_id", (F.col("event_id") == logoff).alias("ends")).alias("seen"))
    first = used.groupBy("host", "user", "day").agg(F.min("seen").alias("first"))
    later = F.lead("first").over(Window.partitionBy("host", "user").orderBy("day"))
    days = first.select("host", "user", "day", later.alias("later"))
    following = F.lead("seen").over(Window.partitionBy("host", "user", "day").orderBy("seen"))
    ordered = used.withColumn("following", following).join(days, ["host", "user", "day"])
    ordered = ordered.select("host", "user", "seen", F.coalesce("following", "later").alias("next"))
    return ordered.where(~F.col("seen.ends")).select(
        "host", "user", "seen.record_id", F.col("seen.created_at").alias("logon_at"),
        F.when(F.col("next.ends"), F.col("next.created_at")).alias("logoff_at"))


def events_before_shutdown(events: DataFrame, shutdown: int = 41, span_minutes: int = 60) -> DataFrame:
    """Event ids seen on a host within ``span_minutes`` before it shut down unexpectedly.

    ``(event_id, shutdowns, share, usual_share)``: how many shutdown records the
    id precedes, their share of all shutdown records, and the share of all
    records that the id precedes.  Equal times do not precede each other.
    Records without a host are left out and pages stored repeatedly count once.

    Each occurrence of an id covers the time up to the id's next occurrence, at
    most ``span_minutes``.  The records in these stretches are differences of a
    running count, so records are never paired.  Both are cut at fixed
    borders ``span_minutes`` apart, which spreads a busy host over many tasks.
    """
    span = span_minutes * 60_000_000
    hosted = events.where("host is not null").dropDuplicates(["log_path", "page_no", "record_no"])
    seen = materialize(hosted.groupBy("host", "event_id", wall_micros(F.col("created_at")).alias("at"))
                       .agg(F.count("*").alias("records")))
    slot = F.floor(F.col("at") / F.lit(span))
    marks = seen.select("host", "event_id", "at", F.explode(F.array(slot, slot + 1)).alias("slot"))
    following = F.lead("at").over(Window.partitionBy("host", "slot", "event_id").orderBy("at"))
    stretches = marks.withColumn("until", F.least(F.col("at") + span, following))
    borders = stretches.select("host", "slot", "event_id", F.inline(F.array(
        F.struct(F.col("until").alias("at"), F.lit(1).alias("sign")), F.struct("at", F.lit(-1).alias("sign")))))
    is_shutdown = F.when(F.col("event_id") == shutdown, F.col("records")).otherwise(0)
    counted = seen.select("host", slot.alias("slot"), "at", "records", is_shutdown.alias("shutdowns"))
    so_far = Window.partitionBy("host", "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    running = counted.unionByName(borders, allowMissingColumns=True).select(
        "event_id", "sign", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("records", "shutdowns")])
    preceded = running.where("sign is not null").groupBy("event_id").agg(
        *[F.sum(F.col("sign") * F.col(c)).alias(c) for c in ("records", "shutdowns")])
    total = lambda c: counted.select(F.sum(c)).scalar()
    return preceded.where("shutdowns > 0").select(
        "event_id", "shutdowns", (F.col("shutdowns") / total("shutdowns")).alias("share"),
        (F.col("records") / total("records")).alias("usual_share"))


# ---------------------------------------------------------------- table jobs


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_log_pages")


def _records(spark: SparkSession, root: str) -> DataFrame:
    return frame_event_records(_pages(spark, root))


def _events(spark: SparkSession, root: str, *fields: str) -> DataFrame:
    return extract_event_fields(_records(spark, root), fields or EVENT_COLUMNS)


def run_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return event_counts(_records(spark, root))


def run_event_stats(spark: SparkSession, root: str) -> DataFrame:
    return event_stats(_records(spark, root))


def run_frame_event_records(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root)


def run_extract_event_fields(spark: SparkSession, root: str) -> DataFrame:
    return _events(spark, root)


def run_event_counts_by_host(spark: SparkSession, root: str) -> DataFrame:
    """The event log count run on the ``Computer`` element: records per host text."""
    return event_counts(_records(spark, root), "Computer")


def run_event_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    return event_hourly_counts(_events(spark, root, "event_id", "created_at"))


def run_event_host_sessions(spark: SparkSession, root: str) -> DataFrame:
    return event_host_sessions(_events(spark, root, "host", "created_at"))


def run_event_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    return event_first_last_seen(_events(spark, root, "host", "event_id", "created_at"))


def run_event_top_ids_per_host(spark: SparkSession, root: str) -> DataFrame:
    return event_top_ids_per_host(_events(spark, root, "host", "event_id"))


def run_event_record_quality(spark: SparkSession, root: str) -> DataFrame:
    return event_record_quality(_pages(spark, root))


def run_approx_distinct_hosts_per_event(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_hosts_per_event(_events(spark, root, "event_id", "host"))


def run_event_message_index(spark: SparkSession, root: str) -> DataFrame:
    return event_message_index(_events(spark, root, "host", "message"), read_table(spark, root, "stop_list"))


def run_event_duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    return event_duplicate_records(_events(spark, root, "host", "record_id", "log_path", "page_no"))


def run_event_counts_by_provider(spark: SparkSession, root: str) -> DataFrame:
    """The event log count run on the ``Name`` attribute of ``Provider``."""
    return event_attribute_counts(_records(spark, root))


def run_logon_sessions(spark: SparkSession, root: str) -> DataFrame:
    return logon_sessions(_events(spark, root, "log_path", "page_no", "record_no", "event_id",
                                  "created_at", "host", "user", "record_id"))


def run_events_before_shutdown(spark: SparkSession, root: str) -> DataFrame:
    return events_before_shutdown(_events(spark, root, "log_path", "page_no", "record_no", "event_id",
                                          "created_at", "host"))
