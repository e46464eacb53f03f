"""Incremental jobs that keep stored tables current as input files arrive.

Each job reads only the files that its
:class:`~tallyframe.sinks.stored.StoredTable` has not applied yet.  Their rows
form batches (days, months or year folders), merged oldest first, some per
commit.  The table records what it applied, so a restart applies nothing twice.
Each commit reads the previous version from storage, so lineage is cut there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import base_name
from tallyframe.operators.aggregate import count_by_key
from tallyframe.operators.joins import remove_stop_words
from tallyframe.operators.rows import materialize
from tallyframe.plans.events import extract_event_fields, frame_event_records
from tallyframe.plans.sales import BAD_AMOUNT, BAD_LINE, OK, parse_sales
from tallyframe.plans.text import normalized_token_rows, whitespace_token_rows
from tallyframe.plans.users import latest_per_id, users_by_regyear, users_of_years
from tallyframe.session import fresh_dir
from tallyframe.sinks.stored import StoredTable, apply_new_files
from tallyframe.sources.avro import year_from_path
from tallyframe.sources.files import union_inputs
from tallyframe.sources.tables import read_table

# Batches that one commit merges unless a job is told otherwise.
MONTHS, DAYS, YEARS = 12, 366, 4


def _add_into(state: DataFrame | None, delta: DataFrame, keys: list[str],
              values: list[str]) -> DataFrame:
    """Upsert by adding: keys present in both are summed, new keys inserted."""
    if state is None:
        return delta
    both = state.unionByName(delta)
    return both.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def _periods(ts: str, months: bool = False):
    """The day or month of a time as a batch, and the rows of consecutive batches.

    Those are a range on the column, which reaches the scan as pushed filters.
    """
    def within(group: list[str]) -> Column:
        first, last = (F.lit(b + "-01" if months else b).cast("date") for b in (group[0], group[-1]))
        after = F.add_months(last, 1) if months else F.date_add(last, 1)
        return (F.col(ts) >= first.cast("timestamp_ntz")) & (F.col(ts) < after.cast("timestamp_ntz"))

    return F.date_format(ts, "yyyy-MM" if months else "yyyy-MM-dd"), within


# ---------------------------------------------------------------- word counts


def word_count_merge(lines: DataFrame, table_path: str, months_per_commit: int = MONTHS,
                     max_commits: int | None = None) -> DataFrame:
    """Add the words of newly arrived lines, month by month (of ``ingested_at``), to stored counts."""
    spark = lines.sparkSession
    table = StoredTable(spark, table_path)

    def build(rows: DataFrame) -> dict[str, DataFrame]:
        counts = count_by_key(whitespace_token_rows(rows), ["word"])
        return {"counts": _add_into(table.read_state("counts"), counts, ["word"], ["count"])}

    apply_new_files(table, lines, *_periods("ingested_at", months=True), build, months_per_commit, max_commits)
    state = table.read_state("counts")
    return state if state is not None else spark.createDataFrame([], "word string, count bigint")


# ---------------------------------------------------------------- sales totals


def sales_totals_merge(ledger: DataFrame, table_path: str, days_per_commit: int = DAYS,
                       max_commits: int | None = None) -> DataFrame:
    """Add the sales of newly arrived lines, day by day (of ``received_at``), to stored totals."""
    spark = ledger.sparkSession
    table = StoredTable(spark, table_path)

    def build(rows: DataFrame) -> dict[str, DataFrame]:
        sold = parse_sales(rows).where(F.col("status") == OK)
        totals = sold.groupBy("shop", "category").agg(F.sum("amount").alias("total"))
        return {"totals": _add_into(table.read_state("totals"), totals, ["shop", "category"], ["total"])}

    apply_new_files(table, ledger, *_periods("received_at"), build, days_per_commit, max_commits)
    state = table.read_state("totals")
    return state if state is not None else spark.createDataFrame([], "shop string, category string, total double")


def sales_corrected_totals(ledger: DataFrame, table_path: str, days_per_commit: int = DAYS,
                           max_commits: int | None = None) -> DataFrame:
    """Keep totals in which a batch file sent again replaces its earlier delivery.

    A delivery is all rows with one ``source_file`` and ``received_at``, and
    arrives within one run; each of its lines counts once.  Only the latest
    delivery of a file counts, in whatever order they arrive.  What each file
    sold is stored beside the totals, so a replaced delivery can be taken out
    even if it held infinite amounts.  :func:`corrected_rejects` has the bad lines.
    """
    spark = ledger.sparkSession
    table = StoredTable(spark, table_path)
    pair, sums = ["shop", "category"], [F.sum("total").alias("total"), F.sum("lines").alias("lines")]

    def build(rows: DataFrame) -> dict[str, DataFrame]:
        files, sold, totals = (table.read_state(part) for part in ("files", "sold", "totals"))
        latest = rows.groupBy("source_file").agg(F.max("received_at").alias("received_at"))
        if files is not None:
            stored = files.select("source_file", F.col("received_at").alias("stored_at"))
            latest = latest.join(stored, "source_file", "left").where("stored_at is null or received_at > stored_at")
        # One short row per batch file: shuffling all lines to meet them would cost far more.
        lines = rows.join(F.broadcast(latest.select("source_file", "received_at")), ["source_file", "received_at"], "left_semi")
        parsed = parse_sales(lines.dropDuplicates(["source_file", "line_no"]), keep=("source_file", "received_at"))
        summed = materialize(parsed.groupBy("source_file", "received_at", "status", *pair).agg(
            F.sum("amount").alias("total"), F.count("*").alias("lines")))
        count = lambda status: F.sum(F.when(F.col("status") == status, F.col("lines")).otherwise(0))
        new_files = summed.groupBy("source_file", "received_at").agg(
            count(OK).alias("valid"), count(BAD_LINE).alias("bad_line"), count(BAD_AMOUNT).alias("bad_amount"))
        new_sold = summed.where(F.col("status") == OK).select("source_file", *pair, "total", "lines")
        if files is None:
            return {"files": new_files, "sold": new_sold, "totals": new_sold.groupBy(*pair).agg(*sums)}
        replaced = new_files.select("source_file")
        kept = sold.join(replaced, "source_file", "left_anti")
        # Only pairs that a replaced or a new delivery sold are summed up again.
        changed = sold.join(replaced, "source_file", "left_semi").select(*pair).union(new_sold.select(*pair)).distinct()
        sold = kept.unionByName(new_sold)
        again = sold.join(changed, pair, "left_semi").groupBy(*pair).agg(*sums)
        return {"files": files.join(replaced, "source_file", "left_anti").unionByName(new_files), "sold": sold,
                "totals": totals.join(changed, pair, "left_anti").unionByName(again)}

    apply_new_files(table, ledger, *_periods("received_at"), build, days_per_commit, max_commits)
    state = table.read_state("totals")
    return state if state is not None else spark.createDataFrame(
        [], "shop string, category string, total double, lines bigint")


def corrected_rejects(spark: SparkSession, table_path: str) -> DataFrame:
    """One row: the ``valid``, ``bad_line`` and ``bad_amount`` lines behind the corrected totals."""
    files = StoredTable(spark, table_path).read_state("files")
    return files.agg(*[F.sum(c).alias(c) for c in ("valid", "bad_line", "bad_amount")])


# ---------------------------------------------------------------- index refresh


def inverted_index_refresh(lines: DataFrame, stop_words: DataFrame, table_path: str, days_per_commit: int = DAYS,
                           max_commits: int | None = None) -> DataFrame:
    """Keep ``(path, word, count)`` postings of each path's latest version.

    A delivery (one ``ingested_at`` value of a path) replaces the stored
    postings of its path unless a later one is stored, whatever the order in
    which they arrive.  It arrives within one run.  The result is summed per
    document (base name).
    """
    spark = lines.sparkSession
    table = StoredTable(spark, table_path)

    def build(rows: DataFrame) -> dict[str, DataFrame]:
        latest = rows.groupBy("path").agg(F.max("ingested_at").alias("ingested_at"))
        versions, postings = table.read_state("versions"), table.read_state("postings")
        if versions is not None:
            newer = versions.select("path", F.col("ingested_at").alias("_stored"))
            latest = (latest.join(newer, "path", "left")
                      .where("_stored is null or ingested_at >= _stored").drop("_stored"))
        fresh = _path_postings(rows.join(latest, ["path", "ingested_at"], "left_semi"), stop_words)
        if versions is not None:
            fresh = postings.join(latest, "path", "left_anti").unionByName(fresh)
            latest = versions.join(latest, "path", "left_anti").unionByName(latest)
        return {"postings": fresh, "versions": latest}

    apply_new_files(table, lines, *_periods("ingested_at"), build, days_per_commit, max_commits)
    return stored_index(spark, table_path)


def _path_postings(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(path, word, count)`` over the given lines, stop words removed."""
    tokens = normalized_token_rows(lines.select("path", "line"), keep=["path"])
    kept = remove_stop_words(tokens, stop_words)
    return kept.groupBy("path", "word").agg(F.count(F.lit(1)).alias("count"))


def stored_index(spark: SparkSession, table_path: str) -> DataFrame:
    state = StoredTable(spark, table_path).read_state("postings")
    if state is None:
        return spark.createDataFrame([], "word string, file string, count bigint")
    return (state.groupBy("word", base_name(F.col("path")).alias("file"))
            .agg(F.sum("count").cast("bigint").alias("count")))


# ---------------------------------------------------------------- event counts


def event_daily_counts_upsert(pages: DataFrame, table_path: str, days_per_commit: int = DAYS,
                              max_commits: int | None = None) -> DataFrame:
    """Add usable records of newly arrived pages into per-day event id counts.

    Pages are identified by ``(log_path, page_no)``; a page already counted
    (in this or an earlier batch) is skipped, so a page delivered again counts
    once.  Seen pages are an appended part of the stored table.
    """
    spark = pages.sparkSession
    table = StoredTable(spark, table_path)
    page_key = ["log_path", "page_no"]

    def build(rows: DataFrame) -> dict[str, DataFrame]:
        rows, seen = rows.dropDuplicates(page_key), table.read_appended("pages")
        new_pages = rows if seen is None else rows.join(seen, page_key, "left_anti")
        events = extract_event_fields(frame_event_records(new_pages), ("event_id", "created_at"))
        counts = count_by_key(events.select(F.to_date("created_at").alias("day"), "event_id"), ["day", "event_id"])
        return {"counts": _add_into(table.read_state("counts"), counts, ["day", "event_id"], ["count"]),
                "pages": new_pages.select(*page_key)}

    apply_new_files(table, pages, *_periods("received_at"), build, days_per_commit, max_commits)
    state = table.read_state("counts")
    return state if state is not None else spark.createDataFrame(
        [], "day date, event_id int, count bigint")


# ---------------------------------------------------------------- user archive


def user_archive_latest(archive: DataFrame, table_path: str, years_per_commit: int = YEARS,
                        max_commits: int | None = None) -> DataFrame:
    """Merge year folders into one row per id, later years replacing earlier.

    Within a year, differing usernames resolve to the greatest non-null one.
    A folder that arrives after later years were merged changes nothing that
    they decided.
    """
    spark = archive.sparkSession
    table = StoredTable(spark, table_path)
    year = year_from_path(F.col("file_path"))

    def build(rows: DataFrame) -> dict[str, DataFrame]:
        fresh, state = users_by_regyear(rows.where("id is not null")), table.read_state("users")
        return {"users": latest_per_id(fresh if state is None else state.unionByName(fresh))}

    apply_new_files(table, archive, year, lambda years: year.isin([int(y) for y in years]), build,
                    years_per_commit, max_commits)
    state = table.read_state("users")
    return state if state is not None else spark.createDataFrame(
        [], "id bigint, username string, regyear int")


def sync_user_archive(users: DataFrame, table_path: str, imported: DataFrame | None = None) -> DataFrame:
    """Bring the stored user archive in line with the database, and return every change.

    The archive has a part ``regyear=YYYY`` per registration year, with each
    user once.  A run writes the years that a change touches, and they become
    visible in one commit together with the list of changes; a run that stops
    before leaves the archive as it was.  A table that holds nothing yet starts
    from the ``imported`` rows ``(id, username, regyear)``.

    A change is an ``insert``, a ``delete``, a ``move`` to another year, or a
    ``rename`` within the year.  Users without a registration date are not archived.
    """
    table = StoredTable(users.sparkSession, table_path)
    new = users.where("regdate is not null").select("id", "username", F.year("regdate").cast("int").alias("regyear"))
    old = archived_users(table)
    start = old is None
    if start:
        old = new.limit(0) if imported is None else latest_per_id(imported.where("id is not null"))
    old = old.select("id", F.col("username").alias("old_username"), F.col("regyear").alias("old_regyear"))
    change = (F.when(F.col("old_regyear").isNull(), "insert").when(F.col("regyear").isNull(), "delete")
              .when(F.col("old_regyear") != F.col("regyear"), "move")
              .when(~F.col("old_username").eqNullSafe(F.col("username")), "rename"))
    changes = materialize(old.join(new, "id", "full").select("id", change.alias("change"), "old_regyear", "old_username",
                                                            "regyear", "username").where("change is not null"))
    touched = new.select("regyear") if start else changes.select(F.explode(F.array("old_regyear", "regyear")).alias("regyear"))
    years = sorted(r.regyear for r in touched.where("regyear is not null").distinct().collect())
    if years:
        parts = {f"regyear={y}": users_of_years(users, [y]).drop("regyear") for y in years}
        table.commit(parts | {"changes": changes})
    return changes


def archived_users(table: StoredTable) -> DataFrame | None:
    """The users of all years of a stored archive, or None before its first sync."""
    names = sorted({p for c in table.commits() for p in c["parts"] if p.startswith("regyear=")})
    years = [table.read_state(p).withColumn("regyear", F.lit(int(p.partition("=")[2]))) for p in names]
    return union_inputs(years) if years else None


# ---------------------------------------------------------------- table jobs


def run_word_count_merge(spark: SparkSession, root: str) -> DataFrame:
    return word_count_merge(read_table(spark, root, "corpus_lines"),
                            fresh_dir(spark, "word_count_merge"))


def run_sales_totals_merge(spark: SparkSession, root: str) -> DataFrame:
    return sales_totals_merge(read_table(spark, root, "shop_ledger"),
                              fresh_dir(spark, "sales_totals_merge"))


def run_sales_corrected_totals(spark: SparkSession, root: str) -> DataFrame:
    """Shop and category totals over the latest delivery of every batch file."""
    return sales_corrected_totals(read_table(spark, root, "shop_ledger"), fresh_dir(spark, "sales_corrected_totals"))


def run_inverted_index_refresh(spark: SparkSession, root: str) -> DataFrame:
    return inverted_index_refresh(read_table(spark, root, "corpus_lines"),
                                  read_table(spark, root, "stop_list"),
                                  fresh_dir(spark, "inverted_index_refresh"))


def run_event_daily_counts_upsert(spark: SparkSession, root: str) -> DataFrame:
    return event_daily_counts_upsert(read_table(spark, root, "event_log_pages"),
                                     fresh_dir(spark, "event_daily_counts_upsert"))


def run_user_archive_latest(spark: SparkSession, root: str) -> DataFrame:
    return user_archive_latest(read_table(spark, root, "user_archive"),
                               fresh_dir(spark, "user_archive_latest"))


def run_sync_user_archive(spark: SparkSession, root: str) -> DataFrame:
    """The changes that bring the imported archive in line with the site's users."""
    return sync_user_archive(read_table(spark, root, "site_users"), fresh_dir(spark, "sync_user_archive"),
                             users_by_regyear(read_table(spark, root, "user_archive")))
