"""Ledger jobs: sales totals from raw tab-separated lines, rejects and reports.

A ledger line is ``DATE<TAB>SHOP<TAB>CATEGORY<TAB>AMOUNT``.  Trailing tabs are
removed and the rest is split at tabs; anything but four fields is a bad
line.  Shop and category are lower-cased but never trimmed.  The amount reads
every comma as a decimal point and must be a number that
``Double.parseDouble`` accepts, else the line is a bad amount.  The date is
only read where a report needs it (``MM/DD/YYYY``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import mdy_date
from tallyframe.functions.numbers import decimal_comma_amount
from tallyframe.functions.render import render_sorted_map
from tallyframe.operators.aggregate import nest_to_map, top_k_per_group
from tallyframe.operators.rows import evaluate_once, materialize
from tallyframe.sinks.text import write_kv_text
from tallyframe.sources.tables import read_table

OK, BAD_LINE, BAD_AMOUNT = "ok", "bad_line", "bad_amount"


def parse_sales(ledger: DataFrame, column: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line with ``status``, ``shop``, ``category``, ``amount``, ``date_text``.

    ``shop`` and ``category`` are set for ok and bad-amount lines, ``amount``
    only for ok lines.
    """
    fields = F.split(F.regexp_replace(F.col(column), "\t+\\z", ""), "\t", -1)
    f = F.col("_f")
    four_c = F.col("_four")
    amount_c = F.col("_amount")
    split_rows = ledger.select(*keep, fields.alias("_f"))
    with_amount = split_rows.select(*keep, "_f", (F.size(f) == 4).alias("_four")).select(
        *keep, "_f", "_four", F.when(four_c, decimal_comma_amount(F.get(f, 3))).alias("_amount"))
    return evaluate_once(
        with_amount,
        *[F.col(k) for k in keep],
        F.when(~four_c, F.lit(BAD_LINE))
         .when(amount_c.isNull(), F.lit(BAD_AMOUNT))
         .otherwise(F.lit(OK)).alias("status"),
        F.when(four_c, F.lower(F.get(f, 1))).alias("shop"),
        F.when(four_c, F.lower(F.get(f, 2))).alias("category"),
        amount_c.alias("amount"),
        F.when(four_c, F.get(f, 0)).alias("date_text"),
    )


def valid_sales(ledger: DataFrame, with_date: bool = False) -> DataFrame:
    """Valid sales: ``shop``, ``category``, ``amount`` (and ``sale_date``)."""
    parsed = parse_sales(ledger).where(F.col("status") == OK)
    cols = [F.col("shop"), F.col("category"), F.col("amount")]
    if with_date:
        cols.append(mdy_date(F.col("date_text")).alias("sale_date"))
    return parsed.select(*cols)


def dated_sales(ledger: DataFrame) -> DataFrame:
    """Valid sales whose date is a readable ``MM/DD/YYYY`` date."""
    valid = parse_sales(ledger).where(F.col("status") == OK)
    dated = evaluate_once(valid, F.col("shop"), F.col("category"), F.col("amount"),
                          mdy_date(F.col("date_text")).alias("sale_date"))
    return dated.where(F.col("sale_date").isNotNull())


def sales_totals_long(ledger: DataFrame) -> DataFrame:
    """``(shop, category, total, lines)`` over valid sales."""
    return (valid_sales(ledger).groupBy("shop", "category")
            .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("lines")))


def sales_totals(ledger: DataFrame) -> DataFrame:
    """``(shop, totals)``: each shop's map of category to total."""
    return nest_to_map(sales_totals_long(ledger), "shop", "category", "total", "totals")


def sales_reject_counts(ledger: DataFrame) -> DataFrame:
    """One row: ``bad_line``, ``bad_amount`` and ``valid`` line counts."""
    parsed = parse_sales(ledger)
    return parsed.agg(F.count_if(F.col("status") == BAD_LINE).alias("bad_line"),
                      F.count_if(F.col("status") == BAD_AMOUNT).alias("bad_amount"),
                      F.count_if(F.col("status") == OK).alias("valid"))


def write_sales_totals(totals: DataFrame, path: str, single_file: bool = False) -> None:
    """``shop<TAB>{{category:total},...}`` lines, by category and shop bytes."""
    write_kv_text(totals, "shop", render_sorted_map(F.col("totals")), path,
                  single_file=single_file)


def render_sales_totals(totals: DataFrame) -> DataFrame:
    return totals.select("shop", render_sorted_map(F.col("totals")).alias("totals_text"))


def clean_sales_lines(ledger: DataFrame) -> DataFrame:
    """One typed row per ledger line with its status (see module doc)."""
    keep = ("source_file", "line_no", "received_at")
    parsed = parse_sales(ledger, keep=keep)
    return parsed.select(
        *keep, "status", "shop", "category", "amount",
        F.when(F.col("status") != BAD_LINE, mdy_date(F.col("date_text"))).alias("sale_date"))


def split_clean_and_quarantine(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: ok sales, and rejected lines with raw text."""
    keep = ("source_file", "line_no", "received_at", "line")
    parsed = parse_sales(ledger, keep=keep)
    clean = parsed.where(F.col("status") == OK).select(
        "source_file", "line_no", "received_at", "shop", "category", "amount",
        mdy_date(F.col("date_text")).alias("sale_date"))
    quarantine = parsed.where(F.col("status") != OK).select(
        "source_file", "line_no", "received_at", "line", "status")
    return clean, quarantine


def write_clean_and_quarantine(ledger: DataFrame, clean_path: str, quarantine_path: str,
                               mode: str = "overwrite") -> None:
    """Write the clean sales table and the quarantine table as parquet."""
    clean, quarantine = split_clean_and_quarantine(ledger)
    clean.write.mode(mode).parquet(clean_path)
    quarantine.write.mode(mode).parquet(quarantine_path)


def sales_rejects_by_file(ledger: DataFrame) -> DataFrame:
    """Per batch file: ``lines``, ``bad_line`` and ``bad_amount`` counts."""
    parsed = parse_sales(ledger, keep=("source_file",))
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == BAD_LINE).alias("bad_line"),
        F.count_if(F.col("status") == BAD_AMOUNT).alias("bad_amount"))


def sales_daily_totals(ledger: DataFrame) -> DataFrame:
    """``(sale_date, shop, total, lines)`` over dated valid sales."""
    return (dated_sales(ledger).groupBy("sale_date", "shop")
            .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("lines")))


def sales_monthly_rollup(ledger: DataFrame) -> DataFrame:
    """Month and category totals with month subtotals and a grand total.

    Null in ``category`` (or in both columns) marks a subtotal row; real
    categories are never null.
    """
    sales = dated_sales(ledger).select(
        F.trunc("sale_date", "month").alias("month"), "category", "amount")
    return (sales.rollup("month", "category")
            .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("lines")))


def top_categories_per_shop(ledger: DataFrame, k: int = 3) -> DataFrame:
    """Each shop's ``k`` largest categories: ``(shop, rank, category, total)``.

    Spark orders NaN above every number, so a NaN total ranks first.
    """
    totals = sales_totals_long(ledger)
    ranked = top_k_per_group(totals, "shop",
                             [F.col("total").desc(), F.col("category").asc()], k)
    return ranked.select("shop", F.col("rank").cast("int"), "category", "total")


def shop_category_share(ledger: DataFrame) -> DataFrame:
    """Each category's ``share`` of its shop's total (null for a zero total)."""
    totals = sales_totals_long(ledger)
    shop_totals = totals.groupBy("shop").agg(F.sum("total").alias("shop_total"))
    joined = totals.join(shop_totals, "shop")
    return joined.select(
        "shop", "category", "total", "shop_total",
        F.when(F.col("shop_total") != 0, F.col("total") / F.col("shop_total")).alias("share"))


def sales_running_totals(ledger: DataFrame) -> DataFrame:
    """Per shop and sale day: ``day_total`` and the ``running_total`` so far."""
    daily = (dated_sales(ledger).groupBy("shop", "sale_date")
             .agg(F.sum("amount").alias("day_total")))
    w = (Window.partitionBy("shop").orderBy("sale_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("shop", "sale_date", "day_total",
                        F.sum("day_total").over(w).alias("running_total"))


def sales_yoy_growth(ledger: DataFrame) -> DataFrame:
    """Per shop, category and year: ``total``, ``prev_total`` and ``growth``."""
    yearly = (dated_sales(ledger)
              .groupBy("shop", "category", F.year("sale_date").alias("year"))
              .agg(F.sum("amount").alias("total")))
    w = Window.partitionBy("shop", "category").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev = F.when(prev_year == F.col("year") - 1, F.lag("total").over(w))
    out = yearly.select("shop", "category", F.col("year").cast("int"), "total",
                        prev.alias("prev_total"))
    return out.withColumn(
        "growth", F.when(F.col("prev_total") != 0, F.col("total") / F.col("prev_total") - 1))


def sales_duplicate_lines(ledger: DataFrame) -> DataFrame:
    """Lines (file, line number) stored more than once: copies and deliveries."""
    return (ledger.groupBy("source_file", "line_no")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("received_at").alias("deliveries"))
            .where(F.col("copies") > 1))


def sales_amount_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of finite sale amounts per category.

    Each task keeps a bounded quantile summary per category (Greenwald-Khanna
    with relative error 1/accuracy), so a hot category costs no more memory.
    """
    finite = valid_sales(ledger).where(~F.isnan("amount") & (F.abs("amount") != F.lit(float("inf"))))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (finite.groupBy("category").agg(q.alias("_q"))
            .select("category", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def sales_late_lines(ledger: DataFrame, limit: int = 30) -> DataFrame:
    """How many days after their sale date the lines of each batch file arrived.

    ``late_lines`` are older than ``limit`` days; ``p99_days`` is the least age
    that 99 percent of the file's sales do not exceed.
    """
    valid = parse_sales(ledger, keep=("source_file", "received_at")).where(F.col("status") == OK)
    aged = evaluate_once(valid, F.col("source_file"), F.date_diff(
        F.to_date("received_at"), mdy_date(F.col("date_text"))).alias("age"))
    p99 = F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY age)")
    return (aged.where(F.col("age").isNotNull()).groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("age") > limit).alias("late_lines"),
                 p99.cast("int").alias("p99_days"), F.max("age").alias("max_days")))


def shop_reporting_gaps(ledger: DataFrame, min_days: int = 7) -> DataFrame:
    """Spans of at least ``min_days`` days in which a shop reported no sale.

    A span ends before the shop's next sale; one without a next sale lasts up to
    the newest sale date of any shop.
    """
    days = materialize(dated_sales(ledger).select("shop", "sale_date").distinct())
    newest = days.select(F.max("sale_date")).scalar()
    following = F.lead("sale_date").over(Window.partitionBy("shop").orderBy("sale_date"))
    gaps = days.select("shop", F.col("sale_date").alias("last_sale"), following.alias("next_sale"))
    length = F.coalesce(F.date_diff("next_sale", "last_sale") - 1, F.date_diff(newest, F.col("last_sale")))
    return gaps.withColumn("days", length).where(F.col("days") >= min_days)


def sales_restatements(ledger: DataFrame) -> DataFrame:
    """Each sale month's sales as the books stood at the end of every report month.

    ``(report_month, sale_month, total, lines)``.  Report months are those in
    which a delivery arrived, a delivery being all rows with one ``source_file``
    and ``received_at``.  The books of a month hold the latest delivery of each
    file received by its end, with each line once.  Sales without a readable
    date and NaN or infinite amounts are left out.

    Deliveries are first summed by the span of months in which they counted, so
    only these sums, not the sales, are repeated for each report month.
    """
    month = lambda at: F.trunc(F.to_date(at), "month")
    deliveries = materialize(ledger.groupBy("source_file", month("received_at").alias("since"))
                             .agg(F.max("received_at").alias("received_at")))
    reports = deliveries.select(F.col("since").alias("report_month")).distinct()
    replaced = F.lead("since").over(Window.partitionBy("source_file").orderBy("since"))
    standing = deliveries.withColumn("until", F.coalesce(F.add_months(replaced, -1), reports.select(
        F.max("report_month")).scalar()))

    keys = ["source_file", "received_at"]
    parsed = parse_sales(ledger, keep=(*keys, "line_no")).where(F.col("status") == OK)
    sales = evaluate_once(parsed, *keys, "line_no", "amount", month(mdy_date(F.col("date_text"))).alias("sale_month"))
    # The comparison is false for NaN and infinite amounts.
    counted = sales.where(F.col("sale_month").isNotNull() & (F.abs("amount") < float("inf")))
    sums = (counted.dropDuplicates([*keys, "line_no"]).join(standing, keys)
            .groupBy("since", "until", "sale_month").agg(F.sum("amount").alias("total"), F.count("*").alias("lines")))
    repeated = sums.select("sale_month", "total", "lines", F.explode(F.sequence(
        "since", "until", F.expr("interval 1 month"))).alias("report_month"))
    return (repeated.join(reports, "report_month", "left_semi").groupBy("report_month", "sale_month")
            .agg(F.sum("total").alias("total"), F.sum("lines").alias("lines")))


# ---------------------------------------------------------------- table jobs


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_ledger")


def run_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    return sales_totals(_ledger(spark, root))


def run_sales_totals_text(spark: SparkSession, root: str) -> DataFrame:
    """The totals as the text lines they are written as: ``(shop, totals_text)``."""
    return render_sales_totals(run_sales_totals(spark, root))


def run_sales_totals_long(spark: SparkSession, root: str) -> DataFrame:
    return sales_totals_long(_ledger(spark, root))


def run_sales_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    return sales_reject_counts(_ledger(spark, root))


def run_clean_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    return clean_sales_lines(_ledger(spark, root))


def run_sales_rejects_by_file(spark: SparkSession, root: str) -> DataFrame:
    return sales_rejects_by_file(_ledger(spark, root))


def run_sales_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    return sales_daily_totals(_ledger(spark, root))


def run_sales_monthly_rollup(spark: SparkSession, root: str) -> DataFrame:
    return sales_monthly_rollup(_ledger(spark, root))


def run_top_categories_per_shop(spark: SparkSession, root: str) -> DataFrame:
    return top_categories_per_shop(_ledger(spark, root))


def run_shop_category_share(spark: SparkSession, root: str) -> DataFrame:
    return shop_category_share(_ledger(spark, root))


def run_sales_running_totals(spark: SparkSession, root: str) -> DataFrame:
    return sales_running_totals(_ledger(spark, root))


def run_sales_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    return sales_yoy_growth(_ledger(spark, root))


def run_sales_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    return sales_duplicate_lines(_ledger(spark, root))


def run_sales_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sales_amount_quantiles(_ledger(spark, root))


def run_sales_late_lines(spark: SparkSession, root: str) -> DataFrame:
    return sales_late_lines(_ledger(spark, root))


def run_shop_reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    return shop_reporting_gaps(_ledger(spark, root))


def run_sales_restatements(spark: SparkSession, root: str) -> DataFrame:
    return sales_restatements(_ledger(spark, root))
