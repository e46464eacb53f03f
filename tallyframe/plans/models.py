"""Learned and statistical views over the corpus, the ledger and the logs.

* topic mixtures of corpus documents (online LDA over word counts);
* shop segments by how sales spread over categories (k-means on shares);
* daily sales forecasts per shop (least-squares trend plus weekday effect);
* hourly event-count anomalies per host (z-score against the host's usual
  count for that hour of day).

Model fitting uses Spark ML's distributed estimators; every feature table is
built with DataFrame aggregations.  Words and categories are hashed into a fixed
number of places, so a feature vector's size is bounded and none is left out.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, LDA
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import wall_hour
from tallyframe.operators.rows import materialize
from tallyframe.plans.events import extract_event_fields, frame_event_records
from tallyframe.plans.sales import dated_sales, sales_totals_long
from tallyframe.plans.text import kept_term_file_counts
from tallyframe.sources.tables import read_table


TERM_PLACES = 8192
CATEGORY_PLACES = 256


def _place(name: str, places: int) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(places)).cast("int").alias("place")


def _laid_out(found: str, places: int) -> Column:
    """An array of ``places`` numbers from ``(place, value)`` entries sorted by place."""
    zeros = lambda n: F.array_repeat(F.lit(0.0), n)
    before = lambda i: F.coalesce(F.get(F.col(found), i - 1)["place"] + 1, F.lit(0))
    filled = F.transform(found, lambda x, i: F.concat(zeros(x["place"] - before(i)), F.array(x["value"])))
    return F.concat(F.flatten(filled), zeros(places - 1 - F.element_at(found, -1)["place"]))


# ---------------------------------------------------------------- topics


def document_term_vectors(counts: DataFrame, places: int = TERM_PLACES) -> DataFrame:
    """``(file, features)``: sparse vectors of word counts.

    Every word counts at the place it hashes to; words that share one add up.
    Places that no word hashes to are closed up: a model would spend weight on
    them.
    """
    summed = materialize(counts.groupBy("file", _place("word", places).alias("hashed")).agg(
        F.sum("count").cast("double").alias("value")))
    used = summed.select("hashed").distinct()
    places = used.count()
    used = used.withColumn("place", F.row_number().over(Window.orderBy("hashed")) - 1)
    summed = summed.join(used, "hashed")
    per_doc = summed.groupBy("file").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("_found"))
    dense = per_doc.select("file", array_to_vector(_laid_out("_found", places)).alias("_dense"))
    # The assembler stores mostly empty vectors in sparse form.
    sized = VectorSizeHint(inputCol="_dense", size=places, handleInvalid="optimistic").transform(dense)
    return VectorAssembler(inputCols=["_dense"], outputCol="features").transform(sized).drop("_dense")


def topic_model_files(lines: DataFrame, stop_words: DataFrame, topics: int = 8,
                      max_iter: int = 20, places: int = TERM_PLACES, seed: int = 7) -> DataFrame:
    """``(file, topic, weight)``: each document's learned topic mixture.

    A document with no words besides stop words has no mixture and no rows.
    """
    vectors = materialize(document_term_vectors(kept_term_file_counts(lines, stop_words), places))
    model = LDA(k=topics, maxIter=max_iter, seed=seed, optimizer="online",
                featuresCol="features").fit(vectors)
    mixed = model.transform(vectors).select(
        "file", vector_to_array("topicDistribution").alias("_mix"))
    return mixed.select("file", F.posexplode("_mix").alias("topic", "weight")) \
                .select("file", F.col("topic").cast("int"), "weight")


# ---------------------------------------------------------------- shop segments


def shop_category_shares(ledger: DataFrame, places: int = CATEGORY_PLACES) -> DataFrame:
    """``(shop, total, top_category, top_share, shares)`` over finite totals.

    ``top_share`` is the largest category's part of the shop's total, null for
    a total of zero.  ``shares`` holds every category at the place it hashes
    to, as parts of the sum of sizes, so refunds can't blow them up.
    """
    totals = sales_totals_long(ledger).where(~F.isnan("total") & (F.abs("total") != float("inf")))
    largest_first = F.struct((-F.col("total")).alias("negated"), "category")
    placed = totals.groupBy("shop", _place("category", places)).agg(
        F.sum("total").alias("value"), F.sum(F.abs("total")).alias("size"), F.min(largest_first).alias("top"))
    shops = placed.groupBy("shop").agg(
        F.sum("value").alias("total"), F.sum("size").alias("size"), F.min("top").alias("top"),
        F.array_sort(F.collect_list(F.struct("place", "value"))).alias("_found"))
    share = lambda x: F.when(F.col("size") > 0, x / F.col("size")).otherwise(F.lit(0.0))
    return shops.select(
        "shop", "total", F.col("top.category").alias("top_category"),
        F.when(F.col("total") != 0, -F.col("top.negated") / F.col("total")).alias("top_share"),
        F.transform(_laid_out("_found", places), share).alias("shares"))


def shop_spend_clusters(ledger: DataFrame, segments: int = 4, seed: int = 7) -> DataFrame:
    """``(shop, segment, total, top_category, top_share)`` from k-means on shares."""
    shops = materialize(shop_category_shares(ledger).withColumn("features", array_to_vector("shares")))
    k = min(segments, shops.count())
    if k < 2:
        labelled = shops.withColumn("segment", F.lit(0))
    else:
        labelled = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(shops).transform(shops)
    return labelled.select("shop", F.col("segment").cast("int"), "total", "top_category", "top_share")


# ---------------------------------------------------------------- forecasts


def sales_forecast(ledger: DataFrame, horizon_days: int = 28) -> DataFrame:
    """``(shop, sale_date, forecast)`` for the days after the ledger's last date.

    Per shop, daily totals (finite amounts, days with sales) are fitted with
    a least-squares line over the day number; the slope is kept only when it
    is significant (|t| > 2), otherwise the shop's mean is the level.  Each
    weekday's mean residual is added after positive-part James-Stein
    shrinkage, so weekday effects at the noise level vanish.  All fits are
    per-shop aggregates, and each shop yields ``horizon_days`` rows.
    """
    daily = materialize(
        dated_sales(ledger).where(~F.isnan("amount") & (F.abs("amount") != float("inf")))
        .groupBy("shop", "sale_date").agg(F.sum("amount").alias("y")))
    x = F.datediff("sale_date", F.lit("2000-01-01")).cast("double")
    pts = daily.select("shop", "sale_date", x.alias("x"), "y",
                       F.dayofweek("sale_date").alias("dow"))
    sums = pts.groupBy("shop").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("y") * F.col("y")).alias("syy"))
    n = F.col("n")
    cxx = F.col("sxx") - n * F.col("mx") * F.col("mx")
    cxy = F.col("sxy") - n * F.col("mx") * F.col("my")
    cyy = F.col("syy") - n * F.col("my") * F.col("my")
    slope = F.when(cxx > 0, cxy / cxx).otherwise(F.lit(0.0))
    sse = F.greatest(cyy - slope * cxy, F.lit(0.0))
    se = F.sqrt(sse / (n - 2) / cxx)
    keep = (n > 2) & (cxx > 0) & (F.abs(slope) > 2 * se)
    fit = sums.select("shop", F.when(keep, slope).otherwise(F.lit(0.0)).alias("b"),
                      F.when(keep, F.col("my") - slope * F.col("mx")).otherwise(F.col("my")).alias("a"))
    resid = (pts.join(fit, "shop")
             .select("shop", "dow", (F.col("y") - F.col("a") - F.col("b") * F.col("x")).alias("r"))
             .groupBy("shop", "dow")
             .agg(F.avg("r").alias("eff"), F.var_samp("r").alias("v"),
                  F.count(F.lit(1)).alias("k")))
    shrink = F.greatest(F.lit(0.0), 1 - F.col("v") / (F.col("k") * F.col("eff") * F.col("eff")))
    season = resid.select("shop", "dow", F.when((F.col("k") > 1) & (F.col("eff") != 0),
                                                F.col("eff") * shrink).alias("season"))
    last = daily.select(F.max("sale_date")).scalar()
    days = F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))
    future = fit.select("shop", "a", "b", F.explode(days).alias("sale_date"))
    future = future.withColumn("dow", F.dayofweek("sale_date"))
    return (future.join(season, ["shop", "dow"], "left")
            .select("shop", "sale_date",
                    (F.col("a") + F.col("b") * F.datediff("sale_date", F.lit("2000-01-01"))
                     + F.coalesce("season", F.lit(0.0))).alias("forecast")))


# ---------------------------------------------------------------- anomalies


def event_count_anomalies(events: DataFrame, threshold: float = 3.0,
                          min_days: int = 5) -> DataFrame:
    """Host hours whose event count departs from the host's usual count.

    The usual count for a host and hour of day is the mean over the other days
    on which that host logged in that hour, so an outlier does not vouch for
    itself.  An hour is flagged when its z-score reaches ``threshold`` and at
    least ``min_days`` days are known.  The deviation is taken as no smaller
    than that of a count that arises by chance, the root of its mean.
    """
    hourly = (events.where(F.col("host").isNotNull())
              .groupBy("host", wall_hour(F.col("created_at")).alias("hour"))
              .agg(F.count(F.lit(1)).alias("count")))
    hourly = hourly.withColumn("hour_of_day", F.hour("hour"))
    base = hourly.groupBy("host", "hour_of_day").agg(
        F.sum("count").alias("_sum"), F.sum(F.col("count").cast("double") * F.col("count")).alias("_squares"),
        F.count(F.lit(1)).alias("_days"))
    scored = hourly.join(base, ["host", "hour_of_day"]).where(F.col("_days") >= max(min_days, 3))
    others = F.col("_days") - 1
    expected = (F.col("_sum") - F.col("count")) / others
    variance = (F.col("_squares") - F.col("count") * F.col("count") - others * expected * expected) / (others - 1)
    z = (F.col("count") - expected) / F.sqrt(F.greatest(variance, expected))
    return (scored.select("host", "hour", "count", expected.alias("expected"), z.alias("zscore"))
            .where(F.abs("zscore") >= threshold))


# ---------------------------------------------------------------- table jobs


def run_topic_model_files(spark: SparkSession, root: str) -> DataFrame:
    return topic_model_files(read_table(spark, root, "corpus_lines"), read_table(spark, root, "stop_list"))


def run_shop_spend_clusters(spark: SparkSession, root: str) -> DataFrame:
    return shop_spend_clusters(read_table(spark, root, "shop_ledger"))


def run_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    return sales_forecast(read_table(spark, root, "shop_ledger"))


def run_event_count_anomalies(spark: SparkSession, root: str) -> DataFrame:
    pages = read_table(spark, root, "event_log_pages")
    return event_count_anomalies(extract_event_fields(frame_event_records(pages), ("host", "created_at")))
