"""Turn a raw corpus into packed training sequences.

The stages run in order, each over all that the one before it kept, and every
result is written as Parquet below the shared folder before the next begins.
All stages but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.decontaminate import drop_contaminated
from tallyframe.llm.line_templates import drop_recurring_lines
from tallyframe.llm.near_duplicates import drop_near_duplicates
from tallyframe.llm.packing import pack_documents
from tallyframe.llm.toxicity import drop_toxic
from tallyframe.session import fresh_dir
from tallyframe.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model of the labelled ones scores as toxic."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out lines that repeat a template of other documents."""
    cleaned = drop_recurring_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents out in training sequences, a row per piece."""
    return pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_templates", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_passages", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    target = fresh_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
