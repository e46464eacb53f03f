"""Group near-duplicate documents by SuperMinHash banding and exact comparison.

Documents with equal shingle sets collapse into one class first, so copies
cost nothing later.  Classes that share a band key are candidates: each is
compared with the smallest class of its bucket, which joins a family of copies
to its origin without pairing the copies.  Where a bucket still holds several
groups after that, the signatures of the classes outside the first group are
compared with all others in blocks, and the promising pairs go to the same exact
comparison.  A link is made only from full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.frames import rows_with
from tallyframe.llm.graph import components
from tallyframe.llm.shingles import band_keys, shingle_sets, super_min_hash
from tallyframe.llm.words import pieces
from tallyframe.operators.rows import materialize
from tallyframe.sources.tables import read_table

SLOTS, BAND_ROWS = 128, 4  # at a similarity of 0.75 a pair shares no band once in 200,000
BLOCK = 256
# How far a signature's estimate may fall below the threshold: over four
# standard deviations of the estimate at 0.75.
SLACK = 0.16


def _set_key(found: np.ndarray) -> tuple[int, int]:
    """128 bits that identify a shingle set."""
    with np.errstate(over="ignore"):
        turned = (found ^ np.uint64(0x5851F42D4C957F2D)) * (found | np.uint64(1))
        return int(found.sum(dtype=np.uint64).view(np.int64)), int(turned.sum(dtype=np.uint64).view(np.int64))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text"):
            sets = shingle_sets(part.column("text"))
            signed = super_min_hash(sets, SLOTS)
            keys = np.array([_set_key(s) for s in sets], np.int64).reshape(-1, 2)
            sketch = signed.astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                pa.array([x.tobytes() for x in sketch], pa.binary()),
                pa.array(list(band_keys(signed, BAND_ROWS)), pa.list_(pa.int64())),
            ], ["id", "size", "key_a", "key_b", "sketch", "bands"])


def _to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text"):
            sets = pa.array([s.tobytes() for s in shingle_sets(part.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("id"), sets], ["id", "shingles"])


def _compare(a: pd.Series, b: pd.Series) -> pd.DataFrame:
    """How many shingles two sets share, and those of the second that are not in the first."""
    out = []
    for x, y in zip(a, b, strict=True):
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        same = np.isin(y, x, assume_unique=True)
        out.append((int(same.sum()), len(x), len(y), y[~same].view(np.int64)))
    return pd.DataFrame(out, columns=["shared", "size_a", "size", "foreign"])


def compare_sets(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Compare the full shingle sets of the pairs ``(a, b)`` of ids in ``texts``.

    Texts without words have no shingles and are linked with nothing.
    """
    pairs = materialize(pairs)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = materialize(rows_with(texts, wanted).mapInArrow(_to_sets, "id long, shingles binary"))
    one, other = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    compare = F.pandas_udf(_compare, "shared long, size_a long, size long, foreign array<long>")
    return (pairs.join(other, "b").join(one, "a").withColumn("found", compare("set_a", "set_b"))
            .select("a", "b", "found.*")
            .withColumn("linked", F.expr(f"shared > 0 and 100 * shared >= {percent} * (size_a + size - shared)")))


def _relations(star: DataFrame) -> DataFrame:
    """``(id, centre, shared, size, others)``: what limits a class's likeness to others.

    ``centre`` is the compared class that shares most shingles with it, and
    ``others`` the number of its remaining shingles that it has in common with
    any class around the same centre.
    """
    best = star.groupBy("b").agg(F.max(F.struct("shared", "a", "size", "foreign")).alias("best")).select(
        F.col("b").alias("id"), F.col("best.a").alias("centre"), "best.shared", "best.size", "best.foreign")
    foreign = best.select("id", "centre", F.explode("foreign").alias("shingle"))
    common = foreign.groupBy("centre", "shingle").count().where("count > 1").drop("count")
    others = foreign.join(common, ["centre", "shingle"]).groupBy("id").agg(F.count("*").alias("others"))
    return best.drop("foreign").join(others, "id", "left").fillna(0, "others")


def _promising(percent: int):
    """Pairs of two blocks of one bucket whose signatures agree well enough.

    Reports a pair only in the first band whose full key it shares; sketches are
    too short to tell, as they also agree by chance.  Two classes around
    one centre share at most what both share with it and what both have in
    common with others; where that is too little, they can't be linked.
    """
    @F.pandas_udf("array<struct<a: long, b: long>>")
    def promising(band: pd.Series, left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for which, x, y in zip(band, left, right, strict=True):
            sketch = lambda rows: np.frombuffer(b"".join(r["sketch"] for r in rows), np.uint8).reshape(-1, SLOTS)
            same = sketch(x)[:, None, :] == sketch(y)[None, :, :]
            keys = lambda rows: np.array([r["bands"] for r in rows], np.int64)
            shared = keys(x)[:, None, :] == keys(y)[None, :, :]
            near = (same.mean(axis=2) >= percent / 100 - SLACK) & (shared.argmax(axis=2) == which)
            of = lambda name: (np.array([r[name] for r in x])[:, None], np.array([r[name] for r in y])[None, :])
            near &= np.not_equal(*of("root"))
            most = np.minimum(*of("shared")) + np.minimum(*of("others"))
            near &= np.not_equal(*of("centre")) | (100 * most >= percent * (np.add(*of("size")) - most))
            out.append([{"a": min(x[i]["id"], y[j]["id"]), "b": max(x[i]["id"], y[j]["id"])}
                        for i, j in zip(*np.nonzero(near), strict=True)])
        return pd.Series(out)
    return promising


def _pairs_between_groups(buckets: DataFrame, classes: DataFrame, roots: DataFrame, relations: DataFrame,
                          percent: int) -> DataFrame:
    """Promising pairs in buckets that still hold classes of several groups."""
    placed = buckets.join(roots, buckets.id == roots.node, "left").select(
        "bucket", "band", "id", F.coalesce("root", "id").alias("root"))
    mixed = (placed.groupBy("bucket").agg(F.min("root").alias("first"), F.max("root").alias("last"),
                                         F.count("*").alias("members"))
             .where("first <> last"))
    # A centre that was compared with no smaller class is its own centre.
    known = classes.select("id", "sketch", "bands", F.col("size").alias("whole")).join(relations, "id", "left").select(
        "id", "sketch", "bands", F.coalesce("centre", "id").alias("centre"), F.coalesce("shared", "whole").alias("shared"),
        F.coalesce("size", "whole").alias("size"), F.coalesce("others", F.lit(0)).alias("others"))
    members = placed.join(mixed, "bucket").join(known, "id").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / BLOCK)))
    block = F.collect_list(F.struct("id", "root", "sketch", "bands", "centre", "shared", "size", "others"))
    right = members.groupBy("bucket", "band", "block").agg(block.alias("right")).drop("block")
    left = (members.where("root <> first").groupBy("bucket", "band", "block")
            .agg(block.alias("left")).drop("band", "block"))
    return (left.join(right, "bucket")
            .select(F.explode(_promising(percent)("band", "left", "right")).alias("pair"))
            .select("pair.a", "pair.b").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 75) -> DataFrame:
    """``(id, n_shingles, component)`` of each document.

    Two documents are linked when their sets of five-word shingles share at
    least ``percent`` of their union; ``component`` is the smallest id that a
    document reaches over links.  Null, empty and wordless texts link with
    nothing.  Rows without an id are left out.  Rows that repeat an id stay
    apart as rows, each with the component of its own text.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"),
                        F.col(f"`{text_col}`").cast("string").alias("text")).where("id is not null")
    signed = materialize(texts.mapInArrow(
        _sign, "id long, size long, key_a long, key_b long, sketch binary, bands array<long>"))
    filled = signed.where("size > 0")
    classes = materialize(
        filled.groupBy("size", "key_a", "key_b").agg(F.min(F.struct("id", "sketch", "bands")).alias("first"))
        .select("size", "key_a", "key_b", "first.*"))
    buckets = classes.select("id", F.posexplode("bands").alias("band", "bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a <> last")
    buckets = materialize(buckets.join(shared.select("bucket", "a"), "bucket"))
    star = materialize(compare_sets(
        buckets.where("a <> id").select("a", F.col("id").alias("b")).distinct(), texts, percent))
    groups = components(star.where("linked").select("a", "b"))
    more = compare_sets(_pairs_between_groups(buckets, classes, groups, _relations(star), percent), texts, percent)
    roots = components(groups.union(more.where("linked").select("b", "a")))
    classes = classes.join(roots, classes.id == roots.node, "left").select(
        "size", "key_a", "key_b", F.coalesce("root", "id").alias("component"))
    grouped = filled.select("id", "size", "key_a", "key_b").join(classes, ["size", "key_a", "key_b"])
    return (grouped.select("id", F.col("size").alias("n_shingles"), "component")
            .union(signed.where("size = 0").select("id", "size", "id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Keep one document of each group: the one with the smallest id.

    Rows without an id stay.
    """
    found = near_duplicates(docs, id_col, **options)
    dropped = found.where("id <> component").select(F.col("id").alias("_dropped_id")).distinct()
    return docs.join(dropped, F.col(f"`{id_col}`") == F.col("_dropped_id"), "left_anti")


def run_near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its shingle count, its group of near-duplicates and
    whether it is the one that a deduplicated corpus keeps."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))
