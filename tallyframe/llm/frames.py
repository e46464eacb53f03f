"""Small DataFrame helpers that the text operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = 1 << 26


def whole_rows(docs: DataFrame, text_col: str) -> DataFrame:
    """``(row, text)``: each row as one struct beside the text to work on.

    An operator can then add columns of any name without clashing with those
    of its input, and hand the rows back with ``select("row.*")``.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(f"`{text_col}`").cast("string").alias("text"))


def crc_fold(key: Column, folds: int) -> Column:
    """A fold number from 0 to ``folds - 1`` that depends on the key alone."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds


def rows_with(docs: DataFrame, wanted: DataFrame, key: str = "id") -> DataFrame:
    """The rows of ``docs`` whose ``key`` is in ``wanted``.

    A bitmap of the wanted keys, of ``MARKS`` bits whatever their number, drops
    most other rows where they are read, so that their texts are not shuffled
    only to be thrown away.  A join then decides on the rest exactly.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(MARKS))
    words = (wanted.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toArrow())
    marks = np.zeros(MARKS // 64, np.int64)
    marks[words["word"].to_numpy()] = words["bits"].to_numpy()

    @F.arrow_udf("boolean")
    def marked(slots: pa.Array) -> pa.Array:
        at = slots.to_numpy()
        return pa.array((marks[at >> 6] >> (at & 63) & 1).astype(bool))

    return docs.where(marked(slot)).join(wanted, key, "left_semi")
