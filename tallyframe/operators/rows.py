"""Per-row evaluation helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, *cols: Column) -> DataFrame:
    """Project ``cols`` so that each is computed once per row.

    The columns are produced by a one-row generator.  Catalyst does not push
    filters on generated columns below the generator, so a later filter on a
    costly parsed value (a status, a date) reads the computed value instead
    of repeating the parse inside the filter, and the parse runs where the
    rows are (after any redistribution), not earlier.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from the shared checkpoint folder.

    For an intermediate result that several branches of a job read (counts
    feeding both a join and a scalar, features read by every iteration of a
    model fit), this runs its lineage once instead of once per branch, and
    cuts the lineage so a lost executor recomputes nothing before it.  The
    files go to ``spark.checkpoint.dir``, which must name a shared folder.
    """
    from tallyframe.session import shared_dir
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
