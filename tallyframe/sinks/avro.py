"""Year-partitioned, deflate-compressed Avro archives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyframe.sources.avro import avro_format


def write_avro_partitions(df: DataFrame, path: str, by: str,
                          replace: Sequence[int] | None = None) -> None:
    """Write ``df`` under ``by=VALUE`` folders, replacing only those values.

    Dynamic partition overwrite replaces exactly the folders that receive
    rows and leaves all others untouched.  A value listed in ``replace`` that
    receives no rows is cleared too, so a rerun of a year that lost its rows
    does not keep stale files; the write itself counts each value's rows, so
    the source is read once.  Rewriting is idempotent: a rerun after a stop
    leaves every partition written exactly once.
    """
    spark = df.sparkSession
    fmt = avro_format(spark)
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    written = Observation()
    if replace:
        df = df.observe(written, *[F.count_if(F.col(by) == v).alias(str(v)) for v in dict.fromkeys(replace)])
    try:
        (df.write.format(fmt).mode("overwrite").partitionBy(by)
           .option("compression", "deflate").save(path))
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
    if replace:
        rows = written.get
        for value in [v for v in dict.fromkeys(replace) if not rows[str(v)]]:
            # Overwriting the year's folder with no rows empties it, as a
            # full import of that year would.
            (spark.createDataFrame([], df.schema).drop(by).write.format(fmt).mode("overwrite")
               .option("compression", "deflate").save(f"{path.rstrip('/')}/{by}={value}"))
