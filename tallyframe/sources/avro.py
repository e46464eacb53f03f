"""Avro container files, read through a reader schema kept in a file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The short name needs the spark-avro package on the classpath; the file
# format class is the same reader and ships with the Spark distribution.
_AVRO_CANDIDATES = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")
_resolved: dict[int, str] = {}


def avro_format(spark: SparkSession) -> str:
    """The Avro format name that this session can load."""
    key = id(spark)
    if key not in _resolved:
        jvm = spark.sparkContext._jvm
        lookup = jvm.org.apache.spark.sql.execution.datasources.DataSource
        conf = spark._jsparkSession.sessionState().conf()
        for name in _AVRO_CANDIDATES:
            try:
                lookup.lookupDataSource(name, conf)
                _resolved[key] = name
                break
            except Exception:
                continue
        else:
            raise RuntimeError("no Avro data source on the classpath")
    return _resolved[key]


def read_schema_file(spark: SparkSession, schema_path: str) -> str:
    """The text of an Avro schema (``.avsc``) from any URI Spark can read."""
    rows = spark.read.text(schema_path, wholetext=True).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one schema file at {schema_path}")
    return rows[0][0]


def scan_avro(spark: SparkSession, paths: str | Sequence[str],
              schema_path: str | None = None, base_path: str | None = None) -> DataFrame:
    """Read Avro files, resolving records against the reader schema file."""
    reader = spark.read.format(avro_format(spark))
    if schema_path:
        reader = reader.option("avroSchema", read_schema_file(spark, schema_path))
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.load([paths] if isinstance(paths, str) else list(paths))


def year_from_path(path: F.Column, key: str = "regyear") -> F.Column:
    """The four characters after the first ``key=`` in a path, as an int.

    Anything other than four ASCII digits there fails the job, because a row
    without its partition year cannot be placed.
    """
    marker = f"{key}="
    pos = F.instr(path, marker)
    text = F.substring(path, pos + len(marker), 4)
    ok = (pos > 0) & text.rlike("^[0-9]{4}$")
    return F.when(ok, text.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"no four-digit {marker} in path: "),
                               F.coalesce(path, F.lit("null")))).cast("int"))
