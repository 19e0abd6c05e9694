"""Delimited (CSV) exports and their typed read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shiftcast.sources.extracts import DELIMITED_TEXT, MissingColumnsError

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_delimited(df: DataFrame, path: str, order_by: list[str], sep: str = ";",
                     single_file: bool = False) -> None:
    """Write ``df`` sorted by ``order_by`` with a header, replacing any earlier export.

    A global sort range-partitions the rows, and part files are numbered in
    range order, so the folder read in file order is in sort order. Small
    bounded tables (one row per day) can ask for a single file.
    """
    ordered = df.orderBy(*order_by)
    if single_file:
        ordered = ordered.coalesce(1)
    (ordered.write.mode("overwrite").options(header=True, sep=sep, **DELIMITED_TEXT)
     .option("timestampFormat", TIMESTAMP_FORMAT).csv(path))


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ";") -> DataFrame:
    """Read an export with a declared schema; fail if the header lacks a column."""
    header = spark.read.options(header=False, sep=sep, **DELIMITED_TEXT).csv(path).limit(1).collect()
    names = [] if not header else [c for c in header[0] if c is not None]
    missing = [f.name for f in schema.fields if f.name not in names]
    if missing:
        raise MissingColumnsError(f"export at {path} lacks columns: {', '.join(missing)}")
    return (spark.read.options(header=True, sep=sep, multiLine=True, **DELIMITED_TEXT).option("enforceSchema", False)
            .option("timestampFormat", TIMESTAMP_FORMAT).option("mode", "FAILFAST")
            .schema(schema).csv(path))
