"""Reading raw extracts.

Extracts arrive either as Parquet files (one per extract) or as delimited
text with a header. Both are read lazily so that Catalyst can prune columns
and push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.sources import tables

ROSTER_COLUMNS = (
    "batch_id", "loaded_at", "day", "area", "shift", "role", "contract", "posts",
    "no_shows", "vacations", "early_leaves", "trainings", "suspensions", "remarks",
)
RESERVE_COLUMNS = ("reserve_id", "area", "shift", "role", "day", "posts", "loaded_at")
AREA_COLUMNS = ("area", "city", "state")
PAYROLL_COLUMNS = ("area", "shift", "role", "opened_on", "closed_on", "mean_salary")
SPEC_COLUMNS = ("measure", "window_days", "label", "auto", "lags", "selected")


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job needs."""


def require_columns(df: DataFrame, required: Iterable[str], what: str = "input") -> DataFrame:
    """Fail fast, naming every missing column, instead of deep inside a plan."""
    present = {c.lower() for c in df.columns}
    missing = [c for c in required if c.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def location(spark: SparkSession, data_dir: str, name: str) -> str:
    """The file or folder of the extract ``name``: ``.parquet``, or else ``.csv`` if only that exists."""
    path = f"{data_dir.rstrip('/')}/{name}"
    only_text = not tables.path_exists(spark, f"{path}.parquet") and tables.path_exists(spark, f"{path}.csv")
    return f"{path}.csv" if only_text else f"{path}.parquet"


def content_tag(spark: SparkSession, data_dir: str, names: Iterable[str]) -> str:
    """A short name for what these extracts hold now, whatever their format."""
    return tables.content_tag(spark, *(location(spark, data_dir, n) for n in names))


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the extract ``name`` from ``data_dir``: Parquet, or else ``;``-separated text."""
    path = location(spark, data_dir, name)
    if path.endswith(".csv"):
        return typed(read_delimited_extract(spark, path))
    return spark.read.parquet(path)


#: Columns that extracts carry as values rather than text.
LOAD_METADATA = {"batch_id": "bigint", "reserve_id": "bigint", "loaded_at": "timestamp", "window_days": "int",
                 "auto": "boolean", "selected": "boolean"}


def typed(text: DataFrame) -> DataFrame:
    """Give load metadata its type; lists of lags are comma-separated."""
    out = text.withColumns({c: F.col(c).cast(t) for c, t in LOAD_METADATA.items() if c in text.columns})
    if "lags" in text.columns:
        out = out.withColumn("lags", F.split("lags", ",").cast("array<int>"))
    return out


#: Text keeps its outer blanks and tabs; a quote inside quotes is doubled, so backslashes are plain text.
DELIMITED_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "quote": '"', "escape": '"'}


def read_delimited_extract(spark: SparkSession, path: str, sep: str = ";",
                           encoding: str = "UTF-8", line_breaks: bool = True) -> DataFrame:
    """Read a delimited export with header, every column as text.

    No sentinel is mapped to null here: the exact text ``NULL`` carries
    meaning for the count columns and is handled by the cleaning step. A field
    without any characters is null, quoted or not. Part files whose headers differ
    fail. Quoted values may hold line breaks, so one task reads each file; a large
    export that has none is split among tasks with ``line_breaks=False``.
    """
    text = (spark.read.options(header=True, sep=sep, encoding=encoding, inferSchema=False, enforceSchema=False,
                               multiLine=line_breaks, **DELIMITED_TEXT).csv(path))
    return without_empty_texts(text)


def without_empty_texts(text: DataFrame) -> DataFrame:
    return text.select(*(F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in text.columns))


def roster_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_columns(read_extract(spark, data_dir, "roster_extract"), ROSTER_COLUMNS,
                           "roster extract")


def reserve_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_columns(read_extract(spark, data_dir, "reserve_extract"), RESERVE_COLUMNS,
                           "reserve extract")


def area_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_columns(read_extract(spark, data_dir, "area_sites"), AREA_COLUMNS,
                           "area dictionary")


def payroll_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_columns(read_extract(spark, data_dir, "payroll_extract"), PAYROLL_COLUMNS,
                           "payroll extract")


def model_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_columns(read_extract(spark, data_dir, "model_specs"), SPEC_COLUMNS,
                           "model specs")
