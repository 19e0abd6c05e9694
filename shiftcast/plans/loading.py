"""Loading jobs: extracts -> cleaned tables -> daily tables -> exports.

Every job writes its table to the shared folder, replacing the previous
version, and returns the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from shiftcast.config import DEFAULT_CALENDAR, DEFAULT_SEGMENT
from shiftcast.operators import clean, marts
from shiftcast.plans import inputs
from shiftcast.sources import delimited, extracts, tables

SEG, CAL = DEFAULT_SEGMENT, DEFAULT_CALENDAR

DAILY_BASE_SCHEMA = StructType([StructField("day", DateType())] + [
    StructField(c, LongType()) for c in marts.DAILY_BASE_OUTPUT[1:]])


def _store(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return tables.save_and_reload(df, tables.table_path(spark, name))


def load_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned roster table: typed counts, trimmed keys, both absence totals."""
    return _store(spark, "roster", inputs.roster(spark, data_dir))


def load_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned standby-reserve table (ids dropped)."""
    return _store(spark, "reserve", inputs.reserve(spark, data_dir))


def load_area_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area dictionary trimmed of outer spaces."""
    return _store(spark, "area_sites", inputs.areas(spark, data_dir))


def standby_daily_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.standby_daily(inputs.reserve(spark, data_dir), inputs.areas(spark, data_dir), SEG)


def standby_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment standby posts per day (an area listed twice counts twice)."""
    return _store(spark, "standby_daily", standby_daily_frame(spark, data_dir))


def daily_base_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_base(inputs.roster(spark, data_dir), inputs.areas(spark, data_dir),
                            standby_daily_frame(spark, data_dir), SEG, CAL.train_start, CAL.cutoff)


def daily_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment's daily analytical table over the training period."""
    return _store(spark, "daily_base", daily_base_frame(spark, data_dir))


def area_mean_salary_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.area_mean_salary(inputs.payroll(spark, data_dir), SEG)


def area_mean_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary per area over active day-shift guard payroll records."""
    return _store(spark, "area_mean_salary", area_mean_salary_frame(spark, data_dir))


def table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled row counts of the loaded and derived tables."""
    roster = inputs.roster(spark, data_dir)
    roster_counts = roster.agg(
        F.count(F.lit(1)).alias("roster"),
        F.count_if(marts.in_span("day", CAL.train_start, CAL.cutoff)).alias("roster_train"),
        F.count_if(marts.in_span("day", CAL.holdout_start, CAL.holdout_end)).alias("roster_holdout"))
    roster_rows = roster_counts.select(F.inline(F.array(*(
        F.struct(F.lit(c).alias("label"), F.col(c).cast("bigint").alias("row_count"))
        for c in ("roster", "roster_train", "roster_holdout")))))
    counts = [
        roster_rows,
        marts.row_count(inputs.reserve(spark, data_dir), "reserve"),
        marts.row_count(inputs.areas(spark, data_dir), "area_sites"),
        marts.row_count(standby_daily_frame(spark, data_dir), "standby_daily"),
        marts.row_count(area_mean_salary_frame(spark, data_dir), "area_mean_salary"),
        marts.row_count(daily_base_frame(spark, data_dir), "daily_base"),
    ]
    return marts.table_audit(counts)


def export_daily_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily table as ';'-separated text with header, in day order."""
    table = daily_base(spark, data_dir)
    delimited.export_delimited(table, tables.table_path(spark, "exports/daily_base"), ["day"],
                               single_file=True)
    return table.orderBy("day")


def read_daily_base_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported daily table back with its declared schema."""
    export_daily_base(spark, data_dir)
    return delimited.read_delimited(spark, tables.table_path(spark, "exports/daily_base"),
                                    DAILY_BASE_SCHEMA)


def export_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the segment's cleaned roster rows of the holdout quarter, in day order."""
    rows = marts.segment_roster(inputs.roster(spark, data_dir), inputs.areas(spark, data_dir), SEG)
    rows = rows.where(marts.in_span("day", CAL.holdout_start, CAL.holdout_end))
    staged = _store(spark, "holdout_roster", rows)
    delimited.export_delimited(staged, tables.table_path(spark, "exports/holdout"), ["day"])
    return staged.orderBy("day")


def load_delimited_extracts(spark: SparkSession, data_dir: str, database: str = "staffing") -> DataFrame:
    """Load ``;``-separated extracts into named tables of ``database``; return the roster, read by name.

    The tables ``roster``, ``reserve``, ``area_sites`` and ``area_mean_salary`` replace those of
    earlier loads. All headers are checked before the first table is written.
    """
    def raw(name: str, columns: tuple[str, ...]) -> DataFrame:
        text = extracts.read_delimited_extract(spark, f"{data_dir.rstrip('/')}/{name}.csv")
        return extracts.typed(extracts.require_columns(text, columns, name))

    loaded = {
        "roster": clean.clean_roster(raw("roster_extract", extracts.ROSTER_COLUMNS)),
        "reserve": clean.clean_reserve(raw("reserve_extract", extracts.RESERVE_COLUMNS)),
        "area_sites": clean.clean_areas(raw("area_sites", extracts.AREA_COLUMNS)),
        "area_mean_salary": marts.area_mean_salary(
            clean.clean_payroll(raw("payroll_extract", extracts.PAYROLL_COLUMNS)), SEG),
    }
    return {name: tables.save_named(df, database, name) for name, df in loaded.items()}["roster"]


def standby_by_key_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standby posts per area, shift, role and day, all keys."""
    return marts.standby_by_key_daily(inputs.reserve(spark, data_dir))


def daily_base_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily analytical table for every area, shift and role."""
    return marts.daily_base_by_key(inputs.roster(spark, data_dir),
                                   marts.standby_by_key_daily(inputs.reserve(spark, data_dir)),
                                   CAL.train_start, CAL.cutoff)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span of reported days and gaps per area, shift and role."""
    return marts.series_coverage(inputs.roster(spark, data_dir))
