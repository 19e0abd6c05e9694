"""Data-quality, current-roster and reporting jobs."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.config import DEFAULT_CALENDAR, FORECAST_MEASURES, TOTAL_MEASURE
from shiftcast.operators import clean, current, marts, olap, quality, series
from shiftcast.plans import inputs
from shiftcast.sources import extracts, tables

CAL = DEFAULT_CALENDAR


def roster_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw roster rows with exact repeats removed."""
    return quality.exact_dedup(extracts.roster_extract(spark, data_dir))


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current roster with its month, worked out from the extract."""
    return current.with_month(current.current_roster(extracts.roster_extract(spark, data_dir)))


def merge_current_roster(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    """Merge raw extract rows into the current-roster table at ``table`` and return it.

    The latest version of each contract-day stays, whichever extract came first. Only the months
    that have new rows are read and rewritten; a list of folders, one per month, says what is current.
    """
    month = F.date_format("day", "yyyy-MM")
    number, folders = tables.current_folders(spark, table)
    new = current.current_roster(raw)
    if folders:
        # The months of an extract are few, whatever its size.
        new = tables.materialize(new, "new-roster-versions")
        touched = {r.month for r in new.select(month.alias("month")).distinct().collect()}
        before = [folders[m] for m in sorted(touched & folders.keys())]
        if before:
            new = current.latest(spark.read.parquet(*before).select(*new.columns).unionByName(new))
    folders = tables.replace_groups(new, table, month, number, folders)
    if not folders:
        return spark.createDataFrame([], new.schema)
    return spark.read.schema(new.schema).parquet(*(folders[m] for m in sorted(folders)))


def roster_upsert_latest(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Current roster: the latest version of each contract-day.

    The extract is merged into ``table``; without it, each extract folder has its own.
    """
    table = table or tables.table_path(spark, f"current_roster-{hashlib.sha1(data_dir.encode()).hexdigest()[:12]}")
    return merge_current_roster(spark, extracts.roster_extract(spark, data_dir), table).select(*clean.ROSTER_OUTPUT)


def roster_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing raw rows with the first failed check; passing rows go to the roster table.

    The check is a deterministic projection, so the two writes each scan the
    extract (one file listing, taken once) rather than first writing a full
    copy of it: two reads cost less than a write and two reads of the copy.
    """
    raw = extracts.roster_extract(spark, data_dir)
    split = quality.split_quarantine(raw)
    bad = split.where(F.col("reason").isNotNull())
    tables.write_table(bad, tables.table_path(spark, "roster_quarantine"))
    good = clean.clean_roster(split.where(F.col("reason").isNull()).drop("reason"))
    tables.write_table(good, tables.table_path(spark, "roster_validated"))
    return tables.read_table(spark, tables.table_path(spark, "roster_quarantine"))


def roster_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, sentinels, unparseable and fractional values per raw roster column."""
    return quality.quality_profile(extracts.roster_extract(spark, data_dir))


def roster_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, rows arriving more than two days after their working day."""
    return quality.late_arrivals(extracts.roster_extract(spark, data_dir))


def reserve_dedup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw reserve row per assignment id."""
    return quality.reserve_dedup_by_id(extracts.reserve_extract(spark, data_dir))


def area_dictionary_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas listed more than once, flagging conflicting city or state."""
    return quality.area_duplicates(inputs.areas(spark, data_dir))


def orphan_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas in roster or reserve rows missing from the area dictionary."""
    return quality.orphan_areas(inputs.roster(spark, data_dir), inputs.reserve(spark, data_dir),
                                inputs.areas(spark, data_dir))


def match_orphan_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan areas with the listed area that differs only in case, accents or spacing."""
    return quality.match_by_folded_name(orphan_areas(spark, data_dir), inputs.areas(spark, data_dir))


def absences_known_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily absences per series as known when training ended, beside their final values."""
    end = dt.datetime.combine(CAL.holdout_start, dt.time(), dt.timezone.utc)
    found = current.known_and_final(extracts.roster_extract(spark, data_dir), end, FORECAST_MEASURES)
    return found.where(marts.in_span("day", CAL.train_start, CAL.cutoff))


def absence_rates_by_area_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly absence totals and employee-absence rate per area."""
    return olap.rates_by_area_month(current_rows(spark, data_dir))


def weekday_absence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily employee absences per weekday and series, training period."""
    s = series.build_series(inputs.roster(spark, data_dir), CAL.train_start, CAL.holdout_end,
                            (TOTAL_MEASURE,))
    return olap.weekday_profile(s.where(F.col("day") <= F.lit(CAL.cutoff)))


def top_absence_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten areas with most no-shows in the 90 days up to the cutoff."""
    start = CAL.cutoff - dt.timedelta(days=89)
    return olap.top_areas(current_rows(spark, data_dir), start, CAL.cutoff, 10)


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of each area's daily no-shows."""
    return olap.approx_daily_quantiles(current_rows(spark, data_dir))


def approx_distinct_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct contracts per area and month."""
    return olap.approx_distinct_contracts(current_rows(spark, data_dir))
