"""Cleaning of the raw extracts into typed tables.

All cleaning is a single projection per extract (``withColumns`` collapses
into one Project node), so it fuses into the scan's whole-stage codegen and
never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.config import COUNT_COLUMNS, DROPPED_LEAVE_COLUMNS
from shiftcast.functions.text import parse_amount, parse_count, parse_iso_day, trim_spaces
from shiftcast.sources.extracts import (AREA_COLUMNS, PAYROLL_COLUMNS, RESERVE_COLUMNS,
                                        ROSTER_COLUMNS, require_columns)

ROSTER_OUTPUT = (
    "batch_id", "loaded_at", "day", "area", "shift", "role", "contract", "posts",
    "no_shows", "vacations", "early_leaves", "trainings", "suspensions", "remarks",
    "employee_absences", "total_absences",
)
RESERVE_OUTPUT = ("area", "shift", "role", "day", "posts", "loaded_at")


def _checked_sum(*cols: str):
    """Sum of int columns; null when any part is null or the sum overflows."""
    total = F.col(cols[0])
    for c in cols[1:]:
        total = F.try_add(total, F.col(c))
    return total.cast("int")


def count_columns() -> dict:
    """Typed posts and absence counts as expressions over their raw texts."""
    return {"posts": parse_count("posts", sentinel_is_zero=False)} | {
        c: parse_count(c, sentinel_is_zero=True) for c in COUNT_COLUMNS}


def roster_columns(df: DataFrame) -> dict:
    """Cleaned roster columns as expressions over the raw extract."""
    return {
        "day": parse_iso_day("day"),
        "area": trim_spaces("area"),
        "shift": trim_spaces("shift"),
        "role": trim_spaces("role"),
    } | count_columns()


def with_totals(df: DataFrame) -> DataFrame:
    """Add both absence totals to typed counts."""
    return df.withColumns({
        "employee_absences": _checked_sum("no_shows", "early_leaves", "suspensions"),
        "total_absences": _checked_sum("no_shows", "early_leaves", "suspensions",
                                       "vacations", "trainings"),
    })


def clean_roster(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed roster rows with both absence totals.

    The exact text ``NULL`` is 0 in the five absence columns; any other bad
    value is null and nulls the totals it belongs to. Repeated rows are kept.
    Columns named in ``keep`` are carried through after the cleaned ones.
    """
    require_columns(raw, ROSTER_COLUMNS, "roster extract")
    df = raw.drop(*DROPPED_LEAVE_COLUMNS).withColumns(roster_columns(raw))
    return with_totals(df).select(*ROSTER_OUTPUT, *keep)


def clean_reserve(raw: DataFrame) -> DataFrame:
    """Typed standby assignments; ids dropped, ``NULL`` posts stay null."""
    require_columns(raw, RESERVE_COLUMNS, "reserve extract")
    return raw.select(
        trim_spaces("area").alias("area"),
        trim_spaces("shift").alias("shift"),
        trim_spaces("role").alias("role"),
        parse_iso_day("day").alias("day"),
        parse_count("posts", sentinel_is_zero=False).alias("posts"),
        F.col("loaded_at"),
    )


def clean_areas(raw: DataFrame) -> DataFrame:
    """Area dictionary with outer spaces trimmed; duplicates are kept."""
    require_columns(raw, AREA_COLUMNS, "area dictionary")
    return raw.select(*(trim_spaces(c).alias(c) for c in AREA_COLUMNS))


def clean_payroll(raw: DataFrame) -> DataFrame:
    """Payroll records with parsed dates and salary; text is not trimmed."""
    require_columns(raw, PAYROLL_COLUMNS, "payroll extract")
    return raw.select(
        "area", "shift", "role",
        parse_iso_day("opened_on").alias("opened_on"),
        parse_iso_day("closed_on").alias("closed_on"),
        parse_amount("mean_salary").alias("mean_salary"),
    )
