"""Daily analytical tables: standby, the segment's daily base, salaries, audit.

Aggregations run before joins so the shuffles carry one row per day (or per
key and day) rather than raw rows; Spark's partial aggregation combines rows
map-side, which also flattens the hot area's share of the raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.config import COUNT_COLUMNS, SERIES_KEYS, Segment

DAILY_SUM_COLUMNS = ("posts",) + COUNT_COLUMNS + ("employee_absences", "total_absences")
DAILY_BASE_OUTPUT = ("day", "posts", "standby", "no_shows", "vacations", "early_leaves",
                     "trainings", "suspensions", "employee_absences", "total_absences")


# Largest area list that is shipped to every task instead of shuffling the
# extract by area (the hot area would otherwise land in one task).
MAX_BROADCAST_AREAS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` when a count proves it small; otherwise leave the join to the planner."""
    return checked_broadcast(df, max_rows)[0]


def checked_broadcast(df: DataFrame, max_rows: int | None = None) -> tuple[DataFrame, bool]:
    """``(broadcast(df), True)`` when a count proves ``df`` small, else ``(df, False)``."""
    limit = MAX_BROADCAST_AREAS if max_rows is None else max_rows
    if df.count() <= limit:
        return F.broadcast(df), True
    return df, False


def segment_listings(areas: DataFrame, segment: Segment) -> DataFrame:
    """Listings of the segment's state and city (exact match), duplicates kept."""
    return (areas.where((F.col("state") == segment.state) & (F.col("city") == segment.city))
            .select("area"))


def segment_area_names(areas: DataFrame, segment: Segment) -> DataFrame:
    """Distinct segment area names, for membership tests."""
    return bounded_broadcast(segment_listings(areas, segment).distinct())


def in_span(col: str, start: dt.date, end: dt.date):
    return F.col(col).between(F.lit(start), F.lit(end))


def segment_sums(rows: DataFrame, areas: DataFrame, segment: Segment, group: list[str],
                 columns: tuple[str, ...], each_listing: bool = False) -> DataFrame:
    """Sum ``columns`` per ``group`` over the rows of the segment's areas.

    With ``each_listing`` an area listed twice counts twice (an inner join
    with the listings); otherwise membership counts once. A small area list
    is broadcast and filters the rows inside the scan stage. A list too large
    to broadcast is never joined with raw rows: the rows are first summed per
    area and group (map-side combining flattens a hot area to one row per task
    and group), and only those sums are shuffled against the list.
    """
    listings = segment_listings(areas, segment)
    if not each_listing:
        listings = listings.distinct()
    side, small = checked_broadcast(listings)
    how = "inner" if each_listing else "left_semi"
    if small:
        kept = rows.join(side, "area", how)
    else:
        kept = rows.groupBy("area", *group).agg(*(F.sum(c).alias(c) for c in columns)) \
            .join(side, "area", how)
    return kept.groupBy(*group).agg(*(F.sum(c).cast("bigint").alias(c) for c in columns))


def segment_roster(roster: DataFrame, areas: DataFrame, segment: Segment) -> DataFrame:
    """Roster rows of the segment: its role, shift and areas (listing twice counts once).

    The rows themselves are the output, so they cannot be combined first; the
    area list is broadcast after a size check, and beyond that adaptive
    execution splits the hot area's partition of the semi-join.
    """
    rows = roster.where((F.col("role") == segment.role) & (F.col("shift") == segment.shift))
    return rows.join(segment_area_names(areas, segment), "area", "left_semi").select(*roster.columns)


def standby_daily(reserve: DataFrame, areas: DataFrame, segment: Segment) -> DataFrame:
    """Standby posts per day for the segment.

    Every listing of an area counts (an area listed twice counts its posts
    twice). A null day forms its own group.
    """
    rows = reserve.where((F.col("role") == segment.role) & (F.col("shift") == segment.shift))
    sums = segment_sums(rows, areas, segment, ["day"], ("posts",), each_listing=True)
    return sums.select("day", F.col("posts").alias("standby"))


def daily_sums(roster: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    return roster.groupBy(*keys, "day").agg(
        *(F.sum(c).cast("bigint").alias(c) for c in DAILY_SUM_COLUMNS))


def daily_base(roster: DataFrame, areas: DataFrame, standby: DataFrame, segment: Segment,
               start: dt.date, end: dt.date) -> DataFrame:
    """The segment's daily table: eight daily sums plus standby headcount.

    Days without a (non-null-day) standby row drop out, as in an inner join.
    """
    rows = roster.where(in_span("day", start, end) & (F.col("role") == segment.role)
                        & (F.col("shift") == segment.shift))
    sums = segment_sums(rows, areas, segment, ["day"], DAILY_SUM_COLUMNS)
    return (sums.join(standby.where(F.col("day").isNotNull()), "day", "inner")
            .select(*DAILY_BASE_OUTPUT))


def area_mean_salary(payroll: DataFrame, segment: Segment) -> DataFrame:
    """Unweighted mean of the records' mean salaries per raw area text.

    Active records only: a null parsed end date (missing or unparseable).
    Role and shift must match exactly; padded values fail.
    """
    active = payroll.where(F.col("closed_on").isNull()
                           & (F.col("role") == segment.role) & (F.col("shift") == segment.shift))
    return active.groupBy("area").agg(F.avg("mean_salary").alias("mean_salary"))


def standby_by_key_daily(reserve: DataFrame) -> DataFrame:
    rows = reserve.where(F.col("day").isNotNull() & F.col("area").isNotNull()
                         & F.col("shift").isNotNull() & F.col("role").isNotNull())
    return rows.groupBy(*SERIES_KEYS, "day").agg(
        F.count(F.lit(1)).alias("assignments"),
        F.sum("posts").cast("bigint").alias("standby"))


def daily_base_by_key(roster: DataFrame, standby_by_key: DataFrame, start: dt.date,
                      end: dt.date) -> DataFrame:
    rows = roster.where(in_span("day", start, end) & F.col("area").isNotNull()
                        & F.col("shift").isNotNull() & F.col("role").isNotNull())
    sums = daily_sums(rows, SERIES_KEYS)
    cols = list(SERIES_KEYS) + list(DAILY_BASE_OUTPUT)
    return (sums.join(standby_by_key.select(*SERIES_KEYS, "day", "standby"),
                      list(SERIES_KEYS) + ["day"], "inner").select(*cols))


def series_coverage(roster: DataFrame) -> DataFrame:
    rows = roster.where(F.col("day").isNotNull() & F.col("area").isNotNull()
                        & F.col("shift").isNotNull() & F.col("role").isNotNull())
    agg = rows.groupBy(*SERIES_KEYS).agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count_distinct("day").alias("days_present"), F.count(F.lit(1)).alias("rows"))
    return agg.select(
        *SERIES_KEYS, "first_day", "last_day", "days_present",
        (F.datediff("last_day", "first_day") + 1 - F.col("days_present")).cast("bigint")
        .alias("days_missing"), "rows")


def row_count(df: DataFrame, label: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(label).alias("label"), "row_count")


def table_audit(counts: list[DataFrame]) -> DataFrame:
    """Stack labelled counts; the union is de-duplicated like SQL UNION."""
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.distinct()
