"""The current roster: the latest version of every contract-day.

A version is ordered by (loaded_at, batch_id, raw count texts, remarks): a
later arrival wins, and ties between different rows are broken by the raw
texts so the result never depends on input order or on how the batches were
grouped. Merging is the greatest version per natural key, which is
associative and idempotent, so the same function serves a one-shot load, an
incremental merge and a streaming micro-batch. A version holds the raw texts of
all counts, so only keys and versions are shuffled, once and unsorted, and the
typed columns are worked out from the versions that stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.operators.clean import clean_roster, count_columns, with_totals

NATURAL_KEY = ("day", "area", "shift", "role", "contract")
TIE_BREAK_TEXTS = ("posts", "no_shows", "vacations", "early_leaves", "trainings",
                   "suspensions", "remarks")
VERSION = "version"


def versioned_roster(raw: DataFrame) -> DataFrame:
    """Cleaned rows with a comparable ``version`` struct; rows lacking a key dropped."""
    version = F.struct(F.col("loaded_at"), F.col("batch_id"),
                       *(F.col(c).alias(f"raw_{c}") for c in TIE_BREAK_TEXTS))
    cleaned = clean_roster(raw.withColumn(VERSION, version), keep=(VERSION,))
    cond = F.lit(True)
    for k in NATURAL_KEY:
        cond = cond & F.col(k).isNotNull()
    return cleaned.where(cond)


def latest(versioned: DataFrame) -> DataFrame:
    """Keep the greatest version per natural key (columns and order unchanged)."""
    keyed = versioned.select(*NATURAL_KEY, VERSION).repartition(*NATURAL_KEY)
    best = keyed.groupBy(*NATURAL_KEY).agg(F.max(VERSION).alias(VERSION))
    texts = best.select(*NATURAL_KEY, VERSION, f"{VERSION}.loaded_at", f"{VERSION}.batch_id",
                        *(F.col(f"{VERSION}.raw_{c}").alias(c) for c in TIE_BREAK_TEXTS))
    return with_totals(texts.withColumns(count_columns())).select(*versioned.columns)


def current_roster(raw: DataFrame) -> DataFrame:
    """Current roster rows (with their version) from raw extract rows."""
    return latest(versioned_roster(raw))


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc("day", "month"))


def known_and_final(raw: DataFrame, known_before: dt.datetime, measures: tuple[str, ...]) -> DataFrame:
    """Daily sums per area, shift, role and day, as known at one moment and as they are now.

    Both the last version loaded before ``known_before`` (with its time zone) and the last
    one of all are found in one aggregation, so the extract is read once. A day without any
    earlier version has 0 in every ``*_known`` column.
    """
    moment = F.timestamp_micros(F.lit(int(known_before.timestamp() * 1_000_000)).cast("long"))
    row = F.struct(VERSION, *measures)
    versions = versioned_roster(raw).groupBy(*NATURAL_KEY).agg(
        F.max(row).alias("final"), F.max(F.when(F.col("loaded_at") < moment, row)).alias("known"))
    return versions.groupBy("area", "shift", "role", "day").agg(
        *(F.coalesce(F.sum(f"{when}.{m}"), F.lit(0)).cast("bigint").alias(f"{m}_{when}")
          for m in measures for when in ("known", "final")))
