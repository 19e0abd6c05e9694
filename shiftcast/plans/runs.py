"""Restartable multi-stage runs and incremental refreshes.

State lives in the shared folder: a stage is finished when its marker file
exists, and its table is written to a staging folder and renamed into place,
so a stop never leaves a partial table behind and a restart skips finished
stages. The incremental daily table adds newly landed rows to stored sums.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.config import DEFAULT_CALENDAR, DEFAULT_SEGMENT, SERIES_MEASURES
from shiftcast.operators import clean, marts, models, series
from shiftcast.plans import forecasting, inputs
from shiftcast.plans.loading import DAILY_BASE_SCHEMA
from shiftcast.sources import extracts, tables

SEG, CAL = DEFAULT_SEGMENT, DEFAULT_CALENDAR


def _tag(data_dir: str) -> str:
    return hashlib.sha1(data_dir.encode()).hexdigest()[:12]


def _content(spark: SparkSession, data_dir: str) -> str:
    """Names the extracts as they are now, so that a run after new rows starts afresh."""
    names = ("roster_extract", "reserve_extract", "area_sites", "payroll_extract", "model_specs")
    return extracts.content_tag(spark, data_dir, names)


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s, d = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
    fs = s.getFileSystem(conf)
    if fs.exists(d):
        fs.delete(d, True)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise RuntimeError(f"could not move {src} to {dst}")


class StageRunner:
    """Run named stages once; each writes one table atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def done(self, name: str) -> bool:
        return tables.path_exists(self.spark, f"{self.root}/_done/{name}")

    def run(self, name: str, build, partition_by: list[str] | None = None) -> DataFrame:
        path = self.table(name)
        if not self.done(name):
            stage = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:8]}"
            tables.write_table(build(), stage, partition_by)
            _rename(self.spark, stage, path)
            tables.write_text(self.spark, f"{self.root}/_done/{name}", name)
        return self.spark.read.parquet(path)


def end_to_end_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw extracts to the segment forecast, writing every intermediate table."""
    r = StageRunner(spark, f"{tables.shared_root(spark)}/runs/forecast-{_content(spark, data_dir)}")
    roster = r.run("roster", lambda: inputs.roster(spark, data_dir))
    reserve = r.run("reserve", lambda: inputs.reserve(spark, data_dir))
    areas = r.run("area_sites", lambda: inputs.areas(spark, data_dir))
    standby = r.run("standby_daily", lambda: marts.standby_daily(reserve, areas, SEG))
    r.run("daily_base", lambda: marts.daily_base(roster, areas, standby, SEG, CAL.train_start,
                                                 CAL.cutoff))
    salary = r.run("area_mean_salary",
                   lambda: marts.area_mean_salary(inputs.payroll(spark, data_dir), SEG))

    def audit() -> DataFrame:
        roster_counts = [
            marts.row_count(roster, "roster"),
            marts.row_count(roster.where(marts.in_span("day", CAL.train_start, CAL.cutoff)),
                            "roster_train"),
            marts.row_count(roster.where(marts.in_span("day", CAL.holdout_start, CAL.holdout_end)),
                            "roster_holdout")]
        return marts.table_audit(roster_counts + [
            marts.row_count(reserve, "reserve"), marts.row_count(areas, "area_sites"),
            marts.row_count(standby, "standby_daily"), marts.row_count(salary, "area_mean_salary"),
            marts.row_count(spark.read.parquet(r.table("daily_base")), "daily_base")])

    r.run("table_audit", audit)
    built = r.run("build_series", lambda: series.build_series(
        roster, CAL.train_start, CAL.holdout_end, SERIES_MEASURES))
    specs = inputs.specs(spark, data_dir)

    def fits() -> DataFrame:
        first = CAL.cutoff - dt.timedelta(days=inputs.longest_window(spark, data_dir) - 1)
        arrays = series.as_arrays(built.where(marts.in_span("day", first, CAL.cutoff)), forecasting.KEYS)
        return models.fit_windows(forecasting.windows_for(arrays, specs, forecasting.KEYS), forecasting.KEYS)

    r.run("models", fits, partition_by=["measure"])

    def segment_forecast() -> DataFrame:
        seg_areas = marts.segment_area_names(areas, SEG)
        seg = (built.where((F.col("role") == SEG.role) & (F.col("shift") == SEG.shift))
               .join(seg_areas, "area", "left_semi")
               .groupBy("measure", "day").agg(F.sum("value").cast("bigint").alias("value")))
        full = series.fill_calendar(seg.groupBy("day").pivot("measure", list(SERIES_MEASURES)).agg(F.first("value")),
                                    SERIES_MEASURES, CAL.train_start, CAL.holdout_end)
        fitted = models.fit_windows(forecasting.windows_for(series.as_arrays(full, []), specs, []), [])
        fc = models.forecast_rows(fitted, [], CAL.horizon)
        act = series.holdout_steps(full, [], CAL.holdout_start, CAL.horizon)
        return forecasting._report(act, fc, [])

    return r.run("absence_forecast", segment_forecast)


# ------------------------------------------------------------ incremental
def refresh_daily_sums(spark: SparkSession, data_dir: str, table: str, up_to: dt.datetime | None = None) -> int:
    """Add rows landed since the last run (up to ``up_to``) to the stored sums; return how many sums they made.

    ``table`` has one row per source, area and day of the segment's role and shift. Only new
    rows are read. Each sum carries the last ``loaded_at`` in it, so the sums and the mark
    from which the next run goes on are published together, and a stopped run adds nothing twice.
    """
    number, stored = tables.latest_snapshot(spark, table)
    marks = {} if stored is None else dict(map(tuple, stored.groupBy("source").agg(F.max("loaded_to")).collect()))

    def sums(raw: DataFrame, cleaned, source: str) -> DataFrame:
        if source in marks:
            raw = raw.where(F.col("loaded_at") > F.timestamp_micros(F.lit(marks[source])))
        if up_to is not None:
            raw = raw.where(F.col("loaded_at") <= F.lit(up_to))
        rows = cleaned(raw).where((F.col("role") == SEG.role) & (F.col("shift") == SEG.shift)
                                  & F.col("day").isNotNull() & F.col("area").isNotNull())
        return rows.groupBy(F.lit(source).alias("source"), "area", "day").agg(
            *(F.sum(c).cast("bigint").alias(c) for c in marts.DAILY_SUM_COLUMNS if c in rows.columns),
            F.max(F.unix_micros("loaded_at")).alias("loaded_to"))

    new = tables.materialize(
        sums(extracts.roster_extract(spark, data_dir), clean.clean_roster, "roster").unionByName(
            sums(extracts.reserve_extract(spark, data_dir), clean.clean_reserve, "reserve"), allowMissingColumns=True),
        "new-daily-sums")
    found = new.count()
    if found:
        every = new if stored is None else stored.unionByName(new)
        tables.publish_snapshot(every.groupBy("source", "area", "day").agg(
            *(F.sum(c).alias(c) for c in marts.DAILY_SUM_COLUMNS), F.max("loaded_to").alias("loaded_to")), table, number)
    return found


def daily_base_of_sums(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The daily table from the stored sums and the area dictionary as it is now."""
    _, stored = tables.latest_snapshot(spark, table)
    if stored is None:
        return spark.createDataFrame([], DAILY_BASE_SCHEMA)
    rows = stored.withColumns({"role": F.lit(SEG.role), "shift": F.lit(SEG.shift)})
    areas = inputs.areas(spark, data_dir)
    standby = marts.standby_daily(rows.where("source = 'reserve'"), areas, SEG)
    return marts.daily_base(rows.where("source = 'roster'"), areas, standby, SEG, CAL.train_start, CAL.cutoff)


def daily_base_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the daily table up to date run by run, each reading only newly landed rows."""
    table = f"{tables.shared_root(spark)}/incremental/daily_sums-{_tag(data_dir)}"
    for cut in (dt.datetime(2020, 12, 31), dt.datetime(2021, 6, 30), dt.datetime(2021, 12, 31), None):
        refresh_daily_sums(spark, data_dir, table, cut)
    return daily_base_of_sums(spark, data_dir, table)
