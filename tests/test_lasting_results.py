"""Results that outlive later jobs, merges in any order, single scans and unusual candidates."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from shiftcast.plans import forecasting, quality
from shiftcast.sources import delimited, extracts, tables


def test_current_roster_merges_parts_in_any_order(spark, sf_small, tmp_path):
    raw = extracts.roster_extract(spark, sf_small)
    middle = raw.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    older, newer = raw.where(F.col("batch_id") <= middle), raw.where(F.col("batch_id") > middle)
    whole = quality.merge_current_roster(spark, raw, f"{tmp_path}/whole")
    for name, parts in (("up", (older, newer)), ("down", (newer, older))):
        first = quality.merge_current_roster(spark, parts[0], f"{tmp_path}/{name}")
        n_first = first.count()
        merged = quality.merge_current_roster(spark, parts[1], f"{tmp_path}/{name}")
        assert merged.exceptAll(whole).count() == 0 and merged.count() == whole.count()
        assert first.count() == n_first  # an earlier result stays readable


def test_a_merge_rewrites_only_the_months_it_touches(spark, sf_small, tmp_path):
    raw = extracts.roster_extract(spark, sf_small)
    table = f"{tmp_path}/roster"
    quality.merge_current_roster(spark, raw, table)
    _, before = tables.current_folders(spark, table)
    quality.merge_current_roster(spark, raw.where("day IN ('2021-05-03', '2021-05-04')"), table)
    number, after = tables.current_folders(spark, table)
    assert number == 2 and before.keys() == after.keys()
    assert {m for m in after if after[m] != before[m]} == {"2021-05"}
    none = quality.merge_current_roster(spark, raw.limit(0), f"{tmp_path}/none")
    assert none.count() == 0 and "version" in none.columns


def test_forecasts_of_two_sources_stay_readable(spark, sf_small, data_root):
    one = forecasting.keyed_absence_forecast(spark, sf_small)
    other = forecasting.keyed_absence_forecast(spark, f"{data_root}/odd")
    assert one.count() > 0 and other.count() > 0


def test_series_scan_the_roster_once(spark, sf_small):
    for job in (forecasting.build_series, forecasting.series_summary):
        plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        initial = plan.split("== Initial Plan ==")[0]
        assert initial.count("roster_extract") == 1


def test_exports_keep_blanks_and_tabs(spark, tmp_path):
    rows = spark.createDataFrame([(1, "A\t"), (2, " note "), (3, "x;y")], "k int, v string")
    delimited.export_delimited(rows, f"{tmp_path}/out", ["k"])
    assert [r.v for r in delimited.read_delimited(spark, f"{tmp_path}/out", rows.schema).orderBy("k").collect()] == [
        "A\t", " note ", "x;y"]


def test_delimited_extracts_give_the_same_rows(spark, sf_small, tmp_path):
    raw = extracts.roster_extract(spark, sf_small)
    raw.write.options(header=True, sep=";", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                      timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", emptyValue="").csv(f"{tmp_path}/roster_extract.csv")
    assert extracts.roster_extract(spark, str(tmp_path)).exceptAll(raw).count() == 0
