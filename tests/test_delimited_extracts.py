"""Extracts that arrive as delimited text: nothing is lost on the way, and sources stay apart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftcast.plans import forecasting, loading
from shiftcast.sources import extracts

# Invented remarks with everything that can trip a reader of delimited text.
REMARKS = ['a;b', 'say "so"', '"', 'back\\slash', 'ends in \\', 'two\nlines', 'two\r\nlines', 'one\rbreak', '\ttabs\t', '  blanks  ', 'é ✓',
           'NULL', '#note', "it's", ',', None]


def written(folder, name, header, rows):
    """A file as an exporting system writes it: quotes are doubled, null is an empty field."""
    def field(v):
        return "" if v is None else '"' + str(v).replace('"', '""') + '"'

    lines = [";".join(header)] + [";".join(map(field, r)) for r in rows]
    (folder / f"{name}.csv").write_bytes(("\n".join(lines) + "\n").encode())


def staffing_files(folder, area="NORTE", remarks=REMARKS):
    header = ["remarks", *[c for c in extracts.ROSTER_COLUMNS if c != "remarks"], "unpaid_leave"]
    day = ["1", "2021-05-03T01:02:03.123456Z", "2021-05-01", f" {area} ", "DAY", "GUARD", "CT-1", "5", "NULL", "0", "1", "0", "0", "0"]
    written(folder, "roster_extract", header, [[r, *day] for r in remarks])
    written(folder, "reserve_extract", ["loaded_at", *[c for c in extracts.RESERVE_COLUMNS if c != "loaded_at"]],
            [["2021-05-01T00:00:00Z", 7, area, "DAY", "GUARD", "2021-05-01", "3"]])
    written(folder, "area_sites", extracts.AREA_COLUMNS, [[area, "NOVA ÁRVORE", "QX"], [area, "", None]])
    written(folder, "payroll_extract", extracts.PAYROLL_COLUMNS, [[area, "DAY", "GUARD", "2020-01-01", None, "1000.5"]])


def test_named_tables_hold_every_text(spark, tmp_path):
    staffing_files(tmp_path)
    for _ in range(2):
        roster = loading.load_delimited_extracts(spark, str(tmp_path), "staffing_test")
        assert sorted(str(r.remarks) for r in roster.collect()) == sorted(map(str, REMARKS))
    row = roster.where("remarks = ','").select("area", "no_shows", "employee_absences", F.unix_micros("loaded_at").alias("at")).first()
    moment = dt.datetime(2021, 5, 3, 1, 2, 3, 123456, dt.timezone.utc)
    assert tuple(row) == ("NORTE", 0, 1, (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1))
    found = {t.name for t in spark.catalog.listTables("staffing_test")}
    assert found == {"roster", "reserve", "area_sites", "area_mean_salary"}
    assert [tuple(r) for r in spark.table("staffing_test.area_mean_salary").collect()] == [("NORTE", 1000.5)]
    assert spark.sql("SELECT count(*) FROM staffing_test.area_sites WHERE city IS NULL").first()[0] == 1


def test_a_missing_column_leaves_the_tables_alone(spark, tmp_path):
    staffing_files(tmp_path)
    before = loading.load_delimited_extracts(spark, str(tmp_path), "staffing_test").count()
    written(tmp_path, "payroll_extract", extracts.PAYROLL_COLUMNS[:-1], [])
    written(tmp_path, "roster_extract", extracts.ROSTER_COLUMNS, [])
    with pytest.raises(extracts.MissingColumnsError, match="mean_salary"):
        loading.load_delimited_extracts(spark, str(tmp_path), "staffing_test")
    assert spark.table("staffing_test.roster").count() == before


def test_each_delimited_folder_has_its_own_models(spark, sf_small, tmp_path):
    """Two folders of text with other areas never share saved models."""
    specs = spark.read.parquet(f"{sf_small}/model_specs.parquet").toPandas()
    for area in ("NORTE", "SUL"):
        folder = tmp_path / area
        folder.mkdir()
        staffing_files(folder, area)
        written(folder, "model_specs", specs.columns, [
            [None if c == "lags" and v is None else ",".join(map(str, v)) if c == "lags" else v for c, v in r.items()]
            for r in specs.to_dict("records")])
        found = forecasting.forecast_from_saved_models(spark, str(folder))
        assert {r.area for r in found.select("area").distinct().collect()} == {area}
