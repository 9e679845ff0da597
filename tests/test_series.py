"""Runs of high readings, filled years and forecasts on small made-up rows."""

import datetime as dt
import math
import random
import re

import pytest

from petrolens.operators import series
from petrolens.plans.series import figure_series


def test_runs_cross_the_edges_of_stretches(spark):
    start = dt.datetime(1999, 11, 20)
    draw = random.Random(4)
    hours = {"long": set(range(0, 2500)) - {1700}, "mixed": {h for h in range(2500) if draw.random() < 0.8}, "single": {719}}
    rows = [(k, start + dt.timedelta(hours=h), 90.0 + h % 7 if h in of else 89.9) for k, of in hours.items() for h in range(2500)]
    rows += [("none", start, None), ("none", start + dt.timedelta(hours=1), 12.0)]
    expected = set()
    for k, of in hours.items():
        for first in (h for h in of if h - 1 not in of):
            last = next(h for h in range(first, 2501) if h + 1 not in of)
            peak = max(90.0 + h % 7 for h in range(first, last + 1))
            expected.add((k, start + dt.timedelta(hours=first), start + dt.timedelta(hours=last), last - first + 1, peak))
    got = series.high_runs(spark.createDataFrame(rows, "row_key string, reading_hour timestamp_ntz, value double"), 90.0).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_years_between_reports_lie_on_the_line(spark):
    df = spark.createDataFrame([("a", 2000, 1.0), ("a", 2004, 3.0), ("a", 2005, 0.0), ("b", 1999, 7.0)], "k string, year int, value double")
    got = sorted(map(tuple, series.fill_years(df, ["k"]).collect()))
    assert got == [("a", 2000, 1.0, False), ("a", 2001, 1.5, True), ("a", 2002, 2.0, True), ("a", 2003, 2.5, True),
                   ("a", 2004, 3.0, False), ("a", 2005, 0.0, False), ("b", 1999, 7.0, False)]


def test_figures_of_a_year_are_shuffled_together(spark, tmp_path):
    # Made-up records: several of one field and year, texts that don't read, and records without a code or year.
    records = {
        "a1": ("F", "2000", "n/a", "5"), "a2": ("F", "2000", "1", "6"), "a3": ("F", " 2000 ", "2", None), "b": ("F", "2002", "3", None),
        "c": ("G", "2001", None, None), "d": (None, "2001", "8", "8"), "e": ("F", "20x1", "9", "9"), "f": ("", "1999", "-0.5", " 7 "),
    }
    cells = [(k, "info", q, 2, v) for k, values in records.items() for q, v in zip(("YQTBM", "NF", "MJ", "ZHHSL"), values)]
    cells += cells[:6] + [("a2", "info", "MJ", 1, "77"), ("a2", "log", "MJ", 9, "77")]
    df = spark.createDataFrame(cells, "row_key string, family string, qualifier string, version long, value string")
    df.write.parquet(str(tmp_path / "field_cells.parquet"))
    got = figure_series(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == [
        ("", "MJ", 1999, -0.5, False), ("", "ZHHSL", 1999, 7.0, False), ("F", "MJ", 2000, 1.0, False), ("F", "MJ", 2001, 2.0, True),
        ("F", "MJ", 2002, 3.0, False), ("F", "ZHHSL", 2000, 5.0, False)]
    dealt_by = re.findall(r"hashpartitioning\((.*?), \d+\)", got._jdf.queryExecution().executedPlan().toString())
    assert dealt_by and not any("qualifier" in keys for keys in dealt_by)


def test_forecast_goes_on_by_the_yearly_factor(spark):
    rows = [(1, y, 100 * 0.9 ** (y - 2000)) for y in (2000, 2001, 2004)] + [(1, 2006, -5.0), (1, 2007, math.nan), (1, 2008, math.inf), (2, 2000, 5.0)]
    df = spark.createDataFrame(rows, "field long, year int, output double")
    got = sorted(map(tuple, series.exponential_forecast(df, "field", "output", 2).collect()))
    assert [(r[0], r[1], r[4], r[5]) for r in got] == [(1, 2005, 2004, 3), (1, 2006, 2004, 3)]
    assert [r[2] for r in got] == pytest.approx([100 * 0.9 ** 5, 100 * 0.9 ** 6]) and got[0][3] == pytest.approx(0.9)
