"""How cell jobs move rows, which their results don't show."""

import os
import re

import pytest
from pyspark.sql import functions as F

from petrolens.operators import cells as C
from petrolens.sources.cell_store import CellStore
from petrolens.sources.keyed_table import KeyedTable


@pytest.fixture
def shuffled(spark):
    """Joins by shuffle and partitions as planned."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def made_up(spark, rows=400):
    """One row key with many cells."""
    return spark.range(rows).select(F.lit("a|F|1").alias("row_key"), F.lit("log").alias("family"), F.col("id").cast("string").alias("qualifier"), F.lit(1).cast("long").alias("version"), F.lit("v").alias("value"))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_ranges_of_files_are_found_without_sorting_all_rows(spark, shuffled, tmp_path):
    made_up(spark).write.parquet(str(tmp_path / "cells"))
    rows = spark.read.parquet(str(tmp_path / "cells"))
    first_stage = plan(KeyedTable(spark, str(tmp_path / "table"), "row_key")._held(rows)).split("Exchange")[-1]
    assert "FileScan" in first_stage and "Sort" not in first_stage


def test_compaction_deals_the_cells_out_once(spark, shuffled):
    cells = made_up(spark)
    compacted = C.compact_cells(cells.unionByName(cells))
    assert plan(compacted).count("Exchange") == 1 and compacted.count() == 400


def test_compaction_takes_more_tasks_for_more_cells_and_sorts_them_once(spark, shuffled, monkeypatch):
    monkeypatch.setattr(C, "SHARE", 20)
    compacted = C.compact_cells(made_up(spark).withColumn("part", F.lit(1)), 3, "part", 400)
    assert plan(compacted).count(" Sort [") == 1
    assert compacted.rdd.getNumPartitions() == 20 and compacted.count() == 400


def test_the_current_view_of_a_table_sorts_nothing_before_the_shuffle(spark, shuffled, monkeypatch, tmp_path):
    monkeypatch.setattr(C, "SHARE", 20)
    made_up(spark).write.parquet(str(tmp_path / "cells"))
    view = CellStore(spark, str(tmp_path / "store")).begin(spark.read.parquet(str(tmp_path / "cells"))).current()
    first_stage = plan(view).split("Exchange")[-1]
    assert "FileScan" in first_stage and "Sort" not in first_stage
    assert view.rdd.getNumPartitions() == 20 and view.count() == 400


def test_the_current_view_of_a_table_has_the_newest_versions(spark):
    # Made-up cells: copies, an older version, a newest value that is null, and a cell without a version.
    rows = [("a", "info", "MJ", 2, "7"), ("a", "info", "MJ", 1, "9"), ("a", "info", "MJ", 2, "7"), ("a", "info", "NF", 3, None), ("a", "info", "NF", 2, "x"), ("b", "log", "MJ", None, "y")]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, version long, value string").coalesce(1)
    want = {("a", "info", "MJ", 2, "7"), ("a", "info", "NF", 3, None), ("b", "log", "MJ", None, "y")}
    assert [sorted(map(str, df.collect())) for df in (C.current_cells(cells, 6), C.current_cells(cells))] == [sorted(str(r) for r in spark.createDataFrame(list(want), cells.schema).collect())] * 2


def test_cells_of_a_column_reach_the_shuffle_side_by_side(spark, shuffled):
    # Made-up cells: two versions of three columns for each of 50 row keys, and a column and a value that are null.
    rows = [(f"{k}|F|1", "info", q, v, str(k)) for k in range(50) for q in ("MJ", "NF", "YX") for v in (1, 2)]
    rows += [("a", "info", None, 1, "x"), ("a", "info", None, 2, None)]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, version long, value string").coalesce(1)
    tasks = C.dealt_by_cell(cells, len(rows)).rdd.glom().collect()
    columns = [[r.qualifier for r in task] for task in tasks]
    assert sum(a != b for c in columns for a, b in zip(c, c[1:])) < 40  # of about 100 when columns are mixed
    kept = {tuple(r) for task in tasks for r in task}
    assert kept == {r for r in rows if r[3] == 2} and sum(map(len, tasks)) == 151


@pytest.mark.parametrize("sent", [2, 1])
def test_a_lookup_leaves_no_row_key_to_one_task(spark, shuffled, monkeypatch, sent):
    monkeypatch.setattr(C, "SENT", sent)
    cells = made_up(spark, 405).withColumn("row_key", F.when(F.col("qualifier").cast("int") < 400, "a|F|1").otherwise("b|F|1"))
    keys = spark.createDataFrame([("a|F|1",), ("a|F|1",), ("unknown",), (None,)], "row_key string")
    found = C.row_key_lookup(cells, keys, 405)
    assert ("BroadcastHashJoin" if sent == 2 else "hashpartitioning(row_key, _part") in re.sub(r"#\d+L?", "", plan(found))
    assert found.count() == 400 and {r.row_key for r in found.collect()} == {"a|F|1"}
