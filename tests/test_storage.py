import pytest

from petrolens.operators import cells, changes, search
from petrolens.operators.text import approx_coactor_degree, coactor_degree
from petrolens.functions.parsing import finite_decimal, integer_text, valid_year
from petrolens.sources import storage
from petrolens.sources.tables import read_table
from pyspark.sql import functions as F


def test_a_stop_before_the_commit_keeps_the_old_version(spark, tmp_path, monkeypatch):
    table = storage.VersionedTable(spark, str(tmp_path / "t"))
    table.write(spark.range(3))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(storage, "_rename", stop)
        with pytest.raises(KeyboardInterrupt):
            table.write(spark.range(5))
    assert table.versions() == [0] and table.read().count() == 3
    assert table.write(spark.range(5)) == 1 and table.read().count() == 5


def test_a_version_is_committed_once(spark, tmp_path):
    table = storage.VersionedTable(spark, str(tmp_path / "t"))
    table.write(spark.range(3), 0)
    with pytest.raises(Exception, match="exist"):
        table.write(spark.range(4), 0)
    assert table.read(0).count() == 3


def test_numbers_end_where_their_text_ends(spark):
    texts = spark.createDataFrame([("12\n",), ("2010\n",), ("0000002010",), ("99999999999",)], "t string")
    got = texts.select(finite_decimal("t"), valid_year("t"), integer_text("t")).collect()
    assert [tuple(r) for r in got] == [(None, None, None), (None, None, None), (2010.0, None, 2010), (99999999999.0, None, None)]


def test_text_sentinels_skip_an_equality():
    assert search.optional_equal("name", " all ", sentinels=("all",)) is None


CELLS = [("a", "YQCLX", "oil"), ("a", "MJ", "3"), ("b", "YQCLX", "oil"), ("b", "NF", "2007"), ("c", "NF", "2001"), ("d", "YQCLX", "oil"), ("d", "NF", "1999"), ("e", "YQCLX", None), ("e", "NF", "2009")]


def test_filters_keep_or_drop_rows_lacking_the_column(spark):
    table = spark.createDataFrame([(k, "info", q, 1, v) for k, q, v in CELLS], "row_key string, family string, qualifier string, version long, value string")
    oil = lambda v: v == "oil"
    keys = lambda df: sorted(r.row_key for r in df.collect())
    assert keys(cells.value_filter(table, "info", "YQCLX", oil)) == ["a", "b", "c", "d", "e"]
    assert keys(cells.value_filter(table, "info", "YQCLX", oil, keep_missing=False)) == ["a", "b", "d"]
    conditions = [cells.Condition("YQCLX", oil), cells.Condition("NF", lambda v: v >= "2005", keep_missing=True)]
    assert keys(cells.extract(table, conditions, ["NF"])) == ["b"]
    assert keys(cells.extract(table, conditions, ["NF", "MJ"])) == ["a", "b"]
    assert keys(cells.extract(table, [*conditions, cells.Condition("MJ", keep_missing=True)], ["NF", "MJ"])) == ["b"]
    assert keys(cells.extract(table, [cells.Condition("YQCLX")], ["YQCLX"])) == ["a", "b", "d"]


def test_delete_where_keeps_rows_on_which_the_predicate_is_null(spark):
    table = spark.createDataFrame([(1, 2), (2, None), (3, 5)], "id int, status int")
    rest, removed = changes.delete_where(table, F.col("status") == 2)
    assert sorted(r.id for r in rest.collect()) == [2, 3] and removed.first()["removed"] == 1
    assert changes.delete_where(rest, F.col("status") == 2)[1].first()["removed"] == 0


def test_estimated_partners_are_within_five_percent(spark, data_root):
    lines = read_table(spark, f"{data_root}/sf0.1", "cast_lines")
    both = coactor_degree(lines).join(approx_coactor_degree(lines).withColumnRenamed("partners", "estimate"), "performer")
    assert both.where("abs(estimate - partners) > 0.05 * partners").count() == 0
