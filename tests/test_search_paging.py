import datetime as dt

import pytest
from pyspark.sql import functions as F

from petrolens.operators import paging, search


def numbers(spark, n):
    return spark.createDataFrame([(i,) for i in range(1, n + 1)], "id long")


@pytest.mark.parametrize("index,size,rows,items,pages,previous,current,nxt", [
    (2, 10, 25, 10, 3, 1, 2, 3),
    (3, 10, 25, 5, 3, 2, 3, 3),
    (9, 10, 25, 0, 3, 2, 3, 3),
    (0, 10, 25, 25, 3, 1, 1, 2),
    (1, 10, 0, 0, 0, 1, 0, 0),
    (1, 0, 25, 25, 1, 1, 1, 1),
])
def test_pages_and_their_summary(spark, index, size, rows, items, pages, previous, current, nxt):
    df = numbers(spark, rows)
    got = paging.page(df, [F.col("id")], index, size).collect()
    assert len(got) == items
    if items:
        first = 1 if index <= 0 or size <= 0 else (index - 1) * size + 1
        assert [r.pos for r in got] == list(range(first, first + items))
        assert [r.id for r in got] == [p for p in range(first, first + items)]
    s = paging.page_summary(df, index, size).first()
    assert (s.rows, s.pages, s.previous, s.current, s.next, s.first, s.last) == (
        rows, pages, previous, current, nxt, 1, pages)


def test_pages_concatenate_to_the_sorted_table(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(50)], "k int, id long")
    order = [F.col("k"), F.col("id")]
    walked = []
    for i in range(1, 9):
        walked += [(r.k, r.id) for r in paging.page(df, order, i, 7).collect()]
    assert walked == sorted((r.k, r.id) for r in df.collect())


def test_global_positions_over_many_partitions(spark):
    df = spark.createDataFrame([(float(i % 13), i) for i in range(200)], "w double, id long")
    got = paging.global_positions(df, [F.col("w"), F.col("id")], num_partitions=5).collect()
    assert sorted(r.pos for r in got) == list(range(1, 201))
    by_pos = [(r.w, r.id) for r in sorted(got, key=lambda r: r.pos)]
    assert by_pos == sorted((r.w, r.id) for r in df.collect())


def stamps(spark):
    times = [
        dt.datetime(2016, 4, 30, 23, 59, 59, 500000), dt.datetime(2016, 5, 1), dt.datetime(2016, 5, 1, 0, 0, 1),
        dt.datetime(2016, 5, 2, 23, 59, 59), dt.datetime(2016, 5, 3), None,
    ]
    rows = [(i, t.isoformat(sep=" ") if t else None) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, "i int, s string").select("i", F.col("s").cast("timestamp_ntz").alias("t"))


def test_day_range_includes_whole_days(spark):
    df = stamps(spark)
    kept = [r.i for r in search.apply(df, search.day_range("t", "2016-05-01", "2016-05-02")).collect()]
    assert kept == [1, 2, 3]
    assert [r.i for r in search.apply(df, search.day_range("t", None, "2016-05-01")).collect()] == [0, 1, 2]


def test_time_range_excludes_both_ends_and_rejects_bad_dates(spark):
    df = stamps(spark)
    kept = [r.i for r in search.apply(df, search.time_range("t", "2016-05-01", "2016-05-02")).collect()]
    assert kept == [2]
    assert [r.i for r in search.apply(df, search.time_range("t", "2016-05-02", None)).collect()] == [3, 4]
    with pytest.raises(ValueError):
        search.time_range("t", "2016-5-1", None)
    with pytest.raises(ValueError):
        search.time_range("t", "2016-02-30", None)


def names(spark):
    # Made-up field names, including padded and differently cased copies.
    rows = [(1, "Kelpax Block"), (2, "  Kelpax Block"), (3, "kelpax block"), (4, None), (5, "Big Gas Field"),
            (6, "a_b%c")]
    return spark.createDataFrame(rows, "id int, name string")


def test_optional_equal_trims_the_value_not_the_column(spark):
    df = names(spark)
    got = [r.id for r in search.apply(df, search.optional_equal("name", "  Kelpax Block ")).collect()]
    assert got == [1]
    assert search.optional_equal("name", "   ") is None
    assert search.optional_equal("status", -1, (-1,)) is None
    assert search.optional_equal("status", None) is None


def test_contains_ignores_case_and_keeps_wildcards(spark):
    df = names(spark)
    assert [r.id for r in search.apply(df, search.contains_ignore_case("name", " GAS F")).collect()] == [5]
    assert [r.id for r in search.apply(df, search.contains_ignore_case("name", "a_b")).collect()] == [6]
    assert [r.id for r in search.apply(df, search.contains_ignore_case("name", "k%block")).collect()] == [1, 2, 3]
    assert search.apply(df, search.contains_ignore_case("name", " ")).count() == 5
    assert search.contains_ignore_case("name", None) is None


def test_property_filter_rules(spark):
    df = names(spark)
    assert search.property_equal({}) is None
    assert search.apply(df, search.property_equal({"name": None})).count() == 0
    assert [r.id for r in search.apply(df, search.property_equal({"id": 5, "name": "Big Gas Field"})).collect()] == [5]


def test_a_page_far_in_is_cut_from_its_own_partitions(spark, monkeypatch):
    monkeypatch.setattr(paging, "SHALLOW", 20)
    got = paging.page(numbers(spark, 100), [F.col("id")], 5, 10)
    assert sorted((r.pos, r.id) for r in got.collect()) == [(i, i) for i in range(41, 51)]
