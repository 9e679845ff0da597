from pyspark.sql import functions as F

from petrolens.operators import cells as C

CELLS = "row_key string, family string, qualifier string, version long, value string"


def cells_df(spark, rows):
    return spark.createDataFrame(rows, CELLS)


def test_current_value_is_the_highest_version_and_copies_count_once(spark):
    df = cells_df(spark, [
        ("r1", "info", "MJ", 2, "7"), ("r1", "info", "MJ", 1, "5"), ("r1", "info", "MJ", 2, "7"),
        ("r1", "info", "NF", 3, None), ("r2", "log", "RCY_2014010100", 1, " 3.5 "),
    ])
    got = {(r.row_key, r.qualifier): (r.version, r.value) for r in C.current_cells(df).collect()}
    assert got == {("r1", "MJ"): (2, "7"), ("r1", "NF"): (3, None), ("r2", "RCY_2014010100"): (1, " 3.5 ")}


def test_compare_filter_keeps_rows_lacking_the_column(spark):
    df = cells_df(spark, [
        ("a", "info", "MJ", 1, "10"), ("b", "info", "MJ", 1, "9"), ("c", "info", "YX", 1, "x"),
        ("d", "info", "MJ", 1, None), ("e", "log", "MJ", 1, "1"),
    ])
    got = sorted((r.row_key, r.value) for r in C.compare_filter(df, "info", "MJ", "<", "9").collect())
    assert got == [("a", "10"), ("c", None), ("d", None), ("e", None)]


def test_regex_is_unanchored_and_dot_matches_newline(spark):
    df = cells_df(spark, [("a", "info", "N", 1, "x\ny"), ("b", "info", "N", 1, "xy"), ("c", "info", "N", 1, "zz")])
    got = sorted(r.row_key for r in C.regex_filter(df, "info", "N", "x.y").collect())
    assert got == ["a"]
    assert sorted(r.row_key for r in C.regex_filter(df, "info", "N", "x.y", match=False).collect()) == ["b", "c"]


def test_wide_project_drops_rows_without_any_listed_qualifier(spark):
    df = cells_df(spark, [("a", "info", "MJ", 1, "1"), ("b", "info", "YX", 1, "x"), ("c", "log", "MJ", 1, "2")])
    rows = C.wide_project(df, "info", ["MJ", "ZHHSL"]).collect()
    assert [(r.row_key, r.MJ, r.ZHHSL) for r in rows] == [("a", "1", None)]


def test_keyset_pages_visit_every_key_once(spark):
    rows = [(f"{k:02x}|F|2000", "info", q, v, str(v)) for k in range(40) for q in ("A", "B") for v in (1, 2)]
    df = cells_df(spark, rows)
    seen, start = [], "00"
    while True:
        page = C.keyset_page(df, start, 7).collect()
        if not page:
            break
        keys = sorted({r.row_key for r in page})
        assert len(page) == 2 * len(keys)
        assert {r.page_rank for r in page} == set(range(1, len(keys) + 1))
        seen += keys
        start = keys[-1] + "\u0000"
    assert seen == sorted({r[0] for r in rows})


def test_puts_win_and_other_cells_stay(spark):
    df = cells_df(spark, [("a", "info", "MJ", 5, "1"), ("a", "info", "YX", 9, "x")])
    puts = spark.createDataFrame([("a", "info", "MJ", "0"), ("n", "info", "MJ", "2")],
                                 "row_key string, family string, qualifier string, value string")
    view = C.put_cells(df, C.stamp_puts(df, puts))
    got = {(r.row_key, r.qualifier): (r.version, r.value) for r in view.collect()}
    assert got == {("a", "MJ"): (10, "0"), ("a", "YX"): (9, "x"), ("n", "MJ"): (10, "2")}


def test_compaction_keeps_three_newest_versions(spark):
    rows = [("a", "info", "MJ", v, str(v)) for v in range(1, 6)] + [("a", "info", "MJ", 5, "5")]
    got = sorted(r.version for r in C.compact_cells(cells_df(spark, rows), 3).collect())
    assert got == [3, 4, 5]


def test_log_readings_parse_valid_hours_only(spark):
    df = cells_df(spark, [
        ("a", "log", "RCY_2014010100", 1, " 3.5 "), ("a", "log", "RCY_2014023012", 1, "1"),
        ("a", "log", "rcy_2014010100", 1, "1"), ("a", "log", "YY_2014010123", 2, "n/a"),
        ("a", "log", "YY_2014010123", 1, "4"),
    ])
    rows = sorted(C.log_readings(df).select("metric", "reading_hour", "value").collect())
    assert [(r.metric, r.reading_hour.hour, r.value) for r in rows] == [("RCY", 0, 3.5), ("YY", 23, None)]
    summary = C.daily_reading_summary(C.log_readings(df)).orderBy("metric").collect()
    assert [(r.metric, r.readings, r.valid) for r in summary] == [("RCY", 1, 1), ("YY", 1, 0)]


def test_hot_row_key_is_combined_before_the_shuffle(spark):
    df = cells_df(spark, [("hot", "log", f"RCY_20140101{h:02d}", 1, "1") for h in range(24)])
    plan = C.value_filter(df, "info", "MJ", lambda v: v.isNotNull())._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    assert F is not None


def test_compaction_within_ranges_deals_cells_once(spark):
    df = cells_df(spark, [("b", "info", "MJ", v, str(v)) for v in (1, 3, 2, 3)] + [("a", "info", "MJ", 1, None)])
    kept = C.compact_cells(df.withColumn("part", F.when(F.col("row_key") == "a", 1).otherwise(0)), 2, "part")
    assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert [tuple(r) for r in kept.collect()] == [(0, "b", "info", "MJ", 3, "3"), (0, "b", "info", "MJ", 2, "2"), (1, "a", "info", "MJ", 1, None)]
