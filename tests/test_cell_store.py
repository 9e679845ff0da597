import pytest
from pyspark.sql import functions as F

from petrolens.plans import wide as WJ
from petrolens.sources.cell_store import CellStore
from tests.reference import compare

CELLS = "row_key string, family string, qualifier string, version long, value string"
# Made-up cells.
ROWS = [("a|F1|2001", "info", "MJ", 5, "old"), ("a|F1|2001", "info", "MJ", 7, "a"), ("a|F1|2001", "log", "x", 6, "l"),
        ("b|F2|2001", "info", "MJ", 3, "b"), ("b|F2|2001", "info", "NF", 3, None), ("plain", "log", "x", 9, "p"), ("plain", "log", "x", 9, "p")]


@pytest.fixture
def store(spark, tmp_path):
    spark.createDataFrame(ROWS, CELLS).write.parquet(str(tmp_path / "export"))
    return CellStore(spark, str(tmp_path / "store")).begin(spark.read.schema(CELLS).parquet(str(tmp_path / "export")))


def view(store):
    return {(r.row_key[0], r.family, r.qualifier): r.value for r in store.current().collect()}


def test_deletes_last_until_a_cell_is_put_again(spark, store):
    start = view(store)
    steps = [
        (lambda: store.delete(spark.createDataFrame([("a|F1|2001",), ("unknown",), (None,)], "row_key string")), {k: v for k, v in start.items() if k[0] != "a"}),
        (lambda: store.put(spark.createDataFrame([("a|F1|2001", "info", "MJ", "again")], "row_key string, family string, qualifier string, value string")), None),
        (lambda: store.delete(spark.createDataFrame([("log",)], "family string")), None),
        (lambda: store.delete(spark.createDataFrame([("b|F2|2001", "info", "NF")], "row_key string, family string, qualifier string")), None),
    ]
    now = dict(start)
    for i, (step, want) in enumerate(steps):
        step()
        now = {0: want, 1: now | {("a", "info", "MJ"): "again"}, 2: {k: v for k, v in now.items() if k[1] != "log"}, 3: {k: v for k, v in now.items() if k[2] != "NF"}}[i]
        assert view(store) == now
        store.compact(4)
        assert view(store) == now
    assert store.cells.read().count() == len(now)  # hidden versions are gone from the files
    late = spark.createDataFrame([("a|F1|2001", "log", "x", 6, "stale"), ("b|F2|2001", "info", "MJ", 2, "stale")], CELLS)
    store.cells.change(None, added=lambda _: late)
    assert view(store) == now


def test_a_field_code_names_all_its_row_keys(spark, store):
    store.delete(spark.createDataFrame([("F1", 6), ("pl", 99)], "field_code string, until long"))
    assert view(store) == {("a", "info", "MJ"): "a", ("b", "info", "MJ"): "b", ("b", "info", "NF"): None, ("p", "log", "x"): "p"}


def test_pages_and_lookups_open_only_files_that_can_hold_their_keys(spark, tmp_path):
    cells = spark.range(600).select(F.format_string("%04d", "id").alias("row_key"), F.lit("info").alias("family"), F.explode(F.array(F.lit("A"), F.lit("B"))).alias("qualifier"), F.lit(1).cast("long").alias("version"), F.lit("v").alias("value"))
    large = spark.range(900).select(F.lit("0300").alias("row_key"), F.lit("log").alias("family"), F.col("id").cast("string").alias("qualifier"), F.lit(1).cast("long").alias("version"), F.lit("v").alias("value"))
    cells.union(large).write.parquet(str(tmp_path / "export"))
    store = CellStore(spark, str(tmp_path / "store")).begin(spark.read.schema(CELLS).parquet(str(tmp_path / "export")))
    ranges = sorted(store.compact(10).collect())
    assert [r.range_no for r in ranges] == list(range(len(ranges))) and len(ranges) <= 20
    assert all(r.cells <= 2 * 210 or r.row_keys == 1 for r in ranges)
    assert sum(r.cells for r in ranges) == 2100 and sum(r.row_keys for r in ranges) == 600
    assert all(a.last_key < b.first_key for a, b in zip(ranges, ranges[1:]))
    files = len(store.cells.files())
    found = store.lookup(spark.createDataFrame([("0007",), ("0007",), ("none",), (None,)], "row_key string"))
    assert found.count() == 2 and len(store.cells.files_of(spark.createDataFrame([("0007",), ("none",)], "row_key string"))) == 1
    assert len(found.inputFiles()) == 1 < files
    store.delete(spark.createDataFrame([(f"{i:04d}",) for i in range(20, 100)], "row_key string"))
    seen, start = [], ""
    while rows := store.page(start, 50).collect():
        keys = sorted({r.row_key for r in rows})
        seen, start = seen + keys, keys[-1] + "\u0000"
    assert seen == [f"{i:04d}" for i in range(600) if not 20 <= i < 100]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_purged_fields_match_sql(spark, data_root, folder):
    ok, message = compare(WJ.field_purge(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", WJ.FIELD_PURGE_SQL)
    assert ok, message


def test_ranges_of_the_export_are_even(spark, sf001):
    ranges = WJ.key_range_layout(spark, sf001).collect()
    total = WJ.wide_scan(spark, sf001).count()
    assert sum(r.cells for r in ranges) == total and len(ranges) <= 64
    assert all(r.cells <= 2 * total / 32 or r.row_keys == 1 for r in ranges)
