import datetime as dt

from pyspark.sql import functions as F

from petrolens.operators import changes, relations, schema
from petrolens.plans import fields as FJ
from petrolens.sources.schemas import FIELD_EDIT_SCHEMA, OIL_FIELD_SCHEMA


def table(spark):
    return spark.createDataFrame([(1, 1, 2), (2, 5, 6)], "id long, a int, b int")


def test_patch_ignores_or_copies_nulls_and_is_idempotent(spark):
    t = table(spark)
    patch = spark.createDataFrame([(1, None, 3), (9, 7, 7)], "pid long, a int, b int")
    ignore = changes.patch_rows(t, patch, "id", "pid", ["a", "b"]).orderBy("id").collect()
    assert [tuple(r) for r in ignore] == [(1, 1, 3), (2, 5, 6)]
    copy = changes.patch_rows(t, patch, "id", "pid", ["a", "b"], copy_nulls=True).orderBy("id").collect()
    assert [tuple(r) for r in copy] == [(1, None, 3), (2, 5, 6)]
    twice = changes.patch_rows(changes.patch_rows(t, patch, "id", "pid", ["a", "b"]), patch, "id", "pid", ["a", "b"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, ignore))


def test_new_ids_are_distinct_and_above_existing(spark):
    t = table(spark)
    new = spark.createDataFrame([(40, 1, 1), (17, 2, 2), (23, 3, 3)], "seq long, a int, b int")
    out = changes.append_with_new_ids(t, new, "id", "seq").collect()
    new_ids = [r.id for r in out if r.a == r.b]
    assert len(new_ids) == 3 and len(set(new_ids)) == 3
    assert min(new_ids) > 2


def test_change_where_counts_changed_rows_and_skips_null_predicates(spark):
    t = spark.createDataFrame([(1, 1, 1), (2, 1, None), (3, 2, 1), (4, 1, 2)], "id long, company_id int, status int")
    new, changed = changes.change_where(t, (F.col("company_id") == 1) & (F.col("status") == 1), {"status": 2})
    assert {r.id: r.status for r in new.collect()} == {1: 2, 2: None, 3: 1, 4: 2}
    assert changed.first()["changed"] == 1


def test_latest_edit_wins_by_time_then_edit_id(spark):
    rows = [(1, 10, dt.datetime(2017, 1, 2), "x"), (2, 10, dt.datetime(2017, 1, 2), "y"),
            (3, 10, dt.datetime(2017, 1, 1), "z"), (4, None, dt.datetime(2017, 1, 9), "n")]
    df = spark.createDataFrame(rows, "edit_id long, oil_field_id long, edited_at timestamp, name string")
    got = changes.latest_per_key(df, "oil_field_id", columns=["name"]).collect()
    assert [(r.oil_field_id, r.edit_id, r.name) for r in got] == [(10, 2, "y")]


def edits(spark):
    t = dt.datetime(2017, 3, 1)
    rows = [  # made-up edit batches
        (1, 1, 1, "upsert", "A", "first", None, None, None, None, 1, "u1", t),
        (2, 1, None, "upsert", "N", "new", 1, 1, "1", "2", 0, "u1", t),
        (2, 1, None, "upsert", "N", "new", 1, 1, "1", "2", 0, "u1", t),
        (3, 2, 2, "delete", "B", None, None, None, None, None, None, "u2", t),
        (4, 2, 1, "upsert", "A", None, 9, None, None, None, None, "u2", t - dt.timedelta(days=30)),
        (5, 3, 2, "upsert", "B", "gone", None, None, None, None, None, "u3", t),
        (6, 1, 77, "upsert", "Z", "nobody", None, None, None, None, None, "u1", t),
    ]
    return spark.createDataFrame(rows, FIELD_EDIT_SCHEMA)


def fields(spark):
    # Two made-up fields.
    rows = [(1, 1, 1, "one", "A", "1", "1", 0), (2, 2, 2, "two", "B", "2", "2", 0)]
    return spark.createDataFrame(rows, OIL_FIELD_SCHEMA)


def test_batches_apply_in_order_with_inserts_patches_and_deletes(spark):
    got = sorted(tuple(r) for r in FJ.apply_edits(fields(spark), edits(spark)).collect())
    assert len(got) == 2
    assert got[0] == (1, 9, 1, "first", "A", "1", "1", 1)
    assert got[1][1:] == (1, 1, "new", "N", "1", "2", 0) and got[1][0] > 2


def test_late_edits_never_reach_new_fields(spark):
    early = FJ.apply_edits(fields(spark), edits(spark))
    new_id = early.agg(F.max("id")).first()[0]
    late = spark.createDataFrame([(7, 2, new_id, "upsert", "Z", "nobody", None, None, None, None, None, "u1", dt.datetime(2017, 3, 9))], FIELD_EDIT_SCHEMA)
    both = FJ.apply_edits(fields(spark), edits(spark).unionByName(late))
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, early.collect()))


def test_apply_edit_batches_resumes_after_the_last_committed_batch(spark, tmp_path):
    d = tmp_path / "data"
    fields(spark).write.parquet(str(d / "oil_fields.parquet"))
    edits(spark).write.parquet(str(d / "field_edits.parquet"))
    state = str(tmp_path / "state")
    first = sorted(tuple(r) for r in FJ.apply_edit_batches(spark, str(d), state).collect())
    again = sorted(tuple(r) for r in FJ.apply_edit_batches(spark, str(d), state).collect())
    assert first == again
    assert len(first) == 2


def test_nest_children_gives_empty_lists(spark):
    parents = spark.createDataFrame([(1, "p1"), (2, "p2")], "id int, name string")
    kids = spark.createDataFrame([(5, 1, "b", "B"), (3, 1, "a", "A")], "id long, province_id int, name string, field_code string")
    got = {r.id: [tuple(k) for k in r.fields] for r in
           relations.nest_children(parents, kids, "province_id", ["id", "name", "field_code"], out="fields").collect()}
    assert got == {1: [(3, "a", "A"), (5, "b", "B")], 2: []}


def test_conform_recurses_and_nulls_mismatches(spark):
    from pyspark.sql import types as T
    src = spark.createDataFrame([(1, (2.5, "x"), [(1, "a")], {"k": (3, "n")})],
                                "id long, s struct<a:double,b:string>, l array<struct<p:int,q:string>>, "
                                "m map<string,struct<v:int,w:string>>")
    target = T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("s", T.StructType([T.StructField("b", T.StringType()), T.StructField("c", T.IntegerType())])),
        T.StructField("l", T.ArrayType(T.StructType([T.StructField("q", T.StringType())]))),
        T.StructField("m", T.MapType(T.StringType(), T.StructType([T.StructField("v", T.IntegerType())]))),
        T.StructField("extra", T.LongType()),
    ])
    row = schema.conform(src, target).first()
    assert row.id is None
    assert tuple(row.s) == ("x", None)
    assert [tuple(e) for e in row.l] == [("a",)]
    assert {k: tuple(v) for k, v in row.m.items()} == {"k": (3,)}
    assert row.extra is None
