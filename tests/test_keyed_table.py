import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from petrolens.plans import field_history, fields as FJ
from petrolens.sources.keyed_table import KeyedTable, StaleBase
from petrolens.sources.schemas import FIELD_EDIT_SCHEMA, OIL_FIELD_SCHEMA
from tests.reference import compare


@pytest.fixture
def table(spark, tmp_path):
    """Made-up rows 0 to 999 in ten files."""
    table = KeyedTable(spark, str(tmp_path / "t"), "id")
    table.write(spark.range(1000).withColumn("v", F.lit("old")).repartitionByRange(10, "id"))
    return table


def paths(table, version):
    return {f.path for f in table.files(version)}


def set_value(value):
    return lambda rows, ids: rows.withColumn("v", F.when(F.col("id").isin(ids), value).otherwise(F.col("v")))


def test_a_change_writes_only_the_files_it_touches(table):
    version = table.change(lambda rows: rows.where("id = 5"), lambda rows: set_value("new")(rows, [5]))
    assert len(table.files()) == 10 and len(paths(table, version) - paths(table, 0)) == 1
    assert [r.id for r in table.read().where("v = 'new'").collect()] == [5]
    assert table.read(0).where("v = 'new'").count() == 0 and table.read().count() == 1000
    gone = table.change(lambda rows: rows.where("id < 150"), lambda rows: rows.where("id >= 150"))
    assert table.read(gone).count() == 850 and table.read(version).count() == 1000
    assert table.restore(0) == 3 and table.read().count() == 1000
    nothing = table.change(lambda rows: rows.where("id = -1"), lambda rows: rows)
    assert paths(table, nothing) == paths(table, 0)


def test_keys_are_read_from_the_files_that_can_hold_them(table):
    assert len(table.files(low=5, high=5)) == 1
    assert [r.id for r in table.between(5, 5).collect()] == [5]
    assert len(table.between(5, 5).inputFiles()) == 1
    assert table.between(high=-1).count() == 0


def test_no_change_is_lost_when_two_start_from_one_version(table):
    start = threading.Barrier(2)

    def change(i):
        def hit(rows):
            if table.latest() == 0:
                start.wait(60)  # both have read version 0 now
            return rows.where(F.col("id") == i)
        table.change(hit, lambda rows: set_value("new")(rows, [i]))

    writers = [threading.Thread(target=change, args=(i,)) for i in (3, 4)]
    [w.start() for w in writers]
    [w.join() for w in writers]
    assert table.versions() == [0, 1, 2]
    assert sorted(r.id for r in table.read().where("v = 'new'").collect()) == [3, 4]
    with pytest.raises(StaleBase):
        table.change(lambda rows: rows.where("id = 9"), lambda rows: rows, base=0)


def edit(number, batch, field, action="upsert", name=None, status=None, day=1):
    return (number, batch, field, action, f"C{field}", name, None, None, None, None, status, "editor", dt.datetime(2017, 3, day))


def write_folder(spark, folder, edits):
    # Made-up fields and edits.
    fields = [(i, 1, 1, f"field {i}", f"C{i}", "1", "1", 0) for i in range(1, 9)]
    spark.createDataFrame(fields, OIL_FIELD_SCHEMA).write.mode("overwrite").parquet(f"{folder}/oil_fields.parquet")
    add_edits(spark, folder, edits)


def add_edits(spark, folder, edits):
    spark.createDataFrame(edits, FIELD_EDIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/field_edits.parquet")


EDITS = [edit(1, 1, 1, name="a"), edit(2, 1, 2, "delete"), edit(3, 2, 1, name="b"), edit(4, 2, 2, name="late"), edit(5, 2, None, name="new"), edit(6, 3, 3, status=0)]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_changes_build_on_each_other(spark, tmp_path):
    write_folder(spark, tmp_path, EDITS)
    table = KeyedTable(spark, str(tmp_path / "t"), "id")
    table.adopt(spark.read.schema(OIL_FIELD_SCHEMA).parquet(f"{tmp_path}/oil_fields.parquet"))
    edits = spark.read.schema(FIELD_EDIT_SCHEMA).parquet(f"{tmp_path}/field_edits.parquet")
    FJ.insert_edits(table, edits, 2)
    new = table.read().where("name = 'new'").first().id
    later = spark.createDataFrame([edit(9, 9, new, name="renamed", status=1)], FIELD_EDIT_SCHEMA)
    FJ.patch_edits(table, later, 9)
    FJ.delete_edits(table, edits)
    FJ.update_edits(table, edits, 2)
    names = {r.id: r.name for r in table.read().collect()}
    assert names[new] == "renamed" and 2 not in names and names[1] == "b" and len(names) == 8


def test_a_late_edit_reaches_a_batch_that_was_applied(spark, tmp_path):
    write_folder(spark, tmp_path / "d", EDITS)
    state = str(tmp_path / "state")
    before = rows(FJ.apply_edit_batches(spark, str(tmp_path / "d"), state))
    assert KeyedTable(spark, state, "id").versions() == [0]
    assert rows(FJ.apply_edit_batches(spark, str(tmp_path / "d"), state)) == before
    assert KeyedTable(spark, state, "id").versions() == [0]
    history = rows(field_history.field_history(spark, str(tmp_path / "d")))
    assert rows(field_history.field_history(spark, str(tmp_path / "d"))) == history
    add_edits(spark, tmp_path / "d", [edit(7, 2, 4, name="late"), edit(8, 1, 1, "delete", day=9)])
    after = rows(FJ.apply_edit_batches(spark, str(tmp_path / "d"), state))
    assert after != before and after == rows(FJ.apply_edit_batches(spark, str(tmp_path / "d"), str(tmp_path / "fresh")))
    ok, message = compare(field_history.field_history(spark, str(tmp_path / "d")), *both_parts(tmp_path))
    assert ok, message


def both_parts(tmp_path):
    """The made-up folder for DuckDB, which reads tables that are single files."""
    import pyarrow.parquet as pq

    flat = tmp_path / "flat"
    flat.mkdir()
    for name in ("oil_fields", "field_edits"):
        pq.write_table(pq.read_table(f"{tmp_path}/d/{name}.parquet"), f"{flat}/{name}.parquet")
    return str(flat), field_history.FIELD_HISTORY_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(field_history.field_history, field_history.FIELD_HISTORY_SQL), (field_history.lost_edits, field_history.LOST_EDITS_SQL)], ids=["history", "lost"])
def test_histories_match_sql(spark, data_root, folder, job, sql):
    ok, message = compare(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)
    assert ok, message


def test_describing_files_remembers_no_keys_before_they_are_dealt_out(table):
    plan = table._held(table.read())._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan.split("Exchange ")[-1]
    assert sum(f.rows for f in table.files()) == sum(f.keys for f in table.files()) == 1000
