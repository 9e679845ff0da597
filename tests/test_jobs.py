"""Jobs whose output is not fixed by a single SQL statement."""

from pyspark.sql import functions as F

from petrolens.plans import fields as FJ
from petrolens.plans import status as ST
from petrolens.plans import warehouse as WH


def test_param_query_binds_named_and_positional_parameters(spark, sf001):
    named = WH.param_query(spark, sf001, args={"year": 2011, "status": 1}).collect()
    positional = WH.param_query(
        spark, sf001,
        text="SELECT f.id, f.field_code, s.year, s.water_cut FROM oil_fields f "
             "JOIN field_status s ON s.oil_field_id = f.id WHERE s.year = ? AND f.status = ?",
        args=[2011, 1]).collect()
    assert sorted(map(tuple, named)) == sorted(map(tuple, positional))
    fields = spark.read.parquet(f"{sf001}/oil_fields.parquet").where("status = 1").select("id")
    status = spark.read.parquet(f"{sf001}/field_status.parquet").where("year = 2011")
    assert len(named) == status.join(fields, status.oil_field_id == fields.id).count()


def test_parameters_are_values_not_text(spark, sf001):
    # A made-up hostile value: it must be compared as text, not run as SQL.
    rows = WH.param_query(spark, sf001, text="SELECT id FROM oil_fields WHERE name = :n",
                          args={"n": "x' OR '1'='1"}).collect()
    assert rows == []


def test_change_where_records_the_changed_count(spark, sf001):
    import json
    import posixpath

    from petrolens.sources.storage import VersionedTable, job_dir, read_text_file
    FJ.change_where(spark, sf001)
    path = posixpath.join(job_dir(spark, "change_where", sf001), "oil_fields")
    version = VersionedTable(spark, path).latest()
    note = json.loads(read_text_file(spark, posixpath.join(path, "_notes", str(version))))
    fields = spark.read.parquet(f"{sf001}/oil_fields.parquet")
    assert note["changed"] == fields.where((F.col("company_id") == 1) & (F.col("status") == 1)).count()


def test_global_sort_writes_range_ordered_files(spark, sf001):
    rows = ST.global_sort(spark, sf001)
    by_file = rows.withColumn("f", F.input_file_name()).groupBy("f").agg(
        F.min("pos").alias("lo"), F.max("pos").alias("hi"), F.count("*").alias("n")).collect()
    spans = sorted((r.lo, r.hi, r.n) for r in by_file)
    assert all(hi - lo + 1 == n for lo, hi, n in spans)
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
