"""Load checks, query views and declared types on made-up rows."""

import pytest
from pyspark.sql import functions as F

from petrolens.operators.schema import as_declared
from petrolens.plans import warehouse as WH
from petrolens.sources.schemas import TABLE_SCHEMAS


def tables(spark, **rows):
    """Dimension tables of made-up rows; columns that a row leaves out hold 1."""
    sound = {"areas": [{}], "provinces": [{}], "companies": [{}], "oil_fields": [{}], "field_status": [{}]}
    out = {}
    for name, given in (sound | rows).items():
        schema = TABLE_SCHEMAS[name]
        full = [tuple(row.get(f.name, {"string": "1", "double": 1.0}.get(f.dataType.simpleString(), 1)) for f in schema) for row in given]
        out[name] = spark.createDataFrame(full, schema)
    return out


@pytest.mark.parametrize("rows,expected", [
    ({}, []),
    ({"areas": [{}, {}]}, [("areas", 1, "duplicate id")]),
    ({"companies": [{}, {"id": 2, "name": None}]}, [("companies", 2, "null column")]),
    ({"oil_fields": [{}, {"id": 2, "province_id": 9}]}, [("oil_fields", 2, "missing parent")]),
    ({"field_status": [{"id": 3}, {"id": 4}]}, [("field_status", 4, "duplicate field year")]),
])
def test_each_load_check_finds_its_violation(spark, rows, expected):
    assert [tuple(r) for r in WH.check_dimensions(tables(spark, **rows)).collect()] == expected


def test_query_text_leaves_the_sessions_views_alone(spark, sf001):
    spark.range(3).createOrReplaceTempView("oil_fields")
    try:
        assert WH.param_query(spark, sf001).count() > 0
        assert spark.table("oil_fields").columns == ["id"] and spark.table("oil_fields").count() == 3
        assert "field_status" not in {t.name for t in spark.catalog.listTables()}
    finally:
        spark.catalog.dropTempView("oil_fields")


def test_read_values_take_their_declared_type_or_fail(spark):
    wanted = spark.createDataFrame([], "id long, name string").schema
    rows = spark.range(2).select(F.col("id").cast("int").alias("ID"), F.lit("x").alias("name"), F.lit(1).alias("more"))
    assert [tuple(r) for r in as_declared(rows, wanted).collect()] == [(0, "x"), (1, "x")]
    with pytest.raises(Exception, match="id is no bigint: x"):
        as_declared(rows.select(F.col("name").alias("id"), "name"), wanted).collect()
