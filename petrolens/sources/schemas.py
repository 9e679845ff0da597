"""Declared schemas of the input tables.

Inputs are always read with these schemas, never inferred, so that a changed
export fails loudly instead of silently retyping a column.
"""

from pyspark.sql import types as T

CELL_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("value", T.StringType()),
])

AREA_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.IntegerType()),
])

PROVINCE_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("area_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.IntegerType()),
])

COMPANY_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.IntegerType()),
])

OIL_FIELD_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("province_id", T.IntegerType()),
    T.StructField("company_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("field_code", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("status", T.IntegerType()),
])

OIL_FIELD_COLUMNS = [f.name for f in OIL_FIELD_SCHEMA.fields]

STATUS_MEASURES = [
    "recovery_degree", "reserve_ratio", "water_cut", "annual_output",
    "developed_proven", "undeveloped_proven",
    "developed_tech_recoverable", "undeveloped_tech_recoverable",
    "developed_econ_recoverable", "undeveloped_econ_recoverable",
]

FIELD_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("oil_field_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in STATUS_MEASURES]
)

FIELD_EDIT_SCHEMA = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("oil_field_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("field_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("province_id", T.IntegerType()),
    T.StructField("company_id", T.IntegerType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("edited_by", T.StringType()),
    T.StructField("edited_at", T.TimestampNTZType()),
])

TEXT_LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

CAST_LINE_SCHEMA = T.StructType([
    T.StructField("title_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

POINT_LINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TABLE_SCHEMAS = {
    "field_cells": CELL_SCHEMA,
    "areas": AREA_SCHEMA,
    "provinces": PROVINCE_SCHEMA,
    "companies": COMPANY_SCHEMA,
    "oil_fields": OIL_FIELD_SCHEMA,
    "field_status": FIELD_STATUS_SCHEMA,
    "field_edits": FIELD_EDIT_SCHEMA,
    "text_lines": TEXT_LINE_SCHEMA,
    "cast_lines": CAST_LINE_SCHEMA,
    "point_lines": POINT_LINE_SCHEMA,
}
