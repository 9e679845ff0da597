"""Loading and reconciling the dimension tables."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolens.functions.parsing import finite_decimal, valid_year
from petrolens.operators.cells import value_current
from petrolens.operators.schema import conform
from petrolens.plans.records import COLUMN_OF, duck_number, raw_records
from petrolens.sources.storage import VersionedTable, job_dir
from petrolens.sources.tables import read_cells, read_table, table_views

DIMENSIONS = ["areas", "provinces", "companies", "oil_fields", "field_status"]
# (child table, foreign key, parent table) references checked on load.
REFERENCES = [
    ("provinces", "area_id", "areas"),
    ("oil_fields", "province_id", "provinces"),
    ("oil_fields", "company_id", "companies"),
    ("field_status", "oil_field_id", "oil_fields"),
]


def _problems(name: str, df: DataFrame) -> DataFrame:
    dup = df.groupBy("id").agg(F.count("*").alias("n")).where(F.col("n") > 1).select(
        "id", F.lit("duplicate id").alias("problem"))
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns])
    nulls = df.where(any_null).select("id", F.lit("null column").alias("problem"))
    return dup.unionByName(nulls).select(F.lit(name).alias("table_name"), F.col("id").cast("long"), "problem")


def check_dimensions(tables: dict) -> DataFrame:
    """Every (table_name, id, problem) found in the dimension tables."""
    found = [_problems(n, tables[n]) for n in DIMENSIONS]
    for child, fk, parent in REFERENCES:
        c, p = tables[child], tables[parent].select(F.col("id").alias("_pid"))
        missing = c.join(p, c[fk] == p["_pid"], "left_anti")
        found.append(missing.select(F.lit(child).alias("table_name"), F.col("id").cast("long"),
                                    F.lit("missing parent").alias("problem")))
    status = tables["field_status"].where(F.col("oil_field_id").isNotNull() & F.col("year").isNotNull())
    first_id = status.groupBy("oil_field_id", "year").agg(F.min("id").alias("_first"))
    repeat = status.join(first_id, ["oil_field_id", "year"]).where(
        F.col("id").isNull() | (F.col("id") > F.col("_first")))
    found.append(repeat.select(F.lit("field_status").alias("table_name"), F.col("id").cast("long"),
                               F.lit("duplicate field year").alias("problem")))
    return reduce(DataFrame.unionByName, found).distinct()


def dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five dimension tables with their schemas and report violations.

    Each table is published as a new version in ``<job>/<table>``, with the
    violating rows set apart in its partition ``quarantined=true``.  Returns the
    violations.
    """
    out = job_dir(spark, "dimension_load", data_dir)
    tables = {n: read_table(spark, data_dir, n) for n in DIMENSIONS}
    problems = check_dimensions(tables)
    violations = VersionedTable(spark, posixpath.join(out, "violations"))
    problems = violations.read(violations.write(problems))
    for name, df in tables.items():
        bad = problems.where(F.col("table_name") == name).select(F.col("id").alias("_bad"), F.lit(True).alias("_found")).distinct()
        flagged = df.join(bad, df["id"].cast("long").eqNullSafe(bad["_bad"]), "left")
        flagged = flagged.select(*df.columns, F.col("_found").isNotNull().alias("quarantined"))
        VersionedTable(spark, posixpath.join(out, name)).write(flagged, partition_by=["quarantined"])
    return problems


def field_code_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field codes found only in the cell export or only in the field table."""
    codes = value_current(read_cells(spark, data_dir), "info", "YQTBM") \
        .where(F.col("value").isNotNull()).select(F.col("value").alias("field_code")).distinct()
    fields = read_table(spark, data_dir, "oil_fields").select("field_code").where(
        F.col("field_code").isNotNull()).distinct()
    no_field = codes.join(fields, "field_code", "left_anti").withColumn("side", F.lit("no_field"))
    no_records = fields.join(codes, "field_code", "left_anti").withColumn("side", F.lit("no_records"))
    return no_field.unionByName(no_records)


def conform_fields(records: DataFrame, target) -> DataFrame:
    """Field records reshaped to ``target`` by name (see ``operators.schema``)."""
    return conform(records, target)


PARAM_QUERY_TEXT = """
SELECT f.id, f.field_code, s.year, s.water_cut
FROM oil_fields f JOIN field_status s ON s.oil_field_id = f.id
WHERE s.year = :year AND f.status = :status
"""


def param_query(spark: SparkSession, data_dir: str, text: str = PARAM_QUERY_TEXT, args=None) -> DataFrame:
    """Run query text with bound parameters (named dict or positional list).

    Parameters are bound by Spark SQL as literals, never spliced into text.
    """
    args = {"year": 2010, "status": 0} if args is None else args
    with table_views(spark, data_dir, ["oil_fields", "field_status"]):
        return spark.sql(text, args=args)


def status_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-years with a record in the cell store but no status row, and the measures to enter for them.

    Of several records of a field and year, that with the smallest row key counts.
    """
    measures = ["CCCD", "CCB", "ZHHSL"]
    raw = raw_records(read_cells(spark, data_dir), ["YQTBM", "NF", *measures])
    records = raw.select("row_key", "field_code", valid_year("nf").alias("year"), *[finite_decimal(COLUMN_OF[q]).alias(COLUMN_OF[q]) for q in measures])
    fields = read_table(spark, data_dir, "oil_fields").select(F.col("id").alias("oil_field_id"), "field_code")
    entered = read_table(spark, data_dir, "field_status").select("oil_field_id", "year")
    missing = records.where("year is not null").join(fields, "field_code").join(entered, ["oil_field_id", "year"], "left_anti")
    first = F.min(F.struct("row_key", *[COLUMN_OF[q] for q in measures])).alias("first")
    return missing.groupBy("oil_field_id", "year").agg(first).select("oil_field_id", "year", "first.*")


# DuckDB SQL stating the exact results of the jobs above.
FIELD_CODE_ORPHANS_SQL = """
WITH known AS (SELECT DISTINCT value AS field_code FROM (
  SELECT value FROM field_cells WHERE family = 'info' AND qualifier = 'YQTBM'
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY version DESC) = 1) WHERE value IS NOT NULL)
SELECT field_code, 'no_field' AS side FROM known WHERE field_code NOT IN (SELECT field_code FROM oil_fields)
UNION ALL
SELECT DISTINCT field_code, 'no_records' FROM oil_fields WHERE field_code NOT IN (SELECT field_code FROM known)
"""

STATUS_GAPS_SQL = rf"""
WITH cur AS (
  SELECT row_key, qualifier, value FROM field_cells WHERE family = 'info'
  QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY version DESC) = 1),
p AS (PIVOT cur ON qualifier IN ('YQTBM', 'NF', 'CCCD', 'CCB', 'ZHHSL') USING max(value) GROUP BY row_key),
r AS (
  SELECT f.id AS oil_field_id, CAST(trim(p.NF, ' ') AS INTEGER) AS year, p.row_key, {duck_number("p.CCCD")} AS recovery_degree,
         {duck_number("p.CCB")} AS reserve_ratio, {duck_number("p.ZHHSL")} AS water_cut
  FROM p JOIN oil_fields f ON f.field_code = p.YQTBM WHERE regexp_full_match(trim(p.NF, ' '), '[0-9]{{4}}'))
SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM field_status s WHERE s.oil_field_id = r.oil_field_id AND s.year = r.year)
QUALIFY row_number() OVER (PARTITION BY oil_field_id, year ORDER BY row_key) = 1
"""

DIMENSION_VIOLATIONS_SQL = """
WITH problems AS (
  SELECT 'areas' AS table_name, id, 'duplicate id' AS problem FROM areas GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'provinces', id, 'duplicate id' FROM provinces GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'companies', id, 'duplicate id' FROM companies GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'oil_fields', id, 'duplicate id' FROM oil_fields GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'field_status', id, 'duplicate id' FROM field_status GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'areas', id, 'null column' FROM areas WHERE id IS NULL OR name IS NULL OR status IS NULL
  UNION ALL SELECT 'provinces', id, 'null column' FROM provinces
    WHERE id IS NULL OR area_id IS NULL OR name IS NULL OR status IS NULL
  UNION ALL SELECT 'companies', id, 'null column' FROM companies WHERE id IS NULL OR name IS NULL OR status IS NULL
  UNION ALL SELECT 'oil_fields', id, 'null column' FROM oil_fields
    WHERE id IS NULL OR province_id IS NULL OR company_id IS NULL OR name IS NULL OR field_code IS NULL
       OR longitude IS NULL OR latitude IS NULL OR status IS NULL
  UNION ALL SELECT 'field_status', id, 'null column' FROM field_status
    WHERE id IS NULL OR oil_field_id IS NULL OR year IS NULL OR status IS NULL OR recovery_degree IS NULL
       OR reserve_ratio IS NULL OR water_cut IS NULL OR annual_output IS NULL OR developed_proven IS NULL
       OR undeveloped_proven IS NULL OR developed_tech_recoverable IS NULL
       OR undeveloped_tech_recoverable IS NULL OR developed_econ_recoverable IS NULL
       OR undeveloped_econ_recoverable IS NULL
  UNION ALL SELECT 'provinces', id, 'missing parent' FROM provinces p
    WHERE NOT EXISTS (SELECT 1 FROM areas a WHERE a.id = p.area_id)
  UNION ALL SELECT 'oil_fields', id, 'missing parent' FROM oil_fields f
    WHERE NOT EXISTS (SELECT 1 FROM provinces p WHERE p.id = f.province_id)
  UNION ALL SELECT 'oil_fields', id, 'missing parent' FROM oil_fields f
    WHERE NOT EXISTS (SELECT 1 FROM companies c WHERE c.id = f.company_id)
  UNION ALL SELECT 'field_status', id, 'missing parent' FROM field_status s
    WHERE NOT EXISTS (SELECT 1 FROM oil_fields f WHERE f.id = s.oil_field_id)
  UNION ALL SELECT 'field_status', id, 'duplicate field year' FROM (
    SELECT id, row_number() OVER (PARTITION BY oil_field_id, year ORDER BY id) AS r FROM field_status
    WHERE oil_field_id IS NOT NULL AND year IS NOT NULL) WHERE r > 1)
SELECT DISTINCT table_name, CAST(id AS BIGINT) AS id, problem FROM problems
"""


# Record columns and the status columns holding the same measure.
RECONCILED_MEASURES = [("water_cut", "water_cut"), ("recovery_degree", "recovery_degree"),
                       ("reserve_ratio", "reserve_ratio")]


def status_record_mismatches(spark: SparkSession, data_dir: str, rel_tol: float = 1e-9) -> DataFrame:
    """Field-years whose status table and wide-column record disagree on a measure.

    Records are matched to fields by field code and to the last entered status
    row of the same year; a measure is reported when both sides have a value
    and they differ by more than ``rel_tol`` relative.
    """
    from petrolens.plans.records import typed_records
    from petrolens.plans.status import last_entered

    records = typed_records(read_cells(spark, data_dir)).where(F.col("year").isNotNull()).select(
        "field_code", "year", *[F.col(r).alias(f"rec_{r}") for r, _ in RECONCILED_MEASURES])
    fields = read_table(spark, data_dir, "oil_fields").select(F.col("id").alias("oil_field_id"), "field_code")
    status = last_entered(read_table(spark, data_dir, "field_status"), [s for _, s in RECONCILED_MEASURES]) \
        .select("oil_field_id", "year", *[F.col(s).alias(f"st_{s}") for _, s in RECONCILED_MEASURES])
    joined = records.join(fields, "field_code").join(status, ["oil_field_id", "year"])
    diffs = []
    for r, s in RECONCILED_MEASURES:
        a, b = F.col(f"rec_{r}"), F.col(f"st_{s}")
        differ = a.isNotNull() & b.isNotNull() & (
            F.abs(a - b) > F.lit(rel_tol) * F.greatest(F.lit(1.0), F.abs(a), F.abs(b)))
        diffs.append(F.when(differ, F.struct(F.lit(r).alias("measure"), a.alias("record_value"),
                                             b.alias("status_value"))))
    out = joined.select("field_code", "year", F.explode(F.array(*diffs)).alias("d")).where(F.col("d").isNotNull())
    return out.select("field_code", "year", "d.measure", "d.record_value", "d.status_value")


def _mismatch_sql() -> str:
    from petrolens.plans.records import FIELD_RECORDS_SQL

    parts = []
    for r, st in RECONCILED_MEASURES:
        parts.append(f"""SELECT r.field_code, r.year, '{r}' AS measure, r.{r} AS record_value, s.{st} AS status_value
  FROM rec r JOIN oil_fields f ON f.field_code = r.field_code
  JOIN st s ON s.oil_field_id = f.id AND s.year = r.year
  WHERE r.{r} IS NOT NULL AND s.{st} IS NOT NULL
    AND abs(r.{r} - s.{st}) > 1e-9 * greatest(1.0, abs(r.{r}), abs(s.{st}))""")
    return (f"WITH rec AS ({FIELD_RECORDS_SQL}),\n"
            "st AS (SELECT * FROM field_status QUALIFY row_number() OVER "
            "(PARTITION BY oil_field_id, year ORDER BY id DESC) = 1)\n" + "\nUNION ALL\n".join(parts))


STATUS_RECORD_MISMATCHES_SQL = _mismatch_sql()
