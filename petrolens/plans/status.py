"""Reports over yearly field status records and the field hierarchy."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrolens.operators import changes, relations
from petrolens.operators.paging import first_row as _first_row
from petrolens.operators.paging import global_positions, page
from petrolens.operators.paging import top_n as _top_n
from petrolens.plans.fields import publish
from petrolens.sources.storage import job_dir
from petrolens.sources.tables import read_table

DEDUPED_COLUMNS = ["id", "oil_field_id", "year", "status", "recovery_degree", "water_cut",
                   "annual_output", "developed_proven"]


def _status(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "field_status")


def last_entered(status: DataFrame, columns=None) -> DataFrame:
    """One status row per (oil_field_id, year): the one with the highest id.

    ``max(struct(id, ...))`` combines on the map side; no window or sort.
    """
    columns = [c for c in (columns or status.columns) if c not in ("id", "oil_field_id", "year")]
    best = F.max(F.struct("id", *columns)).alias("_b")
    return status.groupBy("oil_field_id", "year").agg(best).select(
        F.col("_b.id").alias("id"), "oil_field_id", "year", *[F.col(f"_b.{c}").alias(c) for c in columns])


def delete_where(spark: SparkSession, data_dir: str, status: int = 2, before_year: int = 2005) -> DataFrame:
    """Remove the status records with ``status`` from before a year.

    The remaining records are published as a new table version, with the number
    of removed ones beside it.
    """
    old = (F.col("status") == status) & (F.col("year") < before_year)
    rest, removed = changes.delete_where(read_table(spark, data_dir, "field_status"), old)
    return publish(spark, rest, posixpath.join(job_dir(spark, "delete_where", data_dir), "field_status"), {"removed": int(removed.first()["removed"])})


def dedupe_field_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated status table, written to the job folder and read back."""
    deduped = last_entered(_status(spark, data_dir), DEDUPED_COLUMNS).select(*DEDUPED_COLUMNS)
    path = posixpath.join(job_dir(spark, "dedupe_field_status", data_dir), "field_status")
    return publish(spark, deduped, path)


def water_cut_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water cut change against each field's previous reported year.

    The window is partitioned by field, so each window partition holds one
    field's years only.
    """
    kept = last_entered(_status(spark, data_dir), ["water_cut"])
    w = Window.partitionBy("oil_field_id").orderBy("year")
    return kept.select(
        "oil_field_id", "year", "water_cut",
        F.lag("year").over(w).alias("prev_year"),
        (F.col("water_cut") - F.lag("water_cut").over(w)).alias("change"),
    )


def company_reserves_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields per company and the sum of developed proven reserves of each
    field's latest status (greatest year, then highest id)."""
    status = _status(spark, data_dir)
    latest = status.groupBy("oil_field_id").agg(
        F.max(F.struct("year", "id", "developed_proven")).alias("_l")
    ).select("oil_field_id", F.col("_l.developed_proven").alias("developed_proven"))
    fields = read_table(spark, data_dir, "oil_fields").select("id", "company_id")
    per_field = fields.join(latest, fields["id"] == latest["oil_field_id"], "left")
    per_company = per_field.groupBy("company_id").agg(
        F.count("*").alias("fields"), F.sum("developed_proven").alias("developed_proven_total"))
    companies = read_table(spark, data_dir, "companies").select(
        F.col("id").alias("company_id"), F.col("name").alias("company_name"))
    return companies.join(per_company, "company_id", "left").select(
        "company_id", "company_name", F.coalesce("fields", F.lit(0)).cast("long").alias("fields"),
        "developed_proven_total")


def province_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and year: reporting fields, mean water cut, total output."""
    kept = last_entered(_status(spark, data_dir), ["water_cut", "annual_output"])
    fields = read_table(spark, data_dir, "oil_fields").select(F.col("id").alias("oil_field_id"), "province_id")
    joined = kept.join(fields, "oil_field_id")
    return joined.groupBy("province_id", "year").agg(
        F.count("*").alias("fields"),
        F.avg("water_cut").alias("avg_water_cut"),
        F.sum("annual_output").alias("total_output"),
    )


def sql_page(spark: SparkSession, data_dir: str, year: int = 2010, index: int = 2, size: int = 100) -> DataFrame:
    """A page of one year's status rows with total rows and pages.

    The total comes from a separate count of the same query (one aggregate
    row, broadcast to the page rows).
    """
    query = _status(spark, data_dir).where(F.col("year") == year).select("id", "oil_field_id", "year", "status")
    rows = page(query, [F.col("oil_field_id").asc(), F.col("id").asc()], index, size)
    total = query.agg(F.count("*").alias("total_rows"))
    if size > 0:
        pages = F.ceil(F.col("total_rows") / F.lit(size))
    else:
        pages = F.when(F.col("total_rows") > 0, F.lit(1)).otherwise(F.lit(0))
    total = total.select(F.col("total_rows").cast("long"), pages.cast("long").alias("pages"))
    return rows.crossJoin(F.broadcast(total)).select(
        "pos", "id", "oil_field_id", "year", "status", "total_rows", "pages")


def global_sort(spark: SparkSession, data_dir: str, num_partitions: int | None = None) -> DataFrame:
    """All status rows by water cut then id, with positions, in range-ordered files."""
    rows = _status(spark, data_dir).select("id", "oil_field_id", "year", "water_cut")
    ordered = global_positions(rows, [F.col("water_cut").asc(), F.col("id").asc()], num_partitions)
    path = posixpath.join(job_dir(spark, "global_sort", data_dir), "sorted")
    return publish(spark, ordered, path)


def first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest shut-in status record (status 1), or no row."""
    rows = _status(spark, data_dir).where(F.col("status") == 1).select(
        "id", "oil_field_id", "year", "status", "water_cut")
    return _first_row(rows, [F.col("year").desc(), F.col("id").asc()])


def top_n(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` status records with the highest water cut."""
    rows = _status(spark, data_dir).select("id", "oil_field_id", "year", "water_cut")
    out = _top_n(rows, [F.col("water_cut").desc(), F.col("id").asc()], n)
    return out.withColumn("pos", F.col("pos").cast("int"))


def parent_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each field with its company's name (the company table is fixed-size)."""
    fields = read_table(spark, data_dir, "oil_fields").select("id", "field_code", "name", "company_id")
    return relations.parent_join(fields, read_table(spark, data_dir, "companies"), "company_id",
                                 columns={"name": "company_name"})


def hierarchy_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status record with its field, province and area names."""
    status = _status(spark, data_dir).select("id", "year", "oil_field_id")
    fields = read_table(spark, data_dir, "oil_fields").select(
        F.col("id").alias("_fid"), "field_code", F.col("name").alias("field_name"), "province_id")
    joined = status.join(fields, status["oil_field_id"] == fields["_fid"], "left")
    with_prov = relations.parent_join(joined, read_table(spark, data_dir, "provinces"), "province_id",
                                      columns={"name": "province_name", "area_id": "area_id"})
    with_area = relations.parent_join(with_prov, read_table(spark, data_dir, "areas"), "area_id",
                                      columns={"name": "area_name"})
    return with_area.select("id", "year", "oil_field_id", "field_code", "field_name", "province_name", "area_name")


def nest_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each province with the list of its fields, ordered by id."""
    provinces = read_table(spark, data_dir, "provinces").select("id", "name")
    fields = read_table(spark, data_dir, "oil_fields")
    return relations.nest_children(provinces, fields, "province_id", ["id", "name", "field_code"], out="fields")


# DuckDB SQL stating the exact results of the jobs above.
_LAST_ENTERED = """
SELECT * FROM field_status
QUALIFY row_number() OVER (PARTITION BY oil_field_id, year ORDER BY id DESC) = 1
"""

DEDUPED_STATUS_SQL = f"""
SELECT id, oil_field_id, year, status, recovery_degree, water_cut, annual_output, developed_proven
FROM ({_LAST_ENTERED})
"""

WATER_CUT_TREND_SQL = f"""
SELECT oil_field_id, year, water_cut,
       lag(year) OVER (PARTITION BY oil_field_id ORDER BY year) AS prev_year,
       water_cut - lag(water_cut) OVER (PARTITION BY oil_field_id ORDER BY year) AS change
FROM ({_LAST_ENTERED})
"""

COMPANY_RESERVES_SQL = """
WITH latest AS (
  SELECT oil_field_id, developed_proven FROM field_status
  QUALIFY row_number() OVER (PARTITION BY oil_field_id ORDER BY year DESC, id DESC) = 1),
per AS (
  SELECT f.company_id, count(*) AS fields, sum(l.developed_proven) AS total
  FROM oil_fields f LEFT JOIN latest l ON l.oil_field_id = f.id GROUP BY f.company_id)
SELECT c.id AS company_id, c.name AS company_name, coalesce(p.fields, 0) AS fields,
       p.total AS developed_proven_total
FROM companies c LEFT JOIN per p ON p.company_id = c.id
"""

PROVINCE_ROLLUP_SQL = f"""
SELECT f.province_id, s.year, count(DISTINCT s.oil_field_id) AS fields,
       avg(s.water_cut) AS avg_water_cut, sum(s.annual_output) AS total_output
FROM ({_LAST_ENTERED}) s JOIN oil_fields f ON f.id = s.oil_field_id
GROUP BY f.province_id, s.year
"""

STATUS_PAGE_2010_SQL = """
WITH q AS (SELECT id, oil_field_id, year, status FROM field_status WHERE year = 2010),
n AS (SELECT count(*) AS total_rows FROM q),
r AS (SELECT row_number() OVER (ORDER BY oil_field_id, id) AS pos, * FROM q)
SELECT r.pos, r.id, r.oil_field_id, r.year, r.status, n.total_rows,
       CAST(ceil(n.total_rows / 100.0) AS BIGINT) AS pages
FROM r, n WHERE r.pos BETWEEN 101 AND 200
"""

WATER_CUT_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY water_cut, id) AS pos, id, oil_field_id, year, water_cut FROM field_status
"""

LATEST_SHUT_IN_SQL = """
SELECT id, oil_field_id, year, status, water_cut FROM field_status WHERE status = 1
ORDER BY year DESC, id LIMIT 1
"""

TOP_50_WATER_CUT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY water_cut DESC, id) AS INTEGER) AS pos, id, oil_field_id, year, water_cut
FROM field_status ORDER BY water_cut DESC, id LIMIT 50
"""

FIELD_COMPANY_SQL = """
SELECT f.id, f.field_code, f.name, f.company_id, c.name AS company_name
FROM oil_fields f LEFT JOIN companies c ON c.id = f.company_id
"""

STATUS_HIERARCHY_SQL = """
SELECT s.id, s.year, s.oil_field_id, f.field_code, f.name AS field_name, p.name AS province_name,
       a.name AS area_name
FROM field_status s LEFT JOIN oil_fields f ON f.id = s.oil_field_id
LEFT JOIN provinces p ON p.id = f.province_id LEFT JOIN areas a ON a.id = p.area_id
"""


def status_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status records with values outside their physical range, one row per problem.

    Flags water cut outside 0..100 %, negative annual output, zero or negative
    reserves-to-production ratio, recovery degree outside 0..100 %, and any
    negative reserve figure, so they can be reviewed before they reach the
    yearly rollups.  ``value`` is the offending value.
    """
    status = _status(spark, data_dir)
    checks = [
        ("water_cut", (F.col("water_cut") < 0) | (F.col("water_cut") > 100), "water cut outside 0..100"),
        ("annual_output", F.col("annual_output") < 0, "negative annual output"),
        ("reserve_ratio", F.col("reserve_ratio") <= 0, "reserve ratio not positive"),
        ("recovery_degree", (F.col("recovery_degree") < 0) | (F.col("recovery_degree") > 100),
         "recovery degree outside 0..100"),
    ] + [(c, F.col(c) < 0, f"negative {c.replace('_', ' ')}") for c in (
        "developed_proven", "undeveloped_proven", "developed_tech_recoverable", "undeveloped_tech_recoverable",
        "developed_econ_recoverable", "undeveloped_econ_recoverable")]
    flagged = status.select(
        "id", "oil_field_id", "year",
        F.explode(F.array(*[
            F.when(cond, F.struct(F.lit(col).alias("measure"), F.col(col).alias("value"), F.lit(why).alias("problem")))
            for col, cond, why in checks
        ])).alias("p"),
    ).where(F.col("p").isNotNull())
    return flagged.select("id", "oil_field_id", "year", "p.measure", "p.value", "p.problem")


STATUS_ANOMALIES_SQL = """
SELECT id, oil_field_id, year, measure, value, problem FROM (
  SELECT id, oil_field_id, year, 'water_cut' AS measure, water_cut AS value,
         'water cut outside 0..100' AS problem FROM field_status WHERE water_cut < 0 OR water_cut > 100
  UNION ALL SELECT id, oil_field_id, year, 'annual_output', annual_output, 'negative annual output'
    FROM field_status WHERE annual_output < 0
  UNION ALL SELECT id, oil_field_id, year, 'reserve_ratio', reserve_ratio, 'reserve ratio not positive'
    FROM field_status WHERE reserve_ratio <= 0
  UNION ALL SELECT id, oil_field_id, year, 'recovery_degree', recovery_degree, 'recovery degree outside 0..100'
    FROM field_status WHERE recovery_degree < 0 OR recovery_degree > 100
  UNION ALL SELECT id, oil_field_id, year, 'developed_proven', developed_proven, 'negative developed proven'
    FROM field_status WHERE developed_proven < 0
  UNION ALL SELECT id, oil_field_id, year, 'undeveloped_proven', undeveloped_proven, 'negative undeveloped proven'
    FROM field_status WHERE undeveloped_proven < 0
  UNION ALL SELECT id, oil_field_id, year, 'developed_tech_recoverable', developed_tech_recoverable,
    'negative developed tech recoverable' FROM field_status WHERE developed_tech_recoverable < 0
  UNION ALL SELECT id, oil_field_id, year, 'undeveloped_tech_recoverable', undeveloped_tech_recoverable,
    'negative undeveloped tech recoverable' FROM field_status WHERE undeveloped_tech_recoverable < 0
  UNION ALL SELECT id, oil_field_id, year, 'developed_econ_recoverable', developed_econ_recoverable,
    'negative developed econ recoverable' FROM field_status WHERE developed_econ_recoverable < 0
  UNION ALL SELECT id, oil_field_id, year, 'undeveloped_econ_recoverable', undeveloped_econ_recoverable,
    'negative undeveloped econ recoverable' FROM field_status WHERE undeveloped_econ_recoverable < 0)
"""

FIELDS_PER_PROVINCE_SQL = """
WITH kids AS (
  SELECT province_id, list(struct_pack(id := id, name := name, field_code := field_code) ORDER BY id) AS fields
  FROM oil_fields GROUP BY province_id)
SELECT p.id, p.name, coalesce(k.fields, []) AS fields
FROM provinces p LEFT JOIN kids k ON k.province_id = p.id
"""
