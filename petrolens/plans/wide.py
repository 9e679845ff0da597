"""Jobs over the wide-column cell export of field records."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolens.operators import cells as C
from petrolens.sources.cell_store import CellStore
from petrolens.sources.keyed_table import input_state
from petrolens.sources.storage import VersionedTable, job_dir
from petrolens.sources.tables import read_cells, read_table


def wide_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version and value of every cell."""
    cells = read_cells(spark, data_dir)
    return C.current_cells(cells, cells.count())


def wide_project(spark: SparkSession, data_dir: str, family: str = "info",
                 qualifiers=("YQTBM", "MJ", "ZHHSL")) -> DataFrame:
    """Listed qualifiers of a family as columns, one row per row key having any."""
    return C.wide_project(read_cells(spark, data_dir), family, qualifiers)


def compare_filter(spark: SparkSession, data_dir: str, family="info", qualifier="MJ", op="<",
                   constant="9") -> DataFrame:
    """Row keys whose current value compares to a constant in byte order."""
    return C.compare_filter(read_cells(spark, data_dir), family, qualifier, op, constant)


def regex_filter(spark: SparkSession, data_dir: str, family="info", qualifier="YQTMC",
                 pattern="(?i)gas|油田", match=True) -> DataFrame:
    """Row keys whose current value matches (or not) a regular expression."""
    return C.regex_filter(read_cells(spark, data_dir), family, qualifier, pattern, match)


def prefix_filter(spark: SparkSession, data_dir: str, family="info", qualifier="PDMC", op="=",
                  prefix="Tar") -> DataFrame:
    """Row keys whose current value's leading bytes compare to a prefix."""
    return C.prefix_filter(read_cells(spark, data_dir), family, qualifier, op, prefix)


def substring_filter(spark: SparkSession, data_dir: str, family="info", qualifier="YX",
                     text="SAND") -> DataFrame:
    """Row keys whose current value contains a text, ignoring case."""
    return C.substring_filter(read_cells(spark, data_dir), family, qualifier, text)


def bitmask_filter(spark: SparkSession, data_dir: str, family="info", qualifier="YQCLX", op="AND",
                   mask: bytes = "OIL".encode("utf-8")) -> DataFrame:
    """Row keys whose current value's bytes combined with a mask are non-zero."""
    return C.bitmask_filter(read_cells(spark, data_dir), family, qualifier, op, mask)


def record_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code, basin and year of oil fields recorded since 2005 that state no area."""
    conditions = [
        C.Condition("YQCLX", lambda v: v == "oil"),
        C.Condition("NF", lambda v: v >= "2005", keep_missing=True),
        C.Condition("MJ", keep_missing=True),
    ]
    return C.extract(read_cells(spark, data_dir), conditions, ["YQTBM", "PDMC", "NF"])


def keyset_page(spark: SparkSession, data_dir: str, start_key: str = "80", n: int = 500) -> DataFrame:
    """Current cells of the next ``n`` row keys from ``start_key``."""
    return C.keyset_page(read_cells(spark, data_dir), start_key, n)


def cell_store(spark: SparkSession, cells: DataFrame, folder: str) -> CellStore:
    """A store below ``folder`` that starts from an export; another export has another store."""
    return CellStore(spark, posixpath.join(folder, input_state(cells))).begin(cells)


def drop_family(spark: SparkSession, data_dir: str, family: str = "log") -> DataFrame:
    """Delete a family in the job's cell store; all stored cells that are left."""
    store = cell_store(spark, read_cells(spark, data_dir), job_dir(spark, "drop_family", data_dir))
    store.delete(spark.createDataFrame([(family,)], "family string"), {"family": family})
    return store.versions()


def field_deletions(fields: DataFrame, edits: DataFrame) -> DataFrame:
    """``field_code`` and time (``until``, epoch milliseconds) of every field that the edit batches delete.

    Of a field's edits in one batch the latest counts; the first batch that deletes it gives the time.
    """
    latest = edits.where("oil_field_id is not null").groupBy("oil_field_id", "batch_no").agg(F.max(F.struct("edited_at", "edit_id", "action")).alias("e"))
    gone = latest.where("e.action = 'delete'").groupBy("oil_field_id").agg(F.min(F.struct("batch_no", "e.edited_at"))["edited_at"].alias("at"))
    since_epoch = F.expr("timestampdiff(MILLISECOND, timestamp_ntz'1970-01-01 00:00:00', cast(at as timestamp_ntz))")
    return fields.join(gone, F.col("id") == F.col("oil_field_id")).select("field_code", since_epoch.alias("until"))


def field_purge(spark: SparkSession, data_dir: str, ranges: int = 32) -> DataFrame:
    """Delete the cells of deleted fields for good; the current cells that are left.

    Cells written after a field's deletion show, older copies that arrive late don't.
    """
    store = cell_store(spark, read_cells(spark, data_dir), job_dir(spark, "field_purge", data_dir))
    fields, edits = read_table(spark, data_dir, "oil_fields"), read_table(spark, data_dir, "field_edits")
    note = {"input": input_state(fields, edits)}
    store.delete(field_deletions(fields, edits), note)
    store.compact(ranges, note=note)
    return store.current()


def key_range_layout(spark: SparkSession, data_dir: str, n: int = 32) -> DataFrame:
    """Lay the current cells out in about ``n`` sorted key ranges of even size; one row per range."""
    store = cell_store(spark, read_cells(spark, data_dir), job_dir(spark, "key_range_layout", data_dir))
    return store.compact(n, 1, {"ranges": n})


def distinct_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct current year texts (NF) of the field records, sorted."""
    return C.distinct_values(read_cells(spark, data_dir), "info", "NF", name="nf")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of field records (row keys with an info cell)."""
    return C.row_count(read_cells(spark, data_dir))


def log_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hourly readings of the log family."""
    return C.log_readings(read_cells(spark, data_dir)).drop("version")


def daily_reading_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field record, metric and day: reading counts and statistics."""
    return C.daily_reading_summary(C.log_readings(read_cells(spark, data_dir)))


def reading_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's hours with a valid reading, per field record and metric."""
    return C.reading_coverage(C.log_readings(read_cells(spark, data_dir)))


def compact_cells(spark: SparkSession, data_dir: str, max_versions: int = 3) -> DataFrame:
    """Keep the newest versions of each cell and publish them as a new table version."""
    cells = read_cells(spark, data_dir)
    compacted = C.compact_cells(cells, max_versions, rows=cells.count())
    table = VersionedTable(spark, posixpath.join(job_dir(spark, "compact_cells", data_dir), "field_cells"))
    return table.read(table.write(compacted))


def row_key_lookup(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Current cells of the requested row keys."""
    return C.row_key_lookup(cells, keys, cells.count())


def delete_wide_rows(spark: SparkSession, cells: DataFrame, keys: DataFrame, folder: str) -> DataFrame:
    """Delete row keys in the cell store below ``folder``; all stored cells that are left."""
    store = cell_store(spark, cells, folder)
    store.delete(keys.select("row_key"))
    return store.versions()


def put_cells(spark: SparkSession, cells: DataFrame, puts: DataFrame, folder: str) -> DataFrame:
    """Put cells into the store below ``folder``; its current view afterwards."""
    store = cell_store(spark, cells, folder)
    store.put(puts)
    return store.current().select("row_key", "family", "qualifier", "value")


# DuckDB SQL stating the exact results of the jobs above, over the input
# tables registered as views under their names.
CURRENT_CELLS_SQL = """
SELECT row_key, family, qualifier, version, value FROM field_cells
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) = 1
"""

DUCKDB_DECIMAL = r"regexp_full_match(trim({c}, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')"
DUCKDB_FINITE = (
    "CASE WHEN " + DUCKDB_DECIMAL + " AND isfinite(TRY_CAST(trim({c}, ' ') AS DOUBLE)) "
    "THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END"
)

WIDE_PROJECT_SQL = f"""
WITH cur AS ({CURRENT_CELLS_SQL})
SELECT row_key,
       max(value) FILTER (WHERE qualifier = 'YQTBM') AS "YQTBM",
       max(value) FILTER (WHERE qualifier = 'MJ') AS "MJ",
       max(value) FILTER (WHERE qualifier = 'ZHHSL') AS "ZHHSL"
FROM cur WHERE family = 'info' AND qualifier IN ('YQTBM', 'MJ', 'ZHHSL')
GROUP BY row_key
"""


def _value_filter_sql(qualifier: str, condition: str) -> str:
    return f"""
WITH cur AS ({CURRENT_CELLS_SQL}),
keys AS (SELECT DISTINCT row_key FROM field_cells),
v AS (SELECT row_key, value FROM cur WHERE family = 'info' AND qualifier = '{qualifier}')
SELECT k.row_key, v.value FROM keys k LEFT JOIN v USING (row_key)
WHERE v.value IS NULL OR ({condition})
"""


COMPARE_BELOW_9_SQL = _value_filter_sql("MJ", "v.value < '9'")
REGEX_GAS_OR_OILFIELD_SQL = _value_filter_sql("YQTMC", "regexp_matches(v.value, '(?s)(?i)gas|油田')")
PREFIX_TAR_SQL = _value_filter_sql("PDMC", "starts_with(v.value, 'Tar')")
SUBSTRING_SAND_SQL = _value_filter_sql("YX", "contains(lower(v.value), 'sand')")

KEYSET_PAGE_SQL = f"""
WITH cur AS ({CURRENT_CELLS_SQL}),
keys AS (SELECT DISTINCT row_key FROM field_cells WHERE row_key >= '80' ORDER BY row_key LIMIT 500),
ranked AS (SELECT row_key, CAST(row_number() OVER (ORDER BY row_key) AS INTEGER) AS page_rank FROM keys)
SELECT r.page_rank, c.row_key, c.family, c.qualifier, c.version, c.value
FROM cur c JOIN ranked r USING (row_key)
"""

DROP_LOG_FAMILY_SQL = "SELECT row_key, family, qualifier, version, value FROM field_cells WHERE family <> 'log'"

# Cells of fields that a counting edit deleted, unless written later.
FIELD_PURGE_SQL = f"""
WITH e AS (SELECT * FROM field_edits WHERE oil_field_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY batch_no, oil_field_id ORDER BY edited_at DESC, edit_id DESC) = 1),
gone AS (SELECT f.field_code, epoch_ms(e.edited_at) AS until FROM e JOIN oil_fields f ON f.id = e.oil_field_id WHERE e.action = 'delete'
         QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY e.batch_no) = 1),
cur AS ({CURRENT_CELLS_SQL}),
coded AS (SELECT *, CASE WHEN len(string_split(row_key, '|')) > 2 THEN split_part(row_key, '|', 2) END AS code FROM cur)
SELECT row_key, family, qualifier, version, value FROM coded c
WHERE NOT EXISTS (SELECT 1 FROM gone g WHERE g.field_code = c.code AND c.version <= g.until)
"""

DISTINCT_YEARS_SQL = f"""
WITH cur AS ({CURRENT_CELLS_SQL})
SELECT DISTINCT value AS nf FROM cur
WHERE family = 'info' AND qualifier = 'NF' AND value IS NOT NULL ORDER BY nf
"""

FIELD_RECORD_COUNT_SQL = "SELECT count(DISTINCT row_key) AS rows FROM field_cells WHERE family = 'info'"

COMPACT_THREE_VERSIONS_SQL = """
SELECT row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS r
  FROM (SELECT DISTINCT row_key, family, qualifier, version, value FROM field_cells))
WHERE r <= 3
"""

LOG_READINGS_SQL = f"""
WITH cur AS (
  SELECT row_key, qualifier, value FROM field_cells
  WHERE family = 'log' AND regexp_full_match(qualifier, '[A-Z]+_[0-9]{{10}}')
  QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY version DESC) = 1),
typed AS (
  SELECT row_key, split_part(qualifier, '_', 1) AS metric,
         CAST(try_strptime(right(qualifier, 10), '%Y%m%d%H') AS TIMESTAMP) AS reading_hour,
         {DUCKDB_FINITE.format(c='value')} AS value
  FROM cur)
SELECT * FROM typed WHERE reading_hour IS NOT NULL
"""

DAILY_READING_SUMMARY_SQL = f"""
WITH r AS ({LOG_READINGS_SQL})
SELECT row_key, metric, CAST(reading_hour AS DATE) AS day, count(*) AS readings, count(value) AS valid,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM r GROUP BY row_key, metric, CAST(reading_hour AS DATE)
"""

READING_COVERAGE_SQL = f"""
WITH r AS ({LOG_READINGS_SQL})
SELECT row_key, metric, CAST(reading_hour AS DATE) AS day, count(DISTINCT reading_hour) AS hours,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN reading_hour END) AS valid_hours,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN reading_hour END) / 24.0 AS coverage
FROM r GROUP BY row_key, metric, CAST(reading_hour AS DATE)
"""
