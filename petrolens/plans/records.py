"""Typed yearly field records from the wide-column cell export.

A field record is one row key's ``info`` cells, each qualifier at its
highest version.  The qualifiers are pinyin initials; the record uses the
English column names below.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrolens.functions.parsing import finite_decimal, valid_year
from petrolens.operators.cells import pivot_current
from petrolens.sources.storage import VersionedTable, job_dir
from petrolens.sources.tables import read_cells

# Field attribute qualifiers of family 'info' and the record columns they fill.
YEAR_QUALIFIER = "NF"
TEXT_QUALIFIERS = [
    ("YQTMC", "field_name"),
    ("YQTBM", "field_code"),
    ("PDMC", "basin_name"),
    ("SSPDBM", "basin_code"),
    ("YQCLX", "reservoir_type"),
    ("SQMC", "province_name"),
    ("HYQCX", "strata"),
    ("YX", "lithology"),
]
NUMBER_QUALIFIERS = [
    ("MJ", "area"),
    ("TMCD", "proven_degree"),
    ("CJYHD", "sediment_thickness"),
    ("CCCD", "recovery_degree"),
    ("CCB", "reserve_ratio"),
    ("ZHHSL", "water_cut"),
    ("LJTMDZCLZL", "reserves_weight"),
    ("LJTMDZCLTJ", "reserves_volume"),
]
COLUMN_OF = dict([(YEAR_QUALIFIER, "nf")] + TEXT_QUALIFIERS + NUMBER_QUALIFIERS)

RECORD_SCHEMA = T.StructType(
    [T.StructField("row_key", T.StringType()), T.StructField("year", T.IntegerType())]
    + [T.StructField(n, T.StringType()) for _, n in TEXT_QUALIFIERS]
    + [T.StructField(n, T.DoubleType()) for _, n in NUMBER_QUALIFIERS]
    + [T.StructField("invalid_columns", T.ArrayType(T.StringType()))]
)


def raw_records(cells: DataFrame, qualifiers) -> DataFrame:
    """Current text of the given info qualifiers, one row per row key."""
    qualifiers = list(dict.fromkeys(qualifiers))
    return pivot_current(cells, "info", qualifiers, [COLUMN_OF[q] for q in qualifiers])


def typed_records(cells: DataFrame) -> DataFrame:
    """All record columns typed, plus ``year`` (null when not a valid year).

    A number cell that holds null is present but doesn't read, like blank text.
    """
    numbers = F.col("qualifier").isin([q for q, _ in NUMBER_QUALIFIERS])
    cells = cells.withColumn("value", F.when(numbers, F.coalesce("value", F.lit(""))).otherwise(F.col("value")))
    quals = [YEAR_QUALIFIER] + [q for q, _ in TEXT_QUALIFIERS] + [q for q, _ in NUMBER_QUALIFIERS]
    raw = raw_records(cells, quals)
    parsed = raw.select(
        "row_key", "nf", *[F.col(n) for _, n in TEXT_QUALIFIERS],
        *[F.col(n).alias(f"_raw_{n}") for _, n in NUMBER_QUALIFIERS],
        *[finite_decimal(n).alias(n) for _, n in NUMBER_QUALIFIERS],
    )
    invalid = F.array_compact(F.array(*[
        F.when(F.col(f"_raw_{n}").isNotNull() & F.col(n).isNull(), F.lit(q)) for q, n in sorted(NUMBER_QUALIFIERS)
    ]))
    return parsed.select(
        "row_key",
        valid_year("nf").alias("year"),
        *[F.col(n) for _, n in TEXT_QUALIFIERS],
        *[F.col(n) for _, n in NUMBER_QUALIFIERS],
        invalid.alias("invalid_columns"),
        F.col("nf"),
    )


def build_field_records(spark: SparkSession, cells: DataFrame, out_dir: str) -> DataFrame:
    """Write valid records partitioned by year and quarantine the rest.

    Records whose ``NF`` is not a trimmed four-digit year go to
    ``<out_dir>/quarantine`` with the reason and the raw ``NF`` text; the
    others to ``<out_dir>/records``.  Both are published as new versions, so
    nothing of an earlier run remains, whatever year its records had.  Returns the written records.
    """
    records = typed_records(cells).persist()
    try:
        valid = records.where(F.col("year").isNotNull()).drop("nf")
        table = VersionedTable(spark, posixpath.join(out_dir, "records"))
        version = table.write(valid.repartitionByRange("year", "row_key"), partition_by=["year"])
        bad = records.where(F.col("year").isNull()).select(
            "row_key", F.col("nf").alias("nf_text"),
            F.when(F.col("nf").isNull(), F.lit("missing year")).otherwise(F.lit("invalid year")).alias("reason"),
        )
        VersionedTable(spark, posixpath.join(out_dir, "quarantine")).write(bad)
    finally:
        records.unpersist()
    written = spark.read.schema(RECORD_SCHEMA).parquet(table.location(version))
    return written.select(*[f.name for f in RECORD_SCHEMA.fields])


def field_year_scan(spark: SparkSession, data_dir: str, year: int = 2010) -> DataFrame:
    """Typed field records of one year.

    The year's row keys are found from the ``NF`` cells alone; a semi join
    then cuts the other cells to those keys before the record pivot.
    """
    cells = read_cells(spark, data_dir)
    nf = pivot_current(cells, "info", [YEAR_QUALIFIER], ["nf"])
    keys = nf.where(valid_year("nf") == year).select("row_key")
    records = typed_records(cells.join(keys, "row_key", "left_semi"))
    return records.where(F.col("year") == year).select(*[f.name for f in RECORD_SCHEMA.fields])


def field_records_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed yearly field records of a data folder's cell export."""
    return build_field_records(spark, read_cells(spark, data_dir), job_dir(spark, "field_records", data_dir))


def figure_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures whose current value differs from the first one written, with both values and the change."""
    quals = [q for q, _ in NUMBER_QUALIFIERS]
    cells = read_cells(spark, data_dir).where((F.col("family") == "info") & F.col("qualifier").isin(quals))
    written = F.struct("version", "value")
    ends = cells.groupBy("row_key", "qualifier").agg(
        F.min(written)["value"].alias("first"), F.max(written).alias("last"), F.count_distinct("version").alias("versions"))
    read = ends.where("versions > 1").select(
        "row_key", "qualifier", finite_decimal("first").alias("first_value"), finite_decimal("last.value").alias("current_value"),
        "versions", F.col("last.version").alias("corrected_version"))
    return read.where(~F.col("first_value").eqNullSafe(F.col("current_value"))).select(
        "row_key", "qualifier", "first_value", "current_value", (F.col("current_value") - F.col("first_value")).alias("change"),
        "versions", "corrected_version")


# DuckDB SQL stating the exact result of ``field_records_build``.
def duck_number(c: str) -> str:
    t = f"trim({c}, ' ')"
    ok = rf"regexp_full_match({t}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"(CASE WHEN {ok} AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"


_PIVOT = ",\n       ".join(
    f"max(value) FILTER (WHERE qualifier = '{q}') AS {n}"
    for q, n in [(YEAR_QUALIFIER, "nf")] + TEXT_QUALIFIERS + NUMBER_QUALIFIERS
)
_INVALID = ", ".join(
    f"CASE WHEN {n} IS NOT NULL AND {duck_number(n)} IS NULL THEN '{q}' END" for q, n in sorted(NUMBER_QUALIFIERS)
)

FIELD_RECORDS_SQL = f"""
WITH cur AS (
  SELECT row_key, qualifier, CASE WHEN qualifier IN ({", ".join(f"'{q}'" for q, _ in NUMBER_QUALIFIERS)})
                                  THEN coalesce(value, '') ELSE value END AS value
  FROM field_cells WHERE family = 'info'
  QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY version DESC) = 1),
p AS (SELECT row_key, {_PIVOT} FROM cur GROUP BY row_key)
SELECT row_key, CAST(trim(nf, ' ') AS INTEGER) AS year,
       {", ".join(n for _, n in TEXT_QUALIFIERS)},
       {", ".join(f"{duck_number(n)} AS {n}" for _, n in NUMBER_QUALIFIERS)},
       list_filter([{_INVALID}], lambda x: x IS NOT NULL) AS invalid_columns
FROM p WHERE regexp_full_match(trim(nf, ' '), '[0-9]{{4}}')
"""

FIELD_RECORDS_2010_SQL = f"SELECT * FROM ({FIELD_RECORDS_SQL}) WHERE year = 2010"

FIGURE_CORRECTIONS_SQL = f"""
WITH e AS (
  SELECT row_key, qualifier, arg_min(struct_pack(v := value), version).v AS a, arg_max(struct_pack(v := value), version).v AS b,
         count(DISTINCT version) AS versions, max(version) AS corrected_version
  FROM field_cells WHERE family = 'info' AND qualifier IN ({", ".join(f"'{q}'" for q, _ in NUMBER_QUALIFIERS)})
  GROUP BY row_key, qualifier),
r AS (SELECT *, {duck_number("a")} AS first_value, {duck_number("b")} AS current_value FROM e)
SELECT row_key, qualifier, first_value, current_value, current_value - first_value AS change, versions, corrected_version
FROM r WHERE first_value IS DISTINCT FROM current_value
"""
