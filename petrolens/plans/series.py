"""Jobs on the history of fields: complete series, alarms and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolens.functions.parsing import finite_decimal, valid_year
from petrolens.operators import cells as C
from petrolens.operators import series as S
from petrolens.plans.records import COLUMN_OF, FIELD_RECORDS_SQL, NUMBER_QUALIFIERS, YEAR_QUALIFIER, raw_records
from petrolens.plans.status import DEDUPED_STATUS_SQL, last_entered
from petrolens.plans.wide import LOG_READINGS_SQL
from petrolens.sources.tables import read_cells, read_table


def figure_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure of every field for each year from its first to its last report.

    Where several records of a field report a figure for one year, the record
    with the smallest row key counts.  Missing years are interpolated.
    """
    figures = [q for q, _ in NUMBER_QUALIFIERS]
    records = raw_records(read_cells(spark, data_dir), [YEAR_QUALIFIER, "YQTBM", *figures])
    read = records.select("row_key", "field_code", valid_year("nf").alias("year"), *[finite_decimal(COLUMN_OF[q]).alias(q) for q in figures])
    first = [F.min(F.when(F.col(q).isNotNull(), F.struct("row_key", q)))[q].alias(q) for q in figures]
    yearly = read.where("field_code is not null and year is not null").groupBy("field_code", "year").agg(*first)
    # A field has at most one row per year here, so all its years fit one task; dealt now, they need no shuffle per figure.
    # Without a given number of tasks Spark would merge them by their size now, before each row becomes several.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    each = F.inline(F.array(*[F.struct(F.lit(q).alias("qualifier"), F.col(q).alias("value")) for q in figures]))
    reported = yearly.repartition(tasks, "field_code").select("field_code", "year", each).where("value is not null")
    return S.fill_years(reported, ["field_code", "qualifier"])


def reading_alarms(spark: SparkSession, data_dir: str, metric: str = "ZHHSL", level: float = 90.0) -> DataFrame:
    """Periods in which a field's hourly ``metric`` (default: water cut) stayed at or above ``level``."""
    cells = read_cells(spark, data_dir).where(F.col("qualifier").startswith(metric + "_"))
    return S.high_runs(C.log_readings(cells).where(F.col("metric") == metric), level)


def output_forecast(spark: SparkSession, data_dir: str, years: int = 5) -> DataFrame:
    """Annual output of each field in the next ``years`` years, if it goes on changing by its fitted yearly factor."""
    status = last_entered(read_table(spark, data_dir, "field_status"), ["annual_output"])
    return S.exponential_forecast(status, "oil_field_id", "annual_output", years)


# DuckDB SQL stating the exact results of the jobs above.
FIGURE_SERIES_SQL = f"""
WITH r AS ({FIELD_RECORDS_SQL}),
u AS ({" UNION ALL ".join(f"SELECT row_key, field_code, year, '{q}' AS qualifier, {n} AS value FROM r" for q, n in NUMBER_QUALIFIERS)}),
v AS (SELECT field_code, qualifier, year, arg_min(value, row_key) AS value FROM u
      WHERE value IS NOT NULL AND field_code IS NOT NULL GROUP BY ALL),
years AS (SELECT field_code, qualifier, CAST(unnest(range(min(year), max(year) + 1)) AS INTEGER) AS year FROM v GROUP BY field_code, qualifier),
a AS (SELECT y.*, v.value, v.year AS seen FROM years y LEFT JOIN v USING (field_code, qualifier, year)),
n AS (SELECT *, last_value(seen IGNORE NULLS) OVER past AS y0, last_value(value IGNORE NULLS) OVER past AS v0,
             first_value(seen IGNORE NULLS) OVER ahead AS y1, first_value(value IGNORE NULLS) OVER ahead AS v1
      FROM a WINDOW past AS (PARTITION BY field_code, qualifier ORDER BY year ROWS UNBOUNDED PRECEDING),
                    ahead AS (PARTITION BY field_code, qualifier ORDER BY year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT field_code, qualifier, year, coalesce(value, v0 + (v1 - v0) * (year - y0) / (y1 - y0)) AS value, seen IS NULL AS filled FROM n
"""

WATER_CUT_ALARMS_SQL = f"""
WITH h AS (SELECT row_key, reading_hour AS hour, value FROM ({LOG_READINGS_SQL}) WHERE metric = 'ZHHSL' AND value >= 90),
g AS (SELECT *, hour - to_hours(row_number() OVER (PARTITION BY row_key ORDER BY hour)) AS run FROM h)
SELECT row_key, min(hour) AS start_hour, max(hour) AS end_hour, count(*) AS hours, max(value) AS peak FROM g GROUP BY row_key, run
"""

OUTPUT_FORECAST_SQL = f"""
WITH f AS (SELECT oil_field_id, regr_slope(ln(annual_output), year) AS slope, regr_intercept(ln(annual_output), year) AS base,
                  max(year) AS last_year, count(*) AS years_used
           FROM ({DEDUPED_STATUS_SQL}) WHERE annual_output > 0 AND isfinite(annual_output) GROUP BY oil_field_id HAVING count(*) >= 2)
SELECT oil_field_id, CAST(last_year + h AS INTEGER) AS year, exp(base + slope * (last_year + h)) AS forecast,
       exp(slope) AS yearly_factor, last_year, years_used
FROM f, range(1, 6) AS ahead(h)
"""
