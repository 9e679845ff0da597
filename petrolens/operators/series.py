"""Series over time: filled gaps, runs of high values, and fitted trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hours that a run is first looked for in; longer runs are joined from their parts.
STRETCH = 720


def fill_years(reported: DataFrame, keys: list[str]) -> DataFrame:
    """A row for every year between each key's first and last reported one.

    ``reported`` has one ``value`` per key and ``year``.  A missing year's value
    lies on the straight line between its reported neighbours; it is ``filled``.
    """
    by_year = Window.partitionBy(*keys).orderBy("year")  # at most one row per year of a key
    spans = reported.select(
        *keys, F.col("year").alias("_from"), F.col("value").alias("_left"),
        F.lead("year").over(by_year).alias("_to"), F.lead("value").over(by_year).alias("_right"))
    years = spans.withColumn("year", F.explode(F.sequence("_from", F.coalesce(F.col("_to") - 1, "_from"))))
    part = (F.col("year") - F.col("_from")) / (F.col("_to") - F.col("_from"))
    filled = F.col("year") > F.col("_from")
    value = F.when(filled, F.col("_left") * (1 - part) + F.col("_right") * part).otherwise(F.col("_left"))
    return years.select(*keys, "year", value.alias("value"), filled.alias("filled"))


def hour_number(hour: Column) -> Column:
    """Hours since 1970 of a timestamp without zone; every day has 24."""
    return F.date_diff(hour.cast("date"), F.lit("1970-01-01").cast("date")) * 24 + F.hour(hour)


def high_runs(readings: DataFrame, level: float) -> DataFrame:
    """Longest runs of consecutive hours whose ``value`` is at or above ``level``.

    ``readings`` has one row per ``row_key`` and ``reading_hour``.  Runs are first
    found within stretches of a month, so one row key's readings spread over many
    tasks.  Only runs that touch the edge of a stretch, at most two for each, then
    meet by row key.
    """
    high = readings.where(F.col("value") >= level).withColumn("_hour", hour_number(F.col("reading_hour")))
    high = high.withColumn("_stretch", F.floor(F.col("_hour") / STRETCH))
    place = F.row_number().over(Window.partitionBy("row_key", "_stretch").orderBy("_hour"))
    parts = high.withColumn("_run", F.col("_hour") - place).groupBy("row_key", "_stretch", "_run").agg(
        F.min("_hour").alias("_first"), F.max("_hour").alias("_last"), *_ends("reading_hour", "reading_hour"), F.max("value").alias("peak"))
    at_edge = (F.col("_first") == F.col("_stretch") * STRETCH) | (F.col("_last") == (F.col("_stretch") + 1) * STRETCH - 1)
    parts = parts.withColumn("_stretch", F.when(~at_edge, F.col("_stretch")))
    in_order = Window.partitionBy("row_key", "_stretch").orderBy("_first")
    starts = F.coalesce(F.col("_first") > F.lag("_last").over(in_order) + 1, F.lit(True))
    runs = parts.withColumn("_starts", starts).withColumn("_run", F.sum(F.col("_starts").cast("long")).over(in_order))
    return runs.groupBy("row_key", "_stretch", "_run").agg(
        *_ends("start_hour", "end_hour"), F.sum(F.col("_last") - F.col("_first") + 1).alias("hours"), F.max("peak").alias("peak"),
    ).select("row_key", "start_hour", "end_hour", F.col("hours").cast("long").alias("hours"), "peak")


def _ends(first: str, last: str) -> list[Column]:
    return [F.min(first).alias("start_hour"), F.max(last).alias("end_hour")]


def exponential_forecast(yearly: DataFrame, key: str, value: str, years: int) -> DataFrame:
    """The next ``years`` years of each key, from a line fitted to the logarithm of ``value``.

    ``yearly`` has one row per key and ``year``.  Values that aren't finite and
    above 0 are left out, as are keys with fewer than two others.
    """
    usable = yearly.where((F.col(value) > 0) & (F.col(value) < float("inf")))  # NaN is above infinity
    log = F.log(value)
    fits = usable.groupBy(key).agg(
        F.regr_slope(log, F.col("year")).alias("_slope"), F.avg(log).alias("_log"), F.avg("year").alias("_year"),
        F.max("year").alias("last_year"), F.count("*").alias("years_used")).where("years_used >= 2")
    ahead = fits.withColumn("year", F.explode(F.sequence(F.col("last_year") + 1, F.col("last_year") + years)))
    return ahead.select(
        key, "year", F.exp(F.col("_log") + F.col("_slope") * (F.col("year") - F.col("_year"))).alias("forecast"),
        F.exp("_slope").alias("yearly_factor"), "last_year", "years_used")
