"""Text sources and sinks: line tables, numeric vectors, pair text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolens.functions.parsing import ASCII_DECIMAL
from petrolens.functions.text import split_spaces


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder (``value`` renamed ``line``)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def parse_vectors(lines: DataFrame, width: int = 3, line_col: str = "line") -> DataFrame:
    """Split lines on single spaces into ``width`` finite doubles.

    Adds ``features`` (null when the line is not exactly ``width`` ASCII
    decimals) and ``reason`` (null when valid).
    """
    pieces = split_spaces(line_col)
    n = F.size(pieces)
    valid = (n == width) & F.forall(pieces, _finite_piece)
    reason = (
        F.when(n != width, F.concat(F.lit(f"expected {width} values, got "), n.cast("string")))
        .when(~valid, F.lit("not a finite decimal"))
    )
    return lines.withColumn("features", F.when(valid, F.transform(pieces, lambda p: p.cast("double")))) \
        .withColumn("reason", reason)


def _finite_piece(p):
    return p.rlike(ASCII_DECIMAL) & (F.abs(p.cast("double")) < F.lit(float("inf")))


def write_pair_text(pairs: DataFrame, path: str) -> None:
    """Write each pair as the line ``(src,dst)``; an existing folder raises."""
    pairs.select(F.format_string("(%s,%s)", "src", "dst").alias("value")).write.mode("errorifexists").text(path)


def vector_scan(spark: SparkSession, path: str, width: int = 3) -> DataFrame:
    """Numeric vectors from a text file of space-separated numbers.

    One row per line with ``line``, ``features`` and ``reason`` (see
    ``parse_vectors``); the caller keeps the valid rows.
    """
    return parse_vectors(text_scan(spark, path), width)


def tagged_range(spark: SparkSession, n: int, slices: int, tag: str) -> DataFrame:
    """The integers ``0..n-1`` over ``slices`` partitions, each with a constant tag."""
    return spark.range(0, n, 1, slices).select(F.col("id").alias("value"), F.lit(tag).alias("tag"))
