"""Relational tables over JDBC, read in parallel and appended in batches.

The field hierarchy and the segmentation results may live in a relational
database.  Reads split a numeric key range over several connections and
cast the rows to a declared schema; writes append in JDBC batches, one
transaction per task partition rather than one per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from petrolens.operators.schema import as_declared


def read_jdbc_table(spark: SparkSession, url: str, table: str, schema: T.StructType | None = None, *,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    properties: dict | None = None) -> DataFrame:
    """A whole table; with ``partition_column`` it is read as ``num_partitions``
    parallel range queries between the bounds."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    df = reader.load()
    if schema is not None:
        df = as_declared(df, schema)
    return df


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                properties: dict | None = None) -> None:
    """Append rows to a table, ``batch_size`` rows per JDBC batch."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()
