"""Readers for the input tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Every reader applies the declared schema, so Parquet column pruning and
filter pushdown apply to whatever the calling operator selects.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from petrolens.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide-column cell export of a data folder."""
    return read_table(spark, data_dir, "field_cells")


@contextmanager
def table_views(spark: SparkSession, data_dir: str, names) -> Iterator[None]:
    """Input tables as temporary views while query text is read; the session's own views come back after."""
    own = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    before = {name: spark.table(name) for name in names if name in own}
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    try:
        yield
    finally:
        for name in names:
            spark.catalog.dropTempView(name)
        for name, view in before.items():
            view.createOrReplaceTempView(name)
