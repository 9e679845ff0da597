"""Helpers shared by the corpus operators."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from petrolens.sources.storage import work_root

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

#: Words are what stands between runs of ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, ASCII_UPPER, ASCII_LOWER)


def words_of(text: Column, between: str = SPACE) -> Column:
    """Words of ``text``, none of them empty, cut at matches of ``between``."""
    return F.array_remove(F.split(text, between), "")


def shared_path(spark: SparkSession, what: str) -> str:
    """A new path in the folder that all executors share."""
    return posixpath.join(work_root(spark), "petrolens", "llm", f"{what}-{uuid.uuid4().hex}")


def stored(df: DataFrame, what: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps read the files, so a lost executor costs no recomputation and
    every reader sees the same rows.
    """
    path = shared_path(df.sparkSession, what)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def carrying(docs: DataFrame, needed: list[str], work: Callable[[DataFrame], DataFrame], added: tuple[str, ...] = ()) -> DataFrame:
    """``work`` done on the ``needed`` columns of ``docs``, with all others beside them in one struct.

    So ``work`` can name its own columns as it likes.  The result has the columns
    of ``docs`` and then those that ``work`` has ``added``, which replace columns
    of the same name.
    """
    others = [c for c in docs.columns if c not in needed and c not in added]
    packed = docs.select(*needed, *([F.struct(*(F.col(f"`{c}`") for c in others)).alias("carried")] if others else []))
    back = [F.col(c) if c in needed else F.col(f"carried.`{c}`") for c in docs.columns if c not in added]
    return work(packed).select(*back, *added)


def near(df: DataFrame, rows: int) -> DataFrame:
    """``df``, sent to every task if it has at most ``rows`` rows and joined by shuffle otherwise.

    The count reads ``df``, so it should be a stored or otherwise cheap table.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def document_key() -> Column:
    """Tells documents apart by id and text, also where ids are null or repeat."""
    return F.xxhash64("doc_id", "text")


#: Keys looked at for every range that rows are dealt into.
SAMPLED = 20


def followers(docs: DataFrame, columns: list[str], tie: str = "text") -> DataFrame:
    """``docs`` with ``next``, a struct of ``columns`` of the next document by ``doc_id``.

    A null id comes first, equal ids go by a hash of ``tie``, and the first document follows
    the last.  Rows are dealt once, into ranges of about equally many; the first
    row of each range also goes to the range before it, whose last row needs it.
    A column named ``next`` is replaced.
    """
    spark = docs.sparkSession
    hexed = lambda number: F.lpad(F.hex(number), 16, "0")
    key = F.concat(F.coalesce(F.concat(F.lit("1"), hexed(F.col("doc_id").cast("long").bitwiseXOR(F.lit(-(1 << 63))))), F.lit("0" * 17)), hexed(F.xxhash64(tie)))
    keys = docs.select(key.alias("key"))
    count, lowest = keys.agg(F.count("*"), F.min("key")).first()
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    drawn = keys.where(F.pmod(F.xxhash64("key"), F.lit(max(1, count // (SAMPLED * ranges)))) == 0)
    starts = np.array(sorted({lowest or "", *sorted(r["key"] for r in drawn.toLocalIterator())[SAMPLED::SAMPLED]}), "S33")

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, key.to_numpy().astype("S33"), "right") - 1)

    @F.pandas_udf("boolean")
    def starts_range(key: pd.Series) -> pd.Series:
        return pd.Series(np.isin(key.to_numpy().astype("S33"), starts))

    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.pmod(F.col("_range") - 1, F.lit(len(starts))).alias("range"), F.lit(True).alias("guest"))
    dealt = (
        docs.drop("next").withColumn("_key", key).withColumns({"_range": range_of("_key"), "_starts": starts_range("_key")})
        .withColumn("_place", F.explode(F.when(F.col("_starts"), F.array(own, guest)).otherwise(F.array(own))))
    )
    in_order = W.partitionBy("_place.range").orderBy("_place.guest", "_key")
    told = dealt.withColumn("next", F.lead(F.struct(*columns)).over(in_order))
    return told.where(~F.col("_place.guest")).drop("_key", "_range", "_starts", "_place")
