"""Approximate nearest neighbours by cross-polytope hashing.

A vector is turned by a pseudo-random rotation (signs and fast Hadamard
transforms) and falls in the bucket of the signed axis it then points along.
Several tables with rotations of their own hold every vector; a query looks in
the buckets of its nearest axes in each.  What it meets there is scored exactly,
block by block, so that a crowded bucket spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from petrolens.llm.common import read, stored

TABLES = 8
#: Buckets that a query looks in, per table.
PROBES = 16
#: Vectors and queries of a bucket that one task compares.  Each vector is sent once per block of queries, and the other way round.
BLOCK = 32_768
QUERY_BLOCK = 16_384
#: Cosines that a task holds at a time.
HELD = 1 << 21


def rotate(x: np.ndarray, table: int) -> np.ndarray:
    """Rows of ``x``, padded to a power of two, turned by the rotation of ``table``."""
    width = 1 << max(0, x.shape[1] - 1).bit_length()
    out = np.zeros((len(x), width))
    out[:, : x.shape[1]] = x
    signs = np.random.default_rng([table, width])
    for _ in range(3):
        out *= signs.choice([-1.0, 1.0], width)
        half = 1
        while half < width:
            pairs = out.reshape(len(x), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), width)
            half *= 2
    return out


def nearest_axes(x: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` signed axes nearest to each row, nearest first."""
    turned = rotate(x, table)
    along = np.hstack([turned, -turned])
    return np.argsort(-along, axis=1, kind="stable")[:, :count]


def _bucketed(vectors: DataFrame, tables: int, probes: int | None) -> DataFrame:
    """``vectors`` once for each table and probed bucket (``probes`` None: all buckets)."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, rows in batch.groupby(batch["embedding"].map(len)):
                x = np.stack(rows["embedding"].to_numpy()).astype(float)
                for table in range(tables):
                    axes = nearest_axes(x, table, probes or x.shape[1] * 4)
                    yield pd.DataFrame({
                        "vec_id": np.repeat(rows["vec_id"].to_numpy(), axes.shape[1]), "width": width, "table": table,
                        "bucket": axes.ravel(), "embedding": [v for v in rows["embedding"] for _ in range(axes.shape[1])],
                    })

    return vectors.mapInPandas(hashed, "vec_id long, width int, table int, bucket int, embedding array<double>")


def _best(count: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def compare(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        if rows.empty or queries.empty:
            return empty
        x, q = np.stack(rows["embedding"].to_numpy()), np.stack(queries["embedding"].to_numpy())
        ids, asking = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        x_long, q_long = np.sqrt((x * x).sum(1)), np.sqrt((q * q).sum(1))
        unit, out, step = (x / x_long[:, None]).T, [], max(1, HELD // len(x))
        for i in range(0, len(q), step):
            rough = (q[i : i + step] / q_long[i : i + step, None]) @ unit
            rough[asking[i : i + step, None] == ids] = -np.inf
            least = np.partition(rough, -count, axis=1)[:, -count] if len(x) > count else np.full(len(rough), -2.0)
            a, b = np.nonzero((rough >= least[:, None] - 1e-9) & (rough > -np.inf))
            # Summed row by row, a pair has the same score wherever it is met.
            score = (q[i + a] * x[b]).sum(1) / (q_long[i + a] * x_long[b])
            found = pd.DataFrame({"query_id": asking[i + a], "vec_id": ids[b], "score": score})
            out.append(found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(count))
        return pd.concat(out) if out else empty

    return compare


def _search(index: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """Best ``count`` rows of each query in every bucket they share."""
    key = ["width", "table", "bucket"]
    blocks = (
        index.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("row_blocks"))
        .join(queries.groupBy(*key).agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("query_blocks")), key)
    )
    # A row per bucket.  Unless told, Spark may take the queries for the smaller side and send them all through the driver.
    blocks = F.broadcast(blocks)
    own = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    tile = [*key, "row_block", "query_block"]
    rows = index.join(blocks, key).withColumn("row_block", own("row_blocks")).withColumn("query_block", every("query_blocks")).select(*tile, "vec_id", "embedding")
    asked = queries.join(blocks, key).withColumn("query_block", own("query_blocks")).withColumn("row_block", every("row_blocks")).select(*tile, "vec_id", "embedding")
    met = rows.groupBy(*tile).cogroup(asked.groupBy(*tile)).applyInPandas(_best(count), "query_id long, vec_id long, score double")
    return met.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))


def _ranked(found: DataFrame, count: int) -> DataFrame:
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 5, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``count`` rows of ``vectors`` with the largest cosine to each query, nearest first.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller id, and a query never finds its own id.  Vectors that are null,
    zero or hold null or non-finite components take no part, and only vectors of
    the same length are compared.  A query that finds fewer than ``count`` rows
    in its buckets looks in all of them.
    """
    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))

    # Of equal vectors, only the smallest ids can be among the nearest of any query.
    equal = W.partitionBy("embedding").orderBy("vec_id")
    index = usable(vectors).distinct().withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= count + 1).drop("copy")
    index, queries = stored(index, "vectors"), stored(usable(queries).distinct(), "queries")
    found = stored(_ranked(_search(_bucketed(index, tables, 1), _bucketed(queries, tables, probes), count), count), "found")
    full = found.where(F.col("rank") == count).select(F.col("query_id").alias("vec_id"))
    short = queries.join(full, "vec_id", "left_anti")
    if not short.isEmpty():
        more = _ranked(_search(_bucketed(index, 1, 1), _bucketed(short, 1, None), count), count)
        found = found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(more)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    vectors = read(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
