"""Clustering of numeric vectors read from text lines."""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolens.operators import kmeans
from petrolens.sources.storage import VersionedTable, job_dir
from petrolens.sources.tables import read_table
from petrolens.sources.text_io import parse_vectors


def vector_kmeans(spark: SparkSession, lines: DataFrame, out_dir: str, k: int = 4, max_rounds: int = 20) -> DataFrame:
    """Cluster three-number lines; store centres and quarantined lines.

    Returns ``line_no, features, cluster_id, center, cost``.
    """
    parsed = parse_vectors(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        table = lambda name: VersionedTable(spark, posixpath.join(out_dir, name))
        table("quarantine").write(parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason"))
        valid = parsed.where(F.col("reason").isNull()).select("line_no", "features")
        model = kmeans.fit(valid, "features", k, id_cols=["line_no"], max_rounds=max_rounds, cached=True)
        table("centers").write(kmeans.centers_table(spark, model))
        assigned = kmeans.assign(valid, "features", model)
        cost = kmeans.costs(assigned)
        out = assigned.select("line_no", "features", "cluster_id", "center",
                              kmeans.literal_by_group(cost).alias("cost"))
        version = table("result").write(out)
    finally:
        parsed.unpersist()
    return table("result").read(version)


def vector_kmeans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four clusters of the point lines with each vector's cluster and the cost."""
    return vector_kmeans(spark, read_table(spark, data_dir, "point_lines"), job_dir(spark, "vector_kmeans", data_dir))


def kmeans_sweep(spark: SparkSession, data_dir: str, ks=range(1, 9), max_rounds: int = 20) -> DataFrame:
    """Cost of k-means for each k, all fits advancing in the same passes.

    The points are cached once.  Each pass repeats them per k as it reads them, and
    the k acts as the model's group, so 8 fits take at most 20 passes, not 160.
    """
    ks = list(ks)
    valid = parse_vectors(read_table(spark, data_dir, "point_lines")).where(F.col("reason").isNull()).select("line_no", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = kmeans.fit(valid, "features", {k: k for k in ks}, id_cols=["line_no"], max_rounds=max_rounds, every_k=True, cached=True)
        per_k = valid.withColumn("k", F.explode(F.array(*map(F.lit, ks))))
        cost = kmeans.costs(kmeans.assign(per_k, "features", model, group_col="k"), "k")
    finally:
        valid.unpersist()
    rows = [(k, cost.get(k, 0.0), model.centers.get(k, [])) for k in ks]
    return spark.createDataFrame(rows, "k int, cost double, centers array<array<double>>")
