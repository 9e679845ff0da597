"""Ordering, top-n and pages of query results.

Pages near the start use ``orderBy(...).offset(...).limit(...)``, which plans as a
per-task top-(offset + size) and a merge.  Pages further in, and positions over a
whole result, come from a range-partitioned sort: each partition numbers its rows
and adds the counts of the partitions before it, from one aggregate of one row per
partition.  No step gathers the rows before a page in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petrolens.sources.storage import work_root

_INDEX_BITS = (1 << 33) - 1
#: Rows that a task holds for a page, at most.
SHALLOW = 10_000


def top_n(df: DataFrame, order, n: int, pos: str = "pos") -> DataFrame:
    """At most ``n`` rows in ``order`` with positions 1..n."""
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(pos), "*")


def first_row(df: DataFrame, order) -> DataFrame:
    """The first row in ``order``, or no row."""
    return df.orderBy(*order).limit(1)


def page(df: DataFrame, order, index: int, size: int, pos: str = "pos") -> DataFrame:
    """Rows ``(index-1)*size+1 .. index*size`` (1-based) with their position.

    ``index <= 0`` or ``size <= 0`` returns every row with its position.
    """
    if index <= 0 or size <= 0:
        return global_positions(df, order, pos=pos)
    start = (index - 1) * size
    if start + size > SHALLOW:
        return global_positions(df, order, pos=pos).where(F.col(pos).between(start + 1, start + size))
    rows = df.orderBy(*order).offset(start).limit(size)
    return rows.select((F.row_number().over(Window.orderBy(*order)) + start).cast("long").alias(pos), "*")


def global_positions(df: DataFrame, order, num_partitions: int | None = None, pos: str = "pos") -> DataFrame:
    """Every row with its 1-based position in ``order`` (a unique ordering).

    Rows are range-partitioned and sorted within partitions; a row's position
    is the number of rows in earlier partitions plus its index in its own.
    The returned rows stay in range order, one sorted run per partition.  The
    sorted rows are checkpointed, so a lost executor can't shift positions.
    """
    spark = df.sparkSession
    work_root(spark)
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(num_partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit(_INDEX_BITS)))
        .checkpoint()
    )
    counts = {r["_pid"]: r["n"] for r in ranged.groupBy("_pid").agg(F.count("*").alias("n")).collect()}
    offsets, running = [], 0
    for pid in sorted(counts):
        offsets += [F.lit(pid), F.lit(running)]
        running += counts[pid]
    base = F.try_element_at(F.create_map(*offsets), F.col("_pid")) if offsets else F.lit(0)
    return ranged.select((base + F.col("_idx") + 1).cast("long").alias(pos), "*").drop("_pid", "_idx")


def running_totals(df: DataFrame, order: str, amount: str, name: str = "before") -> DataFrame:
    """Every row with the sum of ``amount`` over all rows before it by the unique column ``order``.

    Rows are dealt into ranges; what earlier ranges hold is added to the sum within
    a row's own.  The dealt rows are checkpointed, so a lost executor can't move them.
    """
    work_root(df.sparkSession)
    ranged = df.repartitionByRange(order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    offsets, total = [], 0
    for r in sorted(ranged.groupBy("_pid").agg(F.sum(amount).alias("sum")).collect()):
        offsets += [F.lit(r["_pid"]), F.lit(total)]
        total += r["sum"]
    earlier = F.try_element_at(F.create_map(*offsets), F.col("_pid")) if offsets else F.lit(0)
    within = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.withColumn(name, earlier + F.coalesce(F.sum(amount).over(within), F.lit(0))).drop("_pid")


def page_summary(df: DataFrame, index: int, size: int) -> DataFrame:
    """Row count, page count and clamped page numbers of a paged result.

    ``pages`` is ``ceil(rows / size)``; with ``size <= 0`` one page holds all
    rows.  ``current`` is the index clamped to 1..pages (0 when empty);
    ``previous`` never drops below 1 and ``next`` never passes ``pages``.
    """
    rows = df.agg(F.count("*").alias("rows"))
    r = F.col("rows")
    if size > 0:
        pages = F.ceil(r / F.lit(size)).cast("long")
    else:
        pages = F.when(r > 0, F.lit(1)).otherwise(F.lit(0)).cast("long")
    with_pages = rows.select(r.cast("long").alias("rows"), pages.alias("pages"))
    p = F.col("pages")
    current = F.when(p == 0, F.lit(0)).otherwise(F.least(F.greatest(F.lit(index), F.lit(1)), p)).cast("long")
    out = with_pages.withColumn("current", current)
    return out.select(
        "rows", "pages", F.lit(1).cast("long").alias("first"),
        F.greatest(F.col("current") - 1, F.lit(1)).cast("long").alias("previous"),
        "current",
        F.least(F.col("current") + 1, p).cast("long").alias("next"),
        p.alias("last"),
    )
