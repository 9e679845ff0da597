"""Classes of field records that are comparable across years or numbers of classes.

One k-means model covers all years, so a class means the same in each of them.
Records are classed by cutting their value at the model's sorted centres.
"""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from petrolens.functions.parsing import finite_decimal, valid_year
from petrolens.operators import kmeans
from petrolens.plans.records import COLUMN_OF, raw_records
from petrolens.plans.segmentation import K, LEVEL_LABELS, MAX_ROUNDS, SEGMENTS, SIZE_LABELS, records_of_years
from petrolens.sources.storage import VersionedTable, job_dir
from petrolens.sources.tables import read_cells

#: Pipelines whose one attribute is classed over all years.
POOLED = ["area", "recovery", "thickness", "proven", "water_cut"]


def class_of(value: Column, centers: Column) -> Column:
    """Number of centres, without the last, that ``value`` reaches: its class from 0 on."""
    below = F.slice(centers, F.lit(1), F.size(centers) - 1)
    return F.size(F.filter(below, lambda c: value >= c[0]))


def segment_pooled_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every field record by area, recovery, thickness, proven degree and water cut, one model each for all years.

    The five models are fitted in the same passes.  Attribute values that are
    missing or don't read are stored in the job's ``quarantine`` table with the reason.
    """
    out_dir = job_dir(spark, "segment_pooled_years", data_dir)
    quals = [q for name in POOLED for q in SEGMENTS[name].numeric]
    raw = raw_records(read_cells(spark, data_dir), ["NF", *quals])
    values = F.array(*[F.struct(F.lit(COLUMN_OF[q]).alias("attribute"), F.col(COLUMN_OF[q]).alias("text")) for q in quals])
    read = raw.select("row_key", valid_year("nf").alias("year"), F.inline(values)).withColumn("value", finite_decimal("text")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reason = F.when(F.col("text").isNull(), "missing").otherwise("invalid").alias("reason")
        VersionedTable(spark, posixpath.join(out_dir, "quarantine")).write(read.where("value is null").select("row_key", "attribute", "year", "text", reason))
        usable = read.where("value is not null").withColumn("features", F.array("value"))
        model = kmeans.fit(usable, "features", K, id_cols=["row_key"], group_col="attribute", max_rounds=MAX_ROUNDS, cached=True)
        assigned = kmeans.assign(usable, "features", model, group_col="attribute")
        cost = kmeans.literal_by_group(kmeans.costs(assigned, "attribute"), "attribute").cast("double")
        labels = F.when(F.col("attribute") == "area", F.array(*map(F.lit, SIZE_LABELS))).otherwise(F.array(*map(F.lit, LEVEL_LABELS)))
        cut = class_of(F.col("value"), kmeans.group_centers(model.centers, F.col("attribute")))
        result = assigned.select(
            "row_key", "attribute", "year", "value", "cluster_id", F.get(labels, cut).alias("cluster_type"),
            F.col("center")[0].alias("center"), cost.alias("cluster_cost"))
        table = VersionedTable(spark, posixpath.join(out_dir, "result"))
        return table.read(table.write(result))
    finally:
        read.unpersist()


def area_class_sweep(spark: SparkSession, data_dir: str, year: int = 2010, ks=range(1, 9)) -> DataFrame:
    """Centre and size of every area class of one year's fields, and the cost, for each number of classes."""
    ks = list(ks)
    raw = raw_records(records_of_years(read_cells(spark, data_dir), [year]), ["NF", "MJ"])
    areas = raw.where(valid_year("nf") == year).select("row_key", finite_decimal("area").alias("x")).where("x is not null")
    areas = areas.withColumn("features", F.array("x")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = kmeans.fit(areas, "features", {k: k for k in ks}, id_cols=["row_key"], max_rounds=MAX_ROUNDS, every_k=True, cached=True)
        per_k = areas.withColumn("k", F.explode(F.array(*map(F.lit, ks))))
        number = class_of(F.col("x"), kmeans.group_centers(model.centers, F.col("k")))
        classed = kmeans.assign(per_k, "features", model, group_col="k").groupBy("k", number.alias("class_no")).agg(F.count("*").alias("n"), F.sum("distance").alias("d")).collect()
    finally:
        areas.unpersist()
    fields = {(r["k"], r["class_no"]): r["n"] for r in classed}
    cost = {k: sum(r["d"] for r in classed if r["k"] == k) for k in ks}
    rows = [(k, i, c[0], fields.get((k, i), 0), cost[k]) for k, centers in sorted(model.centers.items()) for i, c in enumerate(centers)]
    return spark.createDataFrame(rows, "k int, class_no int, center double, fields bigint, cost double")


def water_cut_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that go from one water-cut class to another (or stay) from each year to the next.

    Of several records of a field and year, that with the smallest row key counts.
    """
    raw = raw_records(read_cells(spark, data_dir), ["YQTBM", "NF", "ZHHSL"])
    read = raw.select("row_key", "field_code", valid_year("nf").alias("year"), finite_decimal("water_cut").alias("x")).dropna()
    kept = read.groupBy("field_code", "year").agg(F.min(F.struct("row_key", "x")).alias("first")).select("field_code", "year", "first.*")
    model = kmeans.fit(kept.withColumn("features", F.array("x")), "features", K, id_cols=["row_key"], max_rounds=MAX_ROUNDS)
    label = F.get(F.array(*map(F.lit, LEVEL_LABELS)), class_of(F.col("x"), kmeans.group_centers(model.centers, F.lit(kmeans.ALL))))
    in_order = W.partitionBy("field_code").orderBy("year")
    typed = kept.select("field_code", "year", label.alias("to_type"))
    moves = typed.withColumn("before", F.lag(F.struct("year", "to_type")).over(in_order)).where(F.col("before.year") == F.col("year") - 1)
    return moves.groupBy("year", F.col("before.to_type").alias("from_type"), "to_type").agg(F.count("*").alias("fields"))
