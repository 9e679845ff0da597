"""Classes over all years and over numbers of classes."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from petrolens.plans import pooled
from petrolens.sources.storage import VersionedTable, job_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pooled_classes_agree_with_their_centres(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = pooled.segment_pooled_years(spark, data_dir).toPandas()
    assert not rows.duplicated(["row_key", "attribute"]).any()
    assert set(rows["attribute"]) == {"area", "recovery_degree", "sediment_thickness", "proven_degree", "water_cut"}
    for attribute, part in rows.groupby("attribute"):
        centers = sorted(part["center"].unique())
        assert len(centers) == 4
        labels = ["small", "medium", "moderate", "large"] if attribute == "area" else ["low", "medium", "fairly high", "high"]
        assert [labels[sum(x >= c for c in centers[:3])] for x in part["value"]] == part["cluster_type"].tolist()
        nearest = [min(range(4), key=lambda i: abs(x - centers[i])) for x in part["value"]]
        assert nearest == part["cluster_id"].tolist()
        assert part["cluster_cost"].iloc[0] == pytest.approx(((part["value"] - part["center"]) ** 2).sum())
    quarantine = VersionedTable(spark, job_dir(spark, "segment_pooled_years", data_dir) + "/quarantine").read()
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} == {"missing", "invalid"}


def test_sweep_counts_every_field_once_per_number_of_classes(spark, sf001):
    rows = pooled.area_class_sweep(spark, sf001).toPandas()
    assert Counter(rows["k"]) == {k: k for k in range(1, 9)}
    assert rows.groupby("k")["fields"].sum().nunique() == 1
    cost = rows.groupby("k")["cost"].first()
    assert (cost.diff().dropna() < 0).all()


def test_a_value_on_a_centre_is_in_the_class_above(spark):
    df = spark.createDataFrame([(0.5,), (1.0,), (2.5,), (9.0,)], "x double")
    centers = F.array(*[F.array(F.lit(c)) for c in (1.0, 2.0, 3.0)])
    assert [r[0] for r in df.select(pooled.class_of(F.col("x"), centers)).collect()] == [0, 1, 2, 2]


def test_moves_between_classes_cover_the_fields_of_both_years(spark, sf001):
    moves = pooled.water_cut_transitions(spark, sf001).toPandas()
    assert not moves.duplicated(["year", "from_type", "to_type"]).any()
    records = pooled.raw_records(pooled.read_cells(spark, sf001), ["YQTBM", "NF", "ZHHSL"])
    read = records.select("field_code", pooled.valid_year("nf").alias("year"), pooled.finite_decimal("water_cut").alias("x")).dropna()
    years = read.select("field_code", "year").distinct()
    both = years.join(years.select("field_code", (F.col("year") + 1).alias("year")), ["field_code", "year"]).groupBy("year").count()
    assert moves.groupby("year")["fields"].sum().to_dict() == {r["year"]: r["count"] for r in both.collect()}
