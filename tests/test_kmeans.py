import pytest
from pyspark.sql import functions as F

from petrolens.operators import kmeans

SIX = [0.0, 0.1, 0.2, 9.0, 9.1, 9.2]


def six_points(spark, partitions=3):
    rows = [(i, [v, v, v]) for i, v in enumerate(SIX)]
    return spark.createDataFrame(rows, "id long, features array<double>").repartition(partitions)


def total_cost(spark, df, model):
    return sum(kmeans.costs(kmeans.assign(df, "features", model)).values())


def test_two_clusters_find_both_groups(spark):
    df = six_points(spark)
    model = kmeans.fit(df, "features", 2, id_cols=["id"])
    centers = model.centers_of()
    assert centers[0] == pytest.approx([0.1] * 3)
    assert centers[1] == pytest.approx([9.1] * 3)
    assert total_cost(spark, df, model) == pytest.approx(0.12)
    new = spark.createDataFrame([([2.1, 2.5, 3.7],)], "features array<double>")
    assert kmeans.assign(new, "features", model).first()["cluster_id"] == 0


def test_one_cluster_is_the_mean(spark):
    df = six_points(spark)
    model = kmeans.fit(df, "features", 1, id_cols=["id"])
    assert model.centers_of()[0] == pytest.approx([4.6] * 3)
    assert total_cost(spark, df, model) == pytest.approx(364.62)


@pytest.mark.parametrize("k,least", [(3, 0.075), (4, 0.03), (5, 0.015), (6, 0.0), (8, 0.0)])
def test_costs_never_beat_the_optimum(spark, k, least):
    df = six_points(spark)
    model = kmeans.fit(df, "features", k, id_cols=["id"])
    assert len(model.centers_of()) == k
    assert total_cost(spark, df, model) >= least - 1e-9


def test_every_point_gets_its_nearest_centre_and_results_ignore_layout(spark):
    rows = [(i, [float((i * 37) % 101), float((i * 11) % 7)]) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, features array<double>")
    m1 = kmeans.fit(df.repartition(1), "features", 4, id_cols=["id"])
    m2 = kmeans.fit(df.repartition(7), "features", 4, id_cols=["id"])
    for a, b in zip(m1.centers_of(), m2.centers_of()):
        assert a == pytest.approx(b, rel=1e-9)
    assigned = kmeans.assign(df, "features", m1).collect()
    centers = m1.centers_of()
    for r in assigned:
        d = [sum((x - c) ** 2 for x, c in zip(r["features"], cen)) for cen in centers]
        assert r["cluster_id"] == d.index(min(d))
        assert r["distance"] == pytest.approx(min(d))
    assert centers == sorted(centers)


def test_groups_fit_separate_models_in_the_same_passes(spark):
    rows = [(g, i, [float(v + 100 * g)]) for g in (1, 2) for i, v in enumerate([0, 1, 2, 10, 11, 12])]
    df = spark.createDataFrame(rows, "g int, id long, features array<double>")
    model = kmeans.fit(df, "features", 2, id_cols=["g", "id"], group_col="g")
    assert [c[0] for c in model.centers[1]] == pytest.approx([101.0, 111.0])
    assert [c[0] for c in model.centers[2]] == pytest.approx([201.0, 211.0])
    costs = kmeans.costs(kmeans.assign(df, "features", model, group_col="g"), "g")
    assert costs == {1: pytest.approx(4.0), 2: pytest.approx(4.0)}


def test_fewer_distinct_points_than_k_repeat_centres(spark):
    df = spark.createDataFrame([(i, [1.0]) for i in range(5)], "id long, features array<double>")
    model = kmeans.fit(df, "features", 4, id_cols=["id"])
    assert model.centers_of() == [[1.0]] * 4
    assert kmeans.assign(df, "features", model).where(F.col("cluster_id") != 0).count() == 0


def test_large_groups_start_from_candidates_over_all_points(spark):
    # Five well separated clouds per group, one of them tiny; made up for the test.
    def cloud(i):
        return 4 if i % 2500 == 0 else i % 4
    rows = [(g, i, [1000.0 * g + 100.0 * cloud(i) + (i * 7919 % 1000) / 1000.0]) for g in (1, 2) for i in range(20000)]
    df = spark.createDataFrame(rows, "g int, id long, features array<double>")
    fits = [kmeans.fit(df.repartition(n), "features", 5, id_cols=["g", "id"], group_col="g") for n in (2, 9)]
    assert all(m.rounds <= 20 for m in fits)
    for g in (1, 2):
        assert [round((c[0] - 1000 * g) / 100) for c in fits[0].centers[g]] == [0, 1, 2, 3, 4]
        for a, b in zip(fits[0].centers[g], fits[1].centers[g]):
            assert a == pytest.approx(b, rel=1e-9)
    # Each point is within 1 of its cloud's centre, so its squared distance is below 1.
    assert max(kmeans.costs(kmeans.assign(df, "features", fits[0], group_col="g"), "g").values()) < 20000


def test_whole_batches_find_the_same_nearest_centre(spark):
    centers = {1: [[0.0, 0.0], [2.0, 0.0], [0.1, 0.7]], 2: [[1.0, 1.0]]}
    points = [(1, [1.0, 0.0]), (1, [1.5, 3.0]), (2, [0.3, 0.1]), (1, [2.0, 0.0])]
    df = spark.createDataFrame(points, "g int, x array<double>")
    got = df.select(kmeans._near(centers)("g", "x").alias("batch"), kmeans.nearest(F.col("x"), kmeans.group_centers(centers, F.col("g"))).alias("row"))
    assert all(r.batch == r.row for r in got.collect())
