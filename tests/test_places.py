"""Coordinates and nearest places against hand-worked values and all distances."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from petrolens.operators import places


def test_coordinates_in_three_notations(spark):
    texts = {
        " 12.5 ": 12.5, "-7": -7.0, "12°30'0\"E": 12.5, "12°30'36\"W": -12.51, "E114.72": 114.72, "W3": -3.0, "180": 180.0,
        "181": None, "E-3": None, "12°60'0\"E": None, "e12": None, "N12": None, "": None, None: None, "1e2": None, "12.5\n": None, "12°1.5'0\"E": None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.d for r in df.select("t", places.degrees(F.col("t"), "E", "W", 180).alias("d")).collect()}
    assert got == pytest.approx(texts)


def all_distances(lon, lat):
    lon, lat = np.radians(lon), np.radians(lat)
    h = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    km = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(h, 1)))
    np.fill_diagonal(km, np.inf)
    return km


def test_nearest_places_match_all_distances(spark):
    # A crowd within a few km, places all over the globe, the poles, both sides of the date line and shared places.
    draw = np.random.default_rng(3)
    lon = np.concatenate([100 + draw.random(300) / 50, draw.uniform(-180, 180, 60), [0, 90, 180, -179.99, 5, 5, 5]])
    lat = np.concatenate([30 + draw.random(300) / 50, draw.uniform(-90, 90, 60), [90, -90, 10, 10, 5, 5, 5]])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(lon, lat))], "id long, longitude_deg double, latitude_deg double")
    got = {r.id: r for r in places.nearest_places(df).collect()}
    km = all_distances(lon, lat)
    assert len(got) == len(lon)
    for i, row in got.items():
        assert row.distance_km == pytest.approx(km[i].min(), rel=1e-6, abs=1e-6)
        assert row.nearest_id != i and km[i, row.nearest_id] == pytest.approx(km[i].min(), rel=1e-6, abs=1e-6)


@pytest.mark.parametrize("rows,expected", [
    ([], []), ([(1, 3.0, 4.0)], [(1, None, None)]), ([(1, 0.0, 0.0), (2, 180.0, 0.0)], [(1, 2, 20015.087), (2, 1, 20015.087)]),
])
def test_few_places(spark, rows, expected):
    df = spark.createDataFrame(rows, "id long, longitude_deg double, latitude_deg double")
    got = sorted((r.id, r.nearest_id, r.distance_km and round(r.distance_km, 3)) for r in places.nearest_places(df).collect())
    assert got == expected
