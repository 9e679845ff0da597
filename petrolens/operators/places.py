"""Coordinates in mixed notations, and nearest neighbours on the globe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrolens.sources.storage import work_root

EARTH_KM = 6371.0
#: Places that a cell of the first grid holds at most, unless cells are as small as they get.
CROWD = 64
#: Halvings of the globe's radius down to the smallest cells (about 6 m).
FINEST = 20


def degrees(text: Column, positive: str, negative: str, most: int) -> Column:
    """A coordinate in degrees, or null if ``text`` doesn't read or lies beyond ``most``.

    Reads signed decimals (``-12.5``), degrees, minutes and seconds before a
    letter (``12°30'0"W``) and a letter before a decimal (``W12.5``).  ``positive`` and
    ``negative`` are the letters of the two directions.
    """
    t, letters = F.trim(text), f"[{positive}{negative}]"
    sexagesimal = rf"""^([0-9]+)°([0-9]+)'([0-9]+)"({letters})\z"""
    part = lambda i: F.regexp_extract(t, sexagesimal, i).try_cast("double")
    sign = lambda letter: F.when(letter == negative, -1.0).otherwise(1.0)
    value = (
        F.when(t.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), t.try_cast("double"))
        .when(t.rlike(rf"^{letters}[0-9]+(\.[0-9]+)?\z"), sign(F.substring(t, 1, 1)) * F.substring(t, 2, 1 << 20).try_cast("double"))
        .when(t.rlike(sexagesimal) & (part(2) < 60) & (part(3) < 60), sign(F.regexp_extract(t, sexagesimal, 4)) * (part(1) + part(2) / 60 + part(3) / 3600))
    )
    return F.when(F.abs(value) <= most, value)


def _cell(size: float, *shift: Column) -> list[Column]:
    shift = shift or (F.lit(0),) * 3
    return [(F.floor(F.col(axis) / size) + by).cast("long").alias(f"_{axis}") for axis, by in zip("xyz", shift, strict=True)]


def nearest_places(places: DataFrame) -> DataFrame:
    """``id``, ``nearest_id`` and ``distance_km`` of every row of ``places`` (``id``, ``longitude_deg``, ``latitude_deg``).

    Places are points of a sphere in a grid of cubes.  Each is compared with
    those in its own and the adjoining cubes; what lies within one cube's width
    is final.  The others look again in a grid twice as wide.  They stand at
    least a cube's width apart, so however crowded a region is, few of them look
    at the same places.  Rows at one place are each other's nearest, at 0 km.
    """
    work_root(places.sparkSession)
    at = ["longitude_deg", "latitude_deg"]
    here = places.groupBy(*at).agg(F.min("id").alias("id"), F.max("id").alias("other"))
    lon, lat = F.radians("longitude_deg"), F.radians("latitude_deg")
    points = here.select(*at, "id", "other", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")).checkpoint()

    levels = points.select("x", "y", "z", F.explode(F.sequence(F.lit(0), F.lit(FINEST))).alias("level"))
    cells = levels.groupBy("level", *(F.floor(F.col(a) * F.pow(F.lit(2.0), F.col("level"))).alias(f"_{a}") for a in "xyz")).count()
    crowds = {r["level"]: r["most"] for r in cells.groupBy("level").agg(F.max("count").alias("most")).collect()}
    level = min((n for n, most in crowds.items() if most <= CROWD), default=FINEST)

    looking, found = points.where("id = other"), []
    around = [F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias(f"_d{a}") for a in "xyz"]
    others = points.select("x", "y", "z", F.col("id").alias("_id"))
    while level >= -1 and not looking.isEmpty():
        size = 2.0**-level
        asked = looking
        for shift in around:
            asked = asked.select("*", shift)
        asked = asked.select("id", "x", "y", "z", *_cell(size, F.col("_dx"), F.col("_dy"), F.col("_dz"))).alias("a")
        held = others.select("*", *_cell(size)).alias("b")
        same = (F.col("a._x") == F.col("b._x")) & (F.col("a._y") == F.col("b._y")) & (F.col("a._z") == F.col("b._z")) & (F.col("id") != F.col("_id"))
        apart = F.sqrt(sum(((F.col(f"a.{c}") - F.col(f"b.{c}")) ** 2 for c in "xyz"), F.lit(0.0)))
        best = asked.join(held, same).groupBy("id").agg(F.min(F.struct(apart.alias("apart"), F.col("_id").alias("nearest"))).alias("best"))
        final = best.where(F.col("best.apart") <= size).select("id", "best.*").checkpoint()
        found.append(final)
        looking = looking.join(final, "id", "left_anti").checkpoint()
        level -= 1
    alone = looking.select("id", F.lit(None).cast("double").alias("apart"), F.lit(None).cast("long").alias("nearest"))
    for part in found:
        alone = alone.unionByName(part)
    km = F.when(F.col("apart").isNotNull(), 2 * EARTH_KM * F.asin(F.least(F.col("apart") / 2, F.lit(1.0))))
    single = alone.select("id", F.col("nearest").alias("nearest_id"), km.alias("distance_km"))
    shared = places.join(points.where("id < other").select(*at, F.col("id").alias("_low"), F.col("other").alias("_high")), at)
    return single.unionByName(shared.select("id", F.when(F.col("id") == F.col("_low"), F.col("_high")).otherwise(F.col("_low")).alias("nearest_id"), F.lit(0.0).alias("distance_km")))
