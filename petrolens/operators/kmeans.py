"""Reproducible Euclidean k-means as DataFrame aggregates.

Lloyd's algorithm (Lloyd, 1982), started by k-means|| (Bahmani et al., 2012):
a few passes over all points draw candidates in proportion to their squared
distance from those drawn before, one more pass counts the points nearest to
each candidate, and weighted k-means++ (Arthur and Vassilvitskii, 2007) picks
the start among them.

The points stay distributed.  What reaches the driver are a few candidates per
group and, after every pass, an aggregate of at most ``groups x candidates``
rows.  The centres return to the executors as a constant inside the
expression, so nothing is joined or shuffled with the points.

Several independent models can be fitted in the same passes by giving a
group column (one model per year, or one per k in a cost sweep).

Determinism: draws depend on a hash of each point's id, not on partition
layout, so the same data gives the same start on any cluster.  Clusters are
numbered by ascending centre (lexicographic for vectors), ties in assignment go
to the lower id, and an empty cluster keeps its centre.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALL = "__all__"


def centers_map(centers: dict) -> Column:
    """Constant map from a group's key, as text, to its array of centres."""
    text = json.dumps({str(g): [[float(v) for v in c] for c in cs] for g, cs in centers.items()})
    return F.from_json(F.lit(text), "map<string, array<array<double>>>")


def group_centers(centers: dict, group: Column) -> Column:
    """The centres of the row's group as array<array<double>> (null if none)."""
    if not centers:
        return F.lit(None).cast("array<array<double>>")
    return F.try_element_at(centers_map(centers), group.cast("string"))


def squared_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def nearest(features: Column, centers: Column) -> Column:
    """struct(d, i): squared distance to the nearest centre and its 0-based index.

    ``array_min`` over (distance, index) structs breaks ties to the lower index.
    """
    return F.array_min(F.transform(
        centers, lambda c, i: F.struct(squared_distance(c, features).alias("d"), i.alias("i"))))


def _near(centers: dict):
    """Like ``nearest``, for whole batches of points: a function of their group and features."""
    known = {str(g): np.array(cs, float) for g, cs in centers.items()}
    width = next(iter(known.values())).shape[1]

    @F.arrow_udf("struct<d: double, i: int>")
    def near(group: pa.Array, x: pa.Array) -> pa.Array:
        points, groups = x.flatten().to_numpy(zero_copy_only=False).reshape(-1, width), group.dictionary_encode()
        code, d, i = groups.indices.to_numpy(), np.zeros(len(x)), np.zeros(len(x), np.int32)
        for c, name in enumerate(groups.dictionary.to_pylist()):
            at = np.flatnonzero(code == c)
            apart = sum((points[at, None, j] - known[str(name)][:, j]) ** 2 for j in range(width))
            i[at] = apart.argmin(1)
            d[at] = apart.min(1)
        return pa.StructArray.from_arrays([pa.array(d), pa.array(i)], ["d", "i"])

    return near


@dataclass
class KMeansModel:
    """Fitted centres per group, sorted ascending, and the refinement rounds run."""

    centers: dict
    rounds: int = 0
    converged: dict = field(default_factory=dict)

    def centers_of(self, group=ALL) -> list[list[float]]:
        return self.centers[group]


def _group_col(group_col: str | None) -> Column:
    return F.col(group_col) if group_col else F.lit(ALL)


def fit(points: DataFrame, features: str, k, *, id_cols=(), group_col: str | None = None,
        max_rounds: int = 20, seed: int = 17, tolerance: float = 1e-12, every_k: bool = False, cached: bool = False) -> KMeansModel:
    """Fit one k-means model per group value (or one overall).

    ``points`` holds ``features`` (array<double> of one width) and, optionally,
    ``group_col``.  ``k`` is an int or a dict group -> k.  ``id_cols`` name a
    stable identity of each row used to draw the start; without them the
    vector itself is hashed.  A group stops refining once no centre moves
    by more than ``tolerance`` relative to its size: its assignment is then
    stable, and it takes no part in further rounds.

    With ``every_k``, each k of the dict gets a model of all points.  The points
    are then cached once and repeated per k only inside each pass.  Points that
    the caller has ``cached`` aren't cached again.
    """
    ident = [F.col(c) for c in id_cols] if id_cols else [F.col(features)]
    own = points.select(_group_col(group_col).alias("_g"), F.col(features).alias("_x"), F.xxhash64(*ident, F.lit(seed)).alias("_h"))
    if not cached:
        own = own.persist(StorageLevel.MEMORY_AND_DISK)
    pts = own.withColumn("_g", F.explode(F.array(*map(F.lit, k)))) if every_k else own
    try:
        centers = _start(pts, k, seed)
        rounds, moving = 0, set(centers)
        while rounds < max_rounds and moving:
            part = pts if len(moving) == len(centers) else pts.where(F.col("_g").isin(list(moving)))
            new = _lloyd_round(part, {g: centers[g] for g in moving})
            rounds += 1
            moving -= {g for g in new if _settled(centers[g], new[g], tolerance)}
            centers |= new
        return KMeansModel({g: sorted(cs) for g, cs in centers.items()}, rounds, {g: g not in moving for g in centers})
    finally:
        if not cached:
            own.unpersist()


def _settled(old, new, tolerance: float) -> bool:
    for a, b in zip(old, new):
        scale = 1.0 + sum(x * x for x in a)
        if sum((x - y) ** 2 for x, y in zip(a, b)) > (tolerance ** 2) * scale:
            return False
    return True


#: Passes that draw candidates, and candidates drawn in each, as a multiple of k.
DRAWS = 3
OVERSAMPLING = 4


def _start(pts: DataFrame, k, seed: int) -> dict:
    """Starting centres of every group, chosen among candidates drawn over all its points.

    A draw gives each point the waiting time of a clock that runs at its squared
    distance from the candidates so far, and takes those that ring first.  So
    points come in proportion to that distance, and one pass is enough, as the
    total needn't be known.  In the first draw all clocks run alike.
    """
    candidates: dict = {}
    for draw in range(DRAWS):
        u = (F.xxhash64("_h", F.lit(seed), F.lit(draw)).bitwiseAND(F.lit((1 << 53) - 1)) + 1) / float(1 << 53)
        speed = _near(candidates)("_g", "_x").d if candidates else F.lit(1.0)
        ringing = pts.select("_g", "_h", "_x", speed.alias("_d")).where("_d > 0").withColumn("_wait", -F.ln(u) / F.col("_d"))
        turn = F.row_number().over(Window.partitionBy("_g").orderBy("_wait", "_h", "_x"))
        take = OVERSAMPLING * (max(k.values()) if isinstance(k, dict) else int(k))
        rows = ringing.withColumn("_turn", turn).where(F.col("_turn") <= take).orderBy("_g", "_turn").collect()  # few per group
        for row in rows:
            if not isinstance(k, dict) or row["_turn"] <= OVERSAMPLING * k[row["_g"]]:
                candidates.setdefault(row["_g"], []).append(list(row["_x"]))
        if not rows:
            break
    if not candidates:
        return {}
    per_group = {g: k[g] if isinstance(k, dict) else int(k) for g in candidates}
    near = _near(candidates)("_g", "_x").i
    weights = {g: np.zeros(len(c)) for g, c in candidates.items()}
    for row in pts.groupBy("_g", near.alias("_c")).agg(F.count("*").alias("n")).collect():
        weights[row["_g"]][row["_c"]] = row["n"]
    return {g: _weighted_start(np.array(c, dtype=float), weights[g], per_group[g], seed) for g, c in candidates.items()}


def _weighted_start(x: np.ndarray, weight: np.ndarray, k: int, seed: int, restarts: int = 8) -> list[list[float]]:
    """Cheapest of ``restarts`` weighted k-means++ starts, each refined on the candidates."""
    best, best_cost = None, None
    for r in range(restarts):
        rng = np.random.default_rng([seed, r])
        centers = x[[rng.choice(len(x), p=weight / weight.sum())]]
        while len(centers) < k:
            chance = weight * ((x[:, None] - centers) ** 2).sum(2).min(1)
            pick = rng.choice(len(x), p=chance / chance.sum()) if chance.sum() > 0 else 0
            centers = np.vstack([centers, x[pick]])
        for _ in range(50):
            at = ((x[:, None] - centers) ** 2).sum(2).argmin(1)
            held = np.bincount(at, weight, k)
            moved = np.array([np.bincount(at, weight * column, k) for column in x.T]).T / np.maximum(held, 1e-300)[:, None]
            moved[held == 0] = centers[held == 0]
            if np.allclose(moved, centers, rtol=1e-12, atol=0):
                break
            centers = moved
        cost = float((weight * ((x[:, None] - centers) ** 2).sum(2).min(1)).sum())
        if best_cost is None or cost < best_cost:
            best, best_cost = centers, cost
    return [[float(v) for v in row] for row in best]


def _lloyd_round(pts: DataFrame, centers: dict) -> dict:
    """One refinement: every point to its nearest centre, centres to the means."""
    near = _near(centers)("_g", "_x")
    dim = len(next(iter(c for cs in centers.values() for c in cs)))
    assigned = pts.select("_g", near.i.alias("_c"), "_x")
    sums = assigned.groupBy("_g", "_c").agg(
        F.count("*").alias("n"), *[F.sum(F.col("_x")[d]).alias(f"s{d}") for d in range(dim)]
    ).collect()
    new = {grp: [list(c) for c in cs] for grp, cs in centers.items()}
    for row in sums:
        new[row["_g"]][row["_c"]] = [row[f"s{d}"] / row["n"] for d in range(dim)]
    return new


def assign(points: DataFrame, features: str, model: KMeansModel, group_col: str | None = None,
           prefix: str = "") -> DataFrame:
    """Add ``cluster_id`` (nearest sorted centre), ``center`` and ``distance``."""
    centers = group_centers(model.centers, _group_col(group_col))
    near = nearest(F.col(features), centers)
    return (
        points.withColumn("_near", near)
        .withColumn(prefix + "cluster_id", F.col("_near.i").cast("int"))
        .withColumn(prefix + "center", F.element_at(centers, F.col("_near.i") + 1))
        .withColumn(prefix + "distance", F.col("_near.d"))
        .drop("_near")
    )


def costs(assigned: DataFrame, group_col: str | None = None, distance: str = "distance") -> dict:
    """Total squared distance per group, from one aggregate of ``groups`` rows."""
    g = _group_col(group_col)
    rows = assigned.groupBy(g.alias("_g")).agg(F.sum(distance).alias("cost")).collect()
    return {r["_g"]: float(r["cost"]) for r in rows}


def literal_by_group(values: dict, group_col: str | None = None) -> Column:
    """A per-group constant (such as a model's cost) as a literal map lookup."""
    parts = []
    for g, v in values.items():
        parts += [F.lit(g), F.lit(v)]
    if not parts:
        return F.lit(None)
    return F.try_element_at(F.create_map(*parts), _group_col(group_col))


def centers_table(spark, model: KMeansModel, group_name: str | None = None) -> DataFrame:
    """The model as a table ``(group?, cluster_id, center)``."""
    rows = []
    for g, cs in model.centers.items():
        for i, c in enumerate(cs):
            rows.append(((g,) if group_name else ()) + (i, [float(v) for v in c]))
    cols = ([f"{group_name} int"] if group_name else []) + ["cluster_id int", "center array<double>"]
    return spark.createDataFrame(rows, ", ".join(cols))
