"""Distances and ranks in the network of performers who share lines.

The network is never written out as pairs: a line of n performers stands for
n * (n - 1) links, so each step goes from performers to their lines and back.
Its cost is linear in the text, also for a performer who is on many lines.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrolens.functions.text import split_spaces
from petrolens.sources.storage import work_root


def memberships(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``row`` and ``performer`` for every distinct non-empty token of each line, written to the checkpoint folder."""
    work_root(lines.sparkSession)
    members = F.array_distinct(F.filter(split_spaces(line_col), lambda t: t != ""))
    numbered = lines.select(F.monotonically_increasing_id().alias("row"), members.alias("members"))
    return numbered.select("row", F.size("members").alias("size"), F.explode("members").alias("performer")).checkpoint()


def distances(lines: DataFrame, start: str, line_col: str = "line") -> DataFrame:
    """Fewest links from ``start`` to every performer; null where no chain leads.

    Every round follows the lines of the performers found last.
    """
    members = memberships(lines, line_col)
    performers = members.select("performer").distinct()
    links = members.where("size > 1").select("row", "performer")
    newest = performers.where(F.col("performer") == start).withColumn("distance", F.lit(0)).checkpoint()
    found, steps = newest, 0
    while not newest.isEmpty():
        steps += 1
        rows = links.join(newest.select("performer"), "performer", "left_semi").select("row").distinct()
        reached = links.join(rows, "row", "left_semi").select("performer").distinct()
        newest = reached.join(found, "performer", "left_anti").withColumn("distance", F.lit(steps)).checkpoint()
        found = found.unionByName(newest)
    return performers.join(found, "performer", "left")


#: Neighbouring lines that are worked through together.
STRETCH = 1 << 15


def _line_sums(values: pa.Table, pairs: pa.Table) -> pa.Table:
    """For each performer in a stretch of lines: the values of all performers on their lines, added up."""
    ids, order = np.unique(values["id"].to_numpy(), return_index=True)
    at, line = np.searchsorted(ids, pairs["id"].to_numpy()), pairs["line"].to_numpy()
    sums = np.bincount(line, values["value"].to_numpy()[order][at])
    return pa.table({"id": ids, "sum": np.bincount(at, sums[line], len(ids))})


def ranks(lines: DataFrame, damping: float = 0.85, error: float = 1e-5, line_col: str = "line") -> DataFrame:
    """PageRank of every performer, where two are linked once per line that holds both.

    Solved per link (a performer's score divided by its links), where one step
    is an average over neighbours.  A performer's value is sent once to each
    stretch of lines that they are on, and one sum comes back.  Chebyshev's
    acceleration needs about a third of the rounds of plain repetition.  The
    change in the last round bounds the error, so no score is off by more than
    ``error`` relative to its value.
    """
    members = memberships(lines, line_col)
    counted = members.groupBy("performer").agg(F.sum(F.col("size") - 1).alias("links"), F.count_if(F.col("size") > 1).alias("rows"))
    nodes = counted.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    total = nodes.agg(F.count("*").alias("all"), F.count_if(F.col("links") == 0).alias("alone"), F.sum("links").alias("links")).first()
    if not total["all"]:
        return nodes.select("performer", F.lit(0.0).alias("score"))
    # Performers without links only have what everybody gets, which includes what they pass on.
    alone = total["alone"] / total["all"]
    everybody = (1 - damping) / total["all"] / (1 - damping * alone)
    unlinked = nodes.where("links = 0").select("performer", F.lit(everybody).alias("score"))
    if not total["links"]:
        return unlinked
    # What the rounds read is dealt out once, so that each round moves only values and sums.
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = lambda df, by: df.repartition(parts, by).sortWithinPartitions(by).persist(StorageLevel.MEMORY_AND_DISK)
    numbered = members.where("size > 1").join(nodes.select("performer", "id"), "performer")
    pairs = dealt(numbered.select(F.floor(F.col("row") / STRETCH).alias("stretch"), (F.col("row") % STRETCH).alias("line"), "id"), "stretch")
    pairs.count()  # a cache tells how it is dealt out once it is filled
    places = dealt(pairs.select("id", "stretch").distinct().toDF("id", "to"), "id")
    places.count()
    rest = (1 - everybody * total["alone"]) / total["links"]
    values = nodes.where("links > 0").select("id", "links", "rows", F.lit(rest).alias("value"), F.lit(rest).alias("before"))
    omega, off = 1.0, math.inf
    try:
        while off > error:
            sent = places.join(values.select("id", "value"), "id")
            passed = sent.groupBy("to").cogroup(pairs.groupBy("stretch")).applyInArrow(_line_sums, "id long, sum double")
            step = (everybody + damping * (F.col("sum") - F.col("rows") * F.col("value"))) / F.col("links")
            stepped = values.join(passed.groupBy("id").agg(F.sum("sum").alias("sum")), "id").select(
                "id", "links", "rows", step.alias("step"), F.col("value").alias("before"),
                (omega * (step - F.col("before")) + F.col("before")).alias("value"),
            ).checkpoint()
            last = stepped.agg(F.max(F.abs(F.col("step") - F.col("before"))).alias("change"), F.min("step").alias("least")).first()
            off = last["change"] * damping / (1 - damping) / last["least"] if last["least"] > 0 else math.inf
            omega = 1 / (1 - damping**2 / (2 if omega == 1.0 else 4 / omega))
            values = stepped
    finally:
        places.unpersist()
        pairs.unpersist()
    scores = values.select("id", (F.col("step") * F.col("links")).alias("score"))
    return nodes.select("performer", "id").join(scores, "id").select("performer", "score").unionByName(unlinked)


def teams(lines: DataFrame, share: float, smallest: int = 3, line_col: str = "line") -> DataFrame:
    """Sets of at least ``smallest`` performers that stand together on ``share`` of all lines or more.

    Lines are grown into frequent-pattern trees, which Spark splits by their rarest
    member.  Only performers frequent by themselves take part, at most (members
    per line) / ``share`` of them.
    """
    members = F.array_distinct(F.filter(split_spaces(line_col), lambda t: t != ""))
    baskets = lines.select(F.coalesce(members, F.array().cast("array<string>")).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets.where(F.size("items") >= smallest)
    return found.select(F.array_join(F.array_sort("items"), " ").alias("team"), F.size("items").alias("size"), F.col("freq").alias("lines"))
