"""Mix sources to target weights.

Words are counted per source, each source gets a target, and the ratio of
target to size is the rate at which its documents repeat: a document is emitted
``floor(rate)`` times, plus once more with probability equal to the fraction.
That last draw is a hash of the document, so reruns agree and no shuffle of the
texts is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from petrolens.llm.common import carrying, document_key, read, stored, words_of

#: Sources up to this number travel to every task; more of them are joined by shuffle.
BROADCAST_SOURCES = 100_000
#: Seeds tried per source; the one whose draws come nearest to the target is used.
SEEDS = 32


def words_in(text: Column) -> Column:
    """Number of words of a text (null: 0)."""
    return F.when(text.isNull(), 0).otherwise(F.size(words_of(text))).cast("long")


def source_targets(sizes: DataFrame, weights=(1, 2, 3), most: float = 3.0) -> DataFrame:
    """Target size of every source.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code point order,
    null last, take the ``weights`` in turn and share the total by them.  No
    target exceeds ``most`` times its source's size; what that leaves over is
    shared by weight among the others.  With no words at all, targets are 0.
    """
    in_order = W.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    limited = weighed.withColumn("limit", F.col("source_size") * F.lit(float(most)))
    # By rising limit per weight, sources reach their limit one after another.  Each is
    # tested against the level that the rest would share if all before it were full.
    rising = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = rising.rowsBetween(W.unboundedPreceding, -1)
    after = rising.rowsBetween(W.currentRow, W.unboundedFollowing)
    all_rows = W.partitionBy()
    levels = (
        limited.withColumn("total", F.sum("source_size").over(all_rows))
        .withColumn("full_before", F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(after))
        .withColumn("level", (F.col("total") - F.col("full_before")) / F.col("open_weight"))
        .withColumn("open", F.col("limit") > F.col("level") * F.col("weight"))
        .withColumn("final", F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(all_rows)["level"])
    )
    share = F.when(F.col("open"), F.col("final") * F.col("weight")).otherwise(F.col("limit"))
    return levels.select("source", "source_size", F.least(share, F.col("limit")).alias("target"))


def _draw(seed: Column, *of: Column) -> Column:
    """A number in [0, 1) that depends on nothing but its inputs."""
    return F.pmod(F.xxhash64(seed, *of), F.lit(1 << 30)) / F.lit(float(1 << 30))


def _copies(rate: Column, seed: Column, *of: Column) -> Column:
    whole = F.floor(rate)
    return (whole + (_draw(seed, *of) < rate - whole).cast("long")).cast("long")


def mixture(docs: DataFrame, weights=(1, 2, 3), most: float = 3.0, seeds: int = SEEDS) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; its other columns are
    kept, but columns with the names above are replaced.  A null or empty text
    has size 0; a null source is a source like any other; equal rows get equal
    copies.  An empty table gives an empty table.  No document is taken more
    than ``most`` times (rounded up).
    """
    made = ("size", "source_size", "target", "copies")
    rows = docs.drop(*made)
    sizes = stored(rows.select(document_key().alias("document"), "source", words_in(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    rates = stored(targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)), "rates")
    sources = rates.count()

    def near(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if sources <= BROADCAST_SOURCES else table

    # What every seed would take of each source, in one pass that sums in every task first.
    r = rates.select(F.col("source").alias("of"), "rate", "target", "source_size")
    rated = sizes.join(near(r), F.col("source").eqNullSafe(F.col("of")))
    taken = rated.groupBy("of").agg(*(F.sum(F.col("size") * _copies(F.col("rate"), F.lit(s), F.col("document"))).alias(f"s{s}") for s in range(seeds)))
    nearest = F.least(*(F.struct(F.abs(F.col(f"s{s}") - F.col("target")).alias("off"), F.lit(s).alias("seed")) for s in range(seeds)))
    chosen = stored(
        taken.withColumnRenamed("of", "of_taken").join(r, F.col("of_taken").eqNullSafe(F.col("of")))
        .select("of", "source_size", "target", "rate", nearest["seed"].alias("seed")),
        "seeds",
    )
    plan = chosen.select(*(F.col(c).alias(f"_mix_{c}") for c in chosen.columns))
    return (
        rows.join(near(plan), F.col("source").eqNullSafe(F.col("_mix_of")))
        .withColumns({
            "size": words_in(F.col("text")), "source_size": F.col("_mix_source_size"), "target": F.col("_mix_target"),
            "copies": _copies(F.col("_mix_rate"), F.col("_mix_seed"), document_key()),
        })
        .drop(*plan.columns)
    )


def mix(docs: DataFrame, weights=(1, 2, 3), most: float = 3.0) -> DataFrame:
    """The mixed corpus: every document as often as ``mixture`` takes it, in the columns of ``docs``."""
    def repeat(rows: DataFrame) -> DataFrame:
        planned = mixture(rows, weights, most).where(F.col("copies") > 0)
        return planned.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))

    return carrying(docs, ["doc_id", "text", "source"], repeat)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document."""
    planned = mixture(read(spark, folder, "documents").select("doc_id", "text", "source"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
