"""Group documents whose sets of word n-grams overlap by Jaccard similarity.

Documents with equal sets are one node.  Nodes meet in tiles: those of a size
band that hold the same n-gram among their ``KEYS`` smallest n-gram hashes.  In
a tile all are first compared with its most central one, which joins most groups
of copies at a linear cost; nodes that are still apart then meet again by the
rarest of all their n-grams.  Bit counts of hashed signatures bound the overlap of a pair from
above, and what passes is decided by intersecting the sorted sets.

Two sets with similarity s share none of their k smallest hashes with
probability (1 - s) ** k at most: at 0.8 less than 1e-33 for ``KEYS``, and 1e-11
for the ``FEW`` that are used of n-grams which very many nodes hold.  Sets with
no more n-grams than that always meet.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from petrolens.llm.common import carrying, document_key, near, read, stored
from petrolens.llm.hashing import Substrings, mixed

WORDS = 5
SIMILARITY = 0.8
KEYS = 48
#: An n-gram in the keys of more nodes is common; a node with at least ``ENOUGH`` other keys does without it.
COMMON = 64
ENOUGH = 32
#: Of a node that can't, the common ones among so many smallest keys are used.
FEW = 16
SIGNATURE_BITS = 1024
#: By this much, no share among the keys exceeds that in the whole set (probability below 1e-9).
UNLIKELY = 0.43
#: Rows sent to every task at most.
BROADCAST_ROWS = 1_000_000
#: Sets that one task compares with one other in a row.
BLOCK = 512


def ngram_hashes(text: str | None, substrings: Substrings, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams; a shorter text is one n-gram, one without words has none."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.diff(inside)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(start):
        return np.zeros(0, np.uint64)
    hashed = substrings.hashes(substrings.prefixes(data), start, end)
    n = min(words, len(hashed))
    out = np.full(len(hashed) - n + 1, n, np.uint64)
    for i in range(n):
        out = mixed(out + hashed[i : len(hashed) - n + 1 + i])
    return np.unique(out)


def _described(words: int):
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        substrings = Substrings()
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                grams = ngram_hashes(text, substrings, words)
                bits = np.zeros(SIGNATURE_BITS, bool)
                bits[(grams % np.uint64(SIGNATURE_BITS)).astype(int)] = True
                rows.append((len(grams), hashlib.blake2b(grams.tobytes(), digest_size=16).digest(), grams[:KEYS].view(np.int64), np.packbits(bits).view(np.int64)))
            yield batch.assign(**{c: [r[i] for r in rows] for i, c in enumerate(("size", "set", "keys", "signature"))})

    return describe


def _compared(least: float, words: int):
    """Similar pairs from rows sorted by ``one``, in which each document ``one`` precedes those to compare with it."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        substrings, one, held = Substrings(), None, None
        for batch in batches:
            found = []
            for row in batch.itertuples():
                grams = ngram_hashes(row.text, substrings, words)
                if row.first:
                    one, held = row.one, grams
                    continue
                if row.one != one:
                    raise RuntimeError(f"document {row.one} doesn't precede those to compare with it")
                at = np.minimum(np.searchsorted(held, grams), len(held) - 1)
                both = int((held[at] == grams).sum())
                if both >= least * (len(held) + len(grams) - both) - 1e-9:
                    found.append((one, int(row.other)))
            yield pd.DataFrame(found, columns=["one", "other"], dtype="int64")

    return compare


def _overlap_bound(one: str, other: str) -> Column:
    """Most n-grams two sets can share, by the bits in which their signatures differ."""
    apart = F.aggregate(F.zip_with(f"{one}.signature", f"{other}.signature", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, x: n + x)
    sizes = F.col(f"{one}.size") + F.col(f"{other}.size")
    return F.least(F.col(f"{one}.size"), F.col(f"{other}.size"), (sizes - apart) / 2)


def _needed_overlap(sizes: Column, least: float) -> Column:
    """Overlap of two similar sets, at least, from the sum of their sizes."""
    return least / (1 + least) * sizes - 1e-6


def similar_pairs(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, least: float, words: int) -> DataFrame:
    """Those of ``pairs`` (``one``, ``other``) whose similarity is at least ``least``."""
    a, b = nodes.select("node", "size", "signature").alias("a"), nodes.select("node", "size", "signature").alias("b")
    needed = _needed_overlap(F.col("a.size") + F.col("b.size"), least)
    possible = (
        pairs.join(a, F.col("one") == F.col("a.node")).join(b, F.col("other") == F.col("b.node"))
        .where(_overlap_bound("a", "b") >= needed).select("one", "other")
    )
    possible = stored(possible, "pairs")
    ids = stored(possible.select(F.explode(F.array("one", "other")).alias("node")).distinct(), "compared")
    held = stored(texts.join(near(ids, BROADCAST_ROWS), "node").dropDuplicates(["node"]), "texts")
    blocks = possible.groupBy("one").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    first = blocks.join(held, F.col("one") == F.col("node")).select("one", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("one").alias("other"), "text", F.lit(True).alias("first"))
    others = possible.join(blocks, "one").join(held, F.col("other") == F.col("node")).select("one", F.pmod(F.xxhash64("other"), "blocks").cast("int").alias("block"), "other", "text", F.lit(False).alias("first"))
    rows = first.unionByName(others).repartition("one", "block").sortWithinPartitions("one", "block", F.desc("first"))
    return rows.select("one", "other", "text", "first").mapInPandas(_compared(least, words), "one long, other long")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every node in ``links`` (``one``, ``other``).

    Each round every node joins the smallest of its neighbours, and the links
    between the joined nodes remain.  Node ids are hashes, so a round joins a
    good part of any graph, chains included.
    """
    links = links.where("one <> other").distinct().checkpoint()
    found = links.select(F.explode(F.array("one", "other")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("other").alias("one"), F.col("one").alias("other")))
        joined = both.groupBy("one").agg(F.least(F.first("one"), F.min("other")).alias("to")).checkpoint()
        to_one, to_other = joined.toDF("one", "a"), joined.toDF("other", "b")
        found = found.join(joined.toDF("component", "to"), "component", "left").select("node", F.coalesce("to", "component").alias("component")).checkpoint()
        links = links.join(to_one, "one").join(to_other, "other").where("a <> b").select(F.least("a", "b").alias("one"), F.greatest("a", "b").alias("other")).distinct().checkpoint()
    return found


def _tiles(nodes: DataFrame, least: float) -> DataFrame:
    """``gram``, ``band``, ``node`` and ``size`` for the keys by which nodes may meet.

    ``centre`` is large for nodes whose keys many others hold: an original among its altered copies.
    """
    keys = nodes.select("node", "size", F.posexplode("keys").alias("place", "gram"))
    shared = keys.groupBy("gram").count().where("count > 1")
    met = stored(keys.join(shared, "gram").select("gram", "place", "node", "size", "count", (F.col("count") > COMMON).alias("common")), "keys")
    of_node = met.groupBy("node").agg(F.count_if("common").alias("commons"), F.count("*").alias("shared"), F.sum(F.log("count")).alias("centre"))
    # What no other node holds is outside every overlap: with too much of it a node has no partner.
    alone = F.least("size", F.lit(KEYS)) - F.col("shared")
    # A partner with more than ``KEYS`` n-grams hides the rest, and as many that both hold may seem to be alone.
    outside, hidden = F.floor((1 - least) * F.col("size") + 1e-9), F.floor(F.col("size") / least + 1e-9) - KEYS
    most = F.when(F.col("size") <= KEYS, F.greatest(outside, hidden)).otherwise(math.ceil(KEYS * min(1.0, (1 - least) + UNLIKELY)))
    kept = met.join(of_node, "node").where(alone <= most).where(~F.col("common") | (F.col("place") < FEW) & (F.least("size", F.lit(KEYS)) - F.col("commons") < F.least(F.lit(ENOUGH), F.col("size") * (ENOUGH / KEYS))))
    band = F.floor(F.log(F.col("size")) / -math.log(least)).cast("int")
    return kept.select("gram", band.alias("band"), "node", "size", "centre")


def _ngrams(words: int):
    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        substrings = Substrings()
        for batch in batches:
            for row in batch.itertuples():
                grams = ngram_hashes(row.text, substrings, words)
                yield pd.DataFrame({"node": row.node, "component": row.component, "size": len(grams), "gram": grams.view(np.int64)})

    return expand


def _rare_pairs(texts: DataFrame, nodes: DataFrame, least: float, words: int) -> DataFrame:
    """Pairs of nodes in different components that may be similar.

    With an overlap of ``least`` of either set, two sets share one of their
    rarest n-grams, as many of each as may be missing in the other plus one.
    What comes before the first that they share is missing in one of them.
    """
    grams = stored(texts.select("node", "component", "text").mapInPandas(_ngrams(words), "node long, component long, size long, gram long"), "ngrams")
    counts = grams.groupBy("gram").count()
    rare = W.partitionBy("node").orderBy("count", "gram")
    needed = F.floor((1 - least) * F.col("size") + 1e-9) + 1
    rarest = stored(grams.join(counts, "gram").withColumn("place", F.row_number().over(rare)).where((F.col("place") <= needed) & (F.col("count") > 1)), "rarest")
    # All outside the largest component of an n-gram meet all of other components.
    groups = rarest.groupBy("gram", "component").agg(F.count("*").alias("nodes")).groupBy("gram").agg(F.count("*").alias("groups"), F.max(F.struct("nodes", "component"))["component"].alias("largest")).where("groups > 1")
    met = rarest.join(groups.select("gram", "largest"), "gram").join(nodes.select("node", "signature"), "node")
    x, y = met.where("component <> largest").alias("x"), met.alias("y")
    both = F.col("x.size") + F.col("y.size")
    close = (F.col("x.size") >= least * F.col("y.size")) & (F.col("y.size") >= least * F.col("x.size"))
    early = F.col("x.place") + F.col("y.place") - 2 <= both - 2 * _needed_overlap(both, least)
    possible = close & early & (_overlap_bound("x", "y") >= _needed_overlap(both, least))
    return (
        x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") != F.col("y.component")) & possible)
        .select(F.least("x.node", "y.node").alias("one"), F.greatest("x.node", "y.node").alias("other")).distinct()
    )


def _groups(docs: DataFrame, least: float, words: int) -> DataFrame:
    """What ``group_similar`` returns, and ``stays``: the key of the one document to keep of each group."""
    texts = docs.select(document_key().alias("node"), "doc_id", "text")
    described = stored(texts.mapInPandas(_described(words), "node long, doc_id long, size long, set binary, keys array<long>, signature array<long>"), "sets")
    filled = described.where("size > 0")
    sets = filled.groupBy("set").agg(F.min("node").alias("node"))
    nodes = stored(filled.join(sets, ["set", "node"]).dropDuplicates(["set"]).select("node", "size", "keys", "signature"), "nodes")
    texts = texts.select("node", "text")

    tiles = stored(_tiles(nodes, least), "tiles")
    heads = tiles.groupBy("gram", "band").agg(F.max(F.struct("centre", "node"))["node"].alias("one"))
    first = stored(tiles.join(heads, ["gram", "band"]).where("one <> node").select("one", F.col("node").alias("other")).distinct(), "first")
    joined = components(similar_pairs(first, nodes, texts, least, words))

    # Nodes that share tiles but are still apart meet by the rarest of all their n-grams.
    placed = stored(tiles.join(joined, "node", "left").select("gram", "node", F.coalesce("component", "node").alias("component")), "placed")
    divided = placed.groupBy("gram").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("gram")
    apart = stored(placed.join(divided, "gram").select("node", "component").distinct(), "apart")
    second = _rare_pairs(texts.join(near(apart, BROADCAST_ROWS), "node").dropDuplicates(["node"]), nodes, least, words)
    tried = first.select(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other"))
    more = similar_pairs(second.join(tried, ["one", "other"], "left_anti"), nodes, texts, least, words)
    # What the first pass joined takes part as links to its component.
    links = joined.select(F.col("node").alias("one"), F.col("component").alias("other")).unionByName(more)
    final = components(links)

    members = filled.select("node", "doc_id", "size", "set").withColumnRenamed("node", "document").join(sets, "set").join(final, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # The smallest id leads a group, any id before none, and the key decides between equal ids.
    leads = members.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "document")).alias("lead"))
    grouped = members.join(leads, "component").select("document", "doc_id", "size", F.col("lead.doc_id").alias("component_id"), F.col("lead.document").alias("stays"))
    return grouped.unionByName(described.where("size = 0").select(F.col("node").alias("document"), "doc_id", "size", F.col("doc_id").alias("component_id"), F.col("node").alias("stays")))


def group_similar(docs: DataFrame, least: float = SIMILARITY, words: int = WORDS) -> DataFrame:
    """Groups of documents linked by a similarity of at least ``least``.

    Needs ``doc_id`` and ``text``.  Returns one row per row of ``docs``:
    ``document`` (its key), ``doc_id``, ``size`` (of its set) and ``component_id``,
    the smallest id that links lead to.  Null, empty and blank texts have no
    n-grams and are linked with nothing, not even each other.  A null id is
    never a component's id unless all its members have none.
    """
    return _groups(docs, least, words).drop("stays")


def drop_similar(docs: DataFrame, least: float = SIMILARITY, words: int = WORDS) -> DataFrame:
    """``docs`` with one document of each group left: that with the smallest id.

    Where that id repeats, or no document of a group has one, the smallest key decides.

    Documents without n-grams stay.  Of rows that are equal in id and text, one stays.
    """
    def keep(rows: DataFrame) -> DataFrame:
        grouped = stored(_groups(rows.select("doc_id", "text"), least, words), "groups")
        gone = stored(grouped.where("document <> stays").select("document").distinct(), "similar")
        kept = rows.withColumn("document", document_key()).join(near(gone, BROADCAST_ROWS), "document", "left_anti")
        repeated = not grouped.where("size > 0").groupBy("document").count().where("count > 1").isEmpty()
        return kept.dropDuplicates(["document"]) if repeated else kept

    return carrying(docs, ["doc_id", "text"], keep)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document's set of n-grams, and its group."""
    return group_similar(read(spark, folder, "documents").select("doc_id", "text")).select("doc_id", F.col("size").alias("n_shingles"), "component_id")
