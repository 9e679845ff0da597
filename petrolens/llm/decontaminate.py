"""Find benchmark passages in documents.

An item is looked for window by window (13 of its words, or all of a shorter
item).  A window occurs only where each of its words does, so it is enough to
join documents on one of them, the rarest in the corpus.  What that word finds
is bounded by position and length, then compared word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolens.llm.common import ascii_lower, carrying, document_key, near, read, stored, words_of

#: Letters, digits and everything beyond ASCII make words; this is what stands between them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 13
#: Windows that travel to every task at once; a larger benchmark takes several passes.
WINDOWS_AT_ONCE = 200_000


def benchmark_words(text: Column) -> Column:
    """Words of a text, with A-Z lower-cased."""
    return words_of(ascii_lower(text), BETWEEN_WORDS)


def _in_blocks(table: DataFrame, at_once: int) -> list[DataFrame]:
    """``table`` in parts of about ``at_once`` rows, each marked for broadcast."""
    parts = -(-table.count() // at_once)
    if parts <= 1:
        return [F.broadcast(table)]
    return [F.broadcast(table.where(F.pmod(F.xxhash64(*table.columns), F.lit(parts)) == i)) for i in range(parts)]


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: ``window`` (its words, joined by spaces), ``long`` and ``items``."""
    words = benchmark.select("item_id", benchmark_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    cut = words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("cut"))
    return cut.groupBy(F.array_join("cut", " ").alias("window")).agg(F.max(F.size("cut")).alias("long"), F.collect_set("item_id").alias("items"))


def rarest_words(docs: DataFrame, windows: DataFrame, at_once: int = WINDOWS_AT_ONCE) -> DataFrame:
    """``windows`` with their rarest word in ``docs`` (``word``) and its place (``offset``, from 0)."""
    places = windows.select("window", F.posexplode(F.split("window", " ")).alias("offset", "word"))
    vocabulary = stored(places.select("word").distinct(), "vocabulary")
    words = docs.select(F.explode(benchmark_words(F.col("text"))).alias("word"))
    counts = None
    for block in _in_blocks(vocabulary, at_once):
        found = words.join(block, "word").groupBy("word").count()
        counts = found if counts is None else counts.unionByName(found)
    order = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "word")
    rarest = places.join(counts, "word", "left").groupBy("window").agg(F.min(order).alias("rarest"))
    return windows.join(rarest.select("window", "rarest.word", "rarest.offset"), "window")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, at_once: int = WINDOWS_AT_ONCE) -> DataFrame:
    """How much of every document lies in occurrences of benchmark windows.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored.  Returns per document ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any occurrence) and ``items`` (those
    with occurring windows, sorted as strings).  Null and empty texts have no
    words; items without words occur nowhere; with an empty benchmark nothing is
    hit.  Rows that are equal in id and text give one row.
    """
    windows = stored(rarest_words(docs, item_windows(benchmark, window), at_once), "windows")
    words = docs.select(document_key().alias("document"), "doc_id", F.coalesce(benchmark_words(F.col("text")), F.array().cast("array<string>")).alias("words"))
    placed = words.select("document", "doc_id", "words", F.posexplode_outer("words").alias("at", "word"))
    start = F.col("at") - F.col("offset")
    whole = (start >= 0) & (start + F.col("long") <= F.size("words"))
    same = F.when(whole, F.array_join(F.slice("words", start + 1, F.col("long")), " ") == F.col("window"))
    parts = []
    for block in _in_blocks(windows, at_once):
        found = placed.join(block, "word", "left").withColumn("hit", F.coalesce(same, F.lit(False)))
        parts.append(
            found.where("hit or at = 0 or at is null").select(
                "document", "doc_id", F.size("words").alias("n_words"),
                F.when(F.col("hit"), F.struct(start.alias("from"), (start + F.col("long")).alias("to"))).alias("span"),
                F.when(F.col("hit"), F.col("items")).alias("items"),
            )
        )
    rows = parts[0]
    for more in parts[1:]:
        rows = rows.unionByName(more)
    # Spans in order of their start: each adds what reaches beyond the spans before it.
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, s: F.struct((seen["n"] + F.greatest(s["to"] - F.greatest(s["from"], seen["end"]), F.lit(0))).alias("n"), F.greatest(seen["end"], s["to"]).alias("end")),
    )["n"]
    return (
        rows.groupBy("document", "doc_id")
        .agg(F.max("n_words").cast("long").alias("n_words"), F.collect_set("span").alias("spans"), F.flatten(F.collect_set("items")).alias("items"))
        .select("doc_id", "n_words", covered.cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.col("items").cast("array<string>"))).alias("items"), "document")
    )


def contaminated() -> Column:
    """Whether benchmark passages make up at least a twentieth of a document's words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that benchmark passages contaminate."""
    def keep(rows: DataFrame) -> DataFrame:
        bad = stored(benchmark_hits(rows, benchmark).where(contaminated()).select("document"), "contaminated")
        return rows.withColumn("document", document_key()).join(near(bad, WINDOWS_AT_ONCE), "document", "left_anti")

    return carrying(docs, ["doc_id", "text"], keep)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words, hit words and occurring items of every document."""
    hits = benchmark_hits(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), contaminated().alias("contaminated"),
    )
