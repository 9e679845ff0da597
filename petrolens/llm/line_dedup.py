"""Delete later copies of line runs that repeat across a corpus.

Every line with words is a symbol, every document a sequence of symbols.  By
prefix doubling, the name of the ``2h`` lines from a place on comes from the
names of its two halves, so after a few rounds suffixes can be grouped by a
common prefix of any length.  Suffixes that share the shortest prefix with
``min_words`` words form an interval of the suffix array whose common prefix is
long enough to delete.  The interval's first place stays, the others go, and
overlapping deletions add up to the maximal repeated runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from petrolens.llm.common import carrying, document_key, read, stored
from petrolens.llm.mixing import words_in

#: Shorter runs repeat by nature (headings, bylines, greetings) and stay.
MIN_WORDS = 50


def _name(*parts):
    """A 128-bit name for a sequence of names or texts (null if one is missing)."""
    return F.unhex(F.md5(F.concat(*(F.col(p) if isinstance(p, str) else p for p in parts))))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Maximal line runs that copy earlier ones: ``document`` (its key) and ``runs`` (first and last line, from 0).

    The order of documents is that of ``doc_id``; null ids are placed by a hash
    of their text.  Within a document the order is that of its lines.
    """
    lines = (
        docs.select("text", document_key().alias("document"), F.monotonically_increasing_id().alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("order"))
        .select("document", "row", "order", F.posexplode(F.split("text", "\n")).alias("line", "line_text"))
        .withColumn("words", words_in(F.col("line_text"))).where("words > 0")
        .select("document", "row", "order", "line", "words", _name(F.col("line_text").cast("binary")).alias("first_1"))
    )
    by_line = W.partitionBy("row").orderBy("line")
    lines = lines.withColumn("before", F.coalesce(F.sum("words").over(by_line.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))

    # Every line has a word, so no run that matters is longer than min_words lines.
    lengths = [1]
    while 2 * lengths[-1] <= min_words:
        h = lengths[-1]
        lines = lines.withColumn(f"first_{2 * h}", _name(f"first_{h}", F.lead(f"first_{h}", h).over(by_line)))
        lengths.append(2 * h)
    lines = lines.withColumns({f"last_{h}": F.lag(f"first_{h}", h - 1).over(by_line) for h in lengths})

    # The shortest runs that hold enough words, one from every line on and one up to it.
    # Together those inside a repeated run cover all of it.
    onward = W.partitionBy("row").orderBy("before").rangeBetween(0, min_words - 1)
    back = W.partitionBy("row").orderBy("before_next").rangeBetween(1 - min_words, 0)
    lines = lines.withColumn("before_next", F.col("before") + F.col("words"))
    lines = lines.withColumn("onward", F.struct(
        F.count("*").over(onward).alias("long"), F.sum("words").over(onward).alias("held"),
        F.col("line").alias("from"), F.last("line").over(onward).alias("to"),
        *(F.col(f"first_{h}") for h in lengths), *(F.last(f"last_{h}").over(onward).alias(f"last_{h}") for h in lengths),
    )).withColumn("back", F.struct(
        F.count("*").over(back).alias("long"), F.sum("words").over(back).alias("held"),
        F.first("line").over(back).alias("from"), F.col("line").alias("to"),
        *(F.first(f"first_{h}").over(back).alias(f"first_{h}") for h in lengths), *(F.col(f"last_{h}") for h in lengths),
    ))
    runs = lines.select("document", "order", F.inline(F.array_distinct(F.array("onward", "back")))).where(F.col("held") >= min_words)

    # Two blocks of 2^k lines, one from each end, name a run of any length below 2^(k+1).
    prefix = F.coalesce(*(F.when(F.col("long") >= h, _name(f"first_{h}", f"last_{h}")) for h in reversed(lengths)))
    place = F.col("order").cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(10,0)") + F.col("from")
    suffixes = stored(runs.select("document", "from", "to", "long", prefix.alias("prefix"), place.alias("place")), "suffixes")

    intervals = suffixes.groupBy("prefix", "long").agg(F.min("place").alias("kept"), F.max("place").alias("last")).where("kept < last")
    later = suffixes.join(intervals, ["prefix", "long"]).where("place > kept").select("document", "from", "to").distinct()

    in_document = W.partitionBy("document").orderBy("from", "to")
    reached = F.max("to").over(in_document.rowsBetween(W.unboundedPreceding, -1))
    return (
        later.withColumn("begins", F.coalesce((F.col("from") > reached + 1).cast("int"), F.lit(1)))
        .withColumn("run", F.sum("begins").over(in_document.rowsBetween(W.unboundedPreceding, 0)))
        .groupBy("document", "run").agg(F.min("from").alias("from"), F.max("to").alias("to"))
        .groupBy("document").agg(F.array_sort(F.collect_list(F.struct("from", "to"))).alias("runs"))
    )


def dedup_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without later copies of repeated line runs of at least ``min_words`` words.

    Needs ``doc_id`` and ``text``; other columns are kept.  Adds ``lines`` (in
    the original text), ``removed_lines`` and ``removed_runs`` (first and last
    line of each, from 0), replacing columns of these names.  Null and empty
    texts stay as they are.  Rows that are equal in id and text count as one
    document and are cut alike.  An empty table gives an empty table.
    """
    def cut(rows: DataFrame) -> DataFrame:
        runs = repeated_runs(rows.select("doc_id", "text"), min_words).toDF("document", "removed_runs")
        lines = F.split("text", "\n")
        kept = F.filter(lines, lambda _, i: ~F.exists("removed_runs", lambda r: i.between(r["from"], r["to"])))
        return (
            rows.withColumn("document", document_key()).join(runs, "document", "left")
            .withColumn("lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)))
            .withColumn("text", F.when(F.col("removed_runs").isNotNull(), F.array_join(kept, "\n")).otherwise(F.col("text")))
            .withColumn("removed_lines", F.coalesce(F.aggregate("removed_runs", F.lit(0), lambda n, r: n + r["to"] - r["from"] + 1), F.lit(0)))
        )

    return carrying(docs, ["doc_id", "text"], cut, ("lines", "removed_lines", "removed_runs"))


def dedup_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with later copies of repeated line runs cut out."""
    return dedup_lines(read(spark, folder, "documents").select("doc_id", "text"))
