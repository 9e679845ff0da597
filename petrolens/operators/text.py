"""Token counts, lengths and co-occurrence pairs over lines of text.

Tokens come from ``functions.text.split_spaces``.  Counting aggregations
combine on the map side, so a very frequent token or a path holding a large
share of all lines is pre-aggregated per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petrolens.functions.text import display_width, split_spaces, utf16_length, utf16_sort_key


def tokens(lines: DataFrame, line_col: str = "line", out: str = "word") -> DataFrame:
    """One row per token occurrence."""
    return lines.select(F.explode(split_spaces(line_col)).alias(out))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of each token, ordered by token in UTF-16 code unit order."""
    counts = tokens(lines, line_col).groupBy("word").agg(F.count("*").alias("count"))
    return counts.orderBy(utf16_sort_key(F.col("word")))


def top_words(lines: DataFrame, n: int = 100, line_col: str = "line") -> DataFrame:
    """The ``n`` most frequent tokens, ties by token; ranks 1..n.

    The limit plans as a per-task top-n and a merge of n rows per task; the
    rank is numbered over those n rows only.
    """
    counts = tokens(lines, line_col).groupBy("word").agg(F.count("*").alias("count"))
    order = [F.col("count").desc(), utf16_sort_key(F.col("word")).asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "count")


def keywords(lines: DataFrame, n: int = 10, line_col: str = "line") -> DataFrame:
    """The ``n`` tokens of each path that set it apart from the other paths.

    A token scores its count in the path times ln(paths / paths that have it);
    tokens of every path score 0 and are left out.  The rank's limit is applied
    in each task before the shuffle by path, so a large path is no burden.
    """
    words = lines.select("path", F.explode(F.filter(split_spaces(line_col), lambda t: t != "")).alias("word"))
    counts = words.groupBy("path", "word").agg(F.count("*").alias("count"))
    # The condition always holds; it makes both uses of the counts alike, so that they are shuffled once.
    files = counts.where("count > 0").groupBy("word").agg(F.count("*").alias("files"))
    paths = lines.agg(F.count_distinct("path").alias("_paths"))
    telling = files.crossJoin(paths).where("files < _paths")
    scored = counts.where("count > 0").join(telling, "word").withColumn("score", F.col("count") * F.log(F.col("_paths") / F.col("files")))
    best = Window.partitionBy("path").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "path", "rank", "word", "count", "files", "score")


def total_length(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Sum of line lengths in UTF-16 units; 0 for no lines."""
    return lines.agg(F.coalesce(F.sum(utf16_length(line_col)), F.lit(0)).cast("long").alias("total_length"))


def text_width(lines: DataFrame, key_cols=("path", "line_no"), line_col: str = "line") -> DataFrame:
    """Display width of every line, keyed by ``key_cols``."""
    return lines.select(*key_cols, display_width(line_col).alias("width"))


def cooccurrence_pairs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """For tokens t0..t(n-1) of each line, (ti, tj) for every j < i.

    Each token is paired with the tokens before it by slicing the line's own
    token array; no join is involved, the work is linear in the output.
    """
    toks = lines.select(split_spaces(line_col).alias("_t"))
    positioned = toks.select("_t", F.posexplode("_t").alias("_i", "src"))
    return positioned.select("src", F.explode(F.slice("_t", 1, F.col("_i"))).alias("dst"))


def distinct_pairs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct ordered co-occurrence pairs (map-side deduplicated)."""
    return cooccurrence_pairs(lines, line_col).distinct()


def pair_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of each ordered co-occurrence pair."""
    return cooccurrence_pairs(lines, line_col).groupBy("src", "dst").agg(F.count("*").alias("n"))


def _line_members(lines: DataFrame, line_col: str) -> DataFrame:
    """Distinct non-empty tokens of each line as an array ``_m``."""
    return lines.select(F.array_distinct(F.filter(split_spaces(line_col), lambda t: t != "")).alias("_m"))


def _unordered_partner_pairs(lines: DataFrame, line_col: str) -> DataFrame:
    """(a, b), a < b, for two distinct tokens sharing a line."""
    members = _line_members(lines, line_col)
    pos = members.select("_m", F.posexplode("_m").alias("_i", "a"))
    pairs = pos.select("a", F.explode(F.slice("_m", 1, F.col("_i"))).alias("b"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def performers(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct non-empty tokens of all lines."""
    return _line_members(lines, line_col).select(F.explode("_m").alias("performer")).distinct()


def coactor_degree(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Exact number of distinct other tokens sharing a line with each token.

    Unordered pairs are deduplicated (hashing on both tokens spreads a
    popular token over all partitions), then each pair counts once for each
    side; the count per token combines map-side.
    """
    pairs = _unordered_partner_pairs(lines, line_col).distinct()
    sides = pairs.select(F.explode(F.array("a", "b")).alias("performer"))
    degree = sides.groupBy("performer").agg(F.count("*").alias("partners"))
    return performers(lines, line_col).join(degree, "performer", "left").select(
        "performer", F.coalesce("partners", F.lit(0)).cast("long").alias("partners"))


def approx_coactor_degree(lines: DataFrame, line_col: str = "line", precision: int = 14) -> DataFrame:
    """Estimated partner count per token, from sketches of 2 ** ``precision`` registers.

    Skips the exact version's pair deduplication shuffle: sketches merge on
    the map side, so only one sketch per token and task is shuffled.
    """
    pairs = _unordered_partner_pairs(lines, line_col)
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("p"), F.col("b").alias("q")),
                                          F.struct(F.col("b").alias("p"), F.col("a").alias("q")))).alias("e"))
    est = both.groupBy(F.col("e.p").alias("performer")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("e.q", precision)).alias("partners"))
    return performers(lines, line_col).join(est, "performer", "left").select(
        "performer", F.coalesce("partners", F.lit(0)).cast("long").alias("partners"))


def approx_distinct_words(lines: DataFrame, precision: int = 14, line_col: str = "line") -> DataFrame:
    """Per path: exact line count and estimated distinct tokens, one pass."""
    # Sketches skip empty text, which counts as a token here.
    exploded = lines.select("path", F.posexplode_outer(split_spaces(line_col)).alias("_p", "word"))
    return exploded.groupBy("path").agg(
        F.count(F.when(F.col("_p").isNull() | (F.col("_p") == 0), 1)).alias("lines"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "word"), precision)), F.lit(0)).alias("distinct_words"),
    )
