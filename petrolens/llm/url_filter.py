"""Judge URLs by host and path rules held in Bloom filter cascades.

A cascade is a list of Bloom filters.  The first encodes the listed keys, the
second those unlisted keys of the corpus that the first lets through, the third
the listed keys that the second lets through, and so on until nothing is let
through wrongly.  Over the keys it was built for, a cascade answers exactly,
from a few bits per listed key and without a join.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolens.llm.common import ascii_lower, read

#: Rules of the default policy: (host and path, verdict).
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
#: Largest list held in filters; the rules of a longer one are found by a join.
MOST_RULES = 10_000_000
#: Share of the other side's keys that each level after the first lets through.
ERROR = 0.1


@dataclass(frozen=True)
class BloomFilter:
    """Bits of a Bloom filter as 64-bit words."""

    words: tuple[int, ...]
    hashes: int
    seed: int

    def contains(self, key: Column) -> Column:
        """Whether ``key`` may have been encoded."""
        bits = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")  # folded to a constant
        found = F.lit(True)
        for place in _places(key, len(self.words) * 64, self.hashes, self.seed):
            word = F.get(bits, F.shiftright(place, 6).cast("int"))
            found = found & (F.getbit(word, (place % 64).cast("int")) == 1)
        return found


def _places(key: Column, bits: int, hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(seed), F.lit(i), key), F.lit(bits)) for i in range(hashes)]


def bloom_filter(keys: DataFrame, count: int, error: float, seed: int) -> BloomFilter:
    """Filter over the only column of ``keys``, which holds ``count`` keys.

    Tasks combine their bits word by word before the shuffle; what reaches the
    driver is the filter itself, whose size follows the number of keys.
    """
    size = max(1, math.ceil(max(1, count) * -math.log(error) / math.log(2) ** 2 / 64))
    hashes = max(1, round(size * 64 / max(1, count) * math.log(2)))
    hashes = min(hashes, max(1, round(-math.log2(error))))
    place = F.explode(F.array(*_places(F.col(keys.columns[0]), size * 64, hashes, seed))).alias("place")
    bits = (
        keys.select(place)
        .groupBy(F.shiftright("place", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits"))
    )
    words = [0] * size
    for row in bits.toLocalIterator():
        words[row["word"]] = row["bits"]
    return BloomFilter(tuple(words), hashes, seed)


@dataclass(frozen=True)
class Cascade:
    """Bloom filters that encode listed and unlisted keys by turns."""

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Whether ``key``, of the universe the cascade was built over, is listed."""
        inside = F.lit(bool(len(self.levels) % 2))  # what passes every level belongs to the side of the last
        for i in range(len(self.levels) - 1, -1, -1):
            inside = F.when(self.levels[i].contains(key), inside).otherwise(F.lit(bool(i % 2)))
        return inside


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Cascade that tells the ``listed`` keys from all others of ``universe``.

    Both have one string column; repeated and null keys do no harm.  Only keys
    that a level lets through are compared with the list, and by its error rate
    the first level lets through about as many unlisted keys as are listed.
    """
    listed = listed.toDF("key").where("key is not null").distinct()
    universe = universe.toDF("key").where("key is not null")
    count = listed.count()
    if not count:
        return Cascade(())
    others = universe.agg(F.approx_count_distinct("key")).first()[0]
    levels = [bloom_filter(listed, count, min(0.5, max(1e-9, count / max(1, others))), 0)]
    passed = universe.where(levels[0].contains(F.col("key"))).distinct()
    wrong = passed.join(listed, "key", "left_anti").checkpoint()
    encoded, rest = listed, wrong
    while left := rest.count():
        level = bloom_filter(rest, left, ERROR, len(levels))
        levels.append(level)
        encoded, rest = rest, encoded.where(level.contains(F.col("key")))
        if len(levels) > 64:
            raise RuntimeError("the cascade doesn't end; keys may share all their hashes")
    return Cascade(tuple(levels))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for null and for text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, parts, i), F.lit(""))
    return ascii_lower(part(1)), part(2)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``pages`` needs ``url``; columns with the names above are replaced, all
    others kept.  ``rules`` has ``rule`` (host and path, like ``net/es/``) and
    ``verdict`` (allow or block).  A rule fits its host and all subdomains when
    the path of the url starts with the rule's path.  The longest fitting rule
    decides, of equally long ones that with the longer host; a rule listed both
    ways blocks.  Where no rule fits, ``rule`` is null and ``default`` decides.
    """
    cut = F.expr("if(instr(rule, '/') > 0, instr(rule, '/') - 1, length(rule))")
    shaped = rules.where("rule is not null").select("rule", "verdict", F.size(F.split(F.substring("rule", F.lit(1), cut), r"\.")).alias("labels"), (F.length("rule") - cut).alias("path"))
    shapes = sorted((r["labels"], r["path"]) for r in shaped.select("labels", "path").distinct().toLocalIterator())
    host, path = host_and_path(F.col("url"))
    rows = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    if not shapes:
        return rows.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    # Every rule that could fit a url is a cut of its host and path in the shape of some rule.
    given = F.from_json(F.lit(json.dumps([{"n": n, "p": p} for n, p in shapes])), "array<struct<n:int,p:int>>")
    cuts = F.transform(given, lambda s: F.when(F.length("path") >= s["p"], F.concat(_last_labels(F.col("host"), s["n"]), F.substring(F.col("path"), F.lit(1), s["p"]))))
    candidates = F.array_distinct(F.array_compact(cuts))
    blocks, allows = (shaped.where(F.col("verdict") == v).select("rule") for v in ("block", "allow"))
    if rules.count() > MOST_RULES:
        return _judged_by_join(rows, candidates, shaped, default)
    keys = rows.select(F.explode(candidates).alias("key"))
    blocked, allowed = build_cascade(blocks, keys), build_cascade(allows, keys)
    verdict = lambda c: F.when(blocked.contains(c), "block").when(allowed.contains(c), "allow")
    fits = F.transform(candidates, lambda c: _fit(c, verdict(c)))
    best = F.array_max(F.filter(fits, lambda fit: fit["verdict"].isNotNull()))
    return rows.withColumn("_best", best).withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))}).drop("_best")


def _last_labels(host: Column, n: Column) -> Column:
    """The last ``n`` labels of a host, or all if it has fewer."""
    labels = F.split(host, r"\.")
    return F.array_join(F.slice(labels, F.greatest(F.size(labels) - n, F.lit(0)) + 1, n), ".")


def _fit(rule: Column, verdict: Column) -> Column:
    """Struct by which the best of several fitting rules is the largest."""
    return F.struct(F.length(rule).alias("long"), F.length(F.substring_index(rule, "/", 1)).alias("host"), rule.alias("rule"), verdict.alias("verdict"))


def _judged_by_join(rows: DataFrame, candidates: Column, rules: DataFrame, default: str) -> DataFrame:
    """Verdicts of a list too long for filters: each different url looks its candidates up in it."""
    listed = rules.where("verdict in ('allow', 'block')").groupBy("rule").agg(F.max("verdict").alias("_listed"))  # listed both ways: block
    urls = rows.select("url", candidates.alias("candidates")).distinct()
    found = urls.select("url", F.explode("candidates").alias("rule")).join(listed, "rule")
    best = found.groupBy(F.col("url").alias("_url")).agg(F.max(_fit(F.col("rule"), F.col("_listed"))).alias("_best"))
    judged = rows.join(best, F.col("url") == F.col("_url"), "left")
    return judged.withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))}).drop("_url", "_best")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the default rules on every page."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(list(RULES), "rule string, verdict string"))
