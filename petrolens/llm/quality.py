"""Score document quality by pairwise ranking.

A Bradley-Terry model gives each document a worth; the better of two documents
is preferred with the probability that the logistic function gives to the
difference of their worths.  The worth is a weighted sum of simple measures of
the text, and the weights are learned from preference pairs, one document
labelled good and one labelled bad, by logistic loss on feature differences.
Every labelled document stands in some pairs.  The cut between kept and rejected
documents is the quantile of the worths of all labelled documents at the share
of bad ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrolens.llm.common import read, stored
from petrolens.llm.labels import fit_logistic, held_out, labelled, spreads
from petrolens.operators.paging import running_totals

#: Documents of the other kind that each document is compared with, at least, if its group has as many.
PARTNERS = 8
#: Documents of the rarer kind in a group within which pairs are formed, on average.
GROUP = 64
KINDS = 7


def _byte_kinds() -> np.ndarray:
    """Kind of every byte: lower case, upper case, digit, white space, common punctuation, other symbol, beyond ASCII."""
    kinds = np.full(256, 5, np.uint8)
    kinds[ord("a"):ord("z") + 1] = 0
    kinds[ord("A"):ord("Z") + 1] = 1
    kinds[ord("0"):ord("9") + 1] = 2
    kinds[list(b" \t\n\r\v\f")] = 3
    kinds[list(b".,;:'\"-()?")] = 4
    kinds[128:] = 6
    return kinds


def measures(text: str | None, compressor: zstandard.ZstdCompressor) -> list[float]:
    """Measures of a whole text; an empty or null text gives zeros."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * (KINDS + 4)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    kinds = np.bincount(_KIND_OF, counts, KINDS) / len(data)
    repeated = sum(map(eq, words, words[1:])) / len(words)
    packed = len(compressor.compress(data)) / (len(data) + 30)
    long = sum(map(len, words)) / len(words)
    return [*kinds.tolist(), repeated, packed, min(long, 40) / 10, np.log1p(len(words)) / 10]


_KIND_OF = _byte_kinds()


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def text_measures(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """``measures`` of a column of texts."""
    compressor = zstandard.ZstdCompressor(level=1, write_content_size=False)
    for batch in texts:
        yield pd.Series([measures(text, compressor) for text in batch])


def _worth(x: Column, weights: tuple[float, ...]) -> Column:
    return F.aggregate(F.zip_with(x, F.array(*map(F.lit, weights)), lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)


@dataclass(frozen=True)
class Ranking:
    """Weights of the measures, and the worth at which documents are cut."""

    weights: tuple[float, ...]
    cut: float

    def score(self, text: Column) -> Column:
        """Probability that a document beats one at the cut."""
        return 1 / (1 + F.exp(F.lit(self.cut) - _worth(text_measures(text), self.weights)))


def _pairs(spread: np.ndarray) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def differences(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("turn")
        good, bad = (group.loc[group["label"] == k, "x"].to_list() for k in (1, 0))
        if not good or not bad:
            return pd.DataFrame({"x": []})
        good, bad = np.array(good), np.array(bad)
        each = np.arange(max(len(good), len(bad)))
        ahead = [(good[each % len(good)] - bad[(each + shift) % len(bad)]) / spread for shift in range(min(PARTNERS, len(bad)))]
        return pd.DataFrame({"x": list(np.concatenate(ahead))})

    return differences


def fit_ranking(seen: DataFrame) -> Ranking:
    """Learn a ranking from all rows of ``seen``: ``doc_id``, measures ``x`` and ``label`` (1 good, 0 bad)."""
    width = KINDS + 4
    counts = {r["label"]: r["count"] for r in seen.groupBy("label").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good or not bad:
        return Ranking((0.0,) * width, 0.0)  # nothing to compare: every document scores one half
    spread, turn = spreads(seen, width), F.xxhash64(F.lit("pairs"), "doc_id", "x")
    grouped = seen.select("label", "x", turn.alias("turn")).withColumn("group", F.pmod("turn", F.lit(max(1, min(good, bad) // GROUP))))
    pairs = stored(grouped.groupBy("group").applyInPandas(_pairs(spread), "x array<double>"), "pairs")
    w = fit_logistic(pairs.select("x", F.lit(1).alias("y"), F.lit(1 / max(1, pairs.count())).alias("weight")), np.full(width, 1e-3))
    weights = tuple(float(f"{v:.9g}") for v in w / spread)  # the order of sums shows only in later digits
    worths = running_totals(seen.groupBy(_worth(F.col("x"), weights).alias("worth")).agg(F.count("*").alias("documents")), "worth", "documents")
    ends = [worths.where((F.col("before") <= at) & (F.col("before") + F.col("documents") > at)).first()["worth"] for at in (bad - 1, bad)]
    return Ranking(weights, sum(ends) / 2)


def learn_quality(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Ranking learned from all labelled documents with a text."""
    known = docs.where(F.col("text").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", text_measures("text").alias("x"))
    return fit_ranking(stored(labelled(known, labels, "quality"), "measures"))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a ``quality_score`` from 0 to 1; at one half and above a document is kept.

    Needs ``doc_id`` and ``text``; a column named ``quality_score`` is replaced,
    all others are kept.  ``labels`` has ``doc_id`` and ``quality`` (1 good, 0
    bad; other rows teach nothing).  Null and empty texts get the score of a
    text without words, equal texts equal scores.  Without labels of both kinds
    every document scores one half.
    """
    return docs.withColumn("quality_score", learn_quality(docs, labels).score(F.col("text")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document."""
    scored = score_quality(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels"))
    score = F.col("quality_score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
