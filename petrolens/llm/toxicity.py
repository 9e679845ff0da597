"""Find toxic documents by how well two compressors know their words.

One zstandard dictionary is made of text typical of documents labelled toxic,
one of ordinary text.  A window, one word with the spaces around it, is
compressed with both; the fewer bytes it takes with the toxic dictionary, the
more it speaks for toxicity.  A document is judged by its most toxic windows,
against thresholds calibrated on labelled documents.

Windows are spelled in letter groups: every three bytes become a four-byte code
that doesn't compress by itself.  So compressed lengths show which stretches
the dictionaries know, and not how frequent single letters are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrolens.llm.common import read, stored, words_of
from petrolens.llm.labels import fit_logistic, held_out, labelled, spreads

#: Words in each dictionary, at most.
DICTIONARY_WORDS = 4_000
#: A typical word stands after so many different words at least; copies of one passage don't make it typical.
CONTEXTS = 4
#: How much more often a toxic word stands in toxic documents than in others.
CONTRAST = 20.0
#: Windows whose lengths a worker remembers.
REMEMBERED = 400_000
#: From this many letter groups saved on, a window counts as toxic.
TELLING = 1.5


def letter_groups(data: bytes) -> np.ndarray:
    """Codes of every three neighbouring bytes."""
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    code = b[:-2] * np.uint32(2654435761) + b[1:-1] * np.uint32(2246822519) + b[2:] * np.uint32(3266489917)
    code ^= code >> np.uint32(15)
    code *= np.uint32(2246822519)
    return code ^ (code >> np.uint32(13))


def _spelled(words: list[bytes]) -> bytes:
    return letter_groups(b" " + b" ".join(words) + b" ").tobytes()


class Windows:
    """Letter groups that a window saves with the toxic dictionary over the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self._toxic, self._ordinary = self._compressor(toxic), self._compressor(ordinary)
        self._known: dict[bytes, float] = {}

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_dict_id=False)

    def evidence(self, text: str | None) -> list[float]:
        """The two largest savings, and the savings and share of all telling windows, of a whole text."""
        words = (text or "").lower().encode("utf-8", "replace").split()
        new = [w for w in dict.fromkeys(words) if w not in self._known]
        if len(self._known) + len(new) > REMEMBERED:
            self._known, new = {}, list(dict.fromkeys(words))
        if new:
            spelled, at = memoryview(_spelled(new)), 0
            for word in new:
                window = spelled[4 * at : 4 * (at + len(word))]
                self._known[word] = (len(self._ordinary.compress(window)) - len(self._toxic.compress(window))) / 4
                at += len(word) + 1
        savings = np.array([self._known[w] for w in words] + [0.0, 0.0])
        first, second = np.partition(savings, -2)[:-3:-1]
        telling = savings[savings >= TELLING]
        return [max(first, 0.0), max(second, 0.0), float(np.log1p(telling.sum())), len(telling) / (len(words) + 20)]


@dataclass(frozen=True)
class Toxicity:
    """Two dictionaries, and the weights that turn their evidence into a probability."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...] = (0.0,) * 4
    base: float = 0.0

    def evidence(self, text: Column) -> Column:
        toxic, ordinary = self.toxic, self.ordinary

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            windows = Windows(toxic, ordinary)
            for batch in texts:
                yield pd.Series([windows.evidence(t) for t in batch])

        return of(text)

    def score(self, text: Column) -> Column:
        """Probability that a document is toxic."""
        weighed = F.zip_with(self.evidence(text), F.array(*map(F.lit, self.weights)), lambda x, w: x * w)
        return 1 / (1 + F.exp(-F.aggregate(weighed, F.lit(self.base), lambda a, b: a + b)))


def places_of(known: DataFrame) -> DataFrame:
    """Every distinct ``place``: a word, a space, the word before it, and the label.

    As one text, places take less room in a shuffle than as three columns; words hold no spaces.
    """
    words = words_of(F.lower("text"))
    pairs = F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before"))
    places = known.select("label", F.inline(pairs).alias("word", "before")).where("word is not null")
    return places.select(F.concat("word", F.lit(" "), "before", "label").alias("place")).distinct()


def typical_words(known: DataFrame, most: int = DICTIONARY_WORDS) -> tuple[list[str], list[str]]:
    """Words typical of toxic and of ordinary documents, the most frequent last, where matches are cheapest."""
    words = places_of(known).select(F.substring_index("place", " ", 1).alias("word"), F.substring("place", -1, 1).cast("int").alias("label"))
    counts = words.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary")).where(f"toxic >= {CONTEXTS} or ordinary >= {CONTEXTS}").checkpoint()
    total = counts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    share = (total[1] or 1) / (total[0] or 1)
    toxic = counts.where((F.col("toxic") >= CONTEXTS) & (F.col("toxic") * share >= CONTRAST * (F.col("ordinary") + 0.5)))
    top = lambda df, by: [r["word"] for r in df.orderBy(F.desc(by), "word").limit(most).collect()][::-1]
    return top(toxic, "toxic"), top(counts.join(toxic, "word", "left_anti"), "ordinary")


def _calibrate(seen: DataFrame) -> tuple[tuple[float, ...], float]:
    """Weights and base of a logistic regression on all rows of ``seen`` (``x``, ``label``) in which both classes weigh the same."""
    counts = {r["label"]: r["count"] for r in seen.groupBy("label").count().collect()}
    if len(counts) < 2:
        return (0.0,) * 4, 0.0
    spread = spreads(seen, 4)
    x = F.array(*(F.col("x")[i] / float(s) for i, s in enumerate(spread)), F.lit(1.0))
    weight = F.when(F.col("label") == 1, 0.5 / counts[1]).otherwise(0.5 / counts[0])
    w = fit_logistic(seen.select(x.alias("x"), F.col("label").alias("y"), weight.alias("weight")), np.array([1e-3] * 4 + [1e-6]))
    *weights, base = (float(f"{v:.9g}") for v in [*(w[:-1] / spread), w[-1]])  # the order of sums shows only in later digits
    return tuple(weights), base


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Toxicity:
    """Dictionaries and thresholds learned from all labelled documents with a text."""
    known = stored(labelled(docs.where("text is not null").select("doc_id", "text"), labels, "toxic").select("text", "label"), "labelled")
    toxic, ordinary = typical_words(known)
    content = lambda words: _spelled([w.encode("utf-8", "replace") for w in words] or [b"-"])
    model = Toxicity(content(toxic), content(ordinary))
    seen = stored(known.select("label", model.evidence(F.col("text")).alias("x")), "evidence")
    return Toxicity(model.toxic, model.ordinary, *_calibrate(seen))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a ``toxicity`` from 0 to 1.

    Needs ``doc_id`` and ``text``; a column named ``toxicity`` is replaced, all
    others are kept.  ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; other rows
    teach nothing).  Null and empty texts get the score of a text without
    evidence, equal texts equal scores.  Without labels of both kinds every
    document scores one half.
    """
    return docs.withColumn("toxicity", learn_toxicity(docs, labels).score(F.col("text")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    scored = score_toxicity(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels"))
    score = F.col("toxicity")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), (score >= 0.7).cast("int").alias("predicted"))
