"""Fingerprint documents by their least probable byte windows.

Every window of a text has an entropy, that of its byte counts.  How often each
entropy occurs is counted over the whole corpus; the fewer windows share it, the
rarer the window.  A window that is the rarest of enough neighbourhoods becomes
a feature, so equal passages give equal features wherever they stand.  Features
go into a chain of Bloom filters, each twice as large as the one before, and two
texts are as alike as the bits that their filters share, beyond those that
filters share by chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrolens.llm.common import followers, read
from petrolens.llm.hashing import mixed

#: Bytes in a window.
WINDOW = 16
#: Windows in a neighbourhood, and how many neighbourhoods a feature must be the rarest of.
NEAR, LEAST = 32, 8
#: Entropies are told apart in so many steps; windows below the weak step are features only where nothing else is.
STEPS, WEAK = 1000, 500
#: Bits of the first filter of a chain, features it takes, and bits set by each.
BITS, FEATURES, HASHES = 512, 40, 5
#: Bytes looked at together.
BLOCK = 1 << 17
_GAP = bytes(WINDOW + NEAR)
_BEYOND = np.int64(1) << 60


def _information() -> np.ndarray:
    """count * log2(count) in whole numbers, so that sums don't depend on their order."""
    counts = np.arange(WINDOW + 1)
    return np.round(counts * np.log2(np.maximum(counts, 1)) * (1 << 20)).astype(np.int64)


_INFORMATION = _information()
_RISE = np.diff(_INFORMATION)


def entropy_steps(data: np.ndarray) -> np.ndarray:
    """Entropy of every window of ``data`` (at least ``WINDOW`` bytes), in steps from 0 to ``STEPS`` - 1.

    A window differs from the one before by a byte that enters and one that
    leaves.  How often each is in the rest of the window gives the change.
    """
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for apart in range(1, WINDOW):
        same = data[apart:] == data[:-apart]
        before[apart:] += same
        after[:-apart] += same
    entering, leaving = _RISE[before], _RISE[after]
    change = entering[WINDOW - 1 :].copy()
    change[0] = entering[:WINDOW].sum()
    change[1:] -= leaving[: len(data) - WINDOW]
    most = _INFORMATION[WINDOW]
    return (most - np.cumsum(change)) * (STEPS - 1) // most


@dataclass
class Texts:
    """Texts side by side in one array, with gaps that no neighbourhood spans."""

    data: np.ndarray
    starts: np.ndarray
    inside: np.ndarray  #: whether a text's window starts here

    @classmethod
    def of(cls, texts: list[bytes]) -> Texts:
        data = np.frombuffer(_GAP + _GAP.join(texts) + _GAP, np.uint8)
        sizes = np.array([len(t) for t in texts], np.int64)
        starts = len(_GAP) + np.concatenate([[0], np.cumsum(sizes + len(_GAP))[:-1]])
        edges = np.zeros(len(data) + 1, np.int8)
        some = sizes > 0
        edges[starts[some]] += 1
        edges[(starts + np.maximum(sizes - WINDOW + 1, 1))[some]] -= 1
        return cls(data, starts, np.cumsum(edges[:-1]).astype(bool))

    def blocks(self) -> Iterator[tuple[int, int, int]]:
        """First byte looked at, and the range of window starts to settle; blocks overlap by what a neighbourhood needs."""
        for first in range(0, len(self.data) - WINDOW + 1, BLOCK):
            yield max(0, first - NEAR), first, min(first + BLOCK, len(self.data) - WINDOW + 1)


def together(texts: Iterable[bytes | None]) -> Iterator[list[bytes]]:
    """The texts in lists of about one block; null is empty."""
    group, size = [], 0
    for text in texts:
        group.append(text or b"")
        size += len(group[-1])
        if size >= BLOCK:
            yield group
            group, size = [], 0
    if group:
        yield group


def features(texts: Texts, ranks: np.ndarray) -> np.ndarray:
    """Where the features start: windows of the lowest rank in ``LEAST`` or more neighbourhoods, the first of equals."""
    found = []
    for seen, first, last in texts.blocks():
        until = min(last + NEAR, len(texts.data) - WINDOW + 1)
        steps = entropy_steps(texts.data[seen : until + WINDOW - 1])
        rarest = np.where(texts.inside[seen:until], ranks[steps] << 32 | np.arange(len(steps)), _BEYOND)
        reach = 1
        while reach < NEAR:
            rarest = np.minimum(rarest[:-reach], rarest[reach:])
            reach *= 2
        turns = np.flatnonzero(np.diff(rarest, prepend=-1))
        often = np.diff(turns, append=len(rarest)) >= LEAST
        winners = rarest[turns[often]]
        at = seen + (winners[winners < _BEYOND] & 0xFFFFFFFF)
        found.append(at[(at >= first) & (at < last)])
    return np.concatenate(found)


def fingerprints(texts: list[bytes], ranks: np.ndarray) -> list[bytes]:
    """Filter chains of ``texts``; a text without bytes has none."""
    side = Texts.of(texts)
    at = features(side, ranks)
    halves = np.lib.stride_tricks.sliding_window_view(side.data, WINDOW)[at].copy().view(np.uint64)
    names = mixed(mixed(halves[:, 0]) + halves[:, 1])
    owner = np.searchsorted(side.starts, at, "right") - 1
    order = np.lexsort((at, names, owner))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(owner[order]) != 0) | (names[order][1:] != names[order][:-1])
    kept = np.sort(order[new])  # every feature once, in the order of the text
    owner, names = owner[kept], names[kept]
    turn = np.arange(len(owner)) - np.searchsorted(owner, owner)
    link = np.log2(turn // FEATURES + 1).astype(np.int64)
    links = np.zeros(len(texts), np.int64)
    np.maximum.at(links, owner, link + 1)
    bits = BITS * ((1 << links) - 1)
    offsets = np.concatenate([[0], np.cumsum(bits)])
    chain = np.zeros(offsets[-1], bool)
    for i in range(HASHES):
        place = mixed(names + np.uint64(i)) & ((BITS << link) - 1).astype(np.uint64)
        chain[offsets[owner] + BITS * ((1 << link) - 1) + place.astype(np.int64)] = True
    packed = np.packbits(chain).tobytes()
    return [packed[a // 8 : b // 8] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]


def likeness(a: bytes, b: bytes) -> float:
    """How much of two chains is in common, from 0 (as many bits as by chance) to 1 (equal).

    The mean of the shares that the common bits have in either chain.  Chains of
    texts without features, which are empty, are alike only each other.
    """
    if a == b:
        return 1.0
    shared = chance = 0.0
    size, at = BITS // 8, 0
    while at < min(len(a), len(b)):
        x, y = np.frombuffer(a, np.uint8, size, at), np.frombuffer(b, np.uint8, size, at)
        shared += int(np.bitwise_count(x & y).sum())
        chance += int(np.bitwise_count(x).sum()) * int(np.bitwise_count(y).sum()) / (8 * size)
        at, size = at + size, 2 * size
    sizes = [int.from_bytes(chain).bit_count() for chain in (a, b)]
    return sum(max(0.0, (shared - chance) / (size - chance)) for size in sizes if size > chance) / 2


def alike(a: Column, b: Column) -> Column:
    """``likeness`` of two columns of fingerprints."""
    @F.pandas_udf(T.DoubleType())
    def compare(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([likeness(p, q) for p, q in zip(x, y)], dtype=float)

    return compare(a, b)


@dataclass(frozen=True)
class Rarity:
    """Windows seen of every entropy step, over a whole corpus.

    Only fingerprints made with the same counts can be compared.
    """

    counts: tuple[int, ...]

    def ranks(self) -> np.ndarray:
        """Rank of every step: the rarest first, weak ones last."""
        steps = np.arange(STEPS)
        order = np.lexsort((steps, self.counts, steps < WEAK))
        ranks = np.empty(STEPS, np.int64)
        ranks[order] = steps
        return ranks

    def fingerprint(self, text: Column) -> Column:
        """Fingerprint of a text column, as bytes; null counts as empty."""
        ranks = self.ranks()

        @F.pandas_udf(T.BinaryType())
        def of(texts: pd.Series) -> pd.Series:
            return pd.Series([x for group in together(texts) for x in fingerprints(group, ranks)], dtype=object)

        return of(text.cast("binary"))


def learn_rarity(docs: DataFrame) -> Rarity:
    """Counts over all windows of ``text``, added up in every task first."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(STEPS, np.int64)
        for batch in batches:
            for group in together(batch["text"]):
                texts = Texts.of(group)
                for _, first, last in texts.blocks():
                    steps = entropy_steps(texts.data[first : last + WINDOW - 1])
                    seen += np.bincount(steps[texts.inside[first:last]], minlength=STEPS)
        steps = np.flatnonzero(seen)
        yield pd.DataFrame({"step": steps, "windows": seen[steps]})

    windows = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "step long, windows long")
    counts = {r["step"]: r["windows"] for r in windows.groupBy("step").agg(F.sum("windows").alias("windows")).collect()}
    return Rarity(tuple(counts.get(step, 0) for step in range(STEPS)))


@F.pandas_udf(T.BinaryType())
def packed(texts: pd.Series) -> pd.Series:
    """Texts compressed one by one, to take less room where rows are shuffled."""
    compressor = zstandard.ZstdCompressor()
    return pd.Series([compressor.compress(text) for text in texts], dtype=object)


def edited_by(text: str, following: str) -> tuple[int, bytes]:
    """Characters of ``text``, and ``text`` with its last quarter replaced by as much of the start of ``following``."""
    changed = len(text) // 4
    return len(text), (text[: len(text) - changed] + following[:changed]).encode()


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how alike it is to an edited text and to the next document.

    The edited text ends, in its last quarter, with the start of the next
    document by id.  The first document follows the last.
    """
    docs = read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    rarity = learn_rarity(docs)
    ranks = rarity.ranks()

    @F.pandas_udf("n_chars long, edited_sha256 string, edited_fingerprint binary, near_edited double, near_next double")
    def compared(texts: pd.Series, following: pd.Series, prints: pd.Series, following_prints: pd.Series) -> pd.DataFrame:
        unpack = zstandard.ZstdDecompressor().decompress
        sizes, edited = zip(*(edited_by(unpack(a).decode(), unpack(b).decode()) for a, b in zip(texts, following)))
        edited_prints = [x for group in together(edited) for x in fingerprints(group, ranks)]
        return pd.DataFrame({
            "n_chars": sizes, "edited_sha256": [hashlib.sha256(text).hexdigest() for text in edited], "edited_fingerprint": edited_prints,
            "near_edited": list(map(likeness, prints, edited_prints)), "near_next": list(map(likeness, prints, following_prints)),
        })

    made = docs.select("doc_id", F.xxhash64("text").alias("tie"), packed("text").alias("text"), rarity.fingerprint(F.col("text")).alias("fingerprint"))
    told = followers(made, ["text", "fingerprint"], tie="tie").withColumn("compared", compared("text", "next.text", "fingerprint", "next.fingerprint"))
    return told.select(
        "doc_id", "compared.n_chars", "compared.edited_sha256", F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.lower(F.hex("compared.edited_fingerprint")).alias("edited_fingerprint"), "compared.near_edited", "compared.near_next",
    )
