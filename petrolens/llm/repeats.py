"""Cut out every long string that occurs more than once in a corpus.

Strings that repeat are found by inserting many documents column by column:
each round adds one symbol per document and updates their order by what they
end in (the collection's Burrows-Wheeler transform) and the length they share
with their neighbour in it.  Whole texts would take as many rounds as the
longest has bytes.  So the documents inserted are segments of at most
``2 * long`` bytes, cut where the text itself says so: every string of ``long``
bytes belongs to the smallest hash among its ``GRAM``-byte substrings, its
anchor.  Equal strings have equal anchors, wherever they stand, so only segments
with the same anchor are compared, aligned at it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolens.llm.common import document_key, read, stored
from petrolens.llm.hashing import Substrings

LONG = 400
GRAM = 128
#: Bytes of a text that are looked through at once.
CHUNK = 1 << 19
#: Segments inserted together; an anchor with more distinct segments is compared by string hashes instead.
TOGETHER = 8_192

PLACES = "document long, start long, size int, anchor int, gram long, segment long"


def segments_of(data: np.ndarray, substrings: Substrings, long: int = LONG, gram: int = GRAM) -> list[np.ndarray]:
    """Start, size, anchor (its place in the segment), anchor hash and own hash of the segments of a text."""
    out: list[list[np.ndarray]] = [[], [], [], [], []]
    low = np.uint64((1 << 20) - 1)
    for begin in range(0, len(data) - long + 1, CHUNK):
        part = data[begin : begin + CHUNK + long - 1]
        sums = substrings.prefixes(part)
        at = np.arange(len(part) - gram + 1)
        hashes = substrings.hashes(sums, at, at + gram)
        smallest = (hashes & ~low) | at.astype(np.uint64)  # of equal hashes, the first
        width, span = long - gram + 1, 1
        while 2 * span <= width:
            smallest = np.minimum(smallest[:-span], smallest[span:])
            span *= 2
        if width > span:
            smallest = np.minimum(smallest[: len(smallest) - (width - span)], smallest[width - span :])
        anchors = (smallest & low).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        end = np.append(first[1:], len(anchors)) - 1 + long
        for column, values in zip(out, (first + begin, end - first, anchors[first] - first, hashes[anchors[first]].view(np.int64), substrings.hashes(sums, first, end).view(np.int64)), strict=True):
            column.append(values)
    return [np.concatenate(c) if c else np.zeros(0, np.int64) for c in out]


def _places(long: int, gram: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        substrings, names = Substrings(), ["start", "size", "anchor", "gram", "segment"]
        for batch in batches:
            for i in range(0, len(batch), 256):
                found = []
                for row in batch.iloc[i : i + 256].itertuples():
                    columns = segments_of(np.frombuffer((row.text or "").encode("utf-8", "replace"), np.uint8), substrings, long, gram)
                    found.append([np.full(len(columns[0]), row.document), *columns])
                yield pd.DataFrame(dict(zip(["document", *names], map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return find


def repeated_columns(groups: np.ndarray, texts: list[bytes], anchors: np.ndarray, long: int = LONG) -> tuple[np.ndarray, np.ndarray]:
    """Ends of all strings of ``long`` bytes that texts of a group share, aligned at their anchors.

    Returns the row of each such string and the place of its last byte in the
    row's text.  ``groups`` must be sorted.
    """
    count, left = len(texts), int(anchors.max())
    begins = left - anchors
    sizes = np.fromiter(map(len, texts), np.int64, count)
    symbols = np.tile(np.arange(256, 256 + count), ((begins + sizes).max(), 1))  # beyond its text, a row equals no other
    for i, text in enumerate(texts):
        symbols[begins[i] : begins[i] + sizes[i], i] = np.frombuffer(text, np.uint8)
    order, shared_from = np.arange(count), np.zeros(count + 1, np.int64)
    shared_from[:count][np.diff(groups, prepend=groups[0] - 1) != 0] = len(symbols)
    base = np.cumsum(np.diff(groups, prepend=groups[0]) != 0) * (256 + count)
    rows, ends = [], []
    for column, row in enumerate(symbols):
        key = base[order] + row[order]
        to = np.argsort(key, kind="stable")
        same = np.diff(key[to], prepend=-1) == 0
        # Neighbours with one symbol share what all rows that stood between them shared.
        shared = np.full(count + 1, column + 1)
        again = np.flatnonzero(same)
        if len(again):
            between = np.column_stack([to[again - 1] + 1, to[again] + 1]).ravel()
            shared[again] = np.maximum.reduceat(shared_from, between)[::2]
        order, shared_from = order[to], shared
        match = np.flatnonzero(column + 1 - shared[:count] >= long)
        if len(match):
            hit = np.unique(np.concatenate([order[match], order[match - 1]]))
            rows.append(hit)
            ends.append(column - begins[hit])
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(rows), np.concatenate(ends)


def _compared(long: int):
    def spans(held: pd.DataFrame) -> pd.DataFrame:
        _, groups = np.unique(held["gram"].to_numpy(), return_inverse=True)
        held = held.iloc[np.argsort(groups, kind="stable")]
        rows, ends = repeated_columns(np.sort(groups), [bytes(b) for b in held["bytes"]], held["anchor"].to_numpy(np.int64), long)
        by_row = np.lexsort((ends, rows))
        rows, ends = rows[by_row], ends[by_row]
        new = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(ends, prepend=-9) != 1))
        last = np.append(new, len(rows))[1:] - 1  # none, where no texts share a long string
        return pd.DataFrame({
            "gram": held["gram"].to_numpy()[rows[new]], "segment": held["segment"].to_numpy()[rows[new]],
            "from": ends[new] - long + 1, "to": ends[last] + 1,
        })

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            if len(held) > TOGETHER:
                whole = held["gram"] != held["gram"].iloc[-1]  # the last anchor may go on
                if whole.any():
                    yield spans(held[whole])
                    held = held[~whole]
        if held is not None and len(held):
            yield spans(held)

    return compare


def _strings(long: int):
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        substrings = Substrings()
        for batch in batches:
            for row in batch.itertuples():
                data = np.frombuffer(bytes(row.bytes), np.uint8)
                at = np.arange(len(data) - long + 1)
                yield pd.DataFrame({"gram": row.gram, "segment": row.segment, "from": at, "string": substrings.hashes(substrings.prefixes(data), at, at + long).view(np.int64)})

    return hashed


def repeated_spans(docs: DataFrame, long: int = LONG, gram: int = GRAM) -> DataFrame:
    """``document`` (its key), and ``spans`` (from, to; in bytes) covered by strings of ``long`` bytes that occur again."""
    texts = docs.select(document_key().alias("document"), "text")
    places = stored(texts.mapInPandas(_places(long, gram), PLACES), "places")
    again = places.groupBy("gram").count().where("count > 1").select("gram")
    places = stored(places.join(again, "gram"), "repeated")
    key = ["gram", "segment", "size", "anchor"]
    segments = stored(places.groupBy(*key).agg(F.count("*").alias("copies"), F.min(F.struct("document", "start")).alias("place")), "segments")

    # A segment that occurs twice as a whole goes as a whole; it still takes part, for others that share a piece of it.
    whole = segments.where("copies > 1").select("gram", "segment", F.lit(0).alias("from"), F.col("size").alias("to"))
    anchors = segments.groupBy("gram").agg(F.count("*").alias("distinct")).where("distinct > 1")
    mixed = segments.join(anchors, "gram").select("gram", "segment", "anchor", "size", "distinct", "place.*")
    wanted = stored(mixed.groupBy("document").agg(F.collect_list(F.struct("gram", "segment", "anchor", "distinct", "start", "size")).alias("wanted")), "wanted")
    data = F.col("text").cast("binary")
    cut = stored(
        texts.join(wanted, "document")
        .select("text", F.explode("wanted").alias("w"))
        .select("w.gram", "w.segment", "w.anchor", "w.distinct", F.substring(data, F.col("w.start").cast("int") + 1, F.col("w.size")).alias("bytes")),
        "bytes",
    )
    few = cut.where(F.col("distinct") <= TOGETHER).select("gram", "segment", "anchor", "bytes").repartition("gram").sortWithinPartitions("gram")
    parts = few.mapInPandas(_compared(long), "gram long, segment long, from int, to int")
    strings = cut.where(F.col("distinct") > TOGETHER).select("gram", "segment", "bytes").mapInPandas(_strings(long), "gram long, segment long, from int, string long")
    twice = strings.groupBy("gram", "string").agg(F.min("segment").alias("a"), F.max("segment").alias("b")).where("a < b").select("gram", "string")
    many = strings.join(twice, ["gram", "string"]).select("gram", "segment", "from", (F.col("from") + long).alias("to"))

    found = whole.unionByName(parts).unionByName(many)
    spans = places.join(found, ["gram", "segment"]).select("document", (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))
    return spans.groupBy("document").agg(F.array_sort(F.collect_set(F.struct("from", "to"))).alias("spans"))


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.pop("text"), batch.pop("spans"), strict=True):
            data, kept, runs, at = (text or "").encode("utf-8", "replace"), [], [], 0
            for span in spans if spans is not None else ():
                if runs and span["from"] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], span["to"])
                else:
                    runs.append([span["from"], span["to"]])
            for begin, end in runs:
                kept.append(data[at:begin])
                at = end
            kept.append(data[at:])
            rows.append((len(data), runs, b"".join(kept)))
        yield batch.assign(n_bytes=[r[0] for r in rows], removed=[r[1] for r in rows], kept=[r[2] for r in rows])


def cut_repeats(docs: DataFrame, long: int = LONG, gram: int = GRAM) -> DataFrame:
    """What is left of each text when every string of ``long`` bytes that occurs again, anywhere, is cut out.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``n_bytes`` (of the whole text in UTF-8), ``removed`` (from and to of each
    maximal run, in bytes) and ``kept`` (the remaining bytes; a cut may split a
    character).  All occurrences go, the first included, and strings are judged
    on the texts as given.  Null and short texts lose nothing.  Rows that are
    equal in id and text are two documents with the same text.
    """
    spans = stored(repeated_spans(docs, long, gram), "spans")
    rows = docs.select("doc_id", "text", document_key().alias("document")).join(spans, "document", "left").select("doc_id", "text", "spans")
    return rows.mapInPandas(_cut, "doc_id long, n_bytes long, removed array<array<long>>, kept binary")


def cut_document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that repeat in the documents, and a digest of what is left of each."""
    cut = cut_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
