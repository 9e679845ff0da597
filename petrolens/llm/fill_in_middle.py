"""Rearrange texts so that a model learns to fill in their middle.

A text is cut into prefix, middle and suffix at two drawn places between its
tokens.  A sentinel is put before each, and one rotation of neighbouring blocks,
made of three reversals in place, brings the middle to the end.  The rotation can
be undone, so the exact text comes back from what was made of it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrolens.llm.common import read

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def token_edges(text: bytes) -> np.ndarray:
    """Places between tokens, both ends of the text included.

    A token is a word with the white space before it, or white space at the end.
    """
    space = _SPACE[np.frombuffer(text, np.uint8)]
    between = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    return np.concatenate([[0], between, [len(text)]]) if text else np.zeros(1, np.int64)


def rotate(data: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the blocks from ``start`` to ``middle`` and from there to ``end``."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        data[a:b] = data[a:b][::-1]


def arrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """``text``, cut at ``first`` and ``second``, with its middle last; in form spm the suffix comes first."""
    data = bytearray(text)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        data[at:at] = sentinel
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    rotate(data, 0 if form == "spm" else middle, suffix, len(data))
    return bytes(data)


def rebuild(output: bytes, form: str) -> bytes:
    """The text that ``arrange`` was given."""
    if form == "plain":
        return output
    data = bytearray(output)
    start, middle = (0, data.find(PREFIX)) if form == "spm" else (data.find(SUFFIX), data.find(MIDDLE))
    rotate(data, start, middle, len(data))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = data.find(sentinel)
        del data[at : at + len(sentinel)]
    return bytes(data)


def _characters(data: bytes) -> int:
    """Code points of UTF-8 bytes."""
    return int(np.count_nonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80))


def fill_in_middle(text: Column, key: Column, seed: int = 42, share: int = 50, suffix_first: int = 80) -> Column:
    """``text`` arranged for filling in: struct of n, form, prefix_chars, middle_chars and output.

    ``share`` percent of the texts are rearranged, ``suffix_first`` percent of
    these in form spm and the others in form psm.  Cuts and forms are drawn from
    ``seed`` and ``key``, so every run makes the same.  Texts that are null or
    empty, or hold a sentinel, stay plain: their output is the text (null: empty),
    and the lengths are null.  A null key draws like an empty one.
    """
    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output binary")
    def arranged(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = []
        for data, name in zip(texts, keys):
            data, drawn = data or b"", hashlib.sha256(f"{seed}:{name or ''}".encode()).digest()
            a, b, turn, kind = (int.from_bytes(drawn[i : i + 4]) for i in (0, 4, 8, 12))
            edges = token_edges(data)
            if not data or turn % 100 >= share or any(s in data for s in (PREFIX, SUFFIX, MIDDLE)):
                rows.append((len(edges) - 1, "plain", None, None, data))
                continue
            first, second = (int(edges[i]) for i in sorted((a % len(edges), b % len(edges))))
            form = "spm" if kind % 100 < suffix_first else "psm"
            rows.append((len(edges) - 1, form, _characters(data[:first]), _characters(data[first:second]), arrange(data, first, second, form)))
        table = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return table.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    made = arranged(text.cast("binary"), F.coalesce(key.cast("string"), F.lit("")))
    return made.cast("struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>")


@F.pandas_udf(T.BinaryType())
def _rebuilt(outputs: pd.Series, forms: pd.Series) -> pd.Series:
    return pd.Series([rebuild(output or b"", form or "plain") for output, form in zip(outputs, forms)], dtype=object)


def restored(output: Column, form: Column) -> Column:
    """The exact text that ``fill_in_middle`` made ``output`` from."""
    return _rebuilt(output.cast("binary"), form).cast("string")


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was rearranged, with digests of the result and of the text rebuilt from it."""
    docs = read(spark, folder, "documents").select("doc_id", fill_in_middle(F.col("text"), F.col("doc_id")).alias("made"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return docs.select(
        "doc_id", "made.n", "made.form", "made.prefix_chars", "made.middle_chars", digest(F.col("made.output")).alias("output_sha256"),
        digest(restored(F.col("made.output"), F.col("made.form"))).alias("restored_sha256"),
    )
