"""Parquet tables that change file by file.

A version of a table is a list of files with the range of keys in each, kept in
one small commit file.  A change writes anew only the files that hold rows it
touches; the new version lists these and, unchanged, all others.  So earlier
versions stay readable at no cost, and readers of some keys open only the files
whose range fits.

Each version names the one it was made from.  Of two writers that start from the
same version, the second finds its number taken: it repeats its change on the
new version, or fails if it insisted on the old one.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from dataclasses import asdict, dataclass
from urllib.parse import unquote

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrolens.sources.storage import list_names, read_text_file, remove_own, write_text_file

#: Column that tells, while a change looks for its rows, which file a row is in.
FILE = "_file"
#: Rows whose keys one task counts, at most about; larger tables are dealt to more tasks.
COUNTED = 3_000_000


class StaleBase(RuntimeError):
    """Another change was committed since the version that this one was made from."""


@dataclass(frozen=True)
class KeyFile:
    """A data file, its smallest and largest key (None: only null keys), and how many keys and rows it has."""

    path: str
    low: int | str | None
    high: int | str | None
    keys: int
    rows: int


def input_state(*tables: DataFrame) -> str:
    """Text that changes whenever the files that ``tables`` are read from do."""
    seen = []
    for table in tables:
        files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        seen.append(sorted(f"{r[0]} {r[1]} {r[2]}" for r in files.collect()))
    return str(uuid.uuid5(uuid.NAMESPACE_URL, json.dumps(seen)))


def _counts(batches):
    """Per batch: its distinct rows, and how often each occurs."""
    import pyarrow as pa

    for batch in batches:
        counted = pa.Table.from_batches([batch]).group_by(["path", "key"], use_threads=False).aggregate([([], "count_all")])
        yield from counted.rename_columns(["path", "key", "rows"]).combine_chunks().to_batches()


class KeyedTable:
    """Versions of a table whose rows are found by the column ``key`` (whole numbers or text)."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key

    # Versions

    def versions(self) -> list[int]:
        return sorted(int(n) for n in list_names(self.spark, posixpath.join(self.path, "_commits")) if n.isdigit())

    def latest(self) -> int | None:
        return max(self.versions(), default=None)

    def commit_of(self, version: int) -> dict:
        """What was committed: ``base``, ``note``, ``schema`` and ``files``."""
        return json.loads(read_text_file(self.spark, posixpath.join(self.path, "_commits", str(version))))

    def find(self, note: dict) -> int | None:
        """Newest version with this note, so that a rerun can tell what is done already."""
        return next((v for v in reversed(self.versions()) if self.commit_of(v)["note"] == note), None)

    def _commit(self, base: int | None, files: list[KeyFile], schema: T.StructType, note: dict | None) -> int:
        version = 0 if base is None else base + 1
        text = json.dumps({"base": base, "note": note, "schema": schema.json(), "files": [asdict(f) for f in files]})
        try:
            write_text_file(self.spark, posixpath.join(self.path, "_commits", str(version)), text)
        except Exception:
            if version in self.versions():
                raise StaleBase(f"version {version} of {self.path} exists already") from None
            raise
        return version

    # Reading

    def files(self, version: int | None = None, low=None, high=None) -> list[KeyFile]:
        """Files of a version (default: the latest), of these only such as can hold keys from ``low`` to ``high``."""
        version = self.latest() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no committed version in {self.path}")
        files = [KeyFile(**f) for f in self.commit_of(version)["files"]]
        if low is None and high is None:
            return files
        return [f for f in files if f.low is not None and (low is None or f.high >= low) and (high is None or f.low <= high)]

    def read(self, version: int | None = None, files: list[KeyFile] | None = None) -> DataFrame:
        """Rows of a version (default: the latest), or only those in ``files``."""
        version = self.latest() if version is None else version
        files = self.files(version) if files is None else files
        schema = T.StructType.fromJson(json.loads(self.commit_of(version)["schema"]))
        return self._open([f.path for f in files], schema)

    def _open(self, paths: list[str], schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def between(self, low=None, high=None, version: int | None = None) -> DataFrame:
        """Rows with keys from ``low`` to ``high``, read from the files that can hold them."""
        rows = self.read(version, self.files(version, low, high))
        within = [F.col(self.key) >= F.lit(low)] * (low is not None) + [F.col(self.key) <= F.lit(high)] * (high is not None)
        for condition in within:
            rows = rows.where(condition)
        return rows

    def files_of(self, keys: DataFrame, version: int | None = None) -> list[KeyFile]:
        """Files that can hold any of ``keys`` (one column, however many rows).

        The ends of all files' ranges cut the keys into stretches.  Every key is
        placed in its stretch; only the stretches that occur reach the driver.
        """
        files = [f for f in self.files(version) if f.low is not None]
        ends = np.array(sorted({f.low for f in files} | {f.high for f in files}), object)

        @F.pandas_udf("long")
        def stretch(key: pd.Series) -> pd.Series:  # on an end: odd; before it: even
            place = np.searchsorted(ends, key.to_numpy(object))
            return pd.Series(2 * place + (np.append(ends, None)[place] == key.to_numpy(object)))

        wanted = keys.toDF("key").where("key is not null")
        held = sorted(r[0] for r in wanted.select(stretch("key")).distinct().toLocalIterator())
        place = {end: 2 * i + 1 for i, end in enumerate(ends)}
        return [f for f in files if bisect_left(held, place[f.low]) < bisect_right(held, place[f.high])]

    # Writing

    def _held(self, rows: DataFrame) -> DataFrame:
        """What each file that ``rows`` were read from holds.

        Each task counts the rows per key within one batch at a time, so it remembers
        no keys, however large the file.  The smallest and largest text need sorted
        rows, and by then there is one row per file and key.
        """
        found = rows.select(F.input_file_name().alias("path"), F.col(self.key).alias("key"))
        parts = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // COUNTED))
        counted = found.mapInArrow(_counts, T.StructType([*found.schema, T.StructField("rows", T.LongType())])).repartition(parts, "path", "key")
        keys = counted.groupBy("path", "key").agg(F.sum("rows").alias("rows"))
        return keys.groupBy("path").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.count("key").alias("keys"), F.sum("rows").alias("rows"))

    def _described(self, rows: DataFrame) -> list[KeyFile]:
        """The files that ``rows`` were read from."""
        held = self._held(rows)
        return sorted((KeyFile(**(r.asDict() | {"path": unquote(r["path"])})) for r in held.toLocalIterator()), key=lambda f: (f.low is None, f.low, f.path))

    def _written(self, folder: str, rows: DataFrame) -> list[KeyFile]:
        rows.write.parquet(folder)
        return self._described(self.spark.read.schema(rows.schema).parquet(folder))

    def adopt(self, rows: DataFrame, note: dict | None = None) -> int:
        """Next version: the files that ``rows`` are read from, where they lie."""
        return self._commit(self.latest(), self._described(rows), rows.schema, note)

    def write(self, rows: DataFrame, note: dict | None = None, base: int | None = None, apart: str | None = None) -> int:
        """Next version: ``rows`` instead of all before, in files as ``rows`` are partitioned.

        Rows that differ in the column ``apart``, which isn't stored, never share a file.
        """
        base, folder = self.latest() if base is None else base, self._new_folder()
        if apart is None:
            return self._commit(base, self._written(folder, rows), rows.schema, note)
        rows.write.partitionBy(apart).parquet(folder)
        schema = rows.drop(apart).schema
        return self._commit(base, self._described(self.spark.read.schema(schema).parquet(folder)), schema, note)

    def _new_folder(self) -> str:
        return posixpath.join(self.path, "data", uuid.uuid4().hex)

    def change(self, hit: Callable[[DataFrame], DataFrame] | None, new: Callable[[DataFrame], DataFrame] | None = None,
               added: Callable[[DataFrame], DataFrame] | None = None, note: dict | None = None, base: int | None = None) -> int:
        """Next version: files with rows that ``hit`` keeps are written anew as ``new`` makes their rows.

        ``added`` makes rows to append from the table as it was.  A change that
        finds its base outdated starts again from the latest version; with
        ``base`` given, it raises ``StaleBase``.
        """
        while True:
            start = self.latest() if base is None else base
            files, table, folder = self.files(start), self.read(start), self._new_folder()
            found = hit(table.withColumn(FILE, F.input_file_name())).select(FILE).distinct().toLocalIterator() if hit else []
            touched = {unquote(r[FILE]) for r in found}
            after = [f for f in files if f.path not in touched]
            if touched:
                rows = new(self._open(sorted(touched), table.schema)).select(*table.columns)
                after += self._written(posixpath.join(folder, "changed"), rows.repartitionByRange(len(touched), self.key).sortWithinPartitions(self.key))
            if added:
                after += self._written(posixpath.join(folder, "added"), added(table).select(*table.columns).repartitionByRange(self.key))
            try:
                return self._commit(start, after, table.schema, note)
            except StaleBase:
                remove_own(self.spark, folder)
                if base is not None:
                    raise

    def restore(self, version: int, note: dict | None = None) -> int:
        """Next version: the files of an earlier one."""
        commit = self.commit_of(version)
        return self._commit(self.latest(), [KeyFile(**f) for f in commit["files"]], T.StructType.fromJson(json.loads(commit["schema"])), note)
