"""The wide-column cell table as a store that remembers puts and deletes.

Nothing is overwritten: a put adds a cell version above all others, and a delete
adds a deletion, which hides the versions up to a time.  Every read applies the
deletions.  Compaction writes what still shows into sorted key ranges of even
size, so that lookups and pages open only the files that can hold their keys.
Deletions stay, since old copies of a hidden cell may still arrive.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolens.operators import cells as C
from petrolens.sources.keyed_table import KeyedTable


class CellStore:
    """Cells and deletions below a folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.cells = KeyedTable(spark, posixpath.join(path, "cells"), "row_key")
        self.deletions = KeyedTable(spark, posixpath.join(path, "deletions"), "row_key")

    def begin(self, export: DataFrame) -> CellStore:
        """Start from the files of an export, unless there are cells already."""
        if self.cells.latest() is None:
            self.cells.adopt(export.select(*C.CELL_COLUMNS))
        return self

    # Reading

    def deleted(self) -> DataFrame:
        """All deletions."""
        return self.spark.createDataFrame([], C.DELETION_SCHEMA) if self.deletions.latest() is None else self.deletions.read()

    def versions(self) -> DataFrame:
        """Every stored cell version that shows."""
        return C.without_deleted(self.cells.read(), self.deleted())

    def current(self, cells: DataFrame | None = None) -> DataFrame:
        """The current view, of all cells or of ``cells``.

        If a cell's highest version is hidden, so are all below it; so deletions
        are applied to one version of each cell.
        """
        current = C.current_cells(self.cells.read(), self._rows()) if cells is None else C.current_cells(cells)
        return C.without_deleted(current, self.deleted())

    def _rows(self) -> int:
        """How many cell versions are stored, hidden ones and copies included."""
        return sum(f.rows for f in self.cells.files())

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Current cells of the row keys in ``keys``, from the files that can hold them."""
        wanted = keys.select("row_key")
        cells = self.cells.read(files=self.cells.files_of(wanted))
        return self.current(cells.join(wanted.where("row_key is not null").distinct(), "row_key", "left_semi"))

    def page(self, start_key: str, n: int) -> DataFrame:
        """Current cells of the next ``n`` row keys from ``start_key``, from as few files as hold them."""
        wanted = n
        while True:
            last = self._reach(start_key, wanted)
            page = C.keyset_page(self.current(self.cells.between(start_key, last)), start_key, n)
            if last is None or page.select("row_key").distinct().count() >= n:
                return page
            wanted *= 2

    def _reach(self, start_key: str, wanted: int) -> str | None:
        """A key by which the files from ``start_key`` should have ``wanted`` row keys; None for the end of the table."""
        whole = sorted((f for f in self.cells.files(low=start_key) if f.low >= start_key), key=lambda f: f.high)
        for file in whole:
            wanted -= file.keys
            if wanted <= 0:
                return file.high
        return None

    # Changing

    def _last(self) -> int:
        """The highest version that is stored or deleted."""
        versions = self.cells.read().agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
        return max(versions, self.deleted().agg(F.coalesce(F.max("until"), F.lit(0))).first()[0])

    def put(self, puts: DataFrame) -> None:
        """Give cells (row_key, family, qualifier, value) new values, above every stored version and deletion."""
        stamped = puts.withColumn("version", F.lit(self._last() + 1).cast("long"))
        self.cells.change(None, added=lambda _: stamped)

    def delete(self, names: DataFrame, note: dict | None = None) -> None:
        """Hide what ``names`` names: any of ``DELETION_SCOPE``, up to now or to the column ``until``.

        Columns that are missing or null match every cell; rows that name nothing
        are ignored.  A deletion with a ``note`` that an earlier one has is done already.
        """
        if note is not None and self.deletions.find(note) is not None:
            return
        scope = [F.col(c) if c in names.columns else F.lit(None).cast("string").alias(c) for c in C.DELETION_SCOPE]
        until = F.col("until") if "until" in names.columns else F.lit(self._last()).cast("long").alias("until")
        rows = names.select(*scope, until).where(F.coalesce(*C.DELETION_SCOPE).isNotNull()).distinct()
        if self.deletions.latest() is None:
            self.deletions.write(rows, note)
        else:
            self.deletions.change(None, added=lambda _: rows, note=note)

    def compact(self, ranges: int, max_versions: int = 3, note: dict | None = None) -> DataFrame:
        """Drop hidden and old versions for good and lay the others out in key ranges, which are returned.

        A compaction with a ``note`` that an earlier one has writes nothing.
        """
        base, rows = self.cells.latest(), self._rows()
        named = self.cells.read().select(*C.CELL_KEY, "version")  # sizes don't need the values
        # The largest struct is found in sorted rows, which takes half the memory of a hash map of all cells.
        newest = C.dealt_by_cell(named, rows).groupBy(*C.CELL_KEY).agg(F.max(F.struct("version"))["version"].alias("version"))
        found = C.key_ranges(C.without_deleted(newest, self.deleted()), ranges)
        if note is not None and self.cells.find(note) is not None:
            return found
        ends = F.broadcast(found.select("range_no", "first_key", "last_key"))
        placed = self.versions().join(ends, F.col("row_key").between(F.col("first_key"), F.col("last_key")))
        self.cells.write(C.compact_cells(placed, max_versions, "range_no", rows), note, base, apart="range_no")
        return found
