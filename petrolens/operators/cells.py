"""Operators over the cell form of a wide-column table.

The cell form is ``(row_key, family, qualifier, version, value)``: one row per
stored cell version.  A cell's current value is the value of its highest
version.  Because a (row_key, family, qualifier, version) never carries two
values, ``max(struct(version, value))`` picks it exactly, ignores repeated
copies, and aggregates partially on the map side, so a row key holding a large
share of all cells never lands whole in one task before combining.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petrolens.functions import bytes as B
from petrolens.functions.parsing import finite_decimal
from petrolens.operators.paging import running_totals

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "version", "value"]

#: Cell versions that one task sorts or groups, about; larger tables are dealt to more tasks.
SHARE = 3_000_000
#: Row keys that are sent to every task at most; more are joined by shuffle.
SENT = 500_000
#: Parts that a row key's cells are dealt into for such a join.
PARTS = 16


def _latest(cond: Column | None = None) -> Column:
    """Highest (version, value) among the rows of a group, optionally filtered."""
    s = F.struct(F.col("version"), F.col("value"))
    return F.max(s if cond is None else F.when(cond, s))


def _tasks(cells: DataFrame, rows: int | None) -> list[int]:
    """How many tasks ``rows`` rows need, for a repartition; nothing where Spark's own number will do."""
    needed = -(-(rows or 0) // SHARE)
    return [needed] if needed > int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []


def _newest_rows(batches):
    """Per batch: the newest version of each of its cells, column by column.

    Cells of one column look alike, so side by side they compress better in the shuffle.
    """
    import pyarrow as pa

    for batch in batches:
        table = pa.Table.from_batches([batch])
        newest_first = [(c, "descending") for c in table.column_names if c not in CELL_KEY]
        table = table.sort_by([("family", "ascending"), ("qualifier", "ascending"), *newest_first])
        places = table.append_column("at", pa.array(range(len(table)), pa.int64())).group_by(CELL_KEY, use_threads=False).aggregate([("at", "min")])
        yield from table.take(places["at_min"]).combine_chunks().to_batches()


def dealt_by_cell(cells: DataFrame, rows: int) -> DataFrame:
    """Cell versions dealt out by cell, of which there are about ``rows``; some outdated ones are left out.

    Only the newest version of each cell in a batch goes on.  So a task that reads
    a large file sorts and remembers nothing, and a cell with very many versions
    or copies still reaches the shuffle once per batch.
    """
    return cells.mapInArrow(_newest_rows, cells.schema).repartition(*_tasks(cells, rows), *CELL_KEY)


def current_cells(cells: DataFrame, rows: int | None = None) -> DataFrame:
    """Current version and value of every (row_key, family, qualifier).

    For a whole table, give its number of ``rows``: then no task's memory grows with the table.
    """
    if rows is not None:
        cells = dealt_by_cell(cells.select(*CELL_COLUMNS), rows)
    return (
        cells.groupBy(*CELL_KEY)
        .agg(_latest().alias("cur"))
        .select(*CELL_KEY, F.col("cur.version").alias("version"), F.col("cur.value").alias("value"))
    )


def pivot_current(cells: DataFrame, family: str, qualifiers: Iterable[str], names=None) -> DataFrame:
    """One row per row key with a cell among ``qualifiers`` of ``family``.

    Each qualifier becomes a column holding its current value (null when the
    row has no such cell).  The family and qualifier filter is pushed to the
    scan, and the pivot is one map-side-combined aggregation by row key.
    """
    qualifiers = list(qualifiers)
    names = list(names) if names is not None else qualifiers
    picked = cells.where((F.col("family") == family) & F.col("qualifier").isin(qualifiers))
    latest = [_latest(F.col("qualifier") == q).alias(f"_c{i}") for i, q in enumerate(qualifiers)]
    return picked.groupBy("row_key").agg(*latest).select(
        "row_key", *[F.col(f"_c{i}.value").alias(n) for i, n in enumerate(names)]
    )


def wide_project(cells: DataFrame, family: str, qualifiers: Iterable[str]) -> DataFrame:
    """Listed qualifiers of one family as columns; rows without any vanish."""
    return pivot_current(cells, family, qualifiers)


def row_key_lookup(cells: DataFrame, keys: DataFrame, rows: int | None = None) -> DataFrame:
    """Current cells of the requested row keys (a one-column ``row_key`` table).

    Repeated keys are removed before the semi join so each cell appears once;
    unknown keys find nothing.  Up to ``SENT`` keys go to every task, and only the
    cells found are shuffled.  For more keys, all cells are, each row key's in
    ``PARTS`` parts, so that one with very many cells is not left to one task;
    ``rows``, the number of cell versions, then tells how many tasks that takes.
    """
    wanted = keys.select("row_key").where(F.col("row_key").isNotNull()).distinct()
    if wanted.limit(SENT + 1).count() <= SENT:
        return current_cells(cells.join(F.broadcast(wanted), "row_key", "left_semi"))
    part = F.pmod(F.xxhash64("family", "qualifier", "version", F.spark_partition_id()), F.lit(PARTS)).cast("int")
    dealt = cells.withColumn("_part", part).repartition(*_tasks(cells, rows), "row_key", "_part")
    in_parts = wanted.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return current_cells(dealt.join(in_parts, ["row_key", "_part"], "left_semi"))


def value_filter(cells: DataFrame, family: str, qualifier: str,
                 predicate: Callable[[Column], Column], keep_missing: bool = True) -> DataFrame:
    """Row keys whose current value passes ``predicate``, and those that lack one if ``keep_missing``.

    Every distinct row key of the table is considered (any family); a null
    current value counts as absent and keeps the row, as the store does for
    rows without the tested column.  Output: ``row_key, value``.

    The pass over the whole table reads only the ``row_key`` column; the
    tested column is read with the family and qualifier filter pushed to the
    scan.  Both sides are aggregated by row key, so the outer join reuses
    their partitioning instead of shuffling again.
    """
    keys = cells.select("row_key").distinct()
    values = value_current(cells, family, qualifier)
    joined = keys.join(values, "row_key", "left")
    lacking = F.col("value").isNull()
    return joined.where(F.when(lacking, F.lit(keep_missing)).otherwise(predicate(F.col("value")))).select("row_key", "value")


@dataclass(frozen=True)
class Condition:
    """A condition on one column: ``test`` (None: only presence counts) and whether row keys lacking it pass."""

    qualifier: str
    test: Callable[[Column], Column] | None = None
    keep_missing: bool = False


def extract(cells: DataFrame, conditions: Sequence[Condition], columns: Sequence[str], family: str = "info") -> DataFrame:
    """``columns`` of the row keys that meet all ``conditions`` and have at least one of them.

    One pass over the family reads the columns of conditions and output alike;
    a null current value counts as lacking.
    """
    names = list(dict.fromkeys([*(c.qualifier for c in conditions), *columns]))
    rows = wide_project(cells, family, names)
    for c in conditions:
        value = F.col(c.qualifier)
        passes = F.lit(True) if c.test is None and not c.keep_missing else F.lit(False) if c.test is None else c.test(value)
        rows = rows.where(F.when(value.isNull(), F.lit(c.keep_missing)).otherwise(passes))
    return rows.where(F.coalesce(*columns).isNotNull()).select("row_key", *columns)


def compare_filter(cells: DataFrame, family: str, qualifier: str, op: str, constant: str) -> DataFrame:
    """Row keys whose current value compares to ``constant`` in UTF-8 byte order."""
    return value_filter(cells, family, qualifier, lambda v: B.compare_bytes(v, op, constant))


def regex_filter(cells: DataFrame, family: str, qualifier: str, pattern: str, match: bool = True) -> DataFrame:
    """Unanchored Java regex search in which ``.`` also matches a newline."""
    rx = "(?s)" + pattern
    return value_filter(cells, family, qualifier, (lambda v: v.rlike(rx)) if match else (lambda v: ~v.rlike(rx)))


def prefix_filter(cells: DataFrame, family: str, qualifier: str, op: str, prefix: str) -> DataFrame:
    """Row keys whose current value's leading bytes compare to ``prefix``."""
    return value_filter(cells, family, qualifier, lambda v: B.compare_prefix(v, op, prefix))


def substring_filter(cells: DataFrame, family: str, qualifier: str, text: str) -> DataFrame:
    """Row keys whose lower-cased current value contains the lower-cased ``text``."""
    needle = text.lower()
    return value_filter(cells, family, qualifier, lambda v: F.lower(v).contains(F.lit(needle)))


def bitmask_filter(cells: DataFrame, family: str, qualifier: str, op: str, mask: bytes) -> DataFrame:
    """Row keys whose current value's bytes combined with ``mask`` have a non-zero byte."""
    return value_filter(cells, family, qualifier, lambda v: B.bitmask_match(v, op, mask))


def _smallest_keys(n: int):
    """Per task: the ``n`` smallest distinct values of a one-column string batch stream."""
    def smallest(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        best = None
        for batch in batches:
            keys = pc.unique(batch.column(0))
            if best is not None:
                keys = pc.unique(pa.concat_arrays([best, keys]))
            best = pc.take(keys, pc.sort_indices(keys)[:n])
        if best is not None:
            yield pa.RecordBatch.from_arrays([best], names=["row_key"])
    return smallest


def keyset_page(cells: DataFrame, start_key: str, n: int) -> DataFrame:
    """Current cells of the ``n`` smallest row keys at or after ``start_key``.

    Each task keeps only its ``n`` smallest distinct keys (Arrow batches,
    byte order) before anything is shuffled, so a page moves at most
    ``n x tasks`` keys however large the table; the start bound is pushed to
    the scan, and the page keys (at most n rows) are broadcast to prune the
    cells before aggregation.
    """
    candidates = cells.where(F.col("row_key") >= F.lit(start_key)).select("row_key").mapInArrow(
        _smallest_keys(n), "row_key string")
    keys = candidates.distinct().orderBy("row_key").limit(n)
    ranked = keys.withColumn("page_rank", F.row_number().over(Window.orderBy("row_key")).cast("int"))
    page_cells = cells.where(F.col("row_key") >= F.lit(start_key)).join(
        F.broadcast(ranked.select("row_key")), "row_key", "left_semi")
    return current_cells(page_cells).join(F.broadcast(ranked), "row_key").select(
        "page_rank", *CELL_COLUMNS)


def stamp_puts(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Give each put a version above every stored version.

    ``puts`` has ``row_key, family, qualifier, value``.  The stamp is the
    table's maximum version plus one, from one global aggregate.
    """
    top = cells.agg(F.coalesce(F.max("version"), F.lit(0)).alias("_top"))
    return puts.crossJoin(F.broadcast(top)).select(
        "row_key", "family", "qualifier", (F.col("_top") + 1).alias("version"), "value")


def put_cells(cells: DataFrame, stamped_puts: DataFrame) -> DataFrame:
    """Current view after adding the stamped puts as new cell versions."""
    return current_cells(cells.select(*CELL_COLUMNS).unionByName(stamped_puts.select(*CELL_COLUMNS)))


def delete_wide_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Every stored cell except those of the listed row keys."""
    return cells.join(keys.select("row_key").distinct(), "row_key", "left_anti").select(*CELL_COLUMNS)


def drop_family(cells: DataFrame, family: str) -> DataFrame:
    """Every stored cell outside ``family``; row keys with nothing else vanish."""
    return cells.where(F.col("family") != F.lit(family))


def field_code(row_key: Column) -> Column:
    """Field code in a row key: the text between its first and second ``|`` (null with fewer than two)."""
    parts = F.split(row_key, r"\|")
    return F.when(F.size(parts) > 2, parts[1])


#: What a deletion can name.  Columns it leaves null match every cell.
DELETION_SCOPE = ["row_key", "family", "qualifier", "field_code"]
DELETION_SCHEMA = "row_key string, family string, qualifier string, field_code string, until long"


def without_deleted(cells: DataFrame, deletions: DataFrame) -> DataFrame:
    """Cell versions that no deletion hides.

    A deletion hides every version up to ``until`` of the cells it names, also
    those that arrive after it; later versions show.  Deletions that name cells by
    the same columns are joined together, at the latest ``until`` for each.
    """
    given = F.array_compact(F.array(*(F.when(F.col(c).isNotNull(), c) for c in DELETION_SCOPE)))
    named = deletions.select(given.alias("scope"), "*")
    scopes = sorted(tuple(r["scope"]) for r in named.select("scope").distinct().collect())  # at most one per set of columns
    rows = cells.withColumn("field_code", field_code(F.col("row_key")))
    for scope in scopes:
        until = named.where(F.col("scope") == F.array(*map(F.lit, scope)).cast("array<string>")).groupBy(*scope).agg(F.max("until").alias("_until"))
        rows = (rows.join(until, list(scope), "left") if scope else rows.crossJoin(until)).where("_until is null or version > _until").drop("_until")
    return rows.select(*cells.columns)


def key_ranges(cells: DataFrame, n: int) -> DataFrame:
    """About ``n`` key ranges of even size, at most ``2n``.

    ``cells`` are current cells.  With T cells to a range on average, a range
    takes the row keys whose cells begin within one stretch of T, so it holds
    less than 2T.  A row key with T cells or more has a range of its own.
    """
    sizes = running_totals(cells.groupBy("row_key").agg(F.count("*").alias("cells")), "row_key", "cells")
    total = sizes.agg(F.coalesce(F.sum("cells"), F.lit(1))).first()[0]
    large = F.col("cells") * n >= total
    cut = sizes.select("row_key", "cells", F.floor(F.col("before") * n / F.lit(total)).alias("_stretch"), large.alias("_large"))
    ranges = cut.groupBy("_stretch", "_large").agg(
        F.min("row_key").alias("first_key"), F.max("row_key").alias("last_key"), F.count("*").alias("row_keys"), F.sum("cells").alias("cells"))
    numbered = ranges.withColumn("range_no", F.row_number().over(Window.orderBy("first_key")) - 1)  # at most 2n rows
    return numbered.select("range_no", "first_key", "last_key", "row_keys", "cells")


def _distinct_rows(batches):
    """Per batch: its rows without copies."""
    import pyarrow as pa

    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate([]).combine_chunks().to_batches()


def compact_cells(cells: DataFrame, max_versions: int = 3, within: str | None = None, rows: int | None = None) -> DataFrame:
    """At most ``max_versions`` newest distinct versions per cell, copies once.

    Copies are dropped within each batch that a task reads, so even a cell
    version repeated across a third of the table reaches the shuffle once per
    batch.  Rows are then dealt by cell, once: the copies left and the rank that
    keeps the newest versions both need the rows of a cell together.

    With ``within``, a column that is the same for all versions of a cell, rows
    come out with it, and sorted by it and then by cell.  ``rows``, the number of
    cell versions, tells how many tasks it takes.
    """
    extra = [] if within is None else [within]
    read, key = cells.select(*extra, *CELL_COLUMNS), [*extra, *CELL_KEY]
    fewer, tasks = read.mapInArrow(_distinct_rows, read.schema), _tasks(cells, rows)
    dealt = fewer.repartitionByRange(*tasks, *key) if extra else fewer.repartition(*tasks, *key)
    # Grouped by age, rows are in the order in which they are ranked, so they are sorted once.
    age = F.coalesce(F.bitwise_not("version"), F.lit((1 << 63) - 1)).alias("_age")
    distinct = dealt.groupBy(*key, age).agg(F.first("version").alias("version"), F.first("value").alias("value"))
    w = Window.partitionBy(*key).orderBy("_age")
    ranked = distinct.withColumn("_r", F.row_number().over(w))
    return ranked.where(F.col("_r") <= max_versions).select(*extra, *CELL_COLUMNS)


def distinct_values(cells: DataFrame, family: str, qualifier: str, name: str = "value") -> DataFrame:
    """Sorted distinct non-null current values of one column."""
    cur = value_current(cells, family, qualifier)
    return cur.where(F.col("value").isNotNull()).select(F.col("value").alias(name)).distinct().orderBy(name)


def value_current(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """``row_key, value``: current value of one column for row keys that have it."""
    picked = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return picked.groupBy("row_key").agg(_latest().alias("cur")).select("row_key", F.col("cur.value").alias("value"))


def row_count(cells: DataFrame, family: str = "info") -> DataFrame:
    """Number of distinct row keys with at least one cell in the family."""
    return cells.where(F.col("family") == family).agg(F.count_distinct("row_key").alias("rows"))


READING_QUALIFIER = r"^([A-Z]+)_([0-9]{10})\z"


def log_readings(cells: DataFrame, family: str = "log") -> DataFrame:
    """Typed hourly readings from ``METRIC_yyyymmddhh`` cells at their current version."""
    q = F.col("qualifier")
    picked = cells.where((F.col("family") == family) & q.rlike(READING_QUALIFIER))
    cur = picked.groupBy("row_key", "qualifier").agg(_latest().alias("cur"))
    digits = F.regexp_extract(q, READING_QUALIFIER, 2)
    hour = F.try_make_timestamp_ntz(
        F.substring(digits, 1, 4).cast("int"), F.substring(digits, 5, 2).cast("int"),
        F.substring(digits, 7, 2).cast("int"), F.substring(digits, 9, 2).cast("int"),
        F.lit(0), F.lit(0),
    )
    return cur.select(
        "row_key",
        F.regexp_extract(q, READING_QUALIFIER, 1).alias("metric"),
        hour.alias("reading_hour"),
        finite_decimal(F.col("cur.value")).alias("value"),
        F.col("cur.version").alias("version"),
    ).where(F.col("reading_hour").isNotNull())


def daily_reading_summary(readings: DataFrame) -> DataFrame:
    """Per (row_key, metric, day): all readings, valid ones, mean, min and max."""
    return readings.groupBy("row_key", "metric", F.to_date("reading_hour").alias("day")).agg(
        F.count("*").alias("readings"),
        F.count("value").alias("valid"),
        F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def reading_coverage(readings: DataFrame, hours_per_day: int = 24) -> DataFrame:
    """Per (row_key, metric, day): hours with a reading, hours with a valid
    value, and the share of the day's hours covered by valid readings."""
    daily = readings.groupBy("row_key", "metric", F.to_date("reading_hour").alias("day")).agg(
        F.count_distinct("reading_hour").alias("hours"),
        F.count_distinct(F.when(F.col("value").isNotNull(), F.col("reading_hour"))).alias("valid_hours"),
    )
    return daily.withColumn("coverage", F.col("valid_hours") / F.lit(float(hours_per_day)))
