"""Changes to a keyed table: inserts, whole-row updates, patches, deletes.

Parquet tables cannot be updated in place, so every change is a join and a
projection that yields the table's next version; ``sources.storage`` then
publishes it atomically.  Change batches are reduced to one winning change
per key with ``max(struct(...))``, which combines on the map side, so a key
edited many times never gathers all its edits in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(changes: DataFrame, key: str, order=("edited_at", "edit_id"), columns=()) -> DataFrame:
    """One row per non-null ``key``: the change with the greatest ``order``."""
    cols = list(order) + [c for c in columns if c not in order and c != key]
    win = F.max(F.struct(*[F.col(c) for c in cols])).alias("_w")
    return changes.where(F.col(key).isNotNull()).groupBy(key).agg(win).select(key, *[F.col(f"_w.{c}").alias(c) for c in cols])


def _overlay(table: DataFrame, changes: DataFrame, key: str, change_key: str, columns,
             value: callable) -> DataFrame:
    c = changes.select(F.col(change_key).alias("_ck"), F.lit(True).alias("_hit"),
                       *[F.col(x).alias(f"_n_{x}") for x in columns])
    joined = table.join(c, table[key] == c["_ck"], "left")
    out = []
    for f in table.columns:
        if f in columns:
            out.append(F.when(F.col("_hit"), value(F.col(f"_n_{f}"), table[f])).otherwise(table[f]).alias(f))
        else:
            out.append(table[f])
    return joined.select(*out)


def update_rows(table: DataFrame, updates: DataFrame, key: str, update_key: str, columns) -> DataFrame:
    """Replace ``columns`` of rows whose key has an update, nulls included."""
    return _overlay(table, updates, key, update_key, list(columns), lambda new, old: new)


def patch_rows(table: DataFrame, patch: DataFrame, key: str, patch_key: str, columns,
               copy_nulls: bool = False) -> DataFrame:
    """Overlay patch values; a null patch value keeps the old one unless ``copy_nulls``."""
    if copy_nulls:
        return update_rows(table, patch, key, patch_key, columns)
    return _overlay(table, patch, key, patch_key, list(columns), lambda new, old: F.coalesce(new, old))


def delete_rows(table: DataFrame, keys: DataFrame, key: str, delete_key: str) -> DataFrame:
    """Rows whose key is not among ``keys``; null and unknown keys remove nothing."""
    k = keys.select(F.col(delete_key).alias("_dk")).where(F.col("_dk").isNotNull())
    return table.join(k, table[key] == k["_dk"], "left_anti")


def with_new_ids(table: DataFrame, new_rows: DataFrame, key: str, seq: str, reserved: DataFrame | None = None) -> DataFrame:
    """``new_rows`` in the columns of ``table``, with ids above every existing one.

    A new row's id is ``top + 1 + (seq - min(seq))`` for a column ``seq``
    that is distinct among the new rows (such as an edit id), where ``top``
    is the largest existing id or, if larger, the largest id in the one-column
    table ``reserved`` (ids that changes refer to, which a new row must not
    take).  No window, no single-task numbering, and the same input always
    gives the same ids.
    """
    top = table.agg(F.max(key).alias("_top"))
    if reserved is not None:
        top = top.crossJoin(reserved.agg(F.max(reserved.columns[0]).alias("_res"))).select(
            F.greatest("_top", "_res").alias("_top"))
    bounds = top.select(F.coalesce("_top", F.lit(0)).alias("_top")).crossJoin(
        new_rows.agg(F.min(seq).alias("_lo")))
    ids = new_rows.crossJoin(F.broadcast(bounds)).withColumn(
        key, (F.col("_top") + 1 + (F.col(seq) - F.col("_lo"))).cast(dict(table.dtypes)[key]))
    return ids.select(*table.columns)


def append_with_new_ids(table: DataFrame, new_rows: DataFrame, key: str, seq: str,
                        reserved: DataFrame | None = None) -> DataFrame:
    """``table`` and, with ids of their own, ``new_rows``."""
    return table.unionByName(with_new_ids(table, new_rows, key, seq, reserved))


def delete_where(table: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Bulk delete by predicate; returns (remaining rows, one-row count of removed rows).

    A row on which the predicate is null stays.
    """
    hit = F.coalesce(predicate, F.lit(False))
    return table.where(~hit), table.agg(F.count_if(hit).alias("removed"))


def change_where(table: DataFrame, predicate: Column, assignments: dict) -> tuple[DataFrame, DataFrame]:
    """Bulk update by predicate; returns (new table, one-row count of changed rows).

    A null predicate leaves the row unchanged.  A row counts as changed when
    some assigned column takes a different value.
    """
    hit = F.coalesce(predicate, F.lit(False))
    new_cols = []
    differs = F.lit(False)
    for f in table.columns:
        if f in assignments:
            v = assignments[f]
            v = v if isinstance(v, Column) else F.lit(v)
            new_cols.append(F.when(hit, v.cast(dict(table.dtypes)[f])).otherwise(F.col(f)).alias(f))
            differs = differs | ~F.col(f).eqNullSafe(v)
        else:
            new_cols.append(F.col(f))
    changed = table.agg(F.count_if(hit & differs).alias("changed"))
    return table.select(*new_cols), changed
