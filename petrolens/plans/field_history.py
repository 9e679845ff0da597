"""What became of every oil field and of every edit over all edit batches."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolens.operators.changes import latest_per_key
from petrolens.plans.fields import EDITABLE, batch_checksums
from petrolens.sources.keyed_table import KeyedTable, input_state
from petrolens.sources.storage import job_dir
from petrolens.sources.tables import read_table

HISTORY_COLUMNS = ["id", "added_by", "from_batch", "to_batch", "field_code", *EDITABLE]


def with_batch(history: DataFrame, edits: DataFrame, batch: int) -> DataFrame:
    """``history`` after a batch, without its new fields.

    The batch's latest edit of a field ends the state that holds and, unless it
    deletes the field, begins another.  An edit that changes nothing does neither.
    """
    latest = latest_per_key(edits.where(F.col("batch_no") == batch), "oil_field_id", columns=["action", *EDITABLE])
    edit = latest.select(F.col("oil_field_id").alias("_id"), F.struct("action", *EDITABLE).alias("_edit"))
    rows = history.join(edit, (F.col("id") == F.col("_id")) & F.col("to_batch").isNull(), "left")
    value = {c: F.coalesce(f"_edit.{c}", c) for c in EDITABLE}
    deleted = F.col("_edit.action") == "delete"
    differs = F.array_contains(F.array(*(~F.col(c).eqNullSafe(value[c]) for c in EDITABLE)), True)
    ends = F.coalesce(deleted | differs, F.lit(False))
    state = lambda **new: F.struct(*(new.get(c, F.col(c)).alias(c) for c in HISTORY_COLUMNS))
    ended = state(to_batch=F.lit(batch))
    begun = state(from_batch=F.lit(batch), **value)
    states = F.when(~ends, F.array(state())).when(deleted, F.array(ended)).otherwise(F.array(ended, begun))
    return rows.select(F.inline(states))


def added_in(edits: DataFrame, batch: int) -> DataFrame:
    """First states of the fields that a batch adds."""
    new = edits.where((F.col("batch_no") == batch) & (F.col("action") == "upsert") & F.col("oil_field_id").isNull())
    none = F.lit(None)
    return new.select(none.cast("long").alias("id"), F.col("edit_id").alias("added_by"), F.lit(batch).alias("from_batch"), none.cast("int").alias("to_batch"), "field_code", *EDITABLE)


def field_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of every field, with the batches that began and ended it.

    Each batch makes a version of the history from the one before and writes only
    the files with fields that it changes.  Versions record the edits they cover:
    a rerun adds none, and a late edit brings the history back to the version
    before its batch and on from there.
    """
    fields, edits = read_table(spark, data_dir, "oil_fields"), read_table(spark, data_dir, "field_edits").distinct()
    table = KeyedTable(spark, posixpath.join(job_dir(spark, "field_history", data_dir), "history"), "id")
    batches = batch_checksums(edits)
    note = {"fields": input_state(fields), "batches": {}}
    none = F.lit(None)
    first = fields.select("id", none.cast("long").alias("added_by"), none.cast("int").alias("from_batch"), none.cast("int").alias("to_batch"), "field_code", *EDITABLE)
    notes = [note]
    for batch in sorted(batches, key=int):
        notes.append(note | {"batches": notes[-1]["batches"] | {batch: batches[batch]}})
    kept = next(((i, v) for i in reversed(range(len(notes))) if (v := table.find(notes[i])) is not None), None)
    if kept is None:
        kept = (0, table.write(first.repartitionByRange("id").sortWithinPartitions("id"), notes[0]))
    elif kept[0] < len(notes) - 1 and kept[1] != table.latest():
        kept = (kept[0], table.restore(kept[1], notes[kept[0]]))
    done, version = kept
    for covered, batch in zip(notes[done + 1 :], sorted(map(int, batches))[done:]):
        named = edits.where((F.col("batch_no") == batch) & F.col("oil_field_id").isNotNull()).select(F.col("oil_field_id").alias("_key"))
        version = table.change(
            lambda rows: rows.where("to_batch is null").join(named, F.col("id") == F.col("_key"), "left_semi"),
            lambda rows: with_batch(rows, edits, batch), lambda rows: added_in(edits, batch), note=covered)
    return table.read(version)


def lost_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits that never reached the field table, with the reason and the edit that won.

    Of a field's edits in one batch only the latest counts; the others are
    overtaken.  One that counts is lost too if there is no such field, or not
    any more because an earlier batch deleted it.
    """
    edits = read_table(spark, data_dir, "field_edits").distinct().where(F.col("oil_field_id").isNotNull())
    winners = edits.groupBy("oil_field_id", "batch_no").agg(F.max(F.struct("edited_at", "edit_id", "action")).alias("won"))
    deleted = winners.where("won.action = 'delete'").groupBy(F.col("oil_field_id").alias("_gone")).agg(F.min("batch_no").alias("gone_in"))
    ids = read_table(spark, data_dir, "oil_fields").select(F.col("id").alias("_id")).distinct()
    told = (
        edits.join(winners, ["oil_field_id", "batch_no"])
        .join(ids, F.col("oil_field_id") == F.col("_id"), "left").join(deleted, F.col("oil_field_id") == F.col("_gone"), "left")
    )
    overtaken = F.col("edit_id") != F.col("won.edit_id")
    no_field = F.col("_id").isNull() | F.coalesce(F.col("gone_in") < F.col("batch_no"), F.lit(False))
    return told.where(overtaken | no_field).select(
        "edit_id", "batch_no", "oil_field_id", "action", "edited_by", "edited_at",
        F.when(overtaken, "overtaken").otherwise("no field").alias("reason"), F.when(overtaken, F.col("won.edit_id")).alias("won_by"),
    )


LOST_EDITS_SQL = """
WITH e AS (SELECT DISTINCT * FROM field_edits WHERE oil_field_id IS NOT NULL),
r AS (SELECT *, first_value(edit_id) OVER (PARTITION BY batch_no, oil_field_id ORDER BY edited_at DESC, edit_id DESC) AS winner FROM e),
gone AS (SELECT oil_field_id, min(batch_no) AS b FROM r WHERE edit_id = winner AND action = 'delete' GROUP BY oil_field_id)
SELECT r.edit_id, r.batch_no, r.oil_field_id, r.action, r.edited_by, r.edited_at,
       CASE WHEN r.edit_id <> r.winner THEN 'overtaken' ELSE 'no field' END AS reason,
       CASE WHEN r.edit_id <> r.winner THEN r.winner END AS won_by
FROM r LEFT JOIN gone g USING (oil_field_id)
WHERE r.edit_id <> r.winner OR r.oil_field_id NOT IN (SELECT id FROM oil_fields WHERE id IS NOT NULL) OR g.b < r.batch_no
"""

# States are runs of equal values over the versions that batches 0 (none) to 5 make.
_VALUES = ["field_code", *EDITABLE]


def _history_sql(batches) -> str:
    values = ", ".join(_VALUES)
    steps = [f"v0 AS (SELECT id, CAST(NULL AS BIGINT) AS added_by, {values} FROM oil_fields)"]
    for b in batches:
        overlay = ", ".join(["v.field_code", *(f"coalesce(w.{c}, v.{c}) AS {c}" for c in EDITABLE)])
        steps += [
            f"""w{b} AS (SELECT * FROM (SELECT DISTINCT * FROM field_edits WHERE batch_no = {b} AND oil_field_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY oil_field_id ORDER BY edited_at DESC, edit_id DESC) = 1)""",
            f"""v{b} AS (SELECT v.id, v.added_by, {overlay} FROM v{b - 1} v LEFT JOIN w{b} w ON w.oil_field_id = v.id WHERE w.action IS DISTINCT FROM 'delete'
  UNION ALL SELECT DISTINCT NULL, edit_id, {values} FROM field_edits WHERE batch_no = {b} AND action = 'upsert' AND oil_field_id IS NULL)""",
        ]
    union = " UNION ALL ".join(f"SELECT {b} AS b, * FROM v{b}" for b in [0, *batches])
    return f"""WITH {", ".join(steps)}, every AS ({union}),
runs AS (SELECT *, b - row_number() OVER (PARTITION BY id, added_by, {values} ORDER BY b) AS run FROM every)
SELECT id, added_by, CAST(nullif(min(b), 0) AS INTEGER) AS from_batch, CAST(CASE WHEN max(b) < {batches[-1]} THEN max(b) + 1 END AS INTEGER) AS to_batch, {values}
FROM runs GROUP BY id, added_by, run, {values}"""


# Every field's states over edit batches 1 to 5.
FIELD_HISTORY_SQL = _history_sql([1, 2, 3, 4, 5])
