"""Jobs over the oil field table and its edit batches.

Edits arrive in numbered batches.  Within a batch, for each field id only the
latest edit (by ``edited_at``, then ``edit_id``) counts; exact repeated edit
rows count once.

Changes apply to a ``KeyedTable`` of fields: each makes its next version and
writes only the files that it touches, so changes build on each other.  The jobs
over a data folder start such a table from the folder's own files.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolens.operators import changes, places, relations, search
from petrolens.operators.paging import page, page_summary as _page_summary
from petrolens.sources.keyed_table import KeyedTable, input_state
from petrolens.sources.schemas import OIL_FIELD_COLUMNS
from petrolens.sources.storage import VersionedTable, job_dir, write_text_file
from petrolens.sources.tables import read_table

# Columns an edit can set on a field.
EDITABLE = ["name", "province_id", "company_id", "longitude", "latitude", "status"]
REPLACEABLE = ["field_code"] + EDITABLE


def _fields(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "oil_fields")


def _edits(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "field_edits")


def batch_upserts(edits: DataFrame, batch: int) -> DataFrame:
    """Distinct upsert edits of one batch."""
    return edits.where((F.col("batch_no") == batch) & (F.col("action") == "upsert")).distinct()


def winning_updates(edits: DataFrame, batch: int) -> DataFrame:
    """Per field id, the batch's latest upsert edit."""
    return changes.latest_per_key(batch_upserts(edits, batch), "oil_field_id",
                                  columns=REPLACEABLE + ["edited_by"])


def new_field_rows(edits: DataFrame, batch: int) -> DataFrame:
    """Distinct upserts without a field id: fields to insert."""
    return batch_upserts(edits, batch).where(F.col("oil_field_id").isNull())


def publish(spark: SparkSession, df: DataFrame, path: str, note: dict | None = None) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path``; return it read back."""
    table = VersionedTable(spark, path)
    version = table.write(df)
    if note is not None:
        write_text_file(spark, posixpath.join(path, "_notes", str(version)), json.dumps(note), overwrite=True)
    return table.read(version)


def _holding(keys: DataFrame, key: str = "oil_field_id") -> Callable[[DataFrame], DataFrame]:
    """Keeps the fields that are named in ``keys``."""
    return lambda fields: fields.join(keys.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull()), F.col("id") == F.col("_key"), "left_semi")


def insert_edits(table: KeyedTable, edits: DataFrame, batch: int, **commit) -> int:
    """Append the batch's new fields, with ids above every existing one and every one that edits refer to."""
    new = new_field_rows(edits, batch).select("edit_id", *REPLACEABLE)
    return table.change(None, added=lambda fields: changes.with_new_ids(fields, new, "id", "edit_id", edits.select("oil_field_id")), **commit)


def update_edits(table: KeyedTable, edits: DataFrame, batch: int, **commit) -> int:
    """Replace whole rows named by the batch's latest upserts, nulls included."""
    winners = winning_updates(edits, batch)
    return table.change(_holding(winners), lambda fields: changes.update_rows(fields, winners, "id", "oil_field_id", REPLACEABLE), **commit)


def upsert_edits(table: KeyedTable, edits: DataFrame, batch: int, **commit) -> int:
    """Replace rows for edits with an id and append one for every edit without, in one version."""
    winners, new = winning_updates(edits, batch), new_field_rows(edits, batch).select("edit_id", *REPLACEABLE)
    return table.change(
        _holding(winners), lambda fields: changes.update_rows(fields, winners, "id", "oil_field_id", REPLACEABLE),
        lambda fields: changes.with_new_ids(fields, new, "id", "edit_id", edits.select("oil_field_id")), **commit)


def patch_edits(table: KeyedTable, edits: DataFrame, batch: int, copy_nulls: bool = False, **commit) -> int:
    """Overlay the values that the batch's latest upserts give."""
    winners = winning_updates(edits, batch)
    return table.change(_holding(winners), lambda fields: changes.patch_rows(fields, winners, "id", "oil_field_id", EDITABLE, copy_nulls), **commit)


def delete_edits(table: KeyedTable, edits: DataFrame, **commit) -> int:
    """Remove the fields that any delete edit names."""
    gone = edits.where(F.col("action") == "delete")
    return table.change(_holding(gone), lambda fields: changes.delete_rows(fields, gone, "id", "oil_field_id"), **commit)


def _once(spark: SparkSession, data_dir: str, job: str, change: Callable[[KeyedTable, DataFrame, dict], int], **values) -> DataFrame:
    """The fields of a data folder after ``change(table, edits, note)``.

    The version's note tells which files and parameters it was made from, so a
    rerun over the same ones finds it and writes nothing.
    """
    table = KeyedTable(spark, posixpath.join(job_dir(spark, job, data_dir), "oil_fields"), "id")
    fields, edits = _fields(spark, data_dir), _edits(spark, data_dir)
    note = {"job": job, "input": input_state(fields, edits), **values}
    done = table.find(note)
    if done is None:
        table.adopt(fields)
        done = change(table, edits, note)
    return table.read(done)


def presence_filter(spark: SparkSession, data_dir: str, required=("longitude", "latitude")) -> DataFrame:
    """Fields whose required text columns are non-null and non-empty."""
    df = _fields(spark, data_dir)
    return search.apply(df, search.present(df, required))


def id_lookup(fields: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Fields whose id is among ``ids``; repeats find one row, nulls none."""
    wanted = ids.select(F.col(id_col).alias("_id")).where(F.col("_id").isNotNull()).distinct()
    return fields.join(wanted, fields["id"] == wanted["_id"], "left_semi")


def property_filter(spark: SparkSession, data_dir: str, props=None) -> DataFrame:
    """Fields matching every ``column = value`` of ``props``."""
    props = {"province_id": 7, "status": 0} if props is None else props
    return search.apply(_fields(spark, data_dir), search.property_equal(props))


def optional_equal(spark: SparkSession, data_dir: str, name="  Kelpax Block ", company_id=-1,
                   status=0, sentinel=-1) -> DataFrame:
    """Fields filtered by optional equalities; blank or sentinel values skip."""
    pred = search.all_of(
        search.optional_equal("name", name),
        search.optional_equal("company_id", company_id, (sentinel,)),
        search.optional_equal("status", status, (sentinel,)),
    )
    return search.apply(_fields(spark, data_dir), pred)


def contains_filter(spark: SparkSession, data_dir: str, text=" gas f") -> DataFrame:
    """Fields whose name contains ``text`` ignoring case (LIKE wildcards kept)."""
    return search.apply(_fields(spark, data_dir), search.contains_ignore_case("name", text))


def offset_page(spark: SparkSession, data_dir: str, index: int = 3, size: int = 25) -> DataFrame:
    """One page of fields in field code order."""
    rows = _fields(spark, data_dir).select("id", "field_code", "name")
    return page(rows, [F.col("field_code").asc(), F.col("id").asc()], index, size)


def page_summary(spark: SparkSession, data_dir: str, index: int = 9, size: int = 10) -> DataFrame:
    """Page navigation numbers for a paged listing of all fields."""
    return _page_summary(_fields(spark, data_dir), index, size)


def change_where(spark: SparkSession, data_dir: str, company_id: int = 1, new_status: int = 2,
                 old_status: int = 1) -> DataFrame:
    """Set ``new_status`` on the company's fields whose status is ``old_status``.

    The new table is published as a version; the number of changed rows is
    recorded beside it.
    """
    matching = (F.col("company_id") == company_id) & (F.col("status") == old_status)

    def change(table: KeyedTable, edits: DataFrame, note: dict) -> int:
        count = changes.change_where(table.read(), matching, {"status": new_status})[1].first()["changed"]
        version = table.change(lambda fields: fields.where(matching), lambda fields: changes.change_where(fields, matching, {"status": new_status})[0], note=note)
        write_text_file(spark, posixpath.join(table.path, "_notes", str(version)), json.dumps({"changed": int(count)}), overwrite=True)
        return version

    return _once(spark, data_dir, "change_where", change, company=company_id, old=old_status, new=new_status)


def patch_rows(spark: SparkSession, data_dir: str, batch: int = 2, copy_nulls: bool = False) -> DataFrame:
    """Overlay the batch's latest upsert per field onto existing fields."""
    return _once(spark, data_dir, "patch_rows", lambda table, edits, note: patch_edits(table, edits, batch, copy_nulls, note=note), batch=batch, nulls=copy_nulls)


def audit_merge(spark: SparkSession, data_dir: str, batch: int = 3) -> DataFrame:
    """Patched fields touched by a batch, with creation and update stamps.

    The field table keeps no creation stamp, so a touched row's creation
    stamp is its first recorded change: the winning edit, like the update.
    """
    patch = winning_updates(_edits(spark, data_dir), batch)
    fields = _fields(spark, data_dir)
    patched = changes.patch_rows(fields, patch, "id", "oil_field_id", EDITABLE)
    stamps = patch.select(F.col("oil_field_id").alias("id"), "edited_at", "edited_by")
    return patched.join(stamps, "id").select(
        "id", "name", "province_id", "company_id", "status",
        F.col("edited_at").alias("created_at"), F.col("edited_by").alias("created_by"),
        F.col("edited_at").alias("updated_at"), F.col("edited_by").alias("updated_by"),
        F.lit(False).alias("disabled"),
    )


def insert_rows(spark: SparkSession, data_dir: str, batch: int = 1) -> DataFrame:
    """Append the batch's new fields with fresh ids and publish the table."""
    return _once(spark, data_dir, "insert_rows", lambda table, edits, note: insert_edits(table, edits, batch, note=note), batch=batch)


def update_rows(spark: SparkSession, data_dir: str, batch: int = 1) -> DataFrame:
    """Replace whole rows named by the batch's latest upserts; publish."""
    return _once(spark, data_dir, "update_rows", lambda table, edits, note: update_edits(table, edits, batch, note=note), batch=batch)


def upsert_rows(spark: SparkSession, data_dir: str, batch: int = 1) -> DataFrame:
    """Updates for edits with an id, inserts for edits without; publish."""
    return _once(spark, data_dir, "upsert_rows", lambda table, edits, note: upsert_edits(table, edits, batch, note=note), batch=batch)


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove fields named by any delete edit; publish."""
    return _once(spark, data_dir, "delete_rows", lambda table, edits, note: delete_edits(table, edits, note=note))


def latest_edits(edits: DataFrame) -> DataFrame:
    """Of each batch, the latest edit of every field; edits of new fields are left out."""
    latest = F.max(F.struct("edited_at", "edit_id", "action", *EDITABLE)).alias("e")
    return edits.where("oil_field_id is not null").groupBy("oil_field_id", "batch_no").agg(latest).select("oil_field_id", "batch_no", "e.*")


def highest_id(fields: DataFrame) -> DataFrame:
    """The id after which those of new fields begin."""
    return fields.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))


def apply_edits(fields: DataFrame, edits: DataFrame, top: DataFrame | None = None) -> DataFrame:
    """``fields`` after all batches in ``edits``, in one pass over both.

    Within a batch each field's latest edit counts.  A field that any batch
    deletes is gone; of the others each column takes the last value given, by
    batch.  Edits of ids that ``fields`` lacks change nothing, so the order in
    which batches arrive doesn't matter.  A new field's id follows from its edit
    and from ``top``, the ``highest_id`` of the whole table if ``fields`` is a part of it.
    """
    distinct = edits.distinct()
    given = [F.max(F.when((F.col("action") == "upsert") & F.col(c).isNotNull(), F.struct("batch_no", F.col(c).alias("v"))))["v"].alias(f"_{c}") for c in EDITABLE]
    per_field = latest_edits(distinct).groupBy(F.col("oil_field_id").alias("_id")).agg(F.max(F.col("action") == "delete").alias("_gone"), *given)
    old = fields.join(per_field, F.col("id") == F.col("_id"), "left").where(~F.coalesce("_gone", F.lit(False)))
    old = old.select(*(F.coalesce(f"_{c}", c).alias(c) if c in EDITABLE else F.col(c) for c in OIL_FIELD_COLUMNS))
    top = highest_id(fields) if top is None else top
    new = distinct.where((F.col("action") == "upsert") & F.col("oil_field_id").isNull()).crossJoin(F.broadcast(top))
    return old.unionByName(new.withColumn("id", F.col("_top") + 1 + F.col("edit_id")).select(*OIL_FIELD_COLUMNS))


def apply_edit_batches(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Apply all edit batches to the field table; a restart applies only what is new.

    Every version records how many edits of each batch it covers and a checksum
    of them.  A second run over the same edits finds nothing left to do.  An edit
    added to a batch, however late, still belongs to that batch, so then all
    batches are applied again, in one pass, to the fields as they were.
    """
    state_dir = state_dir or posixpath.join(job_dir(spark, "apply_edit_batches", data_dir), "oil_fields")
    table = KeyedTable(spark, state_dir, "id")
    fields, edits = _fields(spark, data_dir).select(*OIL_FIELD_COLUMNS), _edits(spark, data_dir)
    covered = {"fields": input_state(_fields(spark, data_dir)), "batches": batch_checksums(edits)}
    done = table.find(covered)
    if done is None:
        done = table.write(apply_edits(fields, edits), covered)
    return table.read(done)


def batch_checksums(edits: DataFrame) -> dict[str, list[int]]:
    """Per batch, how many different edits it has and a sum of their hashes."""
    different = edits.distinct().groupBy("batch_no").agg(F.count("*").alias("n"), F.sum(F.xxhash64(*edits.columns).bitwiseAND(F.lit((1 << 40) - 1))).alias("sum"))
    return {str(r["batch_no"]): [r["n"], r["sum"]] for r in different.orderBy("batch_no").collect()}


def criteria_search(spark: SparkSession, data_dir: str, editor=None, text="block",
                    first_day="2017-02-01", last_day="2017-04-30", index: int = 2, size: int = 20) -> DataFrame:
    """Edits by optional editor, name text and day range; one page, newest first."""
    edits = _edits(spark, data_dir)
    pred = search.all_of(
        search.optional_equal("edited_by", editor),
        search.contains_ignore_case("name", text),
        search.day_range("edited_at", first_day, last_day),
    )
    rows = search.apply(edits, pred)
    order = [F.col("edited_at").desc(), F.col("edit_id").asc()] + [
        F.col(c).asc() for c in edits.columns if c not in ("edited_at", "edit_id")]
    return page(rows, order, index, size).select("pos", "edit_id", "name", "edited_by", "edited_at")


def search_directory(fields: DataFrame, companies: DataFrame, provinces: DataFrame, areas: DataFrame,
                     company: str | None = None, province: str | None = None, area: str | None = None,
                     status: int | None = None) -> DataFrame:
    """Fields with the names of their company, province and area, filtered by each that is given.

    None, blank text, ``all`` and status -1 filter nothing.
    """
    named = relations.parent_join(fields, companies, "company_id", columns={"name": "company_name"})
    named = relations.parent_join(named, provinces, "province_id", columns={"name": "province_name", "area_id": "area_id"})
    named = relations.parent_join(named, areas, "area_id", columns={"name": "area_name"})
    wanted = search.all_of(
        search.optional_equal("company_name", company, ("all",)),
        search.optional_equal("province_name", province, ("all",)),
        search.optional_equal("area_name", area, ("all",)),
        search.optional_equal("status", status, (-1,)),
    )
    rows = named.select("id", "field_code", "name", "company_name", "province_name", "area_name", "status")
    return search.apply(rows, wanted)


def nearest_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every oil field in degrees, its nearest neighbour and the distance to it.

    Fields whose coordinates don't read are stored in the job's ``unlocated`` table.
    """
    fields = _fields(spark, data_dir)
    read = fields.select(
        "id", "longitude", "latitude",
        places.degrees(F.col("longitude"), "E", "W", 180).alias("longitude_deg"),
        places.degrees(F.col("latitude"), "N", "S", 90).alias("latitude_deg"),
    )
    located = F.col("longitude_deg").isNotNull() & F.col("latitude_deg").isNotNull()
    VersionedTable(spark, posixpath.join(job_dir(spark, "nearest_field", data_dir), "unlocated")).write(read.where(~located))
    found = read.where(located).select("id", "longitude_deg", "latitude_deg")
    return found.join(places.nearest_places(found), "id").select("id", "longitude_deg", "latitude_deg", "nearest_id", "distance_km")


EDIT_LISTING = ["edit_id", "batch_no", "oil_field_id", "action", "field_code", "edited_by", "edited_at"]


def day_range(spark: SparkSession, data_dir: str, first_day="2017-03-01", last_day="2017-03-31") -> DataFrame:
    """Edits made on whole days from ``first_day`` to ``last_day``."""
    edits = _edits(spark, data_dir)
    return search.apply(edits, search.day_range("edited_at", first_day, last_day)).select(*EDIT_LISTING)


def time_range(spark: SparkSession, data_dir: str, lo="2017-03-01", hi="2017-04-01") -> DataFrame:
    """Edits strictly between two instants (texts are midnights)."""
    edits = _edits(spark, data_dir)
    return search.apply(edits, search.time_range("edited_at", lo, hi)).select(*EDIT_LISTING)


# DuckDB SQL stating the exact results of the jobs above.
FIELD_COLUMNS_SQL = "id, province_id, company_id, name, field_code, longitude, latitude, status"

FIELDS_WITH_COORDINATES_SQL = f"""
SELECT {FIELD_COLUMNS_SQL} FROM oil_fields
WHERE longitude IS NOT NULL AND longitude <> '' AND latitude IS NOT NULL AND latitude <> ''
"""

FIELDS_PROVINCE_7_PRODUCING_SQL = f"SELECT {FIELD_COLUMNS_SQL} FROM oil_fields WHERE province_id = 7 AND status = 0"

FIELDS_NAMED_KELPAX_PRODUCING_SQL = (
    f"SELECT {FIELD_COLUMNS_SQL} FROM oil_fields WHERE name = 'Kelpax Block' AND status = 0"
)

FIELDS_NAME_CONTAINS_GAS_F_SQL = f"SELECT {FIELD_COLUMNS_SQL} FROM oil_fields WHERE lower(name) LIKE '%gas f%'"

FIELDS_PAGE_3_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY field_code, id) AS pos, id, field_code, name FROM oil_fields)
WHERE pos BETWEEN 51 AND 75
"""

FIELDS_PAGE_SUMMARY_SQL = """
WITH n AS (SELECT count(*) AS rows, CAST(ceil(count(*) / 10.0) AS BIGINT) AS pages FROM oil_fields),
c AS (SELECT rows, pages, CASE WHEN pages = 0 THEN 0 ELSE least(greatest(9, 1), pages) END AS current FROM n)
SELECT rows, pages, 1 AS first, greatest(current - 1, 1) AS previous, current,
       least(current + 1, pages) AS next, pages AS last
FROM c
"""

COMPANY_1_SHUT_IN_TO_ABANDONED_SQL = f"""
SELECT id, province_id, company_id, name, field_code, longitude, latitude,
       CASE WHEN company_id = 1 AND status = 1 THEN 2 ELSE status END AS status
FROM oil_fields
"""

_WINNING_UPSERTS = """
SELECT * FROM (SELECT DISTINCT * FROM field_edits WHERE batch_no = {b} AND action = 'upsert'
               AND oil_field_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY oil_field_id ORDER BY edited_at DESC, edit_id DESC) = 1
"""

PATCH_BATCH_2_SQL = f"""
WITH w AS ({_WINNING_UPSERTS.format(b=2)})
SELECT f.id, coalesce(w.province_id, f.province_id) AS province_id,
       coalesce(w.company_id, f.company_id) AS company_id, coalesce(w.name, f.name) AS name, f.field_code,
       coalesce(w.longitude, f.longitude) AS longitude, coalesce(w.latitude, f.latitude) AS latitude,
       coalesce(w.status, f.status) AS status
FROM oil_fields f LEFT JOIN w ON w.oil_field_id = f.id
"""

AUDIT_BATCH_3_SQL = f"""
WITH w AS ({_WINNING_UPSERTS.format(b=3)})
SELECT f.id, coalesce(w.name, f.name) AS name, coalesce(w.province_id, f.province_id) AS province_id,
       coalesce(w.company_id, f.company_id) AS company_id, coalesce(w.status, f.status) AS status,
       w.edited_at AS created_at, w.edited_by AS created_by, w.edited_at AS updated_at,
       w.edited_by AS updated_by, false AS disabled
FROM oil_fields f JOIN w ON w.oil_field_id = f.id
"""

UPDATE_BATCH_1_SQL = f"""
WITH w AS ({_WINNING_UPSERTS.format(b=1)})
SELECT f.id,
       CASE WHEN w.oil_field_id IS NULL THEN f.province_id ELSE w.province_id END AS province_id,
       CASE WHEN w.oil_field_id IS NULL THEN f.company_id ELSE w.company_id END AS company_id,
       CASE WHEN w.oil_field_id IS NULL THEN f.name ELSE w.name END AS name,
       CASE WHEN w.oil_field_id IS NULL THEN f.field_code ELSE w.field_code END AS field_code,
       CASE WHEN w.oil_field_id IS NULL THEN f.longitude ELSE w.longitude END AS longitude,
       CASE WHEN w.oil_field_id IS NULL THEN f.latitude ELSE w.latitude END AS latitude,
       CASE WHEN w.oil_field_id IS NULL THEN f.status ELSE w.status END AS status
FROM oil_fields f LEFT JOIN w ON w.oil_field_id = f.id
"""

WITHOUT_DELETED_FIELDS_SQL = f"""
SELECT {FIELD_COLUMNS_SQL} FROM oil_fields
WHERE id NOT IN (SELECT oil_field_id FROM field_edits WHERE action = 'delete' AND oil_field_id IS NOT NULL)
"""

_EDIT_LISTING_SQL = "edit_id, batch_no, oil_field_id, action, field_code, edited_by, edited_at"

EDITS_IN_MARCH_2017_SQL = f"""
SELECT {_EDIT_LISTING_SQL} FROM field_edits
WHERE edited_at >= TIMESTAMP '2017-03-01 00:00:00' AND edited_at < TIMESTAMP '2017-04-01 00:00:00'
"""

EDITS_BETWEEN_MARCH_AND_APRIL_SQL = f"""
SELECT {_EDIT_LISTING_SQL} FROM field_edits
WHERE edited_at > TIMESTAMP '2017-03-01 00:00:00' AND edited_at < TIMESTAMP '2017-04-01 00:00:00'
"""

BLOCK_EDITS_PAGE_2_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY edited_at DESC, edit_id, batch_no, oil_field_id, action, field_code, name,
                                     province_id, company_id, longitude, latitude, status, edited_by) AS pos,
         edit_id, name, edited_by, edited_at
  FROM field_edits
  WHERE lower(name) LIKE '%block%'
    AND edited_at >= TIMESTAMP '2017-02-01 00:00:00' AND edited_at < TIMESTAMP '2017-05-01 00:00:00')
WHERE pos BETWEEN 21 AND 40
"""

# Inserted ids are not fixed, so these state the rows without their ids.
_NEW_FIELDS_BATCH_1 = """
SELECT DISTINCT edit_id, province_id, company_id, name, field_code, longitude, latitude, status
FROM field_edits WHERE batch_no = 1 AND action = 'upsert' AND oil_field_id IS NULL
"""

FIELDS_AFTER_INSERTS_NO_IDS_SQL = f"""
SELECT province_id, company_id, name, field_code, longitude, latitude, status FROM oil_fields
UNION ALL
SELECT province_id, company_id, name, field_code, longitude, latitude, status FROM ({_NEW_FIELDS_BATCH_1})
"""

FIELDS_AFTER_UPSERTS_NO_IDS_SQL = f"""
SELECT province_id, company_id, name, field_code, longitude, latitude, status FROM ({UPDATE_BATCH_1_SQL})
UNION ALL
SELECT province_id, company_id, name, field_code, longitude, latitude, status FROM ({_NEW_FIELDS_BATCH_1})
"""


def _all_batches_sql(batches) -> str:
    steps = ["s0 AS (SELECT id, province_id, company_id, name, field_code, longitude, latitude, status "
             "FROM oil_fields)"]
    for b in batches:
        steps.append(f"""e{b} AS (SELECT DISTINCT * FROM field_edits WHERE batch_no = {b})""")
        steps.append(f"""w{b} AS (SELECT * FROM e{b} WHERE oil_field_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY oil_field_id ORDER BY edited_at DESC, edit_id DESC) = 1)""")
        steps.append(f"""s{b} AS (
  SELECT f.id, coalesce(w.province_id, f.province_id) AS province_id,
         coalesce(w.company_id, f.company_id) AS company_id, coalesce(w.name, f.name) AS name, f.field_code,
         coalesce(w.longitude, f.longitude) AS longitude, coalesce(w.latitude, f.latitude) AS latitude,
         coalesce(w.status, f.status) AS status
  FROM s{b - 1} f LEFT JOIN w{b} w ON w.oil_field_id = f.id
  WHERE w.action IS DISTINCT FROM 'delete'
  UNION ALL
  SELECT NULL, province_id, company_id, name, field_code, longitude, latitude, status
  FROM e{b} WHERE action = 'upsert' AND oil_field_id IS NULL)""")
    last = batches[-1]
    return ("WITH " + ",\n".join(steps) + f"\nSELECT province_id, company_id, name, field_code, longitude, "
            f"latitude, status FROM s{last}")


# The field table after edit batches 1 to 5, without the ids of inserted rows.
FIELDS_AFTER_ALL_BATCHES_NO_IDS_SQL = _all_batches_sql([1, 2, 3, 4, 5])
