"""Field segmentation: group a year's fields into four classes per attribute.

Each pipeline reads the field records of one year, turns one to three
attributes into a feature vector, fits k-means (k = 4, at most 20
refinement rounds), gives every record its nearest cluster, the model's
total cost and a class label, and stores the rows in the pipeline's result
table partitioned by year.  Records whose feature is missing or not a number
are quarantined with the reason instead of failing the job.

Two labelling rules exist.  One-attribute pipelines cut the value at the
sorted centres (below c0 is class 0, below c1 class 1, below c2 class 2,
else class 3), so a label follows the value's position against the centres.
Vector pipelines name each cluster directly.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolens.functions.parsing import finite_decimal, integer_text, valid_year
from petrolens.operators import kmeans
from petrolens.operators.cells import value_current
from petrolens.plans.records import COLUMN_OF, raw_records
from petrolens.sources.storage import VersionedTable, job_dir
from petrolens.sources.tables import read_cells, read_table

DESCRIPTIVE = ["YQTBM", "YQTMC", "PDMC", "YQCLX"]
DESCRIPTIVE_COLUMNS = ["field_code", "field_name", "basin_name", "reservoir_type"]

# Class names of the single-attribute pipelines, for clusters 0 to 3.
SIZE_LABELS = ["small", "medium", "moderate", "large"]
LEVEL_LABELS = ["low", "medium", "fairly high", "high"]

# Default vocabularies of the geology pipeline; position p encodes as 100 * p.
STRATA_VOCABULARY = ["Cambrian", "Ordovician", "Silurian", "Carboniferous", "Permian"]
LITHOLOGY_VOCABULARY = ["sandstone", "carbonate", "conglomerate", "shale", "volcanic"]

K = 4
MAX_ROUNDS = 20


@dataclass(frozen=True)
class SegmentSpec:
    """One segmentation pipeline.

    ``numeric`` features are parsed from text; ``encoded`` features are
    (qualifier, vocabulary) pairs mapped to 100 x the 1-based vocabulary
    position (0 when absent or unknown).  With ``threshold_labels`` the label
    cuts the single feature at the sorted centres; otherwise it is
    ``label_prefix`` + (cluster_id + 1).
    """

    name: str
    numeric: tuple = ()
    encoded: tuple = ()
    threshold_labels: tuple | None = None
    label_prefix: str = ""
    keep_text: tuple = field(default=())

    @property
    def qualifiers(self) -> list[str]:
        return [q for q in self.numeric] + [q for q, _ in self.encoded]


SEGMENTS = {
    "area": SegmentSpec("area", numeric=("MJ",), threshold_labels=tuple(SIZE_LABELS)),
    "recovery": SegmentSpec("recovery", numeric=("CCCD",), threshold_labels=tuple(LEVEL_LABELS)),
    "thickness": SegmentSpec("thickness", numeric=("CJYHD",), threshold_labels=tuple(LEVEL_LABELS)),
    "proven": SegmentSpec("proven", numeric=("TMCD",), threshold_labels=tuple(LEVEL_LABELS)),
    "water_cut": SegmentSpec("water_cut", numeric=("ZHHSL",), threshold_labels=tuple(LEVEL_LABELS)),
    "reserves": SegmentSpec("reserves", numeric=("CCB", "LJTMDZCLZL", "LJTMDZCLTJ"), label_prefix="reserves "),
    "geology": SegmentSpec(
        "geology",
        encoded=(("HYQCX", tuple(STRATA_VOCABULARY)), ("YX", tuple(LITHOLOGY_VOCABULARY))),
        label_prefix="geology ",
    ),
}


def with_vocabularies(spec: SegmentSpec, strata=None, lithology=None) -> SegmentSpec:
    """The geology spec with caller-given vocabularies."""
    return SegmentSpec(
        spec.name,
        encoded=(("HYQCX", tuple(strata or STRATA_VOCABULARY)), ("YX", tuple(lithology or LITHOLOGY_VOCABULARY))),
        label_prefix=spec.label_prefix,
    )


def _encode(col: Column, vocabulary) -> Column:
    pos = F.array_position(F.array(*[F.lit(v) for v in vocabulary]), col)
    return F.coalesce(pos, F.lit(0)).cast("double") * 100.0


def records_of_years(cells: DataFrame, years, year_rule: str = "four_digit") -> DataFrame:
    """The cells of the row keys whose current ``NF`` is one of ``years``.

    Only the small ``NF`` column is aggregated over all records; the other
    cells are cut down to those keys by a semi join before the record pivot,
    so the pivot shuffles the requested years' cells, not all years'.
    """
    rule = valid_year if year_rule == "four_digit" else integer_text
    keys = value_current(cells, "info", "NF").where(rule(F.col("value")).isin(list(years))).select("row_key")
    return cells.join(keys, "row_key", "left_semi")


def prepare(cells: DataFrame, spec: SegmentSpec, year_rule: str = "four_digit", years=None) -> DataFrame:
    """Records with ``year``, parsed features, ``features`` and ``reason``.

    ``reason`` is null for usable records, else names the first missing or
    unreadable feature.  Encoded features always read (unknown is 0).  With
    ``years`` only those years' records are built.
    """
    quals = ["NF"] + DESCRIPTIVE + spec.qualifiers
    if years is not None:
        cells = records_of_years(cells, years, year_rule)
    return type_features(raw_records(cells, quals), spec, year_rule)


def type_features(raw: DataFrame, spec: SegmentSpec, year_rule: str = "four_digit") -> DataFrame:
    """Typed year, descriptive columns, parsed features and ``reason`` of raw records."""
    year_col = valid_year("nf") if year_rule == "four_digit" else integer_text("nf")
    cols = [F.col("row_key"), year_col.alias("year")] + [F.col(c) for c in DESCRIPTIVE_COLUMNS]
    parsed = []
    reason = F.lit(None).cast("string")
    for q in reversed(spec.numeric):
        n = COLUMN_OF[q]
        reason = (
            F.when(F.col(n).isNull(), F.lit(f"missing {q}"))
            .when(finite_decimal(n).isNull(), F.lit(f"invalid {q}"))
            .otherwise(reason)
        )
    for q in spec.numeric:
        parsed.append(finite_decimal(COLUMN_OF[q]).alias(COLUMN_OF[q]))
    for q, vocab in spec.encoded:
        cols.append(F.col(COLUMN_OF[q]))
        parsed.append(_encode(F.col(COLUMN_OF[q]), vocab).alias(f"_{COLUMN_OF[q]}_code"))
    out = raw.select(*cols, *parsed, reason.alias("reason"))
    feats = [COLUMN_OF[q] for q in spec.numeric] + [f"_{COLUMN_OF[q]}_code" for q, _ in spec.encoded]
    return out.withColumn("features", F.array(*[F.col(f) for f in feats]))


def label(spec: SegmentSpec, x: Column, cluster_id: Column, centers: Column, k: int = K) -> Column:
    """Class label of a row: threshold cut of ``x`` at the sorted centres, or prefix + cluster number.

    A spec names its usual number of classes; any other number is numbered.
    """
    if spec.threshold_labels:
        names = spec.threshold_labels if k == len(spec.threshold_labels) else [f"{spec.name} {i + 1}" for i in range(k)]
        out = F.lit(names[-1])
        for i in range(k - 2, -1, -1):
            out = F.when(x < F.element_at(centers, i + 1)[0], F.lit(names[i])).otherwise(out)
        return out
    return F.concat(F.lit(spec.label_prefix), (cluster_id + 1).cast("string"))


def output_columns(spec: SegmentSpec) -> list[str]:
    """Column order of a pipeline's result table."""
    head = ["row_key", "year", "cluster_id", "cluster_type", "cluster_cost", "center"] + DESCRIPTIVE_COLUMNS
    return head + [COLUMN_OF[q] for q in spec.numeric] + [COLUMN_OF[q] for q, _ in spec.encoded]


def segment_records(prepared: DataFrame, spec: SegmentSpec, group_col: str | None = None,
                    k: int = K, max_rounds: int = MAX_ROUNDS):
    """Fit, assign, cost and label usable prepared records.

    Returns ``(result, model, assigned)``.  The caller caches ``prepared``, the
    only copy of the records that all passes read.  With ``group_col`` one model
    is fitted per value of that column, in the same passes over the data.
    """
    usable = prepared.where(F.col("reason").isNull())
    model = kmeans.fit(usable, "features", k, id_cols=["row_key"], group_col=group_col, max_rounds=max_rounds, cached=True)
    assigned = kmeans.assign(usable, "features", model, group_col=group_col)
    cost = kmeans.costs(assigned, group_col)
    group_centers = kmeans.group_centers(model.centers, F.col(group_col) if group_col else F.lit(kmeans.ALL))
    x = F.col(COLUMN_OF[spec.numeric[0]]) if spec.threshold_labels else None
    result = assigned.select(
        "*",
        label(spec, x, F.col("cluster_id"), group_centers, k).alias("cluster_type"),
        kmeans.literal_by_group(cost, group_col).alias("cluster_cost"),
    ).select(*output_columns(spec))
    return result, model, assigned


def _publish(prepared: DataFrame, result: DataFrame, out_dir: str, spec: SegmentSpec, year: int | None = None) -> DataFrame:
    """Store a run's result and quarantine, replacing those of earlier runs for the year (or for all years)."""
    spark = result.sparkSession
    part = "all" if year is None else str(year)
    quarantine = prepared.where(F.col("reason").isNotNull()).select("row_key", "year", "reason")
    VersionedTable(spark, posixpath.join(out_dir, "quarantine", part)).write(quarantine)
    table = VersionedTable(spark, posixpath.join(out_dir, "result", part))
    version = table.write(result.repartitionByRange("year", "row_key"), partition_by=["year"])
    return read_year(spark, table.location(version), spec)


def run_segmentation(spark: SparkSession, cells: DataFrame, spec: SegmentSpec, year: int,
                     out_dir: str) -> DataFrame:
    """One year's segmentation, stored idempotently; returns the stored rows.

    The year's result and quarantine are published as new versions, also when
    they are empty, so nothing of an earlier run remains; other years stay
    untouched.
    """
    prepared = prepare(cells, spec, years=[year]).where(F.col("year") == year).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result, _, assigned = segment_records(prepared, spec)
        stored = _publish(prepared, result, out_dir, spec, year)
        assigned.unpersist()
        return stored
    finally:
        prepared.unpersist()


def result_schema(spec: SegmentSpec) -> str:
    """DDL of a pipeline's result table."""
    head = ("row_key string, year int, cluster_id int, cluster_type string, cluster_cost double, "
            "center array<double>, field_code string, field_name string, basin_name string, reservoir_type string")
    feats = [f"{COLUMN_OF[q]} double" for q in spec.numeric] + [f"{COLUMN_OF[q]} string" for q, _ in spec.encoded]
    return ", ".join([head] + feats)


def read_year(spark: SparkSession, path: str, spec: SegmentSpec, year: int | None = None) -> DataFrame:
    """A pipeline's stored result rows (one year, or all), in result column order."""
    df = spark.read.schema(result_schema(spec)).parquet(path)
    if year is not None:
        df = df.where(F.col("year") == year)
    return df.withColumn("year", F.col("year").cast("int")).select(*output_columns(spec))


def _segment_job(spark: SparkSession, data_dir: str, spec: SegmentSpec, year: int) -> DataFrame:
    return run_segmentation(spark, read_cells(spark, data_dir), spec, year, job_dir(spark, f"segment_{spec.name}", data_dir))


DEFAULT_YEAR = 2010


def segment_area(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Four size classes of one year's fields by area (MJ)."""
    return _segment_job(spark, data_dir, SEGMENTS["area"], year)


def segment_recovery(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Four classes of one year's fields by degree of recovery (CCCD)."""
    return _segment_job(spark, data_dir, SEGMENTS["recovery"], year)


def segment_thickness(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Four classes of one year's fields by sedimentary rock thickness (CJYHD)."""
    return _segment_job(spark, data_dir, SEGMENTS["thickness"], year)


def segment_proven(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Four classes of one year's fields by degree of proven exploration (TMCD)."""
    return _segment_job(spark, data_dir, SEGMENTS["proven"], year)


def segment_water_cut(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Four classes of one year's fields by composite water cut (ZHHSL)."""
    return _segment_job(spark, data_dir, SEGMENTS["water_cut"], year)


def segment_reserves(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Four reserve classes by (CCB, LJTMDZCLZL, LJTMDZCLTJ), unscaled."""
    return _segment_job(spark, data_dir, SEGMENTS["reserves"], year)


def segment_geology(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                    strata=None, lithology=None) -> DataFrame:
    """Four geology classes by encoded strata (HYQCX) and lithology (YX)."""
    return _segment_job(spark, data_dir, with_vocabularies(SEGMENTS["geology"], strata, lithology), year)


def segment_area_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area segmentation of every year, one model per year, fitted together.

    All years' models advance in the same passes over the data; results are
    published as one new version, so nothing of an earlier run remains.
    """
    spec = SEGMENTS["area"]
    out_dir = job_dir(spark, "segment_area_all_years", data_dir)
    prepared = prepare(read_cells(spark, data_dir), spec, year_rule="integer").where(
        F.col("year").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result, _, assigned = segment_records(prepared, spec, group_col="year")
        stored = _publish(prepared, result, out_dir, spec)
        assigned.unpersist()
        return stored
    finally:
        prepared.unpersist()


def kmeans_score_next_year(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Fit the area model on ``year`` and score the fields of ``year + 1``."""
    spec = SEGMENTS["area"]
    prepared = prepare(read_cells(spark, data_dir), spec, year_rule="integer", years=[year, year + 1]).where(
        F.col("reason").isNull())
    model = kmeans.fit(prepared.where(F.col("year") == year), "features", K, id_cols=["row_key"],
                       max_rounds=MAX_ROUNDS)
    scored = kmeans.assign(prepared.where(F.col("year") == year + 1), "features", model)
    centers = kmeans.group_centers(model.centers, F.lit(kmeans.ALL))
    return scored.select(
        "row_key", "year", "area", "cluster_id", "center", "distance",
        label(spec, F.col("area"), F.col("cluster_id"), centers).alias("cluster_type"),
    )


def segment_label_summary(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Fields per (area, size class) for one year's area segmentation.

    Segmented records join the field table on field code, then the small
    province and area tables.  Of fields that share a code, the one with the
    smallest id counts, so every record is counted once.
    """
    seg = segment_area(spark, data_dir, year).select("field_code", "cluster_type")
    fields = read_table(spark, data_dir, "oil_fields").groupBy("field_code").agg(F.min(F.struct("id", "province_id"))["province_id"].alias("province_id"))
    provinces = read_table(spark, data_dir, "provinces").select(F.col("id").alias("province_id"), "area_id")
    areas = read_table(spark, data_dir, "areas").select(F.col("id").alias("area_id"), F.col("name").alias("area_name"))
    joined = (
        seg.join(fields, "field_code", "left")
        .join(provinces, "province_id", "left")
        .join(areas, "area_id", "left")
    )
    return joined.groupBy("area_name", "cluster_type").agg(F.count("*").alias("fields"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate area quartiles per year, as cheap class boundaries.

    ``percentile_approx`` keeps a bounded summary per year and task (rank
    error about n / accuracy), merged on the map side.
    """
    prepared = prepare(read_cells(spark, data_dir), SEGMENTS["area"], year_rule="integer")
    usable = prepared.where(F.col("year").isNotNull() & F.col("reason").isNull())
    q = F.percentile_approx("area", [0.25, 0.5, 0.75], accuracy)
    return usable.groupBy("year").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "year", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def segment_cost_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and area class: records, centre and the year's model cost.

    Summarises the all-years area segmentation so drift of the class
    boundaries and of the fit quality can be followed over the years.
    """
    seg = segment_area_all_years(spark, data_dir)
    return seg.groupBy("year", "cluster_id").agg(
        F.count("*").alias("fields"),
        F.first("center").alias("center"),
        F.first("cluster_cost").alias("cluster_cost"),
        F.min("area").alias("min_area"),
        F.max("area").alias("max_area"),
    )



def segment_year_all(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """All seven segmentations of one year from a single pivot of its records.

    The year's cells are cut down and pivoted once (every attribute any
    pipeline needs), persisted, and each pipeline then fits, labels and
    stores its result exactly as its own job does.  Returns one summary row
    per pipeline: records kept, records quarantined, and the model's cost.
    """
    cells = read_cells(spark, data_dir)
    quals = ["NF"] + DESCRIPTIVE + sorted({q for spec in SEGMENTS.values() for q in spec.qualifiers})
    raw = raw_records(records_of_years(cells, [year]), quals).persist(StorageLevel.MEMORY_AND_DISK)
    summary = []
    try:
        for name, spec in SEGMENTS.items():
            out_dir = job_dir(spark, f"segment_{spec.name}", data_dir)
            prepared = type_features(raw, spec).where(F.col("year") == year).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                result, _, assigned = segment_records(prepared, spec)
                stored = _publish(prepared, result, out_dir, spec, year)
                assigned.unpersist()
                stats = stored.agg(F.count("*").alias("n"), F.max("cluster_cost").alias("cost")).first()
                summary.append((name, year, int(stats["n"]), int(prepared.where(F.col("reason").isNotNull()).count()), stats["cost"]))
            finally:
                prepared.unpersist()
    finally:
        raw.unpersist()
    return spark.createDataFrame(summary, "segmentation string, year int, fields bigint, quarantined bigint, "
                                          "cluster_cost double")
