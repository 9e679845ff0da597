import pytest
from pyspark.sql import functions as F

from petrolens.plans import segmentation as S
from petrolens.plans import vectors as V
from petrolens.sources.tables import read_cells


def check_segments(rows, feature, labels=None, prefix=None):
    assert rows
    centers = sorted({tuple(r.center) for r in rows})
    cost = sum(sum((x - c) ** 2 for x, c in zip(feature(r), r.center)) for r in rows)
    for r in rows:
        assert r.cluster_cost == pytest.approx(cost, rel=1e-9)
        x = feature(r)
        d = [sum((a - b) ** 2 for a, b in zip(x, c)) for c in centers]
        assert min(d) == pytest.approx(sum((a - b) ** 2 for a, b in zip(x, r.center)))
    by_id = {}
    for r in rows:
        by_id.setdefault(r.cluster_id, set()).add(tuple(r.center))
    assert all(len(v) == 1 for v in by_id.values())
    ordered = [next(iter(by_id[i])) for i in sorted(by_id)]
    assert ordered == sorted(ordered)
    if labels:
        cuts = sorted(c[0] for c in ordered)
        for r in rows:
            x = feature(r)[0]
            expected = labels[0] if x < cuts[0] else labels[1] if x < cuts[1] else labels[2] if x < cuts[2] else labels[3]
            assert r.cluster_type == expected
    if prefix:
        assert all(r.cluster_type == f"{prefix}{r.cluster_id + 1}" for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_area_segmentation_properties_and_rerun(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = S.segment_area(spark, data_dir, 2010).collect()
    check_segments(rows, lambda r: [r.area], labels=S.SIZE_LABELS)
    assert {r.year for r in rows} == {2010}
    again = S.segment_area(spark, data_dir, 2010).collect()
    assert sorted(r.row_key for r in again) == sorted(r.row_key for r in rows)
    assert len({r.row_key for r in rows}) == len(rows)


@pytest.mark.parametrize("name,feature", [
    ("segment_recovery", "recovery_degree"), ("segment_thickness", "sediment_thickness"),
    ("segment_proven", "proven_degree"), ("segment_water_cut", "water_cut"),
])
def test_level_segmentations_on_odd_rows(spark, odd, name, feature):
    rows = getattr(S, name)(spark, odd, 2010).collect()
    check_segments(rows, lambda r: [r[feature]], labels=S.LEVEL_LABELS)


def test_reserves_and_geology_label_by_cluster(spark, sf001):
    rows = S.segment_reserves(spark, sf001, 2010).collect()
    check_segments(rows, lambda r: [r.reserve_ratio, r.reserves_weight, r.reserves_volume], prefix="reserves ")
    geo = S.segment_geology(spark, sf001, 2010).collect()
    vocab_s, vocab_l = S.STRATA_VOCABULARY, S.LITHOLOGY_VOCABULARY

    def enc(r):
        s = 100.0 * (vocab_s.index(r.strata) + 1) if r.strata in vocab_s else 0.0
        l_ = 100.0 * (vocab_l.index(r.lithology) + 1) if r.lithology in vocab_l else 0.0
        return [s, l_]
    check_segments(geo, enc, prefix="geology ")


def test_kept_and_quarantined_records_cover_the_year(spark, sf001):
    prepared = S.prepare(read_cells(spark, sf001), S.SEGMENTS["water_cut"]).where(F.col("year") == 2010)
    total = prepared.count()
    bad = prepared.where(F.col("reason").isNotNull()).collect()
    assert all(r.reason.split()[0] in ("missing", "invalid") for r in bad)
    assert S.segment_water_cut(spark, sf001, 2010).count() == total - len(bad)


def test_every_year_gets_its_own_model(spark, sf001):
    rows = S.segment_area_all_years(spark, sf001).collect()
    years = {r.year for r in rows}
    assert len(years) > 10
    for y in sorted(years)[:3]:
        check_segments([r for r in rows if r.year == y], lambda r: [r.area], labels=S.SIZE_LABELS)


def test_next_year_scoring_uses_one_model(spark, sf001):
    rows = S.kmeans_score_next_year(spark, sf001, 2010).collect()
    assert {r.year for r in rows} == {2011}
    centers = sorted({tuple(r.center) for r in rows})
    for r in rows:
        d = [(r.area - c[0]) ** 2 for c in centers]
        assert r.distance == pytest.approx(min(d))


def test_label_summary_adds_up(spark, sf001):
    summary = S.segment_label_summary(spark, sf001, 2010).collect()
    assert sum(r.fields for r in summary) == S.segment_area(spark, sf001, 2010).count()


def test_quantiles_are_close_in_rank(spark, sf001):
    q = {r.year: r for r in S.approx_feature_quantiles(spark, sf001).collect()}
    prepared = S.prepare(read_cells(spark, sf001), S.SEGMENTS["area"], year_rule="integer")
    values = sorted(r.area for r in prepared.where("reason is null and year = 2010").collect())
    n = len(values)
    assert q[2010].n == n
    for frac, v in ((0.25, q[2010].q25), (0.5, q[2010].q50), (0.75, q[2010].q75)):
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert any(abs(r - frac * n) <= 0.01 * n + 1 for r in ranks)


def test_vector_job_and_sweep(spark, sf001):
    rows = V.vector_kmeans_job(spark, sf001).collect()
    assert all(len(r.features) == 3 for r in rows)
    sweep = {r.k: r for r in V.kmeans_sweep(spark, sf001).collect()}
    assert sorted(sweep) == list(range(1, 9))
    pts = [r.features for r in rows]
    mean = [sum(p[i] for p in pts) / len(pts) for i in range(3)]
    assert sweep[1].centers[0] == pytest.approx(mean)
    assert sweep[1].cost == pytest.approx(sum(sum((a - b) ** 2 for a, b in zip(p, mean)) for p in pts))
    assert sweep[8].cost <= sweep[1].cost


def test_cost_by_year_summarises_the_all_years_segmentation(spark, sf001):
    rows = S.segment_cost_by_year(spark, sf001).collect()
    seg = S.segment_area_all_years(spark, sf001).collect()
    assert sum(r.fields for r in rows) == len(seg)
    by_year = {}
    for r in rows:
        by_year.setdefault(r.year, set()).add(r.cluster_cost)
    assert all(len(v) == 1 for v in by_year.values())
    for r in rows:
        assert r.min_area <= r.max_area


def test_field_records_are_stored_by_year_with_a_quarantine(spark, sf001):
    import posixpath

    from petrolens.plans import records as R
    from petrolens.sources.storage import VersionedTable, job_dir
    recs = R.field_records_build(spark, sf001)
    out = job_dir(spark, "field_records", sf001)
    stored = VersionedTable(spark, posixpath.join(out, "records")).read()
    assert "year" in stored.columns and stored.count() == recs.count()
    assert {r.year for r in recs.select("year").distinct().collect()} == {
        int(r.year) for r in stored.select("year").distinct().collect()}
    bad = VersionedTable(spark, posixpath.join(out, "quarantine")).read().collect()
    assert bad and all(r.reason in ("missing year", "invalid year") for r in bad)
    assert not ({r.row_key for r in bad} & {r.row_key for r in recs.select("row_key").collect()})


def test_a_year_without_records_gives_empty_results(spark, sf001):
    assert S.segment_area(spark, sf001, 1900).count() == 0
    assert S.segment_reserves(spark, sf001, 1900).count() == 0
    assert S.kmeans_score_next_year(spark, sf001, 1900).count() == 0


def test_reruns_replace_partitions_instead_of_appending(spark, sf001):
    import posixpath

    from petrolens.plans import records as R
    from petrolens.sources.storage import VersionedTable, job_dir
    first = S.segment_area_all_years(spark, sf001).count()
    assert S.segment_area_all_years(spark, sf001).count() == first
    stored = VersionedTable(spark, posixpath.join(job_dir(spark, "segment_area_all_years", sf001), "result", "all")).read()
    assert stored.count() == first
    n = R.field_records_build(spark, sf001).count()
    assert R.field_records_build(spark, sf001).count() == n


def test_all_segmentations_of_a_year_share_one_pivot_and_match_single_jobs(spark, sf001):
    summary = {r.segmentation: r for r in S.segment_year_all(spark, sf001, 2010).collect()}
    assert sorted(summary) == sorted(S.SEGMENTS)
    for name in ("area", "water_cut", "geology"):
        single = getattr(S, f"segment_{name}")(spark, sf001, 2010)
        assert summary[name].fields == single.count()
        assert summary[name].cluster_cost == pytest.approx(single.first().cluster_cost, rel=1e-9)


CELL = "row_key string, family string, qualifier string, version long, value string"


def _record(key, year, area):
    return [(key, "info", "NF", 1, year), (key, "info", "MJ", 1, area)]


def test_a_rerun_leaves_nothing_of_records_that_moved_or_were_corrected(spark, tmp_path):
    from petrolens.plans import records as R
    before = [c for i in range(6) for c in _record(f"k{i}", "2009" if i < 3 else "2010", "x" if i == 5 else str(i))]
    after = [c for i in range(6) for c in _record(f"k{i}", "2010", str(i))]
    old, new = (spark.createDataFrame(rows, CELL) for rows in (before, after))
    out = str(tmp_path)
    assert R.build_field_records(spark, old, out).count() == 6
    assert sorted((r.row_key, r.year) for r in R.build_field_records(spark, new, out).collect()) == [(f"k{i}", 2010) for i in range(6)]
    spec = S.SEGMENTS["area"]
    quarantine = S.VersionedTable(spark, f"{out}/quarantine/2010")
    assert S.run_segmentation(spark, old, spec, 2010, out).count() == 2
    assert [r.row_key for r in quarantine.read().collect()] == ["k5"]
    assert S.run_segmentation(spark, new, spec, 2010, out).count() == 6
    assert quarantine.read().count() == 0
    assert S.run_segmentation(spark, new.where("value <> '2010'"), spec, 2010, out).count() == 0


def test_any_number_of_classes_has_labels(spark):
    rows = spark.createDataFrame([c for i in range(6) for c in _record(f"k{i}", "2010", str(i // 3 * 100 + i))], CELL)
    prepared = S.prepare(rows, S.SEGMENTS["area"])
    result, _, _ = S.segment_records(prepared, S.SEGMENTS["area"], k=2)
    assert {r.cluster_type for r in result.collect()} == {"area 1", "area 2"}
