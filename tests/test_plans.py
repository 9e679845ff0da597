"""Physical plans: filters reach the scan, no Python UDFs, bounded broadcasts."""

from petrolens.plans import segmentation as S
from petrolens.plans import status as ST
from petrolens.plans import text_jobs as TJ
from petrolens.plans import wide as WJ
from petrolens.operators import cells as C
from petrolens.sources.tables import read_cells


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_record_pivot_pushes_family_and_qualifiers_to_the_scan(spark, sf001):
    plan = plan_of(S.prepare(read_cells(spark, sf001), S.SEGMENTS["area"], years=[2010]))
    assert "EqualTo(family,info)" in plan
    assert "In(qualifier" in plan
    assert "EqualTo(qualifier,NF)" in plan


def test_value_filter_reads_only_row_keys_for_the_full_pass(spark, sf001):
    plan = plan_of(WJ.compare_filter(spark, sf001))
    assert "ReadSchema: struct<row_key:string>" in plan


def test_no_python_udfs_in_the_main_jobs(spark, sf001):
    jobs = [
        S.prepare(read_cells(spark, sf001), S.SEGMENTS["geology"]),
        TJ.word_count(spark, sf001), TJ.coactor_degree(spark, sf001), TJ.cooccurrence_pairs(spark, sf001),
        WJ.daily_reading_summary(spark, sf001), ST.hierarchy_join(spark, sf001),
        ST.water_cut_trend(spark, sf001),
    ]
    for df in jobs:
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cell_aggregations_combine_before_the_shuffle(spark, sf001):
    plan = plan_of(C.current_cells(read_cells(spark, sf001)))
    assert "partial_max" in plan


def test_water_cut_window_is_partitioned_by_field(spark, sf001):
    plan = plan_of(ST.water_cut_trend(spark, sf001))
    assert "Window [" in plan and "oil_field_id" in plan
    assert "SinglePartition" not in plan


def test_compaction_drops_copies_before_ranking(spark, sf001):
    plan = plan_of(C.compact_cells(read_cells(spark, sf001), 3))
    assert "partial_first" in plan
    assert "WindowGroupLimit" in plan


def test_keyset_page_limits_keys_in_every_task_before_the_shuffle(spark, sf001):
    plan = plan_of(WJ.keyset_page(spark, sf001))
    assert "MapInArrow" in plan or "PythonMapInArrow" in plan
    assert "TakeOrderedAndProject" in plan
