"""Jobs against the DuckDB SQL that states their results, on the sf0.01 and
odd tables (nulls, repeated rows and repeated keys)."""

import pytest

from petrolens.plans import fields as FJ
from petrolens.plans import records as RJ
from petrolens.plans import series as SE
from petrolens.plans import status as ST
from petrolens.plans import text_jobs as TJ
from petrolens.plans import warehouse as WH
from petrolens.plans import wide as WJ
from tests.reference import compare

CASES = [
    (RJ.field_records_build, RJ.FIELD_RECORDS_SQL),
    (RJ.field_year_scan, RJ.FIELD_RECORDS_2010_SQL),
    (WJ.wide_scan, WJ.CURRENT_CELLS_SQL),
    (WJ.wide_project, WJ.WIDE_PROJECT_SQL),
    (WJ.compare_filter, WJ.COMPARE_BELOW_9_SQL),
    (WJ.regex_filter, WJ.REGEX_GAS_OR_OILFIELD_SQL),
    (WJ.prefix_filter, WJ.PREFIX_TAR_SQL),
    (WJ.substring_filter, WJ.SUBSTRING_SAND_SQL),
    (WJ.keyset_page, WJ.KEYSET_PAGE_SQL),
    (WJ.drop_family, WJ.DROP_LOG_FAMILY_SQL),
    (WJ.distinct_years, WJ.DISTINCT_YEARS_SQL),
    (WJ.row_count, WJ.FIELD_RECORD_COUNT_SQL),
    (WJ.compact_cells, WJ.COMPACT_THREE_VERSIONS_SQL),
    (WJ.log_readings, WJ.LOG_READINGS_SQL),
    (WJ.daily_reading_summary, WJ.DAILY_READING_SUMMARY_SQL),
    (WJ.reading_coverage, WJ.READING_COVERAGE_SQL),
    (TJ.word_count, TJ.WORD_COUNT_SQL),
    (TJ.top_words, TJ.TOP_100_WORDS_SQL),
    (TJ.report_keywords, TJ.REPORT_KEYWORDS_SQL),
    (TJ.total_length, TJ.TOTAL_UTF16_LENGTH_SQL),
    (TJ.text_width, TJ.TEXT_WIDTH_SQL),
    (TJ.distinct_pairs, TJ.DISTINCT_PAIRS_SQL),
    (TJ.pair_counts, TJ.PAIR_COUNTS_SQL),
    (TJ.coactor_degree, TJ.COACTOR_DEGREE_SQL),
    (SE.figure_series, SE.FIGURE_SERIES_SQL),
    (SE.reading_alarms, SE.WATER_CUT_ALARMS_SQL),
    (SE.output_forecast, SE.OUTPUT_FORECAST_SQL),
    (ST.dedupe_field_status, ST.DEDUPED_STATUS_SQL),
    (ST.water_cut_trend, ST.WATER_CUT_TREND_SQL),
    (ST.company_reserves_summary, ST.COMPANY_RESERVES_SQL),
    (ST.province_status_rollup, ST.PROVINCE_ROLLUP_SQL),
    (ST.sql_page, ST.STATUS_PAGE_2010_SQL),
    (ST.global_sort, ST.WATER_CUT_ORDER_SQL),
    (ST.first_row, ST.LATEST_SHUT_IN_SQL),
    (ST.top_n, ST.TOP_50_WATER_CUT_SQL),
    (ST.parent_join, ST.FIELD_COMPANY_SQL),
    (ST.hierarchy_join, ST.STATUS_HIERARCHY_SQL),
    (ST.nest_children, ST.FIELDS_PER_PROVINCE_SQL),
    (FJ.presence_filter, FJ.FIELDS_WITH_COORDINATES_SQL),
    (FJ.property_filter, FJ.FIELDS_PROVINCE_7_PRODUCING_SQL),
    (FJ.optional_equal, FJ.FIELDS_NAMED_KELPAX_PRODUCING_SQL),
    (FJ.contains_filter, FJ.FIELDS_NAME_CONTAINS_GAS_F_SQL),
    (FJ.offset_page, FJ.FIELDS_PAGE_3_SQL),
    (FJ.page_summary, FJ.FIELDS_PAGE_SUMMARY_SQL),
    (FJ.change_where, FJ.COMPANY_1_SHUT_IN_TO_ABANDONED_SQL),
    (FJ.patch_rows, FJ.PATCH_BATCH_2_SQL),
    (FJ.audit_merge, FJ.AUDIT_BATCH_3_SQL),
    (FJ.update_rows, FJ.UPDATE_BATCH_1_SQL),
    (FJ.delete_rows, FJ.WITHOUT_DELETED_FIELDS_SQL),
    (FJ.day_range, FJ.EDITS_IN_MARCH_2017_SQL),
    (FJ.time_range, FJ.EDITS_BETWEEN_MARCH_AND_APRIL_SQL),
    (FJ.criteria_search, FJ.BLOCK_EDITS_PAGE_2_SQL),
    (WH.field_code_orphans, WH.FIELD_CODE_ORPHANS_SQL),
    (WH.dimension_load, WH.DIMENSION_VIOLATIONS_SQL),
    (WH.status_gap_fill, WH.STATUS_GAPS_SQL),
    (RJ.figure_corrections, RJ.FIGURE_CORRECTIONS_SQL),
    (WH.status_record_mismatches, WH.STATUS_RECORD_MISMATCHES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    ok, message = compare(job(spark, data_dir), data_dir, sql)
    assert ok, message


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_status_anomalies_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    ok, message = compare(ST.status_anomalies(spark, data_dir), data_dir, ST.STATUS_ANOMALIES_SQL)
    assert ok, message


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (FJ.insert_rows, FJ.FIELDS_AFTER_INSERTS_NO_IDS_SQL),
    (FJ.upsert_rows, FJ.FIELDS_AFTER_UPSERTS_NO_IDS_SQL),
], ids=["insert_rows", "upsert_rows"])
def test_inserted_rows_match_sql_apart_from_new_ids(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    out = job(spark, data_dir)
    ids = [r.id for r in out.collect()]
    assert len(ids) == len(set(ids))
    ok, message = compare(out.drop("id"), data_dir, sql)
    assert ok, message


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_batches_match_sql_apart_from_new_ids(spark, data_root, folder, tmp_path):
    data_dir = f"{data_root}/{folder}"
    out = FJ.apply_edit_batches(spark, data_dir, state_dir=str(tmp_path / "state"))
    ids = [r.id for r in out.collect()]
    assert len(ids) == len(set(ids))
    ok, message = compare(out.drop("id"), data_dir, FJ.FIELDS_AFTER_ALL_BATCHES_NO_IDS_SQL)
    assert ok, message
