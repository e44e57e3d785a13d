"""Check that every query with a SQL equivalent returns the same columns, types and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from wardlake.queries import (
    analytics,
    analytics_sql,
    cleaning,
    cleaning_sql,
    files,
    files_sql,
    matching,
    matching_sql,
    modeling,
    modeling_sql,
    quality,
    quality_sql,
    warehouse,
    warehouse_sql,
)

STATEMENTS = {
    cleaning.parse_mixed_dates: cleaning_sql.PARSED_DATES,
    cleaning.safe_cast_integers: cleaning_sql.CAST_INTEGERS,
    cleaning.mask_sentinels: cleaning_sql.MASKED_SENTINELS,
    cleaning.mask_sentinels_by_column: cleaning_sql.MASKED_SENTINELS_BY_COLUMN,
    cleaning.clean_discharges: cleaning_sql.CLEAN_DISCHARGES,
    cleaning.clean_facilities: cleaning_sql.CLEAN_FACILITIES,
    cleaning.clean_job: cleaning_sql.CLEANING_METRICS,
    cleaning.dedup_discharges: cleaning_sql.FIRST_ROW_PER_STAY,
    cleaning.flag_short_stay: cleaning_sql.SHORT_STAY_FLAGS,
    cleaning.enrich_facilities: cleaning_sql.ENRICHED_FACILITIES,
    quality.check_discharge_rules: cleaning_sql.DISCHARGE_RULES,
    warehouse.seed_dimensions: warehouse_sql.CATEGORY_MEMBERS,
    warehouse.infer_geography: warehouse_sql.INFERRED_GEOGRAPHY,
    warehouse.infer_diagnoses: warehouse_sql.INFERRED_DIAGNOSES,
    warehouse.build_date_dimension: warehouse_sql.DATE_DIMENSION,
    warehouse.upsert_facilities: warehouse_sql.MERGED_FACILITIES,
    warehouse.enrich_diagnoses: warehouse_sql.ENRICHED_DIAGNOSES,
    warehouse.enforce_constraints: warehouse_sql.DISCHARGE_CONSTRAINT_VIOLATIONS,
    warehouse.enforce_facility_constraints: warehouse_sql.FACILITY_CONSTRAINT_VIOLATIONS,
    warehouse.load_all_or_nothing: warehouse_sql.BATCH_VALIDATION_RESULTS,
    warehouse.load_new_stays: warehouse_sql.NEW_STAY_LOAD_STATS,
    warehouse.raw_to_alos: warehouse_sql.ALOS_OF_NEW_FACTS,
    analytics.kpi_overall: analytics_sql.OVERALL_KPIS,
    analytics.alos_by_institution: analytics_sql.ALOS_BY_INSTITUTION,
    analytics.alos_by_diagnosis: analytics_sql.ALOS_BY_DIAGNOSIS,
    analytics.alos_by_chapter: analytics_sql.ALOS_BY_CHAPTER,
    analytics.case_mix_adjusted_stay: analytics_sql.CASE_MIX_ADJUSTED_STAY,
    analytics.dashboard_measures: analytics_sql.DASHBOARD_MEASURES,
    analytics.resource_stay_correlation: analytics_sql.RESOURCE_STAY_CORRELATION,
    analytics.occupancy_trend: analytics_sql.MONTHLY_OCCUPANCY,
    analytics.capacity_workload: analytics_sql.CAPACITY_WORKLOAD,
    analytics.peak_bed_census: analytics_sql.PEAK_CENSUS,
    analytics.group_distributions: analytics_sql.GROUP_DISTRIBUTIONS,
    analytics.age_histogram: analytics_sql.AGE_HISTOGRAM,
    analytics.stay_box_stats: analytics_sql.STAY_BOX_STATS,
    analytics.age_stay_points: analytics_sql.AGE_STAY_POINTS,
    analytics.describe_numeric: analytics_sql.NUMERIC_SUMMARIES,
    analytics.star_view: analytics_sql.STAR_VIEW,
    analytics.warehouse_inventory: analytics_sql.INVENTORY,
    analytics.warehouse_sql: analytics_sql.DISCHARGES_PER_MUNICIPALITY_IN_2021,
    analytics.warehouse_report: analytics_sql.EXECUTIVE_SUMMARY,
    quality.check_primary_key: quality_sql.PRIMARY_KEY_FINDINGS,
    quality.check_foreign_key: quality_sql.FOREIGN_KEY_FINDINGS,
    quality.check_critical_nulls: quality_sql.CRITICAL_NULL_FINDINGS,
    quality.check_numeric_range: quality_sql.NUMERIC_RANGE_FINDINGS,
    quality.check_table_shape: quality_sql.TABLE_SHAPE_FINDINGS,
    quality.check_code_lengths: quality_sql.CODE_LENGTH_FINDINGS,
    quality.validation_gate: quality_sql.FINDINGS_BY_STATUS,
    quality.null_profile: quality_sql.NULL_PROFILE,
    quality.orphan_counts: quality_sql.ORPHAN_COUNTS,
    quality.duplicate_groups: quality_sql.DUPLICATE_GROUPS,
    quality.coverage_by_state_year: quality_sql.COVERAGE_BY_STATE_YEAR,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    quality.top_values: quality_sql.TOP_VALUES,
    quality.preview_rows: quality_sql.DATE_FORMAT_SAMPLES,
    files.file_manifest: files_sql.FILE_CHECKSUMS,
    matching.standardize_text: matching_sql.STANDARD_TEXTS,
    matching.standardize_facilities: matching_sql.STANDARD_FACILITIES,
    matching.standardize_diagnoses: matching_sql.STANDARD_DIAGNOSES,
    matching.match_prepare_master: matching_sql.FACILITY_MASTER,
    matching.tfidf_fit: matching_sql.VOCABULARY,
    matching.tfidf_transform: matching_sql.TERM_WEIGHTS,
    matching.cosine_similarity_join: matching_sql.SIMILAR_PAIRS,
    matching.match_top_k: matching_sql.TOP_CANDIDATES,
    matching.match_facilities: matching_sql.FACILITY_MATCHES,
    matching.match_facilities_approx: matching_sql.FOUND_FACILITY_MATCHES,
    matching.match_diagnoses: matching_sql.DIAGNOSIS_MATCHES,
    matching.match_custom: matching_sql.SITE_MATCHES,
    matching.match_diagnosis_editions: matching_sql.EDITION_MATCHES,
    matching.recode_fact_history: matching_sql.RECODED_FACTS,
    matching.diagnosis_code_lineage: matching_sql.CODE_LINEAGE,
    matching.repair_facility_keys: matching_sql.KEY_REPAIRS,
    matching.facility_duplicate_clusters: matching_sql.DUPLICATE_CLUSTERS,
    modeling.stay_features: modeling_sql.STAY_FEATURES,
}


@pytest.fixture(
    scope="module", params=["sample_folder", "awkward_folder", "empty_folder"]
)
def comparisons(spark, request):
    """Run the selected comparisons on one dataset concurrently to save time, yielding a future per query."""
    folder = request.getfixturevalue(request.param)
    tests = [item for item in request.session.items if item.module is request.module]
    selected_queries = {test.callspec.params["query"] for test in tests}

    def compare(query):
        assert_matches_sql(query(spark, folder), STATEMENTS[query], folder)

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            query: pool.submit(compare, query)
            for query in STATEMENTS
            if query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_sql(comparisons, query):
    comparisons[query].result()
