"""Test that each query with a SQL equivalent returns the same schema and rows as that SQL."""

import pytest

from placewise.ingest import queries as ingest
from placewise.ingest import sql as ingest_sql
from placewise.plans import queries as plans
from placewise.plans import sql as plans_sql
from placewise.streaming import queries as streaming
from placewise.streaming import sql as streaming_sql
from tests.comparing import assert_matches_sql_in_dirs

SQL_BY_QUERY = {
    ingest.fetch_missing_files: ingest_sql.DELIVERY_ACTIONS,
    ingest.copy_documents_to_table: ingest_sql.COPIED_DOCUMENTS,
    ingest.database_round_trip: ingest_sql.STORED_FACTS,
    ingest.csv_file_audit: ingest_sql.FILE_AUDIT,
    ingest.csv_disability_load: ingest_sql.DELIVERED_FACTS,
    ingest.csv_income_load: ingest_sql.DELIVERED_INCOME,
    ingest.csv_health_unpivot: ingest_sql.DELIVERED_HEALTH_CELLS,
    ingest.education_rejects: ingest_sql.EDUCATION_REJECTS,
    ingest.dimension_tables: ingest_sql.LOOKUP_TABLES,
    ingest.table_lifecycle: ingest_sql.TABLE_LIFECYCLE,
    ingest.append_documents: ingest_sql.COLLECTION_SIZES_AFTER_APPEND,
    ingest.collection_lifecycle: ingest_sql.COLLECTION_LIFECYCLE,
    ingest.sql_over_stored_tables: ingest_sql.CATEGORY_SUMMARY,
    ingest.table_profiles: ingest_sql.TABLE_PROFILES,
    ingest.reload_year: ingest_sql.YEARS_AFTER_RELOAD,
    ingest.upsert_fact_revisions: ingest_sql.LATEST_FACT_VERSIONS,
    ingest.upsert_education: ingest_sql.MERGED_EDUCATION,
    ingest.switch_health_layout: ingest_sql.LONG_HEALTH_SUMMARY,
    ingest.update_published_mart: ingest_sql.UPDATED_MART,
    ingest.load_new_deliveries: ingest_sql.LOADED_DELIVERY_SIZES,
    ingest.stored_analysis_mart: plans_sql.ANALYSIS_MART,
    plans.prevalence_by_state: plans_sql.PREVALENCE_BY_STATE,
    plans.education_prevalence: plans_sql.EDUCATION_PREVALENCE,
    plans.health_prevalence: plans_sql.HEALTH_PREVALENCE,
    plans.income_prevalence: plans_sql.INCOME_PREVALENCE,
    plans.analysis_mart: plans_sql.ANALYSIS_MART,
    plans.mart_correlations: plans_sql.MART_CORRELATIONS,
    plans.yearly_trends: plans_sql.YEARLY_TRENDS,
    plans.top_states: plans_sql.TOP_STATES,
    plans.top_states_correlations: plans_sql.TOP_STATES_CORRELATIONS,
    plans.analysis_report: plans_sql.DRIVER_CORRELATIONS,
    plans.csv_header_cleanup: plans_sql.CLEAN_HEADER_NAMES,
    plans.csv_type_inference: plans_sql.INFERRED_COLUMN_TYPES,
    plans.education_fetch_log: plans_sql.EDUCATION_FETCH_LOG,
    plans.cast_loss_report: plans_sql.CAST_LOSSES,
    plans.state_name_check: plans_sql.STATE_NAME_CHECK,
    plans.prevalence_by_state_year: plans_sql.PREVALENCE_BY_STATE_YEAR,
    plans.no_doctor_rates: plans_sql.NO_DOCTOR_RATES,
    plans.health_prevalence_outer: plans_sql.HEALTH_PREVALENCE_OUTER,
    plans.education_trend_line: plans_sql.EDUCATION_TREND_LINE,
    plans.notable_prevalence_points: plans_sql.NOTABLE_PREVALENCE_POINTS,
    plans.health_correlation_by_year: plans_sql.HEALTH_CORRELATION_BY_YEAR,
    plans.state_averages: plans_sql.STATE_AVERAGES,
    plans.mart_coverage: plans_sql.MART_COVERAGE,
    plans.mart_repeats: plans_sql.MART_REPEATS,
    plans.facts_with_drivers: plans_sql.FACTS_WITH_DRIVERS,
    plans.stratum_gaps_by_indicator: plans_sql.STRATUM_GAPS_BY_INDICATOR,
    plans.indicator_education_trends: plans_sql.INDICATOR_EDUCATION_TRENDS,
    plans.health_metric_screening: plans_sql.HEALTH_METRIC_SCREENING,
    plans.health_state_correlations: plans_sql.HEALTH_STATE_CORRELATIONS,
    plans.state_trend_lines: plans_sql.STATE_TREND_LINES,
    plans.top_states_by_year: plans_sql.TOP_STATES_BY_YEAR,
    plans.weighted_income_prevalence: plans_sql.WEIGHTED_INCOME_PREVALENCE,
    plans.fact_zscores: plans_sql.FACT_Z_SCORES,
    streaming.stream_ingest_disability: streaming_sql.DISTINCT_FACTS,
    streaming.stream_prevalence: streaming_sql.CURRENT_PREVALENCE,
    streaming.stream_education_latest: streaming_sql.CURRENT_EDUCATION,
    streaming.stream_no_doctor_rates: streaming_sql.CURRENT_NO_DOCTOR_RATES,
    streaming.stream_daily_load_counts: streaming_sql.DAILY_LOAD_COUNTS,
    streaming.stream_education_correlation: streaming_sql.EDUCATION_CORRELATION_BY_YEAR,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, all_dirs, query):
    assert_matches_sql_in_dirs(spark, query, SQL_BY_QUERY[query], all_dirs)
