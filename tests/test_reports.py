import pytest

from lakeport.plans import arrival_reports, code_lists, demographics, lake, merged_fact, profiling
from tests.conftest import assert_same_rows, sf_dir

CASES = {
    "stay_length_by_port_and_purpose": (arrival_reports.stay_length_by_port_and_purpose, arrival_reports.STAY_LENGTH_BY_PORT_AND_PURPOSE_SQL),
    "arrivals_by_citizenship_vs_residency": (code_lists.arrivals_by_citizenship_vs_residency, code_lists.ARRIVALS_BY_CITIZENSHIP_VS_RESIDENCY_SQL),
    "arrivals_by_state_and_month": (code_lists.arrivals_by_state_and_month, code_lists.ARRIVALS_BY_STATE_AND_MONTH_SQL),
    "overstay_rate_by_country": (arrival_reports.overstay_rate_by_country, arrival_reports.OVERSTAY_RATE_BY_COUNTRY_SQL),
    "port_dimension": (code_lists.port_dimension, code_lists.PORT_DIMENSION_SQL),
    "busiest_period_by_port": (arrival_reports.busiest_period_by_port, arrival_reports.BUSIEST_PERIOD_BY_PORT_SQL),
    "arrivals_preview": (arrival_reports.arrivals_preview, arrival_reports.ARRIVALS_PREVIEW_SQL),
    "arrivals_fill_strings": (arrival_reports.arrivals_fill_strings, arrival_reports.ARRIVALS_FILL_STRINGS_SQL),
    "arrivals_vs_demographics": (demographics.arrivals_vs_demographics, demographics.ARRIVALS_VS_DEMOGRAPHICS_SQL),
    "airline_origin_by_state": (demographics.airline_origin_by_state, demographics.AIRLINE_ORIGIN_BY_STATE_SQL),
    "state_demographics_rollup": (demographics.state_demographics_rollup, demographics.STATE_DEMOGRAPHICS_ROLLUP_SQL),
    "race_share_by_state": (demographics.race_share_by_state, demographics.RACE_SHARE_BY_STATE_SQL),
    "airports_per_state": (demographics.airports_per_state, demographics.AIRPORTS_PER_STATE_SQL),
    "classify_codes": (code_lists.classify_codes_job, code_lists.CLASSIFY_CODES_SQL),
    "label_catalog": (code_lists.label_catalog, code_lists.LABEL_CATALOG_SQL),
    "port_location": (code_lists.port_location, code_lists.PORT_LOCATION_SQL),
    "collapsed_port_resolution": (code_lists.collapsed_port_resolution, code_lists.COLLAPSED_PORT_RESOLUTION_SQL),
    "label_edition_diff": (code_lists.label_edition_diff, code_lists.LABEL_EDITION_DIFF_SQL),
    "code_list_history": (code_lists.code_list_history, code_lists.CODE_LIST_HISTORY_SQL),
    "arrivals_decoded": (code_lists.arrivals_decoded, code_lists.ARRIVALS_DECODED_SQL),
    "arrival_state_bucketed": (code_lists.arrival_state_bucketed, code_lists.ARRIVAL_STATE_BUCKETED_SQL),
    "top_origin_countries": (code_lists.top_origin_countries, code_lists.TOP_ORIGIN_COUNTRIES_SQL),
    "code_coverage_report": (code_lists.code_coverage_report, code_lists.CODE_COVERAGE_REPORT_SQL),
    "invalid_code_counts": (code_lists.invalid_code_counts, code_lists.INVALID_CODE_COUNTS_SQL),
    "residency_country_iso": (code_lists.residency_country_iso, code_lists.RESIDENCY_COUNTRY_ISO_SQL),
    "arrivals_by_port_state": (code_lists.arrivals_by_port_state, code_lists.ARRIVALS_BY_PORT_STATE_SQL),
    "arrivals_quarantine": (code_lists.arrivals_quarantine, code_lists.ARRIVALS_QUARANTINE_SQL),
    "missing_profile": (profiling.missing_profile_job, profiling.MISSING_PROFILE_SQL),
    "distinct_value_counts": (profiling.distinct_value_counts, profiling.DISTINCT_VALUE_COUNTS_SQL),
    "duplicate_row_count": (profiling.duplicate_row_count, profiling.DUPLICATE_ROW_COUNT_SQL),
    "table_profile": (profiling.table_profile, profiling.TABLE_PROFILE_SQL),
    "city_total_consistency": (profiling.city_total_consistency, profiling.CITY_TOTAL_CONSISTENCY_SQL),
    "airport_coordinate_quality": (profiling.airport_coordinate_quality, profiling.AIRPORT_COORDINATE_QUALITY_SQL),
    "late_record_report": (profiling.late_record_report, profiling.LATE_RECORD_REPORT_SQL),
    "correction_history": (profiling.correction_history, profiling.CORRECTION_HISTORY_SQL),
    "airport_table": (lake.airport_table, lake.AIRPORT_TABLE_SQL),
    "country_table": (lake.country_table, lake.COUNTRY_TABLE_SQL),
    "region_table": (lake.region_table, lake.REGION_TABLE_SQL),
    "immigration_table": (lake.immigration_table, lake.IMMIGRATION_TABLE_SQL),
    "immigration_merge": (merged_fact.immigration_merge, lake.IMMIGRATION_MERGE_SQL),
    "fact_change_feed": (merged_fact.fact_change_feed, merged_fact.FACT_CHANGE_FEED_SQL),
    "incremental_refresh": (lake.incremental_refresh, lake.INCREMENTAL_REFRESH_SQL),
    "arrivals_ingest": (lake.arrivals_ingest, lake.ARRIVALS_INGEST_SQL),
    "partitioned_fact_readback": (lake.partitioned_fact_readback, lake.PARTITIONED_FACT_READBACK_SQL),
    "check_primary_key": (lake.check_primary_key, lake.CHECK_PRIMARY_KEY_SQL),
    "build_lake": (lake.build_lake_job, lake.BUILD_LAKE_SQL),
    "weekly_arrivals": (arrival_reports.weekly_arrivals, arrival_reports.WEEKLY_ARRIVALS_SQL),
    "monthly_arrivals_by_port": (arrival_reports.monthly_arrivals_by_port, arrival_reports.MONTHLY_ARRIVALS_BY_PORT_SQL),
    "arrivals_by_mode_and_purpose": (arrival_reports.arrivals_by_mode_and_purpose, arrival_reports.ARRIVALS_BY_MODE_AND_PURPOSE_SQL),
    "stay_length_by_visa_type": (arrival_reports.stay_length_by_visa_type, arrival_reports.STAY_LENGTH_BY_VISA_TYPE_SQL),
    "overstay_records": (arrival_reports.overstay_records, arrival_reports.OVERSTAY_RECORDS_SQL),
    "departure_match_by_port": (arrival_reports.departure_match_by_port, arrival_reports.DEPARTURE_MATCH_BY_PORT_SQL),
    "visa_mix_by_country": (arrival_reports.visa_mix_by_country, arrival_reports.VISA_MIX_BY_COUNTRY_SQL),
    "age_bands_by_purpose": (arrival_reports.age_bands_by_purpose, arrival_reports.AGE_BANDS_BY_PURPOSE_SQL),
    "gender_mix_by_port": (arrival_reports.gender_mix_by_port, arrival_reports.GENDER_MIX_BY_PORT_SQL),
    "daily_arrivals_calendar": (arrival_reports.daily_arrivals_calendar, arrival_reports.DAILY_ARRIVALS_CALENDAR_SQL),
    "arrivals_by_weekday": (arrival_reports.arrivals_by_weekday, arrival_reports.ARRIVALS_BY_WEEKDAY_SQL),
    "top_flights": (arrival_reports.top_flights, arrival_reports.TOP_FLIGHTS_SQL),
    "port_mode_purpose_cube": (arrival_reports.port_mode_purpose_cube, arrival_reports.PORT_MODE_PURPOSE_CUBE_SQL),
    "rolling_7day_port_arrivals": (arrival_reports.rolling_7day_port_arrivals, arrival_reports.ROLLING_7DAY_PORT_ARRIVALS_SQL),
    "week_over_week_port_change": (arrival_reports.week_over_week_port_change, arrival_reports.WEEK_OVER_WEEK_PORT_CHANGE_SQL),
    "monthly_residency_pivot": (arrival_reports.monthly_residency_pivot, arrival_reports.MONTHLY_RESIDENCY_PIVOT_SQL),
}


# Jobs that write one folder per (residency, state) pair run on the smallest tables.
SMALL_ONLY = {"build_lake", "partitioned_fact_readback"}
PAIRS = [(n, sf) for n in sorted(CASES) for sf in (["sf0.001"] if n in SMALL_ONLY else ["sf0.01", "odd"])]


@pytest.mark.parametrize("name,sf", PAIRS)
def test_matches_statement(spark, duck, name, sf):
    job, sql = CASES[name]
    folder = sf_dir(sf)
    assert_same_rows(job(spark, folder), duck(folder), sql)
