"""Test that every job and report expressible in SQL matches its reference query in DuckDB."""

import pytest

from forecourt.analytics import queries as analytics
from forecourt.analytics import spec_sql as analytics_sql
from forecourt.jobs import queries as jobs
from forecourt.jobs import spec_sql as jobs_sql
from forecourt.matching import queries as matching
from forecourt.matching import spec_sql as matching_sql
from forecourt.quality import queries as quality
from forecourt.quality import spec_sql as quality_sql
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    jobs.raw_tables_setup: jobs_sql.RAW_LOAD_METRICS,
    jobs.customers_clean: jobs_sql.STRICT_CUSTOMERS,
    jobs.customers_clean_lenient: jobs_sql.LENIENT_CUSTOMERS,
    jobs.sales_clean: jobs_sql.STRICT_SALES,
    jobs.sales_clean_lenient: jobs_sql.LENIENT_SALES,
    jobs.after_sales_clean: jobs_sql.STRICT_TICKETS,
    jobs.after_sales_clean_lenient: jobs_sql.LENIENT_TICKETS,
    jobs.customer_addresses_clean: jobs_sql.STANDARDIZED_ADDRESSES,
    jobs.clean_layer_lenient: jobs_sql.LENIENT_LAYER_METRICS,
    jobs.sales_summary_mart: jobs_sql.MONTHLY_REVENUE,
    jobs.aftersales_activity_mart: jobs_sql.YEARLY_ACTIVITY,
    jobs.aftersales_activity_latest_address: jobs_sql.ACTIVITY_AT_LATEST_ADDRESS,
    jobs.mart_publish_guard: jobs_sql.MART_VIOLATIONS,
    jobs.datamart_refresh: jobs_sql.MART_PREVIEWS,
    jobs.table_audit: jobs_sql.TABLE_SIZES,
    jobs.sales_summary_incremental: jobs_sql.REVENUE_CHANGES,
    jobs.aftersales_activity_incremental: jobs_sql.ACTIVITY_CHANGES,
    jobs.customer_address_history: jobs_sql.ADDRESS_PERIODS,
    jobs.sales_keep_one: jobs_sql.SURVIVING_ENTRIES,
    jobs.orphan_flag_recheck: jobs_sql.RESOLVED_ORPHANS,
    jobs.service_worklist: jobs_sql.NUMBERED_WORKLIST,
    jobs.sales_summary_folded: jobs_sql.COLLATED_REVENUE,
    jobs.aftersales_activity_folded: jobs_sql.COLLATED_ACTIVITY,
    jobs.landing_table_repair: jobs_sql.FIRST_LOADED_ROWS,
    jobs.inactive_customer_erasure: jobs_sql.CUSTOMERS_AFTER_ERASURE,
    quality.address_header_check: quality_sql.HEADER_FINDINGS,
    quality.address_feed_calendar: quality_sql.FEED_DAYS,
    quality.address_reload_preview: quality_sql.RELOAD_EFFECTS,
    quality.duplicate_sales_report: quality_sql.SUSPECTED_DUPLICATES,
    quality.orphan_tickets_report: quality_sql.ORPHAN_TICKETS,
    quality.rejected_values: quality_sql.REJECTED_VALUES,
    quality.price_outliers: quality_sql.PRICE_OUTLIERS,
    quality.ticket_sale_mismatch: quality_sql.TICKET_MISMATCHES,
    quality.duplicate_group_triage: quality_sql.DUPLICATE_GROUPS,
    quality.near_duplicate_sales: quality_sql.NEAR_DUPLICATES,
    quality.sales_duplicates_folded: quality_sql.FOLDED_DUPLICATES,
    quality.orphan_flag_folded: quality_sql.FOLDED_ORPHANS,
    quality.cleaning_rule_differences: quality_sql.RULE_DIFFERENCES,
    quality.customer_type_breakdown: quality_sql.CUSTOMER_TYPES,
    quality.entry_delay_profile: quality_sql.ENTRY_DELAYS,
    quality.key_violations: quality_sql.KEY_VIOLATIONS,
    quality.referential_integrity: quality_sql.REFERENTIAL_INTEGRITY,
    quality.raw_column_profile: quality_sql.COLUMN_PROFILE,
    quality.value_format_census: quality_sql.FORMAT_PROFILE,
    quality.revenue_reconciliation: quality_sql.REVENUE_BREAKDOWN,
    quality.recoverable_revenue: quality_sql.RECOVERABLE_REVENUE,
    quality.service_count_inflation: quality_sql.INFLATED_COUNTS,
    analytics.sales_summary_cube: analytics_sql.REVENUE_CUBE,
    analytics.sales_trend: analytics_sql.REVENUE_TREND,
    analytics.regional_sales: analytics_sql.REVENUE_BY_REGION,
    analytics.buyer_age_mix: analytics_sql.REVENUE_BY_AGE,
    analytics.customer_overview: analytics_sql.CUSTOMER_OVERVIEW,
    analytics.top_service_customers: analytics_sql.TOP_SERVICE_CUSTOMERS,
    analytics.vehicle_service_history: analytics_sql.VEHICLE_REGISTER,
    analytics.priority_transitions: analytics_sql.PRIORITY_TRANSITIONS,
    analytics.service_retention_cohorts: analytics_sql.COHORT_RETENTION,
    matching.place_dictionary_clean: matching_sql.LISTED_PLACES,
}


@pytest.mark.parametrize("query", SQL_BY_JOB)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_matches_sql(request, results, tables, query):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    assert_matches_sql(results[tables, query].result(), data_dir, SQL_BY_JOB[query])
