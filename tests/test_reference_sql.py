"""Each job against its reference SQL (DuckDB) on the small and the odd tables."""

import pytest

from helpers import duck_rows, rows
from strata.plans import accounts, admission, closing, cohorts, customers, devices, history, incremental, quality, runs, sales, series, staff, telemetry

CASES = {
    "valid_purchases": (sales.valid_purchases_job, sales.VALID_PURCHASES_SQL),
    "clean_shoppers": (sales.clean_shoppers_job, sales.CLEAN_SHOPPERS_SQL),
    "enriched_sales": (sales.enriched_sales_job, sales.ENRICHED_SALES_SQL),
    "daily_sales": (sales.daily_sales_job, sales.DAILY_SALES_SQL),
    "customer_spending": (sales.customer_spending_job, sales.CUSTOMER_SPENDING_SQL),
    "top_customers": (sales.top_customers_job, sales.TOP_CUSTOMERS_SQL),
    "sales_by_tier": (sales.sales_by_tier_job, sales.SALES_BY_TIER_SQL),
    "spend_by_customer_name": (sales.spend_by_customer_name_job, sales.SPEND_BY_CUSTOMER_NAME_SQL),
    "revenue_per_unit": (sales.revenue_per_unit_job, sales.REVENUE_PER_UNIT_SQL),
    "customer_product_sets": (sales.customer_product_sets_job, sales.CUSTOMER_PRODUCT_SETS_SQL),
    "orphan_customer_ids": (sales.orphan_customer_ids_job, sales.ORPHAN_CUSTOMER_IDS_SQL),
    "monthly_active_customers": (sales.monthly_active_customers_job, sales.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    "late_arrival_report": (sales.late_arrival_report_job, sales.LATE_ARRIVAL_REPORT_SQL),
    "customer_key_violations": (sales.customer_key_violations_job, sales.CUSTOMER_KEY_VIOLATIONS_SQL),
    "customer_value_segment": (sales.customer_value_segment_job, sales.CUSTOMER_VALUE_SEGMENT_SQL),
    "sales_quality_breakdown": (sales.sales_quality_breakdown_job, sales.SALES_QUALITY_BREAKDOWN_SQL),
    "sales_reconciliation": (sales.sales_reconciliation_job, sales.SALES_RECONCILIATION_SQL),
    "sales_star_schema": (sales.sales_star_schema_job, sales.SALES_STAR_FACT_SQL),
    "latest_shopper_profile": (customers.latest_shopper_profile_job, customers.LATEST_SHOPPER_PROFILE_SQL),
    "upsert_customer_profiles": (customers.upsert_customer_profiles_job, customers.UPSERT_CUSTOMER_PROFILES_SQL),
    "standardize_shopper_fields": (customers.standardize_shopper_fields_job,
                                   customers.STANDARDIZE_SHOPPER_FIELDS_SQL),
    "standardize_country_codes": (customers.standardize_country_codes_job, customers.STANDARDIZE_COUNTRY_CODES_SQL),
    "daily_sales_by_country_code": (customers.daily_sales_by_country_code_job,
                                    customers.DAILY_SALES_BY_COUNTRY_CODE_SQL),
    "evolve_shopper_schema": (customers.evolve_shopper_schema_job, customers.EVOLVE_SHOPPER_SCHEMA_SQL),
    "quarantine_purchases": (quality.quarantine_purchases_job, quality.QUARANTINE_PURCHASES_SQL),
    "drop_exact_duplicates": (quality.drop_exact_duplicates_job, quality.DROP_EXACT_DUPLICATES_SQL),
    "run_log_stats": (runs.run_log_stats_job, runs.RUN_LOG_STATS_SQL),
    "valid_readings": (telemetry.valid_readings_job, telemetry.VALID_READINGS_SQL),
    "telemetry_cleaned": (telemetry.telemetry_cleaned_job, telemetry.TELEMETRY_CLEANED_SQL),
    "hourly_device_stats": (telemetry.hourly_device_stats_job, telemetry.HOURLY_DEVICE_STATS_SQL),
    "maintenance_alerts": (telemetry.maintenance_alerts_job, telemetry.MAINTENANCE_ALERTS_SQL),
    "device_last_seen": (telemetry.device_last_seen_job, telemetry.DEVICE_LAST_SEEN_SQL),
    "device_anomaly_counts": (telemetry.device_anomaly_counts_job, telemetry.DEVICE_ANOMALY_COUNTS_SQL),
    "readings_in_fahrenheit": (telemetry.readings_in_fahrenheit_job, telemetry.READINGS_IN_FAHRENHEIT_SQL),
    "device_reporting_gaps": (telemetry.device_reporting_gaps_job, telemetry.DEVICE_REPORTING_GAPS_SQL),
    "daily_battery_swaps": (telemetry.daily_battery_swaps_job, telemetry.DAILY_BATTERY_SWAPS_SQL),
    "quarantine_readings": (telemetry.quarantine_readings_job, telemetry.QUARANTINE_READINGS_SQL),
    "telemetry_reconciliation": (telemetry.telemetry_reconciliation_job, telemetry.TELEMETRY_RECONCILIATION_SQL),
    "customer_history": (history.customer_history_dimension_job, history.CUSTOMER_HISTORY_SQL),
    "sales_with_profile": (history.sales_with_profile_at_sale_job, history.SALES_WITH_PROFILE_SQL),
    "parked_sales": (history.release_parked_sales_job, history.PARKED_SALES_SQL),
    "retention_cohorts": (cohorts.customer_retention_cohorts_job, cohorts.RETENTION_COHORTS_SQL),
    "linked_accounts": (accounts.linked_customer_accounts_job, accounts.LINKED_ACCOUNTS_SQL),
    "month_end_close": (closing.month_end_close_job, closing.MONTH_END_CLOSE_SQL),
    "regular_series": (series.regular_sensor_series_job, series.REGULAR_SERIES_SQL),
    "strict_load": (admission.strict_landing_load_job, admission.STRICT_LOAD_SQL),
    "battery_forecast": (devices.battery_life_forecast_job, devices.BATTERY_FORECAST_SQL),
    "temperature_outliers": (devices.device_temperature_outliers_job, devices.TEMPERATURE_OUTLIERS_SQL),
    "staff_hired_after": (staff.staff_hired_after_job, staff.STAFF_HIRED_AFTER_SQL),
    "department_salary_stats": (staff.department_salary_stats_job, staff.DEPARTMENT_SALARY_STATS_SQL),
    "staff_with_department": (staff.staff_with_department_job, staff.STAFF_WITH_DEPARTMENT_SQL),
    "staff_left_department": (staff.staff_left_department_job, staff.STAFF_LEFT_DEPARTMENT_SQL),
    "departments_right_staff": (staff.departments_right_staff_job, staff.DEPARTMENTS_RIGHT_STAFF_SQL),
    "staff_department_full": (staff.staff_department_full_job, staff.STAFF_DEPARTMENT_FULL_SQL),
    "staff_above_average_salary": (staff.staff_above_average_salary_job, staff.STAFF_ABOVE_AVERAGE_SALARY_SQL),
    "department_salary_ranks": (staff.department_salary_ranks_job, staff.DEPARTMENT_SALARY_RANKS_SQL),
    "hire_order_neighbours": (staff.hire_order_neighbours_job, staff.HIRE_ORDER_NEIGHBOURS_SQL),
    "staff_bonus": (staff.staff_bonus_job, staff.STAFF_BONUS_SQL),
    "staff_level_band": (staff.staff_level_band_job, staff.STAFF_LEVEL_BAND_SQL),
    "department_payroll_share": (staff.department_payroll_share_job, staff.DEPARTMENT_PAYROLL_SHARE_SQL),
    "staff_in_located_departments": (staff.staff_in_located_departments_job,
                                     staff.STAFF_IN_LOCATED_DEPARTMENTS_SQL),
    "staff_salary_update": (staff.staff_salary_update_job, staff.STAFF_SALARY_UPDATE_SQL),
    "load_staff_table": (staff.load_staff_table_job, staff.LOAD_STAFF_TABLE_SQL),
    "purchases_as_of": (incremental.purchases_as_of_job, incremental.PURCHASES_AS_OF_SQL),
    "backfill_daily_sales": (incremental.backfill_daily_sales_job, incremental.BACKFILL_DAILY_SALES_SQL),
    "backfill_hourly_device_stats": (incremental.backfill_hourly_device_stats_job,
                                     incremental.BACKFILL_HOURLY_DEVICE_STATS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    path = f"{data_root}/{folder}"
    df = job(spark, path)
    columns, expected = duck_rows(path, sql)
    assert df.columns == columns
    assert rows(df) == expected
