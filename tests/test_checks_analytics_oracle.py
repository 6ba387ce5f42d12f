"""Checks, versions and analytics match their reference SQL."""

import pytest

from ledgerloom.jobs import analytics, quality
from ledgerloom.plans import analytics_sql, check_sql
from tests.model_reference import models
from tests.oracle import assert_same, duck_rows, norm_rows, spark_rows

CASES = [
    (quality.check_unique_job, check_sql.CHECK_UNIQUE_SQL, False),
    (quality.check_not_null_job, check_sql.CHECK_NOT_NULL_SQL, False),
    (quality.check_relationship_job, check_sql.CHECK_RELATIONSHIP_SQL, False),
    (quality.check_range_job, check_sql.CHECK_RANGE_SQL, False),
    (quality.check_valid_email_job, check_sql.CHECK_VALID_EMAIL_SQL, False),
    (quality.check_non_negative_amount_job, check_sql.CHECK_NON_NEGATIVE_AMOUNT_SQL, False),
    (quality.staging_quality_checks_job, check_sql.STAGING_QUALITY_CHECKS_SQL, True),
    (quality.mart_quality_checks_job, check_sql.MART_QUALITY_CHECKS_SQL, True),
    (quality.quality_report_job, check_sql.QUALITY_REPORT_SQL, True),
    (analytics.latest_order_versions_job, analytics_sql.LATEST_ORDER_VERSIONS_SQL, False),
    (analytics.latest_customer_versions_job, analytics_sql.LATEST_CUSTOMER_VERSIONS_SQL, False),
    (analytics.customer_history_scd2_job, analytics_sql.CUSTOMER_HISTORY_SCD2_SQL, False),
    (analytics.staging_order_rejects_job, analytics_sql.STAGING_ORDER_REJECTS_SQL, False),
    (analytics.staging_customer_rejects_job, analytics_sql.STAGING_CUSTOMER_REJECTS_SQL, False),
    (analytics.raw_duplicate_rows_job, analytics_sql.RAW_DUPLICATE_ROWS_SQL, False),
    (analytics.orphan_orders_report_job, analytics_sql.ORPHAN_ORDERS_REPORT_SQL, False),
    (analytics.shared_email_customers_job, analytics_sql.SHARED_EMAIL_CUSTOMERS_SQL, False),
    (analytics.late_arrivals_by_month_job, analytics_sql.LATE_ARRIVALS_BY_MONTH_SQL, False),
    (analytics.freshness_missing_runs_job, analytics_sql.FRESHNESS_MISSING_RUNS_SQL, False),
    (analytics.customer_cohort_retention_job, analytics_sql.CUSTOMER_COHORT_RETENTION_SQL, False),
    (analytics.segment_migration_job, analytics_sql.SEGMENT_MIGRATION_SQL, False),
    (analytics.customer_rfm_scores_job, analytics_sql.CUSTOMER_RFM_SCORES_SQL, False),
    (analytics.customer_running_revenue_job, analytics_sql.CUSTOMER_RUNNING_REVENUE_SQL, False),
    (analytics.order_interpurchase_gaps_job, analytics_sql.ORDER_INTERPURCHASE_GAPS_SQL, False),
    (analytics.stage_load_backlog_job, analytics_sql.STAGE_LOAD_BACKLOG_SQL, False),
    (analytics.customer_identity_clusters_job, analytics_sql.CUSTOMER_IDENTITY_CLUSTERS_SQL, False),
    (analytics.fact_count_drift_job, analytics_sql.FACT_COUNT_DRIFT_SQL, False),
    (analytics.order_status_spellings_job, analytics_sql.ORDER_STATUS_SPELLINGS_SQL, False),
    (analytics.customer_attributes_as_of_job, analytics_sql.CUSTOMER_ATTRIBUTES_AS_OF_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql, ordered):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fact_of_newest_versions(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    newest = []
    for sql in (analytics_sql.LATEST_CUSTOMER_VERSIONS_SQL, analytics_sql.LATEST_ORDER_VERSIONS_SQL):
        columns, rows = duck_rows(data_dir, sql)
        newest.append([dict(zip(columns, row)) for row in rows])
    _, fact = models(*newest)
    columns, got = spark_rows(analytics.fct_orders_latest_only_job(spark, data_dir))
    expected = [tuple(row[c].replace(tzinfo=None) if c == "loaded_at" else row[c] for c in columns) for row in fact]
    assert norm_rows(got) == norm_rows(expected)
