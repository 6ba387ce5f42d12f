"""Models and reports match their reference SQL on the shared tables and on the odd copy."""

import pytest

from ledgerloom.jobs import models, reports
from ledgerloom.plans import model_sql, report_sql
from tests.oracle import assert_same

CASES = [
    (models.stg_customers_job, model_sql.STG_CUSTOMERS_SQL, False),
    (models.stg_orders_job, model_sql.STG_ORDERS_SQL, False),
    (models.int_customer_orders_job, "SELECT * FROM int_customer_orders", False),
    (models.dim_customers_job, "SELECT * FROM dim_customers", False),
    (models.fct_orders_job, "SELECT * FROM fct_orders", False),
    (reports.segment_monthly_revenue_job, report_sql.SEGMENT_MONTHLY_REVENUE_SQL, True),
    (reports.daily_revenue_job, report_sql.DAILY_REVENUE_SQL, False),
    (reports.trailing_customer_revenue_job, report_sql.TRAILING_CUSTOMER_REVENUE_SQL, False),
    (reports.freshness_metrics_job, report_sql.FRESHNESS_METRICS_SQL, False),
    (reports.currency_monthly_revenue_job, report_sql.CURRENCY_MONTHLY_REVENUE_SQL, False),
    (reports.monthly_revenue_rollup_job, report_sql.MONTHLY_REVENUE_ROLLUP_SQL, False),
    (reports.top_customers_by_revenue_job, report_sql.TOP_CUSTOMERS_BY_REVENUE_SQL, True),
    (reports.cancellation_rate_by_segment_job, report_sql.CANCELLATION_RATE_BY_SEGMENT_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql, ordered):
    data_dir = f"{data_root}/{folder}"
    n = assert_same(job(spark, data_dir), data_dir, sql, ordered=ordered)
    assert n > 0
