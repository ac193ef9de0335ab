"""Each job over the landed purchase files equals its DuckDB statement at sf0.01."""

import pytest

from shopflow.plans import purchase_files as pf
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (pf.mask_card, pf.MASKED_PURCHASES_SQL),
    (pf.purchase_patterns, pf.PATTERNS_SQL),
    (pf.purchase_rewards, pf.REWARDS_SQL),
    (pf.filter_price, pf.HIGH_PRICE_PURCHASES_SQL),
    (pf.rekey_by_time, pf.TIME_KEYS_SQL),
    (pf.route_by_department, pf.DEPARTMENT_ROUTES_SQL),
    (pf.filter_department, pf.ELECTRONICS_PURCHASES_SQL),
    (pf.filter_employee, pf.EMPLOYEE_AUDIT_ROWS_SQL),
    (pf.weak_masks, pf.WEAK_MASKS_SQL),
    (pf.zip_daily_amounts, pf.ZIP_DAILY_AMOUNTS_SQL),
    (pf.top_items_per_zip, pf.TOP_ITEMS_PER_ZIP_SQL),
    (pf.route_daily_totals, pf.ROUTE_DAILY_TOTALS_SQL),
    (pf.store_daily_purchases, pf.STORE_DAILY_PURCHASES_SQL),
    (pf.customer_spend_summary, pf.CUSTOMER_SPEND_SUMMARY_SQL),
    (pf.employee_daily_activity, pf.EMPLOYEE_DAILY_ACTIVITY_SQL),
    (pf.monthly_reward_statement, pf.MONTHLY_REWARD_STATEMENT_SQL),
    (pf.reward_totals, pf.REWARD_TOTALS_SQL),
    (pf.namesake_collisions, pf.NAMESAKE_COLLISIONS_SQL),
    (pf.approx_distinct_customers_per_zip, pf.DISTINCT_CUSTOMERS_PER_ZIP_SQL),
    (pf.card_suffix_sharing, pf.CARD_SUFFIX_SHARING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    df = job(spark, sf_dir)
    cols = df.columns
    assert_same_rows(spark_rows(df, cols), duck_rows(duck, sql, cols))
