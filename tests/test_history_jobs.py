"""History and deduplication jobs equal their DuckDB statements at sf0.01."""

import pytest

from shopflow.plans import history_jobs as hj
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (hj.running_reward_points, hj.RUNNING_REWARD_POINTS_SQL),
    (hj.days_since_last_purchase, hj.DAYS_SINCE_LAST_PURCHASE_SQL),
    (hj.purchase_gap_histogram, hj.PURCHASE_GAP_HISTOGRAM_SQL),
    (hj.distinct_purchases, hj.DISTINCT_PURCHASES_SQL),
    (hj.distinct_patterns, hj.DISTINCT_PATTERNS_SQL),
    (hj.distinct_rewards, hj.DISTINCT_REWARDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    df = job(spark, sf_dir)
    cols = df.columns
    assert_same_rows(spark_rows(df, cols), duck_rows(duck, sql, cols))
