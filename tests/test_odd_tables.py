"""Every batch job runs on the odd tables (nulls, repeated rows and keys) with its declared columns."""

import pytest

from shopflow.plans import balances, fan_out, history_jobs, offsets, purchase_files, topic_jobs

JOBS = [
    purchase_files.mask_card, purchase_files.top_items_per_zip, purchase_files.customer_spend_summary,
    purchase_files.approx_amount_quantiles_per_department, history_jobs.running_reward_points,
    history_jobs.days_since_last_purchase, history_jobs.distinct_purchases, topic_jobs.decode_json,
    topic_jobs.decode_with_fallback, topic_jobs.replay_quarantine, topic_jobs.unknown_field_report,
    topic_jobs.late_purchases, topic_jobs.reread_reward_topic, fan_out.fan_out_job,
    fan_out.restart_from_committed_offsets, offsets.consumer_lag, offsets.commit_offsets_after_run,
    balances.upsert_reward_balances,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_runs_on_odd_tables(spark, odd_dir, job):
    df = job(spark, odd_dir)
    rows = df.collect()
    assert rows and all(len(r) == len(df.columns) for r in rows)
