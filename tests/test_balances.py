"""The reward balance merge equals its DuckDB statement, and a rerun changes nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from shopflow.plans import balances
from shopflow.session import read_table
from tests.compare import assert_same_rows, duck_rows, spark_rows

COLUMNS = ["customerId", "rewardName", "totalRewardPoints", "purchaseTotal", "lastPurchaseDate"]


def test_merge_matches_sql(spark, sf_dir, duck):
    df = balances.upsert_reward_balances(spark, sf_dir)
    assert_same_rows(spark_rows(df, COLUMNS), duck_rows(duck, balances.MERGED_BALANCES_SQL, COLUMNS))


def test_each_landed_file_counts_once(spark, sf_dir):
    table = os.path.join(tempfile.mkdtemp(prefix="balances-"), "reward_balances")
    opening, landed = read_table(spark, sf_dir, "reward_balances"), read_table(spark, sf_dir, "purchase_rows")
    early = landed.filter("landedAt < '2026-02-10'").select("sourceFile").distinct()
    first = landed.join(early, "sourceFile", "left_semi")
    assert 0 < first.count() < landed.count()
    once = spark_rows(balances.merge_landed(spark, opening, first, table), COLUMNS)
    assert_same_rows(once, spark_rows(balances.merge_landed(spark, opening, first, table), COLUMNS))
    # A run over everything adds only the files that are new.
    whole = balances.merge_landed(spark, opening, landed, table).agg(F.sum("totalRewardPoints"), F.count("*")).first()
    fresh = balances.merge_balances(opening, balances.period_purchases(landed)).agg(F.sum("totalRewardPoints"), F.count("*")).first()
    assert whole == fresh
    assert_same_rows(spark_rows(balances.upsert_reward_balances(spark, sf_dir, table), COLUMNS), spark_rows(balances.read_balances(spark, table), COLUMNS))
