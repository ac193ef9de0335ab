"""History and deduplication jobs over the landed purchases (``purchase_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import dedupe, history
from shopflow.session import read_table


def _purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchase_rows")


def running_reward_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.running_reward_points(_purchases(spark, tables_dir))


def days_since_last_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.days_since_last_purchase(_purchases(spark, tables_dir))


def purchase_gap_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.purchase_gap_histogram(_purchases(spark, tables_dir))


def distinct_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe.distinct_purchases(_purchases(spark, tables_dir))


def distinct_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe.distinct_patterns(_purchases(spark, tables_dir))


def distinct_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe.distinct_rewards(_purchases(spark, tables_dir))


# DuckDB statements of the same results, over a view named purchase_rows.
_IDENTITY = "(coalesce(lastName, 'null') || ',' || coalesce(firstName, 'null'))"
_POINTS = (
    "(CASE WHEN isnan(CAST(CAST(price * quantity AS VARCHAR) AS DOUBLE)) THEN 0 ELSE "
    "CAST(trunc(greatest(least(price * quantity, 2147483647.0), -2147483648.0)) AS INTEGER) END)"
)
_ORDER = "ORDER BY purchaseDate ASC NULLS FIRST, record_id ASC"
_EARLIEST = "ORDER BY purchaseDate ASC NULLS LAST, record_id ASC"
_MASK = (
    "(CASE WHEN creditCardNumber IS NULL THEN NULL "
    "WHEN len(string_split(rtrim(creditCardNumber, '-'), '-')) < 4 THEN 'xxxx' "
    "ELSE 'xxxx-xxxx-xxxx-' || string_split(rtrim(creditCardNumber, '-'), '-')[4] END)"
)

RUNNING_REWARD_POINTS_SQL = f"""
SELECT record_id, {_IDENTITY} AS customerId,
       CAST(sum({_POINTS}) OVER (PARTITION BY {_IDENTITY} {_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_points
FROM purchase_rows
"""

DAYS_SINCE_LAST_PURCHASE_SQL = f"""
SELECT record_id, customerId,
       CAST(coalesce(CAST(timezone('UTC', purchaseDate) AS DATE) - CAST(timezone('UTC', prev) AS DATE), 0) AS INTEGER) AS days
FROM (SELECT record_id, purchaseDate, {_IDENTITY} AS customerId,
             lag(purchaseDate) OVER (PARTITION BY {_IDENTITY} {_ORDER}) AS prev FROM purchase_rows)
"""

PURCHASE_GAP_HISTOGRAM_SQL = f"""
SELECT days, count(*) AS purchases FROM ({DAYS_SINCE_LAST_PURCHASE_SQL}) GROUP BY 1
"""

DISTINCT_PURCHASES_SQL = f"""
SELECT record_id, copies FROM (
  SELECT record_id, count(*) OVER g AS copies, row_number() OVER (g {_EARLIEST}) AS rn
  FROM (SELECT *, {_MASK} AS masked FROM purchase_rows)
  WINDOW g AS (PARTITION BY firstName, lastName, customerId, masked, itemPurchased, department, employeeId,
                            quantity, price, zipCode, storeId))
WHERE rn = 1
"""

DISTINCT_PATTERNS_SQL = f"""
SELECT record_id, zipCode, item, date, amount, copies FROM (
  SELECT record_id, zipCode, itemPurchased AS item, purchaseDate AS date, price * quantity AS amount,
         count(*) OVER g AS copies, row_number() OVER (g {_EARLIEST}) AS rn
  FROM purchase_rows WINDOW g AS (PARTITION BY zipCode, itemPurchased, price * quantity))
WHERE rn = 1
"""

DISTINCT_REWARDS_SQL = f"""
SELECT record_id, customerId, purchaseTotal, totalRewardPoints, copies FROM (
  SELECT record_id, {_IDENTITY} AS customerId, price * quantity AS purchaseTotal, {_POINTS} AS totalRewardPoints,
         count(*) OVER g AS copies, row_number() OVER (g {_EARLIEST}) AS rn
  FROM purchase_rows WINDOW g AS (PARTITION BY {_IDENTITY}, price * quantity, {_POINTS}))
WHERE rn = 1
"""
