"""Merge the period's accepted purchases into the reward balance table.

``merge_landed`` writes the merged balances as a new version of the table and
records which source files went in, so each purchase counts once. The same merged DataFrame can feed ``MERGE INTO`` on a table format that
supports it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import amount, reward_identity, reward_points
from shopflow.operators.validate import with_reason
from shopflow.session import exists, fresh_folder, read_table
from shopflow.sinks.destinations import write_batch


def period_purchases(landed: DataFrame) -> DataFrame:
    """Per customer id: points, spend, latest purchase and the identity of the latest landed row.

    Only rows the landed-file job accepts count, and only with a customer id.
    """
    accepted = with_reason(landed).filter(F.col("reason").isNull() & F.col("customerId").isNotNull())
    total = amount()
    return (
        accepted.select(
            "customerId",
            reward_points(total).cast("bigint").alias("points"),
            total.alias("spend"),
            "purchaseDate",
            F.struct("landedAt", "record_id").alias("landing"),
            reward_identity().alias("identity"),
        )
        .groupBy("customerId")
        .agg(
            F.sum("points").alias("points"),
            F.sum("spend").alias("spend"),
            F.max("purchaseDate").alias("last_purchase"),
            F.max_by("identity", "landing").alias("identity"),
        )
    )


def merge_balances(balances: DataFrame, purchases: DataFrame, updated_at=None) -> DataFrame:
    """Balances after the period: existing customers add their purchases, new ones are inserted."""
    updated_at = F.current_timestamp() if updated_at is None else updated_at
    joined = balances.alias("b").join(purchases.alias("p"), "customerId", "full_outer")
    bought = F.col("p.points").isNotNull()
    return joined.select(
        "customerId",
        F.coalesce(F.col("b.rewardName"), F.col("p.identity")).alias("rewardName"),
        F.when(bought, F.coalesce(F.col("b.totalRewardPoints"), F.lit(0)) + F.col("p.points"))
        .otherwise(F.col("b.totalRewardPoints"))
        .alias("totalRewardPoints"),
        F.when(bought, F.coalesce(F.col("b.purchaseTotal"), F.lit(0.0)) + F.col("p.spend"))
        .otherwise(F.col("b.purchaseTotal"))
        .alias("purchaseTotal"),
        F.greatest(F.col("b.lastPurchaseDate"), F.col("p.last_purchase")).alias("lastPurchaseDate"),
        F.when(bought, updated_at).otherwise(F.col("b.updatedAt")).alias("updatedAt"),
    )


BALANCE_COLUMNS = ["customerId", "rewardName", "totalRewardPoints", "purchaseTotal", "lastPurchaseDate", "updatedAt"]
BALANCES_SCHEMA = "customerId string, rewardName string, totalRewardPoints bigint, purchaseTotal double, lastPurchaseDate timestamp, updatedAt timestamp, batch_id bigint"
MERGED_FILES_SCHEMA = "sourceFile string, batch_id bigint"


def _balances(table_dir: str) -> str:
    return os.path.join(table_dir, "balances")


def _merged_files(table_dir: str) -> str:
    return os.path.join(table_dir, "merged_files")


def read_balances(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest version of the balance table."""
    versions = spark.read.schema(BALANCES_SCHEMA).parquet(_balances(table_dir))
    return versions.filter(F.col("batch_id") == versions.agg(F.max("batch_id")).first()[0]).select(*BALANCE_COLUMNS)


def merge_landed(spark: SparkSession, opening: DataFrame, landed: DataFrame, table_dir: str) -> DataFrame:
    """Merge landed purchase files into the balance table at ``table_dir``, each file once.

    The first run starts from the ``opening`` balances and later ones from the
    table's latest version. The source files merged are recorded beside it, and
    a run skips those, so running again on the same input changes no balance. A
    version counts once its files are recorded; one that a broken run left is
    replaced.
    """
    version, current, fresh = 0, opening, landed
    if exists(spark, _merged_files(table_dir)):
        merged = spark.read.schema(MERGED_FILES_SCHEMA).parquet(_merged_files(table_dir))
        last = merged.agg(F.max("batch_id")).first()[0]
        if last is not None:
            version = last + 1
            done = merged.select(F.col("sourceFile").alias("done")).distinct()
            fresh = landed.join(done, F.col("sourceFile").eqNullSafe(F.col("done")), "left_anti")
            versions = spark.read.schema(BALANCES_SCHEMA).parquet(_balances(table_dir))
            current = versions.filter(F.col("batch_id") == last).select(*BALANCE_COLUMNS)
            if fresh.isEmpty():
                return current
    write_batch(merge_balances(current, period_purchases(fresh)), _balances(table_dir), version)
    write_batch(fresh.select("sourceFile").distinct(), _merged_files(table_dir), version)
    return read_balances(spark, table_dir)


def upsert_reward_balances(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """The reward balances after merging the landed purchases that were not merged before."""
    table_dir = table_dir or os.path.join(fresh_folder(spark, "balances"), "reward_balances")
    return merge_landed(spark, read_table(spark, tables_dir, "reward_balances"), read_table(spark, tables_dir, "purchase_rows"), table_dir)


_NAN = "isnan(CAST(CAST(price * quantity AS VARCHAR) AS DOUBLE))"
_POINTS = (
    f"(CASE WHEN {_NAN} THEN 0 ELSE CAST(trunc(greatest(least(price * quantity, 2147483647.0), -2147483648.0)) AS BIGINT) END)"
)
_ACCEPTED = (
    "creditCardNumber IS NOT NULL AND NOT (purchaseDate IS NULL AND ((price > 5.0 AND NOT "
    "isnan(CAST(CAST(price AS VARCHAR) AS DOUBLE))) OR employeeId = '50')) AND department IS NOT NULL "
    "AND employeeId IS NOT NULL AND customerId IS NOT NULL"
)

MERGED_BALANCES_SQL = f"""
WITH p AS (
  SELECT customerId, sum({_POINTS}) AS points, sum(price * quantity) AS spend, max(purchaseDate) AS last_purchase,
         arg_max(coalesce(lastName, 'null') || ',' || coalesce(firstName, 'null'), (landedAt, record_id)) AS identity
  FROM purchase_rows WHERE {_ACCEPTED} GROUP BY 1)
SELECT coalesce(b.customerId, p.customerId) AS customerId, coalesce(b.rewardName, p.identity) AS rewardName,
       CASE WHEN p.points IS NULL THEN b.totalRewardPoints ELSE coalesce(b.totalRewardPoints, 0) + p.points END
         AS totalRewardPoints,
       CASE WHEN p.points IS NULL THEN b.purchaseTotal ELSE coalesce(b.purchaseTotal, 0.0) + p.spend END AS purchaseTotal,
       CASE WHEN b.lastPurchaseDate IS NULL THEN p.last_purchase WHEN p.last_purchase IS NULL THEN b.lastPurchaseDate
            ELSE greatest(b.lastPurchaseDate, p.last_purchase) END AS lastPurchaseDate
FROM reward_balances b FULL OUTER JOIN p ON b.customerId = p.customerId
"""
