"""Jobs over the landed purchases that are about people: who customers are, what they buy together, how many come back, and whom to audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import buyers, item_sets, linkage, suspicion
from shopflow.session import fresh_folder, read_table

JANUARY = (dt.date(2026, 1, 1), dt.date(2026, 1, 31))
FEBRUARY = (dt.date(2026, 2, 1), dt.date(2026, 2, 28))


def link_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person behind each purchase, by id, names and card."""
    return linkage.link_customers(read_table(spark, tables_dir, "purchase_rows"))


def item_sets_bought_together(spark: SparkSession, tables_dir: str, min_customers: int = 3, one_in: int = 1250) -> DataFrame:
    """Sets of three and more items that the same customers buy."""
    return item_sets.item_sets(read_table(spark, tables_dir, "purchase_rows"), min_customers, one_in)


def store_buyers_of_periods(
    spark: SparkSession, tables_dir: str, first: buyers.Period = JANUARY, second: buyers.Period = FEBRUARY, summaries: str | None = None
) -> DataFrame:
    """Customers of each store in two periods, from the summaries stored at ``summaries``; without a path they are made first."""
    if summaries is None:
        summaries = fresh_folder(spark, "store_buyers")
        buyers.daily_buyers(read_table(spark, tables_dir, "purchase_rows")).write.parquet(summaries)
    return buyers.buyers_of_periods(spark.read.schema("storeId string, day date, buyers binary").parquet(summaries), first, second)


def employees_to_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees by how unlikely their number of purchases without takings is."""
    return suspicion.employees_to_audit(read_table(spark, tables_dir, "purchase_rows"))


# DuckDB statement with the exact numbers, over a view named purchase_rows.
STORE_BUYERS_SQL = """
WITH visits AS (
  SELECT storeId, customerId, bool_or(purchaseDate < '2026-02-01') AS first, bool_or(purchaseDate >= '2026-02-01') AS second
  FROM purchase_rows
  WHERE storeId IS NOT NULL AND customerId IS NOT NULL AND purchaseDate >= '2026-01-01' AND purchaseDate < '2026-03-01'
  GROUP BY 1, 2)
SELECT storeId, count(*) FILTER (WHERE first) AS buyers_first, count(*) FILTER (WHERE second) AS buyers_second,
       count(*) FILTER (WHERE first AND second) AS buyers_both, count(*) AS buyers_either
FROM visits GROUP BY 1
"""
