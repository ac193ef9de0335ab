"""Jobs that relate a customer's purchases to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import affinity
from shopflow.operators.records import validated
from shopflow.operators.transforms import route_column
from shopflow.session import read_table
from shopflow.sources.topic import filter_decoded, once_per_record, read_topic


def coffee_before_electronics(spark: SparkSession, tables_dir: str, within_hours: float = 24) -> DataFrame:
    """Each electronics purchase with the customer's latest coffee purchase shortly before it."""
    routed = validated(read_topic(spark, tables_dir)).withColumn("route", route_column())
    # Only routed purchases are shuffled, and of them only what the search needs.
    kept = filter_decoded(routed, F.col("reason").isNull() & F.col("route").isNotNull())
    purchases = once_per_record(kept.select("record_id", "customerId", "purchaseDate", "route"))
    return affinity.latest_before(purchases, within_hours=within_hours).withColumnRenamed("earlier_record_id", "coffee_record_id")


def items_bought_together(spark: SparkSession, tables_dir: str, min_customers: int = 2) -> DataFrame:
    """Pairs of items with common buyers, and how much more often than by chance."""
    return affinity.bought_together(read_table(spark, tables_dir, "purchase_rows"), min_customers)


def recommend_items(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Up to ``n`` items for each customer, by what other customers buy together."""
    return affinity.recommended_items(read_table(spark, tables_dir, "purchase_rows"), n)


# DuckDB statements of the same results, over a view named purchase_rows.
ITEM_PAIRS_SQL = """
WITH bought AS (
  SELECT DISTINCT customerId, itemPurchased AS item FROM purchase_rows WHERE customerId IS NOT NULL AND itemPurchased IS NOT NULL),
buyers AS (SELECT item, count(*) AS n FROM bought GROUP BY 1),
pairs AS (
  SELECT x.item AS item_a, y.item AS item_b, count(*) AS customers
  FROM bought x JOIN bought y ON x.customerId = y.customerId AND x.item < y.item GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT item_a, item_b, customers,
       CAST(customers AS DOUBLE) * (SELECT count(DISTINCT customerId) FROM bought) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN buyers a ON a.item = item_a JOIN buyers b ON b.item = item_b
"""

RECOMMENDED_ITEMS_SQL = """
WITH bought AS (
  SELECT DISTINCT customerId, itemPurchased AS item FROM purchase_rows WHERE customerId IS NOT NULL AND itemPurchased IS NOT NULL),
buyers AS (SELECT item, count(*) AS n FROM bought GROUP BY 1),
alike AS (
  SELECT x.item AS has, y.item AS other, count(*) / sqrt(any_value(a.n)::DOUBLE * any_value(b.n)) AS likeness
  FROM bought x JOIN bought y ON x.customerId = y.customerId AND x.item <> y.item
  JOIN buyers a ON a.item = x.item JOIN buyers b ON b.item = y.item GROUP BY 1, 2),
scores AS (
  SELECT customerId, other AS item, round(sum(likeness), 6) AS score
  FROM bought JOIN alike ON item = has GROUP BY 1, 2)
SELECT customerId, CAST(row_number() OVER (PARTITION BY customerId ORDER BY score DESC, item) AS INTEGER) AS rank, item, score
FROM scores ANTI JOIN bought USING (customerId, item) WHERE score > 0 QUALIFY rank <= 5
"""
