"""Grouped reports over purchases.

Every report is a hash aggregation with map-side partial aggregation, so a hot
customer, zip code or store collapses to one partial row per input partition
before the shuffle. Distinct counts use Spark's two-phase distinct aggregation,
which first shuffles on (group, value) and only then on the group, so a hot
group is spread over its distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import amount, reward_identity, reward_points, utc_day, utc_month
from shopflow.operators.transforms import route_column


def _dated(df: DataFrame) -> DataFrame:
    return df.filter(F.col("purchaseDate").isNotNull()).withColumn("day", utc_day("purchaseDate"))


def zip_daily_amounts(df: DataFrame) -> DataFrame:
    """Purchases and amount per zip code and UTC day; a null zip code is its own group."""
    return (
        _dated(df)
        .groupBy("zipCode", "day")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum(amount()).alias("amount"))
    )


def top_items_per_zip(df: DataFrame, k: int = 3) -> DataFrame:
    """The k items with the largest total amount per zip code.

    Ties go to the smaller item text. The rank filter lets Spark insert a
    partial window group limit before the shuffle, so each map task sends at
    most k items per zip code however hot the zip code is.
    """
    totals = (
        df.select("zipCode", F.col("itemPurchased").alias("item"), amount().alias("amount"))
        .filter(F.col("zipCode").isNotNull() & F.col("item").isNotNull() & ~F.isnan("amount"))
        .groupBy("zipCode", "item")
        .agg(F.sum("amount").alias("amount"))
    )
    w = Window.partitionBy("zipCode").orderBy(F.col("amount").desc(), F.col("item").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("zipCode", F.col("rank").cast("int").alias("rank"), "item", "amount")
    )


def route_daily_totals(df: DataFrame) -> DataFrame:
    """Purchases, units and amount per department route and UTC day; unrouted rows are left out."""
    return (
        _dated(df)
        .withColumn("route", route_column())
        .filter(F.col("route").isNotNull())
        .groupBy("route", "day")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum(F.col("quantity").cast("bigint")).alias("units"),
            F.sum(amount()).alias("amount"),
        )
    )


def store_daily_purchases(df: DataFrame) -> DataFrame:
    """Purchases and amount per store (exact text) and UTC day."""
    return (
        _dated(df.filter(F.col("storeId").isNotNull()))
        .groupBy("storeId", "day")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum(amount()).alias("amount"))
    )


def customer_spend_summary(df: DataFrame) -> DataFrame:
    """Per customer id: purchases, amount, first and last purchase and distinct items."""
    return (
        df.filter(F.col("customerId").isNotNull())
        .groupBy("customerId")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum(amount()).alias("amount"),
            F.min("purchaseDate").alias("first_purchase"),
            F.max("purchaseDate").alias("last_purchase"),
            F.countDistinct("itemPurchased").alias("items"),
        )
    )


def employee_daily_activity(df: DataFrame) -> DataFrame:
    """Per employee id (exact text) and UTC day: purchases, amount and distinct customers."""
    return (
        _dated(df.filter(F.col("employeeId").isNotNull()))
        .groupBy("employeeId", "day")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum(amount()).alias("amount"),
            F.countDistinct("customerId").alias("customers"),
        )
    )


def monthly_reward_statement(df: DataFrame) -> DataFrame:
    """Purchases and reward points per reward identity and UTC calendar month."""
    return (
        df.filter(F.col("purchaseDate").isNotNull())
        .select(
            reward_identity().alias("customerId"),
            utc_month("purchaseDate").alias("month"),
            reward_points(amount()).cast("bigint").alias("points"),
        )
        .groupBy("customerId", "month")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("points").alias("points"))
    )


def reward_totals(df: DataFrame) -> DataFrame:
    """Points, spend, purchases and last purchase per reward identity."""
    total = amount()
    return (
        df.select(
            reward_identity().alias("customerId"),
            total.alias("purchaseTotal"),
            reward_points(total).cast("bigint").alias("points"),
            "purchaseDate",
        )
        .groupBy("customerId")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum("points").alias("total_points"),
            F.sum("purchaseTotal").alias("purchase_total"),
            F.max("purchaseDate").alias("last_purchase"),
        )
    )


def namesake_collisions(df: DataFrame) -> DataFrame:
    """Reward identities used by two or more distinct customer ids."""
    return (
        df.select(reward_identity().alias("identity"), "customerId")
        .groupBy("identity")
        .agg(F.countDistinct("customerId").alias("customers"), F.count(F.lit(1)).alias("purchases"))
        .filter(F.col("customers") >= 2)
        .select(F.col("identity").alias("customerId"), "customers", "purchases")
    )


def distinct_customers_per_zip(df: DataFrame) -> DataFrame:
    """Distinct non-null customer ids per non-null zip code.

    The count is exact: a two-phase distinct aggregation costs one shuffle of
    (zip, customer) pairs, already reduced map-side, and it needs no error
    budget.
    """
    return (
        df.filter(F.col("zipCode").isNotNull())
        .groupBy("zipCode")
        .agg(F.countDistinct("customerId").alias("customers"))
    )


def amount_quantiles_per_department(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile amounts per department as spelled.

    ``percentile_approx`` keeps a mergeable quantile summary per group, built
    map-side, and returns actual amounts whose rank is within n / accuracy of
    the target rank.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        df.select("department", amount().alias("amount"))
        .filter(F.col("department").isNotNull() & ~F.isnan("amount"))
        .groupBy("department")
        .agg(q.alias("q"))
        .select("department", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def top_items(df: DataFrame, k: int = 10) -> DataFrame:
    """The k most purchased items with their row counts.

    Counts are exact (one partially aggregated shuffle on the item) and the
    global top k is taken with a map-side top-k before the final merge, so
    no task holds more than k candidates from another.
    """
    return (
        df.filter(F.col("itemPurchased").isNotNull())
        .groupBy(F.col("itemPurchased").alias("item"))
        .agg(F.count(F.lit(1)).alias("purchases"))
        .orderBy(F.col("purchases").desc(), F.col("item").asc())
        .limit(k)
    )


def card_suffix_sharing(df: DataFrame) -> DataFrame:
    """Masked cards whose visible part is shared by two or more customer ids.

    A privacy check on masking: such cards still link purchases across
    customers. Cards masked to plain 'xxxx' show nothing and are left out.
    """
    from shopflow.functions import masked_card

    return (
        df.select(masked_card("creditCardNumber").alias("masked_card"), "customerId")
        .filter(F.col("masked_card").startswith("xxxx-xxxx-xxxx-"))
        .groupBy("masked_card")
        .agg(F.countDistinct("customerId").alias("customers"), F.count(F.lit(1)).alias("purchases"))
        .filter(F.col("customers") >= 2)
    )
