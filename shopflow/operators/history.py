"""Per-identity purchase history: running reward points and days since the previous purchase.

Both are ordered scans within a key (the reward identity), ordered by purchase
date (nulls first) and then record id. A plain window partitioned by the key
would put a hot key, which may hold a third of all rows, into one task. The
scan here never does:

1. Range-partition the rows on (key, date, record id). The range bounds are
   sampled from the data, so a hot key is cut into many evenly sized
   partitions.
2. Within each (range partition, key) group, take the local running sum and
   the previous row's date with an ordinary window. Every group is at most
   one range partition in size.
3. Only a group that starts or ends a range partition can continue a key from
   another partition, so there are at most two such edge groups per
   partition. Their last rows (at most 2 x partitions rows, a bound that does
   not grow with the data) give each edge group the sum of the key's earlier
   groups and the date of the key's row just before it. That small table is
   broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import amount, reward_identity, reward_points, utc_day
from shopflow.session import reliable_checkpoint

_PART = "_range_part"


def ordered_scan(
    df: DataFrame,
    key: str,
    date: str = "purchaseDate",
    tiebreak: str = "record_id",
    value: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``running_total`` (sum of ``value`` up to and including each row, as bigint)
    and ``previous_date`` (``date`` of the key's previous row, null for the first).
    """
    order = [F.col(date).asc_nulls_first(), F.col(tiebreak).asc()]
    val = F.col(value).cast("bigint") if value else F.lit(0).cast("bigint")
    keyed = df.withColumn("_value", val)
    # Without an explicit count, adaptive execution may merge adjacent small
    # range partitions; merged partitions stay in key order.
    spec = [F.col(key).asc(), *order]
    ranged = keyed.repartitionByRange(partitions, *spec) if partitions else keyed.repartitionByRange(*spec)
    ranged = ranged.withColumn(_PART, F.spark_partition_id())

    w = Window.partitionBy(_PART, key).orderBy(*order)
    local = (
        ranged.withColumn("_local_total", F.sum("_value").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_local_previous", F.lag(date).over(w))
        .withColumn("_group_first", F.row_number().over(w) == 1)
        .withColumn("_group_last", F.lead(tiebreak).over(w).isNull())
    )
    # Range bounds come from a sample; materialising the scanned rows once
    # makes every branch below see the same range partition of each row.
    local = reliable_checkpoint(local)

    bounds = local.groupBy(_PART).agg(F.min(key).alias("_key_min"), F.max(key).alias("_key_max"))
    edges = (
        local.filter("_group_last")
        .join(F.broadcast(bounds), _PART)
        .filter((F.col(key) == F.col("_key_min")) | (F.col(key) == F.col("_key_max")))
        .select(_PART, key, F.col("_local_total").alias("_group_total"), F.col(date).alias("_group_last_date"))
    )
    earlier = Window.partitionBy(key).orderBy(_PART)
    carried = edges.select(
        _PART,
        key,
        F.sum("_group_total").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried_total"),
        F.lag("_group_last_date").over(earlier).alias("_carried_date"),
    )

    out = local.join(F.broadcast(carried), [_PART, key], "left")
    previous = F.when(F.col("_group_first"), F.col("_carried_date")).otherwise(F.col("_local_previous"))
    out = out.withColumn("running_total", F.col("_local_total") + F.coalesce("_carried_total", F.lit(0).cast("bigint")))
    out = out.withColumn("previous_date", previous)
    return out.drop(_PART, "_value", "_local_total", "_local_previous", "_group_first", "_group_last", "_carried_total", "_carried_date")


def _rewards_by_identity(df: DataFrame) -> DataFrame:
    return df.select(
        "record_id",
        reward_identity().alias("customerId"),
        "purchaseDate",
        reward_points(amount()).alias("points"),
    )


def running_reward_points(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each purchase with the running total of its reward identity's points up to and including it."""
    scanned = ordered_scan(_rewards_by_identity(df), "customerId", value="points", partitions=partitions)
    return scanned.select("record_id", "customerId", F.col("running_total").alias("running_points"))


def days_since_last_purchase(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each purchase with the UTC calendar days since its reward identity's previous purchase.

    0 for the identity's first purchase and whenever either date is null.
    """
    scanned = ordered_scan(_rewards_by_identity(df), "customerId", partitions=partitions)
    days = F.datediff(utc_day("purchaseDate"), utc_day("previous_date"))
    return scanned.select("record_id", "customerId", F.coalesce(days, F.lit(0)).cast("int").alias("days"))


def purchase_gap_histogram(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Purchases counted by days since the same reward identity's previous purchase."""
    return days_since_last_purchase(df, partitions).groupBy("days").agg(F.count(F.lit(1)).alias("purchases"))
