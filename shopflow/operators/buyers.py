"""How many customers a store had in any period, from small summaries instead of purchases.

For every store and day a theta sketch of its customers is stored. Sketches of any
days can be united and intersected, so two periods are compared without reading
the purchases again. A sketch counts exactly up to ``2 ** SKETCH_BITS`` customers and
is off by about 1.6% of all customers of both periods beyond that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import utc_day

SKETCH_BITS = 12
Period = tuple[dt.date, dt.date]  # first and last day, both included


def daily_buyers(purchases: DataFrame) -> DataFrame:
    """``storeId``, ``day`` (UTC) and a sketch of the ``buyers``; rows without store, customer or date are left out."""
    rows = purchases.filter("storeId is not null and customerId is not null and purchaseDate is not null")
    return rows.groupBy("storeId", utc_day("purchaseDate").alias("day")).agg(F.theta_sketch_agg("customerId", SKETCH_BITS).alias("buyers"))


def buyers_of_periods(summaries: DataFrame, first: Period, second: Period) -> DataFrame:
    """Per store the customers of the first and of the second period, of both, and of either."""
    during = lambda period: F.when(F.col("day").between(*map(F.lit, period)), F.col("buyers"))
    stores = summaries.filter(during(first).isNotNull() | during(second).isNotNull()).groupBy("storeId")
    stores = stores.agg(F.theta_union_agg(during(first), SKETCH_BITS).alias("a"), F.theta_union_agg(during(second), SKETCH_BITS).alias("b"))
    size = F.theta_sketch_estimate
    return stores.select(
        "storeId", size("a").alias("buyers_first"), size("b").alias("buyers_second"),
        size(F.theta_intersection("a", "b")).alias("buyers_both"), size(F.theta_union("a", "b", SKETCH_BITS)).alias("buyers_either"),
    )
