"""Who buys what else: purchases that follow another one, items that share their buyers, and what to recommend."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import reliable_checkpoint

# Items of one customer that are paired in one unit of work.
BASKET_BLOCK = 256
# What one unit of scoring holds at most, about: basket entries, and neighbours of items.
SCORED_ENTRIES, SCORED_NEIGHBOURS = 2_000_000, 1_000_000
# Fewer basket entries than this are not split further to keep all cores busy.
LEAST_ENTRIES = 20_000
# Likenesses that are added up at once.
ADDED_AT_ONCE = 2_000_000


def latest_before(purchases: DataFrame, first: str = "coffee", then: str = "electronics", within_hours: float = 24) -> DataFrame:
    """For each ``then`` purchase the same customer's latest ``first`` purchase at most ``within_hours`` earlier.

    ``purchases`` has ``record_id``, ``customerId``, ``purchaseDate`` and
    ``route``. Purchases at the same time count as earlier, and of several at
    one time the largest ``record_id`` is taken. Rows without a customer or a
    date are left out.

    Rows are dealt into ranges of customer and time, so a customer with a large
    share of all purchases spreads over many tasks. What a customer bought in
    earlier ranges is carried into the next: at most one row for each range.
    """
    rows = purchases.filter(F.col("route").isin(first, then) & F.col("customerId").isNotNull() & F.col("purchaseDate").isNotNull())
    rows = rows.select("record_id", "customerId", "purchaseDate", (F.col("route") == then).alias("_asks"))
    rows = rows.withColumn("_offer", F.when(~F.col("_asks"), F.struct("purchaseDate", "record_id")))
    order = ["purchaseDate", "_asks", "record_id"]
    ranged = rows.repartitionByRange("customerId", *order).withColumn("_range", F.spark_partition_id())
    so_far = Window.partitionBy("_range", "customerId").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Range bounds come from a sample; stored rows keep their range in both branches below.
    local = reliable_checkpoint(ranged.withColumn("_latest", F.max("_offer").over(so_far)))

    ranges = local.groupBy("customerId", "_range").agg(F.max("_offer").alias("_latest"))
    earlier = Window.partitionBy("customerId").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first customer of a range can come from an earlier one.
    carried = ranges.select("customerId", "_range", F.max("_latest").over(earlier).alias("_carried")).filter("_carried is not null")

    found = local.filter("_asks").join(F.broadcast(carried), ["customerId", "_range"], "left").withColumn("_found", F.coalesce("_latest", "_carried"))
    gap = F.unix_micros("purchaseDate") - F.unix_micros("_found.purchaseDate")
    return found.filter(gap <= int(within_hours * 3_600_000_000)).select(
        "record_id", "customerId", "purchaseDate", F.col("_found.record_id").alias("earlier_record_id"),
        (F.unix_millis("purchaseDate") - F.unix_millis("_found.purchaseDate")).alias("gap_ms"),
    )


def _baskets(purchases: DataFrame) -> DataFrame:
    """Each customer's items once; rows without a customer or an item are left out."""
    bought = purchases.filter(F.col("customerId").isNotNull() & F.col("itemPurchased").isNotNull())
    return reliable_checkpoint(bought.select("customerId", F.col("itemPurchased").alias("item")).distinct())


def _common_buyers(bought: DataFrame, min_customers: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Items with their ``buyers`` and a ``code``, baskets of codes, and the number of ``customers`` of each pair ``a < b``.

    Codes follow the order of the item texts. Items with too few buyers go before any pairing.
    A customer's items are cut into blocks, and each two blocks are paired on
    their own, so a customer who bought nearly everything spreads over many tasks.
    """
    items = bought.groupBy("item").agg(F.count("*").alias("buyers")).filter(F.col("buyers") >= min_customers)
    items = reliable_checkpoint(items.orderBy("item").withColumn("code", F.monotonically_increasing_id()))

    baskets = bought.join(items.select("item", "code"), "item").select("customerId", "code")
    blocks = baskets.groupBy("customerId").agg(F.ceil(F.count("*") / BASKET_BLOCK).cast("int").alias("blocks"))
    dealt = baskets.join(blocks, "customerId").withColumn("block", F.pmod(F.xxhash64("code"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    one = dealt.select("customerId", F.col("block").alias("left"), every.alias("right"), F.col("code").alias("a"))
    other = dealt.select("customerId", every.alias("left"), F.col("block").alias("right"), F.col("code").alias("b"))
    pairs = one.join(other, ["customerId", "left", "right"]).filter("a < b").groupBy("a", "b").agg(F.count("*").alias("customers"))
    return items, baskets, pairs.filter(F.col("customers") >= min_customers)


def bought_together(purchases: DataFrame, min_customers: int = 2) -> DataFrame:
    """Pairs of items that at least ``min_customers`` customers have both bought, and their lift.

    The lift is how many times more customers bought both than if the two were
    bought independently. Buying an item again changes nothing; rows without a
    customer or an item are left out.
    """
    bought = _baskets(purchases)
    customers = bought.agg(F.countDistinct("customerId")).first()[0]
    items, _, pairs = _common_buyers(bought, min_customers)

    named = lambda code: items.select(F.col("code").alias(code), F.struct("item", "buyers").alias(f"item_of_{code}"))
    pairs = pairs.join(named("a"), "a").join(named("b"), "b")
    independent = F.col("item_of_a.buyers").cast("double") * F.col("item_of_b.buyers")
    return pairs.select(
        F.col("item_of_a.item").alias("item_a"), F.col("item_of_b.item").alias("item_b"),
        "customers", (F.col("customers") * F.lit(float(customers)) / independent).alias("lift"),
    )


def _best_of(totals: np.ndarray, cells: np.ndarray, width: int, n: int) -> np.ndarray:
    """Places of each customer's ``n`` best totals above 0; a cell is a customer's number times ``width`` plus the item's."""
    order = np.lexsort((cells, -totals, cells // width))
    customer = cells[order] // width
    opens = np.flatnonzero(np.append(True, customer[1:] != customer[:-1])) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(opens, np.diff(np.append(opens, len(order))))
    return order[(rank < n) & (totals[order] > 0)]


def _best_scores(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Score the items of one range for the customers of one block, and keep the ``n`` best of each customer."""

    def score(baskets: pa.Table, neighbours: pa.Table) -> pa.Table:
        order = np.argsort(neighbours["has"].to_numpy(), kind="stable")
        has, starts = np.unique(neighbours["has"].to_numpy()[order], return_index=True)
        lengths = np.diff(np.append(starts, len(order)))
        items, column = np.unique(neighbours["other"].to_numpy()[order], return_inverse=True)
        likeness, width = neighbours["likeness"].to_numpy()[order], len(items)
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if width and baskets.num_rows:
            sizes, codes = pc.list_value_length(baskets["codes"]).to_numpy(), pc.list_flatten(baskets["codes"]).to_numpy()
            ends = np.append(0, np.cumsum(sizes))
            at = np.minimum(np.searchsorted(has, codes), len(has) - 1)
            summands = np.where(has[at] == codes, lengths[at], 0)
            own = np.minimum(np.searchsorted(items, codes), width - 1)
            sold = items[own] == codes
            before, first = np.append(0, np.cumsum(summands))[ends], 0
            while first < len(sizes):
                last = max(first + 1, int(np.searchsorted(before, before[first] + ADDED_AT_ONCE, side="right")) - 1)
                part = slice(ends[first], ends[last])
                row, count = np.repeat(np.arange(last - first), sizes[first:last]) * width, summands[part]
                skipped = np.cumsum(count) - count
                each = np.arange(count.sum()) + np.repeat(starts[at[part]] - skipped, count)
                cells, bought = np.repeat(row, count) + column[each], (row + own[part])[sold[part]]
                if (last - first) * width <= 4 * ADDED_AT_ONCE:
                    totals, cells = np.bincount(cells, likeness[each], (last - first) * width), np.arange((last - first) * width)
                    totals[bought] = 0
                else:  # few of the items are near to anything that a customer has
                    cells, place = np.unique(cells, return_inverse=True)
                    totals = np.where(np.isin(cells, bought), 0, np.bincount(place, likeness[each], len(cells)))
                # Halves are rounded up, also those that adding has made smaller by a trace.
                totals = np.floor(totals * 1e6 * (1 + 1e-15) + 0.5) / 1e6
                if len(totals) == (last - first) * width and width > n:
                    grid = totals.reshape(-1, width)
                    good = np.flatnonzero((grid >= np.partition(grid, width - n, axis=1)[:, width - n, None]) & (grid > 0))
                    totals, cells = totals[good], cells[good]
                best = _best_of(totals, cells, width, n)
                found.append((cells[best] // width + first, items[cells[best] % width], totals[best]))
                first = last
        customer, other, scores = (np.concatenate(c) for c in zip(*found, strict=True))
        return pa.table({"customerId": baskets["customerId"].take(pa.array(customer)), "other": other, "score": scores})

    return score


def recommended_items(purchases: DataFrame, n: int = 5) -> DataFrame:
    """For each customer up to ``n`` items they haven't bought, by their likeness to those they have.

    Two items are as alike as the cosine of their sets of buyers. An item's
    score is the sum of its likeness to each item in the basket, rounded to 6
    decimals; of equal scores the item first in code-point order wins.

    Customers are dealt into blocks and items into ranges. Each block meets each
    range in one task, which adds up the scores and passes on only the best of each
    customer, so the scores of all customers for all items are never stored or
    shuffled.
    """
    items, baskets, pairs = _common_buyers(_baskets(purchases), 1)
    buyers = lambda code: items.select(F.col("code").alias(code), F.col("buyers").alias(f"buyers_{code}"))
    alike = F.col("customers") / F.sqrt(F.col("buyers_a").cast("double") * F.col("buyers_b"))
    pairs = reliable_checkpoint(pairs.join(buyers("a"), "a").join(buyers("b"), "b").select("a", "b", alike.alias("likeness")))
    neighbours = pairs.toDF("has", "other", "likeness").union(pairs.select("b", "a", "likeness"))

    entries = items.agg(F.coalesce(F.sum("buyers"), F.lit(0))).first()[0]
    ranges = max(1, -(-2 * pairs.count() // SCORED_NEIGHBOURS))
    busy = min(-(-entries // LEAST_ENTRIES), -(-purchases.sparkSession.sparkContext.defaultParallelism // ranges))
    blocks = max(1, -(-entries // SCORED_ENTRIES), busy)
    deal = lambda column, parts: F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    asked = baskets.groupBy("customerId").agg(F.collect_list("code").alias("codes"))
    asked = asked.select(deal("customerId", blocks).alias("block"), every(ranges).alias("range"), "customerId", "codes")
    near = neighbours.select(every(blocks).alias("block"), deal("other", ranges).alias("range"), "has", "other", "likeness")
    met = asked.groupBy("block", "range").cogroup(near.groupBy("block", "range"))
    scores = met.applyInArrow(_best_scores(n), "customerId string, other long, score double")

    best = Window.partitionBy("customerId").orderBy(F.desc("score"), "other")
    best = scores.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
    return best.join(items.select(F.col("code").alias("other"), "item"), "other").select("customerId", "rank", "item", "score")
