"""Sets of items that the same customers buy, as a basis for bundles and shelf plans.

The sets form a tree: below a set of items lie the sets with one later item more.
The tree grows a level at a time. A customer who bought two sets that differ in
their last item only has bought their union too, so each level is one join of the
last one with itself, and only sets with enough customers stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import reliable_checkpoint

# Sets of one customer below one node that are joined in one unit of work.
BASKET_BLOCK = 256


def _unions(bought: DataFrame) -> DataFrame:
    """``customer``, ``parent`` and ``last`` of all sets with one item more that a customer bought.

    Sets are joined by customer and parent. Many sets below one parent are cut
    into blocks, and each two blocks are joined on their own, so that a customer
    who bought nearly everything spreads over many tasks.
    """
    blocks = bought.groupBy("customer", "parent").agg(F.ceil(F.count("*") / BASKET_BLOCK).cast("int").alias("blocks"))
    dealt = bought.join(blocks, ["customer", "parent"]).withColumn("block", F.pmod(F.xxhash64("last"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    one = dealt.select("customer", "parent", F.col("block").alias("left"), every.alias("right"), "node", F.col("last").alias("before"))
    other = dealt.select("customer", "parent", every.alias("left"), F.col("block").alias("right"), "last")
    both = one.join(other, ["customer", "parent", "left", "right"]).filter("before < last")
    return both.select("customer", F.col("node").alias("parent"), "last")


def item_sets(purchases: DataFrame, min_customers: int = 3, one_in: int = 1250, min_items: int = 3) -> DataFrame:
    """``items`` in code-point order and ``customers``, who bought all of them.

    A set is listed if at least ``min_customers`` customers and one in ``one_in``
    of all customers bought it, and if it has ``min_items`` items. Buying an item
    again changes nothing; rows without a customer or an item are left out.
    """
    rows = purchases.filter(F.col("customerId").isNotNull() & F.col("itemPurchased").isNotNull())
    rows = reliable_checkpoint(rows.select(F.col("customerId").alias("customer"), F.col("itemPurchased").alias("item")).distinct())
    enough = max(min_customers, -(-rows.select("customer").distinct().count() // one_in))

    found = rows.groupBy("item").agg(F.count("*").alias("customers")).filter(F.col("customers") >= enough)
    names = reliable_checkpoint(found.withColumn("last", F.monotonically_increasing_id()))
    tree = names.select(F.col("last").alias("node"), F.array("item").alias("items"), "customers")
    bought = rows.join(names, "item").select("customer", F.lit(-1).cast("long").alias("parent"), "last", F.col("last").alias("node"))
    size, levels = 1, []
    while True:
        if size >= min_items:
            levels.append(tree)
        unions = reliable_checkpoint(_unions(bought))
        kept = unions.groupBy("parent", "last").agg(F.count("*").alias("customers")).filter(F.col("customers") >= enough)
        kept = reliable_checkpoint(kept.withColumn("node", F.monotonically_increasing_id()))
        if kept.isEmpty():
            break
        bought = unions.join(kept.drop("customers"), ["parent", "last"])
        above = tree.select(F.col("node").alias("parent"), "items")
        tree = kept.join(above, "parent").join(names.select("last", "item"), "last")
        tree = reliable_checkpoint(tree.select("node", F.array_append("items", F.col("item")).alias("items"), "customers"))
        size += 1
    if not levels:
        return tree.select("items", "customers").limit(0)
    out = levels[0]
    for level in levels[1:]:
        out = out.union(level)
    return out.select(F.array_sort("items").alias("items"), "customers")
