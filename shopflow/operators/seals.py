"""Seals of an audit table: one checksum a day that any later change to the day's rows breaks.

The rows of a day are leaves of a tree in which each node is the SHA-256 of its two
children, and the root is the seal. The tree is built a level at a time for all
days at once, and each level has half the rows of the last. So no day has to fit
into one task, except for the numbering of its leaves, which is done by ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import epoch_millis
from shopflow.operators.history import ordered_scan
from shopflow.session import reliable_checkpoint


def audit_hash() -> Column:
    """SHA-256 of an audit row's text: record id, time, employee and item; a missing item is left out."""
    return F.sha2(F.concat_ws("|", F.col("record_id").cast("string"), epoch_millis("purchaseDate").cast("string"), "employeeId", "itemPurchased"), 256)


def seal_days(rows: DataFrame) -> DataFrame:
    """``day``, ``audit_rows`` and ``seal`` of audit ``rows`` with their ``day``.

    Leaves stand in order of record id. A node without a partner moves up as it is.
    """
    leaves = rows.select("record_id", "day", audit_hash().alias("hash"), F.lit(1).alias("one"), F.lit(None).cast("timestamp").alias("none"))
    numbered = ordered_scan(leaves, "day", date="none", value="one")
    level = reliable_checkpoint(numbered.select("day", (F.col("running_total") - 1).alias("place"), "hash"))
    counts = reliable_checkpoint(level.groupBy("day").agg(F.count("*").alias("audit_rows")))
    most = counts.agg(F.max("audit_rows")).first()[0] or 1
    joined = F.sha2(F.unhex(F.concat("left", "right")), 256)
    while most > 1:
        side = lambda n: F.max(F.when(F.col("place") % 2 == n, F.col("hash")))
        pairs = level.groupBy("day", F.floor(F.col("place") / 2).alias("place")).agg(side(0).alias("left"), side(1).alias("right"))
        level = reliable_checkpoint(pairs.select("day", "place", F.when(F.col("right").isNull(), F.col("left")).otherwise(joined).alias("hash")))
        most = -(-most // 2)
    return counts.join(level, "day").select("day", "audit_rows", F.col("hash").alias("seal"))


def changed_rows(sealed: DataFrame, rows: DataFrame) -> DataFrame:
    """``record_id`` and ``change`` (changed, missing or added) of audit ``rows`` against the ``(record_id, hash)`` stored with the seals."""
    now = rows.select("record_id", audit_hash().alias("now"))
    both = sealed.select("record_id", "hash").join(now, "record_id", "full_outer")
    change = F.when(F.col("now").isNull(), "missing").when(F.col("hash").isNull(), "added").when(F.col("hash") != F.col("now"), "changed")
    return both.select("record_id", change.alias("change")).filter("change is not null")
