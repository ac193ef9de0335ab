"""Mixing document sources to target weights by Pareto order sampling.

Each source gets a share of the wanted words by weight, at most ``max_copies``
times what it has; what a full source leaves over goes to the others by weight.
A source whose target is, say, 1.4 times its size contributes every document
once for certain. The remaining 0.4 is a sample of fixed size with unequal
chances, in proportion to a preference. A document whose chance would reach 1 is
taken for certain, and the others share what is left. These are ranked by random
odds divided by the odds of their inclusion, and taken in that order until the
source's words are reached.

The random numbers are hashes of the document, so reruns agree and repeated
rows stand or fall together. Only built-in functions are used. Rows are never
gathered by source: a histogram over the sampling order finds the range where
the target is reached, and only that range is sorted. A null text has no words;
null sources form one source, ordered last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import reliable_checkpoint

# About how many documents share one range of the sampling order.
RANGE_ROWS = 5_000
# What is decided for each source is sent to every task up to this many sources (about 100 bytes each).
_BROADCAST_ROWS = 100_000
# Preferences are rounded to this many steps for each doubling, so a source has few levels of them.
PREFERENCE_STEPS = 8


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def longer_texts() -> Column:
    """A mild preference for long texts: one of 4,000 characters is twice as likely as one of 60."""
    return F.log2(F.coalesce(F.length("text"), F.lit(0)) + F.lit(2))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for one row of ``(source, source_size)`` per source.

    Weights go to the sources in code point order, null last, and repeat. The
    targets add up to ``share`` of all words unless every source is full.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    rows = sizes.withColumn("_weight", F.get(cycle, place)).withColumn("_most", F.col("source_size") * F.lit(float(max_copies)))
    everything = Window.partitionBy(F.lit(1))
    # Sources fill up in order of size for weight. What is left for the others, by weight, is the level.
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_wanted", F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(earlier), F.lit(0.0)))
    rows = rows.withColumn("_level", F.col("_wanted") / F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    reached = F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_most"), F.col("_level"))).over(everything)
    return rows.select("source", "source_size", F.least(F.col("_most"), F.coalesce(reached * F.col("_weight"), F.col("_most"))).alias("target"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_copies: int = 2, preference: Column | None = None, seed: int = 11
) -> DataFrame:
    """The columns of ``docs`` and ``size``, ``source_size``, ``target`` and ``copies``.

    ``docs`` has ``doc_id``, ``text`` and ``source``. ``copies`` is how often
    the mix takes the document. ``preference`` gives positive
    numbers; a document with twice the number is sampled twice as likely within
    its source, up to certainty. Nulls and others count as 1. Columns of ``docs`` named like the four added ones
    are replaced.
    """
    spark = docs.sparkSession
    liked = F.lit(1.0)
    if preference is not None:
        number = preference.cast("double")
        steps = F.round(F.log2(F.when((number > 0) & (number < float("inf")), number).otherwise(1.0)) * PREFERENCE_STEPS)
        liked = F.pow(F.lit(2.0), steps / PREFERENCE_STEPS)
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 11) + 0.5) * F.lit(2.0**-53)
    # Numbered columns cannot clash with added ones.
    numbered = {name: f"_column_{i}" for i, name in enumerate(docs.columns)}
    measured = docs.select(
        *[F.col(f"`{name}`").alias(alias) for name, alias in numbered.items()],
        F.struct("source").alias("_of"),  # as a struct, a null source can be joined on
        word_count(F.col("text")).alias("_size"), drawn.alias("_drawn"), liked.alias("_liked"),
    )
    rows = reliable_checkpoint(measured.select("_of", "_size", "_drawn", "_liked"))

    levels = reliable_checkpoint(rows.groupBy("_of", "_liked").agg(F.sum("_size").alias("_words"), F.count("*").alias("_rows")))
    per_source = levels.groupBy("_of").agg(F.sum("_words").alias("source_size"), F.sum("_rows").alias("_rows"))
    per_source = per_source.withColumn("source", F.col("_of.source"))
    targets = source_targets(per_source.select("source", "source_size"), weights, share, max_copies)
    targets = targets.select(F.struct("source").alias("_of"), "target")
    plan = per_source.drop("source").join(targets, "_of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = plan.withColumn("_whole", F.floor(rate + 1e-12)).withColumn("_rest", F.greatest(F.lit(0.0), F.col("target") - F.col("_whole") * F.col("source_size")))
    plan = reliable_checkpoint(plan.withColumn("_ranges", F.ceil(F.col("_rows") / RANGE_ROWS)))
    small = plan.count() <= _BROADCAST_ROWS
    sent = lambda by_source: F.broadcast(by_source) if small else by_source

    # From the most preferred level down: if all above it are certain, what chance is left for each unit of preference?
    down = Window.partitionBy("_of").orderBy(F.desc("_liked"))
    odd = levels.filter("_words > 0").join(sent(plan.filter("_rest > 0").select("_of", "_rest")), "_of")
    odd = odd.withColumn("_left", F.col("_rest") - F.coalesce(F.sum("_words").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    odd = odd.withColumn("_chance", F.col("_left") / F.sum(F.col("_words") * F.col("_liked")).over(down.rowsBetween(0, Window.unboundedFollowing)))
    # The first level whose chance stays below 1 is where sampling begins.
    begin = odd.filter(F.col("_chance") * F.col("_liked") <= 1 + 1e-9).groupBy("_of").agg(F.max_by(F.struct("_left", "_chance", F.col("_liked").alias("_most_liked")), "_liked").alias("_begin"))
    plan = reliable_checkpoint(plan.join(begin.select("_of", "_begin.*"), "_of", "left"))

    chance = F.least(F.greatest(F.col("_chance") * F.col("_liked"), F.lit(1e-12)), F.lit(1 - 1e-12))
    order = F.col("_drawn") / (1 - F.col("_drawn")) / (chance / (1 - chance))
    # For equal chances, the range is uniform in the number drawn.
    odds = F.greatest(F.col("_rest") / F.greatest(F.col("source_size"), F.lit(1)), F.lit(1e-12))
    odds = odds / (1 - F.least(odds, F.lit(1 - 1e-12)))
    span = F.floor(order * odds / (1 + order * odds) * F.col("_ranges"))

    ordered = rows.join(sent(plan.filter("_left > 0")), "_of").filter("_liked <= _most_liked").withColumns({"_order": order, "_span": span})
    spans = ordered.groupBy("_of", "_span", "_left").agg(F.sum("_size").alias("_words"))
    until = Window.partitionBy("_of").orderBy("_span")
    spans = spans.withColumn("_before", F.sum("_words").over(until) - F.col("_words"))
    # The span in which the target is reached, or the last one.
    last = spans.filter(F.col("_before") < F.col("_left")).groupBy("_of").agg(F.max_by(F.struct("_span", "_before"), F.col("_span")).alias("_last"))
    last = last.select("_of", F.col("_last._span").alias("_span"), F.col("_last._before").alias("_before"))
    inside = ordered.join(last, ["_of", "_span"])
    so_far = F.sum("_size").over(Window.partitionBy("_of").orderBy("_order", "_size").rowsBetween(Window.unboundedPreceding, 0))
    # A document is taken while more than half of it is still wanted.
    taken = inside.withColumn("_fits", F.col("_before") + so_far - F.col("_size") / 2 <= F.col("_left"))
    cuts = taken.groupBy("_of").agg(F.max(F.when(F.col("_fits"), F.col("_order"))).alias("_cut"), F.min("_span").alias("_cut_span"))
    plan = reliable_checkpoint(plan.join(cuts, "_of", "left"))

    sampled = (F.col("_span") < F.col("_cut_span")) | ((F.col("_span") == F.col("_cut_span")) & (F.col("_order") <= F.col("_cut")))
    mixed = measured.join(sent(plan), "_of").withColumns({"_order": order, "_span": span})
    certain = F.col("_liked") > F.col("_most_liked")
    copies = F.col("_whole") + F.when(certain | (~certain & sampled), 1).otherwise(0)
    kept = [F.col(alias).alias(name) for name, alias in numbered.items() if name not in ("size", "source_size", "target", "copies")]
    return mixed.select(*kept, F.col("_size").alias("size"), "source_size", "target", copies.cast("int").alias("copies"))
