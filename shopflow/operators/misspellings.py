"""Names that are within a few edits of a more common one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names up to this many characters are found by what is left after deletions, longer ones by the parts they share.
SHORT = 24
LEAST_LENGTH = 5


def _deletions(name: Column, most: int) -> Column:
    """Hashes of all texts that ``name`` leaves after up to ``most`` deleted characters."""
    without = lambda text: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda at: F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text)))
    )
    left = F.array(name)
    for _ in range(most):
        left = F.array_distinct(F.concat(left, F.flatten(F.transform(left, without))))
    return F.transform(left, lambda text: F.xxhash64(text))


def _parts(name: Column, most: int, other_length: Column, shift: int) -> list[Column]:
    """Hashes of the ``most + 1`` even parts of a name of ``other_length``, read from ``name`` at places moved by ``shift``."""
    hashes = []
    for part in range(most + 1):
        start, end = (F.floor(other_length * n / (most + 1)).cast("int") for n in (part, part + 1))
        hashes.append(F.xxhash64(other_length, F.lit(part), F.substring(name, start + shift + 1, end - start)))
    return hashes


def similar_names(names: DataFrame, max_distance: int = 2) -> DataFrame:
    """The nearest more common name of each name that has one within ``max_distance`` edits.

    ``names`` has ``field``, ``name`` and ``purchases``, each name once a field.
    Only names that share a key are compared:

    - Two names within some edits of each other leave the same text after as
      many deletions in each. Short names take all those texts as keys.
    - Of one part more than there are edits, at least one stays whole, and moves
      by no more places than there are edits. Long names take such parts as
      keys, since they would leave too many texts.

    Names near the limit between the two take both kinds. Every pair found is
    compared in full, so a key shared by chance does no harm.
    """
    length = F.length("name")
    short = F.when(length <= SHORT + max_distance, _deletions(F.col("name"), max_distance)).otherwise(F.array())
    own = F.when(length > SHORT, F.array(*_parts(F.col("name"), max_distance, length, 0))).otherwise(F.array())
    moved = [
        part for gap in range(-max_distance, max_distance + 1) for shift in range(-max_distance, max_distance + 1)
        for part in _parts(F.col("name"), max_distance, length + gap, shift)
    ]
    moved = F.when(length > SHORT, F.array_distinct(F.array(*moved))).otherwise(F.array())

    common = names.select("field", F.col("name").alias("suggestion"), F.col("purchases").alias("more"), F.explode(F.concat(short, own)).alias("key"))
    rare = names.select("field", "name", "purchases", F.explode(F.concat(short, moved)).alias("key"))
    near = rare.join(common, ["field", "key"]).filter("more > purchases")
    near = near.withColumn("distance", F.levenshtein("name", "suggestion", max_distance)).filter("distance >= 0")
    best = F.min(F.struct("distance", (-F.col("more")).alias("rank"), "suggestion"))
    return near.groupBy("field", "name", "purchases").agg(best.alias("best")).select("field", "name", "purchases", "best.suggestion", "best.distance")


def misspelled_names(purchases: DataFrame, max_distance: int = 2) -> DataFrame:
    """Items and departments that look like misspellings of more common ones.

    Case doesn't count, outer spaces do. Names under five characters are left
    out, since nearly every short word is close to another.
    """
    fields = F.explode(F.array(*(F.struct(F.lit(field).alias("field"), F.lower(field).alias("name")) for field in ("itemPurchased", "department"))))
    names = purchases.select(fields.alias("n")).select("n.*").filter(F.length("name") >= LEAST_LENGTH)
    return similar_names(names.groupBy("field", "name").agg(F.count("*").alias("purchases")), max_distance)
