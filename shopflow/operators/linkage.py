"""Which purchases one person made, although ids are missing, cards are typed differently and names are shared.

Each purchase is described by four values: customer id, first name, last name and
the first twelve digits of the card. Purchases with the same values form a
profile. How much agreement in a value tells is learned from the data: pairs of
profiles are taken as a mix of two classes, the same person and different people,
and expectation-maximisation finds the size of the classes and how often each
value agrees in them.

Only pairs that share the id, the card or both names are considered, but they are
never written out. A pair matters by what it agrees in and what both sides know.
How many pairs agree in at least some values follows from group sizes, and how many
agree in exactly those from differences of such counts. So a customer with
thousands of profiles costs one row for each of them, not one for each pair.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.operators.components import connected_components
from shopflow.session import reliable_checkpoint

VALUES = ("id", "first", "last", "card")
CARD_DIGITS = 12
_ALL = range(1 << len(VALUES))
# A set of values is a number with one bit for each; these sets let two profiles be compared.
_ID, _FIRST, _LAST, _CARD = (1 << i for i in range(len(VALUES)))
_BLOCKS = (_ID, _CARD, _FIRST | _LAST)


def _within(part: int, whole: int) -> bool:
    return part & whole == part


_COMPARED = [s for s in _ALL if any(_within(b, s) for b in _BLOCKS)]


class Weights(NamedTuple):
    """Share of pairs that are one person, and how often each value agrees in such pairs and in others."""

    share: float
    same: tuple[float, ...]
    other: tuple[float, ...]

    def chance(self, agree: int, known: int) -> float:
        """The probability that a pair is one person, by the values it agrees in and those both sides know."""
        one, two = self.share, 1 - self.share
        for i, (s, o) in enumerate(zip(self.same, self.other)):
            if known >> i & 1:
                one *= s if agree >> i & 1 else 1 - s
                two *= o if agree >> i & 1 else 1 - o
        return one / (one + two) if one + two else 0.0


def learn_weights(pairs: dict[tuple[int, int], int], tolerance: float = 1e-6) -> Weights:
    """Expectation-maximisation over ``{(agree, known): number of pairs}``, at most 81 kinds of pairs."""
    weights = Weights(0.5, (0.9,) * len(VALUES), (0.1,) * len(VALUES))
    if not pairs:
        return weights
    while True:
        part = {kind: n * weights.chance(*kind) for kind, n in pairs.items()}

        def rates(mass: dict[tuple[int, int], float], before: tuple[float, ...]) -> tuple[float, ...]:
            found = []
            for i, rate in enumerate(before):
                known = sum(n for (_, k), n in mass.items() if k >> i & 1)
                agree = sum(n for (a, k), n in mass.items() if a & k and a >> i & 1)
                found.append(agree / known if known else rate)
            return tuple(found)

        rest = {kind: n - part[kind] for kind, n in pairs.items()}
        found = Weights(sum(part.values()) / sum(pairs.values()), rates(part, weights.same), rates(rest, weights.other))
        moved = max(abs(a - b) for a, b in zip((found.share, *found.same, *found.other), (weights.share, *weights.same, *weights.other)))
        weights = found
        if moved < tolerance:
            return weights


def _described(purchases: DataFrame) -> DataFrame:
    """``record_id`` and the four values; unknown ones are null, and rows that know fewer than two are left out."""
    text = lambda c: F.when(c != "", c)
    name = lambda c: text(F.lower(F.trim(c)))
    digits = F.regexp_replace("creditCardNumber", "[^0-9]", "")
    card = F.when(F.length(digits) >= CARD_DIGITS, F.left(digits, F.lit(CARD_DIGITS)))
    rows = purchases.select("record_id", text(F.col("customerId")).alias("id"), name(F.col("firstName")).alias("first"), name(F.col("lastName")).alias("last"), card.alias("card"))
    known = sum((F.col(v).isNotNull().cast("int") * (1 << i) for i, v in enumerate(VALUES)), F.lit(0))
    return rows.withColumn("known", known).filter(F.bit_count("known") >= 2)


def _only(values: Column) -> list[Column]:
    """The profile's values that belong to a set, the others null."""
    return [F.when(values.bitwiseAND(1 << i) != 0, F.col(v)).alias(v) for i, v in enumerate(VALUES)]


def count_pairs(profiles: DataFrame) -> dict[tuple[int, int], int]:
    """How many comparable pairs of profiles agree in exactly which values, by the values both sides know."""
    sets = F.filter(F.array(*map(F.lit, _COMPARED)), lambda s: s.bitwiseAND(F.col("known")) == s)
    dealt = profiles.select("*", F.explode(sets).alias("agree")).select("agree", "known", *_only(F.col("agree")))
    sizes = dealt.groupBy("agree", *VALUES, "known").agg(F.count("*").alias("n"))
    # At most eleven sizes a group, one for each set of known values.
    groups = sizes.groupBy("agree", *VALUES).agg(F.collect_list(F.struct("known", "n")).alias("sizes"))
    both = lambda a, b: F.struct(
        a["known"].bitwiseAND(b["known"]).alias("known"), F.when(a["known"] == b["known"], a["n"] * (a["n"] - 1) / 2).otherwise(a["n"] * b["n"]).cast("decimal(38,0)").alias("n")
    )
    pairs = F.transform("sizes", lambda a: F.transform(F.filter("sizes", lambda b: b["known"] >= a["known"]), lambda b: both(a, b)))
    totals = groups.select("agree", F.explode(F.flatten(pairs)).alias("p")).groupBy("agree", "p.known").agg(F.sum("p.n").alias("n"))
    at_least = {(r["agree"], r["known"]): int(r["n"]) for r in totals.collect()}  # at most 13 x 11 rows
    exactly = {}
    for agree, known in at_least:
        more = [s for s in _ALL if _within(agree, s) and _within(s, known)]
        n = sum((-1) ** (s ^ agree).bit_count() * at_least.get((s, known), 0) for s in more)
        if n:
            exactly[agree, known] = n
    return exactly


def _links(profiles: DataFrame, linked: set[tuple[int, int]], pairs: dict[tuple[int, int], int]) -> DataFrame:
    """Links ``a``, ``b`` that connect the same profiles as all pairs of the ``linked`` kinds do."""
    spark = profiles.sparkSession
    masks = [m for m in _ALL if m.bit_count() >= 2]
    whole, single = [], []
    for one, two in [*combinations(masks, 2), *[(m, m) for m in masks]]:
        known = one & two
        kinds = [a for a, k in linked if k == known]
        for agree in kinds:
            more = [a for a, k in pairs if k == known and a != agree and _within(agree, a)]
            if not all((a, known) in linked for a in more):
                single.append((one, two, agree))  # more agreement would speak against them
            elif not any(a != agree and _within(a, agree) and all((b, known) in linked for b, k in pairs if k == known and _within(a, b)) for a in kinds):
                whole.append((one, two, agree))

    # All profiles that agree in a set of values are one person: each is linked to the smallest.
    sides = {(side, one, two, agree) for one, two, agree in whole for side in (one, two)}
    rules = F.broadcast(spark.createDataFrame(sorted(sides), "known int, one int, two int, agree int"))  # under 400 rows
    members = profiles.join(rules, "known").select("node", "known", "one", "two", "agree", *_only(F.col("agree")))
    key = ["one", "two", "agree", *VALUES]
    groups = members.groupBy(*key).agg(F.min("node").alias("b"), F.min("known").alias("low"), F.max("known").alias("high"))
    groups = groups.filter("least(one, two) = low and greatest(one, two) = high")  # both sides are there
    same = [members[c].eqNullSafe(groups[c]) for c in key]
    links = members.join(groups, same).select(members["node"].alias("a"), "b")

    # Such kinds are rare: a value that agrees less often in one person than in others.
    for one, two, agree in single:
        apart = [v for i, v in enumerate(VALUES) if (one & two & ~agree) >> i & 1]
        on = [v for i, v in enumerate(VALUES) if agree >> i & 1]
        left, right = profiles.filter(F.col("known") == one).alias("l"), profiles.filter(F.col("known") == two).alias("r")
        found = left.join(right, [F.col(f"l.{v}") == F.col(f"r.{v}") for v in on])
        for v in apart:
            found = found.filter(F.col(f"l.{v}") != F.col(f"r.{v}"))
        links = links.union(found.select(F.col("l.node").alias("a"), F.col("r.node").alias("b")))
    return links.filter("a != b")


def link_customers(purchases: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``record_id`` and ``person``, the smallest record id of all purchases taken to be the same person's.

    Profiles whose probability of being one person is at least ``threshold`` are
    linked, and links chain. Purchases that know fewer than two of the four values
    are left out.
    """
    rows = _described(purchases)
    profiles = reliable_checkpoint(rows.groupBy(*VALUES, "known").agg(F.min("record_id").alias("node")))
    pairs = count_pairs(profiles)
    weights = learn_weights(pairs)
    linked = {kind for kind in pairs if weights.chance(*kind) >= threshold}
    people = profiles.withColumn("person", F.col("node"))
    if linked:
        found = connected_components(_links(profiles, linked, pairs))
        people = profiles.join(found, "node", "left").withColumn("person", F.coalesce("component", "node"))
    people = people.select(*VALUES, "person")
    return rows.join(people, [rows[v].eqNullSafe(people[v]) for v in VALUES]).select("record_id", "person")
