"""JSON payloads of purchases, pattern records and reward records.

``live`` is the dialect the destinations receive: every field present, null
written as null, dates as integer epoch milliseconds. ``compact`` omits null
fields, writes dates as US-style text in UTC ('Apr 23, 2012 6:25:43 PM') and
adds ``daysFromLastPurchase`` to rewards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import amount, epoch_millis, reward_identity, reward_points
from shopflow.schemas import AUDIT_FIELDS, PURCHASE_FIELDS, REWARD_FIELDS

LIVE = "live"
COMPACT = "compact"

PURCHASE_KIND = "purchase"
PATTERN_KIND = "pattern"
REWARD_KIND = "reward"

_DATE_FIELDS = {"purchaseDate", "date"}


def us_date_text(ts: Column) -> Column:
    """'MMM d, yyyy h:mm:ss a' in UTC with English month names; milliseconds are dropped.

    Built from the UTC day and second of day, so the text does not depend on
    the session time zone.
    """
    seconds = F.unix_seconds(ts)
    day = F.floor(seconds / F.lit(86400))
    second_of_day = seconds - day * F.lit(86400)
    hour = F.floor(second_of_day / F.lit(3600))
    minute = F.floor((second_of_day % F.lit(3600)) / F.lit(60))
    second = second_of_day % F.lit(60)
    hour12 = ((hour + F.lit(11)) % F.lit(12)) + F.lit(1)
    return F.when(
        ts.isNotNull(),
        F.concat(
            F.date_format(F.date_from_unix_date(day.cast("int")), "MMM d, yyyy"),
            F.lit(" "),
            hour12.cast("string"),
            F.lit(":"),
            F.lpad(minute.cast("string"), 2, "0"),
            F.lit(":"),
            F.lpad(second.cast("string"), 2, "0"),
            F.when(hour < 12, F.lit(" AM")).otherwise(F.lit(" PM")),
        ),
    )


def payload(fields: list[str], dialect: str = LIVE) -> Column:
    """A JSON object of the given columns in the chosen dialect."""
    return payload_of([(f, F.col(f)) for f in fields], dialect)


def payload_of(fields: list[tuple[str, Column]], dialect: str = LIVE) -> Column:
    """A JSON object of named expressions in the chosen dialect; date fields follow the dialect."""
    options = {"ignoreNullFields": "false"} if dialect == LIVE else {"ignoreNullFields": "true"}
    cols = []
    for name, c in fields:
        if name in _DATE_FIELDS:
            c = epoch_millis(c) if dialect == LIVE else us_date_text(c)
        cols.append(c.alias(name))
    return F.to_json(F.struct(*cols), options)


def purchase_payload(dialect: str = LIVE) -> Column:
    return payload(PURCHASE_FIELDS, dialect)


def audit_payload(dialect: str = LIVE) -> Column:
    return payload(AUDIT_FIELDS, dialect)


def reward_payload_fields(dialect: str = LIVE) -> list[str]:
    """The live dialect has no ``daysFromLastPurchase``; the compact one writes it."""
    return REWARD_FIELDS if dialect == COMPACT else REWARD_FIELDS[:4]


def encode_records(purchases: DataFrame, dialect: str = LIVE) -> DataFrame:
    """One payload per purchase and kind: the purchase, its pattern record and its reward record.

    All three come from one pass over the purchases.
    """
    total = amount()
    points = reward_points(total)
    pattern = [("zipCode", F.col("zipCode")), ("item", F.col("itemPurchased")), ("date", F.col("purchaseDate")), ("amount", total)]
    reward = [("customerId", reward_identity()), ("purchaseTotal", total), ("totalRewardPoints", points), ("currentRewardPoints", points)]
    if dialect == COMPACT:
        reward.append(("daysFromLastPurchase", F.lit(0)))
    kinds = F.array(
        F.struct(F.lit(PURCHASE_KIND).alias("kind"), purchase_payload(dialect).alias("payload")),
        F.struct(F.lit(PATTERN_KIND).alias("kind"), payload_of(pattern, dialect).alias("payload")),
        F.struct(F.lit(REWARD_KIND).alias("kind"), payload_of(reward, dialect).alias("payload")),
    )
    return purchases.select("record_id", F.explode(kinds).alias("e")).select("record_id", "e.kind", "e.payload")
