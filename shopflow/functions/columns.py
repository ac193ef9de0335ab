"""Scalar column expressions of the purchase model.

Every function returns a built-in Spark ``Column`` so that the whole
projection stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Masked cards keep this prefix followed by the fourth dash-separated part.
MASK_PREFIX = "xxxx-xxxx-xxxx-"
# A card with fewer than four parts is replaced entirely.
MASK_SHORT = "xxxx"
INT_MAX = 2147483647
INT_MIN = -2147483648


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def masked_card(card: ColumnOrName) -> Column:
    """Mask a card number.

    The card is split on '-', with empty parts at the end dropped. Fewer than
    four parts give 'xxxx'; otherwise the result is 'xxxx-xxxx-xxxx-' and the
    whole fourth part, which may be empty or long. Null stays null.
    """
    c = _col(card)
    parts = F.split(F.regexp_replace(c, r"-+\z", ""), "-")
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.size(parts) < 4, F.lit(MASK_SHORT))
        .otherwise(F.concat(F.lit(MASK_PREFIX), F.get(parts, 3)))
    )


def amount(price: ColumnOrName = "price", quantity: ColumnOrName = "quantity") -> Column:
    """Amount spent: unit price times quantity in double precision, unrounded."""
    return _col(price) * _col(quantity).cast("double")


def reward_points(total: ColumnOrName) -> Column:
    """Points earned on a purchase total.

    Truncates toward zero, saturates at the 32-bit integer limits and gives 0
    for NaN.
    """
    t = _col(total)
    clamped = F.greatest(F.least(t, F.lit(float(INT_MAX))), F.lit(float(INT_MIN)))
    return F.when(F.isnan(t), F.lit(0)).otherwise(clamped.cast("int"))


def reward_identity(last: ColumnOrName = "lastName", first: ColumnOrName = "firstName") -> Column:
    """The reward identity 'lastName,firstName', with a missing part written as 'null'.

    Namesakes share an identity; nothing is trimmed.
    """
    return F.concat(F.coalesce(_col(last), F.lit("null")), F.lit(","), F.coalesce(_col(first), F.lit("null")))


def price_above(price: ColumnOrName = "price", threshold: float = 5.0) -> Column:
    """Unit price strictly above the threshold; NaN is never above."""
    p = _col(price)
    return (p > F.lit(float(threshold))) & ~F.isnan(p)


def ascii_lower(text: ColumnOrName) -> Column:
    """A-Z in lower case, every other character untouched."""
    return F.translate(_col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _java_regex_quote(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def equals_ignore_case(c: ColumnOrName, text: str) -> Column:
    """Whole-value equality that ignores case character by character.

    Two characters match when their upper-case or lower-case forms match, so
    the dotless 'ı' matches 'i'. Nothing is trimmed and null never matches.
    A text without letters (such as an employee id) has no other case forms,
    so it is compared with plain equality, which Spark pushes down to the
    Parquet scan.
    """
    if text.isascii() and not any(ch.isalpha() for ch in text):
        return _col(c) == F.lit(text)
    return _col(c).rlike("(?iu)\\A" + _java_regex_quote(text) + "\\z")


def epoch_millis(ts: ColumnOrName) -> Column:
    """Milliseconds since 1970-01-01 UTC; negative before it."""
    return F.unix_millis(_col(ts))


def long_key_hex(key: ColumnOrName) -> Column:
    """The 8-byte big-endian two's-complement form of a long, as 16 upper-case hex digits."""
    return F.lpad(F.hex(_col(key)), 16, "0")


def long_key_bytes(key: ColumnOrName) -> Column:
    """The 8 bytes of a long key, big-endian, as a broker receives them."""
    return F.unhex(long_key_hex(key))


def long_from_key_bytes(key: ColumnOrName) -> Column:
    """Read an 8-byte big-endian two's-complement key back into a long."""
    return F.conv(F.hex(_col(key)), 16, -10).cast("bigint")


def utf8_hex(text: ColumnOrName) -> Column:
    """The UTF-8 bytes of a string key as upper-case hex; null stays null."""
    return F.hex(F.encode(_col(text), "UTF-8"))


def utc_day(ts: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_month(ts: ColumnOrName) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")
