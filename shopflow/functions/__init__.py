"""Column expressions shared by the operators (all built-in Spark functions)."""

from shopflow.functions.columns import (
    amount,
    ascii_lower,
    epoch_millis,
    equals_ignore_case,
    long_key_hex,
    long_from_key_bytes,
    long_key_bytes,
    masked_card,
    price_above,
    reward_identity,
    reward_points,
    utc_day,
    utc_month,
    utf8_hex,
)

__all__ = [
    "amount",
    "ascii_lower",
    "epoch_millis",
    "equals_ignore_case",
    "long_key_hex",
    "long_from_key_bytes",
    "long_key_bytes",
    "masked_card",
    "price_above",
    "reward_identity",
    "reward_points",
    "utc_day",
    "utc_month",
    "utf8_hex",
]
