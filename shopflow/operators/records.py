"""Record-level steps shared by the topic jobs: decode, validate and mask once per record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.transforms import PURCHASE_COLUMNS, mask_cards
from shopflow.operators.validate import QUARANTINE, with_reason
from shopflow.sources.decode import STRICT, decode_payloads
from shopflow.sources.topic import once_per_record, spread_for_decoding

POSITION_COLUMNS = ["record_id", "partition", "offset", "ts", "record_key"]


def validated(raw: DataFrame, mode: str = QUARANTINE, decode_partitions: int | None = None) -> DataFrame:
    """Every delivery decoded strictly and given its rejection reason (no shuffle unless ``decode_partitions`` asks for one)."""
    return with_reason(decode_payloads(spread_for_decoding(raw.select(*POSITION_COLUMNS, "value"), decode_partitions), STRICT), mode)


def checked_records(raw: DataFrame, mode: str = QUARANTINE) -> DataFrame:
    """One row per record: position, decode status, reason and the masked purchase.

    Decoding, validation and masking are narrow, so they run before the one
    shuffle that drops redelivered copies, and the payload (with its
    unmasked card) never crosses the shuffle.
    """
    return once_per_record(validated(raw, mode).transform(mask_cards))


def accepted_purchases(checked: DataFrame) -> DataFrame:
    """Accepted records as masked purchases with their position columns."""
    return checked.filter(F.col("reason").isNull()).select(*POSITION_COLUMNS, *PURCHASE_COLUMNS[2:])


def rejected_records(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull())
