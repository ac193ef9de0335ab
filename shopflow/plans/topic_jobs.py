"""Jobs over the raw purchase topic (``transactions``): reading, decoding,
validation, quarantine and data-quality reports.

Redelivered copies share their ``record_id``; every job counts a record once.
Jobs project the columns they need and filter before the shuffle that drops
copies, so only those columns move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.records import POSITION_COLUMNS, accepted_purchases, checked_records, validated
from shopflow.operators.transforms import PURCHASE_COLUMNS, mask_cards
from shopflow.operators.validate import QUARANTINE, with_reason
from shopflow.schemas import PURCHASE_FIELDS, REWARD
from shopflow.session import fresh_folder, reliable_checkpoint
from shopflow.sinks import destinations
from shopflow.sinks.encode import COMPACT, LIVE, REWARD_KIND, encode_records
from shopflow.sources.decode import LENIENT, STATUS_UNDECODABLE, STRICT, decode_payloads, decode_with_fallback as fallback
from shopflow.sources.topic import filter_decoded, once_per_record, read_topic, spread_for_decoding

DECODED_COLUMNS = ["record_id", "record_key", "status", *PURCHASE_FIELDS]
# Standard JSON syntax, as the strict decoder reads it: no single quotes, no NaN.
STANDARD_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def source_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic with one row per record; redeliveries count once, payloads untouched."""
    return once_per_record(read_topic(spark, tables_dir))


def _decoded(spark: SparkSession, tables_dir: str, dialect: str) -> DataFrame:
    raw = spread_for_decoding(read_topic(spark, tables_dir).select("record_id", "record_key", "value"))
    return once_per_record(decode_payloads(raw, dialect)).select(*DECODED_COLUMNS)


def decode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record decoded with the strict (live) dialect."""
    return _decoded(spark, tables_dir, STRICT)


def decode_json_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record decoded with the tolerant dialect."""
    return _decoded(spark, tables_dir, LENIENT)


def decode_with_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict decoding, retried with the tolerant dialect only where strict says undecodable."""
    raw = spread_for_decoding(read_topic(spark, tables_dir).select("record_id", "record_key", "value"))
    return once_per_record(fallback(raw)).select("record_id", "record_key", "status", "dialect", *PURCHASE_FIELDS)


def validate_purchases(spark: SparkSession, tables_dir: str, mode: str = QUARANTINE) -> DataFrame:
    """Each record's rejection reason, null when accepted."""
    return once_per_record(validated(read_topic(spark, tables_dir), mode).select("record_id", "reason"))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per reason. Only rejects are shuffled to drop their copies."""
    reasons = validated(read_topic(spark, tables_dir)).select("record_id", "reason")
    return once_per_record(filter_decoded(reasons, F.col("reason").isNotNull())).groupBy("reason").agg(F.count(F.lit(1)).alias("records"))


def rejected_positions(raw: DataFrame) -> DataFrame:
    """Position and reason of every rejected record, once per record."""
    return once_per_record(filter_decoded(destinations.quarantine_records(validated(raw)), F.col("reason").isNotNull()))


def quarantine_rejects(spark: SparkSession, tables_dir: str, batch_id: int = 0) -> DataFrame:
    """Write the quarantine table (position and reason only) and read it back."""
    root = fresh_folder(spark, "quarantine")
    destinations.write_quarantine(rejected_positions(read_topic(spark, tables_dir)), root, batch_id)
    return destinations.read_quarantine(spark, root)


def recovered_purchases(raw: DataFrame) -> DataFrame:
    """Records the strict dialect cannot read but the tolerant one can, and that then pass validation.

    They come out as masked purchases with their position, ready for the
    same destinations as fresh records.
    """
    strict = decode_payloads(raw.select(*POSITION_COLUMNS, "value"), STRICT, keep_payload=True).select(*POSITION_COLUMNS, "value", "status")
    # Both decoders run before the shuffle that drops copies, so no payload or card crosses it.
    undecodable = filter_decoded(strict, F.col("status") == STATUS_UNDECODABLE).select(*POSITION_COLUMNS, "value")
    lenient = with_reason(decode_payloads(undecodable, LENIENT)).transform(mask_cards)
    return once_per_record(filter_decoded(lenient, F.col("reason").isNull())).select(*POSITION_COLUMNS, *PURCHASE_FIELDS)


def replay_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover quarantined undecodable records with the tolerant dialect.

    The recovered records are written to the destinations as a batch of
    their own and the quarantine is rewritten without them.
    """
    root = fresh_folder(spark, "replay")
    return replay_into(read_topic(spark, tables_dir), root).select(*PURCHASE_COLUMNS)


def replay_into(raw: DataFrame, root: str, quarantine_batch: int = 0, replay_batch: int = 1) -> DataFrame:
    """Quarantine the rejects of ``raw`` under ``root``, recover what the tolerant dialect reads,
    write the recovered records to the destinations as their own batch, and take them out of
    the quarantine. Returns the recovered, masked purchases.
    """
    from shopflow.plans.fan_out import write_accepted

    rejects = reliable_checkpoint(rejected_positions(raw))
    destinations.write_quarantine(rejects, root, quarantine_batch)
    recovered = reliable_checkpoint(recovered_purchases(raw))
    write_accepted(recovered, root, batch_id=replay_batch)
    remaining = rejects.join(recovered.select("record_id"), "record_id", "left_anti")
    destinations.write_quarantine(remaining, root, quarantine_batch)
    return recovered


def unknown_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level payload field names outside the purchase schema, with the records carrying each."""
    raw = spread_for_decoding(read_topic(spark, tables_dir).select("record_id", "value"))
    standard = F.from_json("value", "struct<_corrupt:string>", STANDARD_JSON)
    keys = F.when(standard.isNotNull() & standard["_corrupt"].isNull(), F.json_object_keys("value"))
    unknown = F.array_except(keys, F.array(*[F.lit(f) for f in PURCHASE_FIELDS]))
    return (
        raw.select("record_id", F.explode(unknown).alias("field"))
        .groupBy("field")
        .agg(F.countDistinct("record_id").alias("records"))
    )


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once, with their delivery counts."""
    return (
        read_topic(spark, tables_dir)
        .groupBy("record_id")
        .agg(F.min("partition").alias("partition"), F.min("offset").alias("offset"), F.count(F.lit(1)).alias("deliveries"))
        .filter(F.col("deliveries") >= 2)
    )


def late_purchases(spark: SparkSession, tables_dir: str, delay_hours: float = 24.0) -> DataFrame:
    """Accepted records whose purchase happened more than ``delay`` before the broker received them."""
    delay_us = int(delay_hours * 3600 * 1_000_000)
    records = validated(read_topic(spark, tables_dir)).select("record_id", "reason", "purchaseDate", "ts")
    late = F.unix_micros("purchaseDate") < F.unix_micros("ts") - F.lit(delay_us)
    return once_per_record(filter_decoded(records, F.col("reason").isNull() & F.col("purchaseDate").isNotNull() & late)).select(
        "record_id", "purchaseDate", "ts", (F.unix_millis("ts") - F.unix_millis("purchaseDate")).alias("late_ms")
    )


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_purchases(checked_records(read_topic(spark, tables_dir)))


def encode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase, pattern and reward payloads of every accepted record in the live dialect."""
    return encode_records(_accepted(spark, tables_dir), LIVE)


def encode_json_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same payloads in the compact dialect."""
    return encode_records(_accepted(spark, tables_dir), COMPACT)


def reread_reward_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reward payloads read back with the reward schema as typed reward rows."""
    rewards = encode_records(_accepted(spark, tables_dir), LIVE).filter(F.col("kind") == REWARD_KIND)
    decoded = decode_payloads(rewards.select("record_id", "payload"), STRICT, value="payload", schema=REWARD)
    return decoded.select("record_id", *[f.name for f in REWARD.fields])


def quarantine_rate_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition and UTC day of broker time: records, rejected records and their share.

    A partition or a day whose producer sends bad payloads stands out by its
    rejected share.
    """
    from shopflow.functions import utc_day

    records = once_per_record(validated(read_topic(spark, tables_dir)).select("record_id", "partition", "ts", "reason"))
    return (
        records.groupBy("partition", utc_day("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("reason").alias("rejected"),
        )
        .withColumn("rejected_share", F.col("rejected") / F.col("records"))
    )


# DuckDB statements of the jobs that need no decoding, over a view named transactions.
SOURCE_RECORDS_SQL = """
SELECT record_id, "partition", "offset", ts, record_key, "value"
FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY "partition", "offset") AS copy FROM transactions)
WHERE copy = 1
"""

REDELIVERED_RECORDS_SQL = """
SELECT record_id, min("partition") AS "partition", min("offset") AS "offset", count(*) AS deliveries
FROM transactions GROUP BY record_id HAVING count(*) >= 2
"""

UNKNOWN_FIELDS_SQL = f"""
SELECT field, count(DISTINCT record_id) AS records
FROM (SELECT record_id, unnest(json_keys("value")) AS field FROM transactions
      WHERE json_valid("value") AND json_type("value") = 'OBJECT')
WHERE field NOT IN ({", ".join(f"'{f}'" for f in PURCHASE_FIELDS)})
GROUP BY 1
"""
