"""The purchase job: read the topic, decode, validate, mask once, and feed every destination.

``run_fan_out`` is the whole job over one batch of raw topic records. It
checkpoints the checked batch (decoded, validated, masked, one row per record),
so each destination is a shuffle-free scan and a lost executor does not force
the decode to run again. Every write replaces only its own ``batch_id`` folder,
so a rerun or a retried batch leaves one copy.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import equals_ignore_case
from shopflow.operators.records import accepted_purchases, checked_records, rejected_records, validated
from shopflow.operators.transforms import AUDITED_EMPLOYEE
from shopflow.plans.offsets import committed_positions, last_committed, read_committed, write_committed
from shopflow.schemas import PURCHASE_FIELDS
from shopflow.session import fresh_folder, reliable_checkpoint
from shopflow.sinks import destinations as d
from shopflow.sources.topic import filter_decoded, once_per_record, read_topic

# Payload layouts as they are written: dates travel as epoch milliseconds.
PATTERN_WIRE = "zipCode string, item string, date bigint, amount double"
REWARD_WIRE = "customerId string, purchaseTotal double, totalRewardPoints int, currentRewardPoints int"
PURCHASE_WIRE = (
    "firstName string, lastName string, customerId string, creditCardNumber string, itemPurchased string, "
    "department string, employeeId string, quantity int, price double, purchaseDate bigint, zipCode string, "
    "storeId string"
)


def run_writes(writes: list) -> None:
    """Run independent writes of one staged batch as concurrent Spark jobs and wait for all of them."""
    with ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()


def accepted_writes(accepted: DataFrame, root: str, batch_id: int, trace: bool = True, trace_format: str = "parquet") -> list:
    """The writes of a batch of accepted, masked purchases: topic outputs, audit table and trace."""
    writes = [
        lambda: d.write_outputs(accepted, root, batch_id),
        lambda: d.write_audit(accepted, root, batch_id),
    ]
    if trace:
        writes.append(lambda: d.write_trace(accepted, root, batch_id, trace_format))
    return writes


def write_accepted(accepted: DataFrame, root: str, batch_id: int, trace: bool = True, trace_format: str = "parquet") -> None:
    """Write a batch of accepted, masked purchases to all six destinations (and the trace)."""
    run_writes(accepted_writes(accepted, root, batch_id, trace, trace_format))


def run_fan_out(raw: DataFrame, root: str, batch_id: int = 0, trace_format: str = "parquet") -> DataFrame:
    """Run the purchase job over raw topic records and return the checked batch.

    The checked batch is checkpointed once; then the topic outputs, the
    audit table, the trace and the quarantine are written from it
    concurrently.
    Rejected records go to the quarantine only; accepted ones to every
    destination.
    """
    checked = reliable_checkpoint(checked_records(raw))
    writes = accepted_writes(accepted_purchases(checked), root, batch_id, True, trace_format)
    writes.append(lambda: d.write_quarantine(rejected_records(checked), root, batch_id))
    run_writes(writes)
    return checked


def fan_out_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole purchase job over the topic; returns every written output record."""
    root = fresh_folder(spark, "fan_out")
    run_fan_out(read_topic(spark, tables_dir), root)
    return d.written_records(spark, root)


def pending_records(topic: DataFrame, committed: DataFrame) -> DataFrame:
    """Records at or after their partition's committed offset; partitions without a commit are read whole.

    The commit table has one row per topic partition, so Spark broadcasts it
    when it is small and falls back to a shuffle join when it is not.
    """
    joined = topic.join(committed.select("partition", "committedOffset"), "partition", "left")
    keep = F.col("committedOffset").isNull() | (F.col("offset") >= F.col("committedOffset"))
    return joined.filter(keep).drop("committedOffset")


def run_from_commits(topic: DataFrame, root: str, positions_dir: str, start: DataFrame | None = None) -> int:
    """One scheduled run of the purchase job: process what lies past the last commits, then commit.

    The destinations are under ``root`` and the positions under
    ``positions_dir``. Before the first commit, ``start(partition, committedOffset)``
    counts, and partitions without a position are read from the beginning.
    Each run writes a batch of its own and returns its number. A run that failed
    has committed nothing, so the next one repeats its batch and replaces it.
    """
    spark = topic.sparkSession
    batch_id, committed = last_committed(spark, positions_dir)
    if committed is None:
        committed = start if start is not None else spark.createDataFrame([], "partition bigint, committedOffset bigint")
    checked = run_fan_out(pending_records(topic, committed), root, batch_id)
    # Positions come from the stored batch, not from a topic that may have grown since.
    write_committed(committed_positions(checked, committed), positions_dir, batch_id)
    return batch_id


def restart_from_committed_offsets(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Resume the purchase job from the last committed positions, then commit the new ones.

    ``root`` is the folder of the destinations and of the positions that earlier
    runs committed there; without any, the consumer's ``committed_offsets``
    count. Returns all records written under ``root``.
    """
    root = root or fresh_folder(spark, "restart")
    run_from_commits(read_topic(spark, tables_dir), root, root, read_committed(spark, tables_dir))
    return d.written_records(spark, root)


def audited_records(raw: DataFrame, employee: str = AUDITED_EMPLOYEE) -> DataFrame:
    """Audit rows of accepted records of one employee, once per record; only these rows are shuffled."""
    mine = F.col("reason").isNull() & equals_ignore_case("employeeId", employee)
    return once_per_record(d.audit_records(filter_decoded(validated(raw), mine), employee))


def employee_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which purchases did employee 50 handle? Decode, validate and mask the topic, then store the audit rows."""
    root = fresh_folder(spark, "audit")
    d.write_batch(audited_records(read_topic(spark, tables_dir)), os.path.join(root, d.AUDIT), 0)
    return d.read_destination(spark, root, d.AUDIT).select("record_id", "purchaseDate", "employeeId", "itemPurchased")


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_purchases(checked_records(read_topic(spark, tables_dir)))


def _write_one(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    root = fresh_folder(spark, name)
    d.write_destination(_accepted(spark, tables_dir), root, name, 0)
    return d.read_destination(spark, root, name)


def _purchase_columns(wire: str = "p") -> list:
    cols = []
    for f in PURCHASE_FIELDS:
        c = F.col(f"{wire}.{f}")
        cols.append(F.timestamp_millis(c).alias(f) if f == "purchaseDate" else c.alias(f))
    return cols


def sink_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the patterns destination and read its records back."""
    df = _write_one(spark, tables_dir, d.PATTERNS).withColumn("p", F.from_json("value", PATTERN_WIRE))
    return df.select(
        "record_id",
        F.col("key").cast("string").alias("record_key"),
        "p.zipCode",
        "p.item",
        F.timestamp_millis("p.date").alias("date"),
        "p.amount",
    )


def sink_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rewards destination and read its records back."""
    df = _write_one(spark, tables_dir, d.REWARDS).withColumn("p", F.from_json("value", REWARD_WIRE))
    return df.select(
        "record_id", F.col("key").cast("string").alias("record_key"), "p.customerId", "p.purchaseTotal", "p.totalRewardPoints", "p.currentRewardPoints"
    )


def sink_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the high-price purchases destination and read its records back."""
    df = _write_one(spark, tables_dir, d.PURCHASES).withColumn("p", F.from_json("value", PURCHASE_WIRE))
    return df.select("record_id", F.hex("key").alias("key_hex"), *_purchase_columns())


def sink_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the coffee and electronics destinations and read their records back."""
    df = _write_one(spark, tables_dir, d.DEPARTMENTS).withColumn("p", F.from_json("value", PURCHASE_WIRE))
    return df.select("record_id", "route", F.col("key").cast("string").alias("record_key"), *_purchase_columns())


def sink_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the audit table and read it back."""
    return employee_audit_job(spark, tables_dir)


def topic_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key, value and topic frames of the five topic outputs."""
    return d.topic_frames(_accepted(spark, tables_dir))


def trace_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the labelled trace of the five outputs and read it back."""
    root = fresh_folder(spark, "trace")
    d.write_trace(_accepted(spark, tables_dir), root, 0)
    return d.read_trace(spark, root)

