"""The destinations accepted purchases fan out to, written as tables of broker-style records.

The five topic destinations are ``destination`` partitions of one Parquet
``outputs`` table of ``(record_id, key, value)``, with the key bytes a broker
would receive and the JSON payload, partitioned by ``batch_id`` as well, so a
batch writes all five in one job. A batch is written with dynamic partition overwrite, so a
retried or replayed batch replaces its own partition and leaves one copy,
while other batches are untouched.

Destinations: ``patterns``, ``rewards``, ``purchases`` (key: 8-byte purchase
time), ``coffee`` and ``electronics``, and ``audit`` (a table of the audit
columns). Rejected records go to
``quarantine`` with their position and reason only, and ``trace`` holds the
labelled trace rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import amount, epoch_millis, long_from_key_bytes, long_key_bytes, price_above, reward_identity, reward_points
from shopflow.operators import transforms
from shopflow.sinks.encode import LIVE, audit_payload, payload_of, purchase_payload

PATTERNS = "patterns"
REWARDS = "rewards"
PURCHASES = "purchases"
COFFEE = "coffee"
ELECTRONICS = "electronics"
AUDIT = "audit"
DESTINATIONS = [PATTERNS, REWARDS, PURCHASES, COFFEE, ELECTRONICS, AUDIT]
DEPARTMENTS = "departments"
TOPIC_DESTINATIONS = (PATTERNS, REWARDS, PURCHASES, COFFEE, ELECTRONICS)
# The five topic destinations are partitions of one outputs table.
OUTPUTS = "outputs"
QUARANTINE = "quarantine"
TRACE = "trace"

# Labels of the five traced outputs.
TRACE_LABELS = {
    PATTERNS: "purchasePatterns",
    REWARDS: "rewardAccumulator",
    PURCHASES: "purchases",
    COFFEE: "Coffe",
    ELECTRONICS: "Electronics",
}


def _string_key() -> F.Column:
    return F.encode(F.col("record_key"), "UTF-8")


def output_records(
    accepted: DataFrame,
    names: tuple[str, ...] = (PATTERNS, REWARDS, PURCHASES, COFFEE, ELECTRONICS),
    threshold: float = transforms.PRICE_THRESHOLD,
) -> DataFrame:
    """The topic outputs of accepted, masked purchases: ``(destination, record_id, key, value)``.

    One pass over the purchases: each gives its pattern and reward records,
    its high-price record when the unit price is above the threshold, and its
    department record when a route matches. Keys are the bytes a broker
    receives: the UTF-8 input key, or the purchase time as 8 big-endian bytes.
    """
    total = amount()
    points = reward_points(total)
    route = transforms.route_column()
    purchase = purchase_payload(LIVE)
    frames = {
        PATTERNS: F.struct(
            F.lit(PATTERNS).alias("destination"),
            _string_key().alias("key"),
            payload_of(
                [("zipCode", F.col("zipCode")), ("item", F.col("itemPurchased")), ("date", F.col("purchaseDate")), ("amount", total)],
                LIVE,
            ).alias("value"),
        ),
        REWARDS: F.struct(
            F.lit(REWARDS).alias("destination"),
            _string_key().alias("key"),
            payload_of(
                [
                    ("customerId", reward_identity()),
                    ("purchaseTotal", total),
                    ("totalRewardPoints", points),
                    ("currentRewardPoints", points),
                ],
                LIVE,
            ).alias("value"),
        ),
        PURCHASES: F.when(
            price_above("price", threshold),
            F.struct(
                F.lit(PURCHASES).alias("destination"),
                long_key_bytes(epoch_millis("purchaseDate")).alias("key"),
                purchase.alias("value"),
            ),
        ),
        COFFEE: F.when(route == COFFEE, F.struct(F.lit(COFFEE).alias("destination"), _string_key().alias("key"), purchase.alias("value"))),
        ELECTRONICS: F.when(
            route == ELECTRONICS, F.struct(F.lit(ELECTRONICS).alias("destination"), _string_key().alias("key"), purchase.alias("value"))
        ),
    }
    exploded = accepted.select("record_id", F.explode(F.array(*[frames[n] for n in names])).alias("f"))
    return exploded.filter(F.col("f").isNotNull()).select("f.destination", "record_id", "f.key", "f.value")


def audit_records(accepted: DataFrame, employee: str = transforms.AUDITED_EMPLOYEE) -> DataFrame:
    """The audit columns of purchases handled by the watched employee."""
    return transforms.audit_rows(accepted, employee)


def quarantine_records(rejected: DataFrame) -> DataFrame:
    """Position and reason of each rejected record; never the payload or any purchase field."""
    return rejected.select("record_id", "partition", "offset", "reason")


# JSON payloads take about half the space that Spark's default compression leaves.
STORED_AS = "zstd"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> None:
    """Write one batch into its own ``batch_id`` folder of the table, replacing what an earlier try left there.

    The folder is replaced even if the batch has no rows or fewer partitions now.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", STORED_AS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(os.path.join(path, f"batch_id={int(batch_id)}"))


def write_outputs(accepted: DataFrame, root: str, batch_id: int, names: tuple[str, ...] = TOPIC_DESTINATIONS) -> None:
    """Write a batch's topic outputs in one job, one ``destination`` partition each."""
    write_batch(output_records(accepted, names), os.path.join(root, OUTPUTS), batch_id, ("destination",))


def write_audit(accepted: DataFrame, root: str, batch_id: int) -> None:
    write_batch(audit_records(accepted), os.path.join(root, AUDIT), batch_id)


def write_destination(accepted: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Write one destination's records of a batch of accepted, masked purchases."""
    if name == AUDIT:
        write_audit(accepted, root, batch_id)
    elif name == DEPARTMENTS:
        write_outputs(accepted, root, batch_id, (COFFEE, ELECTRONICS))
    elif name in TOPIC_DESTINATIONS:
        write_outputs(accepted, root, batch_id, (name,))
    else:
        raise ValueError(f"unknown destination {name!r}")


def write_quarantine(rejected: DataFrame, root: str, batch_id: int) -> None:
    write_batch(quarantine_records(rejected), os.path.join(root, QUARANTINE), batch_id)


OUTPUTS_SCHEMA = "record_id bigint, key binary, value string, destination string, batch_id bigint"
QUARANTINE_SCHEMA = "record_id bigint, partition bigint, offset bigint, reason string, batch_id bigint"
TRACE_SCHEMA = "record_id bigint, key string, value string, label string, batch_id bigint"
AUDIT_SCHEMA = "record_id bigint, purchaseDate timestamp, employeeId string, itemPurchased string, batch_id bigint"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, os.path.join(root, QUARANTINE), QUARANTINE_SCHEMA).select("record_id", "partition", "offset", "reason")


def read_trace(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, os.path.join(root, TRACE), TRACE_SCHEMA).select("label", "record_id", "key", "value")


def read_destination(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A destination read back: every record written to it, over all batches."""
    if name == AUDIT:
        return _read(spark, os.path.join(root, AUDIT), AUDIT_SCHEMA)
    outputs = _read(spark, os.path.join(root, OUTPUTS), OUTPUTS_SCHEMA)
    if name == DEPARTMENTS:
        return outputs.filter(F.col("destination").isin(COFFEE, ELECTRONICS)).withColumn("route", F.col("destination"))
    return outputs.filter(F.col("destination") == name)


def _text_key() -> F.Column:
    return F.when(F.col("destination") == PURCHASES, long_from_key_bytes("key").cast("string")).otherwise(F.col("key").cast("string"))


def written_records(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """All written output records as ``(destination, record_id, key, value)``.

    ``key`` is the input key as text, the purchase time in epoch milliseconds
    as decimal text for ``purchases``, and null for ``audit``, whose value is
    the JSON of its three columns. ``keep`` may name ``batch_id``, to tell which
    batch wrote a record.
    """
    outputs = _read(spark, os.path.join(root, OUTPUTS), OUTPUTS_SCHEMA).select(
        "destination", "record_id", _text_key().alias("key"), "value", *keep
    )
    audit = _read(spark, os.path.join(root, AUDIT), AUDIT_SCHEMA).select(
        F.lit(AUDIT).alias("destination"), "record_id", F.lit(None).cast("string").alias("key"), audit_payload(LIVE).alias("value"), *keep
    )
    return outputs.unionByName(audit)


def topic_frames(accepted: DataFrame) -> DataFrame:
    """The ``(topic, record_id, key_hex, value)`` frames of the five topic outputs.

    Write them with ``kafka_frames`` and ``.write.format("kafka")``; here the
    key bytes are shown as upper-case hex.
    """
    return output_records(accepted).select(F.col("destination").alias("topic"), "record_id", F.hex("key").alias("key_hex"), "value")


def kafka_frames(accepted: DataFrame, with_record_ids: bool = False) -> DataFrame:
    """The frames in the layout Spark's Kafka sink expects: ``topic``, binary ``key`` and ``value``.

    ``with_record_ids`` adds ``headers`` with one header, ``record_id``, which
    tells a consumer which frames it got twice.
    """
    frames = output_records(accepted)
    record = F.struct(F.lit("record_id").alias("key"), F.encode(F.col("record_id").cast("string"), "UTF-8").alias("value"))
    return frames.select(F.col("destination").alias("topic"), "key", F.encode("value", "UTF-8").alias("value"), *([F.array(record).alias("headers")] if with_record_ids else []))


def send_frames(frames: DataFrame, bootstrap_servers: str, **options: str) -> None:
    """Send the frames of ``kafka_frames`` to a Kafka broker, each to its own topic.

    Delivery is at least once, as with any Kafka producer; needs the Spark
    Kafka connector on the classpath.
    """
    (
        frames
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .options(**options)
        .save()
    )


def trace_records(accepted: DataFrame) -> DataFrame:
    """The labelled trace: ``(label, record_id, key, value)`` of the five traced outputs."""
    label = None
    for name, text in TRACE_LABELS.items():
        cond = F.col("destination") == name
        label = F.when(cond, F.lit(text)) if label is None else label.when(cond, F.lit(text))
    return output_records(accepted).select(label.alias("label"), "record_id", _text_key().alias("key"), "value")


def write_trace(accepted: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write the labelled trace of a batch to files of the chosen format, or print it with ``console``."""
    if fmt == "console":
        print_trace(accepted)
        return
    write_batch(trace_records(accepted), os.path.join(root, TRACE), batch_id, ("label",), fmt)


def print_trace(accepted: DataFrame) -> None:
    """Print the whole labelled trace to standard output, a partition of rows at a time."""
    for row in trace_records(accepted).toLocalIterator():
        print(f"[{row.label}]: {row.key}, {row.value}")
