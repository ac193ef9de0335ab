"""Care of what the purchase job has written: checking that nothing was lost, and erasing a customer."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import ascii_lower
from shopflow.operators.records import validated
from shopflow.plans.fan_out import run_fan_out
from shopflow.session import exists, fresh_folder, reliable_checkpoint
from shopflow.sinks import destinations as d
from shopflow.sources.topic import filter_decoded, read_topic

_QUARANTINED = "quarantined"
# Up to so many erased records are sent to every task, so the outputs need no shuffle.
FEW_RECORDS = 1_000_000
# Where an erasure stores what is left of the batches that it rewrites, and the tables it works on.
_ERASING = "erasing"
_ERASABLE = [(d.OUTPUTS, d.OUTPUTS_SCHEMA, ("destination",)), (d.AUDIT, d.AUDIT_SCHEMA, ()), (d.TRACE, d.TRACE_SCHEMA, ("label",))]


def reconcile(topic: DataFrame, root: str) -> DataFrame:
    """Per topic partition: its records against the rows that the destinations and the quarantine under ``root`` hold.

    ``unaccounted`` counts records that are neither in the quarantine nor in
    both destinations that every accepted purchase reaches. Everything is
    counted by record first, so redeliveries count once.
    """
    spark, names = topic.sparkSession, [*d.DESTINATIONS, _QUARANTINED]
    nowhere = [F.lit(None).cast("bigint").alias("partition"), F.lit(None).cast("bigint").alias("offset")]
    rows = topic.select("record_id", "partition", "offset", F.lit(None).cast("string").alias("destination"))
    rows = rows.union(d.written_records(spark, root).select("record_id", *nowhere, "destination"))
    rows = rows.union(d.read_quarantine(spark, root).select("record_id", *nowhere, F.lit(_QUARANTINED)))
    records = rows.groupBy("record_id").agg(
        F.max("partition").alias("partition"), F.max("offset").alias("offset"), *[F.count_if(F.col("destination") == n).alias(n) for n in names]
    )
    lost = (F.col(_QUARANTINED) == 0) & ((F.col(d.PATTERNS) == 0) | (F.col(d.REWARDS) == 0))
    first, last = F.min("offset"), F.max("offset")
    return records.filter("partition is not null").groupBy("partition").agg(
        first.alias("first_offset"), last.alias("last_offset"), (last - first + 1 - F.count("*")).alias("gaps"), F.count("*").alias("records"),
        *[F.sum(n).alias(n) for n in names], F.count_if(lost).alias("unaccounted"),
    )


def reconcile_outputs(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Reconcile the topic with the outputs under ``root``; without one, the purchase job runs first."""
    topic = read_topic(spark, tables_dir)
    if root is None:
        root = fresh_folder(spark, "reconcile")
        run_fan_out(topic, root)
    return reconcile(topic, root)


def customer_records(topic: DataFrame, customer: str) -> DataFrame:
    """``record_id`` of every record of a customer: by customer id, or by record key where the payload names none.

    ASCII case is ignored and nothing is trimmed.
    """
    owner = ascii_lower(F.coalesce("customerId", "record_key"))
    return filter_decoded(validated(topic), owner == ascii_lower(F.lit(customer))).select("record_id").distinct()


def finish_erasing(spark: SparkSession, root: str) -> None:
    """Put what is left of batches in their place, where an erasure under ``root`` stored it and has not finished.

    Afterwards the stored rows are emptied, so that no copy outlives a later erasure.
    """
    for name, schema, partition_by in _ERASABLE:
        rests, batches = (os.path.join(root, _ERASING, f"{name}_{part}") for part in ("rests", "batches"))
        if not exists(spark, batches):
            continue
        open_batches = [batch_id for (batch_id,) in spark.read.schema("batch_id bigint").parquet(batches).collect()]
        if not open_batches:
            continue
        rest = spark.read.schema(schema).parquet(rests)
        for batch_id in open_batches:
            d.write_batch(rest.filter(F.col("batch_id") == batch_id).drop("batch_id"), os.path.join(root, name), batch_id, partition_by)
        spark.createDataFrame([], "batch_id bigint").write.mode("overwrite").parquet(batches)
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(rests)


def erased_ids(records: DataFrame) -> DataFrame:
    """The ids of ``records``, stored, and few enough ones marked for broadcasting."""
    ids = reliable_checkpoint(records.select("record_id").distinct())
    return F.broadcast(ids) if ids.count() <= FEW_RECORDS else ids


def erase_records(records: DataFrame, root: str) -> None:
    """Remove the rows of ``records(record_id)`` from the destinations and the trace under ``root``.

    Only batches that hold such a row are rewritten. What is left of them is
    stored under ``root`` first, in one job a table, and the list of batches
    after it. Should the session end while files are replaced, the next erasure
    or ``finish_erasing`` completes the work, and no other row is lost.
    """
    spark = records.sparkSession
    finish_erasing(spark, root)
    records = erased_ids(records)
    for name, schema, _ in _ERASABLE:
        path = os.path.join(root, name)
        if not exists(spark, path):
            continue
        stored = spark.read.schema(schema).parquet(path)
        touched = [batch_id for (batch_id,) in stored.join(records, "record_id", "left_semi").select("batch_id").distinct().collect()]
        if touched:
            rest = stored.filter(F.col("batch_id").isin(touched)).join(records, "record_id", "left_anti")
            rest.write.mode("overwrite").parquet(os.path.join(root, _ERASING, f"{name}_rests"), compression=d.STORED_AS)
            batches = spark.createDataFrame([(batch_id,) for batch_id in touched], "batch_id bigint")
            batches.write.mode("overwrite").parquet(os.path.join(root, _ERASING, f"{name}_batches"))
    finish_erasing(spark, root)


def erase_customer(spark: SparkSession, tables_dir: str, customer: str = "CU00000000042", root: str | None = None) -> DataFrame:
    """Erase a customer from the outputs under ``root`` and return what they still hold.

    Without ``root`` the purchase job runs first. Namesakes stay, and so does the
    quarantine, which holds positions and reasons only.
    """
    topic = read_topic(spark, tables_dir)
    if root is None:
        root = fresh_folder(spark, "erase")
        run_fan_out(topic, root)
    erase_records(customer_records(topic, customer), root)
    return d.written_records(spark, root)
