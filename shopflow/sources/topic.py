"""Readers of the raw purchase topic.

A record is identified by its position id ``record_id`` (one per partition and
offset). Redelivered copies repeat the whole record, so a record is counted
once by its ``record_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.schemas import TRANSACTIONS
from shopflow.session import read_table

# Position ids place the partition above 40 bits of offset.
PARTITION_SHIFT = 40


def read_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic table, every delivery included."""
    return read_table(spark, tables_dir, "transactions")


def read_topic_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The topic as a stream of landed Parquet files, with the declared schema."""
    return (
        spark.readStream.schema(TRANSACTIONS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def read_kafka_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str = "transactions", streaming: bool = True, **options: str
) -> DataFrame:
    """The topic from a Kafka broker, in the raw record layout.

    Starts at the earliest offset; a streaming query resumes from its
    checkpoint. Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .options(**options)
        .load()
    )
    return raw.select(
        (F.shiftleft(F.col("partition").cast("bigint"), PARTITION_SHIFT) + F.col("offset")).alias("record_id"),
        F.col("partition").cast("bigint").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("value"),
    )


def once_per_record(df: DataFrame) -> DataFrame:
    """One row per ``record_id``; redelivered copies are dropped.

    Project the columns a job needs before calling this, so the shuffle on
    ``record_id`` carries only those.
    """
    return df.dropDuplicates(["record_id"])


def filter_decoded(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on decoded columns without decoding twice.

    Spark would otherwise move the filter below the decoding step and repeat
    that step's expressions in it. It does not move filters past a column that
    depends on the row's place, so such a column is added for the filter.
    """
    return df.withColumn("_place", F.monotonically_increasing_id()).filter(condition & (F.col("_place") >= 0)).drop("_place")


# Session setting: over how many tasks to deal a topic before decoding it.
DECODE_PARTITIONS = "spark.shopflow.decodePartitions"


def spread_for_decoding(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal rows over ``partitions`` tasks before CPU-heavy decoding.

    Without a number the session's ``spark.shopflow.decodePartitions`` counts,
    and without that rows stay where they are. It is for topics stored as a few
    files that cannot be split; their payloads cross the network then.
    """
    partitions = partitions or int(df.sparkSession.conf.get(DECODE_PARTITIONS, "0"))
    return df.repartition(partitions) if partitions else df
