"""Consumer positions: lag per partition and the positions to commit after a run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.session import exists, fresh_folder, read_table
from shopflow.sinks.destinations import write_batch
from shopflow.sources.topic import read_topic


def read_committed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "committed_offsets")


def committed_positions(topic: DataFrame, committed: DataFrame) -> DataFrame:
    """Per partition: one past the highest processed offset, never behind the old commit."""
    ends = topic.groupBy("partition").agg((F.max("offset") + F.lit(1)).alias("end_offset"))
    joined = ends.join(committed.select("partition", "committedOffset"), "partition", "full_outer")
    position = F.greatest(F.col("end_offset"), F.col("committedOffset"))
    return joined.select("partition", position.alias("committedOffset"))


COMMITS = "commits"
COMMITS_SCHEMA = "partition bigint, committedOffset bigint, committedAt timestamp, batch_id bigint"


def write_committed(positions: DataFrame, root: str, batch_id: int = 0) -> None:
    """Store the positions of every partition after a batch."""
    write_batch(positions.withColumn("committedAt", F.current_timestamp()), os.path.join(root, COMMITS), batch_id)


def last_committed(spark: SparkSession, root: str) -> tuple[int, DataFrame | None]:
    """The number of the next batch and the positions that the last one committed under ``root``."""
    if not exists(spark, os.path.join(root, COMMITS)):
        return 0, None
    commits = spark.read.schema(COMMITS_SCHEMA).parquet(os.path.join(root, COMMITS))
    last = commits.agg(F.max("batch_id")).first()[0]
    return (0, None) if last is None else (last + 1, commits.filter(F.col("batch_id") == last))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: committed offset, end offset and records still pending."""
    topic = read_topic(spark, tables_dir).select("record_id", "partition", "offset")
    committed = read_committed(spark, tables_dir).select("partition", F.col("committedOffset").alias("committed"))
    joined = topic.join(committed, "partition", "left")
    pending = F.col("committed").isNull() | (F.col("offset") >= F.col("committed"))
    return joined.groupBy("partition").agg(
        F.max("committed").alias("committed"),
        (F.max("offset") + F.lit(1)).alias("end_offset"),
        F.countDistinct(F.when(pending, F.col("record_id"))).alias("pending"),
    )


def commit_offsets_after_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The committed position of every partition once all its records are processed; written and read back."""
    root = fresh_folder(spark, "run")
    write_committed(committed_positions(read_topic(spark, tables_dir), read_committed(spark, tables_dir)), root)
    return last_committed(spark, root)[1].select("partition", "committedOffset")


CONSUMER_LAG_SQL = """
SELECT t."partition" AS "partition", max(c.committedOffset) AS committed, max(t."offset") + 1 AS end_offset,
       count(DISTINCT CASE WHEN c.committedOffset IS NULL OR t."offset" >= c.committedOffset THEN t.record_id END) AS pending
FROM transactions t LEFT JOIN committed_offsets c ON t."partition" = c."partition"
GROUP BY 1
"""

COMMITTED_POSITIONS_SQL = """
SELECT coalesce(e.p, c."partition") AS "partition",
       CASE WHEN e.end_offset IS NULL THEN c.committedOffset WHEN c.committedOffset IS NULL THEN e.end_offset
            ELSE greatest(e.end_offset, c.committedOffset) END AS committedOffset
FROM (SELECT "partition" AS p, max("offset") + 1 AS end_offset FROM transactions GROUP BY 1) e
FULL OUTER JOIN committed_offsets c ON e.p = c."partition"
"""
