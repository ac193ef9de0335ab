"""Seal the audit table day by day, and check it against its seals later."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopflow.functions import utc_day
from shopflow.operators.seals import audit_hash, changed_rows, seal_days
from shopflow.plans.fan_out import employee_audit_job
from shopflow.session import fresh_folder
from shopflow.sources.topic import once_per_record, read_topic


def write_seals(audit: DataFrame, topic: DataFrame, path: str) -> None:
    """Seal ``audit`` under ``path``; a row belongs to the UTC day on which the ``topic`` received its record."""
    days = once_per_record(topic.select("record_id", utc_day("ts").alias("day")))
    seal_days(audit.join(days, "record_id")).write.parquet(os.path.join(path, "seals"))
    audit.select("record_id", audit_hash().alias("hash")).write.parquet(os.path.join(path, "rows"))


def check_seals(audit: DataFrame, path: str) -> DataFrame:
    """The rows of ``audit`` that were changed, removed or added since ``write_seals`` wrote ``path``."""
    return changed_rows(audit.sparkSession.read.parquet(os.path.join(path, "rows")), audit)


def seal_audit_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the audit table, seal it and return the seals."""
    path = path or fresh_folder(spark, "seals")
    write_seals(employee_audit_job(spark, tables_dir), read_topic(spark, tables_dir), path)
    return spark.read.parquet(os.path.join(path, "seals"))
