"""Validation of decoded purchases: every record gets its rejection reason or none.

The first reason that holds wins, in this order:

``null_payload`` / ``undecodable``  from the decode status,
``null_card``        the card number is missing,
``null_date``        no purchase date, and the price is above 5.00 or the employee is "50",
``null_department``  the department is missing,
``null_employee``    the employee id is missing.

In ``quarantine`` mode rejected records are split off with their reason; in
``fail`` mode the query stops at the first rejected record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import price_above
from shopflow.operators.transforms import AUDITED_EMPLOYEE, PRICE_THRESHOLD
from shopflow.sources.decode import STATUS_NULL, STATUS_UNDECODABLE

QUARANTINE = "quarantine"
FAIL = "fail"
REASONS = ["null_payload", "undecodable", "null_card", "null_date", "null_department", "null_employee"]


def rejection_reason(
    has_status: bool = True, threshold: float = PRICE_THRESHOLD, employee: str = AUDITED_EMPLOYEE
) -> Column:
    """The first rejection reason that holds for a record, or null when it is accepted."""
    needs_date = price_above("price", threshold) | (F.col("employeeId") == F.lit(employee))
    checks = []
    if has_status:
        status = F.col("status")
        checks += [(status == STATUS_NULL, "null_payload"), (status == STATUS_UNDECODABLE, "undecodable")]
    checks += [
        (F.col("creditCardNumber").isNull(), "null_card"),
        (F.col("purchaseDate").isNull() & needs_date, "null_date"),
        (F.col("department").isNull(), "null_department"),
        (F.col("employeeId").isNull(), "null_employee"),
    ]
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def with_reason(df: DataFrame, mode: str = QUARANTINE) -> DataFrame:
    """Add the ``reason`` column; in ``fail`` mode evaluating a rejected record raises an error."""
    if mode not in (QUARANTINE, FAIL):
        raise ValueError(f"unknown mode {mode!r}")
    reason = rejection_reason(has_status="status" in df.columns)
    if mode == FAIL:
        message = F.concat(F.lit("rejected purchase record "), F.col("record_id").cast("string"), F.lit(": "), reason)
        reason = F.when(reason.isNull(), reason).otherwise(F.raise_error(message).cast("string"))
    return df.withColumn("reason", reason)


def accepted(df: DataFrame) -> DataFrame:
    """The records without a rejection reason."""
    return df.filter(F.col("reason").isNull())


def rejected(df: DataFrame) -> DataFrame:
    """The records with a rejection reason."""
    return df.filter(F.col("reason").isNotNull())
