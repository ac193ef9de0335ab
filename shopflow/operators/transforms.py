"""Per-purchase projections, filters and routing.

All of these are narrow transformations: no shuffle, no Python, and they run
unchanged on batch and streaming DataFrames. Each keeps ``record_id`` and
``record_key`` so that outputs can be traced back to their input record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import (
    amount,
    epoch_millis,
    equals_ignore_case,
    long_key_hex,
    masked_card,
    price_above,
    reward_identity,
    reward_points,
)
from shopflow.schemas import PURCHASE_FIELDS

ID_COLUMNS = ["record_id", "record_key"]
PURCHASE_COLUMNS = ID_COLUMNS + PURCHASE_FIELDS

# Department routes, tried in this order; the first match wins.
DEFAULT_ROUTES = ("coffee", "electronics")
# The employee whose purchases are audited.
AUDITED_EMPLOYEE = "50"
# Purchases with a unit price above this go to the high-price destination.
PRICE_THRESHOLD = 5.0


def mask_cards(df: DataFrame) -> DataFrame:
    """Replace each card number by its masked form; every other column is unchanged."""
    return df.withColumn("creditCardNumber", masked_card("creditCardNumber"))


def purchase_patterns(df: DataFrame) -> DataFrame:
    """One pattern record per purchase: zip code, item, date and amount spent."""
    return df.select(
        *ID_COLUMNS,
        F.col("zipCode"),
        F.col("itemPurchased").alias("item"),
        F.col("purchaseDate").alias("date"),
        amount().alias("amount"),
    )


def purchase_rewards(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One reward record per purchase.

    The reward identity is the name, so namesakes share it. Both point fields
    are the truncated purchase total; nothing accumulates here. Columns in
    ``keep`` are carried along.
    """
    total = amount()
    points = reward_points(total)
    return df.select(
        *ID_COLUMNS,
        *keep,
        reward_identity().alias("customerId"),
        total.alias("purchaseTotal"),
        points.alias("totalRewardPoints"),
        points.alias("currentRewardPoints"),
        F.lit(0).alias("daysFromLastPurchase"),
    )


def filter_price(df: DataFrame, threshold: float = PRICE_THRESHOLD) -> DataFrame:
    """Keep purchases whose unit price is strictly above the threshold (quantity plays no part)."""
    return df.filter(price_above("price", threshold))


def rekey_by_time(df: DataFrame) -> DataFrame:
    """Add the purchase time in epoch milliseconds as the new key, and its 8-byte hex form."""
    key = epoch_millis("purchaseDate")
    return df.withColumn("purchase_key", key).withColumn("key_hex", long_key_hex(F.col("purchase_key")))


def route_column(routes: tuple[str, ...] = DEFAULT_ROUTES, department: str = "department"):
    """The first route whose name equals the department ignoring case, else null."""
    expr = None
    for name in routes:
        cond = equals_ignore_case(department, name)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def route_by_department(df: DataFrame, routes: tuple[str, ...] = DEFAULT_ROUTES) -> DataFrame:
    """Add a ``route`` column and drop purchases no route matches."""
    return df.withColumn("route", route_column(routes)).filter(F.col("route").isNotNull())


def filter_department(df: DataFrame, dept: str = "electronics") -> DataFrame:
    """Keep purchases of one department, compared without case and without trimming."""
    return df.filter(equals_ignore_case("department", dept))


def filter_employee(df: DataFrame, employee: str = AUDITED_EMPLOYEE) -> DataFrame:
    """Keep purchases handled by one employee, compared as text without case, untrimmed."""
    return df.filter(equals_ignore_case("employeeId", employee))


def audit_rows(df: DataFrame, employee: str = AUDITED_EMPLOYEE) -> DataFrame:
    """The audit columns of the purchases one employee handled."""
    return filter_employee(df, employee).select("record_id", "purchaseDate", "employeeId", "itemPurchased")


def weak_masks(df: DataFrame, visible: int = 4) -> DataFrame:
    """Purchases whose masked card still shows more than ``visible`` characters."""
    masked = masked_card("creditCardNumber")
    prefix_len = len("xxxx-xxxx-xxxx-")
    return (
        df.select("record_id", masked.alias("masked_card"))
        .filter(F.col("masked_card").startswith("xxxx-xxxx-xxxx-"))
        .withColumn("visible", (F.length("masked_card") - F.lit(prefix_len)).cast("int"))
        .filter(F.col("visible") > visible)
    )
