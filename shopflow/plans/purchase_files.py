"""Jobs over the typed purchases that land as files (``purchase_rows``).

Every row is a purchase of its own here, repeated purchases included. The
DuckDB SQL beside each job states the same result independently and is used
by the tests as a cross-check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import misspellings, reports, transforms
from shopflow.schemas import PURCHASE_FIELDS
from shopflow.session import read_table


def _purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchase_rows")


def mask_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with its card number masked."""
    return _purchases(spark, tables_dir).transform(transforms.mask_cards).select(*transforms.PURCHASE_COLUMNS)


def misspelled_names(spark: SparkSession, tables_dir: str, max_distance: int = 2) -> DataFrame:
    """Items and departments that look like misspellings of more common ones."""
    return misspellings.misspelled_names(_purchases(spark, tables_dir), max_distance)


def purchase_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pattern record of every purchase."""
    return _purchases(spark, tables_dir).transform(transforms.purchase_patterns)


def purchase_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reward record of every purchase."""
    return _purchases(spark, tables_dir).transform(transforms.purchase_rewards)


def filter_price(spark: SparkSession, tables_dir: str, threshold: float = transforms.PRICE_THRESHOLD) -> DataFrame:
    """Purchases with a unit price strictly above the threshold."""
    return _purchases(spark, tables_dir).transform(lambda d: transforms.filter_price(d, threshold)).select(
        *transforms.PURCHASE_COLUMNS
    )


def rekey_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The high-price purchases re-keyed by purchase time in epoch milliseconds."""
    return (
        _purchases(spark, tables_dir)
        .transform(transforms.filter_price)
        .transform(transforms.rekey_by_time)
        .select("record_id", "purchase_key", "key_hex")
    )


def route_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases routed to the coffee or electronics branch."""
    return _purchases(spark, tables_dir).transform(transforms.route_by_department).select(
        "record_id", "route", "department"
    )


def filter_department(spark: SparkSession, tables_dir: str, dept: str = "electronics") -> DataFrame:
    """Purchases of one department."""
    return _purchases(spark, tables_dir).transform(lambda d: transforms.filter_department(d, dept)).select(
        "record_id", "department"
    )


def filter_employee(spark: SparkSession, tables_dir: str, employee: str = transforms.AUDITED_EMPLOYEE) -> DataFrame:
    """The audit columns of the purchases one employee handled."""
    return transforms.audit_rows(_purchases(spark, tables_dir), employee)


def weak_masks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases whose masked card still shows more than four characters."""
    return transforms.weak_masks(_purchases(spark, tables_dir))


def zip_daily_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.zip_daily_amounts(_purchases(spark, tables_dir))


def top_items_per_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_items_per_zip(_purchases(spark, tables_dir))


def route_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_daily_totals(_purchases(spark, tables_dir))


def store_daily_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.store_daily_purchases(_purchases(spark, tables_dir))


def customer_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_spend_summary(_purchases(spark, tables_dir))


def employee_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.employee_daily_activity(_purchases(spark, tables_dir))


def monthly_reward_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_reward_statement(_purchases(spark, tables_dir))


def reward_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reward_totals(_purchases(spark, tables_dir))


def namesake_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.namesake_collisions(_purchases(spark, tables_dir))


def approx_distinct_customers_per_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_customers_per_zip(_purchases(spark, tables_dir))


def approx_amount_quantiles_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.amount_quantiles_per_department(_purchases(spark, tables_dir))


def approx_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_items(_purchases(spark, tables_dir))


def card_suffix_sharing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked cards whose visible part several customer ids share."""
    return reports.card_suffix_sharing(_purchases(spark, tables_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over a view named purchase_rows.
# ---------------------------------------------------------------------------

_AMOUNT = "(price * quantity)"
# DuckDB can fold isnan() to false from column statistics, so the test goes through text.
_NAN_AMOUNT = "isnan(CAST(CAST(price * quantity AS VARCHAR) AS DOUBLE))"
_NAN_PRICE = "isnan(CAST(CAST(price AS VARCHAR) AS DOUBLE))"
_DAY = "CAST(timezone('UTC', purchaseDate) AS DATE)"
_IDENTITY = "(coalesce(lastName, 'null') || ',' || coalesce(firstName, 'null'))"
_POINTS = (
    f"(CASE WHEN {_NAN_AMOUNT} THEN 0 ELSE CAST(trunc(greatest(least(price * quantity, 2147483647.0), "
    "-2147483648.0)) AS INTEGER) END)"
)
_MASK = (
    "(CASE WHEN creditCardNumber IS NULL THEN NULL "
    "WHEN len(string_split(rtrim(creditCardNumber, '-'), '-')) < 4 THEN 'xxxx' "
    "ELSE 'xxxx-xxxx-xxxx-' || string_split(rtrim(creditCardNumber, '-'), '-')[4] END)"
)


def _folded(col: str) -> str:
    return f"upper(replace({col}, 'İ', 'I'))"


_ROUTE = (
    f"(CASE WHEN {_folded('department')} = 'COFFEE' THEN 'coffee' "
    f"WHEN {_folded('department')} = 'ELECTRONICS' THEN 'electronics' END)"
)
_FIELDS_MASKED = ", ".join("masked AS creditCardNumber" if f == "creditCardNumber" else f for f in PURCHASE_FIELDS)

MASKED_PURCHASES_SQL = f"""
SELECT record_id, record_key, {_FIELDS_MASKED}
FROM (SELECT *, {_MASK} AS masked FROM purchase_rows)
"""

PATTERNS_SQL = f"""
SELECT record_id, record_key, zipCode, itemPurchased AS item, purchaseDate AS date, {_AMOUNT} AS amount
FROM purchase_rows
"""

REWARDS_SQL = f"""
SELECT record_id, record_key, {_IDENTITY} AS customerId, {_AMOUNT} AS purchaseTotal,
       {_POINTS} AS totalRewardPoints, {_POINTS} AS currentRewardPoints, 0 AS daysFromLastPurchase
FROM purchase_rows
"""

HIGH_PRICE_PURCHASES_SQL = f"""
SELECT record_id, record_key, {", ".join(PURCHASE_FIELDS)}
FROM purchase_rows WHERE price > 5.0 AND NOT {_NAN_PRICE}
"""

TIME_KEYS_SQL = f"""
SELECT record_id, epoch_ms(purchaseDate) AS purchase_key,
       CASE WHEN purchaseDate IS NULL THEN NULL
            ELSE upper(lpad(printf('%x', epoch_ms(purchaseDate)), 16, '0')) END AS key_hex
FROM purchase_rows WHERE price > 5.0 AND NOT {_NAN_PRICE}
"""

DEPARTMENT_ROUTES_SQL = f"""
SELECT record_id, route, department FROM (SELECT record_id, department, {_ROUTE} AS route FROM purchase_rows)
WHERE route IS NOT NULL
"""

ELECTRONICS_PURCHASES_SQL = f"""
SELECT record_id, department FROM purchase_rows WHERE {_folded('department')} = 'ELECTRONICS'
"""

EMPLOYEE_AUDIT_ROWS_SQL = """
SELECT record_id, purchaseDate, employeeId, itemPurchased FROM purchase_rows WHERE employeeId = '50'
"""

WEAK_MASKS_SQL = f"""
SELECT record_id, masked AS masked_card, CAST(length(masked) - 15 AS INTEGER) AS visible
FROM (SELECT record_id, {_MASK} AS masked FROM purchase_rows)
WHERE starts_with(masked, 'xxxx-xxxx-xxxx-') AND length(masked) - 15 > 4
"""

ZIP_DAILY_AMOUNTS_SQL = f"""
SELECT zipCode, {_DAY} AS day, count(*) AS purchases, sum({_AMOUNT}) AS amount
FROM purchase_rows WHERE purchaseDate IS NOT NULL GROUP BY 1, 2
"""

TOP_ITEMS_PER_ZIP_SQL = f"""
SELECT zipCode, CAST(rank AS INTEGER) AS rank, item, amount FROM (
  SELECT zipCode, item, amount, row_number() OVER (PARTITION BY zipCode ORDER BY amount DESC, item ASC) AS rank
  FROM (SELECT zipCode, itemPurchased AS item, sum({_AMOUNT}) AS amount FROM purchase_rows
        WHERE zipCode IS NOT NULL AND itemPurchased IS NOT NULL AND NOT {_NAN_AMOUNT} GROUP BY 1, 2))
WHERE rank <= 3
"""

ROUTE_DAILY_TOTALS_SQL = f"""
SELECT route, day, count(*) AS purchases, CAST(sum(quantity) AS BIGINT) AS units, sum(amount) AS amount
FROM (SELECT {_ROUTE} AS route, {_DAY} AS day, quantity, {_AMOUNT} AS amount FROM purchase_rows
      WHERE purchaseDate IS NOT NULL)
WHERE route IS NOT NULL GROUP BY 1, 2
"""

STORE_DAILY_PURCHASES_SQL = f"""
SELECT storeId, {_DAY} AS day, count(*) AS purchases, sum({_AMOUNT}) AS amount
FROM purchase_rows WHERE storeId IS NOT NULL AND purchaseDate IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_SPEND_SUMMARY_SQL = f"""
SELECT customerId, count(*) AS purchases, sum({_AMOUNT}) AS amount, min(purchaseDate) AS first_purchase,
       max(purchaseDate) AS last_purchase, count(DISTINCT itemPurchased) AS items
FROM purchase_rows WHERE customerId IS NOT NULL GROUP BY 1
"""

EMPLOYEE_DAILY_ACTIVITY_SQL = f"""
SELECT employeeId, {_DAY} AS day, count(*) AS purchases, sum({_AMOUNT}) AS amount,
       count(DISTINCT customerId) AS customers
FROM purchase_rows WHERE employeeId IS NOT NULL AND purchaseDate IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_REWARD_STATEMENT_SQL = f"""
SELECT {_IDENTITY} AS customerId, date_trunc('month', {_DAY}) :: DATE AS month, count(*) AS purchases,
       CAST(sum({_POINTS}) AS BIGINT) AS points
FROM purchase_rows WHERE purchaseDate IS NOT NULL GROUP BY 1, 2
"""

REWARD_TOTALS_SQL = f"""
SELECT {_IDENTITY} AS customerId, count(*) AS purchases, CAST(sum({_POINTS}) AS BIGINT) AS total_points,
       sum({_AMOUNT}) AS purchase_total, max(purchaseDate) AS last_purchase
FROM purchase_rows GROUP BY 1
"""

NAMESAKE_COLLISIONS_SQL = f"""
SELECT {_IDENTITY} AS customerId, count(DISTINCT customerId) AS customers, count(*) AS purchases
FROM purchase_rows GROUP BY 1 HAVING count(DISTINCT customerId) >= 2
"""

DISTINCT_CUSTOMERS_PER_ZIP_SQL = """
SELECT zipCode, count(DISTINCT customerId) AS customers FROM purchase_rows WHERE zipCode IS NOT NULL GROUP BY 1
"""

CARD_SUFFIX_SHARING_SQL = f"""
SELECT masked AS masked_card, count(DISTINCT customerId) AS customers, count(*) AS purchases
FROM (SELECT {_MASK} AS masked, customerId FROM purchase_rows)
WHERE starts_with(masked, 'xxxx-xxxx-xxxx-')
GROUP BY 1 HAVING count(DISTINCT customerId) >= 2
"""
