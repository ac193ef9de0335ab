"""Declared schemas of every table, record and destination.

Schemas are fixed here and passed to every reader; nothing is inferred.
"""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The twelve purchase fields, in declaration order.
PURCHASE_FIELDS = [
    "firstName",
    "lastName",
    "customerId",
    "creditCardNumber",
    "itemPurchased",
    "department",
    "employeeId",
    "quantity",
    "price",
    "purchaseDate",
    "zipCode",
    "storeId",
]

PURCHASE_TEXT_FIELDS = [f for f in PURCHASE_FIELDS if f not in ("quantity", "price", "purchaseDate")]

PURCHASE = StructType(
    [StructField(f, StringType()) for f in PURCHASE_FIELDS[:7]]
    + [
        StructField("quantity", IntegerType()),
        StructField("price", DoubleType()),
        StructField("purchaseDate", TimestampType()),
        StructField("zipCode", StringType()),
        StructField("storeId", StringType()),
    ]
)

# Pattern record: what was bought where and when, and the amount spent.
PATTERN_FIELDS = ["zipCode", "item", "date", "amount"]
PATTERN = StructType(
    [
        StructField("zipCode", StringType()),
        StructField("item", StringType()),
        StructField("date", TimestampType()),
        StructField("amount", DoubleType()),
    ]
)

# Reward record: the name identity, the purchase total and the points earned.
REWARD_FIELDS = ["customerId", "purchaseTotal", "totalRewardPoints", "currentRewardPoints", "daysFromLastPurchase"]
REWARD = StructType(
    [
        StructField("customerId", StringType()),
        StructField("purchaseTotal", DoubleType()),
        StructField("totalRewardPoints", IntegerType()),
        StructField("currentRewardPoints", IntegerType()),
        StructField("daysFromLastPurchase", IntegerType()),
    ]
)

# Audit record of a purchase handled by a watched employee.
AUDIT_FIELDS = ["purchaseDate", "employeeId", "itemPurchased"]

# Raw records of the purchase topic.
TRANSACTIONS = StructType(
    [
        StructField("record_id", LongType()),
        StructField("partition", LongType()),
        StructField("offset", LongType()),
        StructField("ts", TimestampType()),
        StructField("record_key", StringType()),
        StructField("value", StringType()),
    ]
)

# Typed purchases that land as files.
PURCHASE_ROWS = StructType(
    [StructField("record_id", LongType()), StructField("record_key", StringType())]
    + list(PURCHASE.fields)
    + [StructField("landedAt", TimestampType()), StructField("sourceFile", StringType())]
)

# Reward state per customer before the period.
REWARD_BALANCES = StructType(
    [
        StructField("customerId", StringType()),
        StructField("rewardName", StringType()),
        StructField("totalRewardPoints", LongType()),
        StructField("purchaseTotal", DoubleType()),
        StructField("lastPurchaseDate", TimestampType()),
        StructField("updatedAt", TimestampType()),
    ]
)

# The consumer's committed position per topic partition.
COMMITTED_OFFSETS = StructType(
    [
        StructField("partition", LongType()),
        StructField("committedOffset", LongType()),
        StructField("committedAt", TimestampType()),
    ]
)

# A written destination record: the key bytes as a broker would receive them
# and the JSON payload.
DESTINATION_RECORD = StructType(
    [
        StructField("record_id", LongType()),
        StructField("key", BinaryType()),
        StructField("value", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "transactions": TRANSACTIONS,
    "purchase_rows": PURCHASE_ROWS,
    "reward_balances": REWARD_BALANCES,
    "committed_offsets": COMMITTED_OFFSETS,
}
