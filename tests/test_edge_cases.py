"""Edge semantics of masking, points, routing, decoding and validation on rows built here."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shopflow.functions import equals_ignore_case, long_key_hex, masked_card, price_above, reward_identity, reward_points
from shopflow.operators.validate import FAIL, with_reason
from shopflow.sinks.encode import COMPACT, LIVE, encode_records, us_date_text
from shopflow.sources.decode import LENIENT, STRICT, decode_payloads

# An invented purchase in the shape of a real one; the card number is made up for the test.
GOLDEN = {
    "firstName": "Ada", "lastName": "Quill", "customerId": "c-1", "creditCardNumber": "4000-1111-2222-3333",
    "itemPurchased": "Laptop", "department": "garden", "employeeId": "50", "quantity": 3, "price": 41.50,
    "purchaseDate": "2012-04-23T18:25:43.511Z", "zipCode": "01234", "storeId": "s-17",
}
GOLDEN_MS = 1335205543511


def golden(**changes):
    record = dict(GOLDEN)
    for k, v in changes.items():
        if v is KeyError:
            record.pop(k)
        else:
            record[k] = v
    return json.dumps(record)


@pytest.mark.parametrize(
    "card,masked",
    [
        ("1234567890123456", "xxxx"), ("1-2-3", "xxxx"), ("1-2-3-", "xxxx"), ("----", "xxxx"), ("xxxx", "xxxx"),
        ("", "xxxx"), ("1-2-3-4-5", "xxxx-xxxx-xxxx-4"), ("1-2-3--5", "xxxx-xxxx-xxxx-"), ("-1-2-3", "xxxx-xxxx-xxxx-3"),
        ("1-2-3-4567890123456", "xxxx-xxxx-xxxx-4567890123456"), (None, None),
    ],
)
def test_masking(spark, card, masked):
    df = spark.createDataFrame([(card,)], "c string")
    assert df.select(masked_card("c")).first()[0] == masked


@pytest.mark.parametrize(
    "price,quantity,points,above",
    [(5.0, 1, 5, False), (5.01, 0, 0, True), (3.99, 1, 3, False), (3.99, -1, -3, False), (4.35, 100, 434, False),
     (3e9, 1, 2147483647, True), (-3e9, 1, -2147483648, False), (float("nan"), 1, 0, False)],
)
def test_points_and_price_filter(spark, price, quantity, points, above):
    df = spark.createDataFrame([(price, quantity)], "price double, quantity int")
    row = df.select(reward_points(F.col("price") * F.col("quantity")), price_above("price")).first()
    assert row[0] == points and row[1] is above


@pytest.mark.parametrize(
    "text,target,match",
    [("Coffee", "coffee", True), ("COFFEE", "coffee", True), ("coffee ", "coffee", False), ("", "coffee", False),
     ("ELECTRONICS", "electronics", True), ("electronıcs", "electronics", True), (" Electronics", "electronics", False),
     ("050", "50", False), ("50 ", "50", False), ("500", "50", False), ("a.c", "a.c", True), ("abc", "a.c", False)],
)
def test_case_folding_equality(spark, text, target, match):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(equals_ignore_case("t", target)).first()[0] is match


def test_reward_identity_writes_null_parts(spark):
    df = spark.createDataFrame([(None, "Ada"), ("Quill", None)], "lastName string, firstName string")
    assert [r[0] for r in df.select(reward_identity()).collect()] == ["null,Ada", "Quill,null"]


def test_key_hex(spark):
    df = spark.createDataFrame([(GOLDEN_MS,), (-5,)], "k long")
    assert [r[0] for r in df.select(long_key_hex("k")).collect()] == ["00000136E073BE57", "FFFFFFFFFFFFFFFB"]


DECODE_CASES = [
    # name, payload, strict status, lenient status
    ("golden", golden(), "ok", "ok"),
    ("null", None, "null_payload", "null_payload"),
    ("null literal", "null", "null_payload", "null_payload"),
    ("broken", "{bad", "undecodable", "undecodable"),
    ("extra field", golden(extra=1), "undecodable", "ok"),
    ("text after the object", golden() + " xyz", "undecodable", "undecodable"),
    ("two objects", golden() + golden(), "undecodable", "undecodable"),
    ("two objects in a list", golden() + "," + golden(), "undecodable", "undecodable"),
    ("space after the object", golden() + " \n", "ok", "ok"),
    ("line end in a date", golden(purchaseDate="2012-04-23T18:25:43Z\n"), "undecodable", "undecodable"),
    ("line end in a quantity", golden(quantity="2\n"), "undecodable", "undecodable"),
    ("line end in a price", golden(price="2.5\n"), "undecodable", "undecodable"),
    ("latest date", golden(purchaseDate=9223372036854775), "ok", "undecodable"),
    ("date beyond the latest", golden(purchaseDate=9223372036854776), "undecodable", "undecodable"),
    ("single quotes", golden().replace('"', "'"), "undecodable", "ok"),
    ("text numbers", golden(quantity="2", employeeId=50), "ok", "ok"),
    ("fractional quantity", golden(quantity=2.7), "ok", "undecodable"),
    ("object name", golden(firstName={"a": 1}), "undecodable", "undecodable"),
    ("epoch date", golden(purchaseDate=GOLDEN_MS), "ok", "undecodable"),
    ("us date", golden(purchaseDate="Mar 4, 2026 1:05:09 PM"), "undecodable", "ok"),
    ("impossible date", golden(purchaseDate="2026-02-30T25:61:00Z"), "undecodable", "undecodable"),
    ("nan price", golden().replace("41.5", "NaN"), "undecodable", "undecodable"),
    ("array", "[1]", "undecodable", "undecodable"),
    ("truncated", golden()[:-5], "undecodable", "undecodable"),
]


@pytest.mark.parametrize("dialect,index", [(STRICT, 2), (LENIENT, 3)])
def test_decode_status(spark, dialect, index):
    rows = [(i, c[0], c[1]) for i, c in enumerate(DECODE_CASES)]
    df = spark.createDataFrame(rows, "record_id long, record_key string, value string")
    got = {r["record_key"]: r["status"] for r in decode_payloads(df, dialect).select("record_key", "status").collect()}
    assert got == {c[0]: c[index] for c in DECODE_CASES}


def test_decode_values(spark):
    rows = [(0, "g", golden()), (1, "q", golden(quantity=2.7, employeeId=50)), (2, "us", golden(purchaseDate="Mar 4, 2026 1:05:09 PM"))]
    df = spark.createDataFrame(rows, "record_id long, record_key string, value string")
    strict = {r["record_key"]: r for r in decode_payloads(df, STRICT).collect()}
    assert strict["g"]["purchaseDate"] == dt.datetime(2012, 4, 23, 18, 25, 43, 511000)
    assert strict["q"]["quantity"] == 2 and strict["q"]["employeeId"] == "50"
    lenient = {r["record_key"]: r for r in decode_payloads(df, LENIENT).collect()}
    assert lenient["us"]["purchaseDate"] == dt.datetime(2026, 3, 4, 13, 5, 9)


def test_validation_reasons(spark):
    payloads = {
        "accepted": golden(),
        "null_payload": None,
        "undecodable": "{bad",
        "null_card": golden(creditCardNumber=KeyError),
        "null_date": golden(purchaseDate=KeyError),
        "null_department": golden(department=KeyError),
        "null_employee": golden(employeeId=KeyError, price=1.0),
        "cheap undated": golden(purchaseDate=KeyError, price=1.0, employeeId="7"),
    }
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(payloads.items())], "record_id long, record_key string, value string")
    got = {r["record_key"]: r["reason"] for r in with_reason(decode_payloads(df)).collect()}
    expected = {k: (None if k in ("accepted", "cheap undated") else k) for k in payloads}
    assert got == expected


def test_fail_mode_stops_at_rejected_record(spark):
    df = spark.createDataFrame([(1, "k", "{bad")], "record_id long, record_key string, value string")
    with pytest.raises(Exception, match="rejected purchase record 1"):
        with_reason(decode_payloads(df), FAIL).collect()


def test_golden_payloads(spark):
    df = spark.createDataFrame([(7, "key", golden())], "record_id long, record_key string, value string")
    purchases = decode_payloads(df).drop("status").withColumn("creditCardNumber", masked_card("creditCardNumber"))
    live = {r["kind"]: json.loads(r["payload"]) for r in encode_records(purchases, LIVE).collect()}
    assert live["pattern"] == {"zipCode": "01234", "item": "Laptop", "date": GOLDEN_MS, "amount": 124.5}
    assert live["reward"] == {"customerId": "Quill,Ada", "purchaseTotal": 124.5, "totalRewardPoints": 124, "currentRewardPoints": 124}
    assert live["purchase"]["creditCardNumber"] == "xxxx-xxxx-xxxx-3333"
    assert live["purchase"]["purchaseDate"] == GOLDEN_MS
    compact = {r["kind"]: json.loads(r["payload"]) for r in encode_records(purchases, COMPACT).collect()}
    assert compact["pattern"]["date"] == "Apr 23, 2012 6:25:43 PM"
    assert compact["reward"]["daysFromLastPurchase"] == 0


def test_compact_omits_nulls_and_formats_dates(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 0, 5, 9),), (dt.datetime(2026, 1, 1, 12, 0, 0),), (None,)], "t timestamp")
    assert [r[0] for r in df.select(us_date_text(F.col("t"))).collect()] == ["Jan 1, 2026 12:05:09 AM", "Jan 1, 2026 12:00:00 PM", None]


def test_strict_decode_reads_back_live_encoding(spark, sf_dir):
    from shopflow.operators.records import accepted_purchases, checked_records
    from shopflow.schemas import PURCHASE_FIELDS
    from shopflow.session import read_table

    accepted = accepted_purchases(checked_records(read_table(spark, sf_dir, "transactions")))
    payloads = encode_records(accepted, LIVE).filter("kind = 'purchase'").select("record_id", F.lit("k").alias("record_key"), F.col("payload").alias("value"))
    decoded = decode_payloads(payloads)
    assert decoded.filter("status <> 'ok'").count() == 0
    diff = decoded.select("record_id", *PURCHASE_FIELDS).exceptAll(accepted.select("record_id", *PURCHASE_FIELDS))
    assert diff.filter(~F.isnan("price")).count() == 0
