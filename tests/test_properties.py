"""Properties checked on generated rows against plain-Python statements of the same rules."""

import datetime as dt
import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopflow.functions import equals_ignore_case, masked_card, reward_points
from shopflow.schemas import PURCHASE
from shopflow.sinks.encode import LIVE, encode_records
from shopflow.sources.decode import decode_payloads


def python_mask(card):
    if card is None:
        return None
    parts = card.split("-")
    while parts and parts[-1] == "":
        parts.pop()
    return "xxxx" if len(parts) < 4 else "xxxx-xxxx-xxxx-" + parts[3]


def python_points(total):
    if math.isnan(total):
        return 0
    return int(max(min(total, 2147483647.0), -2147483648.0))


def _upper(ch):
    u = ch.upper()
    return u if len(u) == 1 else ch


def _lower(ch):
    low = "i" if ch == "İ" else ch.lower()
    return low if len(low) == 1 else ch


def python_fold_equal(a, b):
    if a is None or len(a) != len(b):
        return False
    return all(x == y or _upper(x) == _upper(y) or _lower(_upper(x)) == _lower(_upper(y)) for x, y in zip(a, b))


cards = st.one_of(st.none(), st.text(alphabet="0123456789-x", max_size=24))
totals = st.one_of(st.floats(allow_nan=True, allow_infinity=True), st.integers(-5_000_000_000, 5_000_000_000).map(float))
words = st.one_of(st.none(), st.text(alphabet="coffeCOFFEelctrnisELCTRNISıİſ 5", max_size=12))


@settings(max_examples=5, deadline=None)
@given(st.lists(cards, min_size=1, max_size=60))
def test_masking_matches_python_rule(spark, batch):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(batch)], "i int, c string")
    got = {r["i"]: r["m"] for r in df.select("i", masked_card("c").alias("m")).collect()}
    assert got == {i: python_mask(c) for i, c in enumerate(batch)}


@settings(max_examples=5, deadline=None)
@given(st.lists(totals, min_size=1, max_size=60))
def test_points_match_python_rule(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t double")
    got = {r["i"]: r["p"] for r in df.select("i", reward_points("t").alias("p")).collect()}
    assert got == {i: python_points(t) for i, t in enumerate(batch)}


@settings(max_examples=5, deadline=None)
@given(st.lists(words, min_size=1, max_size=60))
def test_case_folding_matches_python_rule(spark, batch):
    df = spark.createDataFrame([(i, w) for i, w in enumerate(batch)], "i int, w string")
    for target in ("coffee", "electronics"):
        got = {r["i"]: bool(r["m"]) for r in df.select("i", equals_ignore_case("w", target).alias("m")).collect()}
        assert got == {i: python_fold_equal(w, target) for i, w in enumerate(batch)}


# Invented purchases; card numbers and names are made up for the test.
text = st.one_of(st.none(), st.text(min_size=0, max_size=20))
purchases = st.fixed_dictionaries(
    {
        "firstName": text,
        "lastName": text,
        "customerId": text,
        "creditCardNumber": text,
        "itemPurchased": text,
        "department": text,
        "employeeId": text,
        "quantity": st.integers(-1000, 1000),
        "price": st.floats(-1e9, 1e9, allow_nan=False),
        "purchaseDate": st.one_of(st.none(), st.datetimes(dt.datetime(1971, 1, 1), dt.datetime(2100, 1, 1))),
        "zipCode": text,
        "storeId": text,
    }
)


@settings(max_examples=4, deadline=None)
@given(st.lists(purchases, min_size=1, max_size=40))
def test_live_encoding_decodes_back(spark, batch):
    rows = []
    for i, p in enumerate(batch):
        p = dict(p)
        if p["purchaseDate"] is not None:
            p["purchaseDate"] = p["purchaseDate"].replace(microsecond=p["purchaseDate"].microsecond // 1000 * 1000)
        rows.append((i, "k", *[p[f.name] for f in PURCHASE.fields]))
    schema = "record_id long, record_key string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PURCHASE.fields)
    df = spark.createDataFrame(rows, schema)
    payloads = encode_records(df, LIVE).filter("kind = 'purchase'").select("record_id", F.lit("k").alias("record_key"), F.col("payload").alias("value"))
    decoded = decode_payloads(payloads)
    assert decoded.filter("status <> 'ok'").count() == 0
    fields = [f.name for f in PURCHASE.fields]
    assert decoded.select("record_id", *fields).exceptAll(df.select("record_id", *fields)).count() == 0
    assert all(json.loads(r["value"]) is not None for r in payloads.collect())
