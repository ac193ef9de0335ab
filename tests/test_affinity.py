"""Purchases that follow another one, and items with common buyers, against plain counting."""

import datetime as dt
import random
import re
from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from shopflow.operators import affinity
from shopflow.plans import affinity_jobs, fan_out
from tests.compare import assert_same_rows, duck_rows, duckdb_views, spark_rows


def _expected(rows, within=dt.timedelta(hours=24)):
    coffee = {}
    for r in rows:
        if r.route == "coffee" and r.customerId is not None and r.purchaseDate is not None:
            coffee.setdefault(r.customerId, []).append((r.purchaseDate, r.record_id))
    for offers in coffee.values():
        offers.sort()
    out = []
    for r in rows:
        if r.route == "electronics" and r.purchaseDate is not None and r.customerId in coffee:
            at = bisect_right(coffee[r.customerId], (r.purchaseDate, float("inf")))
            if at and r.purchaseDate - coffee[r.customerId][at - 1][0] <= within:
                when, record = coffee[r.customerId][at - 1]
                out.append((r.record_id, r.customerId, record, (r.purchaseDate - when) // dt.timedelta(milliseconds=1)))
    return sorted(out)


def test_coffee_before_electronics(spark, sf_dir):
    expected = _expected(fan_out.sink_departments(spark, sf_dir).select("record_id", "customerId", "purchaseDate", "route").collect())
    found = affinity_jobs.coffee_before_electronics(spark, sf_dir).select("record_id", "customerId", "coffee_record_id", "gap_ms")
    assert expected and sorted(tuple(r) for r in found.collect()) == expected


def test_latest_purchase_at_the_edges(spark):
    """One customer holds nearly all rows, times repeat, and ids and dates are missing."""
    start = dt.datetime(2026, 1, 1)
    rows = [(i, "hot" if i % 10 else f"c{i % 30}", start + dt.timedelta(hours=(i * 7919) % 3000), "electronics" if i % 3 else "coffee") for i in range(2000)]
    rows += [(5000, "a", start, "coffee"), (5001, "a", start + dt.timedelta(hours=24), "electronics"), (5002, "a", start, "coffee")]
    rows += [(5003, "b", start, "coffee"), (5004, "b", start + dt.timedelta(hours=24, milliseconds=1), "electronics"), (5005, "b", start - dt.timedelta(hours=1), "electronics")]
    rows += [(5006, None, start, "coffee"), (5007, None, start, "electronics"), (5008, "c", None, "coffee"), (5009, "c", None, "electronics")]
    df = spark.createDataFrame(rows, "record_id bigint, customerId string, purchaseDate timestamp, route string")
    found = affinity.latest_before(df).select("record_id", "customerId", "earlier_record_id", "gap_ms")
    found = sorted(tuple(r) for r in found.collect())
    assert found == _expected(df.collect())
    assert [r for r in found if r[0] >= 5000] == [(5001, "a", 5002, 86_400_000)]
    assert affinity.latest_before(df.limit(0)).count() == 0


@pytest.mark.parametrize("block", [2, affinity.BASKET_BLOCK])
def test_item_pairs_match_sql(spark, data_root, monkeypatch, block):
    monkeypatch.setattr(affinity, "BASKET_BLOCK", block)
    tables = f"{data_root}/sf0.001" if block == 2 else f"{data_root}/sf0.01"
    df = affinity_jobs.items_bought_together(spark, tables)
    assert df.columns == ["item_a", "item_b", "customers", "lift"]
    assert_same_rows(spark_rows(df, df.columns), duck_rows(duckdb_views(tables), affinity_jobs.ITEM_PAIRS_SQL, df.columns))


def test_item_pairs_ignore_repeats_and_missing_values(spark):
    rows = [("x", "tea"), ("x", "cup"), ("y", "tea"), ("y", "cup"), ("z", "tea"), ("z", None), (None, "cup"), ("w", "pan")]
    df = spark.createDataFrame(rows, "customerId string, itemPurchased string")
    once = [tuple(r) for r in affinity.bought_together(df).collect()]
    assert once == [("cup", "tea", 2, pytest.approx(2 * 4 / (2 * 3)))]
    assert [tuple(r) for r in affinity.bought_together(df.union(df)).collect()] == once
    assert affinity.bought_together(df.filter(F.lit(False))).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_recommendations_match_sql(spark, data_root, tables):
    tables = f"{data_root}/{tables}"
    df = affinity_jobs.recommend_items(spark, tables)
    assert df.columns == ["customerId", "rank", "item", "score"]
    assert_same_rows(spark_rows(df, df.columns), duck_rows(duckdb_views(tables), affinity_jobs.RECOMMENDED_ITEMS_SQL, df.columns))


def test_recommendations_skip_what_was_bought(spark):
    rows = [("x", "tea"), ("x", "cup"), ("y", "tea"), ("y", "pan"), ("z", "cup"), ("z", "cup"), (None, "tea"), ("w", None), ("v", "mat")]
    df = spark.createDataFrame(rows, "customerId string, itemPurchased string")
    found = sorted(tuple(r) for r in affinity.recommended_items(df).collect())
    assert found == [("x", 1, "pan", 0.707107), ("y", 1, "cup", 0.5), ("z", 1, "tea", 0.5)]
    assert sorted(tuple(r) for r in affinity.recommended_items(df.union(df), n=1).collect()) == found
    assert affinity.recommended_items(df.limit(0)).count() == 0


@pytest.mark.parametrize("at_once", [3, 50, 2_000_000])
def test_recommendations_in_blocks_shuffle_no_score_of_every_item(spark, monkeypatch, at_once):
    rng = random.Random(4)
    bought = {(f"c{rng.randrange(30)}", f"i{int(rng.random() ** 2 * 25):02d}") for _ in range(220)}
    data = spark.createDataFrame(sorted(bought), "customerId string, itemPurchased string")
    whole = {(r.customerId, r.rank): (r.item, r.score) for r in affinity.recommended_items(data).collect()}
    for name, value in {"SCORED_ENTRIES": 40, "SCORED_NEIGHBOURS": 100, "ADDED_AT_ONCE": at_once}.items():
        monkeypatch.setattr(affinity, name, value)
    df = affinity.recommended_items(data)
    assert {(r.customerId, r.rank): (r.item, r.score) for r in df.collect()} == whole

    buyers = {i: {c for c, other in bought if other == i} for _, i in bought}
    for customer in {c for c, _ in bought}:
        has = {i for c, i in bought if c == customer}
        scores = {i: round(sum(len(b & buyers[h]) / (len(b) * len(buyers[h])) ** 0.5 for h in has), 6) for i, b in buyers.items() if i not in has}
        best = sorted((i for i in scores if scores[i] > 0), key=lambda i: (-scores[i], i))[:5]
        assert [whole[customer, rank + 1] for rank in range(len(best))] == [(i, pytest.approx(scores[i], abs=1.1e-6)) for i in best]
    # Customers and items only meet inside tasks.
    assert not re.search(r"hashpartitioning\(customerId#\d+L?, other#", df._jdf.queryExecution().executedPlan().toString())
