"""Destinations, streams, replay and restart over a small topic made up for these tests."""

import json
import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from shopflow.plans import fan_out, topic_jobs
from shopflow.schemas import TRANSACTIONS
from shopflow.session import fresh_folder
from shopflow.sinks import destinations as d

START = datetime(2026, 1, 1, tzinfo=timezone.utc)
DAY = "2026-02-03T04:05:06Z"
DAY_MS = 1770091506000


def payload(**changed) -> str:
    """An invented purchase; the card is not a real one."""
    purchase = {
        "firstName": "Ida", "lastName": "Berg", "customerId": "c1", "creditCardNumber": "1111-2222-3333-4444", "itemPurchased": "kettle",
        "department": "kitchen", "employeeId": "7", "quantity": 2, "price": 6.25, "purchaseDate": DAY, "zipCode": "0150", "storeId": "s1",
    }
    return json.dumps(purchase | changed)


def topic(spark, values, partition=0, first=10):
    rows = [((partition << 40) + first + i, partition, first + i, START + timedelta(days=i), f"k{i}", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TRANSACTIONS)


def as_table(df) -> str:
    folder = tempfile.mkdtemp(prefix="topic-")
    df.write.parquet(os.path.join(folder, "transactions.parquet"))
    return folder


@pytest.fixture(scope="module")
def folder(spark):
    values = [payload(), payload(price=5.0, department="COFFEE"), payload(department="electronics", employeeId="50", quantity=1), "{broken", payload(department=None)]
    df = topic(spark, values)
    return as_table(df.union(df.limit(2)))


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_each_destination_has_its_records(spark, folder):
    patterns = fan_out.sink_patterns(spark, folder).select("record_id", "record_key", "zipCode", "item", F.unix_millis("date"), "amount")
    assert rows(patterns) == [(i, f"k{i - 10}", "0150", "kettle", DAY_MS, a) for i, a in ((10, 12.5), (11, 10.0), (12, 6.25))]
    assert rows(fan_out.sink_rewards(spark, folder)) == [(10, "k0", "Berg,Ida", 12.5, 12, 12), (11, "k1", "Berg,Ida", 10.0, 10, 10), (12, "k2", "Berg,Ida", 6.25, 6, 6)]
    high = fan_out.sink_purchases(spark, folder).select("record_id", "key_hex", "creditCardNumber")
    assert rows(high) == [(i, f"{DAY_MS:016X}", "xxxx-xxxx-xxxx-4444") for i in (10, 12)]
    assert rows(fan_out.sink_departments(spark, folder).select("record_id", "route", "record_key")) == [(11, "coffee", "k1"), (12, "electronics", "k2")]
    assert [(r.record_id, r.employeeId, r.itemPurchased) for r in fan_out.sink_audit(spark, folder).collect()] == [(12, "50", "kettle")]


def test_frames_trace_and_rewards_read_back(spark, folder):
    frames = fan_out.topic_frames(spark, folder).select("topic", "record_id", "key_hex")
    key = lambda i: f"k{i}".encode().hex().upper()
    wanted = [(t, i, key(i - 10)) for t in ("patterns", "rewards") for i in (10, 11, 12)] + [("purchases", i, f"{DAY_MS:016X}") for i in (10, 12)]
    assert rows(frames) == sorted([*wanted, ("coffee", 11, key(1)), ("electronics", 12, key(2))])
    labels = fan_out.trace_outputs(spark, folder).groupBy("label").count()
    assert rows(labels) == [("Coffe", 1), ("Electronics", 1), ("purchasePatterns", 3), ("purchases", 2), ("rewardAccumulator", 3)]
    assert rows(topic_jobs.reread_reward_topic(spark, folder).select("record_id", "customerId", "totalRewardPoints")) == [(10, "Berg,Ida", 12), (11, "Berg,Ida", 10), (12, "Berg,Ida", 6)]


def test_trace_is_printed_whole(spark, capsys):
    from shopflow.operators.records import accepted_purchases, checked_records

    d.write_trace(accepted_purchases(checked_records(topic(spark, [payload()] * 30))), "", 0, "console")
    assert len(capsys.readouterr().out.splitlines()) == 90


def test_replay_may_empty_the_quarantine(spark):
    root = fresh_folder(spark, "test")
    recovered = topic_jobs.replay_into(topic(spark, [payload(), payload(extra=1), payload(extra=2)]), root)
    assert rows(recovered.select("record_id")) == [(11,), (12,)]
    assert d.read_quarantine(spark, root).isEmpty()
    assert rows(d.read_trace(spark, root).groupBy("label").count()) == [("purchasePatterns", 2), ("purchases", 2), ("rewardAccumulator", 2)]


def test_clean_topic_has_an_empty_quarantine(spark):
    assert topic_jobs.quarantine_rejects(spark, as_table(topic(spark, [payload()]))).count() == 0


def test_retried_batch_leaves_no_old_rows(spark):
    root = fresh_folder(spark, "test")
    fan_out.run_fan_out(topic(spark, [payload(department="coffee")]), root)
    fan_out.run_fan_out(topic(spark, [payload()]), root)
    assert d.read_destination(spark, root, d.COFFEE).isEmpty() and d.read_destination(spark, root, d.PATTERNS).count() == 1


def test_restart_continues_from_its_own_commits(spark):
    root, folder = fresh_folder(spark, "test"), as_table(topic(spark, [payload()] * 5))
    committed = spark.createDataFrame([(0, 12, START)], "partition bigint, committedOffset bigint, committedAt timestamp")
    committed.write.parquet(os.path.join(folder, "committed_offsets.parquet"))
    ids = lambda: rows(fan_out.restart_from_committed_offsets(spark, folder, root).filter("destination = 'patterns'").select("record_id"))
    assert ids() == [(12,), (13,), (14,)]
    assert ids() == [(12,), (13,), (14,)]
    topic(spark, [payload()] * 2, first=15).write.mode("append").parquet(os.path.join(folder, "transactions.parquet"))
    assert ids() == [(i,) for i in range(12, 17)]
