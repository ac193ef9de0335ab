"""Laws of the topic jobs on the sf0.01 tables, and of the estimates against exact counts."""

import math

from pyspark.sql import functions as F

from shopflow.plans import fan_out, purchase_files, topic_jobs
from shopflow.session import read_table


def test_source_counts_each_record_once(spark, sf_dir):
    src = topic_jobs.source_transactions(spark, sf_dir)
    raw = read_table(spark, sf_dir, "transactions")
    assert src.count() == raw.select("record_id").distinct().count()
    assert src.count() == src.select("partition", "offset").distinct().count()


def test_accepted_plus_rejected_is_every_record(spark, sf_dir):
    reasons = topic_jobs.validate_purchases(spark, sf_dir)
    counts = {r["reason"]: r["records"] for r in topic_jobs.reject_reason_counts(spark, sf_dir).collect()}
    quarantine = topic_jobs.quarantine_rejects(spark, sf_dir)
    assert sum(counts.values()) == reasons.filter(F.col("reason").isNotNull()).count() == quarantine.count()
    assert set(quarantine.columns) == {"record_id", "partition", "offset", "reason"}
    assert set(counts) <= {"null_payload", "undecodable", "null_card", "null_date", "null_department", "null_employee"}


def test_fan_out_laws(spark, sf_dir):
    out = fan_out.fan_out_job(spark, sf_dir)
    reasons = topic_jobs.validate_purchases(spark, sf_dir)
    accepted = reasons.filter(F.col("reason").isNull()).count()
    counts = {r["destination"]: r["count"] for r in out.groupBy("destination").count().collect()}
    assert counts["patterns"] == counts["rewards"] == accepted
    rejected_ids = reasons.filter(F.col("reason").isNotNull()).select("record_id")
    assert out.join(rejected_ids, "record_id").count() == 0
    assert out.filter("destination = 'coffee'").select("record_id").intersect(out.filter("destination = 'electronics'").select("record_id")).count() == 0
    cards = out.filter(F.col("destination").isin("purchases", "coffee", "electronics")).select(F.get_json_object("value", "$.creditCardNumber").alias("c"))
    assert cards.filter(~(F.col("c").startswith("xxxx-xxxx-xxxx-") | (F.col("c") == "xxxx"))).count() == 0


def test_fallback_only_retries_undecodable(spark, sf_dir):
    fb = topic_jobs.decode_with_fallback(spark, sf_dir)
    strict = topic_jobs.decode_json(spark, sf_dir).select("record_id", F.col("status").alias("strict"))
    joined = fb.join(strict, "record_id")
    assert joined.filter((F.col("dialect") == "lenient") & (F.col("strict") != "undecodable")).count() == 0
    assert joined.filter((F.col("strict") == "ok") & (F.col("dialect") != "strict")).count() == 0


def test_quantiles_within_rank_bounds(spark, sf_dir):
    est = {r["department"]: r for r in purchase_files.approx_amount_quantiles_per_department(spark, sf_dir).collect()}
    rows = read_table(spark, sf_dir, "purchase_rows").select("department", (F.col("price") * F.col("quantity")).alias("a"))
    rows = rows.filter(F.col("department").isNotNull() & ~F.isnan("a")).collect()
    by_dept = {}
    for r in rows:
        by_dept.setdefault(r["department"], []).append(r["a"])
    assert set(est) == set(by_dept)
    for dept, values in by_dept.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = est[dept][col]
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target, slack = q * n, 0.01 * n
            assert lo - slack <= target + 1 and hi + slack >= target - 1, (dept, col)


def test_top_items_are_the_most_purchased(spark, sf_dir):
    top = purchase_files.approx_top_items(spark, sf_dir).collect()
    exact = read_table(spark, sf_dir, "purchase_rows").filter("itemPurchased IS NOT NULL").groupBy("itemPurchased").count().collect()
    counts = sorted((r["count"] for r in exact), reverse=True)
    n = sum(counts)
    tenth = counts[min(9, len(counts) - 1)]
    exact_by_item = {r["itemPurchased"]: r["count"] for r in exact}
    assert len(top) == min(10, len(counts))
    for r in top:
        assert abs(r["purchases"] - exact_by_item[r["item"]]) <= math.ceil(0.001 * n)
        assert exact_by_item[r["item"]] >= tenth - 0.002 * n


def test_quarantine_rate_adds_up(spark, sf_dir):
    rates = topic_jobs.quarantine_rate_by_partition(spark, sf_dir)
    totals = rates.agg(F.sum("records").alias("n"), F.sum("rejected").alias("r")).first()
    reasons = topic_jobs.validate_purchases(spark, sf_dir)
    assert totals["n"] == reasons.count()
    assert totals["r"] == reasons.filter(F.col("reason").isNotNull()).count()
    assert rates.filter((F.col("rejected_share") < 0) | (F.col("rejected_share") > 1)).count() == 0


def test_kafka_frames_layout(spark, sf_dir):
    from shopflow.operators.records import accepted_purchases, checked_records
    from shopflow.sinks import destinations

    accepted = accepted_purchases(checked_records(read_table(spark, sf_dir, "transactions")))
    frames = destinations.kafka_frames(accepted)
    assert [f.name for f in frames.schema.fields] == ["topic", "key", "value"]
    assert {f.dataType.simpleString() for f in frames.schema.fields[1:]} == {"binary"}
    topics = {r["topic"] for r in frames.select("topic").distinct().collect()}
    assert topics == {"patterns", "rewards", "purchases", "coffee", "electronics"}
    purchases = frames.filter("topic = 'purchases'").select(F.length("key").alias("n")).distinct().collect()
    assert [r["n"] for r in purchases] == [8]


def test_replay_moves_recovered_records_out_of_quarantine(spark, sf_dir):
    import os
    import tempfile

    from shopflow.sinks import destinations

    root = tempfile.mkdtemp(prefix="replay-")
    raw = read_table(spark, sf_dir, "transactions")
    recovered = topic_jobs.replay_into(raw, root)
    ids = recovered.select("record_id")
    quarantine = spark.read.parquet(os.path.join(root, destinations.QUARANTINE))
    assert quarantine.join(ids, "record_id").count() == 0
    patterns = destinations.read_destination(spark, root, destinations.PATTERNS)
    assert patterns.select("record_id").distinct().count() == ids.count() > 0
    undecodable = topic_jobs.validate_purchases(spark, sf_dir).filter("reason = 'undecodable'").count()
    assert quarantine.filter("reason = 'undecodable'").count() == undecodable - ids.count()


def test_late_purchases_are_older_than_the_delay(spark, sf_dir):
    late = topic_jobs.late_purchases(spark, sf_dir)
    assert late.filter(F.col("late_ms") <= 24 * 3600 * 1000).count() == 0
    assert late.count() > 0
