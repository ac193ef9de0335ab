"""The ordered scan stays exact when one identity holds most rows and spans many range partitions."""

import datetime as dt
import random

from pyspark.sql import functions as F

from shopflow.operators.history import ordered_scan


def brute_force(rows):
    by_key = {}
    for r in rows:
        by_key.setdefault(r[1], []).append(r)
    out = {}
    for key, group in by_key.items():
        group.sort(key=lambda r: (r[2] is not None, r[2] or dt.datetime.min, r[0]))
        total, previous = 0, None
        for i, r in enumerate(group):
            total += r[3]
            out[r[0]] = (total, previous if i else None)
            previous = r[2]
    return out


def test_hot_key_scan_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{rng.randint(0, 40)}"
        date = None if rng.random() < 0.05 else base + dt.timedelta(minutes=rng.randint(0, 5000))
        rows.append((i, key, date, rng.randint(-5, 50)))
    # repeated dates within the hot key, broken by record id
    rows += [(5000 + i, "hot", base, 1) for i in range(50)]
    df = spark.createDataFrame(rows, "record_id long, k string, d timestamp, v int")
    got = {
        r["record_id"]: (r["running_total"], r["previous_date"])
        for r in ordered_scan(df, "k", date="d", value="v", partitions=16).collect()
    }
    assert got == brute_force(rows)


def test_scan_output_keeps_every_row(spark):
    df = spark.range(0, 500).select(F.col("id").alias("record_id"), F.lit("one").alias("k"), F.lit(None).cast("timestamp").alias("d"), F.lit(1).alias("v"))
    out = ordered_scan(df, "k", date="d", value="v", partitions=8)
    assert out.count() == 500
    assert out.agg(F.max("running_total")).first()[0] == 500
