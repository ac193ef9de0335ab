"""Seals against a plain hash tree."""

from datetime import datetime, timezone
from hashlib import sha256

from pyspark.sql import functions as F

from shopflow.plans import audit_seals, fan_out


def _seal(rows):
    level = []
    for r in sorted(rows, key=lambda r: r.record_id):
        millis = round(r.purchaseDate.replace(tzinfo=timezone.utc).timestamp() * 1000)
        level.append(sha256("|".join([str(r.record_id), str(millis), r.employeeId, *([r.itemPurchased] if r.itemPurchased is not None else [])]).encode()).digest())
    while len(level) > 1:
        level = [sha256(b"".join(level[i : i + 2])).digest() if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
    return level[0].hex()


def test_seals_equal_a_plain_tree_and_name_changes(spark, sf_dir, tmp_path, monkeypatch):
    monkeypatch.setenv("TZ", "UTC")
    audit = fan_out.employee_audit_job(spark, sf_dir)
    found = {r.day: r for r in audit_seals.seal_audit_table(spark, sf_dir, str(tmp_path / "seals")).collect()}
    received = {r.record_id: r.ms for r in spark.read.parquet(f"{sf_dir}/transactions.parquet").select("record_id", F.unix_millis("ts").alias("ms")).collect()}
    days = {}
    rows = audit.withColumn("purchaseDate", F.to_timestamp_ntz(F.date_format("purchaseDate", "yyyy-MM-dd HH:mm:ss.SSS"))).collect()
    for r in rows:
        days.setdefault(datetime.fromtimestamp(received[r.record_id] / 1000, timezone.utc).date(), []).append(r)
    assert {d: (r.audit_rows, r.seal) for d, r in found.items()} == {d: (len(rs), _seal(rs)) for d, rs in days.items()}
    assert max(map(len, days.values())) > 2

    first, second = sorted(r.record_id for r in rows)[:2]
    touched = audit.filter(F.col("record_id") != first).withColumn("itemPurchased", F.when(F.col("record_id") == second, "x").otherwise(F.col("itemPurchased")))
    touched = touched.union(audit.filter(F.col("record_id") == first).withColumn("record_id", F.lit(-5).cast("long")))
    changes = {r.record_id: r.change for r in audit_seals.check_seals(touched, str(tmp_path / "seals")).collect()}
    assert changes == {first: "missing", second: "changed", -5: "added"}
    assert audit_seals.check_seals(audit, str(tmp_path / "seals")).isEmpty()
