"""What the purchase job wrote adds up, survives repeated runs, and forgets a customer on request."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopflow.plans import fan_out, upkeep
from shopflow.session import read_table
from shopflow.sinks import destinations as d
from shopflow.sources.topic import read_topic

HOT = "CU00000000042"


@pytest.fixture(scope="module")
def written(spark, small_dir):
    """A folder with the outputs of the whole topic."""
    root = tempfile.mkdtemp(prefix="upkeep-")
    fan_out.run_fan_out(read_topic(spark, small_dir), root)
    return root


def _records(df):
    return sorted((tuple(r) for r in df.select("destination", "record_id", "key", "value").collect()), key=str)


def test_sound_run_reconciles(spark, small_dir, written):
    rows = upkeep.reconcile_outputs(spark, small_dir, written).collect()
    offsets = {}
    for r in read_table(spark, small_dir, "transactions").select("partition", "offset").distinct().collect():
        offsets.setdefault(r.partition, set()).add(r.offset)
    assert {r.partition for r in rows} == set(offsets)
    held = {(r.destination): r["count"] for r in d.written_records(spark, written).groupBy("destination").count().collect()}
    for name in d.DESTINATIONS:
        assert sum(r[name] for r in rows) == held.get(name, 0)
    for r in rows:
        mine = offsets[r.partition]
        assert (r.first_offset, r.last_offset, r.records) == (min(mine), max(mine), len(mine))
        assert r.gaps == max(mine) - min(mine) + 1 - len(mine)
        assert r.unaccounted == 0 and r.patterns == r.rewards and r.patterns + r.quarantined == r.records


def test_lost_rows_are_unaccounted(spark, small_dir):
    root = tempfile.mkdtemp(prefix="upkeep-")
    topic = read_topic(spark, small_dir)
    fan_out.run_fan_out(topic, root)
    ids = [r.record_id for r in d.read_destination(spark, root, d.PATTERNS).orderBy("record_id").limit(3).collect()]
    lost = spark.createDataFrame([(i,) for i in ids], "record_id bigint")
    upkeep.erase_records(lost, root)
    assert sum(r.unaccounted for r in upkeep.reconcile(topic, root).collect()) == 3


def test_erasing_a_customer_leaves_all_others(spark, small_dir):
    root = tempfile.mkdtemp(prefix="upkeep-")
    topic = read_topic(spark, small_dir)
    fan_out.run_fan_out(topic, root)
    before = _records(d.written_records(spark, root))
    mine = {r.record_id for r in upkeep.customer_records(topic, HOT.lower()).collect()}
    after = _records(upkeep.erase_customer(spark, small_dir, HOT, root))
    assert mine and after == [r for r in before if r[1] not in mine]
    assert not mine & {r.record_id for r in d.read_trace(spark, root).select("record_id").collect()}
    # No file still holds an erased row, whether or not readers would find it.
    for name in (d.OUTPUTS, d.AUDIT, d.TRACE):
        files = spark.read.option("recursiveFileLookup", "true").schema("record_id bigint").parquet(os.path.join(root, name))
        assert not mine & {r.record_id for r in files.collect()}
    files = lambda: sorted(os.path.join(at, f) for at, _, names in os.walk(root) for f in names)
    kept = files()
    assert _records(upkeep.erase_customer(spark, small_dir, HOT, root)) == after
    assert _records(upkeep.erase_customer(spark, small_dir, "nobody", root)) == after
    assert files() == kept


def test_an_erasure_that_ends_midway_loses_no_other_row(spark, small_dir, monkeypatch):
    root = tempfile.mkdtemp(prefix="upkeep-")
    topic = read_topic(spark, small_dir)
    fan_out.run_fan_out(topic, root)
    before = _records(d.written_records(spark, root))
    records = upkeep.customer_records(topic, HOT)
    mine = {r.record_id for r in records.collect()}

    def broken(df, path, batch_id, partition_by=()):
        write_batch(df.limit(0), path, batch_id, partition_by)
        raise RuntimeError("the session ended while files were replaced")

    write_batch = d.write_batch
    with monkeypatch.context() as patched:
        patched.setattr(d, "write_batch", broken)
        with pytest.raises(RuntimeError):
            upkeep.erase_records(records, root)
    assert len(_records(d.written_records(spark, root))) < len(before) - len(mine)
    upkeep.finish_erasing(spark, root)
    assert _records(d.written_records(spark, root)) == [r for r in before if r[1] not in mine]
    left = spark.read.option("recursiveFileLookup", "true").schema("record_id bigint").parquet(os.path.join(root, "erasing"))
    assert left.count() == 0


def test_outputs_are_not_shuffled_to_erase_few_records(spark, monkeypatch):
    outputs = spark.range(10**7).withColumnRenamed("id", "record_id")  # only planned, never run
    plan = lambda ids: outputs.join(ids, "record_id", "left_anti")._jdf.queryExecution().executedPlan().toString()
    records = spark.createDataFrame([(1,), (1,), (2,)], "record_id bigint").repartition(2)
    # Whatever size Spark expects them to have.
    monkeypatch.setattr(upkeep, "reliable_checkpoint", lambda df: df.union(outputs.filter("record_id < 0")))
    assert "BroadcastHashJoin" in plan(upkeep.erased_ids(records))
    monkeypatch.setattr(upkeep, "FEW_RECORDS", 1)
    assert "SortMergeJoin" in plan(upkeep.erased_ids(records))


def test_customer_of_a_record(spark):
    # Payloads made up for this test.
    rows = [
        (1, 0, 1, "other", '{"customerId": "Cu7", "price": 1.0, "quantity": 1}'),
        (2, 0, 2, "CU7", '{"customerId": null, "price": 1.0, "quantity": 1}'),
        (3, 0, 3, "CU7", '{"customerId": "CU8", "price": 1.0, "quantity": 1}'),
        (4, 0, 4, None, '{"price": 1.0, "quantity": 1}'),
        (5, 0, 5, None, '{"customerId": "CU7 ", "price": 1.0, "quantity": 1}'),
    ]
    topic = spark.createDataFrame(rows, "record_id bigint, partition bigint, offset bigint, record_key string, value string").withColumn("ts", F.current_timestamp())
    assert sorted(r.record_id for r in upkeep.customer_records(topic, "cu7").collect()) == [1, 2]


def test_scheduled_runs_resume_and_repeat(spark, small_dir, written):
    root, positions = (tempfile.mkdtemp(prefix="upkeep-") for _ in range(2))
    topic = read_topic(spark, small_dir)
    middle = topic.groupBy("partition").agg(F.expr("percentile_disc(0.5) within group (order by offset)").alias("middle"))
    earlier = topic.join(middle, "partition").filter("offset < middle").select(topic.columns)
    # A first run that ended after writing, before it committed.
    fan_out.run_fan_out(earlier, root, 0)
    assert [fan_out.run_from_commits(seen, root, positions) for seen in (earlier, topic, topic)] == [0, 1, 2]
    found = d.written_records(spark, root, ("batch_id",))
    assert _records(found) == _records(d.written_records(spark, written))
    assert {r.batch_id for r in found.select("batch_id").distinct().collect()} == {0, 1}
    first = {r.record_id for r in found.filter("batch_id = 0").select("record_id").distinct().collect()}
    assert first <= {r.record_id for r in earlier.select("record_id").distinct().collect()}
