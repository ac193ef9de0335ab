"""Offset jobs equal their DuckDB statements, and committed positions never move back."""

from pyspark.sql import functions as F

from shopflow.plans import offsets
from shopflow.session import read_table
from tests.compare import assert_same_rows, duck_rows, spark_rows


def test_consumer_lag_matches_sql(spark, sf_dir, duck):
    df = offsets.consumer_lag(spark, sf_dir)
    assert_same_rows(spark_rows(df, df.columns), duck_rows(duck, offsets.CONSUMER_LAG_SQL, df.columns))


def test_committed_positions_match_sql(spark, sf_dir, duck):
    df = offsets.commit_offsets_after_run(spark, sf_dir)
    assert_same_rows(spark_rows(df, df.columns), duck_rows(duck, offsets.COMMITTED_POSITIONS_SQL, df.columns))


def test_positions_never_move_back(spark, data_root):
    import os

    tables = os.path.join(data_root, "sf0.1")
    new = offsets.commit_offsets_after_run(spark, tables).alias("n")
    old = read_table(spark, tables, "committed_offsets").alias("o")
    moved_back = new.join(old, "partition").filter(F.col("n.committedOffset") < F.col("o.committedOffset"))
    assert moved_back.count() == 0


def test_employee_filter_reaches_the_scan(spark, sf_dir):
    from shopflow.plans import purchase_files

    plan = purchase_files.filter_employee(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(employeeId,50)" in plan


def test_source_and_redeliveries_match_sql(spark, sf_dir, duck):
    from shopflow.plans import topic_jobs

    for job, sql in ((topic_jobs.source_transactions, topic_jobs.SOURCE_RECORDS_SQL), (topic_jobs.redelivered_records, topic_jobs.REDELIVERED_RECORDS_SQL)):
        df = job(spark, sf_dir)
        assert_same_rows(spark_rows(df, df.columns), duck_rows(duck, sql, df.columns))


def test_unknown_fields_match_sql(spark, sf_dir, duck):
    from shopflow.plans import topic_jobs

    df = topic_jobs.unknown_field_report(spark, sf_dir)
    assert_same_rows(spark_rows(df, df.columns), duck_rows(duck, topic_jobs.UNKNOWN_FIELDS_SQL, df.columns))
