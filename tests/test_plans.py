"""Plan checks: per-purchase transforms and decoding run without a shuffle or Python."""

import pytest

from shopflow.plans import purchase_files as pf
from shopflow.session import read_table
from shopflow.sources.decode import LENIENT, STRICT, decode_payloads

NARROW_JOBS = [
    pf.mask_card, pf.purchase_patterns, pf.purchase_rewards, pf.filter_price, pf.rekey_by_time,
    pf.route_by_department, pf.filter_department, pf.filter_employee, pf.weak_masks,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NARROW_JOBS, ids=[j.__name__ for j in NARROW_JOBS])
def test_transform_has_no_shuffle_or_python(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
    assert "WholeStageCodegen" in plan or "*(" in plan


@pytest.mark.parametrize("dialect", [STRICT, LENIENT])
def test_decoding_has_no_shuffle_or_python(spark, sf_dir, dialect):
    plan = _plan(decode_payloads(read_table(spark, sf_dir, "transactions"), dialect))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = _plan(pf.zip_daily_amounts(spark, sf_dir))
    assert "ReadSchema: struct<quantity:int,price:double,purchaseDate:timestamp,zipCode:string>" in plan
    assert "IsNotNull(purchaseDate)" in plan
