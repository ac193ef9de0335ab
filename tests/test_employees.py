"""Chances of purchases without takings against exact sums."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from shopflow.operators import suspicion
from shopflow.plans import customer_jobs


def _exact(hits, tries, rate):
    p = Fraction(rate)
    return float(sum(math.comb(tries, i) * p**i * (1 - p) ** (tries - i) for i in range(hits, tries + 1)))


def test_chances_equal_exact_sums():
    for tries in (1, 2, 7, 60):
        for hits in range(tries + 1):
            for rate in (0.001, 0.04, 0.5, 0.97):
                assert suspicion.chance_of_at_least(hits, tries, rate) == pytest.approx(_exact(hits, tries, rate), rel=1e-9, abs=1e-300)
    assert suspicion.chance_of_at_least(3, 5, 0.0) == 0 and suspicion.chance_of_at_least(5, 5, 1.0) == 1
    assert 0.4 < suspicion.chance_of_at_least(400_000, 10_000_000, 0.04) < 0.6


def test_employees_of_a_table(spark, sf_dir):
    rows = [r for r in spark.read.parquet(f"{sf_dir}/purchase_rows.parquet").select("employeeId", "price", "quantity").collect() if r.employeeId is not None]
    tries, hits = Counter(r.employeeId for r in rows), Counter(r.employeeId for r in rows if r.price * r.quantity <= 0)
    rate = sum(hits.values()) / len(rows)
    found = {r.employeeId: r for r in customer_jobs.employees_to_audit(spark, sf_dir).collect()}
    assert found.keys() == tries.keys()
    for who, r in found.items():
        assert (r.purchases, r.no_takings) == (tries[who], hits[who])
        assert r.chance == pytest.approx(_exact(hits[who], tries[who], rate), rel=1e-8)
    assert customer_jobs.suspicion.employees_to_audit(spark.read.parquet(f"{sf_dir}/purchase_rows.parquet").limit(0)).count() == 0
