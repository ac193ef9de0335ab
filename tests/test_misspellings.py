"""Similar names against the edit distance of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from shopflow.operators import misspellings
from shopflow.plans import purchase_files


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _expected(counts, most):
    found = set()
    for (field, name), n in counts.items():
        near = [(_distance(name, other), -m, other) for (f, other), m in counts.items() if f == field and m > n and abs(len(other) - len(name)) <= most]
        near = [x for x in near if x[0] <= most]
        if near:
            found.add((field, name, n, min(near)[2], min(near)[0]))
    return found


@pytest.mark.parametrize("most", [1, 2, 3])
def test_names_of_all_lengths(spark, most):
    """Made-up names around the lengths where the search changes its keys, each with edited copies."""
    rng = random.Random(most)
    names = {}
    for _ in range(60):
        name = "".join(rng.choice("ab é😀") for _ in range(rng.choice([5, 6, 9, 22, 23, 24, 25, 26, 27, 28, 60])))
        for _ in range(5):
            names["f" if rng.random() < 0.8 else "g", name] = rng.randint(1, 9)
            at = rng.randrange(len(name))
            name = name[:at] + rng.choice(["", "b", name[at] + "a"]) + name[at + 1 :]
    names = {key: n for key, n in names.items() if len(key[1]) >= 5}
    df = spark.createDataFrame([(*key, n) for key, n in names.items()], "field string, name string, purchases bigint")
    found = [tuple(r) for r in misspellings.similar_names(df, most).collect()]
    assert len(found) == len(set(found)) and set(found) == _expected(names, most)


def test_names_of_a_table(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/purchase_rows.parquet").select("itemPurchased", "department").collect()
    counts = {}
    for row in rows:
        for field, name in row.asDict().items():
            if name is not None and len(name.lower()) >= 5:
                counts[field, name.lower()] = counts.get((field, name.lower()), 0) + 1
    df = purchase_files.misspelled_names(spark, small_dir)
    assert {tuple(r) for r in df.collect()} == _expected(counts, 2)
    assert ("department", "coffee ", "coffee") in {(r.field, r.name, r.suggestion) for r in df.collect()}
    assert misspellings.misspelled_names(spark.read.parquet(f"{small_dir}/purchase_rows.parquet").filter(F.lit(False))).count() == 0
