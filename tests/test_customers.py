"""Customer linkage, item sets and store buyers against plain versions."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

from shopflow.operators import item_sets, linkage
from shopflow.plans import customer_jobs as jobs
from tests.compare import assert_same_rows, duck_rows, spark_rows

WHO = "record_id long, customerId string, firstName string, lastName string, creditCardNumber string"


def _people(rows):
    """Link purchases by comparing all pairs of profiles."""
    profiles = {}
    for r in rows:
        digits = "".join(c for c in r.creditCardNumber or "" if c in "0123456789")
        name = lambda v: (v or "").strip(" ").lower() or None
        key = (r.customerId or None, name(r.firstName), name(r.lastName), digits[:12] if len(digits) >= 12 else None)
        if sum(v is not None for v in key) >= 2:
            profiles.setdefault(key, []).append(r.record_id)
    pairs = {}
    for a, b in combinations(profiles, 2):
        agree = tuple(None if x is None or y is None else x == y for x, y in zip(a, b))
        if agree[0] or agree[3] or (agree[1] and agree[2]):
            pairs[a, b] = agree
    kinds, theta = Counter(pairs.values()), [0.5] + [0.9] * 4 + [0.1] * 4

    def chance(kind):
        p, q = theta[0], 1 - theta[0]
        for i, v in enumerate(kind):
            if v is not None:
                p *= theta[1 + i] if v else 1 - theta[1 + i]
                q *= theta[5 + i] if v else 1 - theta[5 + i]
        return p / (p + q) if p + q else 0

    while kinds:
        part = {k: chance(k) for k in kinds}
        new = [sum(part[k] * n for k, n in kinds.items()) / sum(kinds.values())]
        for weight in (lambda k: part[k], lambda k: 1 - part[k]):
            for i in range(4):
                known = sum(weight(k) * n for k, n in kinds.items() if k[i] is not None)
                new.append(sum(weight(k) * n for k, n in kinds.items() if k[i]) / known if known else theta[len(new)])
        moved = max(abs(a - b) for a, b in zip(theta, new))
        theta = new
        if moved < 1e-6:
            break
    parent = {p: p for p in profiles}

    def top(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for (a, b), kind in pairs.items():
        if chance(kind) >= 0.9:
            parent[top(a)] = top(b)
    first = {}
    for p, records in profiles.items():
        first[top(p)] = min([first.get(top(p), records[0]), *records])
    return sorted((r, first[top(p)]) for p, records in profiles.items() for r in records)


def _made_up_purchases(spark, seed, share_wrong):
    """Invented people whose ids, names and cards are partly missing or mistyped; one holds a third of the rows."""
    rng = random.Random(seed)
    people = [(f"c{i}", rng.choice(["Ann", " ann", "Bo", "Cy"]), rng.choice(["Lee", "May", "Ray"]), f"{i:04d}-1111-2222-{i:04d}") for i in range(25)]
    rows = []
    for record in range(300):
        values = list(people[0] if record % 3 == 0 else rng.choice(people))
        for i in range(4):
            if rng.random() < share_wrong:
                values[i] = rng.choice([None, "", rng.choice(people)[i], values[i].upper(), values[i].replace("-", "")])
        rows.append((record, *values))
    return spark.createDataFrame(rows, WHO)


@pytest.mark.parametrize("seed, share_wrong", [(1, 0.1), (2, 0.3), (3, 0.8)])
def test_linked_customers_equal_comparing_all_pairs(spark, seed, share_wrong):
    df = _made_up_purchases(spark, seed, share_wrong)
    assert sorted(tuple(r) for r in linkage.link_customers(df).collect()) == _people(df.collect())


def test_links_where_agreement_speaks_against_a_pair(spark, monkeypatch):
    """With such weights two profiles are one person only if their last names differ."""
    df = _made_up_purchases(spark, 5, 0.2)
    weights = linkage.Weights(0.5, (0.9, 0.5, 0.001, 0.5), (0.5, 0.5, 0.9, 0.5))
    monkeypatch.setattr(linkage, "learn_weights", lambda pairs: weights)
    profiles = [r for r in linkage._described(df).groupBy(*linkage.VALUES, "known").agg({"record_id": "min"}).collect()]
    parent = {tuple(p)[:4]: tuple(p)[:4] for p in profiles}

    def top(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a, b in combinations(parent, 2):
        agree = sum(1 << i for i in range(4) if a[i] is not None and a[i] == b[i])
        known = sum(1 << i for i in range(4) if a[i] is not None and b[i] is not None)
        if agree in linkage._COMPARED and weights.chance(agree, known) >= 0.9:
            parent[top(a)] = top(b)
    assert len({r.person for r in linkage.link_customers(df).collect()}) == len({top(p) for p in parent})


def test_no_customers_to_link(spark):
    df = spark.createDataFrame([(1, "a", None, " ", "12"), (2, "a", "B", None, None)], WHO)
    assert [tuple(r) for r in linkage.link_customers(df).collect()] == [(2, 2)]
    assert linkage.link_customers(df.filter("false")).count() == 0


def test_linked_purchases_of_a_small_table(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/purchase_rows.parquet").collect()
    assert sorted(tuple(r) for r in jobs.link_customers(spark, small_dir).collect()) == _people(rows)


def _item_sets(rows, enough):
    baskets = {}
    for customer, item in rows:
        if customer is not None and item is not None:
            baskets.setdefault(customer, set()).add(item)
    found, level = {}, {(): set(baskets)}
    items = sorted({i for b in baskets.values() for i in b})
    while level:
        level = {(*s, i): who for s, owners in level.items() for i in items if not s or i > s[-1] if len(who := {c for c in owners if i in baskets[c]}) >= enough}
        found |= {s: len(who) for s, who in level.items() if len(s) >= 3}
    return found


@pytest.mark.parametrize("block", [2, item_sets.BASKET_BLOCK])
def test_item_sets_equal_plain_counting(spark, monkeypatch, block):
    monkeypatch.setattr(item_sets, "BASKET_BLOCK", block)
    rng = random.Random(3)
    rows = [(f"c{rng.randrange(30)}", f"i{int(rng.random() ** 2 * 12)}") for _ in range(260)] + [("hot", f"i{i}") for i in range(12)] + [(None, "i1"), ("c1", None)]
    df = spark.createDataFrame(rows * 2, "customerId string, itemPurchased string")
    found = {tuple(r["items"]): r["customers"] for r in item_sets.item_sets(df).collect()}
    assert found == _item_sets(rows, 3) and max(map(len, found)) > 3
    assert item_sets.item_sets(df, one_in=2).count() == len(_item_sets(rows, 16))
    assert item_sets.item_sets(df.filter("false")).count() == 0


def test_item_sets_of_a_table(spark, sf_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/purchase_rows.parquet").select("customerId", "itemPurchased").collect()]
    found = {tuple(r["items"]): r["customers"] for r in jobs.item_sets_bought_together(spark, sf_dir).collect()}
    assert found == _item_sets(rows, 3)


def test_store_buyers_are_exact_for_small_stores(spark, sf_dir, duck):
    df = jobs.store_buyers_of_periods(spark, sf_dir)
    assert_same_rows(spark_rows(df, df.columns), duck_rows(duck, jobs.STORE_BUYERS_SQL, df.columns))


def test_store_buyers_are_close_for_large_stores(spark, tmp_path):
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    df = spark.range(60_000).selectExpr("'s' AS storeId", "concat('c', id % 40000) AS customerId", "timestamp '2026-01-10' + make_interval(0, 0, 0, id div 20000 * 30) AS purchaseDate")
    from shopflow.operators import buyers

    path = str(tmp_path / "summaries")
    buyers.daily_buyers(df).write.parquet(path)
    found = buyers.buyers_of_periods(spark.read.parquet(path), (day(0).date(), day(20).date()), (day(60).date(), day(80).date())).first()
    for name, exact in {"buyers_first": 20_000, "buyers_second": 20_000, "buyers_both": 20_000, "buyers_either": 20_000}.items():
        assert abs(found[name] - exact) < 0.05 * 20_000
