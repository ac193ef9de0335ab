"""Spelling variants against comparing all words with all others."""

import random
import re
from collections import Counter

import pytest

from shopflow.llm import spelling_variants


def _near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + (len(short) == len(long)) :] == long[same + 1 :]


def _expected(texts):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    """Words made up here, of few letters so that they have many neighbours."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abéÿX", k=rng.randrange(5, 11))) for _ in range(300)]
    long = "ab" * 20
    words += ["mistake", "mistakes", "mstake", "mistakke", "xmistake", long, long + "a", long[1:], long[:-1] + "c", long * 3, long * 3 + "b", "b" + long * 3, long * 2 + "c" + long[1:]]
    out = [" ".join(rng.choices(words, k=40)) + "." for _ in range(60)]
    out += ["mistake, " * 40 + "Mistakes\tmistakes"] * 3 + ["mistakes " * 900, "mstakes mstakes", None, "", "42 !?", "ßßßßßßßßĀßßßßßßßß", "q" * 300 + " " + "q" * 299 + "r"] * 2
    return out


def test_forms_and_roots_equal_plain_comparison(spark, texts):
    df = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    found = spelling_variants.spelling_variants(df)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    expected = _expected(texts)
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert any(root not in (word, form) for word, form, root, *_ in expected)  # a chain of two


def test_no_words(spark):
    df = spark.createDataFrame([(None,), ("ab",)], "text string")
    assert spelling_variants.spelling_variants(df).count() == 0
    assert spelling_variants.spelling_variants(df.filter("false")).count() == 0
