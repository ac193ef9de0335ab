"""The text operators against plain versions of what they compute, on small rows made up here."""

import hashlib
import os
import random
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopflow.llm import class_ngrams, language_id, mixture, near_duplicates, order_fingerprints, packing, token_counts, topk_search, toxicity, url_filter, words

DOCS = "doc_id long, text string, lang string, source string, size string"
WORDS = "sol mar luz pan rio col tren flor casa gato perro libro".split()


def text_of(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and blank texts, one very long text, repeated rows, repeated ids and a clashing column."""
    rows = [(i, text_of(i, 5 + 7 * i), "es", f"s{i % 3}", "x") for i in range(12)]
    rows += [(20, None, None, None, None), (21, "", "es", "s1", "x"), (22, " \n\t ", "es", None, "x"), (23, "42 ...", None, "s1", None)]
    rows += [(None, text_of(3, 26), "es", "s0", "x"), rows[4], rows[4], (5, text_of(99, 40), "es", "s2", "x"), (24, text_of(7, 60_000), "es", "s0", "x")]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return odd_docs.filter("false")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_words_are_split_at_ascii_white_space_only():
    texts = [" One\ttwo\x0b\x0c three ", None, "", "a B\x1cC d", "É"]
    found = words.split_words(pa.array(texts))
    per_row = [[found.distinct[c].as_py().decode() for c in found.codes[a:b]] for a, b in zip(found.row_starts[:-1], found.row_starts[1:])]
    assert per_row == [["one", "two", "three"], [], [], ["a b\x1cc", "d"], ["É"]]


@pytest.mark.parametrize("step", ["toxicity", "near_duplicates", "packing"])
def test_steps_that_judge_each_text_hold_little_of_a_batch_at_once(step):
    texts = [text_of(i, 800) for i in range(20)] * 80  # over 7 MB
    ids = pa.array(range(len(texts)))
    batch = pa.RecordBatch.from_pydict({"doc_id": ids, "text": pa.array(texts), "id": ids, "hash": ids})
    if step == "toxicity":
        process = toxicity._strengths(toxicity.Lexicon({"sol": 1.0}, frozenset()), ["doc_id"])
    elif step == "near_duplicates":
        process = near_duplicates._signatures(5, 1, 1)
    else:
        with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as definition:
            process = packing._cut(definition.read(), 4096, 1, False)
    found = process(iter([batch]))
    rows = next(found).num_rows  # what a task sets up once is not counted
    tracemalloc.start()
    try:
        rows += sum(part.num_rows for part in found)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == len(texts)
    assert peak < 28e6


# --- packing


def test_packing_holds_every_token_once_and_in_place(odd_docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rows = packing.pack_documents(odd_docs, tokenizer("word_bpe_49k.json"), sequence_length=64, with_ids=True).collect()
    wanted = sorted([*plain.encode(r.text or "", add_special_tokens=False).ids, 1] for r in odd_docs.collect())
    whole: dict = {}
    for r in sorted(rows, key=lambda r: r.start):
        assert r.length == len(r.ids) <= 64 and r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes())
        assert r.start == 64 * r.piece
    for doc_id in {r.doc_id for r in rows if r.doc_id not in (4, 5)}:
        whole[doc_id] = [i for r in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start) for i in r.ids]
        assert whole[doc_id] in wanted
    assert sum(r.length for r in rows) == sum(map(len, wanted))
    sequences: dict = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:i]) for i in range(len(parts))]
        assert sum(p[1] for p in parts) <= 64


def test_ids_are_those_of_the_tokenizer():
    from tokenizers import Tokenizer

    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as source:
        definition = source.read()
    plain, ids_of = Tokenizer.from_str(definition), packing.WordIds(definition)
    rng = random.Random(6)
    parts = ["İ", "i", "é", "e\u0301", "ß", "Σ", "9", "½", "語", "🙂", "'s", ".", ",", "!", "<|endoftext|>", "<|", "|>", "_", "\u00a0"]
    texts = ["BELEDİYESİ.", "a<|endoftext|>.", "end."] + ["".join(rng.choices(parts, k=rng.randrange(1, 7))) for _ in range(3000)]
    for _ in range(2):  # remembered words as well
        for text, data in zip(texts, ids_of.of(texts)):
            assert np.frombuffer(data, dtype="<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_plain_words_reach_the_model_without_the_tokenizers_preparation():
    from tokenizers import Tokenizer

    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as source:
        definition = source.read()
    whole, ids_of, prepared = Tokenizer.from_str(definition), packing.WordIds(definition), []

    class Recording:
        def encode_batch_fast(self, words, **options):
            prepared.extend(words)
            return whole.encode_batch_fast(words, **options)

    ids_of.whole = Recording()
    texts = ["Éléphant,", "END!?", "straße", "it's", "end", "ÿ$$.", "x2", "a"]
    for text, data in zip(texts, ids_of.of(texts)):
        assert np.frombuffer(data, dtype="<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text
    assert prepared == ["it's", "x2"]


def test_plan_is_best_fit_decreasing():
    rng = random.Random(5)
    counts = {rng.randint(1, 40): rng.randint(1, 30) for _ in range(15)}
    free: list[int] = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fitting = [f for f in free if f >= length]
            if fitting:
                free.remove(min(fitting))
                free.append(min(fitting) - length)
            else:
                free.append(40 - length)
    plan = packing.best_fit_plan(counts, 40)
    assert {k: int(v) for k, v in plan.groupby("length")["n"].sum().items()} == counts
    used: dict[int, int] = {}
    for row in plan.itertuples():
        for i in range(row.n):
            used[row.first + i // row.stacked] = used.get(row.first + i // row.stacked, 0) + row.length
    assert sorted(40 - u for u in used.values()) == sorted(free)


# --- token counts


def test_token_counts_equal_those_of_a_unigram_tokenizer(odd_docs):
    from tokenizers import Tokenizer, models, pre_tokenizers

    letters = sorted({c for w in WORDS for c in w})
    # Scores that are sums of halves make many ties.
    vocabulary = {"▁": -2.0, **dict.fromkeys(letters, -2.0), "so": -3.5, "ol": -4.0, "▁ga": -4.0, "ato": -4.5, "to": -2.5, "▁pan": -6.0, "li": -4.0, "bro": -6.0, "▁▁": -1.0}
    wholes = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary.items(), *((f"<0x{b:02X}>", -99.0) for b in range(256))], 0, True))
    wholes.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    extra = odd_docs.sparkSession.createDataFrame([(100, "  gato ▁sol▁ é\n  "), (101, "▁pan"), (102, " "), (103, "zz€z pan ")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(extra)
    found = sorted((r.n_chars, r.n_tokens) for r in token_counts.count_tokens(docs, vocabulary).collect())
    assert found == sorted((len(r.text or ""), len(wholes.encode(r.text or "").ids)) for r in docs.collect())


# --- URLs


def test_longest_rule_decides_and_terms_need_boundaries(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "com/fr/": "allow"}
    urls = {
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://casino.org#x": ("casino.org", "", None, "block"),
        "https://casino.org/": ("casino.org", "/", "org/", "allow"),
        "http://x.net/free/essex": ("x.net", "/free/essex", None, "allow"),
        "http://x.net/free-free": ("x.net", "/free-free", None, "allow"),
        "http://cheap.net/free": ("cheap.net", "/free", None, "block"),
        "x.com/fr/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h", "clash") for i, u in enumerate(urls)], "page_id long, url string, html string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == dict(enumerate(urls.values()))
    assert url_filter.judge_urls(pages.filter("false"), rules).count() == 0


# --- mixture


def test_targets_refill_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 1000)], "source string, source_size long")
    found = {r.source: r.target for r in mixture.source_targets(sizes, (3, 1, 2), 0.5, 2).collect()}
    # 555 words: a is full at 20; the rest goes 1 to 2, and b stays below 200.
    assert found == pytest.approx({"a": 20, "b": 535 / 3, None: 1070 / 3})


def test_mix_takes_about_the_target_and_reruns_agree(spark):
    rows = [(i, text_of(i, 1 + i % 40), None, f"s{i % 4}", "x") for i in range(4000)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    mixed = mixture.mix_sources(docs, share=0.9, preference=F.col("doc_id"))
    by_source = mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most"))
    for r in by_source.collect():
        assert abs(r.taken - r.target) <= 40 and r.most <= 2
    again = mixture.mix_sources(docs.repartition(3), share=0.9, preference=F.col("doc_id"))
    assert mixed.select("doc_id", "copies").exceptAll(again.select("doc_id", "copies")).isEmpty()
    late = mixed.filter("copies > 0 and target < source_size").agg(F.avg("doc_id")).first()[0]
    assert late > 2300  # preferred documents are sampled more often


def test_documents_are_sampled_by_their_preference(spark):
    """Each source draws on its own: 10 of 20 equal texts, one of them too preferred to be left to chance."""
    rows = [(20 * s + i, "a b c", f"s{s}", 64 if i == 0 else 2 if i < 10 else 1) for s in range(400) for i in range(20)]
    mixed = mixture.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string, liked int"), (1,), 0.5, preference=F.col("liked"))
    assert {r["sum(copies)"] for r in mixed.groupBy("source").sum("copies").collect()} == {10}
    rates = {r.liked: r.rate for r in mixed.groupBy("liked").agg(F.avg("copies").alias("rate")).collect()}
    assert rates[64] == 1
    assert rates[2] == pytest.approx(18 / 28, abs=0.04) and rates[1] == pytest.approx(9 / 28, abs=0.04)


def test_mix_of_odd_rows(odd_docs, no_docs):
    mixed = mixture.mix_sources(odd_docs)
    assert mixed.count() == odd_docs.count() and mixed.filter("copies is null or size is null").isEmpty()
    assert mixed.filter("doc_id = 20").first().size == 0
    assert mixture.mix_sources(no_docs).count() == 0


# --- near-duplicates


def brute_components(texts: dict[int, str], words_each: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + words_each]) for k in range(max(len(w) - words_each + 1, 1))} if w else set()
    component = {i: i for i in texts}
    for a, b in combinations(texts, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    return component


@pytest.mark.parametrize("chunk", [1500, 7])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(near_duplicates, "CHUNK_DOCUMENTS", chunk)
    rng, texts = random.Random(2), {}
    for i in range(160):
        w = [f"w{rng.randrange(10**6)}" for _ in range(60)] if i % 40 == 0 else list(texts[i - rng.randint(1, i % 40)])
        for _ in range(rng.randint(0, 3)):
            w[rng.randrange(len(w))] = f"v{rng.randrange(10**6)}"
        texts[i] = w
    texts = {i: " ".join(w) for i, w in texts.items()} | {200: "", 201: None, 202: "One two", 203: "one  TWO", 204: "one two three", 205: " "}
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 3, 85)
    assert {r.doc_id: r.component_id for r in found.collect()} == brute_components(texts, 3, 85)
    assert found.filter("kept != (doc_id = component_id)").isEmpty()


def test_repeated_rows_are_compared_once(spark, monkeypatch):
    text = text_of(1, 200)
    monkeypatch.setattr(near_duplicates, "CHUNK_DOCUMENTS", 3)
    rows = [(1, text)] * 500 + [(2, text + " fin")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 501 and {(r.doc_id, r.component_id) for r in found} == {(1, 1), (2, 1)}


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    left = near_duplicates.without_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    ids = [r.doc_id for r in left.collect()]
    assert sorted(i for i in ids if i is not None) == [*range(5), 5, 5, *range(6, 12), 20, 21, 22, 23, 24]
    assert None not in ids  # its text is that of document 3
    assert near_duplicates.near_duplicates(no_docs).count() == 0


# --- class n-grams


def test_scores_follow_their_formula_and_beat_single_words(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(WORDS[:6] if (i + k) % 2 else WORDS[6:]) for k in range(30)) for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "Sol desconocido")], "doc_id long, text string")
    found = {r.doc_id: r for r in class_ngrams.score_texts(docs, F.col("doc_id") < 200, n_classes=4).collect()}
    tokens = [t for x in texts[:200] for t in [*x.split(), None]]
    n, v = len(tokens), len(set(tokens))
    log = lambda t: np.log10((tokens.count(t) + 1) / (n + v + 1))
    for i in (3, 250, 900, 901):
        mine = [*(texts[i] if i < 300 else {900: "", 901: "sol desconocido"}[i]).split(), None]
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(mine), sum(t in tokens for t in mine), n)
        assert found[i].base_score == pytest.approx(sum(map(log, mine)))
    # Words of two kinds alternate, so knowing the class of the last word halves the choice.
    assert np.mean([found[i].score - found[i].base_score for i in range(200, 300)]) > 25 * np.log10(2)
    assert class_ngrams.score_texts(docs.filter("false"), F.lit(True)).count() == 0


def test_rare_words_are_met_by_the_join(spark, monkeypatch):
    docs = spark.createDataFrame([(i, text_of(i, 30)) for i in range(20)], "doc_id long, text string")
    full = {r.doc_id: r for r in class_ngrams.score_texts(docs, F.lit(True), 3).collect()}
    monkeypatch.setattr(class_ngrams, "SENT_COUNTS", 5)
    monkeypatch.setattr(class_ngrams, "OWN_UNITS", 5)
    for r in class_ngrams.score_texts(docs, F.lit(True), 3).collect():
        assert r.n_known == 31 and r.base_score == pytest.approx(full[r.doc_id].base_score)


@pytest.mark.parametrize("tabled", [1, 4, 16])
def test_one_unit_moves_to_the_likeliest_class(monkeypatch, tabled):
    monkeypatch.setattr(class_ngrams, "_TABLED_STEPS", tabled)
    rng = np.random.default_rng(3)
    bigrams, classes = rng.poisson(2.0, (12, 12)).astype(float), rng.integers(0, 4, 12)
    table = lambda c: np.eye(5)[c].T @ bigrams @ np.eye(5)[c]
    xlogx = lambda x: (x * np.log(np.maximum(x, 1e-300))).sum()
    likelihood = lambda b: xlogx(b) - xlogx(b.sum(axis=0)) - xlogx(b.sum(axis=1))
    others = bigrams * (1 - np.eye(12))
    found = class_ngrams.best_classes(table(classes), classes, others @ np.eye(5)[classes], others.T @ np.eye(5)[classes], np.diag(bigrams))
    for unit in range(12):
        tried = [likelihood(table(np.where(np.arange(12) == unit, k, classes))) for k in range(4)]
        assert found[unit] == np.argmax(tried)


def test_units_with_few_neighbours_need_few_logarithms(monkeypatch):
    rng = np.random.default_rng(4)
    units, classes = 400, 41
    between, old = rng.integers(50, 900, (classes, classes)).astype(float), rng.integers(0, classes, units)
    out, into = np.zeros((2, units, classes))
    out[np.arange(units), rng.integers(0, classes, units)] = into[np.arange(units), rng.integers(0, classes, units)] = 3
    gains, numbers, xlogx = (class_ngrams.step_gains(between.T), class_ngrams.step_gains(between)), [], class_ngrams._xlogx
    monkeypatch.setattr(class_ngrams, "_xlogx", lambda x: numbers.append(np.size(x)) or xlogx(x))
    found = class_ngrams.best_classes(between, old, out, into, np.zeros(units), gains)
    assert sum(numbers) < units * classes
    alone = [class_ngrams.best_classes(between, *(x[i : i + 1] for x in (old, out, into, np.zeros(units))), gains)[0] for i in range(units)]
    assert found.tolist() == alone


def test_moved_units_change_the_class_table_as_a_new_count_does(spark, monkeypatch):
    monkeypatch.setattr(class_ngrams, "_HELD_PAIRS", 100)
    docs = spark.createDataFrame([(text_of(i, 30),) for i in range(40)], "text string").repartition(3)
    units = class_ngrams.Units(np.sort(class_ngrams.hash_words(pa.array([w.encode() for w in WORDS] + [class_ngrams.END]))), 2)
    parts = np.arange(len(units)) % 3
    neighbours = class_ngrams._stored_by_turn(class_ngrams._united(class_ngrams.unit_neighbours(docs, units, parts)))
    assert neighbours.groupBy("unit", "part").count().filter("count > 1").count() == 0
    rng = np.random.default_rng(5)
    old, new = rng.integers(0, 4, (2, len(units)))
    end, expected = units.of(pa.array([class_ngrams.END]))[0], np.zeros((4, 4))
    for (text,) in docs.collect():
        line = [end, *units.of(pa.array([w.encode() for w in text.split()])), end]
        np.add.at(expected, (old[line[:-1]], old[line[1:]]), 1)
    counted = class_ngrams.count_pairs(neighbours, old, 4)
    assert (counted == expected).all()
    assert (counted + class_ngrams.changed_pairs(neighbours, old, new, 4) == class_ngrams.count_pairs(neighbours, new, 4)).all()


@pytest.mark.parametrize("crowded", [100_000, 50])
def test_words_with_one_ending_get_classes_of_their_own(spark, monkeypatch, crowded):
    """Words of two kinds alternate; all end alike, and few are among the units clustered first."""
    monkeypatch.setattr(class_ngrams, "OWN_UNITS", 12)
    monkeypatch.setattr(class_ngrams, "_CROWDED", crowded)
    rng = random.Random(2)
    kinds = [[f"{kind}{i}ando" for i in range(40)] for kind in "xy"]
    weights = [1 / (i + 1) for i in range(40)]
    texts = [" ".join(rng.choices(kinds[(i + k) % 2], weights)[0] for k in range(30)) for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    held_out = [r for r in class_ngrams.score_texts(docs, F.col("doc_id") < 300, n_classes=4).collect() if not r.trained]
    assert np.mean([r.score - r.base_score for r in held_out]) > 25 * np.log10(2)


# --- toxicity


@pytest.fixture(scope="module")
def toxic_model(spark):
    """Made-up insults in made-up text."""
    rng, rows = random.Random(4), []
    harmless = WORDS + [a + b for a in WORDS for b in WORDS[:7]]
    for i in range(900):
        w = rng.choices(harmless, k=40)
        if i % 5 == 0:
            w[rng.randrange(40)] = rng.choice(["blorker", "snizzle", "grumfach" + rng.choice(WORDS), "grumfach" + rng.choice(WORDS)])
        rows.append((" ".join(w), int(i % 5 == 0)))
    return toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))


def test_misspellings_count_and_quotations_do_not(spark, toxic_model):
    cases = {
        "you are a blorker": True, "you Blorker!": True, "what a blorcker he is": True, "such a snizle": True, "grumfachtorre": True,
        "casa gato perro": False, 'he said "you blorker" and left': False, "": False, None: False, "orker": False,
    }
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(cases)], "doc_id long, text string, score string")
    scored = toxic_model.score(docs)
    assert {r.doc_id: r.score >= 0.5 for r in scored.collect()} == dict(enumerate(cases.values()))
    assert toxic_model.score(docs.filter("false")).count() == 0


def test_each_window_counts_its_own_matches():
    """Made-up insults: each word once a window, outside quotations if it stands there."""
    found = toxicity.LexiconAutomaton(toxicity.Lexicon({"blorker": 4.0, "snizzle": 3.0}, frozenset()))
    gap = " sol" * 50
    cases = {
        f"blorker{gap} snizzle{gap} blorker snizzle": 7.0, f'"blorker" sol{gap} blorker': 4.0, '"blorker" sol blorker': 4.0,
        "blorker blorker snizzle blorker": 7.0, 'sol "blorker" sol': 1.0, f"blorker{gap} snizzle": 4.0,
    }
    strengths = toxicity.window_strengths(words.split_words(pa.array(list(cases))), found)
    assert strengths == pytest.approx(list(cases.values()))


def test_automaton_equals_edit_distance():
    lexicon = toxicity.Lexicon({"blorker": 5.0, "stupor": 4.0}, frozenset())
    found = toxicity.LexiconAutomaton(lexicon)

    def near(word: str, term: str) -> bool:
        edits = {term[:i] + term[i + 1 :] for i in range(len(term))} | {term[:i] + c + term[i + d :] for i in range(len(term) + 1) for c in "abklorstupe" for d in (0, 1)}
        return word in edits

    rng = random.Random(3)
    for term, weight in lexicon.weights.items():
        assert found.weight(term) == weight
        for _ in range(300):
            w = list(term)
            for _ in range(rng.randint(1, 2)):
                at, how = rng.randrange(len(w)), rng.randrange(3)
                w[at : at + (how > 0)] = [rng.choice("abklorstupe")] if how < 2 else []
            word = "".join(w)
            assert (found.weight(word) > 0) == (word == term or near(word, term)), word


def test_words_under_a_stem_may_be_misspelled(spark):
    """Made-up insults: the stem covers more toxic texts than either word."""
    rng, harmless = random.Random(5), [a + b for a in WORDS for b in WORDS]
    rows = [(" ".join(rng.choices(harmless, k=20) + ([rng.choice(["blorker", "blorkers"])] if i % 4 == 0 else []) + rng.choices(harmless, k=9)), i % 4 == 0) for i in range(600)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic boolean"))
    assert any(t.endswith("*") for t in lexicon.weights)
    found = toxicity.LexiconAutomaton(lexicon)
    assert all(found.weight(w) > 0 for w in ("blorker", "blorkers", "blorkr", "xlorker", "lorker"))


def test_learning_without_labels_or_texts(spark):
    model = toxicity.fit_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert model.score(spark.createDataFrame([(1, "x")], "doc_id long, text string")).first().score < 0.5


# --- languages


def test_suffix_automaton_accepts_exactly_the_substrings():
    text = "abcbcabcab"
    steps = language_id.suffix_automaton(text)
    parts = {text[i:j] for i in range(len(text)) for j in range(i + 1, len(text) + 1)}
    reached, frontier = set(), [("", 0)]
    while frontier:
        word, state = frontier.pop()
        for letter, target in steps[state].items():
            reached.add(word + letter)
            frontier.append((word + letter, target))
    assert reached == parts


@pytest.mark.parametrize("table_steps", [0, language_id._TABLE_STEPS])
def test_phrases_are_the_longest_matches(monkeypatch, table_steps):
    monkeypatch.setattr(language_id, "_TABLE_STEPS", table_steps)
    model = language_id.LanguageModel(["a", "b"], ["el gato come pan", "the cat eats bread"])
    texts = ["El gato, the pan!", "", "zz9z", "come   bread"]
    stream, rows = language_id.letter_stream(pa.array(texts), language_id._letters())
    found = model.parser().phrases(stream, rows, len(texts))
    for row in range(len(texts)):
        mine = "".join(map(chr, stream[rows == row]))
        for lang, sample in enumerate(model.samples):
            n, rest = 0, mine
            while rest:
                n += 1
                rest = rest[rest[0] not in sample :]
                rest = rest[max((k for k in range(1, len(rest) + 1) if rest[:k] in sample), default=0) :]
            assert found[lang, row] == n


def test_only_texts_that_a_language_describes_are_readable(spark):
    rows = [(i, text_of(i, 40), "es") for i in range(30)] + [(30, "sol y mar", None), (31, "今天天气很好我们去公园散步", None), (32, "12 34", None), (33, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = lambda d: sorted(r.doc_id for r in corpus_pipeline.drop_unreadable(spark, d, "").collect())
    assert kept(docs) == [*range(31)]
    assert kept(docs.withColumn("lang", F.lit(None).cast("string"))) == [*range(32)]


def test_scripts_with_thousands_of_letters(spark):
    """Made-up texts of random letters, at the default size of samples."""
    rng = random.Random(12)
    scripts = {"en": range(97, 123), "zh": range(0x4E00, 0x7000), "ja": [*range(0x3041, 0x30FA), *range(0x7000, 0x8000)], "ko": range(0xAC00, 0xD700)}
    words = {lang: ["".join(chr(rng.choice(letters)) for _ in range(4)) for _ in range(3000)] for lang, letters in scripts.items()}
    rows = [(f"{' '.join(rng.choices(words[lang], k=80))}", lang) for lang in scripts for _ in range(130)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.learn_languages(docs.limit(480))
    assert [len(members) for members, *_ in model.parser().groups][0] >= 1
    assert all(r.lang_pred == r.lang for r in model.identify(docs).collect())


def test_only_letters_make_a_language(spark):
    model = language_id.LanguageModel(["es"], ["el gato come pan"])
    texts = {"\u2764\ufe0f \U0001f44d": "und", "\u0301": "und", "\U00030000": "es", "e\u0301l": "es", "12": "und"}
    found = model.identify(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: r.lang_pred for r in found} == texts


def test_languages_of_odd_texts(spark, odd_docs, no_docs):
    other = spark.createDataFrame([(500 + i, "the quick brown fox jumps over a lazy dog " * (1 + i % 3), "en", "s", "x") for i in range(9)], DOCS)
    model = language_id.learn_languages(odd_docs.union(other))
    found = model.identify(odd_docs.union(other)).collect()
    assert {r.lang_pred for r in found if r.doc_id in (20, 21, 22, 23)} == {"und"} and all(0 <= r.score <= 1 for r in found)
    assert all(r.lang_pred == r.lang for r in found if r.lang and r.text and r.text.strip() and r.doc_id != 23)
    assert {r.lang_pred for r in language_id.learn_languages(no_docs).identify(odd_docs).collect()} == {"und"}


# --- fingerprints


def test_fingerprints_of_edited_texts(odd_docs, no_docs):
    rows = odd_docs.filter("doc_id is not null and doc_id not in (4, 5)")
    in_order = sorted(rows.collect(), key=lambda r: -r.doc_id)
    found = {r.doc_id: r for r in order_fingerprints.fingerprint_edits(rows).collect()}
    import hashlib

    for at, row in enumerate(in_order):
        text, following = row.text or "", in_order[(at + 1) % len(in_order)].text or ""
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert found[row.doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[row.doc_id].n_chars == len(text)
        assert found[row.doc_id].near_next == order_fingerprints.likeness(order_fingerprints.order_minhash(text), order_fingerprints.order_minhash(following))
    assert order_fingerprints.fingerprint_edits(odd_docs).count() == odd_docs.count()
    assert order_fingerprints.fingerprint_edits(no_docs).count() == 0


def plain_order_minhash(text: str, sketches: int) -> list[tuple]:
    """The definition, step by step: for each order of all numbered runs, the two first ones as they stand in the text."""
    seen, runs = {}, []
    for i in range(len(text) - order_fingerprints.K + 1):
        run = text[i : i + order_fingerprints.K]
        seen[run] = seen.get(run, 0) + 1
        runs.append((run, seen[run]))
    order = lambda seed: lambda i: hashlib.blake2b(repr((seed, runs[i])).encode(), digest_size=8).digest()
    return [tuple(runs[i] for i in sorted(sorted(range(len(runs)), key=order(seed))[:2])) for seed in range(sketches)]


def test_likeness_is_that_of_plain_order_minhash():
    rng, off = random.Random(12), []
    for edits in (0, 1, 2, 4, 8, 16, 32, 64) * 2:
        text = "".join(rng.choices("abcd ", k=400))
        other = list(text)
        for at in rng.sample(range(400), edits):
            other[at] = "z"
        cut = rng.choice([0, 100, 200])
        other = "".join(other[cut:] + other[:cut])
        plain = np.mean([a == b for a, b in zip(plain_order_minhash(text, 100), plain_order_minhash(other, 100))])
        off.append(order_fingerprints.likeness(order_fingerprints.order_minhash(text), order_fingerprints.order_minhash(other)) - plain)
    # Both are estimates, from 64 and 100 draws.
    assert abs(np.mean(off)) < 0.05 and np.abs(off).max() < 0.3


def test_fingerprints_see_order_and_edits():
    rng = random.Random(8)
    text = "".join(rng.choices("abcdefghijklmnop ", k=3000))
    near = lambda other: order_fingerprints.likeness(order_fingerprints.order_minhash(text), order_fingerprints.order_minhash(other))
    assert near(text) == 1 and near("".join(rng.choices("abcdefghijklmnop ", k=3000))) < 0.1
    assert near(text[:1500] + "x" + text[1501:]) > 0.9
    swapped = near(text[1500:] + text[:1500])
    assert 0.3 < swapped < 0.75  # the same runs, half of the pairs in another order


# --- vector search


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "SHARD_ROWS", 90)
    monkeypatch.setattr(topk_search, "BLOCK_QUERIES", 4)
    rng = np.random.default_rng(0)
    vectors = np.round(rng.normal(size=(400, 8)), 1).astype(np.float32)
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(1000, None, 1), (1010, [None] + [1.0] * 7, 1), (1020, [float("nan")] * 8, 1), (1030, [float("inf")] * 8, 1)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    found: dict = {}
    for r in topk_search.search_top_k(data, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(vectors.astype(np.float64) * 256).astype(np.int64)
    for q in range(0, 400, 10):
        scores = whole @ whole[q]
        assert found[q] == [(i, scores[i]) for i in sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]]
    assert len(found) == 40
    few = topk_search.search_top_k(data.filter("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2
    assert topk_search.search_top_k(data.filter("false"), F.lit(True)).count() == 0


def test_vectors_of_another_length_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (1, [2.0, 1.0]), (2, []), (3, [5.0]), (4, [9.0, 9.0, 9.0]), (5, [0.5, 0.0])]
    found = topk_search.search_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.lit(True), scale=2)
    best = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()}
    assert best == {(0, 1): (1, 16), (0, 2): (5, 2), (1, 1): (0, 16), (1, 2): (5, 4), (5, 1): (1, 4), (5, 2): (0, 2)}


def test_vector_search_sends_no_shard_or_block_to_the_driver(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "SHARD_ROWS", 20)
    data = spark.range(200).selectExpr("id AS vec_id", "array(float(id % 7), float(id % 11)) AS embedding")
    found = topk_search.search_top_k(data, F.col("vec_id") % 10 == 0)
    assert found.count() == 100
    # A join could broadcast the queries once for every shard.
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


# --- the pipeline


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    rows = [(i, text_of(i, 30), "es", f"s{i % 2}", "a", "b", "c") for i in range(40)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", "score", "size", "meta.x"])
    spark.createDataFrame([(i, 0) for i in range(40)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns, name
        assert {tuple(r)[4:] for r in left.collect()} == {("a", "b", "c")}, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == 40
