"""Toxicity scores of texts from a learned lexicon, misspellings and context included.

Learning. In labelled documents, every word and every beginning of a word is a
candidate term. Those that occur in toxic documents far more often than chance
allows enter the lexicon: whole words, or stems that stand for all words that
begin with them.

Matching. The lexicon is a trie, and a Levenshtein automaton runs over it: a
word is a match if at most one edit turns it into a term; stems must match as
they are. Sets of trie positions become
states of a deterministic automaton as words need them, so a word costs one step
per letter. A misspelled match counts less than an exact one, and a word that is
usual in harmless text is no misspelling.

Scoring. Matches of different words add up within a window, since abuse piles up
where a lone match may be chance; saying a word again there adds nothing. Matches between quotation marks that open and close
within a window count for a fraction: they report what someone said. A logistic
function of the highest window turns that into a score from 0 to 1.

Null and empty texts match nothing and get the score of a text without matches.
Rows are scored each, repeated ones too.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.words import ROW_SLICE_BYTES, Words, releasing_memory, split_words, text_slices
from shopflow.session import reliable_checkpoint

WINDOW = 40
MISSPELLED, QUOTED = 0.85, 0.25
SHORTEST_STEM, LONGEST_STEM, SHORTEST_MISSPELLED = 3, 10, 5
# The lexicon and the score are fitted on about this many labelled documents, chosen by a hash of their text.
TRAINING_DOCUMENTS = 12_000
MOST_TERMS, LEAST_ODDS = 2_000, 1.5
# A term must follow half as many different words as it has toxic documents, or half of this.
MOST_SETTINGS = 32
_STATES, _REMEMBERED = 50_000, 150_000
_QUOTES = '"“”„«»'


class Lexicon(NamedTuple):
    weights: dict[str, float]  # term -> log odds; a final * marks a stem
    usual: frozenset[str]  # words that are never taken for misspellings


class Scale(NamedTuple):
    slope: float
    middle: float

    def of(self, strength: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (strength - self.middle), -50, 50)))


def plain(word: str) -> str:
    """The letters and digits of a word, lower-cased, without marks around it."""
    word = word.lower()
    start, end = 0, len(word)
    while start < end and not word[start].isalnum():
        start += 1
    while end > start and not word[end - 1].isalnum():
        end -= 1
    return word[start:end]


class LexiconAutomaton:
    """Finds the best term within one edit of a word."""

    def __init__(self, lexicon: Lexicon):
        self.children: list[dict[str, int]] = [{}]
        self.whole: dict[int, float] = {}
        self.stem: dict[int, float] = {}
        self.depth = [0]
        for term, weight in lexicon.weights.items():
            node = 0
            for letter in term.removesuffix("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.depth.append(self.depth[node] + 1)
                node = self.children[node][letter]
            (self.stem if term.endswith("*") else self.whole)[node] = weight
        self.usual = lexicon.usual
        self._restart()
        self.known: dict[bytes, float] = {}

    def _restart(self) -> None:
        self.numbers: dict[frozenset, int] = {}
        self.positions: list[frozenset] = []
        self.next: list[dict[str, int]] = []
        self.values: list[tuple[float, float]] = []
        self.begin = self._state({(0, 0)})

    def _state(self, positions: set[tuple[int, int]]) -> int:
        """Positions are (trie node, edits so far); a missing letter may follow for one edit."""
        closed = set(positions)
        for node, edits in positions:
            if not edits:
                closed.update((child, 1) for child in self.children[node].values())
        key = frozenset(closed)
        if key not in self.numbers:
            self.numbers[key] = len(self.positions)
            self.positions.append(key)
            self.next.append({})
            exact = [n for n, e in key if not e]
            close = [n for n, e in key if e and self.depth[n] >= SHORTEST_MISSPELLED]
            whole = max([self.whole.get(n, 0.0) for n in exact] + [self.whole.get(n, 0.0) * MISSPELLED for n in close], default=0.0)
            self.values.append((whole, max((self.stem.get(n, 0.0) for n in exact), default=0.0)))
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.positions[state]:
            children = self.children[node]
            if letter in children:
                reached.add((children[letter], edits))
            if not edits:
                reached.add((node, 1))
                reached.update((child, 1) for other, child in children.items() if other != letter)
        self.next[state][letter] = found = self._state({(n, e) for n, e in reached if not e or (n, 0) not in reached})
        return found

    def weight(self, word: str) -> float:
        """The weight of the best match, 0 without any."""
        if len(self.positions) > _STATES:
            self._restart()
        state, best = self.begin, 0.0
        for letter in word:
            following = self.next[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if not self.positions[state]:
                return best
            best = max(best, self.values[state][1])
        best = max(best, self.values[state][0])
        return 0.0 if best and word in self.usual else best

    def of_token(self, token: bytes) -> float:
        found = self.known.get(token)
        if found is None:
            if len(self.known) > _REMEMBERED:
                self.known.clear()
            found = self.known[token] = self.weight(plain(token.decode()))
        return found


def window_strengths(words: Words, automaton: LexiconAutomaton, window: int = WINDOW) -> np.ndarray:
    """The highest sum of match weights in any window of words of each text."""
    tokens = words.distinct.to_pylist()
    weights = np.array([automaton.of_token(t) for t in tokens])
    out = np.zeros(len(words.row_starts) - 1)
    if not len(words.codes):
        return out
    at = np.flatnonzero(weights[words.codes])
    # One number for all spellings of a word with marks around it.
    numbers: dict[str, int] = {}
    word = np.zeros(len(tokens), dtype=np.int64)
    for i in np.flatnonzero(weights):
        word[i] = numbers.setdefault(plain(tokens[i].decode()), len(numbers))
    marks = np.flatnonzero(np.array([any(q in t for q in _QUOTE_BYTES) for t in tokens])[words.codes])
    rows = np.searchsorted(words.row_starts, at, side="right") - 1
    value = weights[words.codes[at]]
    for row in np.unique(rows):
        first, last = np.searchsorted(rows, [row, row + 1])
        place, quoted = at[first:last], np.zeros(last - first, dtype=bool)
        held = marks[np.searchsorted(marks, words.row_starts[row]) : np.searchsorted(marks, words.row_starts[row + 1])]
        if len(held):
            quoted = _quoted(place, [(int(p), tokens[words.codes[p]].decode()) for p in held], window)
        out[row] = _best_window(place, word[words.codes[place]], value[first:last], quoted, window)
    return out


def _best_window(place: np.ndarray, word: np.ndarray, value: np.ndarray, quoted: np.ndarray, window: int) -> float:
    """The highest sum of values in a window, where each word counts once, by its best occurrence there."""
    change = np.zeros(len(place) + 1)
    # Any occurrence gives a word its quoted value, and one outside quotations the rest.
    for some, share in ((np.arange(len(place)), QUOTED), (np.flatnonzero(~quoted), 1 - QUOTED)):
        some = some[np.argsort(word[some], kind="stable")]
        before = np.full(len(some), -1)
        again = np.flatnonzero(word[some[1:]] == word[some[:-1]])
        before[again + 1] = place[some[again]]
        # It counts in windows that begin after the word's last occurrence before it.
        first = np.searchsorted(place, np.maximum(before, place[some] - window) + 1)
        np.add.at(change, first, share * value[some])
        np.add.at(change, some + 1, -share * value[some])
    return np.cumsum(change[:-1]).max()


_QUOTE_BYTES = [q.encode() for q in _QUOTES]


def _quoted(places: np.ndarray, marked: list[tuple[int, str]], window: int) -> np.ndarray:
    """Which places lie between a word that opens a quotation and the next that closes one."""
    inside, opened = np.zeros(len(places), dtype=bool), None
    for place, word in marked:
        if word[0] in _QUOTES or opened is None:
            opened = place
        if opened is not None and any(q in word[1:] for q in _QUOTES):
            if place - opened < window:
                inside |= (places >= opened) & (places <= place)
            opened = None
    return inside


@releasing_memory
def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other documents hold each word and each beginning of a word.

    ``settings`` has a bit for each of 63 groups of words that come before the
    term in toxic documents.
    """
    for batch in text_slices(batches):
        words = split_words(batch.column("text"))
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        tokens = words.distinct.to_pylist()
        before = [1 << zlib.crc32(t) % 63 for t in tokens]
        tokens = [plain(t.decode()) for t in tokens]
        counts: dict[str, list[int]] = {}
        for row, label in enumerate(toxic):
            codes = words.codes[words.row_starts[row] : words.row_starts[row + 1]]
            _, first = np.unique(codes, return_index=True)
            terms: dict[str, int] = {}
            for at in first:
                word, setting = tokens[codes[at]], before[codes[at - 1]] if at else 0
                for term in (word, *(word[:k] + "*" for k in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1))):
                    terms[term] = terms.get(term, 0) | setting
            for term, settings in terms.items():
                count = counts.setdefault(term, [0, 0, 0])
                count[int(label)] += 1
                if label:
                    count[2] |= settings
        counts.pop("", None)
        columns = [pa.array([c[i] for c in counts.values()], type=pa.int64()) for i in (1, 0, 2)]
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), type=pa.string()), *columns], names=["term", "toxic", "other", "settings"])


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Terms that mark toxic documents, from ``labelled(text, toxic)``."""
    totals = labelled.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other")).first()
    if not totals.toxic or not totals.other:
        return Lexicon({}, frozenset())
    counted = labelled.mapInArrow(_candidates, "term string, toxic long, other long, settings long")
    terms = counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), F.bit_count(F.bit_or("settings")).alias("settings"))
    terms = reliable_checkpoint(terms.filter("toxic + other > 1"))
    odds = F.log((F.col("toxic") + 0.5) / (totals.toxic + 1)) - F.log((F.col("other") + 0.5) / (totals.other + 1))
    # Twice the log likelihood ratio of a term's share of toxic documents against the share of all.
    number, share = F.col("toxic") + F.col("other"), totals.toxic / (totals.toxic + totals.other)
    part = lambda n, expected: F.when(n > 0, n * F.log(n / (number * expected))).otherwise(0.0)
    surprise = 2 * (part(F.col("toxic"), share) + part(F.col("other"), 1 - share))
    # So many candidates are tried that chance alone reaches this.
    least = 2 * math.log(max(terms.count(), 2)) + 2
    likely = terms.withColumns({"odds": odds, "surprise": surprise}).filter((F.col("odds") > LEAST_ODDS) & (F.col("surprise") > least))
    # Copies of one toxic text make all its words look toxic, but always with the same words before them.
    likely = likely.filter(F.col("settings") >= F.least("toxic", F.lit(MOST_SETTINGS)) / 2)
    stem = F.endswith("term", F.lit("*"))
    # Of terms in the same documents, the longest is the most specific, and a whole word more so than its stem.
    best = likely.orderBy(F.desc("surprise"), F.desc(F.length("term") - stem.cast("int")), stem, "term").limit(20 * MOST_TERMS).collect()
    chosen: dict[str, float] = {}
    spelled: dict[str, float] = {}  # words that a chosen stem covers, kept since stems match no misspellings
    covered: set[str] = set()  # all beginnings of chosen terms
    for row in best:
        term = row.term.removesuffix("*")
        within = any(term[:k] + "*" in chosen for k in range(SHORTEST_STEM, len(term) + 1))
        if within and not row.term.endswith("*"):
            spelled[row.term] = row.odds
        elif not within and not (row.term.endswith("*") and term in covered) and len(chosen) < MOST_TERMS:
            chosen[row.term] = row.odds
            covered.update(term[:k] for k in range(1, len(term) + 1))
    harmless = terms.withColumn("odds", odds).filter((F.col("other") > 1) & (F.col("odds") < 1) & ~F.endswith("term", F.lit("*")))
    usual = harmless.orderBy(F.desc("other"), "term").limit(50 * MOST_TERMS).select("term").toArrow()
    return Lexicon(chosen | spelled, frozenset(usual.column("term").to_pylist()))


def fit_scale(strength: np.ndarray, toxic: np.ndarray) -> Scale:
    """A logistic curve over the strengths, by Newton's method on grouped rows."""
    if not toxic.any() or toxic.all():
        return Scale(1.0, 1e9 if not toxic.any() else -1e9)
    x = np.column_stack([strength, np.ones(len(strength))])
    weights = np.array([1.0, -3.0])
    ridge = np.array([1e-2, 1e-4])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 3 / max(abs(step).max(), 1e-12))
        if abs(step).max() < 1e-6:
            break
    return Scale(max(weights[0], 1e-6), -weights[1] / max(weights[0], 1e-6))


def _strengths(lexicon: Lexicon, columns: list[str], scale: Scale | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    @releasing_memory
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LexiconAutomaton(lexicon)
        for batch in text_slices(batches, most=ROW_SLICE_BYTES):
            strength = window_strengths(split_words(batch.column("text")), automaton)
            found = {"strength": pa.array(strength)} | ({"score": pa.array(scale.of(strength))} if scale else {})
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in columns} | found)

    return measure


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    scale: Scale

    def score(self, docs: DataFrame) -> DataFrame:
        """The columns of ``docs``, which has ``text``, and ``strength`` and ``score``."""
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name not in ("strength", "score"))
        columns = [c for c in docs.columns if c not in ("strength", "score")]
        return docs.select(*[f"`{c}`" for c in columns]).mapInArrow(_strengths(self.lexicon, columns, self.scale), f"{fields}, strength double, score double")


def fit_toxicity(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """A model from ``labelled(text, toxic)``, of which about ``most`` rows are used."""
    rows = labelled.filter("text is not null and toxic is not null").select("text", F.col("toxic").cast("boolean").alias("toxic"))
    share = most / max(rows.count(), 1)
    if share < 1:
        rows = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = reliable_checkpoint(rows.repartition(max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)))
    lexicon = learn_lexicon(rows)
    found = rows.mapInArrow(_strengths(lexicon, ["toxic"]), "toxic boolean, strength double").toPandas()
    return ToxicityModel(lexicon, fit_scale(found["strength"].to_numpy(dtype=float), found["toxic"].to_numpy(dtype=float)))
