"""Language identification by cross-parsing against labelled text.

For every language, a suffix automaton holds all substrings of a sample of its
labelled text. A new text is cut greedily into phrases, each the longest match
in the sample; a character that the sample lacks joins the phrase after it. The language that needs fewest phrases describes the text most
briefly and wins; phrases are counted per letter, so long texts compare with
short ones.

Texts are compared in lower case, with everything but letters read as one space
between words. They are parsed in blocks of equal length, all blocks and
languages of a batch at once. A null text or one without letters is
undetermined (``und``, score 0). Rows are judged each, repeated ones too.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.words import ROW_SLICE_BYTES, releasing_memory, text_slices
from shopflow.session import reliable_checkpoint

UNDETERMINED = "und"
# The sample of a language: so many passages of so many characters, from different texts.
PASSAGES, PASSAGE_CHARS = 120, 300
BLOCK = 2048
_LAST = 0x110000
# Steps that a table may hold (4 bytes each); four Latin languages take 10 million.
_TABLE_STEPS = 40_000_000
# The choice of passages is sent to every task up to this many rows (about 30 bytes each).
_BROADCAST_ROWS = 200_000


def _letters() -> np.ndarray:
    """For each code point 2 if it is a letter, 1 if it is a mark such as an accent, else 0."""
    kinds = np.zeros(_LAST, dtype=np.uint8)
    # No letters are assigned beyond.
    kinds[:0x40000] = [{"L": 2, "M": 1}.get(unicodedata.category(chr(c))[0], 0) for c in range(0x40000)]
    return kinds


def letter_stream(texts: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points with one 32 for each run of other characters, and the row of each."""
    lowered = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    sizes = pc.utf8_length(lowered).to_numpy(zero_copy_only=False)
    points = np.frombuffer("".join(lowered.to_pylist()).encode("utf-32-le"), dtype=np.uint32)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    solid = letters[points] > 0
    kept = solid.copy()
    kept[1:] |= solid[:-1]  # the first other character after a letter is the space
    return np.where(solid, points, 32)[kept], rows[kept]


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; state 0 is the start."""
    steps: list[dict[str, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for letter in text:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and letter not in steps[at]:
            steps[at][letter] = new
            at = link[at]
        if at >= 0:
            target = steps[at][letter]
            if length[at] + 1 == length[target]:
                link[new] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and steps[at].get(letter) == target:
                    steps[at][letter] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return steps


class LanguageModel(NamedTuple):
    languages: list[str]
    samples: list[str]

    def parser(self) -> CrossParser:
        return CrossParser(self)

    def identify(self, docs: DataFrame) -> DataFrame:
        """The columns of ``docs``, which has ``text``, and ``lang_pred``, ``score`` and ``phrase_letters``.

        ``score`` is the winner's share of the probability that the phrase
        counts give to all languages; ``phrase_letters`` is the mean length of
        its phrases. Both are 0 for undetermined texts.
        """
        added = ("lang_pred", "score", "phrase_letters")
        columns = [c for c in docs.columns if c not in added]
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in columns)

        @releasing_memory
        def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parser = self.parser()
            for batch in text_slices(batches, most=ROW_SLICE_BYTES):
                best, score, mean = parser.judge(batch.column("text"))
                names = pa.array([*self.languages, UNDETERMINED]).take(pa.array(best))
                yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in columns} | {"lang_pred": names, "score": pa.array(score), "phrase_letters": pa.array(mean)})

        return docs.select(*[f"`{c}`" for c in columns]).mapInArrow(judge, f"{fields}, lang_pred string, score double, phrase_letters double")


class DenseSteps:
    """Automata as one table with a row for each state and a column for each letter."""

    def __init__(self, automata: list[list[dict[str, int]]], alphabet: list[str]):
        self.width = len(alphabet) + 1  # the last column: characters of no sample
        column = {c: i for i, c in enumerate(alphabet)}
        sizes = [len(a) for a in automata]
        self.starts = np.concatenate([[0], np.cumsum(sizes)])[:-1] * self.width
        # A step holds twice the place of the next state's row, and 1 if a new phrase begins there.
        self.steps = np.empty((sum(sizes), self.width), dtype=np.int32)
        for start, steps in zip(self.starts, automata):
            first = start // self.width
            begin = np.full(self.width, 2 * start + 1)
            for letter, state in steps[0].items():
                if letter in column:
                    begin[column[letter]] = 2 * (start + state * self.width) + 1
            part = self.steps[first : first + len(steps)]
            part[:] = begin
            for state, row in enumerate(steps):
                for letter, target in row.items():
                    if letter in column:
                        part[state, column[letter]] = 2 * (start + target * self.width)
        self.steps = self.steps.ravel()

    def step(self, state: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Twice the next state of each language and text, and 1 if a new phrase begins there."""
        return self.steps[state + codes]


class SparseSteps:
    """Automata as sorted pairs of state and letter, for scripts with thousands of letters."""

    def __init__(self, automata: list[list[dict[str, int]]], alphabet: list[str]):
        self.width = len(alphabet) + 1
        column = {c: i for i, c in enumerate(alphabet)}
        self.starts = np.concatenate([[0], np.cumsum([len(a) for a in automata])])[:-1]
        self.begin = np.repeat(2 * self.starts[:, None] + 1, self.width, axis=1)
        edges = []
        for language, (start, steps) in enumerate(zip(self.starts.tolist(), automata)):
            for letter, target in steps[0].items():
                if letter in column:
                    self.begin[language, column[letter]] = 2 * (start + target) + 1
            edges += [((start + state) * self.width + column[letter], 2 * (start + target)) for state, row in enumerate(steps) for letter, target in row.items() if letter in column]
        self.pairs, self.targets = np.array(sorted(edges), dtype=np.int64).reshape(-1, 2).T.copy()

    def step(self, state: np.ndarray, codes: np.ndarray) -> np.ndarray:
        pairs = state.astype(np.int64) * self.width + codes
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.targets[at], self.begin[:, codes])


class CrossParser:
    """All languages' automata; those with few letters share a table, the others are kept sparse."""

    def __init__(self, model: LanguageModel):
        self.letters = _letters()
        self.languages = len(model.languages)
        self.bits = np.log(max(map(len, model.samples), default=2))
        automata = [suffix_automaton(s) for s in model.samples]
        alphabets = [set(s) - {"\n"} for s in model.samples]
        tabled: list[int] = []
        letters: set[str] = set()
        states = 0
        for i in sorted(range(self.languages), key=lambda i: len(alphabets[i])):
            if (states + len(automata[i])) * (len(letters | alphabets[i]) + 1) > _TABLE_STEPS:
                break
            tabled.append(i)
            letters |= alphabets[i]
            states += len(automata[i])
        sparse = [i for i in range(self.languages) if i not in tabled]
        self.groups = []
        for kind, members in ((DenseSteps, sorted(tabled)), (SparseSteps, sparse)):
            if members:
                alphabet = sorted(set().union(*[alphabets[i] for i in members]))
                codes = np.full(_LAST, len(alphabet), dtype=np.uint8 if len(alphabet) < 255 else np.int32)
                codes[[ord(c) for c in alphabet]] = np.arange(len(alphabet))
                self.groups.append((members, codes, kind([automata[i] for i in members], alphabet)))

    def phrases(self, stream: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
        """Phrases per language and row."""
        row_starts = np.searchsorted(rows, np.arange(n_rows + 1))
        n_blocks = -(-np.diff(row_starts) // BLOCK)
        owner = np.repeat(np.arange(n_rows), n_blocks)
        begins = row_starts[owner] + BLOCK * (np.arange(len(owner)) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks))
        sizes = np.minimum(row_starts[owner + 1] - begins, BLOCK)
        order = np.argsort(-sizes, kind="stable")
        owner, begins, sizes = owner[order], begins[order], sizes[order]
        active = len(owner) - np.searchsorted(sizes[::-1], np.arange(BLOCK), side="right")
        found = np.zeros((self.languages, n_rows))
        for members, code_of, automata in self.groups:
            codes = code_of[stream]
            state = np.repeat(automata.starts[:, None], len(owner), axis=1).astype(np.int32)
            counts = np.ones((len(members), len(owner)), dtype=np.int32)
            for at, n in enumerate(active):
                if not n:
                    break
                step = automata.step(state[:, :n], codes[begins[:n] + at])
                if at:
                    counts[:, :n] += step & 1
                state[:, :n] = step >> 1
            found[members] = [np.bincount(owner, weights=c, minlength=n_rows) for c in counts]
        return found

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        stream, rows = letter_stream(texts, self.letters)
        n = len(texts)
        lettered = np.bincount(rows, weights=stream != 32, minlength=n)
        if not self.languages:
            return np.zeros(n, dtype=np.int64), np.zeros(n), np.zeros(n)
        phrases = self.phrases(stream, rows, n)
        best = phrases.argmin(axis=0)
        least = phrases.min(axis=0)
        # Naming a phrase takes the logarithm of the sample's length.
        share = 1 / np.exp(-np.minimum((phrases - least) * self.bits, 700)).sum(axis=0)
        known = np.bincount(rows, weights=self.letters[stream] == 2, minlength=n) > 0
        return np.where(known, best, self.languages), np.where(known, share, 0.0), np.where(known, lettered / np.maximum(least, 1), 0.0)


def learn_languages(labelled: DataFrame, passages: int = PASSAGES, passage_chars: int = PASSAGE_CHARS) -> LanguageModel:
    """Samples of every language in ``labelled(text, lang)``; rows with a null in either are not used.

    Texts are dealt into ``passages`` groups by a hash, and the one with the
    smallest hash of each group gives a passage, so copies count once.
    """
    rows = labelled.filter("text is not null and lang is not null and text rlike '[^\\\\W\\\\d_]|[^\\\\x00-\\\\x7F]'").select("lang", "text", F.xxhash64("text").alias("hash"))
    chosen = rows.groupBy("lang", F.pmod("hash", F.lit(passages)).alias("group")).agg(F.min("hash").alias("hash")).select("lang", "hash")
    chosen = reliable_checkpoint(chosen)  # at most one row for each language and passage
    if chosen.count() <= _BROADCAST_ROWS:
        chosen = F.broadcast(chosen)
    # Anywhere in the text, so that common openings count no more than the rest.
    place = (F.pmod("hash", F.greatest(F.length("text") - passage_chars, F.lit(0)) + 1) + 1).cast("int")
    taken = rows.join(chosen, ["lang", "hash"]).groupBy("lang", "hash").agg(F.min(F.substring("text", place, F.lit(passage_chars))).alias("text"))
    found = taken.orderBy("lang", "hash").toPandas()
    letters = _letters()
    samples = {}
    for lang, texts in found.groupby("lang")["text"]:
        stream, owner = letter_stream(pa.array(texts, type=pa.string()), letters)
        parts = [stream[owner == i].astype("<u4").tobytes().decode("utf-32-le") for i in range(len(texts))]
        samples[lang] = "\n".join(parts)  # no phrase crosses passages
    return LanguageModel(list(samples), list(samples.values()))
