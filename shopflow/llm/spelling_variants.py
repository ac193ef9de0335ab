"""Spelling variants: words one edit apart, and the form that each rare word is probably meant as.

All words lie in a trie, stored as a table of edges (node, letter, child). A frontier
of states (word, position, node, edits) is joined with the edges once a level.
A state that has made its one edit must follow its word's letters from there on;
those that come to the end of their word are its neighbours.

Near the root nearly every letter follows every other, so edits there would branch
widely. Each word is therefore in the trie twice, forwards and backwards, and edits
are tried in the far half only: an edit in one half leaves the other half intact.
Nodes are numbered by a hash of their letters, and found pairs are compared in full.

A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case.
Null and empty texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.words import Words, split_words, text_bytes, text_slices
from shopflow.session import reliable_checkpoint

# Longer words are compared by what is left of them without one letter, as a level for each letter would take too long.
TRIE_LETTERS = 40

_LATIN = np.zeros(256, dtype=bool)
_LATIN[[*range(65, 91), *range(97, 123)]] = True
_LEAD = 0xC3  # first of the two UTF-8 bytes of U+00C0 to U+00FF


def letter_bytes(data: np.ndarray) -> np.ndarray:
    """Which UTF-8 bytes belong to a letter."""
    accented = data == _LEAD
    letters = _LATIN[data] | accented
    letters[1:] |= accented[:-1]
    return letters


def letter_runs(texts: pa.Array) -> Words:
    """The words of each text."""
    data, bounds = text_bytes(texts)
    spaced = np.where(letter_bytes(data), data, np.uint8(32))
    return split_words(pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(spaced)]))


def count_words(docs: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n``, how often it occurs in the texts of ``docs``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            runs = letter_runs(batch.column("text"))
            words = runs.distinct.cast(pa.string())
            long = pc.greater_equal(pc.utf8_length(words), min_letters)
            times = pa.array(np.bincount(runs.codes, minlength=len(words)), type=pa.int64())
            yield pa.RecordBatch.from_arrays([words.filter(long), times.filter(long)], names=["word", "n"])

    found = docs.select("text").mapInArrow(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _node(depth: Column) -> Column:
    """The trie node of the first letters of a word; the mark of its direction comes before them."""
    return F.xxhash64(F.substring("spelled", F.lit(1), depth + 1))


def _letter(place: Column) -> Column:
    """The letter behind ``place`` letters, or a full stop at the end of the word."""
    return F.substring(F.concat("spelled", F.lit(".")), place + 2, F.lit(1))


def _trie_pairs(words: DataFrame) -> DataFrame:
    """``word`` and ``near``, for words of up to ``TRIE_LETTERS`` letters."""
    size = F.length("word")
    there = words.select(F.concat(F.lit(">"), "word").alias("spelled"), size.alias("size"), F.floor(size / 2).cast("int").alias("half"))
    back = words.select(F.concat(F.lit("<"), F.reverse("word")).alias("spelled"), size.alias("size"), F.ceil(size / 2).cast("int").alias("half"))
    both = reliable_checkpoint(there.union(back))

    # A neighbour may be a letter shorter or longer, so its half may end one letter sooner or later.
    depth = F.col("depth")
    steps = both.select("spelled", "half", F.explode(F.sequence(F.col("half") - 1, F.col("size") - 1)).alias("depth"))
    steps = steps.select(_node(depth).alias("node"), _letter(depth).alias("letter"), _node(depth + 1).alias("child"), _letter(depth + 1).alias("next"), (depth - F.col("half")).alias("level"))
    edges = steps.groupBy("node", "letter", "child").agg(F.min("level").alias("first"), F.max("level").alias("last"), F.array_join(F.collect_set("next"), "").alias("then"))
    edges = reliable_checkpoint(edges)

    levels = both.agg(F.max(F.col("size") - F.col("half"))).first()[0]
    place, states, ended, frontier = F.col("place"), ["spelled", "place", "node", "edits"], [], None
    at_end = F.length("spelled") == place + 1
    for level in range((levels or 0) + 1):
        reached = F.col("half") + level
        unedited = both.filter(reached <= F.col("size")).select("spelled", reached.alias("place"), _node(reached).alias("node"), F.lit(0).alias("edits"))
        deleted = unedited.filter(~at_end).select("spelled", (place + 1).alias("place"), "node", F.lit(1).alias("edits"))
        ended.append(deleted.filter(at_end))
        moving = unedited.union(deleted.filter(~at_end))
        if frontier is not None:
            moving = moving.union(frontier.filter(~at_end))
        near_edges = edges.filter((F.col("first") <= level + 1) & (F.col("last") >= level - 1)).select("node", "letter", "child", "then")
        follows = F.col("letter") == _letter(place)
        moved = moving.join(near_edges, "node").filter(F.when(F.col("edits") == 0, ~follows).otherwise(follows))
        # The first edit puts the edge's letter before the word's own one, or in place of it.
        places = F.when((F.col("edits") == 0) & ~at_end, F.array(place, place + 1)).when(F.col("edits") == 0, F.array(place)).otherwise(F.array(place + 1))
        moved = moved.select("spelled", F.explode(places).alias("place"), F.col("child").alias("node"), F.lit(1).alias("edits"), "then")
        # A state whose next letter leads nowhere ends here.
        frontier = reliable_checkpoint(moved.filter(F.contains("then", _letter(place))).select(states))
        ended.append(frontier.filter(at_end))
    ends = both.select(F.xxhash64("spelled").alias("node"), F.col("spelled").alias("near"))
    word = lambda c: F.when(F.col(c).startswith("<"), F.reverse(F.substring(c, 2, TRIE_LETTERS))).otherwise(F.substring(c, 2, TRIE_LETTERS))
    return reduce(DataFrame.union, ended).select("spelled", "node").join(ends, "node").select(word("spelled").alias("word"), word("near").alias("near"))


def _long_pairs(words: DataFrame) -> DataFrame:
    """``word`` and ``near`` for long words: equal without one letter in the same place, or one equal to the other without a letter."""
    place = F.explode(F.sequence(F.lit(1), F.length("word"))).alias("place")
    cut = F.xxhash64(F.concat(F.substring("word", F.lit(1), F.col("place") - 1), F.substring("word", F.col("place") + 1, F.length("word"))))
    shorter = words.select("word", place).select("word", "place", cut.alias("rest"))
    replaced = shorter.join(shorter.withColumnRenamed("word", "near"), ["place", "rest"]).select("word", "near")
    deleted = shorter.join(words.select(F.xxhash64("word").alias("rest"), F.col("word").alias("near")), "rest").select("word", "near")
    return replaced.union(deleted).union(deleted.select(F.col("near").alias("word"), F.col("word").alias("near")))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` of ``words(word)``, both ways round, that differ by one inserted, deleted or replaced letter."""
    words = words.select("word")
    size = F.length("word")
    pairs = _trie_pairs(words.filter(size <= TRIE_LETTERS))
    # A neighbour of a long word may be as long as the trie's longest.
    longer = _long_pairs(words.filter(size >= TRIE_LETTERS))
    return pairs.union(longer).distinct().filter(F.levenshtein("word", "near", 1) == 1)


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the last of the forms that follow each other from the word."""
    found = forms.select("word", F.col("form").alias("root"))
    while True:
        beyond = found.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        further = reliable_checkpoint(found.join(beyond, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), "beyond"))
        found = further.select("word", "root")
        if further.filter("beyond is not null").isEmpty():
            return found


def spelling_variants(docs: DataFrame, times: int = 10) -> DataFrame:
    """One row per word of ``docs(text)`` with at least seven letters and two occurrences.

    ``form`` is the word's most frequent neighbour (the first by code points, of
    several) if it is at least ``times`` as frequent, else null; ``root`` is what
    following the forms leads to. ``n``, ``n_near`` and ``form_n`` count the word,
    its neighbours and its form.
    """
    words = reliable_checkpoint(count_words(docs))
    pairs = near_words(words)
    counted = pairs.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = counted.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    likely = -F.col("best.col1") >= times * F.col("n")
    known = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(likely, F.col("best.near")).alias("form"), F.when(likely, -F.col("best.col1")).alias("form_n")
    )
    known = reliable_checkpoint(known)
    roots = _roots(known.filter("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
