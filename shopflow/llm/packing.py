"""Best-fit packing of tokenised documents into training sequences.

The plan is made over a histogram of piece lengths, not over documents: best-fit
decreasing handles all pieces of one length together, so planning takes as long
for a billion documents as for a thousand. Each piece then takes the planned
slot that belongs to its rank among the pieces of its length.

A document is its token ids followed by one end id. Longer documents are cut
into pieces of the sequence length; everything else stays whole. A null text
is an empty one, and so becomes a piece of one end id. Repeated rows are packed
as often as they occur.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from itertools import chain, repeat
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.words import ROW_SLICE_BYTES, releasing_memory, split_words, text_slices
from shopflow.session import reliable_checkpoint

SEQUENCE_LENGTH = 4096
END_ID = 1
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
# Distinct words whose ids a task remembers, at about 200 bytes each, give or take those of one slice.
_REMEMBERED = 400_000
# Letters of western European languages, and marks that close a word. An apostrophe may begin an ending such as 's.
_LETTERS = "".join(map(chr, [*range(65, 91), *range(97, 123), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))
_MARKS = punctuation.replace("'", "")
_MARK = re.escape(_MARKS)
_PLAIN = f"[{_LETTERS}]+[{_MARK}]*"
_CLOSING = re.compile(f"(?<=[{_LETTERS}])(?=[{_MARK}])")
# Words that are encoded as one text.
_TOGETHER = 200
# A plan up to this many rows (about 40 bytes each) is sent to every task.
_BROADCAST_ROWS = 200_000


class WordIds:
    """Token ids of words, for a tokenizer that never joins text across white space.

    Most words are letters with closing marks behind them. Preparing those for
    the tokenizer's model costs more than the model itself, and comes down to
    replacing single characters; so they are prepared here, and other words by
    the tokenizer. All ids come from the tokenizer's model.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.whole = Tokenizer.from_str(definition)
        self.prepared = Tokenizer(self.whole.model)
        self.prepared.pre_tokenizer = WhitespaceSplit()
        self.table = str.maketrans({c: "".join(self._pieces(c)) for c in _LETTERS + _MARKS})
        vocabulary, suffix = self.whole.get_vocab(), getattr(self.whole.model, "end_of_word_suffix", None)
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)  # ids that end a part of a word
        self.closes[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        # Whether letters stay together, apart from the marks behind them, each replaced as if it stood alone.
        together = self._pieces(_LETTERS + _MARKS) == [_LETTERS.translate(self.table), _MARKS.translate(self.table)]
        special = [token.content for token in self.whole.get_added_tokens_decoder().values()]
        self.prepares = bool(suffix) and together and not any(re.search(f"^{_PLAIN}$", content) for content in special)
        self._forget()

    def _pieces(self, text: str) -> list[str]:
        text = self.whole.normalizer.normalize_str(text) if self.whole.normalizer else text
        return [piece for piece, _ in self.whole.pre_tokenizer.pre_tokenize_str(text)] if self.whole.pre_tokenizer else [text]

    def _forget(self) -> None:
        self.known: dict[str, int] = {}  # each word's place in starts and sizes
        self.ids = np.zeros(0, dtype="<u4")
        self.starts = self.sizes = np.zeros(0, dtype=np.int64)

    def of(self, words: list[str]) -> list[bytes]:
        """The ids of each word as unsigned 32-bit little-endian numbers."""
        ids, starts, sizes = self.find(pa.array(words, type=pa.string()))
        return [ids[start : start + size].tobytes() for start, size in zip(starts, sizes)]

    def find(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of remembered words, and where the ids of each of ``words`` start there and how many they are."""
        if len(self.known) > _REMEMBERED:
            self._forget()
        texts = words.to_numpy(zero_copy_only=False)
        places = np.fromiter(map(self.known.get, texts, repeat(-1)), dtype=np.int64, count=len(texts))
        new = np.flatnonzero(places < 0)
        if len(new):
            places[new] = np.arange(len(self.known), len(self.known) + len(new))
            self.known.update(zip(texts[new].tolist(), places[new].tolist()))
            self._learn(words.take(pa.array(new)))
        return self.ids, self.starts[places], self.sizes[places]

    def _learn(self, words: pa.Array) -> None:
        texts = words.to_numpy(zero_copy_only=False)
        sizes = np.zeros(len(words), dtype=np.int64)
        plain = pc.match_substring_regex(words, f"^{_PLAIN}$").to_numpy(zero_copy_only=False) & self.prepares
        parts = 1 + pc.match_substring_regex(words, f"[{_MARK}]$").to_numpy(zero_copy_only=False)[plain]
        ids = self._plain_ids(texts[plain].tolist())
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) == parts.sum():
            sizes[plain] = np.diff(ends[np.cumsum(parts) - 1], prepend=0)
        else:  # the vocabulary lacks some letter
            plain[:], ids = False, ids[:0]
        others = [e.ids for e in self.whole.encode_batch_fast(texts[~plain].tolist(), add_special_tokens=False)]
        sizes[~plain] = [len(each) for each in others]
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        starts = np.zeros(len(words), dtype=np.int64)
        starts[order] = len(self.ids) + np.cumsum(sizes[order]) - sizes[order]
        self.ids = np.concatenate([self.ids, ids, np.fromiter(chain.from_iterable(others), dtype="<u4")])
        self.starts, self.sizes = np.append(self.starts, starts), np.append(self.sizes, sizes)

    def _plain_ids(self, words: list[str]) -> np.ndarray:
        """The ids of all words in a row; many words are encoded as one text, which takes less time than one by one."""
        texts = [" ".join(words[i : i + _TOGETHER]) for i in range(0, len(words), _TOGETHER)]
        texts = [_CLOSING.sub(" ", text).translate(self.table) for text in texts]
        found = self.prepared.encode_batch_fast(texts, add_special_tokens=False)
        return np.concatenate([np.zeros(0, dtype="<u4"), *[np.array(e.ids, dtype="<u4") for e in found]])


def _cut(definition: str, sequence_length: int, end_id: int, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    @releasing_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids_of = WordIds(definition)
        end = np.array([end_id], dtype="<u4")
        for batch in text_slices(batches, most=ROW_SLICE_BYTES):
            words = split_words(batch.column("text"), lower=False)
            flat, firsts, sizes = ids_of.find(words.distinct.cast(pa.string()))
            out: dict[str, list] = {k: [] for k in ("doc_id", "piece", "start", "length", "ids_crc32", "ids")}
            for row, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                codes = words.codes[words.row_starts[row] : words.row_starts[row + 1]]
                n = sizes[codes]
                ends = np.cumsum(n)
                where = np.arange(int(n.sum())) + np.repeat(firsts[codes] - ends + n, n)
                ids = np.append(flat[where], end)
                for piece, start in enumerate(range(0, len(ids), sequence_length)):
                    part = ids[start : start + sequence_length]
                    data = part.tobytes()
                    for key, value in zip(out, (doc_id, piece, start, len(part), zlib.crc32(data), part if with_ids else None)):
                        out[key].append(value)
            kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "ids": pa.list_(pa.int32())}
            names = [k for k in out if with_ids or k != "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(out[k], type=kinds.get(k, pa.int64())) for k in names], names=names)

    return cut


def best_fit_plan(counts: dict[int, int], sequence_length: int = SEQUENCE_LENGTH) -> pd.DataFrame:
    """Slots for ``counts[length]`` pieces of each length, by best fit with decreasing lengths.

    Each row places the pieces of one length with ranks ``rank`` up to
    ``rank + n``: ``stacked`` of them one after the other in each sequence,
    beginning at sequence ``first`` and place ``offset``.
    """
    rows: list[tuple[int, int, int, int, int, int]] = []
    open_at: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, number of sequences)
    levels: list[int] = []  # the keys of open_at, in order
    sequences = 0

    def leave(free: int, first: int, number: int) -> None:
        if free and number:
            if free not in open_at:
                open_at[free] = []
                insort(levels, free)
            open_at[free].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(levels, length)
            if at < len(levels):
                free = levels[at]
                first, number = open_at[free].pop()
                if not open_at[free]:
                    del open_at[free], levels[at]
            else:
                free, first = sequence_length, sequences
                number = -(-left // (sequence_length // length))
                sequences += number
            stacked = free // length
            full = min(number, left // stacked)
            taken = full * stacked
            if taken:
                rows.append((length, rank, taken, stacked, first, sequence_length - free))
                leave(free - stacked * length, first, full)
            rest = left - taken if full < number else 0
            if rest:  # fewer than a full stack
                rows.append((length, rank + taken, rest, rest, first + full, sequence_length - free))
                leave(free - rest * length, first + full, 1)
            leave(free, first + full + bool(rest), number - full - bool(rest))
            rank, left = rank + taken + rest, left - taken - rest
    return pd.DataFrame(rows, columns=["length", "rank", "n", "stacked", "first", "offset"], dtype="int64")


def pack_documents(docs: DataFrame, tokenizer: str, sequence_length: int = SEQUENCE_LENGTH, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """One row per piece: where it starts in its document, and its sequence and place there.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer`` is the path of a
    tokenizer definition that drops white space. ``with_ids`` adds the token
    ids themselves. Sequences are numbered from 0 and have no gaps.
    """
    with open(tokenizer, encoding="utf-8") as source:
        definition = source.read()
    spark = docs.sparkSession
    schema = _PIECES + (", ids array<int>" if with_ids else "")
    pieces = reliable_checkpoint(docs.select("doc_id", "text").mapInArrow(_cut(definition, sequence_length, end_id, with_ids), schema))
    # Pieces of one length may be a large share of all, so they are ranked in several groups that follow each other.
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = dealt.groupBy("length", "_group").agg(F.count("*").alias("_size"))
    # At most sequence_length rows.
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_size").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("_rank", F.row_number().over(within) - 1).join(bases, ["length", "_group"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_base"))
    slots = best_fit_plan(counts, sequence_length)
    plan = spark.createDataFrame(slots, "length long, rank long, n long, stacked long, first long, offset long").alias("plan")
    if len(slots) <= _BROADCAST_ROWS:
        plan = F.broadcast(plan)
    into = F.col("_rank") - F.col("plan.rank")
    here = (F.col("p.length") == F.col("plan.length")) & (into >= 0) & (into < F.col("plan.n"))
    return ranked.alias("p").join(plan, here).select(
        "doc_id", "piece", "start", "p.length", "ids_crc32", *(["ids"] if with_ids else []),
        (F.col("first") + F.floor(into / F.col("stacked"))).alias("sequence_id"),
        (F.col("offset") + into % F.col("stacked") * F.col("p.length")).alias("offset"),
    )
