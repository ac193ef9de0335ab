"""Language-model scores of texts by class-based bigrams.

Words belong to classes, and a text's probability is that of its sequence of
classes times that of each word within its class. Exchange clustering assigns
the classes: each word in turn moves to the class with which the training
text's class bigrams become likeliest, until few move.

Clustering works on units. Every word seen often enough is a unit of its own, so
their number grows with the vocabulary, and so does the number of classes. Only
words too rare to cluster, or unknown, belong to the unit of their last two
bytes. The most frequent units are clustered first, on one table. From then on
each sweep is a job: it reads how often a unit stands before and after each
class, and moves it to the best one. The table of class bigrams then changes by
what the moved units bring along. The first sweep places all units, and later
ones take them in turns. All units of a sweep see the classes as they were
before it, and the likeliest classes of all sweeps stay.

Tasks know a unit by a 64-bit hash of its word. The most frequent words' counts
are sent to the tasks, and all others are met by a join.

Words are runs of characters other than white space with A-Z in lower case,
and each text ends with one end token. Null and empty texts have that token only.
Within a class of N tokens and V distinct words, a word seen c times has the
probability (c + 1) / (N + V + 1), which leaves one share for unseen words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.words import Words, split_words, sums_by_row, text_bytes, text_slices
from shopflow.session import fresh_folder, reliable_checkpoint

N_CLASSES = 48  # at least
# Words seen so often are units of their own.
LEAST_TIMES = 5
# Word units that are clustered first, units of word endings, and words whose counts are sent to the tasks.
OWN_UNITS, ENDING_UNITS, SENT_COUNTS = 1_000, 300, 100_000
END = b" "  # no word holds a space
# After all units are placed, each sweep moves one unit in so many: if all moved at once, those that belong together would part.
_SWEEPS, _TURNS = 12, 4
# Pairs of tokens that a task holds before it passes on their counts, and tokens from which a unit's neighbours stay in several rows.
_HELD_PAIRS, _CROWDED = 2_000_000, 100_000
# Numbers that a task holds at once while it looks for the best classes.
_HELD_NUMBERS = 200_000
# Counts up to this one gain likelihood by a table.
_TABLED_STEPS = 16
_NEIGHBOURS = "unit int, part int, others binary, times binary"
_COLUMNS = ["unit", "part", "others", "times"]


def hash_words(words: pa.Array) -> np.ndarray:
    return hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False).view(np.int64)


class Units(NamedTuple):
    """The unit of every word: its place among the sorted hashes, or after them that of its ending."""

    own: np.ndarray
    endings: int

    def of(self, words: pa.Array) -> np.ndarray:
        hashes = hash_words(words)
        at = np.minimum(np.searchsorted(self.own, hashes), len(self.own) - 1)
        other = np.flatnonzero(self.own[at] != hashes)
        data, bounds = text_bytes(words)
        last = bounds[1:][other] - 1
        before = np.where(last > bounds[:-1][other], data[last - 1], 0).astype(np.int64)
        at[other] = len(self.own) + (before * 256 + data[last]) % self.endings
        return at

    def __len__(self) -> int:
        return len(self.own) + self.endings


def _with_ends(words: Words, of_words: np.ndarray, of_end) -> tuple[np.ndarray, np.ndarray]:
    """One value per token, the end of each text included, and where each text begins."""
    return np.insert(of_words[words.codes], words.row_starts[1:], of_end), words.row_starts + np.arange(len(words.row_starts))


def count_words(texts: DataFrame) -> DataFrame:
    """``word``, ``c`` of all distinct tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column("text"))
            times = np.bincount(words.codes, minlength=len(words.distinct)).astype(np.int64)
            distinct = pa.concat_arrays([words.distinct, pa.array([END], type=pa.binary())])
            yield pa.RecordBatch.from_arrays([distinct, pa.array(np.append(times, batch.num_rows))], names=["word", "c"])

    return texts.select("text").mapInArrow(count, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def _packed(rows: np.ndarray, others: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The distinct numbers in ``rows``, which are in order, and the neighbours and counts of each as bytes."""
    found, starts = np.unique(rows, return_index=True)
    ends = np.append(starts, len(rows))
    columns = (others.astype("<i4"), times.astype("<i8"))
    return found, [
        pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer((ends * x.itemsize).astype(np.int32)), pa.py_buffer(x)]) for x in columns
    ]


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The units of a batch, and for each neighbour its row, its number and how often it occurs."""
    others, bounds = text_bytes(batch.column("others"))
    times, _ = text_bytes(batch.column("times"))
    rows = np.repeat(np.arange(batch.num_rows), np.diff(bounds) // 4)
    return batch.column("unit").to_numpy(), rows, others.view("<i4"), times.view("<i8")


def unit_neighbours(texts: DataFrame, units: Units, parts: np.ndarray) -> DataFrame:
    """The units beside each unit, in one or more rows.

    ``others`` holds 32-bit numbers, and ``times`` 64-bit counts. Number 2u is
    unit u after this one, and 2u + 1 is unit u before it. The end token also
    precedes each text. A unit's rows are dealt over as many ``parts`` as
    given, from 1 on; all of part 0 belongs together.
    """
    size = len(units)

    def rows(held: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(held), return_counts=True)
        first, second = pairs // size, pairs % size
        unit, others = np.concatenate([first, second]), np.concatenate([2 * second, 2 * first + 1])
        order = np.argsort(unit, kind="stable")
        found, cells = _packed(unit[order], others[order], np.concatenate([n, n])[order])
        dealt = int(pairs.sum() & 0x7FFFFFFF) % np.maximum(parts[found], 1) + 1
        return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int32)) for x in (found, np.where(parts[found], dealt, 0))] + cells, names=_COLUMNS)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, held = units.of(pa.array([END], type=pa.binary()))[0], []
        for batch in text_slices(batches):
            words = split_words(batch.column("text"))
            stream, _ = _with_ends(words, units.of(words.distinct), end)
            held.append(np.insert(stream[:-1], 0, end) * size + stream)
            if sum(map(len, held)) > _HELD_PAIRS:
                yield rows(held)
                held = []
        if held:
            yield rows(held)

    return texts.select("text").mapInArrow(find, _NEIGHBOURS)


def _united(neighbours: DataFrame) -> DataFrame:
    """One row for each unit and part, with each neighbour once."""

    def unite(batch: pa.RecordBatch, groups: np.ndarray) -> pa.RecordBatch:
        _, rows, others, times = _entries(batch)
        span = int(others.max()) + 1
        keys, place = np.unique(groups[rows] * span + others, return_inverse=True)
        found, cells = _packed(keys // span, keys % span, np.bincount(place, weights=times))
        leaders = pa.array(np.searchsorted(groups, found))
        return pa.RecordBatch.from_arrays([batch.column(name).take(leaders) for name in ("unit", "part")] + cells, names=_COLUMNS)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = pa.Table.from_batches([*held, batch]).combine_chunks().to_batches()[0]
            unit, part = batch.column("unit").to_numpy(), batch.column("part").to_numpy()
            groups = np.append(0, np.cumsum((np.diff(unit) != 0) | (np.diff(part) != 0)))
            # The last group may go on in the next batch.
            last = int(np.searchsorted(groups, groups[-1]))
            if last:
                yield unite(batch.slice(0, last), groups[:last])
            held = [batch.slice(last)]
        if held:
            yield unite(held[0], np.zeros(held[0].num_rows, dtype=np.int64))

    return neighbours.repartition("unit", "part").sortWithinPartitions("unit", "part").mapInArrow(find, _NEIGHBOURS)


def _stored_by_turn(neighbours: DataFrame) -> DataFrame:
    """The same rows from compressed files, those of each turn apart."""
    spark, path = neighbours.sparkSession, fresh_folder(neighbours.sparkSession, "neighbours")
    neighbours.withColumn("turn", F.col("unit") % _TURNS).write.partitionBy("turn").option("compression", "zstd").parquet(path)
    return spark.read.schema(_NEIGHBOURS + ", turn int").parquet(path)


def _summed_pairs(neighbours: DataFrame, pairs_of: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]], n_groups: int) -> np.ndarray:
    """A table of pairs of groups, where a pair's number is its first group times ``n_groups`` plus its second."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_groups * n_groups)
        for batch in batches:
            for pairs, n in pairs_of(batch):
                total += np.bincount(pairs, weights=n, minlength=len(total))
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs].astype(np.int64))], names=["pair", "n"])

    found = neighbours.select(*_COLUMNS).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(n_groups * n_groups)
    table[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return table.reshape(n_groups, n_groups)


def count_pairs(neighbours: DataFrame, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """How often each group of units follows each other one."""

    def pairs_of(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        unit, rows, others, times = _entries(batch)
        after = np.flatnonzero(others & 1 == 0)
        yield groups[unit[rows[after]]] * n_groups + groups[others[after] >> 1], times[after]

    return _summed_pairs(neighbours, pairs_of, n_groups)


def changed_pairs(neighbours: DataFrame, old: np.ndarray, new: np.ndarray, n_groups: int) -> np.ndarray:
    """What ``count_pairs`` gains when groups change from ``old`` to ``new``, from the rows of units that moved."""
    moved = old != new

    def pairs_of(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        unit, rows, others, times = _entries(batch.filter(pa.array(moved[batch.column("unit").to_numpy()])))
        mine, theirs, before = unit[rows], others >> 1, others & 1 == 1
        # Two moved units have their pair in both rows; it counts in that of the first.
        kept = np.flatnonzero(~(before & moved[theirs]))
        first, second = np.where(before, theirs, mine)[kept], np.where(before, mine, theirs)[kept]
        yield old[first] * n_groups + old[second], -times[kept]
        yield new[first] * n_groups + new[second], times[kept]

    return _summed_pairs(neighbours, pairs_of, n_groups)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def step_gains(between: np.ndarray) -> np.ndarray:
    """What x log x of each class bigram gains when its count grows by 1, 2 and so on, up to a few."""
    most = min(_TABLED_STEPS, max(1, 4_000_000 // between.size))
    return np.stack([_xlogx(between + n) - _xlogx(between) for n in range(1, most + 1)])


def _add_cells(
    gain: np.ndarray, counts: np.ndarray, chosen: np.ndarray, change: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
) -> None:
    """Adds to each unit's row of ``gain`` what each ``chosen`` cell of ``counts`` changes there, for so many cells at once as fit ``_HELD_NUMBERS``."""
    unit, beside = np.nonzero(chosen)
    step = max(1, _HELD_NUMBERS // gain.shape[1])
    for at in range(0, len(unit), step):
        some, others = unit[at : at + step], beside[at : at + step]
        starts = np.flatnonzero(np.diff(some, prepend=-1))
        gain[some[starts]] += np.add.reduceat(change(some, others, counts[some, others]), starts, axis=0)


def best_classes(
    between: np.ndarray, old: np.ndarray, out: np.ndarray, into: np.ndarray, itself: np.ndarray, gains: tuple[np.ndarray, np.ndarray] | None = None
) -> np.ndarray:
    """The class with which the class bigrams become likeliest if one unit alone moves, for each of several units.

    ``out`` and ``into`` count a unit's neighbours after and before it by class,
    without the unit ``itself``. The last class is only left, never joined.
    ``gains`` are the ``step_gains`` of ``between`` turned over and as it is, for callers with many units.
    Most units have few neighbours, so the work follows their number and not that of all pairs of classes.
    """
    each = np.arange(len(old))
    gain = np.zeros(out.shape)
    gains = gains or (step_gains(between.T), step_gains(between))
    for table, steps, mine, theirs in ((between.T, gains[0], out, into), (between, gains[1], into, out)):
        # Most counts are small. Away from the unit's own class, they gain what the steps say.
        few = np.where(mine <= len(steps), mine, 0)
        few[each, old] = 0
        # Neighbours met once are the most, and one product adds them all.
        gain += (few == 1).astype(float) @ steps[0]
        _add_cells(gain, few, few > 1, lambda unit, beside, n: steps[n.astype(np.int64) - 1, beside])
        # Where the unit is already, its neighbours count in the table.
        unit, beside = np.nonzero(few)
        n, home = few[unit, beside], old[unit]
        with_it = table[beside, home]
        change = _xlogx(with_it) - _xlogx(with_it - n) - steps[n.astype(np.int64) - 1, beside, home]
        gain[each, old] += np.bincount(unit, weights=change, minlength=len(old))

        def changed(unit: np.ndarray, beside: np.ndarray, n: np.ndarray) -> np.ndarray:
            # Row by row, the counts of all classes with one neighbouring class, less what the unit itself adds.
            base = table[beside]
            base[np.arange(len(unit)), old[unit]] -= n
            own = np.flatnonzero(beside == old[unit])
            base[own] -= theirs[unit[own]]
            base[own, old[unit[own]]] -= itself[unit[own]]
            return _xlogx(base + n[:, None]) - _xlogx(base)

        _add_cells(gain, mine, mine > few, changed)
    # A class's count with itself gains apart from that only if the unit stands on both sides of it, or beside itself.
    unit, joined = np.nonzero(((out > 0) & (into > 0)) | (itself > 0)[:, None])
    after, before, again = out[unit, joined], into[unit, joined], itself[unit]
    corner = between[joined, joined] - np.where(joined == old[unit], after + before + again, 0)
    gain[unit, joined] += _xlogx(corner + after + before + again) - _xlogx(corner + after) - _xlogx(corner + before) + _xlogx(corner)
    for sums, mine in ((between.sum(axis=1), out), (between.sum(axis=0), into)):
        # Units that occur equally often change the classes' sums alike, except for their own class.
        number = mine.sum(axis=1) + itself
        numbers, alike = np.unique(number, return_inverse=True)
        gain -= (_xlogx(sums + numbers[:, None]) - _xlogx(sums))[alike]
        home = sums[old]
        gain[each, old] += _xlogx(home + number) - 2 * _xlogx(home) + _xlogx(home - number)
    return gain[:, :-1].argmax(axis=1)


def _by_class(batch: pa.RecordBatch, classes: np.ndarray, n_classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The units of a batch, their neighbours after and before them by class, and how often they follow themselves."""
    unit, rows, others, times = _entries(batch)
    same = others >> 1 == unit[rows]
    itself = np.bincount(rows, weights=times * (same & (others & 1 == 0)), minlength=len(unit))
    place = (rows * 2 + (others & 1)) * n_classes + classes[others >> 1]
    sides = np.bincount(place, weights=times * ~same, minlength=len(unit) * 2 * n_classes).reshape(len(unit), 2, n_classes)
    return unit, sides[:, 0], sides[:, 1], itself


def _slices(batch: pa.RecordBatch, n_classes: int) -> Iterator[pa.RecordBatch]:
    """So few units at once that their neighbours by class fit ``_HELD_NUMBERS``."""
    step = max(1, _HELD_NUMBERS // n_classes)
    return (batch.slice(start, step) for start in range(0, batch.num_rows, step))


def _summed(classes: np.ndarray, n_classes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Shortens rows of neighbours: a class stands for its units, numbered after all units."""
    first = len(classes) - n_classes
    numbers = np.concatenate([2 * (first + np.arange(n_classes)), 2 * (first + np.arange(n_classes)) + 1, [0]])

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in _slices(batch, n_classes):
                unit, out, into, itself = _by_class(some, classes, n_classes)
                table = np.column_stack([out, into, itself])
                row, column = np.nonzero(table)
                found, cells = _packed(row, np.where(column < 2 * n_classes, numbers[column], 2 * unit[row]), table[row, column])
                yield pa.RecordBatch.from_arrays([pa.array(unit[found]), pa.array(np.zeros(len(found), dtype=np.int32)), *cells], names=_COLUMNS)

    return shorten


def _moves(classes: np.ndarray, between: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = step_gains(between.T), step_gains(between)
        for batch in batches:
            for some in _slices(batch, len(between)):
                unit, out, into, itself = _by_class(some, classes, len(between))
                best = best_classes(between, classes[unit], out, into, itself, gains)
                yield pa.RecordBatch.from_arrays([pa.array(unit), pa.array(best.astype(np.int32))], names=["unit", "class"])

    return move


def cluster_units(neighbours: DataFrame, n_units: int, first: np.ndarray, n_classes: int, sweeps: int = _SWEEPS) -> tuple[np.ndarray, np.ndarray]:
    """The class of each unit and the table of class bigrams; ``first`` are the units to begin with."""
    neighbours = _stored_by_turn(_united(neighbours))
    # Until they are placed, all other units share one more class.
    place = np.full(n_units, len(first))
    place[first] = np.arange(len(first))
    bigrams = count_pairs(neighbours, place, len(first) + 1)
    classes = np.full(n_units, n_classes)
    classes[first] = exchange_clustering(bigrams[:-1, :-1], n_classes)
    member = np.eye(n_classes + 1)[np.append(classes[first], n_classes)]
    between = member.T @ bigrams @ member
    best, most = (classes, np.zeros((n_classes, n_classes))), -np.inf
    for sweep in range(sweeps + 1):
        likelihood = _xlogx(between).sum() - _xlogx(between.sum(axis=0)).sum() - _xlogx(between.sum(axis=1)).sum()
        gained = likelihood - most
        if (classes < n_classes).all():
            if gained > 0:
                best, most = (classes, between[:-1, :-1]), likelihood
            if gained < between.sum() / 1_000:
                break
        if sweep == sweeps:
            break
        numbered = np.append(classes, np.arange(n_classes + 1))
        turn = neighbours.filter(F.col("turn") == sweep % _TURNS) if sweep else neighbours
        short = _united(turn.filter("part > 0").select(*_COLUMNS).mapInArrow(_summed(numbered, n_classes + 1), _NEIGHBOURS))
        moved = turn.filter("part = 0").select(*_COLUMNS).unionByName(short).mapInArrow(_moves(numbered, between), "unit int, class int").toArrow()
        old, classes = classes, classes.copy()
        classes[moved.column("unit").to_numpy()] = moved.column("class").to_numpy()
        between = between + changed_pairs(turn, old, classes, n_classes + 1)
    return best


def exchange_clustering(bigrams: np.ndarray, n_classes: int, sweeps: int = _SWEEPS) -> np.ndarray:
    """The class of each unit."""
    size = len(bigrams)
    right, left = bigrams.sum(axis=1), bigrams.sum(axis=0)
    # The most frequent units open the classes and the others follow in turn.
    classes = np.empty(size, dtype=np.int64)
    classes[np.argsort(-left, kind="stable")] = np.arange(size) % n_classes
    member = np.eye(n_classes)[classes]
    between = member.T @ bigrams @ member
    follow, precede = bigrams @ member, bigrams.T @ member  # unit to class, and class to unit
    rows, columns = right @ member, left @ member

    for _ in range(sweeps):
        moved = 0
        for unit in np.argsort(-left, kind="stable"):
            if not left[unit] and not right[unit]:
                continue
            old, itself = classes[unit], bigrams[unit, unit]
            out, into = follow[unit].copy(), precede[unit].copy()
            out[old] -= itself
            into[old] -= itself
            between[old, :] -= out
            between[:, old] -= into
            between[old, old] -= itself
            rows[old] -= right[unit]
            columns[old] -= left[unit]
            # What the likelihood gains when the unit joins each class.
            gain = (_xlogx(between + out) - _xlogx(between)).sum(axis=1) + (_xlogx(between.T + into) - _xlogx(between.T)).sum(axis=1)
            corner = np.diag(between)
            gain += _xlogx(corner + out + into + itself) - _xlogx(corner + out) - _xlogx(corner + into) + _xlogx(corner)
            gain -= _xlogx(rows + right[unit]) - _xlogx(rows) + _xlogx(columns + left[unit]) - _xlogx(columns)
            new = int(np.argmax(gain))
            between[new, :] += out
            between[:, new] += into
            between[new, new] += itself
            rows[new] += right[unit]
            columns[new] += left[unit]
            if new != old:
                moved += 1
                classes[unit] = new
                follow[:, old] -= bigrams[:, unit]
                follow[:, new] += bigrams[:, unit]
                precede[:, old] -= bigrams[unit, :]
                precede[:, new] += bigrams[unit, :]
        if moved < size / 100:
            break
    return classes


def score_texts(docs: DataFrame, training: Column, n_classes: int | None = None) -> DataFrame:
    """Word-level base score and class-bigram score of every row of ``docs(doc_id, text)``.

    ``training`` is a condition on the columns of ``docs`` that says which rows
    the model learns from. Without ``n_classes``, their number follows from that of the units. Returns ``doc_id``, ``trained``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, and log10 probabilities
    ``base_score`` (words alone, add-one) and ``score`` (the model's).
    """
    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("trained"))
    learned = rows.filter("trained")
    counts = reliable_checkpoint(count_words(learned))
    is_end = F.col("word") == F.encode(F.lit(END.decode()), "UTF-8")
    sent = counts.orderBy(is_end.desc(), F.desc("c"), "word").limit(SENT_COUNTS).toArrow()
    frequent = dict(zip(sent.column("word").to_pylist(), sent.column("c").to_pylist()))
    often = counts.filter((F.col("c") >= LEAST_TIMES) & ~is_end).mapInArrow(_hashed, "hash long, c long").toArrow()
    # The end token is a unit even if nothing was learned.
    hashes = np.append(often.column("hash").to_numpy(), hash_words(pa.array([END], type=pa.binary())))
    own, place, words_each = np.unique(hashes, return_inverse=True, return_counts=True)
    units = Units(own, ENDING_UNITS)
    times = np.bincount(place, weights=np.append(often.column("c").to_numpy(), frequent.get(END, 0)), minlength=len(units))
    words_each = np.append(words_each, np.zeros(ENDING_UNITS, dtype=np.int64))
    words_each[place[-1]] = END in frequent
    rare = counts.filter((F.col("c") < LEAST_TIMES) & ~is_end).mapInArrow(_unit_of_words(units), "unit long, c long")
    rare = rare.groupBy("unit").agg(F.sum("c").alias("n"), F.count("*").alias("v")).toPandas()  # a row for each ending
    np.add.at(times, rare["unit"], rare["n"])
    np.add.at(words_each, rare["unit"], rare["v"])
    n_classes = n_classes or max(N_CLASSES, round(np.sqrt(len(own)) / 4))
    first = np.append(np.argsort(-times[: len(own)], kind="stable")[:OWN_UNITS], np.arange(len(own), len(units)))
    parts = np.where(times > _CROWDED, np.ceil(times / _CROWDED), 0).astype(np.int64)
    classes, between = cluster_units(unit_neighbours(learned, units, parts), len(units), first, n_classes)
    steps = np.log10((between + 0.5) / (between.sum(axis=1, keepdims=True) + 0.5 * n_classes))
    in_class = np.column_stack([np.bincount(classes, weights=x, minlength=n_classes) for x in (times, words_each)])
    total, distinct = in_class.sum(axis=0)
    shares = np.log10(in_class.sum(axis=1) + 1)

    measured = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", "trained").mapInArrow(
        _walk(units, classes, steps, shares, frequent),
        "row long, doc_id long, trained boolean, n_tokens long, n_sent long, seen double, path double, words array<binary>, times array<int>",
    )
    # A text's other words meet their counts one row per distinct word.
    measured = reliable_checkpoint(measured)
    rest = measured.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select("row", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
    met = rest.join(counts, "word").groupBy("row").agg(F.sum("times").alias("n_met"), F.sum(F.col("times") * F.log10(F.col("c") + 1)).alias("seen_met"))
    scored = measured.drop("words", "times").join(met, "row", "left").withColumn("_seen", F.col("seen") + F.coalesce("seen_met", F.lit(0.0)))
    return scored.select(
        "doc_id", "trained", "n_tokens", (F.col("n_sent") + F.coalesce("n_met", F.lit(0))).alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("_seen") - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))).alias("base_score"), (F.col("_seen") + F.col("path")).alias("score"),
    )


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(hash_words(batch.column("word"))), batch.column("c")], names=["hash", "c"])


def _unit_of_words(units: Units) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(units.of(batch.column("word"))), batch.column("c")], names=["unit", "c"])

    return find


def _walk(units: Units, classes: np.ndarray, steps: np.ndarray, shares: np.ndarray, frequent: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Follows each text through its classes and adds up what the sent counts tell."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end_class = classes[units.of(pa.array([END], type=pa.binary()))[0]]
        for batch in text_slices(batches):
            words = split_words(batch.column("text"))
            distinct = words.distinct.to_pylist()
            stream, starts = _with_ends(words, classes[units.of(words.distinct)], end_class)
            path = steps[np.insert(stream[:-1], 0, end_class), stream] - shares[stream]
            times = np.array([frequent.get(w, 0) for w in distinct], dtype=np.int64)
            known, _ = _with_ends(words, times, frequent.get(END, 0))
            others = np.flatnonzero(times[words.codes] == 0)
            # The other words, once for each text that has them.
            keys, n = np.unique(words.rows()[others] * len(distinct) + words.codes[others], return_counts=True)
            offsets = pa.array(np.searchsorted(keys, np.arange(batch.num_rows + 1) * max(len(distinct), 1)).astype(np.int32))
            found = {
                "n_tokens": pa.array(np.diff(starts)), "n_sent": pa.array(sums_by_row((known > 0).astype(np.int64), starts)),
                "seen": pa.array(sums_by_row(np.log10(known + 1.0), starts)), "path": pa.array(sums_by_row(path, starts)),
                "words": pa.ListArray.from_arrays(offsets, words.distinct.take(pa.array(keys % max(len(distinct), 1)))),
                "times": pa.ListArray.from_arrays(offsets, pa.array(n.astype(np.int32))),
            }
            yield pa.RecordBatch.from_pydict({name: batch.column(name) for name in ("row", "doc_id", "trained")} | found)

    return walk
