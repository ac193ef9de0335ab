"""Document fingerprints by order MinHash, sensitive to edits and to moved text.

A text is seen as its runs of ``K`` characters, each numbered by how often it
occurred before. For each of ``SKETCHES`` hash functions, the ``TUPLE`` runs
with the smallest values are put in the order in which they stand in the text,
and the tuple is hashed. Two texts' fingerprints agree in about as many places
as they share runs in the same order, which bounds their edit distance.

A text shorter than a run is one run. The empty text (a null counts as empty)
has a fingerprint of its own. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.words import text_slices
from shopflow.session import reliable_checkpoint

K, SKETCHES, TUPLE = 6, 64, 2
_STRETCH = 1024
_U64 = np.uint64
_ODD = _U64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    return x ^ (x >> _U64(32))


_PLACES = _mix(np.arange(1, K + 1, dtype=_U64) * _U64(0xA0761D6478BD642F)) | _U64(1)
_FACTORS = (_mix(np.arange(1, SKETCHES + 1, dtype=_U64) * _ODD) | _U64(1)).astype(np.uint32)


def numbered_runs(points: np.ndarray, k: int = K) -> np.ndarray:
    """A 32-bit hash for each run of k characters and its number among equal ones."""
    k = min(k, len(points))
    wide = points.astype(_U64)
    runs = np.full(len(points) - k + 1, k, dtype=_U64)
    for i, factor in enumerate(_PLACES[:k]):
        runs += wide[i : i + len(runs)] * factor
    runs = _mix(runs)
    key = runs >> _U64(24)
    if len(runs) < 1 << 24:  # sorting the hash together with its place is faster
        order = np.sort(key << _U64(24) | np.arange(len(runs), dtype=_U64)) & _U64((1 << 24) - 1)
    else:
        order = np.argsort(key, kind="stable")
    key = key[order]
    opens = np.append(True, key[1:] != key[:-1])
    at = np.arange(len(runs))
    number = at - np.maximum.accumulate(np.where(opens, at, 0))
    out = np.empty(len(runs), dtype=np.uint32)
    out[order] = _mix(key + number.astype(_U64) * _ODD) >> _U64(32)
    return out


def _smallest(values: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest values of each row and their places; the first of equal ones. Changes ``values``."""
    rows, number = np.arange(len(values)), min(number, values.shape[1])
    found, places = np.empty((len(values), number), dtype=values.dtype), np.empty((len(values), number), dtype=np.int64)
    for i in range(number):
        places[:, i] = values.argmin(axis=1)
        found[:, i] = values[rows, places[:, i]]
        values[rows, places[:, i]] = np.iinfo(values.dtype).max
    return found, places


def order_minhash(text: str) -> np.ndarray:
    """SKETCHES hashes of ordered tuples, 16 bits each."""
    if not text:
        return np.zeros(SKETCHES, dtype=np.uint16)
    runs = numbered_runs(np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32))
    size = min(TUPLE, len(runs))
    # The smallest of each stretch that fits the processor's cache, then the smallest of those.
    values, places = [], []
    for start in range(0, len(runs), _STRETCH):
        value, place = _smallest(runs[start : start + _STRETCH] * _FACTORS[:, None], size)
        values.append(value)
        places.append(place + start)
    place = np.hstack(places)
    if len(places) > 1:
        place = np.take_along_axis(place, _smallest(np.hstack(values), size)[1], axis=1)
    tuples = runs[np.sort(place, axis=1)].astype(_U64)
    found = np.full(SKETCHES, len(runs) < TUPLE, dtype=_U64)
    for i in range(size):
        found = _mix(found * _ODD + tuples[:, i] + _U64(1))
    return (found >> _U64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of places in which two fingerprints agree."""
    return float((a == b).mean())


def _packed(fingerprint: np.ndarray) -> bytes:
    return fingerprint.astype(">u2").tobytes()


class _Pairs:
    """Collects the comparison of each document with its next one."""

    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.binary()), ("fingerprint", pa.binary()),
        ("edited_fingerprint", pa.binary()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
        ("part", pa.int32()), ("edge", pa.int32()), ("text", pa.string()),
    ])

    def __init__(self) -> None:
        self.rows: list[tuple] = []

    def compare(self, doc_id: int | None, text: str, own: np.ndarray, next_text: str, following: np.ndarray) -> None:
        half = len(text) // 2
        edited = text[: len(text) - half] + next_text[:half]
        changed = own if edited == text else order_minhash(edited)
        digest = hashlib.sha256(edited.encode()).digest()
        self.rows.append((doc_id, len(text), digest, _packed(own), _packed(changed), likeness(own, changed), likeness(own, following), None, None, None))

    def edge(self, doc_id: int | None, text: str, part: int, edge: int) -> None:
        self.rows.append((doc_id, None, None, None, None, None, None, part, edge, text))

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[] for _ in self.schema]
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, self.schema)], schema=self.schema)


def _compare_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares neighbours of one range of documents and passes on its first and last text."""
    part, pairs, last = TaskContext.get().partitionId(), _Pairs(), None
    for batch in text_slices(batches):
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            text = text or ""
            own = order_minhash(text)
            if last is None:
                pairs.edge(doc_id, text, part, 0)
            else:
                pairs.compare(*last, text, own)
            last = (doc_id, text, own)
        yield pairs.batch()
    if last is not None:
        pairs.edge(last[0], last[1], part, 1)
        yield pairs.batch()


def _compare_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = _Pairs()
    for batch in text_slices(batches):
        for row in batch.to_pylist():
            pairs.compare(row["doc_id"], row["text"], order_minhash(row["text"]), row["next_text"], order_minhash(row["next_text"]))
        yield pairs.batch()


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """How well the fingerprints of ``docs(doc_id, text)`` tell an edited text from another one.

    Documents are taken by falling ``doc_id``, nulls last, and the first follows
    the last. The edited text is the document with its last half replaced by the
    beginning of the next document, as long as that half or the whole of it.
    ``near_edited`` and ``near_next`` are the likeness to the edited text and to
    the next document. Rows with the same id follow each other by their text.

    Texts are shuffled once, into ranges. Only the first and last document of
    each range meet those of other ranges.
    """
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    order = [F.desc("doc_id"), F.asc("_hash")]
    ranged = docs.select("doc_id", "text", F.xxhash64("text").alias("_hash")).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    fields = ", ".join(f"{f.name} {_SQL_TYPES[f.type]}" for f in _Pairs.schema)
    compared = reliable_checkpoint(ranged.select("doc_id", "text").mapInArrow(_compare_in_order, fields))
    # Two rows for each range of documents.
    edges = compared.filter("edge is not null").select("doc_id", "text", "part", "edge")
    following = Window.orderBy("part", "edge")
    first = F.first("text").over(following.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    edges = edges.withColumn("next_text", F.coalesce(F.lead("text").over(following), first)).filter("edge = 1").select("doc_id", "text", "next_text")
    joined = edges.repartition(parts).mapInArrow(_compare_edges, fields)
    found = compared.filter("edge is null").union(joined).drop("part", "edge", "text")
    return found.withColumns({c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")})


_SQL_TYPES = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string", pa.binary(): "binary", pa.float64(): "double"}
