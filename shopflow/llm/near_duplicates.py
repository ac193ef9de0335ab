"""Near-duplicate documents by circulant MinHash, exact verification and components.

Texts become sets of word shingles. A signature of many coordinates comes from
two permutations only: the first scrambles the shingles, and the second is
shifted by one more place for each coordinate. Documents that agree in all
coordinates of a band are compared by their full sets, so every link reported
is exact. The linked documents' components are the groups of near-duplicates.

Equal sets are handled as one, so thousands of exact copies cost as much as two.
Groups of documents that share a band are cut into chunks of bounded size, and
each pair of chunks is a unit of work of its own: a very large group spreads
over many tasks, and only links that join something leave a task.

With fewer words than a shingle has, the whole word sequence is the one
shingle. Null texts and texts without words have an empty set and are linked
with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.components import connected_components
from shopflow.llm.words import ROW_SLICE_BYTES, releasing_memory, split_words, text_slices
from shopflow.session import reliable_checkpoint

# With these bands, a pair at a similarity of 0.85 is missed with a chance of 1 in 80,000, at 0.8 of 1 in 1,300.
BANDS, BAND_ROWS = 24, 6
# Shingles and documents compared at once; they bound the memory of a comparison.
CHUNK_SHINGLES, CHUNK_DOCUMENTS = 1_000_000, 1_500
_U32 = np.uint32


def shingle_sets(texts: pa.Array, words_each: int) -> list[np.ndarray]:
    """For each text the sorted, distinct 64-bit hashes of its shingles."""
    import xxhash

    words = split_words(texts)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.distinct.to_pylist()), dtype=np.uint64, count=len(words.distinct))
    stream = hashes[words.codes]
    sets = []
    for begin, end in zip(words.row_starts[:-1], words.row_starts[1:]):
        mine, number = stream[begin:end], min(words_each, end - begin)
        mixed = np.full(max(len(mine) - number + 1, 0) if number else 0, number, dtype=np.uint64)
        for k in range(number):
            mixed = (mixed ^ mine[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        sets.append(np.unique(mixed))
    return sets


def _scramble(x: np.ndarray) -> np.ndarray:
    """A permutation of the 32-bit numbers, in place."""
    x ^= x >> _U32(16)
    x *= _U32(0x85EBCA6B)
    x ^= x >> _U32(13)
    x *= _U32(0xC2B2AE35)
    x ^= x >> _U32(16)
    return x


def circulant_minhash(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """The smallest value under each shift of the second permutation."""
    places = _scramble((shingles >> np.uint64(32)).astype(_U32))
    shifts = np.arange(1, coordinates + 1, dtype=_U32)[:, None]
    least = np.full(coordinates, 0xFFFFFFFF, dtype=_U32)
    for start in range(0, len(places), 1024):  # stays in the processor's cache
        np.minimum(least, _scramble(places[start : start + 1024] + shifts).min(axis=1), out=least)
    return least


def _signatures(words_each: int, bands: int, band_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    @releasing_memory
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in text_slices(batches, most=ROW_SLICE_BYTES):
            keys, sizes, buckets = [], [], []
            for shingles in shingle_sets(batch.column("text"), words_each):
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append(None)
                    buckets.append([])
                    continue
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                rows = circulant_minhash(shingles, bands * band_rows).reshape(bands, band_rows)
                buckets.append([xxhash.xxh3_64_intdigest(row.tobytes(), seed=band) - 2**63 for band, row in enumerate(rows)])
            found = {"set_key": pa.array(keys, type=pa.binary()), "n_shingles": pa.array(sizes, type=pa.int64()), "buckets": pa.array(buckets, type=pa.list_(pa.int64()))}
            known = {name: batch.column(name) for name in ("doc_id", "id", "hash")}
            yield pa.RecordBatch.from_pydict(known | found)

    return sign


def joining_links(sets: list[np.ndarray], percent: int, left: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that join all sets with ``100 * intersection >= percent * union`` into their components.

    ``left`` marks the sets of a first chunk: pairs within a chunk were or will
    be compared elsewhere, so only pairs across are.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    if n == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if 100 * common >= percent * (sizes.sum() - common) else []
    owner = np.repeat(np.arange(n), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.unique(column, return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), dtype=np.float32)
    width = 2048
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        has = np.zeros((n, width), dtype=np.float32)
        has[owner[part], column[part] - start] = 1
        common += has @ has.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    if left is not None:
        linked &= left[:, None] != left[None, :]
    links, waiting = [], np.ones(n, dtype=bool)
    for root in range(n):
        if waiting[root]:
            waiting[root] = False
            reached = [root]
            while reached:
                at = reached.pop()
                more = np.flatnonzero(linked[at] & waiting)
                waiting[more] = False
                links += [(at, int(b)) for b in more]
                reached += more.tolist()
    return links


def _verify(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    @releasing_memory
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by unit of work."""
        unit, rows = None, []

        def links() -> pa.RecordBatch:
            sets = [np.frombuffer(r["shingles"], dtype=np.uint64) for r in rows]
            chunks = np.array([r["chunk"] for r in rows])
            across = None if unit[1] == unit[2] else chunks == unit[1]
            pairs = joining_links(sets, percent, across) if len(rows) > 1 else []
            ends = [pa.array([rows[p[side]]["set_key"] for p in pairs], type=pa.binary()) for side in (0, 1)]
            return pa.RecordBatch.from_arrays(ends, names=["a", "b"])

        for batch in batches:
            for row in batch.to_pylist():
                if (row["bucket"], row["low"], row["high"]) != unit:
                    if rows:
                        yield links()
                    unit, rows = (row["bucket"], row["low"], row["high"]), []
                rows.append(row)
        if rows:
            yield links()

    return verify


def near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` for every row of ``docs(doc_id, text)``.

    Two documents are linked when their shingle sets' intersection is at least
    ``percent`` of their union. ``component_id`` is the smallest ``doc_id``
    reachable over links, null only if no document there has one. The document
    with that id is kept; should several texts have it, the one with the
    smallest hash. Rows that repeat are kept or not together.
    """
    texts = docs.select("doc_id", "text", F.struct(F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64("text").alias("hash")).alias("row_key"))
    schema = "doc_id long, id long, hash long, set_key binary, n_shingles long, buckets array<long>"
    signed = texts.select("doc_id", "text", "row_key.*").mapInArrow(_signatures(words_each, bands, band_rows), schema)
    signed = reliable_checkpoint(signed)

    sets = signed.filter("n_shingles > 0").groupBy("set_key").agg(F.first("n_shingles").alias("n_shingles"), F.first("buckets").alias("buckets"))
    members = sets.select("set_key", "n_shingles", F.explode("buckets").alias("bucket"))
    groups = members.groupBy("bucket").agg(
        F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"),
        F.bit_xor(F.xxhash64("set_key")).alias("_x"), F.sum(F.xxhash64("set_key").cast("decimal(38,0)")).alias("_s"),
    )
    # Alike documents meet in most bands; one bucket stands for all with the same members.
    groups = groups.filter("members > 1").groupBy("members", "_x", "_s").agg(F.min("bucket").alias("bucket"), F.first("shingles").alias("shingles"))
    chunks = F.greatest(F.col("shingles") / CHUNK_SHINGLES, F.col("members") / CHUNK_DOCUMENTS)
    groups = groups.select("bucket", F.ceil(chunks).cast("int").alias("chunks"))
    units = members.join(groups, "bucket").withColumn("chunk", F.pmod(F.xxhash64("set_key"), F.col("chunks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    units = units.select("set_key", "bucket", "chunk", other.alias("other"))
    units = reliable_checkpoint(units.select("set_key", "bucket", "chunk", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high")))

    @releasing_memory
    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=ROW_SLICE_BYTES):
            shingles = [s.tobytes() for s in shingle_sets(batch.column("text"), words_each)]
            yield pa.RecordBatch.from_arrays([batch.column("set_key"), pa.array(shingles, type=pa.binary())], names=["set_key", "shingles"])

    # Only one text of each set that has company is read again in full.
    holders = signed.filter("n_shingles > 0").groupBy("set_key").agg(F.min(F.struct("id", "hash")).alias("row_key"))
    wanted = units.select("set_key").distinct().join(holders, "set_key")
    full = texts.join(wanted, "row_key").select("set_key", "text").mapInArrow(whole_sets, "set_key binary, shingles binary")
    full = full.dropDuplicates(["set_key"])  # a row may repeat
    compared = units.join(full, "set_key").repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "set_key")
    links = compared.select("bucket", "low", "high", "chunk", "set_key", "shingles").mapInArrow(_verify(percent), "a binary, b binary")
    found = connected_components(links).withColumnRenamed("node", "set_key")

    rank = F.struct(F.col("doc_id").isNull().alias("null"), "doc_id", F.col("hash").alias("text_hash"))
    named = signed.join(found, "set_key", "left").withColumn("_group", F.coalesce("component", "set_key")).withColumn("_rank", rank)
    least = named.filter("_group is not null").groupBy("_group").agg(F.min("_rank").alias("_least"))
    # Stored, so that the join can split the rows of a very large group.
    result = named.join(reliable_checkpoint(least), "_group", "left").withColumn("_least", F.coalesce("_least", "_rank"))
    return result.select("doc_id", "n_shingles", F.col("_least.doc_id").alias("component_id"), (F.col("_rank") == F.col("_least")).alias("kept"), F.col("hash").alias("text_hash"))


def without_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, and one of rows that repeat."""
    kept = near_duplicates(docs, **settings).filter("kept").select(F.struct("doc_id", "text_hash").alias("_key")).distinct()
    keyed = docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
