"""Exact top-k search by inner product with ball trees.

The candidates are dealt into shards, and each shard is a ball tree: a node
knows the centre and radius of its vectors, so no vector in it can score more
with a query than the query's product with the centre plus its length times the
radius. Nodes are visited from the highest bound down, and those that cannot
reach a query's current k-th score are skipped.

Queries go through the shards in blocks. Each block first searches one shard,
and the k-th scores found there are a floor for its search of all others.

Components are scaled and rounded down to integers, so scores are exact as long
as they stay below 2**53. Ties go to the smaller id. Vectors that are null, or
hold a null or a component that is not finite, take no part, nor do those of another
length than most (of lengths equally common, the longest counts). A query is never
its own neighbour, nor is a repeated row with its id.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import reliable_checkpoint

SCALE = 256
SHARD_ROWS, LEAF_ROWS, BLOCK_QUERIES = 8192, 64, 512


class Ball(NamedTuple):
    centre: np.ndarray
    radius: float
    ids: np.ndarray | None  # of a leaf
    vectors: np.ndarray | None
    parts: tuple[Ball, ...]


def ball_tree(ids: np.ndarray, vectors: np.ndarray) -> Ball:
    centre = vectors.mean(axis=0)
    distance = np.linalg.norm(vectors - centre, axis=1)
    radius = float(distance.max()) * (1 + 1e-9) + 1e-6
    if len(ids) <= LEAF_ROWS:
        return Ball(centre, radius, ids, vectors, ())
    # Halve along the line through the two far ends.
    one = vectors[distance.argmax()]
    other = vectors[np.linalg.norm(vectors - one, axis=1).argmax()]
    order = np.argsort(vectors @ (other - one), kind="stable")
    halves = np.array_split(order, 2)
    return Ball(centre, radius, None, None, tuple(ball_tree(ids[h], vectors[h]) for h in halves))


class Best:
    """The best k candidates so far of a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int):
        self.ids, self.queries, self.floor = ids, queries, floor
        self.lengths = np.linalg.norm(queries, axis=1)
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def search(self, ball: Ball, active: np.ndarray) -> None:
        least = np.maximum(self.scores[active, -1], self.floor[active])
        bound = self.bounds(ball, active)
        active = active[bound >= least]
        if not len(active):
            return
        if ball.ids is None:
            for part in sorted(ball.parts, key=lambda p: -self.bounds(p, active).mean()):
                self.search(part, active)
            return
        scores = self.queries[active] @ ball.vectors.T
        scores[self.ids[active][:, None] == ball.ids[None, :]] = -np.inf
        gains = scores.max(axis=1) >= np.maximum(self.scores[active, -1], self.floor[active])
        active, scores = active[gains], scores[gains]
        if not len(active):
            return
        scores = np.hstack([self.scores[active], scores])
        found = np.hstack([self.found[active], np.broadcast_to(ball.ids, (len(active), len(ball.ids)))])
        order = np.lexsort((found, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[active] = np.take_along_axis(scores, order, axis=1)
        self.found[active] = np.take_along_axis(found, order, axis=1)

    def bounds(self, ball: Ball, active: np.ndarray) -> np.ndarray:
        return (self.queries[active] @ ball.centre + self.lengths[active] * ball.radius) * (1 + 1e-12) + 1e-6


def _stacked(rows: DataFrame, group: str, id_column: str) -> DataFrame:
    """One row per group, with its ids and its vectors one after the other."""
    return rows.groupBy(group).agg(F.sort_array(F.collect_list(F.struct(F.col(id_column).alias("id"), "vector", "floor"))).alias("rows"))


def _search(k: int):
    """Search each shard, which comes first, for the blocks of queries that follow it."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, shard = None, None
        for batch in batches:
            for at in range(batch.num_rows):
                number, ids, vectors, floor = batch.column("shard")[at].as_py(), *_arrays(batch.column("rows")[at])
                if not batch.column("asks")[at].as_py():
                    shard, tree = number, ball_tree(ids, vectors)
                    continue
                if number != shard:  # no vector was dealt into this shard
                    continue
                best = Best(ids, vectors, floor, k)
                best.search(tree, np.arange(len(best.ids)))
                row, place = np.nonzero((best.scores > -np.inf) & (best.scores >= best.floor[:, None]))
                columns = [best.ids[row], best.found[row, place], best.scores[row, place].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    return search


def _arrays(rows: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = rows.values
    ids = values.field("id").to_numpy()
    vectors = values.field("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    return ids, vectors.astype(np.float64), values.field("floor").to_numpy(zero_copy_only=False).astype(np.float64)


def search_top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = SCALE) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the k best other vectors of every query.

    ``vectors`` has ``vec_id`` and ``embedding``. ``is_query`` says which rows are queries.
    """
    doubles = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    whole = usable.select("vec_id", F.transform(doubles, lambda x: F.floor(x * scale)).alias("vector"), is_query.alias("asks"), F.lit(float("-inf")).alias("floor"))
    whole = reliable_checkpoint(whole)
    lengths = whole.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    whole = whole.filter(F.size("vector") == (lengths.length if lengths else 0))
    # Shards and blocks are of bounded size.
    total = whole.agg(F.count("*").alias("n"), F.count_if("asks").alias("queries")).first()
    shards, blocks = -(-total.n // SHARD_ROWS), -(-total.queries // BLOCK_QUERIES)
    if not blocks:
        shards = blocks = 1
    deal = lambda parts, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).cast("int")
    stored = reliable_checkpoint(_stacked(whole.withColumn("shard", deal(shards, 1)), "shard", "vec_id").select("shard", F.lit(False).alias("asks"), "rows"))
    asked = whole.filter("asks").dropDuplicates(["vec_id", "vector"]).withColumn("block", deal(blocks, 2))
    schema = "query_id long, vec_id long, score long"

    def meet(queries: DataFrame, which: Column) -> DataFrame:
        """Search the shards that ``which`` lists for each block. A shard travels once, however many blocks visit it."""
        visits = _stacked(queries, "block", "vec_id").select(F.explode(which).alias("shard"), F.lit(True).alias("asks"), "rows")
        return stored.union(visits).repartition(shards, "shard").sortWithinPartitions("shard", "asks").mapInArrow(_search(k), schema)

    first = meet(asked, F.array(F.pmod("block", F.lit(shards))))
    reached = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("reached"))
    floored = asked.join(reached, asked["vec_id"] == reached["query_id"], "left").withColumn("floor", F.coalesce("reached", "floor"))
    floored = reliable_checkpoint(floored.select("vec_id", "vector", "floor", "block"))
    found = meet(floored, F.sequence(F.lit(0), F.lit(shards - 1)))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
