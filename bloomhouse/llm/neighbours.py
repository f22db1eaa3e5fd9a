"""Approximate nearest neighbours by balanced posting lists.

Vectors are kept in lists around centroids that are fitted on a bounded sample.  A vector near the border of
several lists is copied to each of them, so a search reads few lists.  The centroids are searched along a
graph of their neighbours, and only lists about as near as the nearest one are read.  Distances within the
lists are exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bloomhouse.llm.storage import written

#: Vectors to fit the centroids on, and vectors for each centroid there.
SAMPLE, PER_LIST = 20_000, 100
#: Lists a vector is copied to at most, while no farther than CLOSURE times the nearest centroid.
COPIES, CLOSURE = 4, 1.2
#: Lists that every query reads, and further ones while no farther than REACH times the nearest centroid.
ALWAYS, PROBES, REACH = 8, 48, 1.3
LINKS, BEAM = 16, 96
#: Vectors of a list compared in one task; a longer list is dealt to several.
BLOCK = 4000


def distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of two matrices, fast; for choosing lists only."""
    squares = (one ** 2).sum(1)[:, None] + (other ** 2).sum(1) - 2 * one @ other.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Centroids:
    points: np.ndarray
    links: np.ndarray  # the nearest other centroids of each, and some far ones
    entries: np.ndarray  # where searches begin

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, seed: int = 1, rounds: int = 8) -> "Centroids":
        """Balanced k-means: a centroid that holds more than its share looks farther away in the next round."""
        random = np.random.default_rng(seed)
        distinct = np.unique(sample, axis=0)
        points = distinct[random.permutation(len(distinct))[:lists]]
        load = np.zeros(len(points))
        for _ in range(rounds):
            near = distances(sample, points)
            own = (near + load * near.mean()).argmin(1)
            held = np.bincount(own, minlength=len(points))
            load += 0.05 * (held / max(held.mean(), 1e-9) - 1).clip(-1, 4)
            sums = np.zeros_like(points)
            np.add.at(sums, own, sample)
            points = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], points)
        near = distances(points, points)
        np.fill_diagonal(near, np.inf)
        links = np.argsort(near, 1, kind="stable")[:, :LINKS]
        far = random.integers(0, len(points), (len(points), 4))  # shortcuts, so that no part is cut off
        return cls(points, np.concatenate([links, far], 1), random.permutation(len(points))[:16])

    def search(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """About BEAM nearest centroids, nearest first, with their distances: best-first along the links."""
        seen = np.zeros(len(self.points), bool)
        at, near = self.entries, np.sqrt(((self.points[self.entries] - query) ** 2).sum(1))
        seen[at] = True
        done = np.zeros(len(at), bool)
        while True:
            order = np.argsort(near, kind="stable")[:BEAM]
            at, near, done = at[order], near[order], done[order]
            opened = np.flatnonzero(~done)[:8]
            if not opened.size:
                return at, near
            done[opened] = True
            new = np.unique(self.links[at[opened]])
            new = new[~seen[new]]
            seen[new] = True
            at = np.append(at, new)
            near = np.append(near, np.sqrt(((self.points[new] - query) ** 2).sum(1)))
            done = np.append(done, np.zeros(len(new), bool))


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that take part: not NULL, not zero, all components finite numbers."""
    number = F.col("embedding")
    fine = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", number.cast("array<double>").alias("embedding")).where(
        F.coalesce(fine & F.exists(number, lambda x: x != 0), F.lit(False)))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten()).reshape(len(column), -1)


def _copies(points: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (vector, list).  A list is skipped if a chosen one lies nearer to it than the vector does."""
    near = distances(vectors, points)
    order = np.argsort(near, 1, kind="stable")[:, :2 * COPIES]
    rows, lists = [], []
    apart = distances(points, points)
    for i, nearest in enumerate(order):
        chosen: list[int] = []
        for c in nearest:
            if len(chosen) == COPIES or near[i, c] > CLOSURE * near[i, nearest[0]] + 1e-12:
                break
            if all(apart[c, k] > 0.5 * near[i, c] for k in chosen):
                chosen.append(int(c))
        rows += [i] * len(chosen)
        lists += chosen
    return np.array(rows, int), np.array(lists, int)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, sample: int = SAMPLE) -> DataFrame:
    """The `k` nearest rows of `vectors` found for each row of `queries` (both: vec_id, embedding).

    Returns query_id, rank (from 1), vec_id, score: the Euclidean distance in double precision, ties to the
    smaller vec_id.  A row is no neighbour of the query with its own vec_id.  Unusable vectors (see `usable`)
    take no part; vectors must have one length.  The centroids are fitted on the first `sample` vectors by a
    hash of their id; every vector is indexed.  A list of any length is searched in blocks, so equal vectors
    don't gather in one task.
    """
    spark, whole = vectors.sparkSession, usable(vectors)
    first = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()
    schema = "query_id long, rank int, vec_id long, score double"
    if first.empty:
        return spark.createDataFrame([], schema)
    centroids = spark.sparkContext.broadcast(
        Centroids.fit(np.stack(first["embedding"].to_numpy()), max(1, len(first) // PER_LIST)))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows, lists = _copies(centroids.value.points, _matrix(batch.column(1)))
                chosen = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(lists, pa.int32()), *chosen.columns],
                                                 ["list", "vec_id", "embedding"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lists = [], []
            for i, query in enumerate(_matrix(batch.column(1)) if batch.num_rows else ()):
                at, near = centroids.value.search(query)
                at = at[:max(ALWAYS, int((near[:PROBES] <= REACH * near[0]).sum()))]
                rows += [i] * len(at)
                lists += at.tolist()
            chosen = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(lists, pa.int32()), *chosen.columns],
                                             ["list", "query_id", "query"])

    postings = written(whole.mapInArrow(index, "list int, vec_id long, embedding array<double>"), "postings")
    lengths = postings.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    dealt = postings.join(lengths, "list").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    asked = usable(queries).mapInArrow(route, "list int, query_id long, query array<double>").join(
        lengths.withColumnRenamed("blocks", "parts"), "list").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def compare(held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(held) and len(wanted):
            ids, points = held["vec_id"].to_numpy(), np.stack(held["embedding"].to_numpy())
            for query, point in zip(wanted["query_id"], wanted["query"], strict=True):
                apart = np.sqrt(((points - point) ** 2).sum(1))
                best = np.lexsort((ids, apart))
                best = best[ids[best] != query][:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": apart[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    near = dealt.groupBy("list", "block").cogroup(asked.groupBy("list", "block")).applyInPandas(
        compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
