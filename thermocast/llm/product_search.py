"""Exact search for the largest inner products, pruned by vector lengths and coordinates.

Candidates are sorted by length and cut into buckets, longest first.  A query's
products with one bucket of long vectors give it a score that its results must at
least reach.  Divided by the lengths of the query and of a bucket's longest vector,
this becomes a cosine that the bucket's vectors must reach.  Above 1, the query never
goes to the bucket.  A high cosine confines each coordinate of a vector to a range around the
query's own, and a low one only asks for enough length.  What is left is multiplied
out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.llm.tables import written
from thermocast.llm.vectors import BLOCK_ROWS, best, blocks, matrix, one_per_id, unpack

#: From this local cosine on, coordinates prune more than lengths do.
COORDINATE_COSINE = 0.3
#: A query's largest coordinates, whose ranges are tested.
COORDINATES = 4
QUERY_ROWS = 512
#: Every task holds the lengths of all buckets, so these grow when there would be more than so many.
MAX_BUCKETS = 1_000_000
ROUNDING = 1e-9

FOUND = "query_id long, vec_id long, score double"


def _top(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= least)
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))][:k]


class Bucket:
    """Candidates of similar length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.directions = vectors / np.maximum(self.lengths, 1e-300)[:, None]

    def reaching(self, query: np.ndarray, length: float, least: float) -> np.ndarray:
        """Places of all candidates whose product with the query can reach ``least``, and some more."""
        if least <= 0 or length == 0:
            return np.arange(len(self.ids)) if least <= 0 else np.zeros(0, dtype=np.int64)
        cosine = least / (length * max(self.lengths.max(), 1e-300)) - ROUNDING
        if cosine > 1:
            return np.zeros(0, dtype=np.int64)
        left = np.flatnonzero(self.lengths >= least / length - ROUNDING)
        if cosine >= COORDINATE_COSINE:
            for i in np.argsort(-np.abs(query))[:COORDINATES]:
                middle = query[i] / length
                reach = np.sqrt(max(0.0, 1 - cosine**2) * max(0.0, 1 - middle**2)) + ROUNDING
                own = self.directions[left, i]
                # The range is widest at the least cosine, unless the query's own place lies beyond it.
                low, high = middle * cosine - reach, middle * cosine + reach
                low, high = (-1.0 if middle <= -cosine else low), (1.0 if middle >= cosine else high)
                left = left[(own >= low - ROUNDING) & (own <= high + ROUNDING)]
        return left


def longest_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The length of the longest vector in each bucket."""
    for batch in batches:
        lengths = [np.linalg.norm(unpack(*row)[1], axis=1).max() for row in zip(batch["ids"], batch["vectors"])]
        yield pd.DataFrame({"part": batch["part"], "longest": np.array(lengths, dtype=np.float64)})


def top_products(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` largest inner products with all candidates but itself.

    Both need vec_id (a long) and vector (doubles, all finite); other columns are
    ignored.  Products of whole numbers are exact up to 2**53.  An id that occurs in
    several rows counts once, with the least vector; a shorter vector counts as filled
    up with zeros.  Returns query_id, rank from 1, vec_id and score; equal scores go
    to the smaller vec_id.  With fewer other candidates than ``k``, all are returned.
    """
    candidates, queries = written(one_per_id(candidates), "product-candidates"), one_per_id(queries)
    longest = candidates.agg(F.max(F.size("vector")), F.count("*")).first()
    dimensions = longest[0] or 1
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    # Equal lengths are dealt out by id, so that one length can fill many buckets.
    ordered = candidates.withColumn("length", length).repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id")
    packed = blocks(ordered.withColumn("part", F.lit(0)), dimensions, max(BLOCK_ROWS, -(-longest[1] // MAX_BUCKETS)))
    buckets = written(packed.withColumn("part", F.monotonically_increasing_id()), "product-buckets")
    reach = buckets.mapInPandas(longest_vectors, "part long, longest double").toPandas()
    first = candidates.withColumn("length", length).orderBy(F.desc("length"), "vec_id").limit(BLOCK_ROWS).toPandas()
    seed = queries.sparkSession.sparkContext.broadcast((first["vec_id"].to_numpy(np.int64), matrix(first["vector"], dimensions), reach))

    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Packs queries with the score that each must at least reach, once for every bucket long enough to reach it."""
        ids, vectors, buckets = seed.value
        for batch in batches:
            for at in range(0, len(batch), QUERY_ROWS):
                some = batch.iloc[at : at + QUERY_ROWS]
                own, q = some["vec_id"].to_numpy(np.int64), matrix(some["vector"], dimensions)
                scores = np.where(own[:, None] == ids[None, :], -np.inf, q @ vectors.T)
                least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(own), -np.inf)
                # A product may come out a little smaller when it is taken again, among other vectors.
                most = np.linalg.norm(q, axis=1)[:, None] * buckets["longest"].to_numpy()
                least = least - ROUNDING * most.max(axis=1, initial=0.0)
                for part, able in zip(buckets["part"], (most * (1 + ROUNDING) >= least[:, None]).T):
                    if able.any():
                        yield pd.DataFrame({"part": [part], "query_ids": [own[able].tobytes()], "queries": [q[able].tobytes()], "least": [least[able].tobytes()]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                bucket = Bucket(*unpack(row.ids, row.vectors))
                found = []
                for own, query, least in zip(*unpack(row.query_ids, row.queries), np.frombuffer(row.least)):
                    left = bucket.reaching(query, float(np.linalg.norm(query)), least)
                    left = left[bucket.ids[left] != own]
                    scores = bucket.vectors[left] @ query
                    left, scores = left[scores >= least], scores[scores >= least]
                    top = _top(bucket.ids[left], scores, k)
                    found.append(pd.DataFrame({"query_id": own, "vec_id": bucket.ids[left[top]], "score": scores[top]}))
                if found:
                    yield pd.concat(found)

    asked = queries.mapInPandas(start, "part long, query_ids binary, queries binary, least binary")
    return best(asked.join(buckets, "part").mapInPandas(search, FOUND), k, F.desc("score"))
