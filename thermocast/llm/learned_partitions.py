"""Approximate nearest neighbours through learned, balanced partitions.

A bounded sample of the vectors is linked to its nearest neighbours, and the graph is
halved again and again where few links are cut.  A small classifier learns which part
a vector belongs to.  It then assigns every vector to a part, and sends each query to
its most probable parts, whose vectors are ranked by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.llm.tables import written
from thermocast.llm.vectors import best, blocks, matrix, one_per_id, unpack

#: The index is fitted on about so many vectors; all vectors are then indexed.
SAMPLE_ROWS = 6000
#: Sampled vectors in a part, at least.
PART_ROWS = 200
MAX_PARTS = 32
NEIGHBOURS = 10
#: Queries go to as many parts as find this share of the sample's own neighbours.
SAMPLE_RECALL = 0.97
QUERY_ROWS = 512
#: Parts with more vectors than about this are searched by several tasks.
SLICE_ROWS = 200_000

FOUND = "query_id long, vec_id long, score double"


def nearest_in_sample(vectors: np.ndarray, k: int) -> np.ndarray:
    """Places of the k nearest other vectors of each one."""
    squares, found = (vectors**2).sum(axis=1), []
    for at in range(0, len(vectors), 256):
        some = vectors[at : at + 256]
        distance = squares[None, :] - 2 * some @ vectors.T
        distance[np.arange(len(some)), np.arange(at, at + len(some))] = np.inf
        found.append(np.argpartition(distance, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def halve(neighbours: np.ndarray, members: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Splits members of a neighbour graph into equal halves with few links between them.

    Values are averaged over links until they vary slowly along them; then the median
    divides them.
    """
    place = np.full(len(neighbours), -1)
    place[members] = np.arange(len(members))
    links = place[neighbours[members]]
    a, b = np.repeat(np.arange(len(members)), links.shape[1]), links.ravel()
    a, b = a[b >= 0], b[b >= 0]
    a, b = np.concatenate((a, b)), np.concatenate((b, a))
    degree = np.bincount(a, minlength=len(members)) + 1.0
    value = rng.standard_normal(len(members))
    for _ in range(60):
        value = (value + np.bincount(a, value[b], len(members))) / degree
        value -= (value * degree).sum() / degree.sum()
        value /= np.abs(value).max() or 1.0
    order = np.argsort(value, kind="stable")
    return members[order[: len(order) // 2]], members[order[len(order) // 2 :]]


@dataclass
class Router:
    """A network with one hidden layer from a vector to the probabilities of the parts."""

    mean: np.ndarray
    scale: float
    hidden: np.ndarray
    out: np.ndarray
    probes: int = 1

    def _layers(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        given = np.hstack(((vectors - self.mean) / self.scale, np.ones((len(vectors), 1))))
        middle = np.hstack((np.tanh(given @ self.hidden), given))
        logits = middle @ self.out
        chances = np.exp(logits - logits.max(axis=1, keepdims=True))
        return given, middle, chances / chances.sum(axis=1, keepdims=True)

    def parts(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The n most probable parts of each vector, the most probable first."""
        return np.argsort(-self._layers(vectors)[2], axis=1, kind="stable")[:, :n]

    def learn(self, vectors: np.ndarray, wanted: np.ndarray, rng: np.random.Generator, passes: int = 40, rate: float = 0.01) -> None:
        """Fits the probabilities to the wanted ones by gradient steps over small batches (Adam)."""
        weights = [self.hidden, self.out]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(passes):
            for some in np.array_split(rng.permutation(len(vectors)), max(1, len(vectors) // 256)):
                given, middle, chances = self._layers(vectors[some])
                error = (chances - wanted[some]) / len(some)
                units = self.hidden.shape[1]
                back = (error @ self.out[:units].T) * (1 - middle[:, :units] ** 2)
                step += 1
                for w, m, v, g in zip(weights, first, second, (given.T @ back, middle.T @ error)):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def fit(sample: np.ndarray, seed: int = 7) -> Router:
    """Learns parts from a sample, and to how many of them a query has to go."""
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0) if len(sample) else np.zeros(sample.shape[1])
    scale = float(np.sqrt(((sample - mean) ** 2).mean())) or 1.0 if len(sample) else 1.0
    k, parts = min(NEIGHBOURS, len(sample) - 1), [np.arange(len(sample))]
    if k > 0:
        neighbours = nearest_in_sample((sample - mean) / scale, k)
        while len(parts) < MAX_PARTS and len(sample) // (2 * len(parts)) >= PART_ROWS:
            parts = [half for part in parts for half in halve(neighbours, part, rng)]
    router = Router(mean, scale, rng.standard_normal((sample.shape[1] + 1, 64)) / np.sqrt(sample.shape[1] + 1), np.zeros((64 + sample.shape[1] + 1, len(parts))))
    if len(parts) == 1:
        return router
    own = np.zeros(len(sample), dtype=np.int64)
    for number, members in enumerate(parts):
        own[members] = number
    # A vector should be routed to where its neighbours are.
    wanted = np.eye(len(parts))[own] * 0.5 + np.eye(len(parts))[own[neighbours]].mean(axis=1) * 0.5
    router.learn(sample, wanted, rng)
    order = router.parts(sample, len(parts))
    place = np.argsort(order, axis=1)
    needed = np.take_along_axis(place, order[:, 0][neighbours], axis=1) + 1
    router.probes = int(np.quantile(needed, SAMPLE_RECALL, method="higher"))
    return router


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int = 10, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Each query's ``k`` nearest candidates, itself left out, by Euclidean distance.

    Both need vec_id (a long) and vector (doubles, all finite); other columns are
    ignored.  An id that occurs in several rows counts once, with the least vector; a
    shorter vector counts as filled up with zeros.  Every candidate is indexed, and the
    distances are exact; a neighbour in a part that its query is not sent to is missed.
    Returns query_id, rank from 1, vec_id and score; equal distances go to the smaller
    vec_id.
    """
    candidates, queries = written(one_per_id(candidates), "neighbour-candidates"), one_per_id(queries)
    dimensions, rows = candidates.agg(F.max(F.size("vector")), F.count("*")).first()
    dimensions = dimensions or 1
    sample = candidates.select("vector") if rows <= sample_rows else candidates.select("vector").sample(sample_rows / rows, seed=7)
    router = candidates.sparkSession.sparkContext.broadcast(fit(matrix(sample.toPandas()["vector"], dimensions)))

    parts = router.value.out.shape[1]
    slices = -(-rows // (parts * SLICE_ROWS)) or 1

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                part = router.value.parts(matrix(batch["vector"], dimensions), 1)[:, 0]
                yield batch.assign(part=part * slices + pd.util.hash_array(batch["vec_id"].to_numpy()) % slices)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), QUERY_ROWS):
                some = batch.iloc[at : at + QUERY_ROWS]
                ids, vectors = some["vec_id"].to_numpy(np.int64), matrix(some["vector"], dimensions)
                parts = router.value.parts(vectors, router.value.probes)
                for part in np.unique(parts):
                    own = (parts == part).any(axis=1)
                    yield pd.DataFrame({"part": part * slices + np.arange(slices), "query_ids": ids[own].tobytes(), "queries": vectors[own].tobytes()})

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, vectors = unpack(row.ids, row.vectors)
                found = []
                for own, query in zip(*unpack(row.query_ids, row.queries)):
                    distance = np.sqrt(((vectors - query) ** 2).sum(axis=1))
                    distance[ids == own] = np.inf
                    near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1]) if len(ids) > k else np.arange(len(ids))
                    near = near[np.lexsort((ids[near], distance[near]))][:k]
                    near = near[np.isfinite(distance[near])]
                    found.append(pd.DataFrame({"query_id": own, "vec_id": ids[near], "score": distance[near]}))
                yield pd.concat(found)

    assigned = candidates.select("vec_id", "vector").mapInPandas(assign, "vec_id long, vector array<double>, part int")
    routed = queries.mapInPandas(route, "part int, query_ids binary, queries binary")
    return best(blocks(assigned, dimensions).join(routed, "part").mapInPandas(rank, FOUND), k, F.asc("score"))
