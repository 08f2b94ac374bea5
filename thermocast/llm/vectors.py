"""Vectors as tables, and packed into blocks that one numpy call can work on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block; a pair of blocks is the unit of work of a search.
BLOCK_ROWS = 2048

BLOCKS = "part int, ids binary, vectors binary"


def usable(vector: Column, zero: bool = True) -> Column:
    """True if a vector is not empty and all its components are finite; ``zero`` allows all to be 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & (F.lit(zero) | F.exists(vector, lambda x: x != 0)), F.lit(False))


def one_per_id(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles), once for each id; of rows that share one, the least vector."""
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def matrix(vectors: pd.Series, dimensions: int) -> np.ndarray:
    """One row for each vector; shorter ones are filled up with zeros."""
    if not len(vectors):
        return np.zeros((0, dimensions))
    if vectors.str.len().min() == dimensions:
        return np.stack(vectors.to_numpy()).astype(np.float64)
    return np.stack([np.pad(np.asarray(x, dtype=np.float64), (0, dimensions - len(x))) for x in vectors])


def blocks(vectors: DataFrame, dimensions: int, rows: int = BLOCK_ROWS) -> DataFrame:
    """Packs ``part``, ``vec_id`` and ``vector`` into blocks of at most ``rows`` vectors of one part.

    Rows keep their order and stay in their partition, so nothing is shuffled.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, own in batch.groupby("part", sort=False):
                for at in range(0, len(own), rows):
                    some = own.iloc[at : at + rows]
                    yield pd.DataFrame({"part": [part], "ids": [some["vec_id"].to_numpy(np.int64).tobytes()], "vectors": [matrix(some["vector"], dimensions).tobytes()]})

    return vectors.select("part", "vec_id", "vector").mapInPandas(pack, BLOCKS)


def unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, dtype=np.int64)
    return found, np.frombuffer(vectors, dtype=np.float64).reshape(len(found), -1)


def best(found: DataFrame, k: int, order: Column) -> DataFrame:
    """The first ``k`` rows of each query by ``order``, ties to the smaller vec_id, with their rank."""
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
