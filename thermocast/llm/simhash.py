"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are embedded as counts of one-bits in short segments.  The Manhattan
distance of two embeddings is never more than the fingerprints' Hamming distance.
The segments are dealt to groups, so few that the counts of a near pair differ by at
most one in some group.  These group counts form the cells of a grid, and a range
join compares each cell with itself and with the cells one step away.  The pairs
that it finds are verified on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocast.llm.components import connected_components
from thermocast.llm.tables import written

BITS = 64
#: The shorter the segments, the fewer fingerprints share a cell by chance.
SEGMENT_BITS = 1
SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = 4) -> int:
    """The SimHash of a whole text's word shingles, repeats included; 0 without words.

    A to Z are lower-cased; words end at a space or a character from tab to return.
    A text of fewer words is one shingle.  A bit is set if more than half of the
    shingles' hashes have it.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    n = max(1, len(found) - words + 1)
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found])
    starts = [0, *ends[: n - 1].tolist()]
    ends = (ends[words - 1 :] - 1).tolist() if len(found) >= words else [len(joined)]
    ones = np.zeros(BITS, dtype=np.int64)
    for part in range(0, n, SHINGLES_AT_ONCE):
        some = slice(part, part + SHINGLES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[some], ends[some])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """doc_id and fingerprint (a long) of every row of ``docs``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": [fingerprint(text, words) for text in batch["text"]]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, fingerprint long")


def _cells(first: int, last: int) -> tuple[Column, Column]:
    """A fingerprint's cell over the segments first to last-1, and that cell with all cells one step up."""
    base = SEGMENT_BITS + 1
    mask = F.lit((1 << SEGMENT_BITS) - 1).cast("long")
    counts = [F.bit_count(F.shiftright("fingerprint", SEGMENT_BITS * i).bitwiseAND(mask)) for i in range(first, last)]
    cell = sum((count * F.lit(base**i).cast("long") for i, count in enumerate(counts)), F.lit(0).cast("long"))
    steps = [F.when(count < SEGMENT_BITS, cell + F.lit(base**i).cast("long")) for i, count in enumerate(counts)]
    return cell, F.array_compact(F.array(cell, *steps))


def near_pairs(distinct: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_distance`` bits apart.

    ``distinct`` has each ``fingerprint`` once.  Fingerprints that are both near the
    least one of a cell are linked through it, so a large group of near copies gives
    about as many links as members, not all its pairs.
    """
    groups = max_distance // 2 + 1
    edges = [round(g * (BITS // SEGMENT_BITS) / groups) for g in range(groups + 1)]
    cells = [_cells(a, b) for a, b in zip(edges, edges[1:])]
    near = lambda x, y: F.bit_count(F.col(x).bitwiseXOR(F.col(y))) <= max_distance
    own = distinct.select("fingerprint", F.posexplode(F.array(*[cell for cell, _ in cells])).alias("part", "cell"))
    hubs = own.groupBy("part", "cell").agg(F.min("fingerprint").alias("hub"))
    reached = distinct.select("fingerprint", F.posexplode(F.array(*[steps for _, steps in cells])).alias("part", "steps")).select(F.col("fingerprint").alias("other"), "part", F.explode("steps").alias("cell"))
    # Two that are both near the hub need no comparison, so their rows do not even meet.
    compared = F.when(near("fingerprint", "hub"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    own = own.join(hubs, ["part", "cell"]).select("fingerprint", "part", "cell", F.explode(compared).alias("other_at_hub"))
    reached = reached.join(hubs, ["part", "cell"]).withColumn("other_at_hub", near("other", "hub"))
    pairs = own.join(reached, ["part", "cell", "other_at_hub"]).where((F.col("fingerprint") != F.col("other")) & near("fingerprint", "other"))
    through_hubs = reached.where("other_at_hub and other <> hub").select(F.col("other").alias("a"), F.col("hub").alias("b"))
    return pairs.select(F.col("fingerprint").alias("a"), F.col("other").alias("b")).union(through_hubs)


def near_duplicates(docs: DataFrame, words: int = 4, max_distance: int = 4) -> DataFrame:
    """Groups documents whose fingerprints are linked by steps of ``max_distance`` bits.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one row per
    input row: doc_id, fingerprint (a long) and component_id, the smallest doc_id of its
    group (null if the whole group has none).  Texts that are null, empty or without
    words have fingerprint 0 and are linked like any other.
    """
    prints = written(fingerprints(docs, words), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    nodes = connected_components(near_pairs(distinct.select("fingerprint"), max_distance)).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(nodes, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    groups = written(labelled.join(least, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
