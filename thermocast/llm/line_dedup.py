"""Removing lines that already stand in an earlier document.

Most lines of a corpus occur once, so they are kept out of the exact comparison by two
Bloom filters: one of lines seen once, one of lines seen again.  Filters over a whole
corpus outgrow any one machine, so each covers a range of line digests, small enough for one
task.  Only lines that their filter suspects of being repeats go on to be grouped by their
full digests, which shows the first document that holds each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.llm.tables import written

BLANK = " \t\n\v\f\r"
LOWER = {c: c + 32 for c in range(65, 91)}
#: Lines that a pair of filters is made for, and the places that a filter has for each.
LINES_A_FILTER, PLACES_A_LINE = 1 << 20, 12
#: Odd factors, each of which gives a digest one place in a filter.
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
NO_ID = -(1 << 63)

#: ``known`` marks lines that are repeats whatever the filters say.
DIGESTS = "high long, low long, doc long, known boolean"


def digest(line: str, least: int) -> bytes | None:
    """16 bytes that tell lines apart, whatever blanks surround them and however A-Z are written.

    None if fewer than ``least`` characters are left.
    """
    key = line.strip(BLANK)
    return blake2b(key.translate(LOWER).encode("utf-8", "surrogatepass"), digest_size=16).digest() if len(key) >= least else None


def line_digests(docs: DataFrame, least: int) -> DataFrame:
    """The digests of each document's lines, once for each document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(key, doc) for doc, text in zip(batch["doc"], batch["text"]) for key in {digest(line, least) for line in (text or "").split("\n")} if key]
            halves = np.frombuffer(b"".join(key for key, _ in found), dtype="<i8").reshape(-1, 2)
            rows = pd.DataFrame({"high": halves[:, 0], "low": halves[:, 1], "doc": np.array([doc for _, doc in found], dtype=np.int64)})
            # Two rows make the filters suspect a line everywhere; more of them need not crowd into one filter.
            yield rows.drop_duplicates().assign(known=lambda x: x.groupby(["high", "low"]).cumcount() >= 2)

    return docs.select("doc", "text").mapInPandas(run, DIGESTS)


def _places(lines: np.ndarray, size: int) -> np.ndarray:
    """Where each line's digest stands in a filter of ``size`` places, one row for each factor."""
    return ((lines.view(np.uint64) * PLACES[:, None]) >> np.uint64(32)) % np.uint64(size)


def suspected(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows whose lines the filters have seen at least twice, and a few seen once."""
    size = LINES_A_FILTER * PLACES_A_LINE
    once, again = np.zeros(size, dtype=bool), np.zeros(size, dtype=bool)
    lines = rows["low"].to_numpy()
    for at in range(0, len(lines), 1 << 16):
        new, n = np.unique(lines[at : at + (1 << 16)], return_counts=True)
        places = _places(new, size)
        again[places[:, (n > 1) | once[places].all(axis=0)]] = True
        once[places] = True
    return rows[again[_places(lines, size)].all(axis=0)]


def repeated_lines(docs: DataFrame, least: int = 10) -> DataFrame:
    """``doc`` and ``lines``: digests of its lines that stand in an earlier document too."""
    digests = written(line_digests(docs, least), "line-digests")
    filters = digests.count() // LINES_A_FILTER + 1
    # Digests are spread evenly, and so are the ranges.
    dealt = digests.where("not known").groupBy(F.pmod("high", F.lit(filters)).alias("filter"))
    unsure = dealt.applyInPandas(lambda rows: suspected(rows), DIGESTS)
    suspects = written(unsure.union(digests.where("known")).select("high", "low", "doc"), "suspected-lines")
    first = suspects.groupBy("high", "low").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    # Between two written tables, Spark splits the join of a very common line over several tasks.
    later = suspects.join(written(first.drop("last"), "first-lines"), ["high", "low"]).where("doc > first")
    return later.groupBy("doc").agg(F.collect_list(F.struct("high", "low")).alias("lines"))


def _without(least: int):
    def run(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts, repeats):
            lines = kept = (text or "").split("\n")
            if gone is not None:
                halves = np.array([(r["high"], r["low"]) for r in gone], dtype="<i8")
                keys = {pair.tobytes() for pair in halves}
                kept = [line for line in lines if digest(line, least) not in keys]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    return run


def remove_repeated_lines(docs: DataFrame, least: int = 10) -> DataFrame:
    """Takes every line out that stands in a document with a smaller doc_id too.

    Lines end at a line feed and are the same if they differ only in blanks around them
    and in the case of A-Z.  Shorter ones than ``least`` characters (without these
    blanks) always stay, and so do lines that repeat only within one document.  Rows that share
    a doc_id count as one document; a null doc_id counts as the smallest.

    Returns all rows and columns of ``docs``, with the kept lines as ``text`` (empty for a
    null text) and a column ``lines`` (n_lines before, n_dropped).
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    repeats = repeated_lines(docs.select(doc.alias("doc"), "text"), least).select(F.col("doc").alias("_repeats_doc"), F.col("lines").alias("_repeats"))
    # Marked so, the function runs once for each text, even if a filter looks at its result too.
    without = F.pandas_udf(_without(least), "text string, n_lines long, n_dropped long").asNondeterministic()
    kept = docs.join(repeats, doc == F.col("_repeats_doc"), "left").withColumn("_kept", without("text", "_repeats"))
    return kept.withColumns({"text": F.col("_kept.text"), "lines": F.struct("_kept.n_lines", "_kept.n_dropped")}).drop("_kept", "_repeats", "_repeats_doc")
