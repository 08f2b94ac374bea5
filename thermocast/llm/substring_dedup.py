"""Removing long passages that already occur earlier in the corpus.

Texts are recompressed like a grammar: in each round, a run of one symbol and a
pair of neighbouring symbols become a new symbol, whose name is a hash of the
words under it.  The names are the same all over the corpus, and which neighbours
merge depends only on their names.  So wherever a window of words occurs, the
symbols in its interior, whose neighbours also lie inside it, come out the same.

Each window is filed under one such interior symbol.  A symbol's occurrences meet
in one shuffle, each with hashes of the windows filed under it; these tell which
windows are equal, and all but the earliest are repeats.  Windows filed
under a symbol that occurs once are never looked at.

A line that is common all over the corpus files very many different windows under
one symbol, so window hashes have 64 bits of their own.  A sample of the texts shows
which symbols are so common; their windows are filed under their own hashes instead,
which deals them out over all tasks.  Equal windows still meet, whatever the sample holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Two rounds give symbols that, with their neighbours, span six or seven words.
ROUNDS = 2
#: Texts are taken together up to so many characters.
CHARS_AT_ONCE = 1_500_000
#: An odd number, so that its powers can be divided out again modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: Symbols with more windows than about this are too common to file windows under.
MANY_WINDOWS = 50_000
#: In a very large corpus, only so many of the commonest count, since every task holds their list.
MOST_SYMBOLS = 1_000_000
#: The share of the texts in which common symbols are counted.
SAMPLED = 0.01
#: Of texts with more characters, a part is sampled instead of a few whole ones.
LONG_TEXT = 500_000
NO_ID = -(1 << 63)
NO_KEY = np.uint64(2**64 - 1)

#: ``hashes`` holds one for each of ``windows`` windows from ``start`` on; null if these are known to be repeats.
#: ``place`` has the text's hash in its upper half and ``start`` in its lower one, which takes less room in the shuffle.
FILED = "key long, doc long, place long, windows int, hashes binary"
REPEATS = "doc long, text_hash int, start int, end int"


def _mix(x: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """2**bits powers of the base and of its inverse."""
    both = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        powers = np.full(1 << bits, base, dtype=np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


class Spans:
    """Hashes of any span of a sequence, from its sums up to each place."""

    def __init__(self, values: np.ndarray) -> None:
        self.up, self.down = _powers(max(CHARS_AT_ONCE, len(values)).bit_length())
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self.up[: len(values)], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.down[start])


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word; words end at a space or a character from tab to return."""
    found, at = [], 0
    while at < len(text):
        part = text[at : at + CHARS_AT_ONCE]
        if at + len(part) < len(text) and (cut := max(part.rfind(b" "), part.rfind(b"\n"))) > 0:
            part = part[: cut + 1]
        elif at + len(part) < len(text):
            part = text[at:]
        at += len(part)
        chars = np.frombuffer(part, dtype=np.uint8)
        inside = np.zeros(len(chars) + 2, dtype=bool)
        inside[1:-1] = (chars != 32) & ((chars < 9) | (chars > 13))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        lengths = edges[1::2] - edges[::2]
        if len(lengths):
            # Letters are mixed with their places, since sums of powers agree for some long words of two letters.
            first = np.cumsum(lengths) - lengths
            place = np.arange(lengths.sum()) - np.repeat(first, lengths)
            found.append(_mix(np.add.reduceat(_mix((place.astype(np.uint64) << np.uint64(8)) + chars[inside[1:-1]] + np.uint64(1)), first)))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def interior_symbols(words: Spans, doc: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Recompresses texts and returns each last symbol's surroundings as [start, end).

    These hold all words that decided the symbol: itself and its neighbours in
    every round.  At the edge of a text they reach outside it.
    """
    outside = len(doc) + (1 << 30)
    start = np.arange(len(doc))
    end = start + 1
    left, right = start, end
    for number in range(rounds):
        name = words.hash(start, end)
        side = (name >> np.uint64(17 + number)) & np.uint64(1)
        edge = doc[start[1:]] != doc[start[:-1]]
        merged = ((name[:-1] == name[1:]) | (side[:-1] < side[1:])) & ~edge
        left = np.concatenate(([-outside], np.where(edge, -outside, left[:-1])))
        right = np.concatenate((np.where(edge, outside, right[1:]), [outside]))
        first = np.flatnonzero(np.concatenate(([True], ~merged)))
        last = np.append(first[1:], len(start)) - 1
        start, end, left, right = start[first], end[last], left[first], right[last]
    return left, right


def file_windows(words: Spans, doc: np.ndarray, window: int) -> np.ndarray:
    """For the window from each word on: the least hash among its interior symbols' surroundings."""
    left, right = interior_symbols(words, doc)
    inside = (left >= 0) & (right - left <= window) & (right <= len(doc))
    left, right = left[inside], right[inside]
    name = words.hash(left, right)
    least = np.full(len(doc), NO_KEY)
    for before in range(window):
        reach = (left - before >= 0) & (left - before >= right - window)
        left, right, name = left[reach], right[reach], name[reach]
        if not len(left):
            break
        least[left - before] = np.minimum(least[left - before], name)
    return least


def _filed(docs: pd.DataFrame, window: int, common: np.ndarray) -> pd.DataFrame:
    docs = docs.sort_values("doc", kind="stable")
    hashes = [word_hashes((text or "").encode("utf-8", "surrogatepass")) for text in docs["text"]]
    doc = np.repeat(np.arange(len(docs)), [len(x) for x in hashes])
    ids, text_hash = docs["doc"].to_numpy(), docs["text_hash"].to_numpy()
    at = np.flatnonzero(doc[: len(doc) - window + 1] == doc[window - 1 :]) if len(doc) >= window else np.zeros(0, dtype=np.int64)
    if not len(at):
        return pd.DataFrame({c.split()[0]: [] for c in FILED.split(", ")})
    begins = np.searchsorted(doc, np.arange(len(docs)))
    words = Spans(np.concatenate(hashes))
    full = words.hash(at, at + window)
    key = file_windows(words, doc, window)[at]
    key = np.where((key == NO_KEY) | np.isin(key, common), full, key)
    # Of equal windows among these texts, only the earliest needs comparing with the rest of the corpus.
    place, owner = at - begins[doc[at]], ids[doc[at]]
    order = np.argsort(full, kind="stable")
    new = np.concatenate(([True], full[order[1:]] != full[order[:-1]]))
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    known = np.zeros(len(at), dtype=bool)
    known[order] = (owner[order] != owner[first]) | (place[order] != place[first])
    # Neighbouring windows with one key travel together; known repeats only need to reach their document.
    key = np.where(known, _mix((owner ^ text_hash[doc[at]]).astype(np.uint64)), key)
    starts = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (at[1:] != at[:-1] + 1) | (known[1:] != known[:-1]) | (doc[at[1:]] != doc[at[:-1]]))))
    ends = np.append(starts[1:], len(at))
    sent = full.astype("<u8").tobytes()
    return pd.DataFrame(
        {
            "key": key[starts].view(np.int64),
            "doc": owner[starts],
            "place": (text_hash[doc[at[starts]]].astype(np.int64) << 32) | place[starts],
            "windows": ends - starts,
            "hashes": [None if k else sent[8 * a : 8 * b] for k, a, b in zip(known[starts].tolist(), starts.tolist(), ends.tolist())],
        }
    )


def _repeats(rows: pd.DataFrame, window: int) -> pd.DataFrame:
    """The repeats among all rows of some keys, sorted by key."""
    place = rows["place"].to_numpy(np.int64)
    rows = rows.assign(text_hash=place >> 32, start=place & 0xFFFFFFFF)
    sent = rows["hashes"].notna().to_numpy()
    known = rows[~sent]
    found = [pd.DataFrame({"doc": known["doc"], "text_hash": known["text_hash"], "start": known["start"], "end": known["start"] + known["windows"] + window - 1})]
    rows = rows[sent]
    key = rows["key"].to_numpy()
    same = key[1:] == key[:-1]
    rows = rows[np.append(same, False) | np.append(False, same)] if len(key) else rows
    if len(rows):
        counts = rows["windows"].to_numpy()
        row = np.repeat(np.arange(len(rows)), counts)
        start = rows["start"].to_numpy()[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        key, doc = rows["key"].to_numpy()[row], rows["doc"].to_numpy()[row]
        full = np.frombuffer(b"".join(rows["hashes"]), dtype="<u8")
        order = np.lexsort((start, doc, full, key))
        new = np.concatenate(([True], (key[order[1:]] != key[order[:-1]]) | (full[order[1:]] != full[order[:-1]])))
        first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        later = np.zeros(len(order), dtype=bool)
        later[order] = (doc[order] != doc[first]) | (start[order] != start[first])
        at = np.flatnonzero(later)
        begin = np.concatenate(([True], (at[1:] != at[:-1] + 1) | (row[at[1:]] != row[at[:-1]]))) if len(at) else np.zeros(0, dtype=bool)
        begin = np.flatnonzero(begin)
        last = at[np.append(begin[1:], len(at)) - 1] if len(at) else at
        found.append(pd.DataFrame({"doc": doc[at[begin]], "text_hash": rows["text_hash"].to_numpy()[row[at[begin]]], "start": start[at[begin]], "end": start[last] + window}))
    return pd.concat(found)


def _file(docs: DataFrame, window: int, common: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            group = batch["text"].str.len().fillna(0).cumsum() // CHARS_AT_ONCE
            for _, rows in batch.groupby(group, sort=False):
                yield _filed(rows, window, common)

    return docs.select("doc", "text_hash", "text").mapInPandas(run, FILED)


def common_symbols(docs: DataFrame, window: int) -> np.ndarray:
    """The commonest symbols under which a sample of the texts suggests more than ``MANY_WINDOWS`` windows."""
    length, chance = F.length("text"), F.rand(7)
    part = F.substr("text", (chance * (1 - SAMPLED) * length).cast("int") + 1, F.ceil(length * SAMPLED).cast("int"))
    sample = docs.withColumn("text", F.when(length > LONG_TEXT, part).when(chance < SAMPLED, F.col("text"))).where("text is not null")
    counts = _file(sample, window, np.zeros(0, dtype=np.uint64)).where("hashes is not null").groupBy("key").agg(F.sum("windows").alias("windows"))
    common = counts.where(F.col("windows") > MANY_WINDOWS * SAMPLED).orderBy(F.desc("windows")).limit(MOST_SYMBOLS)
    return np.array([r["key"] for r in common.collect()], dtype=np.int64).view(np.uint64)


def filed_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """All windows of ``docs`` under keys that equal windows share, and different ones only in moderate numbers."""
    return _file(docs, window, common_symbols(docs, window))


def repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Spans of words, as [start, end), covered by windows that also start earlier.

    ``docs`` needs doc (a long), text_hash and text.  Earlier means a smaller doc, or
    the same and an earlier start.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            # The last key may go on in the next batch.
            done = int(np.searchsorted(batch["key"].to_numpy(), batch["key"].iloc[-1])) if len(batch) else 0
            rest = batch.iloc[done:]
            if done:
                yield _repeats(batch.iloc[:done], window)
        if rest is not None:
            yield _repeats(rest, window)

    return filed_windows(docs, window).repartition("key").sortWithinPartitions("key").mapInPandas(compare, REPEATS)


def _without(keep_layout: bool):
    def run(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, repeats in zip(texts, spans):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            n = len(words)
            if repeats is not None:
                edges = np.zeros(n + 1, dtype=np.int64)
                for span in repeats:
                    edges[span["start"]] += 1
                    edges[span["end"]] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            same = keep_layout and len(words) == n
            rows.append((text if same else b" ".join(words).decode("utf-8", "surrogatepass"), n, n - len(words)))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    return run


def remove_repeats(docs: DataFrame, window: int = 20, keep_layout: bool = False) -> DataFrame:
    """Takes out every word that lies in a window of words which starts earlier too.

    Windows have ``window`` words of one document and are judged on the texts as they
    come.  Earlier means a smaller doc_id, or the same one and an earlier start; rows
    that repeat a document do not count as earlier than each other.  A null doc_id
    counts as the smallest.

    Returns all rows and columns of ``docs``, with ``text`` replaced by its kept words
    joined by single spaces, and a column ``repeats`` (n_words before, n_removed).  A
    null or empty text becomes the empty text.  With ``keep_layout``, a text from which
    nothing is taken stays as it is, line breaks included.
    """
    doc, text_hash = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), F.hash("text")
    spans = repeated_spans(docs.select(doc.alias("doc"), text_hash.alias("text_hash"), "text"), window)
    spans = spans.groupBy(F.col("doc").alias("_repeats_doc"), F.col("text_hash").alias("_repeats_hash")).agg(F.collect_list(F.struct("start", "end")).alias("_repeats"))
    # Marked so, the function runs once for each text, even if a filter looks at its result too.
    without = F.pandas_udf(_without(keep_layout), "text string, n_words long, n_removed long").asNondeterministic()
    kept = docs.join(spans, (doc == F.col("_repeats_doc")) & (text_hash == F.col("_repeats_hash")), "left").withColumn("_kept", without("text", "_repeats"))
    return kept.withColumns({"text": F.col("_kept.text"), "repeats": F.struct("_kept.n_words", "_kept.n_removed")}).drop("_kept", "_repeats", "_repeats_doc", "_repeats_hash")
