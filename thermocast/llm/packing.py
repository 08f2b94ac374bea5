"""Packing documents into fixed-length training sequences at a controlled mixture.

Every source is a queue of tokens.  Deficit round-robin serves the queues: each
round adds a source's quantum (its share of one window of tokens) to its deficit
counter, takes the whole tokens from the front of its queue and carries the
fraction on to the next round.  The served tokens form one stream, which is cut
into sequences, so each sequence holds the target proportions to within a few
tokens and only the last one needs padding.

The counter after any number of rounds is a plain product, so a document's place
follows from its position in its queue alone: every partition places its own
documents and no state passes between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import zip_longest

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocast.llm.tables import written
from thermocast.llm.wordbpe import word_ids

#: Quanta are counted in 65536ths of a token.
FRACTION_BITS = 16
#: So many of the largest sources have a queue of their own, as has each one with a weight.
OWN_QUEUES = 1000
#: All other sources share these queues.  A window has no room for a token of each anyway.
SHARED_QUEUES = 200
PIECE_ROWS = 50_000

QUEUED = "doc_id long, queue string, block int, block_start long, doc_tokens long, ids binary"
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, source string, sequence_id long, offset long"


def _encode(tokenizer_path: str, end_id: int):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, block, front = word_ids(tokenizer_path), TaskContext.get().partitionId(), {}
        for batch in batches:
            for part in range(0, len(batch), 1000):
                docs = batch.iloc[part : part + 1000]
                ids = [table.encode(text) + end for text in docs["text"]]
                starts = []
                for queue, x in zip(docs["queue"], ids):
                    starts.append(front.get(queue, 0))
                    front[queue] = starts[-1] + len(x) // 4
                yield pd.DataFrame(
                    {"doc_id": docs["doc_id"], "queue": docs["queue"], "block": block, "block_start": starts, "doc_tokens": [len(x) // 4 for x in ids], "ids": ids}
                )
        table.clear()  # the process may go on with other tasks, which need the memory

    return run


class Rounds:
    """Who is served what in each round, from the queues' totals and quanta."""

    def __init__(self, totals: list[int], quanta: list[int], sequence_tokens: int) -> None:
        self.totals, self.quanta, self.sequence_tokens = np.array(totals, dtype=np.int64), np.array(quanta, dtype=np.int64), sequence_tokens

    def served(self, queue: int | np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Tokens that queues have given in the first so many rounds."""
        return np.minimum(self.totals[queue], rounds * self.quanta[queue] >> FRACTION_BITS)

    def round_of(self, queue: np.ndarray, position: np.ndarray) -> np.ndarray:
        """The round that serves the token at a position of a queue."""
        return -(-((position + 1) << FRACTION_BITS) // self.quanta[queue]) - 1

    def pieces(self, queue: np.ndarray, start: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cuts documents lying at the given places of their queues.

        Returns for each piece: the document's index, the piece's start in it, its
        length and its place in the served stream.
        """
        first, last = self.round_of(queue, start), self.round_of(queue, start + tokens - 1)
        doc, turn = _expand(last - first + 1)
        turn += first[doc]
        own = queue[doc]
        before = self.served(own, turn)
        low = np.maximum(start[doc], before)
        length = np.minimum((start + tokens)[doc], self.served(own, turn + 1)) - low
        place = low - before
        for other in np.flatnonzero(self.totals):
            place += self.served(other, turn + (other < own))
        # Where a piece runs over the end of a sequence, it is cut there.
        cuts = (place + length - 1) // self.sequence_tokens - place // self.sequence_tokens + 1
        piece, nth = _expand(cuts)
        edge = (place[piece] // self.sequence_tokens + nth) * self.sequence_tokens
        from_ = np.maximum(place[piece], edge)
        to = np.minimum((place + length)[piece], edge + self.sequence_tokens)
        return doc[piece], (low - start[doc])[piece] + from_ - place[piece], to - from_, from_


def _expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as often as its count says, and the running number within it."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - np.repeat(np.cumsum(counts) - counts, counts)


def _place(rounds: Rounds):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            start, tokens, number = (batch["base"] + batch["block_start"]).to_numpy(np.int64), batch["doc_tokens"].to_numpy(np.int64), batch["number"].to_numpy(np.int64)
            ids, doc_ids, sources = batch["ids"].to_numpy(), batch["doc_id"].to_numpy(), batch["queue"].to_numpy()
            # A few documents at a time: a very long one alone makes many pieces.
            group = np.cumsum(tokens) // (PIECE_ROWS * 64)
            for part in np.unique(group):
                chosen = np.flatnonzero(group == part)
                doc, from_, length, place = rounds.pieces(number[chosen], start[chosen], tokens[chosen])
                doc = chosen[doc]
                yield pd.DataFrame(
                    {
                        "doc_id": doc_ids[doc],
                        "start": from_,
                        "length": length,
                        "ids": [ids[d][4 * a : 4 * (a + n)] for d, a, n in zip(doc, from_, length)],
                        "doc_tokens": tokens[doc],
                        "source": sources[doc],
                        "sequence_id": place // rounds.sequence_tokens,
                        "offset": place % rounds.sequence_tokens,
                    }
                )

    return run


def pack(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = 2048, end_id: int = 1, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Packs whole documents into sequences of ``sequence_tokens`` tokens.

    ``docs`` needs doc_id, text and source; other columns are ignored.  A null text
    counts as empty and a null source as the source ``''``.  Each document ends
    with ``end_id``, so an empty one still has one token.  ``weights`` gives the
    target share of each source (a source not named gets its share of the corpus);
    without it every sequence follows the corpus's own proportions.  When a queue
    runs dry, the others go on in their proportions.  Beyond ``OWN_QUEUES`` sources, the
    small ones without a weight take turns in shared queues, which get their joint share.

    Returns one row per piece: doc_id, start (in its document), length, ids
    (little-endian 32-bit integers), doc_tokens, source, sequence_id and offset.
    Repeated rows are packed as often as they occur; no documents give no pieces.
    """
    queues = docs.select(F.col("doc_id").cast("long"), F.col("text"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("queue"))
    encoded = written(queues.mapInPandas(_encode(tokenizer_path, end_id), QUEUED), "packing-queues")
    blocks = encoded.groupBy("queue", "block").agg(F.sum("doc_tokens").alias("tokens"))
    largest = blocks.groupBy("queue").agg(F.sum("tokens").alias("tokens")).orderBy(F.desc("tokens"), "queue").limit(OWN_QUEUES)
    weights = dict(weights or {})
    names = sorted({row["queue"] for row in largest.collect()} | set(weights))
    own = docs.sparkSession.createDataFrame([(name, i) for i, name in enumerate(names)], "queue string, own int")
    shared = F.lit(len(names)) + F.pmod(F.xxhash64("queue"), F.lit(SHARED_QUEUES))
    blocks = blocks.join(F.broadcast(own), "queue", "left").withColumn("number", F.coalesce(F.col("own").cast("long"), shared))
    found = {row["number"]: row["tokens"] for row in blocks.groupBy("number").agg(F.sum("tokens").alias("tokens")).collect()}
    totals = [found.get(number, 0) for number in range(len(names) + SHARED_QUEUES)]
    corpus = sum(totals)
    # A queue without tokens has no share, whatever its weight.
    shares = [tokens and weights.get(name, tokens / corpus) for name, tokens in zip_longest(names, totals)]
    whole = sum(shares) or 1
    quanta = [max(1, round(sequence_tokens * share / whole * 2**FRACTION_BITS)) for share in shares]
    before = Window.partitionBy("number").orderBy("block", "queue").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.select("queue", "block", "number", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    return encoded.join(bases, ["queue", "block"]).mapInPandas(_place(Rounds(totals, quanta, sequence_tokens)), PIECES)
