"""Language identification: multinomial naive Bayes over hashed character n-grams.

The n-grams of a batch of texts are counted first, so that texts and languages meet as
two sparse matrices.  Both the counts and the log-probabilities take only as much memory
as there are different n-grams, whatever the number of languages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: N-grams of one to so many characters are counted, in so many hash buckets.
LONGEST_NGRAM = 3
BUCKET_BITS = 16
#: About so many labelled rows are drawn to fit a model; more do not change its choices.
MAX_TRAINING_ROWS = 40_000
#: Added to each count, so that an unseen n-gram does not rule a language out.
SMOOTHING = 0.5
#: The mean log-probability of n-grams that fall in any bucket alike.
CHANCE = -BUCKET_BITS * float(np.log(2))
CHARS_AT_ONCE = 1 << 17
#: So many pairs of an n-gram and a language are looked up together.
PAIRS_AT_ONCE = 1 << 17
#: A task that fits a model counts so many languages before it passes the counts on.
LANGUAGES_AT_ONCE = 200


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """Code point -> its lower-case letter, or a space for anything but a letter."""
    return np.fromiter((ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(0x110000)), dtype=np.uint32, count=0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The hash buckets of a text's n-grams, and how many fall in each; none if it has no letter."""
    text, counts = text or "", np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    for part in range(0, len(text), CHARS_AT_ONCE):
        # Each part also sees the last characters of the one before.
        chars = text[max(0, part - LONGEST_NGRAM + 1) : part + CHARS_AT_ONCE]
        points = _folded()[np.frombuffer(chars.encode("utf-32-le", "surrogatepass"), dtype="<u4")]
        if not (points != 32).any():
            continue
        points = np.concatenate(([32], points, [32])).astype(np.uint64)
        rolled, hashed = np.zeros(len(points) + 1, dtype=np.uint64), []
        for order in range(1, LONGEST_NGRAM + 1):
            rolled = rolled[:-1] * np.uint64(0x100000001B3) + points[order - 1 :]
            hashed.append(((rolled + np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
        counts += np.bincount(np.concatenate(hashed), minlength=len(counts))
    return (used := np.flatnonzero(counts)), counts[used]


@dataclass
class LanguageModel:
    """Log-probabilities of n-grams by language.

    ``unseen`` holds each language's value for buckets that it never filled.  Entries
    ``starts[b]`` to ``starts[b + 1]`` of ``columns`` are the languages that filled bucket
    b, and those of ``gains`` how much likelier it is there.
    """

    languages: list[str]
    log_priors: np.ndarray
    unseen: np.ndarray
    starts: np.ndarray
    columns: np.ndarray
    gains: np.ndarray

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float, float | None]]:
        """Each text's likeliest language, its posterior probability and the mean log-probability of an n-gram."""
        batch, pairs = [], 0
        for text in texts:
            buckets, counts = ngram_counts(text)
            batch.append((buckets, counts))
            pairs += int((self.starts[buckets + 1] - self.starts[buckets]).sum())
            if pairs > PAIRS_AT_ONCE or len(batch) * len(self.languages) > PAIRS_AT_ONCE:
                yield from self._judge(batch)
                batch, pairs = [], 0
        if batch:
            yield from self._judge(batch)

    def _judge(self, batch: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[str, float, float | None]]:
        width, lengths = len(self.languages), np.array([counts.sum() for _, counts in batch])
        text = np.repeat(np.arange(len(batch)), [len(buckets) for buckets, _ in batch])
        buckets, counts = (np.concatenate(parts) for parts in zip(*batch))
        sizes = self.starts[buckets + 1] - self.starts[buckets]
        entry = np.arange(sizes.sum()) + np.repeat(self.starts[buckets] - np.cumsum(sizes) + sizes, sizes)
        cell = np.repeat(text * width, sizes) + self.columns[entry]
        gained = np.bincount(cell, weights=np.repeat(counts, sizes) * self.gains[entry], minlength=len(batch) * width)
        likelihood = gained.reshape(len(batch), width) + lengths[:, None] * self.unseen
        for length, own in zip(lengths, likelihood):
            if not length or not width:
                yield UNDETERMINED, 0.0, None
                continue
            total = own + self.log_priors
            best = int(total.argmax())
            yield self.languages[best], float(1 / np.exp(total - total[best]).sum()), float(own[best] / length)


def fit(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel:
    """Fits a model on rows with ``text`` and ``lang``; rows with a null in either are left out.

    If there are more than ``max_rows`` such rows, about so many are drawn evenly.
    Without labelled rows the model knows no language and finds every text undetermined.
    """
    labelled = labelled.select("text", F.col("lang").cast("string")).where("text is not null and lang is not null")
    rows = labelled.count()
    if rows > max_rows:
        labelled = labelled.sample(max_rows / rows, seed=7)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                # The last place counts the texts.
                own = counts.setdefault(lang, np.zeros((1 << BUCKET_BITS) + 1, dtype=np.int64))
                own[-1] += 1
                buckets, n = ngram_counts(text)
                own[buckets] += n
                if len(counts) >= LANGUAGES_AT_ONCE:
                    yield from _sparse(counts)
                    counts.clear()
        yield from _sparse(counts)

    sums = labelled.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    sums = sums.assign(column=np.searchsorted(languages, sums["lang"])).sort_values(["bucket", "column"])
    of_texts = sums["bucket"] == 1 << BUCKET_BITS
    texts, filled = sums[of_texts].sort_values("column")["n"].to_numpy(), sums[~of_texts]
    ngrams = np.bincount(filled["column"], weights=filled["n"], minlength=len(languages))
    return LanguageModel(
        languages,
        np.log(texts / max(1, texts.sum())),
        np.log(SMOOTHING / (ngrams + SMOOTHING * (1 << BUCKET_BITS))),
        np.searchsorted(filled["bucket"], np.arange((1 << BUCKET_BITS) + 1)),
        filled["column"].to_numpy(np.int32),
        np.log1p(filled["n"].to_numpy() / SMOOTHING).astype(np.float32),
    )


def _sparse(counts: dict[str, np.ndarray]) -> Iterator[pd.DataFrame]:
    for lang, own in counts.items():
        yield pd.DataFrame({"lang": lang, "bucket": (used := np.flatnonzero(own)), "n": own[used]})


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds the language of every whole text as ``language``, with fields lang, score and ngram_log_prob.

    Only ``text`` is looked at.  The score is the language's posterior probability, 0 to
    1, which is near 1 for nearly all long texts.  Whether a text is in any known language
    shows in ``ngram_log_prob``, the mean log-probability of its n-grams: below ``CHANCE``,
    evenly spread n-grams would explain the text better.  A text that is null or has no
    letter is ``und`` with score 0 and no such mean.  A column of ``docs`` that is already
    called ``language`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.predict(texts), columns=["lang", "score", "ngram_log_prob"]).astype({"ngram_log_prob": "float64"})

    # Marked so, the function runs once for each text, even if a filter looks at its result too.
    return docs.withColumn("language", F.pandas_udf(predict, "lang string, score double, ngram_log_prob double").asNondeterministic()("text"))
