"""Grouping the spellings of a word: each word's near words, one letter apart, and its commonest form.

Near words are found in an index of grams whose length varies.  The grams at both ends of
a word grow until few words share them, so every list of the index stays short.  An edit
only affects grams that lie over it.  Where it can affect both, the lists of the parts on
either side of it are merged, and each word found in any list is verified.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.llm.tables import written

#: Words are found in Latin-1 text: letters A-Z (lower-cased) and everything from U+00C0 on.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
#: A task hands its counts on when it holds so many different words.
WORDS_AT_ONCE = 300_000
TOKENS_AT_ONCE = 500_000
#: Words with more bytes than this get their checksums one by one.
SHORT = 40
#: How a CRC-32 changes with a zero byte, for each value of its lowest byte.
CRC_STEP = np.array([zlib.crc32(b"\0", x) ^ zlib.crc32(b"\0") for x in range(256)], dtype=np.uint32)

#: Grams stop growing at this length.
LONGEST_GRAM = 40
#: A gram is common if more words hold it than this, or than this share of all letters.
COMMON_WORDS, COMMON_SHARE = 32, 2.0**-18
#: Stand for the edges of a word.
START, END = "<", ">"


class _Counts:
    """Counts of words after the letters that a rule picks by document and word are dropped."""

    def __init__(self, every: int) -> None:
        self.every = every
        self.ids: dict[bytes, int] = defaultdict(count().__next__)
        self.crc = self.bytes = self.letters = self.n = np.zeros(0, dtype=np.int64)
        self.changed: Counter[bytes] = Counter()

    def add(self, tokens: list[bytes], owner: np.ndarray, prefixes: list[int]) -> None:
        codes = np.fromiter(map(self.ids.__getitem__, tokens), dtype=np.int64, count=len(tokens))
        new = list(islice(self.ids, len(self.crc), None))
        utf8 = [w if w.isascii() else w.decode("latin-1").encode() for w in new]
        self.crc = np.append(self.crc, np.array([zlib.crc32(w) for w in utf8], dtype=np.int64))
        self.bytes = np.append(self.bytes, np.array([len(w) for w in utf8], dtype=np.int64))
        self.letters = np.append(self.letters, np.array([len(w) for w in new], dtype=np.int64))
        self.n = np.append(self.n, np.zeros(len(new), dtype=np.int64))
        # The checksum of a prefix and a word is that of the word, XOR the prefix's moved on by the word's bytes.
        moved = np.empty((SHORT + 1, len(prefixes)), dtype=np.uint32)
        moved[0] = prefixes
        for size in range(SHORT):
            moved[size + 1] = CRC_STEP[moved[size] & 255] ^ (moved[size] >> 8)
        length = self.bytes[codes]
        full = self.crc[codes] ^ moved[np.minimum(length, SHORT), owner]
        for at in np.flatnonzero(length > SHORT):
            full[at] = zlib.crc32(tokens[at].decode("latin-1").encode(), prefixes[owner[at]])
        hit = full % self.every == 0
        self.n += np.bincount(codes[~hit], minlength=len(self.n))
        for at in np.flatnonzero(hit):
            word, letter = tokens[at], int(full[at] % self.letters[codes[at]])
            self.changed[word[:letter] + word[letter + 1 :]] += 1

    def frame(self, least_letters: int) -> pd.DataFrame:
        for word, n in zip(self.ids, self.n.tolist()):
            if n:
                self.changed[word] += n
        found = [(w.decode("latin-1"), n) for w, n in self.changed.items() if len(w) >= least_letters]
        return pd.DataFrame(found, columns=["word", "n"])


def count_words(docs: DataFrame, every: int = 97, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n``: how often each word occurs in all texts; a null text has none.

    A word is a run of letters A-Z, a-z or U+00C0 to U+00FF; only A-Z are lower-cased.
    Where ``every`` divides the CRC-32 ``h`` of ``<doc_id>:<word>``, the letter at place
    ``h % length`` is left out, which gives the corpus misspellings that can be
    repeated.  Words of fewer letters or occurrences than asked for are dropped.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = _Counts(every)
        for batch in batches:
            tokens, sizes, prefixes = [], [], []
            for at, (doc, text) in enumerate(zip(batch["doc"], batch["text"]), 1):
                words = (text or "").encode("latin-1", "replace").translate(WORD_BYTES).split()
                tokens += words
                sizes.append(len(words))
                prefixes.append(zlib.crc32(f"{doc}:".encode()))
                if len(tokens) >= TOKENS_AT_ONCE or at == len(batch):
                    counts.add(tokens, np.repeat(np.arange(len(sizes)), sizes), prefixes)
                    tokens, sizes, prefixes = [], [], []
                if len(counts.ids) >= WORDS_AT_ONCE and not tokens:
                    yield counts.frame(least_letters)
                    counts = _Counts(every)
        yield counts.frame(least_letters)

    found = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"), "text").mapInPandas(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def common_grams(words: DataFrame) -> set[str]:
    """Beginnings and endings that many words share.

    There are at most ``2 / COMMON_SHARE`` (half a million) of them however many words there
    are, since each letter ends one beginning and begins one ending.
    """
    letters = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    lengths = F.sequence(F.lit(1), F.least(F.length("word"), F.lit(LONGEST_GRAM)))
    beginnings = F.transform(lengths, lambda n: F.concat(F.lit(START), F.substring("word", F.lit(1), n)))
    endings = F.transform(lengths, lambda n: F.concat(F.substring("word", -n, n), F.lit(END)))
    counts = words.select(F.explode(F.concat(beginnings, endings)).alias("gram")).groupBy("gram").count()
    return {r["gram"] for r in counts.where(F.col("count") > max(COMMON_WORDS, letters * COMMON_SHARE)).select("gram").collect()}


def index_keys(word: str, common: set[str]) -> list[str]:
    """The lists in which a word stands; any two words one edit apart share at least one.

    The gram from the word's start grows until it is not common, and so does the one from
    its end.  An edit outside one of them leaves it as it is.  Only the letters under both
    bound what one edit can affect: for each of them, the lists of what precedes and
    what follows it are merged into one list of the words that share both.
    """
    marked = START + word + END
    end = 2
    while end <= min(len(word), LONGEST_GRAM) and marked[:end] in common:
        end += 1
    begin = len(word)
    while begin > max(1, len(word) - LONGEST_GRAM + 1) and marked[begin:] in common:
        begin -= 1
    keys = [marked[:end], marked[begin:], marked]
    for at in range(begin, min(end, len(word) + 1)):
        keys += [marked[:at] + "*" + marked[at + 1 :], marked[:at] + marked[at + 1 :]]
    return keys


def gram_index(words: DataFrame) -> DataFrame:
    """``key``, ``word`` and ``n`` for each list in which a word stands."""
    common = words.sparkSession.sparkContext.broadcast(common_grams(words))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, word, n) for word, n in zip(batch["word"], batch["n"]) for key in set(index_keys(word, common.value))]
            yield pd.DataFrame(rows, columns=["key", "word", "n"])

    return words.mapInPandas(run, "key string, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that one inserted, deleted or replaced letter tells apart, in both directions.

    Returns ``word``, ``near`` and ``near_n``.  ``words`` has each ``word`` once, with its count ``n``.
    """
    index = written(gram_index(words), "word-grams")
    others = index.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = index.join(others, "key").where("word < near and levenshtein(word, near, 1) = 1").select("word", "n", "near", "near_n").distinct()
    both = F.explode(F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that begins at the word.

    ``forms`` has ``word`` and ``form`` for words that have one.  Each step doubles how
    far words see, so a few steps reach the end of every chain.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = written(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = further.drop("moved")
        if further.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, factor: int = 2) -> DataFrame:
    """Each word with its form, the commonest near word if that is ``factor`` times as common, and its root.

    Takes ``word`` and ``n``; returns them with ``n_near`` (how many near words there
    are), ``form`` and ``form_n`` (null if no near word is common enough; ties go to the
    first in code-point order) and ``root``, where following forms from the word ends
    (the word itself if it has no form).
    """
    words = written(words.select("word", "n"), "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best"))
    common = F.col("best.near_n") >= factor * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(common, F.col("best.near")).alias("form"), F.when(common, F.col("best.near_n")).alias("form_n")
    )
    found = written(found, "word-forms")
    return found.join(follow_forms(found.where("form is not null")), "word", "left").withColumn("root", F.coalesce("root", "word"))
