"""SentencePiece encoding and decoding by way of a table of distinct marked words.

No piece of the model joins a word to the white-space mark that follows it, so a
text can be cut before every run of marks.  Each task segments a distinct marked
word once, keeps its ids and its decoded text in a table, and joins them back by
position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARK = "▁"
#: A run of marks with the word behind it, or the run that ends a text.
MARKED_WORD = re.compile(f"[ {MARK}]*[^ {MARK}]+|[ {MARK}]+$")
#: Words kept in a task's table before it is started afresh.
TABLE_WORDS = 150_000
#: Characters of text whose results leave a task together.
CHARS_AT_ONCE = 4_000_000

ENCODED = "doc_id long, token_ids string, decoded string"


class MarkedWords(dict):
    """Marked word -> its ids as decimal text and its decoded text."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)
        crossing = re.compile(f"[^{MARK}]{MARK}")
        if any(crossing.search(self.model.id_to_piece(i)) for i in range(self.model.vocab_size())):
            raise ValueError("this model has pieces that reach over white space")

    def __missing__(self, word: str) -> tuple[str, str]:
        # The model itself puts a mark before what it encodes, and drops one when it decodes.
        ids = self.model.encode(word[1:]) if len(word) > 1 else [self.model.piece_to_id(MARK)]
        if len(self) >= TABLE_WORDS:
            self.clear()
        found = self[word] = (",".join(map(str, ids)), " " + self.model.decode(ids))
        return found

    def encode(self, text: str | None) -> tuple[str, str]:
        """The ids of a whole text, comma-separated, and what they decode to."""
        if not text:
            return "", ""
        if "  " in text or MARK in text or text[0] == " " or text[-1] == " ":
            words = MARKED_WORD.findall(" " + text)
        else:
            words = [" " + word for word in text.split(" ")]
        ids, decoded = zip(*map(self.__getitem__, words))
        return ",".join(ids), "".join(decoded)[1:]


@lru_cache(maxsize=2)
def marked_words(path: str) -> MarkedWords:
    """The table of this Python process for a model file."""
    return MarkedWords(path)


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """The SentencePiece ids of every whole text, and the text they decode to.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one row per
    input row with doc_id, token_ids (decimal ids joined by commas) and decoded.  A
    null or empty text has no ids and decodes to the empty text.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = marked_words(model_path)
        for batch in batches:
            group = batch["text"].str.len().fillna(0).cumsum() // CHARS_AT_ONCE
            for _, rows in batch.groupby(group, sort=False):
                found = [table.encode(text) for text in rows["text"]]
                yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "token_ids": [x[0] for x in found], "decoded": [x[1] for x in found]})
        table.clear()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, ENCODED)
